"""The cost catalog over time: applying the change log, validity intervals, as-of lookups.

* ``apply_revisions``: the catalog after a change log, as one aggregation
  (the last revision per key, by effect time then id) and one full outer
  join with the starting catalog.
* ``cost_history_intervals``: per key, each 'set' is valid until the key's
  next revision.  The "next revision time" is a running maximum over the
  key's revisions in reverse time order, computed block-wise by time so a
  key with a very long history is never sorted whole in one task.
* ``asof_cost``: an as-of join of sales lines to the intervals.  Each
  interval is listed under the periods of time it covers, so a sale meets
  only its key's intervals of its own period.  Sales are never sorted by
  time or gathered by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optcost import schema as S
from optcost.operators.dedup import dedup_keep_first
from optcost.operators.joins import broadcast_if_small
from optcost.operators.ordered import running

#: Time width of one block of a key's history, in microseconds (30 days).
HISTORY_BLOCK_MICROS = 30 * 86_400_000_000
_FAR_FUTURE_MICROS = 1 << 62


def starting_catalog(costs: DataFrame) -> DataFrame:
    """The catalog before any revision: the keep-first row of every key, no last change."""
    kept = dedup_keep_first(costs.select(S.SRC_ORDER, *S.LOOKUP_COLUMNS))
    return kept.select(*S.LOOKUP_COLUMNS, F.lit(None).cast("timestamp").alias("last_change"))


def last_revisions(revisions: DataFrame) -> DataFrame:
    """Per key, the revision applied last: the latest ``Revised_At``, ties to the larger id."""
    last = F.max_by(
        F.struct(F.col(S.CHANGE), F.col(S.MATERIAL_COST), F.col(S.REVISED_AT), F.col(S.REVISION_ID)),
        F.struct(F.col(S.REVISED_AT), F.col(S.REVISION_ID)),
    )
    return revisions.groupBy(*S.COST_KEYS).agg(last.alias("_last"))


def apply_revisions(catalog: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply a change log: a 'set' inserts or replaces a key's cost, a 'delete' removes the key.

    Keys compare case-sensitively with null equal to null.  Only the last
    revision of a key decides its end state, so repeated revisions and
    arrival order do not matter.  Result: ``Options_Code, Model,
    Material_Cost, last_change``.
    """
    last = last_revisions(revisions).select(
        F.col(S.OPTIONS_CODE).alias("_r_opt"), F.col(S.MODEL).alias("_r_model"), "_last"
    )
    cond = F.col(S.OPTIONS_CODE).eqNullSafe(F.col("_r_opt")) & F.col(S.MODEL).eqNullSafe(F.col("_r_model"))
    joined = catalog.join(last, cond, "full_outer")
    revised = F.col("_last").isNotNull()
    out = joined.filter(~revised | (F.col("_last")[S.CHANGE] == F.lit("set")))
    return out.select(
        F.when(revised, F.col("_r_opt")).otherwise(F.col(S.OPTIONS_CODE)).alias(S.OPTIONS_CODE),
        F.when(revised, F.col("_r_model")).otherwise(F.col(S.MODEL)).alias(S.MODEL),
        F.when(revised, F.col("_last")[S.MATERIAL_COST]).otherwise(F.col(S.MATERIAL_COST)).alias(S.MATERIAL_COST),
        F.when(revised, F.col("_last")[S.REVISED_AT]).otherwise(F.col("last_change")).alias("last_change"),
    )


def counted_revisions(revisions: DataFrame) -> DataFrame:
    """One revision per (key, instant): the one with the largest id."""
    win = F.max_by(
        F.struct(F.col(S.CHANGE), F.col(S.MATERIAL_COST), F.col(S.REVISION_ID)), F.col(S.REVISION_ID)
    ).alias("_w")
    agg = revisions.groupBy(*S.COST_KEYS, S.REVISED_AT).agg(win)
    return agg.select(
        *S.COST_KEYS,
        S.REVISED_AT,
        F.col("_w")[S.CHANGE].alias(S.CHANGE),
        F.col("_w")[S.MATERIAL_COST].alias(S.MATERIAL_COST),
    )


def cost_history_intervals(revisions: DataFrame, block_micros: int = HISTORY_BLOCK_MICROS) -> DataFrame:
    """Validity intervals of catalog costs: one row per counted 'set'.

    ``valid_from`` is the set's time, ``valid_to`` the time of the key's next
    counted revision of either kind (null when there is none).
    """
    counted = counted_revisions(revisions)
    # reverse time so that "the next revision" is the running maximum of earlier rows
    rev = F.lit(_FAR_FUTURE_MICROS) - F.unix_micros(F.col(S.REVISED_AT))
    keyed = counted.withColumn("_rev", rev)
    scanned = running(keyed, S.COST_KEYS, "_rev", F.col("_rev"), "_next_rev", how="max", inclusive=False, block_rows=block_micros)
    valid_to = F.when(
        F.col("_next_rev").isNotNull(), F.timestamp_micros(F.lit(_FAR_FUTURE_MICROS) - F.col("_next_rev"))
    )
    return scanned.filter(F.col(S.CHANGE) == F.lit("set")).select(
        *S.COST_KEYS,
        S.MATERIAL_COST,
        F.col(S.REVISED_AT).alias("valid_from"),
        valid_to.alias("valid_to"),
    )


def asof_cost(
    rows: DataFrame,
    intervals: DataFrame,
    time_col: str = S.SOLD_AT,
    option_col: str = S.OPTIONS_CODE,
    model_col: str = S.MODEL_CODE,
    out: str = "asof_cost",
    block_micros: int = HISTORY_BLOCK_MICROS,
) -> DataFrame:
    """Add ``out``: the cost of the interval of the row's (option, model) covering its time.

    Keys match case-sensitively with null equal to null.  Null when no
    interval covers the time, when the time is null, or when the interval's
    cost is null.  The row count is kept, as intervals of a key never overlap.

    ``rows`` is read twice: first for the periods of ``block_micros`` that it
    has times in, so that an open interval is listed under no others.
    """

    def period(time: F.Column) -> F.Column:
        return F.floor(F.unix_micros(time) / F.lit(block_micros))

    time = F.col(time_col)
    in_use = sorted(r[0] for r in rows.where(time.isNotNull()).select(period(time)).distinct().collect())
    first, last = period(F.col("valid_from")), period(F.col("valid_to"))
    covered = F.filter(F.lit(in_use).cast("array<bigint>"), lambda p: (p >= first) & (last.isNull() | (p <= last)))
    costs = intervals.select(
        F.col(S.OPTIONS_CODE).alias("_i_opt"),
        F.col(S.MODEL).alias("_i_model"),
        F.col("valid_from").alias("_i_from"),
        F.col("valid_to").alias("_i_to"),
        F.col(S.MATERIAL_COST).alias("_i_cost"),
        F.explode(covered).alias("_i_period"),
    )
    match = F.col(option_col).eqNullSafe(F.col("_i_opt")) & F.col(model_col).eqNullSafe(F.col("_i_model"))
    match &= (period(time) == F.col("_i_period")) & (F.col("_i_from") <= time)
    match &= F.col("_i_to").isNull() | (F.col("_i_to") > time)
    joined = rows.join(broadcast_if_small(costs), match, "left")
    return joined.select(*rows.columns, F.col("_i_cost").alias(out))
