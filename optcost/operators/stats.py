"""Exact per-group order statistics without sorting a whole group in one task.

``percentile`` and ``median`` in Spark keep every value of a group in one
aggregation buffer, so a hot group would sit whole in one task's memory.
Here the median is found by selection in two passes:

1. per group, the count and an approximate bracket ``[lo, hi]`` around the
   middle ranks (``percentile_approx``: rank error at most n / accuracy,
   and the bracket is widened by three times that);
2. per group, how many values fall below ``lo``, and running counts over only
   the distinct values inside the bracket, so a value that most rows share is
   one row of the window.

The middle values are then picked by their exact rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optcost.operators.joins import broadcast_if_small
from optcost.session import stage

ACCURACY = 10_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, prefix + k)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(prefix + k))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[prefix + k for k in keys])


def exact_median(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    out: str = "median",
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values for even counts).

    Null values are ignored; group keys compare null-safely.  Returns one row
    per group that has a value: the group columns and ``out``.
    """
    margin = 3.0 / accuracy
    vals = df.select(*[F.col(g) for g in group], F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull()
    )
    stats = vals.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_b"),
    )
    stats = stats.select(*group, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    stats = broadcast_if_small(stats)
    distinct = stage(vals.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_c")), "value-counts")
    tagged = _null_safe_join(distinct, stats, group, "_s_")
    below = tagged.filter(F.col("_v") < F.col("_lo")).groupBy(*group).agg(F.sum("_c").alias("_below"))
    candidates = tagged.filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    upto = Window.partitionBy(*group).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = candidates.withColumn("_r", F.sum("_c").over(upto))
    below = below.select(*[F.col(g).alias("_b_" + g) for g in group], "_below")
    with_below = ranked.join(broadcast_if_small(below), _eq_all(group, "_b_"), "left")
    last = F.col("_r") + F.coalesce(F.col("_below"), F.lit(0))
    first = last - F.col("_c") + 1
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.ceil((F.col("_n") + 1) / 2)
    picked = with_below.filter(k1.between(first, last) | k2.between(first, last))
    return picked.groupBy(*group).agg(F.avg("_v").alias(out))


def _eq_all(keys: Sequence[str], prefix: str) -> F.Column:
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(prefix + k))
        cond = c if cond is None else cond & c
    return cond
