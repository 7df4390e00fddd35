"""Mix document sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optcost.llm.texts import WORD, partition_of, stage_in_order
from optcost.session import stage


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(totals: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Give the sources (one row each), in code point order with null last, the weights of ``cycle`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return totals.withColumn("weight", F.get(weights, place % len(cycle)))


def share_out(totals: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, weight).

    Targets add up to ``share`` times all sizes, in proportion to the weights,
    but none exceeds ``most`` times its source's size; what a source cannot
    take goes to the others by weight.  Sources fill up in the order of their
    limit per weight, so running sums tell which ones are full.
    """
    limit = F.col("source_size") * F.lit(float(most))
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    full_size = F.sum("limit").over(by_level)
    open_weight = F.sum("weight").over(everyone) - F.sum("weight").over(by_level)
    leveled = (
        totals.withColumn("limit", limit)
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everyone) * F.lit(float(share)))
        .withColumn("full", full_size + F.col("level") * open_weight <= F.col("budget"))
    )
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everyone)
    rest_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everyone)
    target = F.when(F.col("full"), F.col("limit")).otherwise(
        F.least(F.col("limit"), F.col("weight") * rest / rest_weight)
    )
    return leveled.withColumn("target", target).select("source", "source_size", "target")


def plan_mix(
    docs: DataFrame,
    share: float = 1.5,
    cycle: tuple[float, ...] = (3, 1, 2),
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns one row per row of ``docs``: ``doc`` (the row itself, as a
    struct), ``size`` (its words), ``source_size``, ``target`` (words wanted
    of its source) and ``copies``.  Every document of a source is expected
    target / source_size times.  The expected copies are summed up along the
    source, shortest documents first, a random offset per source is added,
    and a document is taken once for each whole number its stretch crosses;
    so a source's words differ from its target by at most about its longest
    document times ``most``.  Null sources form one source, null texts count
    as empty; an empty table gives an empty plan; repeated rows are separate
    documents.  The same input gives the same plan.

    Positions come from one range sort of all rows with offsets per
    partition, so a source of any size is spread over many tasks.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("tie"),
    )
    ordered = stage_in_order(rows, ["source", "size", "tie"], "mix-order")
    pieces = (
        ordered.groupBy("source", partition_of("_at").alias("piece"))
        .agg(F.sum("size").alias("piece_size"), F.count("*").alias("n"), F.min("_at").alias("first"))
    )
    # One row per source and partition that holds some of it: at most partitions + sources rows.
    pieces = stage(pieces, "mix-pieces")
    totals = pieces.groupBy("source").agg(F.sum("piece_size").alias("source_size"))
    targets = share_out(cycled_weights(totals, cycle), share, most)
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    lookup = pieces.withColumn("rows_before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("p").join(
        targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))
    )
    lookup = stage(
        lookup.select(
            F.col("p.source").alias("in_source"),
            "piece",
            (F.col("rows_before") - F.col("first")).alias("shift"),
            "source_size",
            "target",
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
            (F.pmod(F.xxhash64("p.source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))).alias("offset"),
        ),
        "mix-lookup",
    )
    place = F.col("_at") + F.col("shift")
    crossed = F.floor((place + 1) * F.col("rate") + F.col("offset")) - F.floor(place * F.col("rate") + F.col("offset"))
    return ordered.join(
        lookup, F.col("source").eqNullSafe(F.col("in_source")) & (partition_of("_at") == F.col("piece"))
    ).select("doc", "size", "source_size", "target", F.least(crossed, F.ceil("rate")).cast("long").alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: every row of ``docs`` as often as :func:`plan_mix` takes it, with the same columns."""
    plan = plan_mix(docs, **options).where("copies > 0")
    return plan.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
