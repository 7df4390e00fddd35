"""Deduplication of sales lines and of the cost file.

All of these are aggregations, so Spark combines rows map-side before the
shuffle: a group of copies holding a large share of the data collapses to
one row per input partition and never lands whole in a single task.
Grouping treats nulls as equal and NaN as equal, as the costing rules need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optcost import schema as S

COPIES = "copies"


def dedup_keep_first(
    df: DataFrame,
    keys: Sequence[str] = tuple(S.COST_KEYS),
    order: str = S.SRC_ORDER,
) -> DataFrame:
    """Keep, per key, the whole row with the smallest ``order`` value.

    Keys compare case-sensitively and null equals null.  The first row wins
    even when its value columns are null.  File order has to be an explicit
    column: Spark has no implicit row order, so a call without it is refused.
    """
    if order not in df.columns:
        raise ValueError(f"keep-first needs an order column; {order!r} is not in {df.columns}")
    cols = df.columns
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_first")
    return df.groupBy(*keys).agg(first).select([F.col("_first")[c].alias(c) for c in cols])


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (nulls equal, NaN equal). Idempotent."""
    return df.dropDuplicates()


def count_copies(df: DataFrame, out: str = COPIES) -> DataFrame:
    """Distinct rows over all columns, each with the number of copies it had."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(out))


def duplicate_groups(df: DataFrame, out: str = COPIES) -> DataFrame:
    """Rows that occur at least twice, once each, with their number of copies."""
    return count_copies(df, out).filter(F.col(out) >= 2)


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: rows before deduplication, rows after, and how many were removed."""
    counted = count_copies(df, "_n")
    return counted.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).withColumn("removed", F.col("rows_before") - F.col("rows_after"))


def has_duplicates(df: DataFrame) -> DataFrame:
    """One row: whether any row repeats another in every column."""
    counted = count_copies(df, "_n")
    return counted.agg(F.coalesce(F.max(F.col("_n")) > 1, F.lit(False)).alias("has_duplicates"))


def empty_guard(df: DataFrame) -> DataFrame:
    """One row: ``is_empty``, true when ``df`` holds no row.  Reads at most one row."""
    return df.select(F.lit(1).alias("_one")).limit(1).agg(
        (F.count(F.lit(1)) == 0).alias("is_empty")
    )
