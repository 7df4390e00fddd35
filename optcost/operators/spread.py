"""Row replication with a bounded fan-out per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of copies one row expands to inside a single task.
CHUNK_ROWS = 1 << 16


def replicate(df: DataFrame, count_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Repeat each row ``count_col`` times (0 or less drops it); the count column is removed.

    Rows with at most ``chunk_rows`` copies expand where they are.  A row
    standing for a larger group first becomes one row per chunk of copies;
    those chunk rows are hash-spread over tasks before they expand, so no
    task emits more than ``chunk_rows`` copies of any one row.
    """
    n = F.col(count_col)
    cols = [c for c in df.columns if c != count_col]
    small = df.filter((n > 0) & (n <= chunk_rows)).withColumn("_size", n.cast("long"))
    large = df.filter(n > chunk_rows).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk_rows)).cast("long")))
    )
    large = large.withColumn(
        "_size", F.least(F.lit(chunk_rows).cast("long"), n - F.col("_chunk") * F.lit(chunk_rows))
    )
    large = large.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk"))).drop("_chunk")
    both = small.unionByName(large)
    expanded = both.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
    return expanded.select(*cols)
