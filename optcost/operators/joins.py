"""Join helpers: size-checked broadcasts and positional column selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optcost.session import stage

# Largest lookup side, in bytes of payload, that is shipped to every task.
# Beyond it the join is left to Spark (sort-merge, with adaptive skew splits).
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_FIXED_WIDTH = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.FloatType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
}


def payload_bytes(df: DataFrame) -> F.Column:
    """An aggregate expression giving the data size of ``df`` in bytes.

    Strings and binaries count their actual byte length; fixed-width values
    their width; every row and field adds 8 bytes of row overhead.
    """
    parts = [F.lit(8 * (len(df.schema.fields) + 1))]
    for field in df.schema.fields:
        kind = type(field.dataType)
        if kind in (T.StringType, T.BinaryType, T.VarcharType, T.CharType):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        elif kind in _FIXED_WIDTH:
            parts.append(F.lit(_FIXED_WIDTH[kind]))
        else:
            parts.append(F.coalesce(F.octet_length(F.to_json(F.struct(F.col(field.name)))), F.lit(0)))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return F.sum(total.cast("long"))


def measured_size(df: DataFrame) -> int:
    """Measure the payload size of ``df`` with one aggregation (a Spark job)."""
    row = df.agg(payload_bytes(df).alias("bytes")).first()
    return int(row["bytes"] or 0)


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its measured size is within ``limit_bytes``.

    The size is measured, not assumed: lookup tables such as the deduplicated
    cost file grow with the data, so a blind broadcast could exhaust executor
    memory at scale.  Past the limit the plain DataFrame comes back and Spark
    plans a shuffle join (adaptive execution may still split skewed keys).
    The side is staged as files of its own, so the join reuses what was
    measured, and a later query over a replaced input never meets old rows.
    """
    kept = stage(df, "lookup")
    if measured_size(kept) <= limit_bytes:
        return F.broadcast(kept)
    return kept


def select_positions(df: DataFrame, keep: list[int], names: list[str] | None = None) -> DataFrame:
    """Select columns by position, optionally renaming them.

    Selecting by position avoids Spark's case-insensitive name resolution,
    which would call ``Model`` and a user's ``model`` column ambiguous.
    """
    tmp = [f"_pos_{i}" for i in range(len(df.columns))]
    renamed = df.toDF(*tmp)
    out_names = names if names is not None else [df.columns[i] for i in keep]
    return renamed.select([F.col(tmp[i]).alias(n) for i, n in zip(keep, out_names)])


def drop_exact(df: DataFrame, drop: list[str]) -> DataFrame:
    """Drop columns whose names equal one of ``drop`` exactly (case-sensitive)."""
    keep = [i for i, c in enumerate(df.columns) if c not in set(drop)]
    return select_positions(df, keep)
