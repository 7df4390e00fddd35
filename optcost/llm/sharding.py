"""Spread documents over shards of equal bytes in a random order, by histogram sort."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optcost.llm.texts import place_in_partition
from optcost.session import stage

KEY_BITS = 62
_TIE_BITS = 24
_FIRST_BITS = 12
_MORE_BITS = 8


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) plus one for its separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def find_splitters(keys: DataFrame, parts: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys that cut ``keys`` (key, size) into ``parts`` ranges of nearly equal size, and the rows below each.

    Each round counts, over all rows, the exact size below evenly spaced
    candidate keys, but only inside the intervals where a cut must lie.  A cut
    is settled once its interval holds at most ``tolerance`` of a part's size
    or cannot be divided further.  The driver sees at most parts * 2**8
    counts a round.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    wanted = total * np.arange(1, parts) / parts
    cuts = np.full(parts - 1, 1 << KEY_BITS, np.int64)
    rows_below = np.zeros(parts - 1, np.int64)
    shift = KEY_BITS - _FIRST_BITS
    # interval start -> size and rows below it, and the cuts that lie in it
    searched = {0: (0, 0, np.arange(parts - 1))} if total else {}
    width = KEY_BITS
    while searched:
        inside = keys if width == KEY_BITS else keys.where(F.shiftright("key", width).isin([k >> width for k in searched]))
        counted = inside.groupBy(F.shiftright("key", shift).alias("cell")).agg(F.sum("size"), F.count("*")).collect()
        cells = np.array(sorted(map(tuple, counted)), np.int64).reshape(-1, 3)
        later = {}
        for start, (size0, rows0, which) in searched.items():
            first = start >> shift
            mine = cells[slice(*np.searchsorted(cells[:, 0], [first, first + (1 << width - shift)]))]
            sizes, rows = size0 + np.cumsum(mine[:, 1]), rows0 + np.cumsum(mine[:, 2])
            found = np.minimum(np.searchsorted(sizes, wanted[which]), len(mine) - 1)
            for cell in np.unique(found):
                here = which[found == cell]
                if mine[cell, 1] <= tolerance * total / parts or not shift:
                    cuts[here], rows_below[here] = (mine[cell, 0] + 1) << shift, rows[cell]
                else:
                    later[int(mine[cell, 0]) << shift] = (sizes[cell] - mine[cell, 1], rows[cell] - mine[cell, 2], here)
        searched, width, shift = later, shift, max(0, shift - _MORE_BITS)
    return cuts, rows_below


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 16,
    tolerance: float = 0.0005,
    part_bytes: int = 256 << 20,
    most_parts: int = 4096,
) -> DataFrame:
    """Deal ``docs`` into ``shards`` shards of nearly equal bytes, in random order.

    Returns one row per row of ``docs``: ``doc`` (the row, as a struct),
    ``size``, ``shard`` (from 0) and ``slot`` (from 0 without gaps within the
    shard).  Rows are ordered by a hash of id and text; the keys that bound
    the shards are found by counting (:func:`find_splitters`), then all rows
    are exchanged once.  Large shards are exchanged in several parts of about
    ``part_bytes``.  Null ids and texts are values like any other; rows
    repeated in full may be split between neighbouring shards; an empty table
    gives no rows.
    """
    content = F.shiftleft(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - KEY_BITS + _TIE_BITS), _TIE_BITS)
    row = F.monotonically_increasing_id()
    keyed = stage(
        docs.select(F.struct("*").alias("doc"), stored_size(F.col("text")).alias("size"), content.alias("content"), row.alias("row")),
        "shard-keys",
    ).withColumn("key", F.col("content") + F.pmod(F.xxhash64("row"), F.lit(1 << _TIE_BITS)))
    total = keyed.agg(F.sum("size")).first()[0] or 0
    per_shard = int(min(max(1, most_parts // shards), max(1, -(-total // (shards * part_bytes)))))
    cuts, rows_below = find_splitters(keyed.select("key", "size"), shards * per_shard, tolerance)
    first_rows = np.concatenate([[0], rows_below])
    in_shard = first_rows - np.repeat(first_rows[::per_shard], per_shard)

    @F.pandas_udf("int")
    def part_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(), side="right").astype(np.int32))

    @F.pandas_udf("long")
    def rows_before(part: pd.Series) -> pd.Series:
        return pd.Series(in_shard[part.to_numpy()])

    dealt = keyed.withColumn("part", part_of("key")).repartitionById(shards * per_shard, F.col("part"))
    placed = dealt.sortWithinPartitions("key", "row").withColumn("place", place_in_partition(F.monotonically_increasing_id()))
    return placed.select(
        "doc",
        "size",
        F.floor(F.col("part") / per_shard).cast("int").alias("shard"),
        (F.col("place") + rows_before("part")).alias("slot"),
    )
