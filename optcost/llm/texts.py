"""Shared pieces of the text operators: word patterns, numbered rows, and vectorized word hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optcost.session import stage

# A word is any run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

SPACE_BYTES = bytes([0x20, *range(0x09, 0x0E)])
WORD_BYTES = np.array([b not in SPACE_BYTES for b in range(256)])
# Letters, digits and everything beyond ASCII; punctuation separates words.
TERM_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_POSITION_BITS = 33  # monotonically_increasing_id() keeps the row's place in its partition in these bits


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def text_key(text: Column) -> Column:
    """64-bit hash of a text (null hashes like no other text)."""
    return F.when(text.isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(text))


def stage_in_order(rows: DataFrame, keys: list[str], purpose: str) -> DataFrame:
    """Sort ``rows`` by ``keys`` across the cluster, write them, and number them in ``_at``.

    ``_at`` grows with the sort order and is gapless within each partition.
    """
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return stage(ordered.withColumn("_at", F.monotonically_increasing_id()), purpose)


def partition_of(at: str) -> Column:
    return F.shiftright(F.col(at), _POSITION_BITS)


def place_in_partition(at: Column) -> Column:
    return at.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and the offset of each text in them (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), at.astype(np.int64)


def slices(offsets: np.ndarray, most_bytes: int):
    """Split texts into runs of at most ``most_bytes`` (a longer text is a run of its own): (first, last + 1)."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


class WordHasher:
    """Finds the words of many texts at once and hashes each to 64 bits, A-Z taken as a-z.

    A word's hash is the sum of a random value per byte times a power of an
    odd constant for the byte's place, modulo 2**64, so one pass of numpy
    operations hashes every word of a batch.
    """

    _STEP = 0x9E3779B97F4A7C15

    def __init__(self, word_bytes: np.ndarray):
        self.word_bytes = word_bytes
        values = np.random.RandomState(7).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
        values[65:91] = values[97:123]
        self.values = np.where(word_bytes, values, np.uint64(0))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self.powers):
            def powers(x: int) -> np.ndarray:
                factors = np.full(size, x, np.uint64)
                factors[0] = 1
                return np.cumprod(factors, dtype=np.uint64)

            self.powers = powers(self._STEP)
            self.inverses = powers(pow(self._STEP, -1, 2**64))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash of every word, the number of words in each text, and where each word starts and ends in ``data``.

        ``data[offsets[i]:offsets[i + 1]]`` is text i.
        """
        base = int(offsets[0])
        data, cuts = data[base : int(offsets[-1])], offsets - base
        if not len(data):
            none = np.zeros(0, np.int64)
            return none.view(np.uint64), np.zeros(len(cuts) - 1, np.int64), none, none
        inside = self.word_bytes[data]
        before = np.concatenate([[False], inside[:-1]])
        before[cuts[:-1][cuts[:-1] < len(data)]] = False
        after = np.concatenate([inside[1:], [False]])
        after[cuts[1:][cuts[1:] > 0] - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        counts = np.diff(np.searchsorted(starts, cuts))
        if not len(starts):
            return np.zeros(0, np.uint64), counts, starts, ends
        self._grow(len(data))
        weighted = self.values[data]
        weighted *= self.powers[: len(data)]
        hashes = np.add.reduceat(weighted, starts) * self.inverses[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        return hashes, counts, starts + base, ends + base
