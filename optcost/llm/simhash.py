"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optcost.llm.components import connected_components
from optcost.session import stage

HASH_SEED = 42
BYTES = 8
# Fingerprints that share a posting are compared in blocks of this many.
BLOCK = 4096
_ALL_PAIRS = 16


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash: a bit is set if over half of the shingles' hashes have it; 0 for a text without words.

    Words are runs of anything but ASCII white space, A-Z in lower case.
    Repeated shingles count each time; a shorter text is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[s : e - 1], HASH_SEED) for s, e in zip(starts, starts[size:])), "<u8", len(words) - size + 1
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
    majority = 2 * np.add.reduce(bits, axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """:func:`simhash` as a column of signed 64-bit integers."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def byte_triples() -> list[tuple[int, int, int]]:
    """20 triples of byte places, such that any 4 of the 8 places contain one of them.

    With the places dealt into three groups in a circle, take the triples
    within a group and those with two places in one group and one in the next.
    """
    group = {place: place % 3 for place in range(BYTES)}

    def taken(triple: tuple[int, int, int]) -> bool:
        groups = [group[p] for p in triple]
        return any(groups.count(g) + groups.count((g + 1) % 3) == 3 and groups.count(g) >= 2 for g in range(3))

    return [t for t in combinations(range(BYTES), 3) if taken(t)]


def _close(a: np.ndarray, b: np.ndarray, most_bits: int) -> np.ndarray:
    """Which pairs differ in at most ``most_bits``: first those sharing the bytes that such pairs must share."""
    differ = a ^ b
    shared = (np.ascontiguousarray(differ).view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    return (shared >= BYTES - most_bits) & (np.bitwise_count(differ) <= most_bits)


def _links(group: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``group`` that connect all that is connected by close pairs."""
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.append(starts, len(group)))
    size_here = np.repeat(sizes, sizes)
    found = []
    small = np.flatnonzero((size_here > 1) & (size_here <= _ALL_PAIRS))
    for step in range(1, _ALL_PAIRS):
        i = small[small + step < len(group)]
        i = i[group[i] == group[i + step]]
        if not len(i):
            break
        i = i[_close(prints[i], prints[i + step], most_bits)]
        found.append((prints[i], prints[i + step]))
    for start, size in zip(starts[sizes > _ALL_PAIRS], sizes[sizes > _ALL_PAIRS]):
        # Walk outwards from each fingerprint over those not reached yet: one link for each that is reached.
        left = np.unique(prints[start : start + size])
        while len(left) > 1:
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                at = reached.pop()
                near = _close(left, np.full(len(left), at), most_bits)
                found.append((np.full(near.sum(), at), left[near]))
                reached.extend(left[near])
                left = left[~near]
    if not found:
        return prints[:0], prints[:0]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def link_fingerprints(prints: DataFrame, most_bits: int = 4, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values that join all values within ``most_bits`` of each other.

    Values that differ in at most 4 bits agree in at least 4 of their 8
    bytes, hence in one of the :func:`byte_triples`.  Each value is posted
    under its bytes at each triple; within a posting, pairs are first counted
    by shared bytes, then compared bit by bit.  A posting with more than
    ``block`` values is cut into blocks, and each pair of blocks is a group of
    its own, so none is left out and no task holds a whole posting.  Not every
    close pair is returned, but enough links to connect the same values.
    """
    if not 0 <= most_bits <= 4:
        raise ValueError("most_bits must be between 0 and 4")
    masks = [sum(0xFF << 8 * place for place in triple) for triple in byte_triples()]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    posting = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]))
    postings = prints.select("fingerprint", posting.alias("posting"))
    large = stage(postings.groupBy("posting").count().where(F.col("count") > block), "large-postings")
    parts = F.ceil(F.col("count") / block).cast("long")
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    split = (
        postings.join(large.withColumn("parts", parts), "posting", "left")
        .withColumn("mine", mine)
        .withColumn("other", F.explode_outer(F.when(F.col("parts") > 1, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    )
    group = F.when(F.col("other").isNull(), F.col("posting")).otherwise(
        F.xxhash64("posting", F.least("mine", "other"), F.greatest("mine", "other"))
    )
    grouped = split.select(group.alias("group"), "fingerprint").repartition("group").sortWithinPartitions("group", "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_group, rest_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def result(group, prints):
            a, b = _links(group, prints, most_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            group = np.concatenate([rest_group, batch.column(0).to_numpy()])
            prints = np.concatenate([rest_prints, batch.column(1).to_numpy().view(np.uint64)])
            whole = np.searchsorted(group, group[-1]) if len(group) else 0  # the last group may go on in the next batch
            rest_group, rest_prints = group[whole:], prints[whole:]
            if whole:
                yield result(group[:whole], prints[:whole])
        if len(rest_group):
            yield result(rest_group, rest_prints)

    return grouped.mapInArrow(compare, "a long, b long")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, most_bits: int = 4, keep: list[str] | None = None
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``most_bits`` differing bits.

    Returns one row per row of ``docs``: ``doc`` (a struct of the columns in
    ``keep``, all by default), ``fingerprint``, ``component_id`` (smallest
    doc_id of the group) and ``stays``, true for exactly one row of each
    group: that with the smallest doc_id.  Null and empty texts have
    fingerprint 0 and are linked like any other; null ids come last, and a
    group of only null ids has a null ``component_id``.
    """
    carried = F.struct(*(keep or docs.columns))
    rows = stage(
        docs.select(
            carried.alias("doc"), "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "fingerprints",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col("row").alias("first_row")))
    prints = stage(rows.groupBy("fingerprint").agg(first.alias("first")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(prints.select("fingerprint"), most_bits))
    rooted = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    labels = rooted.drop("first").join(firsts, "root").select(F.col("fingerprint").alias("print"), "first.id", "first.first_row")
    return rows.join(stage(labels, "near-duplicates"), F.col("fingerprint") == F.col("print")).select(
        "doc", "fingerprint", F.col("id").alias("component_id"), (F.col("row") == F.col("first_row")).alias("stays")
    )
