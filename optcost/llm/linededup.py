"""Remove passages that an earlier document already has, however either text breaks its lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from optcost.llm.texts import WORD_BYTES, WordHasher, slices, text_buffer
from optcost.session import stage

WINDOW = 3  # lines
NEAR = 2  # words on each side that decide whether a line ends
LEAST_WORDS = 25  # of a passage that is removed
_SLICE_BYTES = 16 << 20
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class Lines:
    """The texts of a buffer set anew in lines that depend on their words only.

    A line ends after each word whose hash is the least among its neighbours,
    two on each side, and at the end of the text: about every fifth word.
    """

    def __init__(self, hasher: WordHasher, data: np.ndarray, offsets: np.ndarray):
        words, counts, self.starts, self.ends = hasher.words(data, offsets)
        self.first_word = np.concatenate([[0], np.cumsum(counts)])  # of each text, and the number of all
        text = np.repeat(np.arange(len(counts)), counts)
        last = np.ones(len(words), bool)
        for k in range(1, NEAR + 1):
            other = text[k:] != text[:-k]
            last[k:] &= other | (words[k:] < words[:-k])
            last[:-k] &= other | (words[:-k] <= words[k:])
        last[self.first_word[1:][counts > 0] - 1] = True
        self.line_ends = np.flatnonzero(last) + 1  # as places among the words
        self.line_starts = np.concatenate([[0], self.line_ends[:-1]]).astype(np.int64)[: len(self.line_ends)]
        self.first_line = np.searchsorted(self.line_starts, self.first_word)
        self.text = text[self.line_starts] if len(text) else text
        place = np.arange(len(words)) - np.repeat(self.line_starts, self.line_ends - self.line_starts)
        weighted = words * ((place.astype(np.uint64) << np.uint64(1)) * _FACTORS[1] + np.uint64(1))
        self.hashes = np.add.reduceat(weighted, self.line_starts) if len(words) else words

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For all three lines in a row: their text, the first one's number in it, their hash, and whether the
        same three stand earlier in the text, without an overlap."""
        firsts = np.flatnonzero(self.text[: 1 - WINDOW] == self.text[WINDOW - 1 :])
        mixed = sum((self.hashes[firsts + k] ^ (self.hashes[firsts + k] >> np.uint64(29))) * _FACTORS[k] for k in range(WINDOW))
        mixed = (mixed ^ (mixed >> np.uint64(32))).view(np.int64) if len(firsts) else np.zeros(0, np.int64)
        text, nth = self.text[firsts], firsts - self.first_line[self.text[firsts]]
        order = np.lexsort([nth, mixed, text])
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(text[order]) != 0) | (np.diff(mixed[order]) != 0)
        earliest = nth[order][np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else nth
        again = np.zeros(len(order), bool)
        again[order] = nth[order] >= earliest + WINDOW
        return text, nth, mixed, again

    def passages(self, i: int, removed: np.ndarray) -> list[tuple[int, int]]:
        """The stretches of words, first and last + 1, that the windows ``removed`` of text ``i`` cover, short ones left out."""
        lines = self.first_line[i] + np.unique(removed[:, None] + np.arange(WINDOW))
        breaks = np.flatnonzero(np.diff(lines) > 1)
        firsts, lasts = self.line_starts[lines[[0, *breaks + 1]]], self.line_ends[lines[[*breaks, -1]]]
        return [(int(a), int(b)) for a, b in zip(firsts, lasts) if b - a >= LEAST_WORDS]

    def without(self, i: int, data: np.ndarray, begin: int, end: int, removed: np.ndarray) -> tuple[str, int]:
        """Text ``i``, which is ``data[begin:end]``, without the passages that ``removed`` covers, and their number of words."""
        kept, at, words = [], begin, 0
        for first, last in self.passages(i, removed):
            before = self.ends[first - 1] if first > self.first_word[i] else begin
            after = self.starts[last] if last < self.first_word[i + 1] else end
            # Of the white space on both sides, the part with a line break stays.
            gap = data[self.ends[last - 1] : after]
            kept += [data[at:before], gap if 10 in gap else data[before : self.starts[first]]]
            at, words = after, words + last - first
        kept.append(data[at:end])
        return b"".join(part.tobytes() for part in kept).decode(), words


def _windows(schema: list[str]):
    """For mapInArrow over (id, text_hash, text): all windows of the texts."""

    def run(batches):
        hasher = WordHasher(WORD_BYTES)
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            rows = batch.drop_columns(["text"])
            for first, last in slices(offsets, _SLICE_BYTES):
                text, *found = Lines(hasher, data, offsets[first : last + 1]).windows()
                yield pa.record_batch([*rows.take(pa.array(text + first)).columns, *map(pa.array, found)], schema)

    return run


@F.arrow_udf(StructType().add("text", "string").add("n_removed", "integer"))
def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    hasher, rest, counts = WordHasher(WORD_BYTES), [], []
    data, offsets = text_buffer(texts)
    for first, last in slices(offsets, _SLICE_BYTES):
        lines = Lines(hasher, data, offsets[first : last + 1])
        for i in range(first, last):
            found = removed[i].values
            text, words = None, 0
            if found is not None:
                text, words = lines.without(i - first, data, offsets[i], offsets[i + 1], found.to_numpy())
            rest.append(text)
            counts.append(words)
    return pa.StructArray.from_arrays([pa.array(rest, pa.string()), pa.array(counts, pa.int32())], ["text", "n_removed"])


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Remove repeated passages of 25 words or more; one row per row of ``docs``.

    Texts are first set in lines of about five words that depend on the words
    alone, so that a passage gives the same lines wherever it stands and
    however it was wrapped.  Every window of three consecutive lines is
    looked up among those of all documents.  Where the document with the
    smallest doc_id has it (nulls come last) it stays; elsewhere, and where
    a document repeats itself, the lines it covers are removed if together
    they hold at least 25 words.  The few words of a passage before its first
    and after its last whole line stay.  A-Z and a-z count as equal.

    Returns ``doc`` (the row, as a struct, unchanged), ``text`` (what is left;
    null for null) and ``n_removed`` (words).  Rows with the same doc_id are
    taken as versions of one document and lose nothing to each other; so are
    rows without one.
    """
    identity = [F.col("doc_id").alias("id"), F.hash("text").alias("text_hash")]
    texts = docs.select(*identity, "text")
    schema = texts.drop("text").schema.add("nth", "long").add("window", "long").add("again", "boolean")
    windows = texts.mapInArrow(_windows(schema.names), schema)
    counted = windows.groupBy("window").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    repeated = stage(counted.where("n > 1").select("window", "first"), "repeated-windows")
    later = windows.join(repeated, "window").where(F.col("again") | ~F.col("id").eqNullSafe(F.col("first")))
    removed = later.groupBy(F.col("id").alias("r_id"), F.col("text_hash").alias("r_hash")).agg(F.collect_set("nth").alias("removed"))
    rows = docs.select(F.struct("*").alias("doc"), *identity)
    # The lists grow with the documents, so they are never sent to every task.
    same = F.col("id").eqNullSafe(F.col("r_id")) & (F.col("text_hash") == F.col("r_hash"))
    joined = rows.join(removed.hint("merge"), same, "left")
    changed = F.col("removed").isNotNull()
    return joined.select("doc", changed.alias("changed"), _without(F.when(changed, F.col("doc.text")), "removed").alias("rest")).select(
        "doc", F.when(F.col("changed"), F.col("rest.text")).otherwise(F.col("doc.text")).alias("text"), "rest.n_removed"
    )
