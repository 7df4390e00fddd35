"""Score texts with a class-factored maximum-entropy language model trained on the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from optcost.llm.texts import WORD_BYTES, WordHasher, slices, text_buffer
from optcost.session import stage

CLASSES = 16
DIGITS = 4  # of a word's hash, in base 16, that tell it from the others of its class
END = 1  # stands for the end of a text among word hashes; its class is 0
KINDS = 5  # of features, see contexts()
ROWS = KINDS << 16  # of weights: each kind has its own 65,536
PARTS = 16
RATE, CAUTION = 2.0, 20.0
_STEP = 1 << 13
_RUN = 1 << 18
_FIRST_ROWS = np.arange(KINDS)[:, None] << 16
_ONES = np.ones(CLASSES, np.float32)
_ROW = np.dtype((np.void, 4 * CLASSES))  # a row of weights, copied as one value
BLOCK_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 20
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.int64)

BLOCK_SCHEMA = (
    "block long, id array<{id}>, training array<boolean>, n_tokens array<int>,"
    " token array<int>, word array<long>, class array<int>, count array<int>"
)


def word_classes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Class 1 to CLASSES - 1 of each word, by its last two bytes: endings tell word forms and languages apart."""
    last = _LOWER[data[ends - 1]]
    before = np.where(ends - starts > 1, _LOWER[data[np.maximum(ends - 2, 0)]], 0)
    return 1 + (last * 31 + before * 7) % 1009 % (CLASSES - 1)


def contexts(words: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Hashed features of the words before each token, one row per kind: the last one, two and three words,
    and skip features that leave out the nearest or the middle one.  0 stands for words before the text."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(n_tokens) - n_tokens, n_tokens)
    short = (words.view(np.uint64) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    one, two, three = (
        np.where(place >= back, np.concatenate([np.zeros(back, np.uint32), short])[: len(short)], np.uint32(0)) for back in (1, 2, 3)
    )
    pair = one * np.uint32(0x9E3779B1) + two
    kinds = [one, pair, pair * np.uint32(0x85EBCA77) + three, two, one * np.uint32(0x165667B1) + three]
    return np.stack([(x ^ x >> np.uint32(15)) * np.uint32(0x2545F491 + 2 * k) for k, x in enumerate(kinds)])


def runs(n_tokens: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Consecutive texts of at most ``_RUN`` tokens together (a longer text is a run of its own), and their tokens."""
    offsets = np.concatenate([[0], np.cumsum(n_tokens, dtype=np.int64)])
    for first, last in slices(offsets, _RUN):
        yield slice(first, last), slice(offsets[first], offsets[last])


def leaves(words: np.ndarray, classes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Class and hash digits of each word as one number; unknown words of a class share the digits 0."""
    digits = (words.view(np.uint64) >> np.uint64(64 - 4 * DIGITS)).astype(np.int64)
    return classes.astype(np.int64) * CLASSES**DIGITS + np.where(known, digits, 0)


def place_leaves(masses: np.ndarray) -> np.ndarray:
    """A place in the tree for each leaf that has a mass, by class and falling mass.

    A quarter of all places is dealt out evenly and the rest by mass.
    Frequent words thus stand alone after a few choices, while by their hashes
    they would be among others down to the last one.  At most a few leaves,
    rare ones, share a place.
    """
    found = np.flatnonzero(masses)
    found = found[np.lexsort((-masses[found], found // CLASSES**DIGITS))]
    share = masses[found] / masses.sum()
    share = 0.75 * share + 0.25 / len(found)
    places = np.zeros(len(masses), np.int32)
    places[found] = np.minimum((np.cumsum(share) - share / 2) * len(masses), len(masses) - 1)
    return places


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Number the words of ``docs`` (id, training, text) within blocks of some megabytes of text.

    One row per block: its documents' ids, ``training`` flags and token
    counts, all their tokens as places in the block's own list of distinct
    words, and for each of these its hash, class and count in training texts.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        hasher, block = WordHasher(WORD_BYTES), TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = text_buffer(batch.column(2))
            for first, last in slices(offsets, BLOCK_BYTES):
                words, classes, sizes = [], [], []
                for a, b in slices(offsets[first : last + 1], _CHUNK_BYTES):
                    hashes, counts, starts, ends = hasher.words(data, offsets[first + a : first + b + 1])
                    text_ends = np.cumsum(counts)
                    words.append(np.insert(hashes.view(np.int64), text_ends, END))
                    classes.append(np.insert(word_classes(data, starts, ends), text_ends, 0))
                    sizes.append(counts + 1)
                n_tokens = np.concatenate(sizes)
                distinct, at, token = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
                training = batch.column(1).slice(first, last - first)
                weights = np.repeat(training.to_numpy(zero_copy_only=False).astype(bool), n_tokens)
                columns = [
                    batch.column(0).slice(first, last - first),
                    training,
                    n_tokens.astype(np.int32),
                    token.astype(np.int32),
                    distinct,
                    np.concatenate(classes)[at].astype(np.int32),
                    np.bincount(token[weights], minlength=len(distinct)).astype(np.int32),
                ]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array([block]), *lists], names)
                block += 1

    schema = BLOCK_SCHEMA.format(id=docs.schema["id"].dataType.simpleString())
    names = ["block", "id", "training", "n_tokens", "token", "word", "class", "count"]
    return docs.select("id", "training", "text").mapInArrow(encode, schema)


class Tree:
    """Finds a leaf by one choice after another, first among groups of classes, then among ever fewer words.

    ``masses`` are in the order of :func:`place_leaves`.  Each choice is a
    softmax over 16 branches, and one with a single branch in use is free.  Its logits are the log masses
    of the branches (smoothed word counts) plus one row of ``weights`` for
    each feature of the preceding words, found by hashing feature and choice.
    """

    def __init__(self, masses: np.ndarray, weights: np.ndarray | None = None):
        self.masses, self.priors = masses, []
        for _ in range(DIGITS + 1):
            with np.errstate(divide="ignore"):
                self.priors.insert(0, np.log(masses.reshape(-1, CLASSES)).astype(np.float32))
            masses = masses.reshape(-1, CLASSES).sum(axis=1)
        self.open = [np.isfinite(p).sum(axis=1) > 1 for p in self.priors]
        if weights is None:
            room = np.zeros((ROWS + 1) * CLASSES, np.float32)
            first = -room.ctypes.data % 64 // 4  # so that a row is in one cache line
            weights = room[first : first + ROWS * CLASSES].reshape(ROWS, CLASSES)
        self.weights = weights
        self.last = np.zeros(ROWS, np.int32)  # where in a step each row occurs last

    def log_probability(self, features: np.ndarray, leaf: np.ndarray, visits: np.ndarray | None = None) -> np.ndarray:
        """Natural log probability of each leaf after its features; with ``visits`` (tokens per row), also learn from them."""
        found = np.zeros(len(leaf))
        for first in range(0, len(leaf), _STEP):
            part = slice(first, first + _STEP)
            for level in range(DIGITS + 1):
                branch = leaf[part] >> 4 * (DIGITS - level)
                at = np.flatnonzero(self.open[level][branch >> 4])
                node, digit = branch[at] >> 4, branch[at] & 15
                mixed = (node + (level << 20)).astype(np.uint32) * np.uint32(0x9E3779B1)
                rows = ((features[:, part].take(at, axis=1) ^ mixed) * np.uint32(0x2C1B3C6D) >> np.uint32(16)).astype(np.int64)
                rows += _FIRST_ROWS
                logits = self.priors[level].take(node, axis=0)
                weights = []
                for row in rows:
                    moved = self.weights.take(row, axis=0)
                    logits += moved
                    if visits is not None:
                        weights.append(moved)
                chosen = np.arange(0, logits.size, CLASSES) + digit
                np.minimum(logits, 80, out=logits)
                found[first + at] += logits.reshape(-1).take(chosen)
                np.exp(logits, out=logits)
                total = logits @ _ONES
                found[first + at] -= np.log(total)
                if visits is not None and len(at):
                    logits *= (-1 / total)[:, None]
                    logits.reshape(-1)[chosen] += 1
                    self._learn(rows, weights, logits, visits)
        return found

    def _learn(self, rows: np.ndarray, weights: list[np.ndarray], errors: np.ndarray, visits: np.ndarray) -> None:
        """Move each row by its mean error, in steps that shrink as its visits grow.

        ``weights`` holds the rows as they are.  Writing whole rows back is
        much faster than adding cell by cell, but keeps only the last step of
        a row that occurs several times; its other steps are then added, two
        cells at a time as the parts of a complex number.
        """
        pairs, whole = self.weights.view(np.complex64).reshape(-1), self.weights.view(_ROW)[:, 0]
        np.add.at(visits, rows.reshape(-1), np.float32(1))
        rates = np.float32(RATE) / (visits.take(rows) + np.float32(CAUTION))
        places = np.arange(rows.size, dtype=np.int32).reshape(rows.shape)
        for row, moved, rate, nth in zip(rows, weights, rates, places):
            steps = errors * rate[:, None]
            moved += steps
            whole[row] = moved.view(_ROW)[:, 0]
            self.last[row] = nth
            rest = np.flatnonzero(self.last.take(row) != nth)
            at = row.take(rest)[:, None] * (CLASSES // 2) + np.arange(CLASSES // 2)
            np.add.at(pairs, at.reshape(-1), steps.take(rest, axis=0).view(np.complex64).reshape(-1))


def count_leaves(counts: DataFrame) -> np.ndarray:
    """Smoothed training count of every leaf: half a token more for each word, and for the unknown ones of a class."""
    leaf = F.col("class") * CLASSES**DIGITS + F.shiftrightunsigned("word", 64 - 4 * DIGITS)
    found = counts.groupBy(leaf.alias("leaf")).agg((F.sum("n") + 0.5 * F.count("*")).alias("mass")).toArrow()
    masses = np.zeros(CLASSES ** (DIGITS + 1))
    masses[:: CLASSES**DIGITS] = 0.5
    masses[found.column("leaf").to_numpy()] += found.column("mass").to_numpy()
    return masses


def train(blocks: DataFrame, masses: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Weights of a :class:`Tree` after one pass over all training texts.

    Every task learns from its own blocks.  The results are averaged in Spark,
    each row by how many tokens a task has seen for it.
    """
    context = blocks.sparkSession.sparkContext
    shared = context.broadcast((masses, places))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masses, places = shared.value
        tree, visits = Tree(masses), np.zeros(ROWS, np.float32)
        for batch in batches:
            for i in range(batch.num_rows):
                training, n_tokens, token, word, classes = (c[i].values.to_numpy(zero_copy_only=False) for c in batch.columns)
                leaf = places[leaves(word, classes, np.True_)]
                for docs, tokens in runs(n_tokens):
                    used, run = np.repeat(training[docs].astype(bool), n_tokens[docs]), token[tokens]
                    tree.log_probability(contexts(word[run], n_tokens[docs])[:, used], leaf[run[used]], visits)
        sums = np.concatenate([tree.weights * visits[:, None], visits[:, None]], axis=1)
        rows = [x.tobytes() for x in np.split(sums, PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(rows, pa.binary())], ["part", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.float32) for x in parts.column("sums"))
        return pa.table({"part": parts.column("part")[:1], "sums": pa.array([total.tobytes()], pa.binary())})

    texts = blocks.select("training", "n_tokens", "token", "word", "class").coalesce(context.defaultParallelism)
    learned = texts.mapInArrow(learn, "part int, sums binary").groupBy("part").applyInArrow(add, "part int, sums binary").collect()
    sums = np.zeros((PARTS, ROWS // PARTS, CLASSES + 1), np.float32)
    for part, found in learned:
        sums[part] = np.frombuffer(found, np.float32).reshape(sums.shape[1:])
    sums = sums.reshape(-1, CLASSES + 1)
    return sums[:, :-1] / np.maximum(sums[:, -1:], 1)


def count_totals(counts: DataFrame) -> np.ndarray:
    """Training tokens (first row) and distinct training words (second row) of each class."""
    totals = np.zeros((2, CLASSES), np.int64)
    for c, n, words in counts.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        totals[:, c] = n, words
    return totals


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of each whole text under a model learned from the rows of ``docs`` where ``training`` holds.

    The probability of a token is that of its class times that of the word
    within its class, both from maximum-entropy models with hashed n-gram and
    skip features of the three words before it (see :class:`Tree`).  Words of
    a class with the same hash digits share their place in the model, and
    their smoothed counts divide its probability.  Returns
    one row per row of ``docs`` (doc_id, text): ``doc_id``, ``training``,
    ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (smoothed word counts alone) and
    ``score``.  Null texts are empty; without training texts, all words are
    unknown.  A null ``training`` counts as false.

    Word counts are too many to send to every task.  Each block of documents
    asks for the counts of its distinct words by a join, and is scored with
    the answers.
    """
    marked = docs.select(F.col("doc_id").alias("id"), F.coalesce(training, F.lit(False)).alias("training"), "text")
    # A block has megabytes in one row: as a row group of its own, it is written and read without its neighbours in memory.
    blocks = stage(encode_blocks(marked), "token-blocks", **{"parquet.block.row.count.limit": 1})
    words = blocks.select("block", F.posexplode(F.arrays_zip("word", "class", "count")).alias("nth", "w"))
    words = words.select("block", "nth", F.col("w.word").alias("word"), F.col("w.class").alias("class"), F.col("w.count").alias("count"))
    counts = stage(words.where("count > 0").groupBy("word", "class").agg(F.sum("count").alias("n")), "word-counts")
    totals = count_totals(counts)
    by_leaf = count_leaves(counts)
    places = place_leaves(by_leaf)
    masses = np.bincount(places, by_leaf, len(by_leaf))
    weights = train(blocks, masses, places)
    answers = words.select("block", "nth", "word").join(counts.select("word", "n"), "word").select(
        F.col("block").alias("b"), "nth", "n"
    )
    shared = docs.sparkSession.sparkContext.broadcast((totals, masses, places, weights))

    def score(block: pa.Table, answer: pa.Table) -> pa.Table:
        (class_tokens, class_words), masses, places, weights = shared.value
        if not block.num_rows:
            return pa.table({n: pa.array([], t) for n, t in zip(names, types)})
        row = {n: block.column(n).chunk(0)[0].values for n in ("id", "training", "n_tokens", "token", "word", "class")}
        n_tokens, token, words, classes = (row[n].to_numpy() for n in ("n_tokens", "token", "word", "class"))
        count = np.zeros(len(classes), np.int64)
        count[answer.column("nth").to_numpy()] = answer.column("n").to_numpy()
        base = np.log10((count + 0.5) / (class_tokens.sum() + 0.5 * (class_words.sum() + 1)))
        leaf = places[leaves(words, classes, count > 0)]
        within = np.log10((count + 0.5) / masses[leaf])
        tree, after = Tree(masses, weights), np.empty(len(token))
        for docs, tokens in runs(n_tokens):
            run = token[tokens]
            after[tokens] = tree.log_probability(contexts(words[run], n_tokens[docs]), leaf[run]) / np.log(10)
        starts = np.cumsum(n_tokens) - n_tokens
        columns = [
            row["id"],
            row["training"],
            n_tokens.astype(np.int64),
            np.add.reduceat((count > 0).astype(np.int64)[token], starts),
            np.full(len(n_tokens), class_tokens.sum()),
            np.add.reduceat(base[token], starts),
            np.add.reduceat(within[token] + after, starts),
        ]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)

    kind = docs.schema["doc_id"].dataType
    names = ["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = f"doc_id {kind.simpleString()}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    types = [to_arrow_type(kind), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    documents = blocks.select("block", "id", "training", "n_tokens", "token", "word", "class")
    return documents.groupBy("block").cogroup(answers.groupBy("b")).applyInArrow(score, schema)
