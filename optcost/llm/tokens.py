"""Count a tokenizer's tokens in every text without encoding the texts."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, normalizers

from optcost.session import stage

COMMON = 500_000  # pre-tokens at most whose counts every task gets
_PART = 1 << 20  # characters of a text that are split at a time
_FLUSH = 1 << 19  # distinct pre-tokens that a task holds before it hands them on


def _only(kind: str, last: int) -> str:
    """The characters of a Unicode class up to ``last`` as ranges for a pattern, as the tokenizer's own library knows them."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, last + 1)]))
    found = np.array([ord(c) for c in normalizers.Replace(Regex(rf"[^{kind}]+"), "").normalize_str(every)])
    breaks = np.flatnonzero(np.diff(found) != 1)
    starts, ends = found[[0, *breaks + 1]], found[[*breaks, -1]]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends))


def _pattern(last: int) -> str:
    """The pre-token pattern of byte-level tokenizers for texts of characters up to ``last``."""
    letters, numbers, spaces = (_only(kind, last) for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
        f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


class Splitter:
    """Splits texts into pre-tokens as a byte-level BPE tokenizer does, given as the text of its JSON file."""

    def __init__(self, tokenizer: str):
        parts = json.loads(tokenizer)
        added = parts["added_tokens"]
        if (parts["pre_tokenizer"] or {}).get("type") != "ByteLevel" or parts["pre_tokenizer"].get("add_prefix_space") or parts["normalizer"]:
            raise ValueError("only byte-level tokenizers that take texts as they are can be counted by pre-tokens")
        if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        names = sorted((re.escape(token["content"]) for token in added), key=len, reverse=True)
        self.added = re.compile("|".join(names) or r"(?!)")
        # Patterns are several times slower with classes that go beyond 16 bits.
        self.usual = re.compile(_pattern(0xFFFF)).findall
        self.any = re.compile(_pattern(0x10FFFF)).findall
        self.beyond = re.compile("[\U00010000-\U0010ffff]").search
        # A space after a word always starts a pre-token.
        self.cut = re.compile(r"(?<=[^\s\x1c-\x1f\x85]) ")

    def parts(self, text: str) -> Iterator[str]:
        at = 0
        while len(text) - at > _PART:
            cut = self.cut.search(text, at + _PART)
            if not cut:
                break
            yield text[at : cut.start()]
            at = cut.start()
        yield text[at:]

    def split(self, text: str) -> Iterator[list[str]]:
        """The pre-tokens of a text without its added tokens, in lists of bounded size."""
        for piece in self.added.split(text):
            for part in self.parts(piece):
                yield (self.any if self.beyond(part) else self.usual)(part)


def _vocabulary(splitter: Splitter):
    """For mapInArrow over (text): how often each pre-token occurs."""

    def run(batches):
        seen = Counter()

        def flush():
            found = pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["token", "n"])
            seen.clear()
            return found

        for batch in batches:
            for text in batch["text"]:
                for tokens in splitter.split(text.as_py() or ""):
                    seen.update(tokens)
                if len(seen) > _FLUSH:
                    yield flush()
        yield flush()

    return run


def _pieces(tokenizer):
    """For mapInArrow over (token, n): adds the number of tokens in each pre-token."""

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encode = Tokenizer.from_str(tokenizer.value)
        encode.no_truncation()
        encode.no_padding()
        for batch in batches:
            found = encode.encode_batch_fast(batch["token"].to_pylist(), add_special_tokens=False)
            yield pa.record_batch([*batch.columns, pa.array([len(e) for e in found], pa.int64())], ["token", "n", "pieces"])

    return run


def _frequencies(splitter: Splitter, schema: list[str]):
    """For mapInArrow over rows with a text: how often each row has each pre-token; null stands for added tokens."""

    def run(batches):
        for batch in batches:
            texts, rows = batch["text"], batch.drop_columns(["text"])
            found = [], [], []  # places of rows, pre-tokens, counts

            def flush():
                places, tokens, counts = found
                columns = [*rows.take(pa.array(places, pa.int32())).columns, pa.array(tokens, pa.string()), pa.array(counts, pa.int64())]
                for column in found:
                    column.clear()
                return pa.record_batch(columns, schema)

            for place, text in enumerate(texts):
                text = text.as_py() or ""
                seen = {None: len(splitter.added.findall(text))}
                for part in splitter.split(text):
                    seen |= Counter(part)
                    found[0].extend([place] * len(seen))
                    found[1].extend(seen.keys())
                    found[2].extend(seen.values())
                    seen = {}
                    if len(found[0]) > _FLUSH:
                        yield flush()
            yield flush()

    return run


def _least_frequency(pieces: DataFrame, most: int) -> float:
    """A frequency that at most ``most`` pre-tokens reach, and nearly so many where there are more."""
    scale = 16  # steps a doubling
    steps = pieces.groupBy(F.ceil(F.log2("n") * scale).alias("step")).agg(F.count("*").alias("tokens"), F.min("n").alias("n"))
    least = float("inf")
    for step in steps.sort(F.desc("step")).collect():
        most -= step["tokens"]
        if most < 0:
            break
        least = step["n"]
    return least


def count_tokens(docs: DataFrame, tokenizer: str, id: str = "doc_id", common: int = COMMON) -> DataFrame:
    """The number of tokens of every whole text, by the byte-level BPE tokenizer in the JSON file ``tokenizer``.

    Such a tokenizer first splits a text into pre-tokens, of which there are
    far fewer different ones than occurrences.  Each different one is encoded
    once; its number of tokens is then joined to the pre-tokens of the texts
    and summed.  The most frequent ones, at most ``common``, go to every task;
    each of the others makes up less than one in ``common`` of all
    occurrences, so the shuffle that joins them has no hot key.

    Returns ``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row; rows
    that repeat are counted separately and null texts are empty.  No token is
    added at a text's ends, and nothing is cut.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    splitter, shared = Splitter(content), docs.sparkSession.sparkContext.broadcast(content)
    seen = docs.select("text").mapInArrow(_vocabulary(splitter), "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    pieces = stage(seen.mapInArrow(_pieces(shared), "token string, n long, pieces long"), "pre-tokens")
    often = F.col("n") >= _least_frequency(pieces, common)
    frequent = F.broadcast(pieces.where(often).select("token", "pieces"))

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text",
    )
    row = ["row", "id", "n_bytes"]
    schema = texts.select(*row).schema.add("token", "string").add("n", "long")
    counts = texts.mapInArrow(_frequencies(splitter, schema.names), schema)
    rare = F.when(F.col("pieces").isNull(), F.col("token")).alias("token")
    counts = counts.join(frequent, "token", "left").groupBy(*row, rare).agg(F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("n"))
    counts = stage(counts, "token-counts")
    others = counts.where("token IS NOT NULL").join(pieces.where(~often).select("token", "pieces"), "token")
    summed = counts.where("token IS NULL").select(*row, "n").union(others.select(*row, F.col("n") * F.col("pieces")))
    return summed.groupBy(*row).agg(F.sum("n").alias("n_tokens")).select(F.col("id").alias(id), "n_bytes", "n_tokens")
