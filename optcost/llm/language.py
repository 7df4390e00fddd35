"""Language identification by compression against per-language dictionaries."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LETTER = re.compile(r"[^\W\d_]")
_ZEROS = bytes(64)
_ASCII_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def letters_only(text: str) -> bytes:
    """Lower-case words, one space apart, without ASCII digits and punctuation, which say little about the language."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_ASCII_LETTERS).split())


def learn_dictionaries(
    labelled: DataFrame, samples: int = 256, sample_chars: int = 400, most_languages: int = 256
) -> dict[str, bytes]:
    """Raw-content dictionaries by language from labelled texts (text, lang).

    For each language the texts are spread by hash over ``samples`` slots and
    the one with the smallest hash in each slot gives a passage of at most
    ``sample_chars`` characters, from a place the hash picks.  So the fit uses
    at most samples * sample_chars characters a language, copies count once,
    and a language of any size costs one aggregation of numbers.  Rows without
    text or language are ignored.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text", F.xxhash64("text").alias("hash")
    )
    chosen = known.groupBy("lang", F.pmod("hash", F.lit(samples)).alias("slot")).agg(F.min("hash").alias("hash"))
    languages = [r[0] for r in chosen.select("lang").distinct().orderBy("lang").limit(most_languages + 1).collect()]
    if len(languages) > most_languages:
        raise ValueError(f"more than {most_languages} languages; is this the language column?")
    start = F.pmod(F.shiftright("hash", 16), F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1) + 1
    # At most samples * languages rows, so the side that is sent to all tasks has a fixed bound.
    passages = known.join(F.broadcast(chosen.drop("slot")), ["lang", "hash"]).select(
        "lang", "hash", F.substring("text", start.cast("int"), F.lit(sample_chars)).alias("passage")
    )
    found = passages.dropDuplicates(["lang", "hash"]).orderBy("hash").collect()
    return {x: b" ".join(letters_only(r["passage"]) for r in found if r["lang"] == x) for x in languages}


class CompressionClassifier:
    """Picks the language whose dictionary makes a text smallest when compressed."""

    def __init__(self, dictionaries: dict[str, bytes], chunk_bytes: int = 4096, short_bytes: int = 400):
        self.languages = sorted(dictionaries)
        self.chunk_bytes = chunk_bytes
        self.short_bytes = short_bytes
        self.compressors = []
        for language in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            params = zstandard.ZstdCompressionParameters.from_level(
                3, min_match=3, write_content_size=0, write_checksum=0, write_dict_id=0
            )
            self.compressors.append(zstandard.ZstdCompressor(dict_data=content, compression_params=params))

    def sizes(self, data: bytes) -> np.ndarray:
        """Compressed bytes of all words of a text with each dictionary.

        Chunks are compressed apart, so that the dictionary and not the text's
        own beginning is what helps throughout.  Whole bytes are too coarse to
        tell languages apart by a few words, so a short text is also
        compressed from each of its words on, and the sizes are added up.  A run
        of zeros before it keeps the encoder from storing it as it is.
        """
        if len(data) <= self.short_bytes:
            chunks = [_ZEROS + data[m.start() :] for m in re.finditer(rb"\S+", data)]
        else:
            chunks = [data[i : i + self.chunk_bytes] for i in range(0, len(data), self.chunk_bytes)]
        return np.array([sum(len(c.compress(x)) for x in chunks) for c in self.compressors])

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, score between 0 and 1, and margin: by what share the runner-up is larger."""
        if not self.languages or not text or not _LETTER.search(text):
            return "und", 0.0, 0.0
        sizes = self.sizes(letters_only(text))
        best = int(sizes.argmin())
        smallest = int(sizes[best])
        second = int(np.delete(sizes, best).min()) if len(sizes) > 1 else 2 * smallest
        shares = np.exp2(-(sizes - smallest).clip(max=1000) * 0.5)
        return self.languages[best], float(shares[best] / shares.sum()), second / smallest - 1.0


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], text: Column | None = None, least_margin: float = 0.002
) -> DataFrame:
    """Predict the language of each text; one row per row of ``docs``.

    Returns ``doc`` (the row, as a struct), ``lang_pred``, ``score`` (0 to 1),
    ``margin`` (by what share the second smallest encoding is larger) and
    ``accepted``: false when there is nothing to tell from (null text or no
    letter, predicted as ``und``) or the margin is below ``least_margin``.
    Ties go to the first language by name, with a margin of 0.  Only the text
    is looked at; every whole text is compressed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)  # size set by learn_dictionaries' parameters

    @F.pandas_udf("lang_pred string, score double, margin double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = CompressionClassifier(shared.value)
        for texts in batches:
            yield pd.DataFrame([classifier.predict(t) for t in texts], columns=["lang_pred", "score", "margin"])

    found = docs.select(F.struct("*").alias("doc"), predict(F.col("text") if text is None else text).alias("found"))
    return found.select(
        "doc", "found.*", ((F.col("found.lang_pred") != "und") & (F.col("found.margin") >= least_margin)).alias("accepted")
    )
