"""Find benchmark text in training documents through a positional index of the benchmark's words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optcost.llm.texts import TERM_BYTES, WordHasher, slices, text_buffer, text_key
from optcost.session import stage

WINDOW = 13
_CHUNK_BYTES = 1 << 20
_SPREAD = 16  # tasks among which the phrases of one common word are dealt


def _lists(flat: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(flat))


def positional_index(texts: DataFrame, terms: np.ndarray | None = None) -> DataFrame:
    """Word positions of each text (id, text_hash, text): one row per text with ``id``, ``text_hash``,
    ``n_words``, and in ``term`` and ``at`` the hash and place of each word, in order.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  Given sorted ``terms``, only those words are listed.
    """
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, wanted = WordHasher(TERM_BYTES), shared.value
        for batch in batches:
            data, offsets = text_buffer(batch.column(2))
            for first, last in slices(offsets, _CHUNK_BYTES):
                words, counts, _, _ = hasher.words(data, offsets[first : last + 1])
                words = words.view(np.int64)
                ends = np.cumsum(counts)
                at = (np.arange(len(words)) - np.repeat(ends - counts, counts)).astype(np.int32)
                listed = counts
                if wanted is not None:
                    place = np.minimum(np.searchsorted(wanted, words), max(len(wanted) - 1, 0))
                    hit = wanted[place] == words if len(wanted) else np.zeros(len(words), bool)
                    listed = np.diff(np.concatenate([[0], np.cumsum(hit)])[np.concatenate([[0], ends])])
                    words, at = words[hit], at[hit]
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(counts), _lists(words, listed), _lists(at, listed)],
                    ["id", "text_hash", "n_words", "term", "at"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text_hash", "text").mapInArrow(
        index, f"id {kind}, text_hash long, n_words long, term array<long>, at array<int>"
    )


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct (phrase, item_id): runs of ``window`` consecutive words of each item (item_id, text), as word hashes.
    A shorter item is one phrase; one without words has none."""
    words = positional_index(items.select(F.col("item_id").alias("id"), text_key(F.col("text")).alias("text_hash"), "text"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("term") - window + 1, F.lit(1)))
    return (
        words.where("n_words > 0")
        .select("id", "term", F.explode(starts).alias("start"))
        .select(F.slice("term", F.col("start"), F.lit(window)).alias("phrase"), F.col("id").alias("item_id"))
        .distinct()
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 3) -> DataFrame:
    """Occurrences of ``phrases`` (phrase) in an index: (id, text_hash, phrase, start, exact).

    For each phrase the two words that are rarest in the documents are looked
    up.  Their places, less their offsets in the phrase, are intersected:
    places at most ``slop`` apart are a proximity match, and where they agree
    the rest of the phrase is compared, which makes a match ``exact``.
    """
    words = phrases.select("phrase", F.posexplode("phrase").alias("offset", "word"))
    vocabulary = stage(words.select("word").distinct(), "benchmark-words")
    counted = index.select(F.explode("term").alias("word")).groupBy("word").count()
    rarest = Window.partitionBy("phrase").orderBy("count", "word", "offset")
    counts = vocabulary.join(counted, "word", "left").na.fill(0, ["count"])
    counts = counts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    dealt = words.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(_SPREAD)).cast("int"))
    ranked = dealt.join(counts, ["word", "part"])
    anchors = ranked.withColumn("rank", F.row_number().over(rarest)).where("rank <= 2")
    ranks = F.least(F.size("phrase"), F.lit(2)).alias("ranks")
    anchors = stage(anchors.select("phrase", F.xxhash64("phrase").alias("phrase_id"), "offset", "word", "rank", ranks), "anchors")
    postings = index.select("id", "text_hash", F.explode(F.arrays_zip("term", "at")).alias("p")).select(
        "id", "text_hash", F.col("p.term").alias("word"), F.col("p.at").alias("at")
    )
    starts = stage(
        postings.join(anchors.drop("phrase"), "word").select("id", "text_hash", "phrase_id", "rank", "ranks", (F.col("at") - F.col("offset")).alias("start")),
        "anchor-places",
    )
    near = F.explode(F.sequence(F.col("start") - slop, F.col("start") + slop)).alias("start")
    second = starts.where("rank = 2").select("id", "text_hash", "phrase_id", near, F.col("start").alias("second_start"))
    first = starts.where("rank = 1")
    keys = first["id"].eqNullSafe(second["id"]) & (first["text_hash"] == second["text_hash"])
    keys &= (first["phrase_id"] == second["phrase_id"]) & (first["start"] == second["start"])
    paired = first.join(second, keys, "left").where("ranks = 1 OR second_start IS NOT NULL")
    matches = paired.groupBy(first["id"], first["text_hash"], first["phrase_id"], first["start"]).agg(
        F.max((F.col("ranks") == 1) | (F.col("second_start") == first["start"])).alias("exact")
    )
    texts = anchors.where("rank = 1").select("phrase_id", "phrase")
    matches = stage(matches.join(texts, "phrase_id"), "phrase-candidates")
    lists = index.select(F.col("id").alias("i"), F.col("text_hash").alias("h"), "term", "at")
    # All words of a phrase are listed, so a phrase in the text is an unbroken stretch of the lists.
    place = F.array_position("at", F.col("start"))
    length = F.size("phrase")
    whole = (place > 0) & (F.slice("term", F.greatest(place, F.lit(1)).cast("int"), length) == F.col("phrase"))
    whole &= F.get("at", (place + length - 2).cast("int")) == F.col("start") + length - 1
    return matches.join(lists, F.col("id").eqNullSafe(F.col("i")) & (F.col("text_hash") == F.col("h"))).select(
        "id", "text_hash", "phrase", "start", (F.col("exact") & F.coalesce(whole, F.lit(False))).alias("exact")
    )


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 3, most_terms: int = 10_000_000) -> DataFrame:
    """Which documents (doc_id, text) contain phrases of ``window`` words of the benchmark ``items`` (item_id, text).

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``,
    ``n_words``, ``n_hit`` (words inside an exact match), ``item_ids`` (items
    with an exact match, as sorted strings), ``n_near`` (items with a
    proximity match only) and ``contaminated``: at least one word in 20 is
    hit.  Null texts have no words.  An item whose id is null adds to
    ``n_hit`` but is not listed.  Rows that repeat id and text get the same
    result.  An empty benchmark leaves everything clean.

    Tasks look words up in the benchmark's vocabulary, 8 bytes a word.  With
    more than ``most_terms`` distinct words it is not sent to them: the index
    then lists all words of the documents, and the joins find the benchmark's.
    """
    phrases = stage(benchmark_windows(items, window), "benchmark-phrases")
    vocabulary = phrases.select(F.explode("phrase").alias("word")).distinct()
    terms = vocabulary.limit(most_terms + 1).toPandas()["word"].to_numpy(np.int64)
    terms = np.sort(terms) if len(terms) <= most_terms else None
    texts = docs.select(F.col("doc_id").alias("id"), text_key(F.col("text")).alias("text_hash"), "text")
    index = stage(positional_index(texts, terms), "positional-index")
    matches = stage(find_phrases(index, phrases.select("phrase").distinct(), slop), "phrase-matches")
    exact = matches.where("exact")
    hits = exact.select("id", "text_hash", F.explode(F.sequence("start", F.col("start") + F.size("phrase") - 1)).alias("at"))
    hits = hits.distinct().groupBy("id", "text_hash").agg(F.count("*").alias("n_hit"))
    items_hit = matches.join(phrases, "phrase").groupBy("id", "text_hash").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string")))).alias("item_ids"),
        F.collect_set(F.col("item_id").cast("string")).alias("near_ids"),
    )
    found = items_hit.alias("f").join(
        hits.alias("h"), F.col("f.id").eqNullSafe(F.col("h.id")) & (F.col("f.text_hash") == F.col("h.text_hash")), "left"
    )
    found = stage(found.select(F.col("f.id").alias("f_id"), F.col("f.text_hash").alias("f_hash"), "n_hit", "item_ids", "near_ids"), "contaminated")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return index.select("id", "text_hash", "n_words").join(
        found, F.col("id").eqNullSafe(F.col("f_id")) & (F.col("text_hash") == F.col("f_hash")), "left"
    ).select(
        F.col("id").alias("doc_id"),
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce(F.size("near_ids") - F.size("item_ids"), F.lit(0)).alias("n_near"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
