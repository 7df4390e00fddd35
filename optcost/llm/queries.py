"""The operators applied to whole tables, with production settings; each takes the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optcost.llm.credentials import scan_secrets
from optcost.llm.decontamination import find_contamination
from optcost.llm.language import identify_language, learn_dictionaries
from optcost.llm.linededup import dedup_lines
from optcost.llm.maxent import score_texts
from optcost.llm.manifest import fold_proof, leaf_digest, prove_rows
from optcost.llm.mixing import plan_mix
from optcost.llm.quality import rate_quality
from optcost.llm.sharding import shard_by_bytes
from optcost.llm.simhash import group_near_duplicates
from optcost.llm.tokens import count_tokens
from optcost.llm.warc import archive_pages, describe_records, read_records
from optcost.llm.whitening import fit_whitening, to_fixed_point
from optcost.session import stage


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is in the given one of ``folds`` parts, by a checksum of its id (null: false)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 3, 1, 2 in turn."""
    plan = plan_mix(_table(spark, sf_dir, "documents").select("doc_id", "source", "text"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select("doc.doc_id", "size", "source_size", "target", taken, "copies")


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages in seekable bundles and describe every record as read back from them."""
    index, folder = archive_pages(_table(spark, sf_dir, "pages"))
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    records = describe_records(read_records(index, folder))
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, sf_dir, "documents")
    dictionaries = learn_dictionaries(docs.where(~held_out("doc_id", 4, 2)).select("text", "lang"))
    found = identify_language(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc.doc_id", held_out("doc.doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "margin", "accepted")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document, as counts, a digest of the certain ones, and all spans."""
    found = scan_secrets(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    digest = F.sha2("strong", 256).alias("base_sha256")
    return found.select("doc.doc_id", "n_assign", "n_access", "n_hex", digest, "spans")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document, learned from four fifths of them."""
    docs = _table(spark, sf_dir, "documents")
    scored = score_texts(docs, ~held_out("doc_id", 5, 1))
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    rated = rate_quality(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rated.select("doc.doc_id", *counts, "base_failed", "kept")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of lines that an earlier one has."""
    return dedup_lines(_table(spark, sf_dir, "documents")).select("doc.doc_id", "text", "n_removed")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = group_near_duplicates(_table(spark, sf_dir, "documents"), keep=["doc_id"])
    return found.select("doc.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt into 16 shards of nearly equal bytes."""
    docs = _table(spark, sf_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    dealt = shard_by_bytes(docs.select("doc_id", "text", checksum), shards=16)
    return dealt.select(
        "doc.doc_id", "size", "doc.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents contain phrases of the benchmark, and how much of them it makes up."""
    found = find_contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "n_near",
    )


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A proof for every document that it belongs to the corpus, tried on altered copies of a third of them."""
    docs = _table(spark, sf_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf_digest(*fields, F.translate("text", UPPER, LOWER)))
    leaves = docs.select("doc_id", "lang", leaf_digest(*fields, F.col("text")).alias("leaf"), altered.alias("altered"))
    proven = prove_rows(leaves, "lang", "doc_id", "leaf", ["doc_id", "altered"])
    siblings = F.array_join(F.transform("proof", lambda side: F.concat(side["left"], side["right"])), "")
    folded = proven.select(
        "kept.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold_proof(F.coalesce("kept.altered", "digest"), F.col("proof")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of byte-level BPE tokens of every document, and whether it exceeds 512."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(_table(spark, sf_dir, "documents"), tokenizer).withColumn("over_limit", F.col("n_tokens") > 512)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's places on the 32 main axes, one row each."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", to_fixed_point(F.col("embedding")).alias("x")).where("x IS NOT NULL")
    vectors = stage(vectors, "vectors")
    model = fit_whitening(vectors, "x", components=32)
    if model is None:
        columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], columns)
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    placed = vectors.select("vec_id", model.apply("x").alias("place"))
    return placed.select("vec_id", "place.deviation", F.posexplode("place.whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
