"""Prepare a training corpus: five stages, each reading what the one before it wrote.

Documents whose language cannot be told are dropped, then near duplicates,
then those that contain benchmark text; the rest is mixed to the sources'
target weights and dealt into shards.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optcost.llm.decontamination import find_contamination
from optcost.llm.language import identify_language, learn_dictionaries
from optcost.llm.mixing import mix_sources
from optcost.llm.sharding import shard_by_bytes
from optcost.llm.simhash import group_near_duplicates
from optcost.llm.texts import text_key
from optcost.session import collect_staged, release_staged, stage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_scratch: list[str] = []


def tidy(apply: Stage) -> Stage:
    """Delete the intermediate copies of the stage before, whose result has been written by now.

    Copies that ``docs`` still reads, because its rows were not written, stay.
    """

    @wraps(apply)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        read = "\n".join(docs.inputFiles()) if _scratch else ""
        release_staged(spark, [p for p in _scratch if p.rsplit("/", 1)[-1] not in read])
        _scratch[:] = [p for p in _scratch if p.rsplit("/", 1)[-1] in read]
        with collect_staged() as made:
            result = apply(spark, docs, sf_dir)
        _scratch.extend(made)
        return result

    return run_stage


@tidy
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those between two languages (none, where no document has a language to learn from)."""
    dictionaries = learn_dictionaries(docs.select("text", "lang"))
    if not dictionaries:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, dictionaries)
    return found.where("accepted").select("doc.*")


@tidy
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return group_near_duplicates(docs).where("stays").select("doc.*")


@tidy
def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least one word in 20 is benchmark text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_contamination(docs, benchmark).where("contaminated")
    dropped = stage(found.select(F.col("doc_id").alias("id"), "text_hash").distinct(), "dropped")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", text_key(F.col("text")).alias("hash"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash"))
    return rows.join(dropped, same, "left_anti").select("doc.*")


@tidy
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    return mix_sources(docs)


@tidy
def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into 16 shards of nearly equal bytes; columns named shard or slot are replaced."""
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return shard_by_bytes(docs).select(*kept, "shard", "slot")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus made from the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"corpus-{name}")
    return docs
