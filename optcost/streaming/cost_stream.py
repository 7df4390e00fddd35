"""Keep the cost catalog current from a change-log stream that arrives out of time order.

The catalog is a table that starts as the keep-first rows of the cost file.
Each micro-batch merges its last revision per key into it: of the stored and
the new state of a key, the one that takes effect later stays, ties going to
the larger revision id.  Deleted keys stay as rows marked so, and an older
'set' that arrives later cannot bring them back.  The order of arrival and
the boundaries of batches therefore do not matter, and a batch that runs
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from optcost import schema as S
from optcost.operators.catalog import last_revisions, starting_catalog
from optcost.session import stage
from optcost.sources.catalog_tables import create_table, replace_partitions, table_exists

#: The table is partitioned by a hash of the option code; a batch rewrites only the buckets of its keys.
BUCKET = "bucket"
BUCKETS = 32

_STATE = [S.MATERIAL_COST, "last_change", "revision", "deleted"]


def _bucketed(rows: DataFrame) -> DataFrame:
    return rows.withColumn(BUCKET, F.pmod(F.hash(S.OPTIONS_CODE), F.lit(BUCKETS)))


def create_cost_table(costs: DataFrame, name: str, root: str) -> None:
    """Create catalog table ``name`` with the keep-first rows of the cost file."""
    rows = starting_catalog(costs).withColumn("revision", F.lit(None).cast("long")).withColumn("deleted", F.lit(False))
    create_table(_bucketed(rows).hint("rebalance", F.col(BUCKET)), name, root, [BUCKET])


def merge_revisions(spark: SparkSession, name: str, revisions: DataFrame) -> None:
    """Merge change-log rows into catalog table ``name``."""
    last = last_revisions(revisions).select(
        *S.COST_KEYS, f"_last.{S.MATERIAL_COST}", F.col(f"_last.{S.REVISED_AT}").alias("last_change"),
        F.col(f"_last.{S.REVISION_ID}").alias("revision"), (F.col(f"_last.{S.CHANGE}") == "delete").alias("deleted"),
    )
    last = stage(_bucketed(last), "batch-revisions")
    buckets = [r[0] for r in last.select(BUCKET).distinct().collect()]
    if buckets:
        stored = spark.table(name).where(F.col(BUCKET).isin(buckets))
        latest = F.max_by(F.struct(*_STATE), F.struct("last_change", "revision")).alias("_state")
        merged = stored.unionByName(last).groupBy(*S.COST_KEYS, BUCKET).agg(latest).select(*S.COST_KEYS, "_state.*", BUCKET)
        replace_partitions(stage(merged, "merged-costs").hint("rebalance", F.col(BUCKET)), name)


def start_cost_upsert(
    revisions: DataFrame, costs: DataFrame, name: str, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start merging the change-log stream into catalog table ``name`` (created under ``root`` when absent)."""
    spark = revisions.sparkSession
    if not table_exists(spark, name):
        create_cost_table(costs, name, root)

    writer = revisions.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, _: merge_revisions(spark, name, batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_catalog(spark: SparkSession, name: str) -> DataFrame:
    """The keys in catalog table ``name`` that are not deleted, with their cost and last change."""
    return spark.table(name).where("NOT deleted").select(*S.LOOKUP_COLUMNS, "last_change")
