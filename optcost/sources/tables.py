"""Read the stored tables of a dataset folder.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reads are lazy: Catalyst prunes the columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES = "vehicle_sales"
COSTS = "option_costs"
REVISIONS = "cost_revisions"
FEED_LINES = "feed_lines"
VEHICLE_LINES = "vehicle_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one stored table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALES)


def costs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COSTS)


def revisions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REVISIONS)


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_LINES)


def vehicle_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, VEHICLE_LINES)
