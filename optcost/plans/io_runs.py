"""File and feed jobs over a dataset folder: CSV sinks, drop-file validation and typing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optcost.plans.costing_job import costed_rows
from optcost.session import shared_folder
from optcost.sources import tables
from optcost.sources.csv_io import multi_sink, read_csv, write_csv
from optcost.sources.feeds import feed_to_table, feed_validate, profile_fields


def run_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sales table as CSV twice to one destination and read back what it holds."""
    sales = tables.sales(spark, tables_dir)
    dest = shared_folder(spark, "csv-sink")
    write_csv(sales, dest)
    write_csv(sales, dest)
    return read_csv(spark, dest, sales.schema)


def run_multi_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the costed sales lines to two destinations and read both back, tagged 0 and 1."""
    costed = costed_rows(spark, tables_dir)
    root = shared_folder(spark, "multi-sink")
    destinations = [f"{root}/local", f"{root}/store"]
    multi_sink(costed, destinations)
    parts = [read_csv(spark, d, costed.schema).select(F.lit(i).alias("dest"), "*") for i, d in enumerate(destinations)]
    return parts[0].unionByName(parts[1])


def run_feed_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every drop-file record; write the quarantined ones with reasons and return them."""
    out = shared_folder(spark, "feed-quarantine")
    feed_validate(tables.feed_lines(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_feed_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sales drop files as a typed table, leaving out quarantined records."""
    out = shared_folder(spark, "feed-sales")
    feed_to_table(tables.feed_lines(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_drop_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every column of the drop files holds: missing and distinct values, numbers or text."""
    return profile_fields(tables.feed_lines(spark, tables_dir))
