"""Streaming costing on small made-up streams: batch boundaries must not change the final result."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from optcost.operators.catalog import apply_revisions, starting_catalog
from optcost.operators.costing import costed_sales
from optcost.session import unique_table_name
from optcost.streaming import cost_stream
from optcost.streaming.seen import PERIOD, SeenRows
from tests.helpers import assert_same_rows, spark_rows

SALES_SCHEMA = (
    "VIN string, Options_Code string, Model_Text string, Sales_Price double, Dealer_Code string, "
    "Market string, Sold_At timestamp, Loaded_At timestamp"
)
T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)


def _h(hours):
    return T0 + timedelta(hours=hours)


# made-up sales lines: repeats in one batch and across batches, a re-delivery a day later,
# a line landing too late for the hourly windows, ids needing cleaning
SALES = [
    ("V1", "A", "K410", 100.0, "D", "GB", _h(0), _h(1)),
    ("V1", "A", "K410", 100.0, "D", "GB", _h(0), _h(1)),
    (" v1 ", "B", "K410", 50.0, "D", "GB", _h(0.5), _h(2)),
    ("V2", "A", "K520 SV", 80.0, "D", "FR", _h(3), _h(4)),
    ("V2", "A", "K520 SV", 80.0, "D", "FR", _h(3), _h(28)),
    ("V3", "C", "XX", 40.0, "D", "FR", _h(1), _h(100)),
    ("V3", "C", "XX", -40.0, "D", "FR", _h(1), _h(101)),
    ("unknown", "A", "K410", 10.0, "D", "FR", _h(5), _h(101)),
    ("V4", "A", "K410", 60.0, "D", "FR", None, _h(102)),
    ("V1", "A", "K410", 100.0, "D", "GB", _h(0), _h(1)),
]
BATCHES = [[0, 1, 2], [3], [4, 5], [6, 7, 8, 9]]
COSTS = [(0, "A", "K410", 30.0), (1, "A", "K410", 35.0), (2, "B", "K410", None)]


@pytest.fixture()
def source(spark, tmp_path):
    folder = tmp_path / "in"
    for i, idx in enumerate(BATCHES):
        spark.createDataFrame([SALES[j] for j in idx], SALES_SCHEMA).coalesce(1).write.parquet(str(folder / f"b{i}"))
        for f in (folder / f"b{i}").glob("*.parquet"):
            os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder / "b*")


@pytest.fixture()
def costs(spark):
    return spark.createDataFrame(COSTS, "src_order long, Options_Code string, Model string, Material_Cost double")


def test_cost_upsert_ignores_arrival_order(spark, costs, tmp_path):
    revs = [
        (3, "A", "K410", 50.0, "set", T0 + timedelta(days=3)),
        (1, "A", "K410", 40.0, "set", T0 + timedelta(days=1)),
        (4, "D", None, 9.0, "set", T0),
        (2, "B", "K410", None, "delete", T0 + timedelta(days=2)),
        (5, "B", "K410", 7.0, "set", T0 + timedelta(days=1)),
        (6, "A", "K410", 60.0, "set", T0 + timedelta(days=3)),
    ]
    schema = "Revision_Id long, Options_Code string, Model string, Material_Cost double, Change string, Revised_At timestamp"
    folder = tmp_path / "revs"
    for i, chunk in enumerate([revs[0:1], revs[1:3], revs[3:]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(str(folder / f"b{i}"))
        for f in (folder / f"b{i}").glob("*.parquet"):
            os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = spark.readStream.schema(spark.createDataFrame([], schema).schema).option("maxFilesPerTrigger", 1).parquet(str(folder / "b*"))
    name = unique_table_name("streamed")
    cost_stream.start_cost_upsert(stream, costs, name, str(tmp_path / "table"), str(tmp_path / "ck")).awaitTermination()
    got = cost_stream.current_catalog(spark, name)
    want = apply_revisions(starting_catalog(costs), spark.createDataFrame(revs, schema))
    assert_same_rows(spark_rows(got), spark_rows(want))
    assert {(r[0], r[2]) for r in got.collect()} == {("A", 60.0), ("D", 9.0)}
    # a batch that runs again, or one that comes too late, changes nothing
    cost_stream.merge_revisions(spark, name, spark.createDataFrame(revs[:3], schema))
    assert_same_rows(spark_rows(cost_stream.current_catalog(spark, name)), spark_rows(want))


def test_seen_rows_stay_in_few_files_and_survive_stops(spark, tmp_path):
    columns = spark.createDataFrame([], "id long").schema.fields
    rows = lambda i: spark.range(i, i + 1).withColumn(PERIOD, F.lit(f"p{i % 2}"))
    seen = SeenRows(spark, str(tmp_path), columns, merge_every=3)
    for i in range(11):
        if i in (3, 5, 9):  # stopped within a batch: a new query runs it again
            seen.before(i)
            seen.add(i, rows(100))
            seen = SeenRows(spark, str(tmp_path), columns, merge_every=3)
        before = seen.before(i)
        assert sorted(r["id"] for r in before.collect()) == list(range(i)) if i else before is None
        seen.add(i, rows(i))
    read = seen.before(11).inputFiles()
    assert len(read) <= 2 + 3
