"""Restatement, key repair, baskets, inferred models and summaries on small rows made up for the tests."""

from datetime import date, datetime, timezone

import pytest
from optcost.operators.costing import costed_sales
from optcost.plans import  cost_changes, summaries
from optcost.plans.costing_job import distinct_clean_sales
from optcost.plans.quality import quarantine_invalid_sales
from optcost.session import stage
from tests.helpers import assert_same_rows, spark_rows

SALES = "VIN string, Options_Code string, Model_Text string, Sales_Price double, Dealer_Code string, Market string, Sold_At timestamp, Loaded_At timestamp"
COSTS = "src_order long, Options_Code string, Model string, Material_Cost double"
REVISIONS = "Revision_Id long, Options_Code string, Model string, Material_Cost double, Change string, Revised_At timestamp"


def at(month, day=1, year=2025):
    return datetime(year, month, day, tzinfo=timezone.utc)


def vin(i):
    return f"vehicle{i:010d}"


def test_alike_keys_find_the_first_usable_cost(spark):
    row = lambda option, text: (vin(1), option, text, 100.0, None, None, at(1), at(1))
    sales = spark.createDataFrame([row("ab1 ", "K410"), row("AB1", "K410"), row(None, "K410"), row("zz", "K410"), row("", "K410")], SALES)
    rows = [(0, "AB1", "K410", None), (1, "Ab1", "k410", 5.0), (2, "aB1", "K410", 9.0), (3, None, "k410 ", 3.0), (4, "zz", "K410", 0.0)]
    costs = spark.createDataFrame(rows, COSTS)
    found = cost_changes.cost_key_repair(costed_sales(sales, costs, keep_lookup=True), costs).collect()
    assert sorted(tuple(r) for r in found if r["Options_Code"]) == [
        ("AB1", "K410", 1, "Ab1", "k410", 5.0, 45.0, 5.0), ("ab1 ", "K410", 1, "Ab1", "k410", 5.0, 45.0, 5.0),
    ]
    assert [tuple(r) for r in found if not r["Options_Code"]] == [(None, "K410", 1, None, "k410 ", 3.0, 45.0, 3.0)]


def test_rejects_take_the_distinct_lines_at_hand(spark):
    columns = "VIN string, Options_Code string, Model_Text string, Sales_Price double, Dealer_Code string, Market string, Sold_At timestamp, Loaded_At timestamp"
    rest = ("A", "K410", 5.0, "d", "m", at(1), at(2))
    sales = spark.createDataFrame([(v, *rest) for v in (" V1", "v1", "V1 ", None, "Unknown", "v2")] + [("v3", "A", "K410", 0.0, *rest[3:])], columns)
    rejected = quarantine_invalid_sales(sales, stage(distinct_clean_sales(sales), "distinct"))
    assert "Aggregate" not in rejected._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(spark_rows(rejected), spark_rows(quarantine_invalid_sales(sales)))
    assert sorted(r["reason"] for r in rejected.collect()) == ["duplicate", "duplicate", "nonpositive_price", "null_vin", "unknown_vin"]
