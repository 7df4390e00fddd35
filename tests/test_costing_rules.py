"""Costing rules on small hand-made rows: the basic unit cases and the edge cases around them."""

import math

import pytest
from pyspark.sql import functions as F

from optcost import schema as S
from tests.helpers import assert_same_rows, spark_rows
from optcost.operators import cleaning, costing, dedup, lookup
from optcost.operators.catalog import apply_revisions, asof_cost, cost_history_intervals, starting_catalog

COSTS_SCHEMA = "src_order long, Options_Code string, Model string, Material_Cost double"
SALES_SCHEMA = (
    "VIN string, Options_Code string, Model_Text string, Sales_Price double, Dealer_Code string, "
    "Market string, Sold_At timestamp, Loaded_At timestamp"
)


def test_model_code_examples(spark):
    texts = ["L320-X", "X152-Y", "ABC123", "L3201", "RR L560 X152", "aX152", "l320", "L32", None, "MY25 K410", ""]
    df = spark.createDataFrame([(t,) for t in texts], "Model_Text string")
    got = [r["Model_Code"] for r in cleaning.extract_model_code(df).collect()]
    assert got == ["L320", "X152", "ABC123", "L320", "L560", "X152", "l320", "L32", None, "K410", ""]


def test_average_cost_per_option(spark):
    df = spark.createDataFrame(
        [("A", 100.0), ("A", 200.0), ("B", 300.0), ("C", 400.0), ("C", 500.0), (None, 9.0), ("D", float("nan")), ("D", None)],
        "Options_Code string, Material_Cost double",
    )
    got = {r[0]: r[1] for r in lookup.avg_material_cost(df).collect()}
    assert got == {"A": 150.0, "B": 300.0, "C": 450.0, "D": None}


def test_enrichment_first_duplicate_wins_and_fallbacks(spark):
    costs = spark.createDataFrame(
        [(0, "A", "L320", 300.0), (1, "A", "L320", 400.0), (2, "B", "X152", 200.0)], COSTS_SCHEMA
    )
    sales = spark.createDataFrame(
        [("A", "L320", 1000.0), ("B", "X152", -500.0), ("C", "XYZ", 200.0)],
        "Options_Code string, Model_Text string, Sales_Price double",
    )
    got = sorted(tuple(r) for r in costing.enrich_sales(sales, costs).collect())
    assert got == [("A", "L320", 1000.0, "L320", 300.0, 700.0), ("C", "XYZ", 200.0, "XYZ", 90.0, 110.0)]


EDGE_COSTS = [
    (0, "A", "L320", 300.0),
    (1, "A", "L320", 400.0),
    (2, "A", "X152", 100.0),
    (3, "B", "L320", None),
    (4, "B", "L320", 50.0),
    (5, None, "L320", 70.0),
    (6, "A", None, 140.0),
]

# made-up sales lines covering id cleaning, repeats, null keys and prices
EDGE_SALES = [
    (" V1 ", "A", "L320-X", 1000.0),
    ("v1", "A", "L320-X", 1000.0),
    ("V1", "A", "X152", 1000.0),
    ("V2", "A", "L999", 1000.0),
    ("V3", "B", "L320", 200.0),
    ("V4", None, "L320", 100.0),
    ("V5", "A", None, 100.0),
    ("V6", "A", "L320", 0.0),
    ("V7", "A", "L320", None),
    (" UNKNOWN", "A", "L320", 1000.0),
    (None, "A", "L320", 1000.0),
    ("  ", "Z", "xyz", 200.0),
    ("V8", "A", "L320", float("nan")),
    ("V9", "B", "X152", 100.0),
]


@pytest.fixture(scope="module")
def edge(spark):
    costs = spark.createDataFrame(EDGE_COSTS, COSTS_SCHEMA)
    rows = [(v, o, m, p, "D1", "GB", None, None) for v, o, m, p in EDGE_SALES]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    return sales, costs


def test_costing_job_rules_on_edge_rows(edge):
    sales, costs = edge
    got = {(r["VIN"], r["Options_Code"], r["Model_Text"]): (r["production_cost"], r["profit"]) for r in costing.costed_sales(sales, costs).collect()}
    assert got == {
        ("v1", "A", "L320-X"): (300.0, 700.0),
        ("v1", "A", "X152"): (100.0, 900.0),
        ("v2", "A", "L999"): (450.0, 550.0),
        ("v3", "B", "L320"): (90.0, 110.0),
        ("v4", None, "L320"): (70.0, 30.0),
        ("v5", "A", None): (140.0, -40.0),
        ("", "Z", "xyz"): (90.0, 110.0),
        ("v9", "B", "X152"): (45.0, 55.0),
    }


def test_cascade_uses_option_average(edge):
    sales, costs = edge
    got = {(r["VIN"], r["Model_Text"]): r["production_cost"] for r in costing.enrich_sales_cascade(cleaning.clean_vin(sales), costs).collect()}
    assert got[("v2", "L999")] == pytest.approx(180.0)
    assert got[("v6", "L320")] == 0.0
    assert got[("v3", "L320")] == 90.0  # option B's only counted cost is null: no average
    assert ("v7", "L320") not in got and ("v8", "L320") not in got


def test_keep_first_keeps_null_cost_and_null_keys(edge):
    _, costs = edge
    kept = {(r["Options_Code"], r["Model"]): r["src_order"] for r in dedup.dedup_keep_first(costs).collect()}
    assert kept == {("A", "L320"): 0, ("A", "X152"): 2, ("B", "L320"): 3, (None, "L320"): 5, ("A", None): 6}


def test_keep_first_needs_an_order_column(spark):
    with pytest.raises(ValueError):
        dedup.dedup_keep_first(spark.createDataFrame([("A", "L320")], "Options_Code string, Model string"))


def test_clean_vin_is_idempotent_and_keeps_blank(edge):
    sales, _ = edge
    once = cleaning.clean_vin(sales)
    twice = cleaning.clean_vin(once)
    assert_same_rows(spark_rows(once), spark_rows(twice))
    vins = {r["VIN"] for r in once.collect()}
    assert "" in vins and "unknown" not in vins and None not in vins


def test_nan_price_counts_as_missing(edge):
    sales, costs = edge
    fallback = costing.cost_fallback_frame(sales, costs).collect()
    nan_rows = [r for r in fallback if r["Sales_Price"] is not None and math.isnan(r["Sales_Price"])]
    assert nan_rows and all(r["production_cost"] is None or r["production_cost"] == 300.0 for r in nan_rows)
    assert cleaning.filter_positive_price(sales).filter(F.isnan(S.SALES_PRICE)).count() == 0


def test_lookup_keeps_row_count_and_a_model_column(spark, edge):
    sales, costs = edge
    with_model = sales.withColumn("model", F.lit("user value"))
    coded = cleaning.extract_model_code(with_model)
    joined = lookup.cost_lookup_join(coded, costs)
    averaged = lookup.group_average_join(joined, costs)
    assert joined.count() == sales.count() and averaged.count() == sales.count()
    dropped = lookup.drop_helper_columns(averaged)
    assert dropped.columns == with_model.columns + ["Model_Code"]
    assert {r["model"] for r in dropped.collect()} == {"user value"}


def test_duplicate_reports(spark, edge):
    sales, _ = edge
    cleaned = cleaning.clean_vin(sales)
    counts = dedup.duplicate_count(cleaned).first()
    assert (counts["rows_before"], counts["rows_after"], counts["removed"]) == (12, 11, 1)
    assert dedup.has_duplicates(cleaned).first()["has_duplicates"] is True
    assert dedup.has_duplicates(dedup.dedup_rows(cleaned)).first()["has_duplicates"] is False
    assert dedup.empty_guard(cleaned.limit(0)).first()["is_empty"] is True
    assert dedup.empty_guard(cleaned).first()["is_empty"] is False


def _ts(s):
    from datetime import datetime, timezone

    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


def test_change_log_and_history(spark):
    costs = spark.createDataFrame([(0, "A", "M1", 10.0), (1, "B", None, 20.0), (2, "C", "M1", 30.0)], COSTS_SCHEMA)
    revs = spark.createDataFrame(
        [
            (1, "A", "M1", 11.0, "set", _ts("2025-01-02")),
            (5, "A", "M1", 12.0, "set", _ts("2025-01-02")),  # same instant, larger id wins
            (2, "B", None, None, "delete", _ts("2025-01-03")),
            (3, "D", "M2", 40.0, "set", _ts("2025-01-01")),
            (4, "C", "M1", None, "set", _ts("2025-01-05")),
            (6, "A", "M1", None, "delete", _ts("2025-01-04")),
            (7, "A", "M1", 13.0, "set", _ts("2025-01-06")),
        ],
        "Revision_Id long, Options_Code string, Model string, Material_Cost double, Change string, Revised_At timestamp",
    )
    catalog = {(r[0], r[1]): (r[2], r[3]) for r in apply_revisions(starting_catalog(costs), revs).collect()}
    assert catalog == {
        ("A", "M1"): (13.0, _ts("2025-01-06").replace(tzinfo=None)),
        ("C", "M1"): (None, _ts("2025-01-05").replace(tzinfo=None)),
        ("D", "M2"): (40.0, _ts("2025-01-01").replace(tzinfo=None)),
    }
    iv = sorted((r[0], r[2], r[3], r[4]) for r in cost_history_intervals(revs).filter(F.col("Options_Code") == "A").collect())
    def naive(s):
        return _ts(s).replace(tzinfo=None)

    assert iv == [("A", 12.0, naive("2025-01-02"), naive("2025-01-04")), ("A", 13.0, naive("2025-01-06"), None)]
    rows = spark.createDataFrame(
        [("A", "M1", _ts("2025-01-03")), ("A", "M1", _ts("2025-01-04")), ("A", "M1", _ts("2025-01-07")), ("A", "M1", None), ("D", "M2", _ts("2025-01-01"))],
        "Options_Code string, Model_Code string, Sold_At timestamp",
    )
    got = sorted((str(r["Sold_At"]), r["Options_Code"], r["asof_cost"]) for r in asof_cost(rows, cost_history_intervals(revs)).collect())
    assert got == [
        ("2025-01-01 00:00:00", "D", 40.0),
        ("2025-01-03 00:00:00", "A", 12.0),
        ("2025-01-04 00:00:00", "A", None),
        ("2025-01-07 00:00:00", "A", 13.0),
        ("None", "A", None),
    ]


def test_job_writes_quarantine_beside_output(spark, edge, tmp_path):
    from optcost.plans.costing_job import run_costing_job

    sales, costs = edge
    run, costed = run_costing_job(sales, costs, [str(tmp_path / "out")], quarantine=str(tmp_path / "rejected"), report=str(tmp_path / "report"))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert rejected.count() + costed.count() == sales.count()
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["duplicate", "nonpositive_price", "null_price", "null_price", "null_vin", "unknown_vin"]
    assert run.duplicates_removed == spark.read.json(str(tmp_path / "report")).first()["duplicates_removed"] == 1
