"""Medians, shares and ranks over small rows whose results are worked out by hand."""

import statistics

import pytest

from optcost.operators.stats import exact_median
from optcost.plans.estimates import _values_at, heavy_hitter_options
from optcost.plans.reports import profit_by_dealer


def test_median_with_a_value_that_most_rows_share(spark):
    groups = {"hot": [5.0] * 900 + [1.0, 2.0, 9.0], "even": [1.0, 2.0, 4.0, 8.0], "halves": [1.0] * 3 + [2.0] * 3, "same": [7.0] * 5, None: [3.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("even", None), ("empty", None)]
    found = exact_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()
    assert {r["g"]: r["median"] for r in found} == {g: statistics.median(v) for g, v in groups.items()}


def test_dealer_shares(spark):
    rows = [("a", 30.0, 10.0, 20.0), ("a", 30.0, 40.0, -10.0), (None, 40.0, 18.0, 22.0)]
    costed = spark.createDataFrame(rows, "Dealer_Code string, Sales_Price double, production_cost double, profit double")
    found = {r["Dealer_Code"]: r for r in profit_by_dealer(costed).collect()}
    assert tuple(found["a"])[1:] == pytest.approx((2, 60.0, 50.0, 10.0, 0.6))
    assert tuple(found[None])[1:] == pytest.approx((1, 40.0, 18.0, 22.0, 0.4))
    assert profit_by_dealer(costed.limit(0)).collect() == []


def test_frequent_options_count_lines_without_a_code_in_the_total(spark):
    costed = spark.createDataFrame([("A",)] * 6 + [("B",)] * 2 + [(None,)] * 2, "Options_Code string")
    assert heavy_hitter_options(costed, 0.5).collect() == [("A", 0.6)]
    assert heavy_hitter_options(costed.limit(0)).collect() == []


def test_values_at_positions_of_the_sorted_points(spark):
    points = spark.range(1000).selectExpr("CAST(id AS string) AS Options_Code", "CAST((id * 37) % 500 AS double) AS x")
    assert _values_at(points, "x", [1, 2, 3, 500, 1000]) == [0.0, 0.0, 1.0, 249.0, 499.0]
