"""Lookups and models on small tables made for the tests."""

from optcost.operators.joins import broadcast_if_small
from optcost.operators.models import kmeans_1d
from optcost.plans.reports import margin_rank_in_model
from optcost.session import release_staged


def test_replaced_file_is_read_anew(spark, tmp_path):
    path = str(tmp_path / "costs")
    sales = spark.createDataFrame([("A",)], "option string")
    found = []
    for cost in (30.0, 77.0):
        spark.createDataFrame([("A", cost)], "option string, cost double").write.mode("overwrite").parquet(path)
        found.append(sales.join(broadcast_if_small(spark.read.parquet(path)), "option").first()["cost"])
    assert found == [30.0, 77.0]
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_staged_copies_can_be_released(spark):
    lookup = broadcast_if_small(spark.createDataFrame([(1,)], "x int"))
    assert lookup.count() == 1
    assert release_staged(spark) >= 1
    assert release_staged(spark) == 0


def test_kmeans_runs_until_nothing_moves(spark):
    points = spark.createDataFrame([(float(x),) for x in (0, 1, 2, 10, 11, 12, 50)], "x double")
    centres, assigned = kmeans_1d(points, "x", [0.0, 1.0, 2.0])
    assert sorted(centres) == [1.0, 11.0, 50.0]
    assert assigned.groupBy("cluster").count().count() == 3


def test_margin_ranks_tie_only_on_equal_ratios(spark):
    rows = [("M", "A", 0.3, 0.1), ("M", "A", 0.6, 0.2), ("M", "B", 0.9, 0.3), ("M", "C", 1e6, 333333.3334)]
    costed = spark.createDataFrame(rows, "Model_Code string, Options_Code string, Sales_Price double, profit double")
    ranks = {r["Options_Code"]: r["margin_rank"] for r in margin_rank_in_model(costed).collect()}
    assert ranks == {"C": 1, "A": 2, "B": 2}
