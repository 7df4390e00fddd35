"""Approximate summaries, sampling and fitted estimates, checked against exact computations."""

import math

import pytest
from pyspark.sql import functions as F

from optcost.plans import estimates as E
from optcost.plans.costing_job import costed_rows
from optcost.sources import tables
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def costed_pdf(spark, folder):
    return costed_rows(spark, folder, keep_lookup=True).toPandas()


def _key(v):
    return "<null>" if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_approx_distinct_vins_within_five_percent(spark, folder, costed_pdf):
    got = {_key(r["Model_Code"]): r for r in E.run_approx_distinct_vins_by_model(spark, folder).collect()}
    exact = costed_pdf.assign(k=costed_pdf["Model_Code"].map(_key)).groupby("k")["VIN"].agg(["size", "nunique"])
    assert set(got) == set(exact.index)
    for k, row in exact.iterrows():
        assert got[k]["lines"] == row["size"]
        assert abs(got[k]["vins_est"] - row["nunique"]) <= 0.05 * row["nunique"]


def test_approx_profit_quantiles_rank_error(spark, folder, costed_pdf):
    got = {_key(r["Options_Code"]): r for r in E.run_approx_profit_quantiles(spark, folder).collect()}
    groups = costed_pdf.assign(k=costed_pdf["Options_Code"].map(_key)).groupby("k")["profit"]
    assert set(got) == set(groups.groups)
    for k, values in groups:
        vals = sorted(values)
        n = len(vals)
        assert got[k]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(vals) if v == got[k][col]]
            assert any(abs(p - target) <= 0.01 * n + 1 for p in ok), (k, col)


def test_stratified_sample_rate_and_reproducibility(spark, folder, costed_pdf):
    sample = E.run_stratified_sample_by_model(spark, folder)
    rows = sample.collect()
    again = E.run_stratified_sample_by_model(spark, folder).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    kept = {}
    for r in rows:
        kept[_key(r["Model_Code"])] = kept.get(_key(r["Model_Code"]), 0) + 1
    sizes = costed_pdf.assign(k=costed_pdf["Model_Code"].map(_key)).groupby("k").size()
    for k, n in sizes.items():
        assert abs(kept.get(k, 0) - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1, k
    full = costed_rows(spark, folder)
    assert sample.exceptAll(full).count() == 0


def test_every_stratum_stays_near_its_share(spark):
    # 300 strata: by chance alone about one in 370 would be off
    rows = spark.range(300 * 400).selectExpr("id", "id % 300 AS k")
    for seed in range(4):
        kept = dict(E.stratified_sample(rows, "k", seed=seed).groupBy("k").count().collect())
        assert all(abs(kept.get(k, 0) - 40) <= 3 * math.sqrt(36) + 1 for k in range(300))
    few = rows.where("id < 900")
    assert 50 < E.stratified_sample(few, "k").count() < 130


def _kmeans_brute_force(xs, k=4):
    xs = sorted(xs)
    n = len(xs)
    centres = [xs[math.ceil(n * (2 * j + 1) / (2 * k)) - 1] for j in range(k)]
    assign = None
    while True:
        new_assign = []
        for x in xs:
            best = 0
            for j in range(1, k):
                if abs(x - centres[j]) < abs(x - centres[best]):
                    best = j
            new_assign.append(best)
        if new_assign == assign:
            break
        assign = new_assign
        for j in range(k):
            members = [x for x, a in zip(xs, assign) if a == j]
            if members:
                centres[j] = sum(members) / len(members)
    return centres


def test_option_price_segments_match_brute_force(spark, folder):
    rows = E.run_option_price_segments(spark, folder).collect()
    xs = [r["x"] for r in rows]
    centres = sorted(_kmeans_brute_force(xs))
    got = sorted({(r["segment"], round(r["centre"], 9)) for r in rows})
    assert [s for s, _ in got] == list(range(len(got)))
    assert [c for _, c in got] == [round(c, 9) for c in centres if any(abs(c - g) < 1e-9 for _, g in got)]
    for r in rows:
        nearest = min(range(len(centres)), key=lambda j: (abs(r["x"] - centres[j]), j))
        assert abs(r["centre"] - centres[nearest]) < 1e-9


def test_learned_cost_beats_flat_share(spark, folder):
    costed = costed_rows(spark, folder, keep_lookup=True)
    predictions, errors = E.learned_cost_estimate(costed, tables.vehicle_lines(spark, folder))
    row = errors.first()
    assert row["held_out_rows"] > 0
    assert row["model_mae"] <= 0.8 * row["flat_mae"]
    assert predictions.count() == costed.count()
    assert predictions.filter(F.col("predicted_cost").isNull() | (F.col("predicted_cost") < 0)).count() == 0
