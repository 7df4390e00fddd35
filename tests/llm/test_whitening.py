"""Whitening against numpy's eigendecomposition, over vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from optcost.llm.whitening import add_direction, fit_whitening, to_fixed_point


def vectors(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id long, vector array<float>").select("id", to_fixed_point(F.col("vector")).alias("x"))


@pytest.mark.parametrize("scale", [1.0, 1e-6])
def test_rank_one_updates_with_equal_and_missing_directions(scale):
    rows = np.random.RandomState(1).randn(60, 12) * np.logspace(0, -5, 12) * scale
    rows[7] = rows[6]
    rows[8] = 0
    rows[:, 4] = 0
    rows = np.concatenate([rows, scale * np.eye(12)[:3]])
    values, basis = np.zeros(12), np.eye(12)
    for row in rows:
        values, basis = add_direction(values, basis, row)
    whole = rows.T @ rows
    assert np.allclose(basis.T @ basis, np.eye(12), atol=1e-12)
    assert np.allclose(basis @ np.diag(values) @ basis.T, whole, atol=1e-12 * scale**2, rtol=0)


def test_whitening_matches_numpy(spark):
    rows = np.random.RandomState(2).randn(700, 9) @ np.random.RandomState(3).randn(9, 9) * 3
    rows[100:400] = rows[5]  # a third of the rows are copies
    table = vectors(spark, [None, [], [None] * 9, [float("nan")] * 9, [float("inf")] * 9, *rows.tolist()]).repartition(40)
    model = fit_whitening(table, "x", components=4)
    x = np.floor(rows.astype(np.float32).astype(float) * 64).astype(int) + 1_000_000
    centred = x - x.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    found = sorted(table.where("x IS NOT NULL").select("id", model.apply("x").alias("p")).collect())
    got = np.array([r["p"]["whitened"] for r in found])
    assert model.n == len(found) == 700
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(model.explained, variances[::-1][:4] / variances.sum())
    assert model.identity_error < 1e-10
    assert [r["p"]["deviation"] for r in found] == [int(d) for d in ((700 * x - x.sum(0)) ** 2).sum(1)]


def test_flat_directions_and_no_vectors(spark):
    table = vectors(spark, [[1.0, 2.0, 0.0], [2.0, 4.0, 0.0], [3.0, 6.0, 0.0]])
    assert fit_whitening(table, "x").axes.shape == (3, 1)
    assert fit_whitening(table.where("id = 1"), "x").axes.shape == (3, 0)
    assert fit_whitening(table.where("id < 0"), "x") is None
    with pytest.raises(ValueError, match="length"):
        fit_whitening(vectors(spark, [[1.0], [1.0, 2.0]]), "x")
