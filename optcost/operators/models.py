"""Small statistical models fitted with Spark aggregations.

* ``kmeans_1d``: one-dimensional k-means (Lloyd's iterations).  Each
  iteration is one aggregation over the points; only the k centres go
  through the driver.
* ``fit_cost_ratio``: a cost-to-price ratio per group, as a candidate for the
  flat fallback share.
* ``HierarchicalCostModel``: material cost learned as the mean label of the
  most specific key seen in training (option and model, then option and
  platform, then option), else a fitted cost-to-price ratio times price.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optcost.operators.joins import broadcast_if_small


def _assign(x: F.Column, centres: Sequence[float]) -> F.Column:
    """Index of the nearest centre; a tie goes to the lower centre (smaller value, then index)."""
    order = sorted(range(len(centres)), key=lambda i: (centres[i], i))
    best = F.lit(order[0])
    best_d = F.abs(x - F.lit(float(centres[order[0]])))
    for i in order[1:]:
        d = F.abs(x - F.lit(float(centres[i])))
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def kmeans_1d(
    points: DataFrame,
    x: str,
    initial: Sequence[float],
) -> tuple[list[float], DataFrame]:
    """Lloyd's k-means on column ``x`` from ``initial`` centres, until no point changes cluster.

    An empty cluster keeps its centre.  Each iteration is one aggregation:
    it assigns the points to the current centres, averages every cluster,
    and counts the points whose cluster differs from the previous
    iteration's; when none does, the centres are final.  Centres that come
    back without settling, which rounding could cause, raise an error.
    Returns the final centres and ``points`` with ``cluster`` (index into the centres).
    """
    centres = [float(c) for c in initial]
    previous: list[float] | None = None
    tried: set[tuple[float, ...]] = set()
    while True:
        current = _assign(F.col(x), centres)
        changed = F.lit(0) if previous is None else (current != _assign(F.col(x), previous)).cast("int")
        rows = (
            points.select(current.alias("_c"), F.col(x).alias("_x"), changed.alias("_moved"))
            .groupBy("_c")
            .agg(F.avg("_x").alias("_m"), F.sum("_moved").alias("_moved"))
            .collect()
        )
        if previous is not None and sum(int(r["_moved"]) for r in rows) == 0:
            break
        if tuple(centres) in tried:
            raise ArithmeticError(f"k-means does not settle: centres {centres} came back")
        tried.add(tuple(centres))
        new = list(centres)
        for r in rows:
            new[int(r["_c"])] = float(r["_m"])
        previous, centres = centres, new
    return centres, points.withColumn("cluster", _assign(F.col(x), centres))


def quantile_positions(n: int, k: int) -> list[int]:
    """1-based positions ceil(n * (2j + 1) / (2k)) for j = 0..k-1: the middles of k equal slices."""
    return [max(1, math.ceil(n * (2 * j + 1) / (2 * k))) for j in range(k)]


def fit_cost_ratio(rows: DataFrame, group: Sequence[str], cost: str, price: str, fallback_ratio: float) -> DataFrame:
    """Per group: lines, ratio = sum(cost) / sum(price), and the relative error of the flat ratio."""
    err = F.abs(F.lit(float(fallback_ratio)) * F.col(price) - F.col(cost))
    agg = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(cost).alias("_cost"),
        F.sum(price).alias("_price"),
        F.sum(err).alias("_err"),
    )
    return agg.select(
        *group,
        "lines",
        (F.col("_cost") / F.col("_price")).alias("ratio"),
        F.when(F.col("_cost") != 0, F.col("_err") / F.col("_cost")).alias("fallback_error"),
    )


@dataclass
class HierarchicalCostModel:
    """Mean material cost per key, backing off from specific keys to a global cost-to-price ratio."""

    levels: list[tuple[list[str], DataFrame]]
    global_ratio: float

    @classmethod
    def fit(cls, train: DataFrame, levels: Sequence[Sequence[str]], label: str, price: str) -> "HierarchicalCostModel":
        fitted = []
        for i, keys in enumerate(levels):
            means = train.groupBy(*keys).agg(F.avg(label).alias(f"_mean_{i}"))
            fitted.append((list(keys), means))
        tot = train.agg(F.sum(label).alias("l"), F.sum(price).alias("p")).first()
        ratio = float(tot["l"]) / float(tot["p"]) if tot["p"] else 0.0
        return cls(fitted, ratio)

    def predict(self, rows: DataFrame, price: str, out: str) -> DataFrame:
        cols = rows.columns
        current = rows
        means = []
        for i, (keys, table) in enumerate(self.levels):
            right = table.select(*[F.col(k).alias(f"_k{i}_{k}") for k in keys], F.col(f"_mean_{i}"))
            cond = None
            for k in keys:
                c = F.col(k).eqNullSafe(F.col(f"_k{i}_{k}"))
                cond = c if cond is None else cond & c
            current = current.join(broadcast_if_small(right), cond, "left").drop(*[f"_k{i}_{k}" for k in keys])
            means.append(F.col(f"_mean_{i}"))
        guess = F.coalesce(*means, F.col(price) * F.lit(self.global_ratio))
        clean = F.greatest(F.coalesce(guess, F.lit(0.0)), F.lit(0.0))
        return current.select(*cols, clean.alias(out))
