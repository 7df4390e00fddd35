"""Whiten vectors: project them on the main axes of their covariance, each scaled to variance one."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optcost.session import stage

BLOCK = 4096  # vectors that are reduced to their triangular factor at a time
MERGE = 32  # spectra that one task combines
_SAME = 1e-13  # relative difference below which eigenvalues count as equal


def to_fixed_point(vector: Column, per_unit: int = 64, offset: int = 1_000_000) -> Column:
    """Entries times ``per_unit``, rounded down, plus ``offset``; null for vectors that are null, empty or hold null, NaN or infinity."""
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * per_unit).cast("long") + offset)
    return F.when(sound & (F.size(vector) > 0), whole)


def _unequal(values: np.ndarray, basis: np.ndarray, z: np.ndarray, least: float) -> None:
    """Turn the axes of equal eigenvalues (ascending) so that only one of them has a part of ``z``."""
    for i in np.flatnonzero(np.diff(values) <= least):
        size = np.hypot(z[i], z[i + 1])
        if size:
            c, s = z[i + 1] / size, z[i] / size
            basis[:, [i, i + 1]] = basis[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, size


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles[j] - root[i]`` for all roots of 1 + sum(weights / (poles - x)) = 0; one lies above each pole."""
    gaps = np.append(np.diff(poles), weights.sum())
    apart = poles - poles[:, None]  # row i: all poles, seen from pole i
    # Measure each root from the nearer one of the two poles around it, so that small distances stay exact.
    upper = 1 + (weights / (apart - gaps[:, None] / 2)).sum(1) < 0
    upper[-1] = False
    apart = np.where(upper[:, None], apart - gaps[:, None], apart)
    low, high = np.where(upper, -gaps / 2, 0.0), np.where(upper, 0.0, gaps / 2)
    high[-1] = gaps[-1]
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 + (weights / (apart - middle[:, None])).sum(1) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return apart - ((low + high) / 2)[:, None]


def add_direction(values: np.ndarray, basis: np.ndarray, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``basis @ diag(values) @ basis.T + outer(direction, direction)``."""
    z = basis.T @ direction
    scale = max(values[-1], z @ z)
    if not scale:
        return values, basis
    basis = basis.copy()
    _unequal(values, basis, z, _SAME * scale)
    live = np.abs(z) > _SAME * np.sqrt(scale)
    poles, weights = values[live], z[live] ** 2
    if not len(poles):
        return values, basis
    distances = _secular_roots(poles, weights)
    # The parts of the direction for which these roots are exact keep the new vectors at right angles.
    others = poles[:, None] - poles
    np.fill_diagonal(others, 1.0)
    ratios = -distances / np.where(np.eye(len(poles), dtype=bool), 1.0, -others.T)
    exact = np.sqrt(np.abs(np.prod(ratios, axis=0)))
    vectors = np.copysign(exact, z[live]) / distances
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    values = values.copy()
    values[live] = poles - np.diag(distances)
    basis[:, live] = basis[:, live] @ vectors.T
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


def _matrix(vectors: pa.Array, dtype: type) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(vectors), -1)


def _centred(vectors: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole-number vectors minus their mean, without rounding before the subtraction."""
    return (n * _matrix(vectors, np.int64) - sums) / n


def _spectrum(values: np.ndarray, basis: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([values.tolist()]), pa.array([basis.ravel().tolist()])], ["values", "basis"])


def _combined(spectra) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of a sum of matrices from their own, one axis at a time."""
    values, basis = next(spectra)
    for others, axes in spectra:
        for value, axis in zip(others, axes.T):
            values, basis = add_direction(values, basis, np.sqrt(max(value, 0.0)) * axis)
    return values, basis


def _partition_spectra(n: int, sums: np.ndarray):
    """For mapInArrow over (x): the spectrum of each partition's scatter around the common mean."""

    def run(batches):
        values, basis = np.zeros(len(sums)), np.eye(len(sums))
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                # The triangular factor of a block has the block's own scatter in as many rows as there are dimensions.
                for row in np.linalg.qr(_centred(batch["x"][at : at + BLOCK], n, sums), mode="r"):
                    values, basis = add_direction(values, basis, row)
        yield _spectrum(values, basis)

    return run


def _merge_spectra(part: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """For applyInArrow over the spectra of one ``part``."""
    pairs = zip(_matrix(table["values"].combine_chunks(), float), _matrix(table["basis"].combine_chunks(), float))
    values, basis = _combined((v, b.reshape(len(v), -1)) for v, b in pairs)
    return pa.Table.from_batches([_spectrum(values, basis)]).add_column(0, "part", pa.array([part[0].as_py()], pa.int32()))


def _scatter(rows: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of all vectors' places along ``axes``, by one pass over them."""

    def run(batches):
        total = np.zeros((axes.shape[1], axes.shape[1]))
        for batch in batches:
            places = _centred(batch["x"], n, sums) @ axes
            total += places.T @ places
        yield pa.record_batch([pa.array([total.ravel().tolist()])], ["cells"])

    cells = rows.mapInArrow(run, "cells array<double>").select(F.posexplode("cells").alias("at", "value"))
    found = np.array([r["value"] for r in cells.groupBy("at").agg(F.sum("value").alias("value")).sort("at").collect()])
    return found.reshape(axes.shape[1], -1) / n


@dataclass
class Whitening:
    """Axes (columns) of unit length by falling variance, and what they were fitted on."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray  # share of each axis in the whole variance
    identity_error: float = 0.0  # largest departure of the whitened vectors' covariance from the identity

    def apply(self, x: str) -> Column:
        """For a column of whole-number vectors: struct of ``deviation`` and ``whitened``.

        ``deviation`` is the sum of (n * x - sums) squared, exact, or null
        where it does not fit a long.
        """
        n, sums, scaled = self.n, self.sums, self.axes / np.sqrt(self.variances)

        @F.arrow_udf("struct<deviation:long,whitened:array<double>>")
        def place(vectors: pa.Array) -> pa.Array:
            apart = n * _matrix(vectors, np.int64) - sums
            too_large = (apart.astype(float) ** 2).sum(1) >= 2.0**62
            places = (apart / n) @ scaled
            whitened = pa.ListArray.from_arrays(np.arange(len(places) + 1, dtype=np.int32) * places.shape[1], places.ravel())
            return pa.StructArray.from_arrays([pa.array((apart**2).sum(1), mask=too_large), whitened], ["deviation", "whitened"])

        return place(F.col(x))


def fit_whitening(vectors: DataFrame, x: str, components: int = 32) -> Whitening | None:
    """Learn a whitening from the column ``x`` of whole-number vectors of one length (see :func:`to_fixed_point`).

    Every partition takes in its vectors, centred on the common mean, by
    rank-one updates of an eigendecomposition; the partitions' spectra are
    merged by further such updates, 32 to a task.  The axes found are then
    refined on the covariance measured along them in one more pass.  Memory
    and what reaches the driver depend on the dimensions only.

    Null vectors are left out.  Axes without variance cannot be scaled and
    are dropped, so there may be fewer than ``components``.  Without vectors
    the result is None.
    """
    rows = vectors.select(F.col(x).alias("x")).where("x IS NOT NULL")
    entries = rows.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("sum"), F.count("*").alias("n"))
    totals = entries.sort("at").collect()
    if not totals:
        return None
    n, sums = totals[0]["n"], np.array([r["sum"] for r in totals])
    if any(r["n"] != n for r in totals):
        raise ValueError("the vectors differ in length")

    kind = "values array<double>, basis array<double>"
    spectra = stage(rows.mapInArrow(_partition_spectra(n, sums), kind).withColumn("part", F.spark_partition_id()), "spectra")
    while spectra.count() > 1:
        group = F.floor(F.col("part") / MERGE).cast("int").alias("part")
        merged = spectra.select(group, "values", "basis").groupBy("part").applyInArrow(_merge_spectra, f"part int, {kind}")
        spectra = stage(merged, "spectra")
    first = spectra.first()
    basis, _ = np.linalg.qr(np.array(first["basis"]).reshape(len(sums), -1))

    variances, turn = np.linalg.eigh(_scatter(rows, n, sums, basis))
    variances, axes = variances[::-1], (basis @ turn)[:, ::-1]
    kept = min(components, int((variances > 1e-12 * variances[0]).sum())) if variances[0] > 0 else 0
    total = variances.sum()
    found = Whitening(n, sums, axes[:, :kept], variances[:kept], variances[:kept] / total)
    if kept:
        whitened = _scatter(rows, n, sums, found.axes / np.sqrt(found.variances))
        found.identity_error = float(np.abs(whitened - np.eye(kept)).max())
    return found
