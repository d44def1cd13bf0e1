"""Whitening vectors by an eigendecomposition that grows vector by vector.

Every task keeps the eigenvalues and eigenvectors of the scatter of its vectors.  A
further vector adds a product of one direction with itself; what that does to the
eigenvalues follows from the secular equation, and eigenvalues that the direction
doesn't touch stay as they are.  Two tasks' results are combined in the same way, by
adding the eigenvectors of one to the other.  A last pass over the vectors measures
their covariance within the basis found so far and turns the basis accordingly, which
brings it to full precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.session import materialize

#: Distinct vectors per task, and spectra that are combined at a time.
SHARD_ROWS = 2048
FAN_IN = 16
#: Steps towards the roots of the secular equation.
STEPS = 8
#: Shares of the largest eigenvalue below which values are equal or nothing.
EQUAL = 1e-14


def _apart(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, tolerance: float) -> None:
    """Turn the vectors of equal eigenvalues so that the direction meets only the last of them."""
    for i in np.flatnonzero(np.diff(values) <= tolerance):
        length = np.hypot(z[i], z[i + 1])
        if z[i] and length:
            cosine, sine = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[cosine, sine], [-sine, cosine]])
            z[i], z[i + 1] = 0.0, length


def add_direction(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors after adding ``weight`` times the direction's outer product."""
    z, vectors = direction @ vectors, vectors.copy()
    added = weight * (z @ z)
    tolerance = EQUAL * max(added, values[-1])
    if not added > 0:
        return values, vectors
    _apart(values, vectors, z, tolerance)
    moved = np.flatnonzero(weight * z * z > tolerance * EQUAL)
    old, z = values[moved], z[moved]
    # Each new eigenvalue lies between two old ones; ``shift`` is how far above the lower.
    # Every step solves the equation with the two terms next to the root as they are and
    # all others as a constant and a slope.
    distance = old - old[:, None]
    weights = weight * z * z
    width = np.diff(np.append(old, old[-1] + weights.sum()))
    upper = np.append(weights[1:], 0.0)
    low, high, shift = np.zeros(len(old)), width, width / 2
    for _ in range(STEPS):
        inverse = 1 / (distance - shift[:, None])
        value, slope = 1 + inverse @ weights, (inverse * inverse) @ weights
        low, high = np.where(value < 0, shift, low), np.where(value < 0, high, shift)
        below, above = -shift, width - shift
        near = shift <= width / 2
        near[-1] = True
        c = value - np.where(near, above * slope - width * weights / below**2, below * slope + width * upper / above**2)
        a, b = (below + above) * value - below * above * slope, below * above * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            shift = shift + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        shift = np.clip(shift, low, high)
        shift = np.where((shift > 0) & (shift < width), shift, (low + high) / 2)
    gap = distance - shift[:, None]
    # The direction for which these eigenvalues are exact; it keeps the vectors orthogonal.
    ratio = -gap / np.where(np.eye(len(old), dtype=bool), 1.0, -distance)
    exact = np.sqrt(np.abs(ratio.prod(axis=0))) * np.where(z < 0, -1.0, 1.0)
    turned = exact / gap
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    vectors[:, moved] = vectors[:, moved] @ turned.T
    values = values.copy()
    values[moved] = old + shift
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, sums and eigendecomposed scatter of some vectors of whole numbers."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector."""
        if self.n:
            self._move(vector - self.sums / self.n, self.n / (self.n + 1))
        self.n += 1
        self.sums = self.sums + vector

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum."""
        if self.n and other.n:
            self._move(other.sums / other.n - self.sums / self.n, self.n * other.n / (self.n + other.n))
        for value, vector in zip(other.values, other.vectors.T):
            self._move(vector, value)
        self.n += other.n
        self.sums = self.sums + other.sums

    def _move(self, direction: np.ndarray, weight: float) -> None:
        if weight > 0:
            self.values, self.vectors = add_direction(self.values, self.vectors, direction, weight)


_SPECTRUM = "shard long, n long, sums array<long>, values array<double>, vectors array<double>"


def _as_row(shard: int, spectrum: Spectrum) -> pd.DataFrame:
    return pd.DataFrame({"shard": [shard], "n": [spectrum.n], "sums": [spectrum.sums], "values": [spectrum.values], "vectors": [spectrum.vectors.ravel()]})


def _from_row(row) -> Spectrum:
    values = np.asarray(row.values_, float)
    return Spectrum(int(row.n), np.asarray(row.sums, np.int64), values, np.asarray(row.vectors, float).reshape(len(values), len(values)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _spectrum(distinct: DataFrame, n_vectors: int, size: int) -> Spectrum:
    """The spectrum of all distinct vectors, combined over as many levels as it takes."""
    shards = -(-n_vectors // SHARD_ROWS)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, shard = Spectrum.empty(size), None
        for batch in batches:
            for vector in _matrix(batch.column(0), size):
                spectrum.add(vector)
            shard = batch.column(1)[0].as_py() if batch.num_rows else shard
        if spectrum.n:
            yield pa.RecordBatch.from_pandas(_as_row(shard, spectrum), preserve_index=False)

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        spectra = [_from_row(row) for row in rows.rename(columns={"values": "values_"}).sort_values("shard").itertuples()]
        for other in spectra[1:]:
            spectra[0].merge(other)
        return _as_row(int(rows["shard"].min()) // FAN_IN, spectra[0])

    found = distinct.repartition(shards, "vector").select("vector", F.spark_partition_id().cast("long").alias("shard")).mapInArrow(grow, _SPECTRUM)
    while shards > 1:
        found = found.groupBy(F.floor(F.col("shard") / FAN_IN)).applyInPandas(combine, _SPECTRUM)
        shards = -(-shards // FAN_IN)
    return _from_row(found.withColumnRenamed("values", "values_").first())


def _covariance(distinct: DataFrame, mean: np.ndarray, n: int, basis: np.ndarray) -> np.ndarray:
    """The covariance of the vectors' coordinates in ``basis``, centred before multiplying."""
    size, width = basis.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            coordinates = (_matrix(batch.column(0), size) - mean) @ basis
            total += coordinates.T @ coordinates
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "total"])

    rows = distinct.select("vector").mapInArrow(add_up, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect()
    covariance = np.zeros(width * width)
    for cell, total in rows:
        covariance[cell] = total / n
    return covariance.reshape(width, width)


@dataclass(frozen=True)
class Whitening:
    """What to take off a vector and how to turn and scale it.

    ``components`` has a column per component, by falling eigenvalue in ``variances``;
    ``total`` is the variance of all.  ``identity_error`` is how far the whitened
    vectors' covariance is from the identity.
    """

    scale: int
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def whole_vectors(vectors: DataFrame, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) with components as ``floor(scale * x)``, of all vectors without gaps."""
    vector = F.col(vector_column).cast("array<double>")
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(usable).select(F.col(id_column).alias("id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"))


def fit_whitening(vectors: DataFrame, n_components: int = 4, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> Whitening | None:
    """Learn a whitening from all distinct vectors, or None if there are none.

    Components count as ``floor(scale * x)``.  Vectors that are null, empty or hold a
    null or non-finite component take no part, nor do those of another length than
    most (of equally frequent lengths, the longest counts).  Equal vectors count once.
    There are at most ``n_components`` components, and none without variance.
    """
    distinct = materialize(whole_vectors(vectors, scale, id_column, vector_column).select("vector").distinct(), "distinct-vectors")
    frequent = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if frequent is None:
        return None
    size, n = frequent
    distinct = distinct.where(F.size("vector") == size)
    spectrum = _spectrum(distinct, n, size)
    mean = spectrum.sums / n
    basis = np.linalg.qr(spectrum.vectors)[0]
    within = _covariance(distinct, mean, n, basis)
    variances, turn = np.linalg.eigh(within)
    order = np.argsort(-variances)[:n_components]
    order = order[variances[order] > size * EQUAL * max(variances.max(), 1e-300)]
    components = basis @ turn[:, order]
    whitened = _covariance(distinct, mean, n, components / np.sqrt(variances[order])) if len(order) else np.zeros((0, 0))
    error = float(np.abs(whitened - np.eye(len(order))).max(initial=0.0))
    return Whitening(scale, n, spectrum.sums, components, variances[order], float(np.trace(within)), error)


def whiten(vectors: DataFrame, model: Whitening | None, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector and component: (id, component, n, deviation, whitened, explained, identity_error).

    ``deviation`` is the sum of squares of ``n`` times the vector less the sum of all
    ``n`` distinct ones, null where 64 bits don't hold it.  ``whitened`` is the vector's
    coordinate in units of the component's standard deviation, ``explained`` the share
    of all variance that lies along the component.

    Repeated rows and ids keep a row each.  See ``fit_whitening`` for the vectors that
    are left out; without any model there are no rows.  Other columns are left out.
    """
    kinds = {"component": T.IntegerType(), "n": T.LongType(), "deviation": T.LongType(), "whitened": T.DoubleType(), "explained": T.DoubleType(), "identity_error": T.DoubleType()}
    schema = T.StructType([vectors.select(id_column).schema[0], *[T.StructField(k, v) for k, v in kinds.items()]])
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, width = model.components.shape
    mean, turn = model.sums / model.n, model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch.column(1), size)
            off = model.n * whole - model.sums
            too_large = (off.astype(float) ** 2).sum(axis=1) > 9.2e18
            deviation = pa.array((off * off).sum(axis=1), mask=too_large)
            row = pa.array(np.repeat(np.arange(len(whole)), width))
            per_row = lambda values: pa.array(np.tile(values, len(whole)))
            columns = [per_row(np.arange(1, width + 1, dtype=np.int32)), pa.array(np.full(len(row), model.n)), deviation.take(row), pa.array(((whole - mean) @ turn).ravel())]
            columns += [per_row(model.variances / model.total), pa.array(np.full(len(row), model.identity_error))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), *columns], schema.names)

    return whole_vectors(vectors, model.scale, id_column, vector_column).where(F.size("vector") == size).mapInArrow(project, schema)
