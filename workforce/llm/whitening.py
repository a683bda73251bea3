"""Whitened embeddings: uncorrelated components of unit variance.

Every task keeps the spectrum of the vectors it has seen and updates it with each new one:
a vector changes the covariance by one centred rank-one term, whose new eigenvalues are the
roots of a secular equation. Spectra of different tasks are combined by the same updates.
One pass over all vectors then refines the result to double precision.
"""

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.storage import stored

# Entries are rounded down to whole steps, so that sums over any number of vectors are exact.
STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 32
# Spectra combined by one task.
_FAN_IN = 16
_HALVINGS = 40
# Smaller eigenvalues, as a share of the largest, are rounding noise: such directions have no spread.
_NOISE = 1e-12


def updated(values: np.ndarray, vectors: np.ndarray, step: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors after adding ``weight * step step'`` to a symmetric matrix."""
    z = step @ vectors
    size = max(abs(values[-1]), weight * (z @ z))
    if not weight * (z @ z) > 0:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    # Deflation: among equal eigenvalues any basis will do, so all but one direction can avoid the step.
    edges = np.concatenate(([0], np.flatnonzero(np.diff(values) > 1e-14 * size) + 1, [len(values)]))
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        if high - low > 1:
            length = np.copysign(np.linalg.norm(z[low:high]), z[high - 1])
            if length:
                mirror = z[low:high] / length
                mirror[-1] += 1
                basis = vectors[:, low:high]
                vectors[:, low:high] = basis - np.outer(basis @ mirror, mirror * (2 / (mirror @ mirror)))
                z[low:high] = 0
                z[high - 1] = -length
    moved = np.flatnonzero(weight * z * z > 1e-16 * size)
    if not len(moved):
        return values, vectors
    d, w = values[moved], weight * z[moved] ** 2
    # Each root of 1 + sum(w / (d - root)) lies between two neighbouring old eigenvalues.
    gaps = np.append(np.diff(d), w.sum())
    apart = d[:, None] - d[None, :]
    shift, part, terms = gaps / 2, gaps / 2, np.empty_like(apart)
    for _ in range(_HALVINGS):
        np.reciprocal(np.subtract(apart, shift, out=terms), out=terms)
        part /= 2
        shift -= np.copysign(part, 1 + w @ terms)
    between = apart - shift
    # The step whose exact roots these are gives eigenvectors at right angles, however close the roots lie.
    ratio = between / np.where(np.eye(len(d), dtype=bool), 1, apart)
    exact = np.sqrt(np.abs(ratio.prod(1))) * np.sign(z[moved])
    turned = exact[:, None] / between
    vectors[:, moved] = vectors[:, moved] @ (turned / np.linalg.norm(turned, axis=0))
    values[moved] = d + shift
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Count, exact sums and scatter (as eigenvalues and eigenvectors) of the vectors seen."""

    def __init__(self, size: int):
        self.count, self.sums = 0, np.zeros(size, np.int64)
        self.mean, self.values, self.vectors = np.zeros(size), np.zeros(size), np.eye(size)

    def add(self, x: np.ndarray) -> None:
        apart = x - self.mean
        self.values, self.vectors = updated(self.values, self.vectors, apart, self.count / (self.count + 1))
        self.count += 1
        self.mean += apart / self.count

    def combine(self, other: "Spectrum") -> "Spectrum":
        """Add the other's directions one by one, then the one between the two means."""
        if self.count < other.count:
            return other.combine(self)
        apart = other.mean - self.mean
        for value, direction in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.values, self.vectors = updated(self.values, self.vectors, direction, value)
        count = self.count + other.count
        self.values, self.vectors = updated(self.values, self.vectors, apart, self.count * other.count / count)
        self.mean += apart * (other.count / count)
        self.count, self.sums = count, self.sums + other.sums
        return self


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _combined(df: DataFrame, each, combine):
    """What the tasks make of their batches of ``df``, combined on the executors, few at a time."""

    def run(batches):
        found = None
        for batch in batches:
            if batch.num_rows:
                found = each(found, batch)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(found)], pa.binary())], names=["part"])

    parts = stored(df.mapInArrow(run, "part binary"), "spectra").rdd.map(lambda row: pickle.loads(row[0]))
    tasks, depth = parts.getNumPartitions(), 1
    while _FAN_IN**depth < tasks:
        depth += 1
    return parts.treeReduce(combine, depth)


def _scatter(of_batch):
    """Sums of all products of two columns, over the rows that ``of_batch`` makes of a batch."""

    def each(found, batch):
        rows = of_batch(batch)
        return rows.T @ rows if found is None else found + rows.T @ rows

    return each


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten vectors of whole numbers: ``id`` and ``x``, an array of long without nulls, all of one length.

    Returns for each row ``id``, ``n`` (the number of rows), ``deviation`` (the sum over all
    dimensions of ``(n * x - sum)`` squared, exact; null beyond a long), ``whitened`` and
    ``explained`` (a value for each component and its share of the variance, by falling
    variance) and ``identity_error`` (how far the covariance of all whitened values is from
    the identity). Directions without spread are no components, so equal vectors have none.
    """
    size = vectors.select(F.size("x")).first()
    if size is None or size[0] == 0:
        empty = "id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
        return vectors.sparkSession.createDataFrame([], empty)
    size = size[0]

    def fit(spectrum, batch):
        spectrum = spectrum or Spectrum(size)
        rows = _rows(batch.column(0))
        spectrum.sums += rows.sum(0)
        for x in rows:
            spectrum.add(x)
        return spectrum

    spectrum = _combined(vectors.select("x"), fit, lambda a, b: a.combine(b))
    n, sums = spectrum.count, spectrum.sums
    basis = np.linalg.qr(spectrum.vectors[:, ::-1])[0]

    def centred(batch, column=0):
        return (_rows(batch.column(column)) * n - sums) / n

    # Rayleigh-Ritz: within the span found so far, the exact covariance gives the exact components.
    inside = _combined(vectors.select("x"), _scatter(lambda batch: centred(batch) @ basis), np.add) / n
    values, turn = np.linalg.eigh(inside)
    values, axes = values[::-1], basis @ turn[:, ::-1]
    count = min(components, int((values > _NOISE * max(values[0], 0)).sum()))
    projection = axes[:, :count] / np.sqrt(values[:count])

    def project(batches):
        for batch in batches:
            away = _rows(batch.column(1)) * n - sums
            # Whole-number sums wrap around, so they are right wherever the result fits.
            fits = (away.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-12)
            white = away / n @ projection
            columns = [pa.array((away * away).sum(1), mask=~fits), pa.array(list(white), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "deviation", "whitened"])

    id_type = vectors.schema["id"].dataType.simpleString()
    result = stored(vectors.select("id", "x").mapInArrow(project, f"id {id_type}, deviation long, whitened array<double>"), "whitened")
    error = 0.0
    if count:
        spread = _combined(result.select("whitened"), _scatter(lambda batch: np.column_stack((np.ones(batch.num_rows), _rows(batch.column(0))))), np.add) / n
        error = float(np.abs(spread[1:, 1:] - np.outer(spread[0, 1:], spread[0, 1:]) - np.eye(count)).max())
    shares = [float(v) for v in values[:count] / values.sum()] if count else []
    return result.select(
        "id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.lit(shares).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error")
    )


def in_steps(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Embeddings as vectors of whole numbers, ready for :func:`whitened`.

    Leaves out vectors that are null or hold null or non-finite entries, vectors of another
    length than most, and those with entries that no long can hold in steps.
    """
    entries = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("c"))
    usable = entries.filter(F.forall("c", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**56)))
    usual = usable.groupBy(F.size("c").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    usable = usable.filter(F.size("c") == (usual["size"] if usual else 0))
    return usable.select("id", F.transform("c", lambda c: F.floor(c * STEPS) + OFFSET).alias("x"))


def embedding_components(spark, sf_dir: str) -> DataFrame:
    """One row for each vector of the ``embeddings`` table and each of its first 32 whitened components."""
    found = whitened(in_steps(spark.read.parquet(f"{sf_dir}/embeddings.parquet")))
    values = F.arrays_zip("whitened", "explained")
    rows = found.select("id", "n", "deviation", "identity_error", F.posexplode(values).alias("at", "value"))
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), "n", "deviation",
        F.col("value.whitened").alias("whitened"), F.col("value.explained").alias("explained"), "identity_error",
    )
