"""Whitened embeddings: uncorrelated components of variance one, the strongest first.

Vectors are counted in steps of 1/64, so their sums are exact whatever the order they are added in.
Means and covariances are partial sums of each task, added up in a tree; only the covariance
itself, a square of the vectors' length, reaches the driver, where its eigenvectors are found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.common import cut, read_table
from panelmart.llm.eigen import leading_eigenpairs

COMPONENTS = 32
STEPS, OFFSET = 64, 1_000_000
#: Larger entries count as not finite: their sums would not fit in 64 bits.
LARGEST = 1e9
#: Partial sums added by one task.
FAN_IN = 32


def _usable(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and whole-number entries of the vectors of ``size`` finite entries; none for size 0."""
    if size == 0:
        return np.zeros(0, int), np.zeros((0, 0), int)
    rows = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size)
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    good = (np.abs(values) <= LARGEST).all(1)
    return rows[good], np.floor(STEPS * values[good]).astype(np.int64) + OFFSET


def _lists(values: np.ndarray) -> pa.Array:
    """One list per row of ``values``."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


@dataclass
class Centre:
    """How many vectors there are, and the exact sum of each dimension."""

    n: int
    sums: np.ndarray

    def shares(self, x: np.ndarray) -> np.ndarray:
        """x less the mean. The difference is taken in whole numbers, so no digits cancel."""
        return (x * self.n - self.sums) / self.n


def find_centre(vectors: DataFrame) -> Centre:
    """The centre of all usable vectors in the column ``embedding``.

    Vectors have the length that most of them share (of equally common ones the greatest).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[int, np.ndarray]] = {}
        for b in batches:
            column = b.column(0)
            for size in set(column.value_lengths().drop_null().to_pylist()) - {0}:
                _, x = _usable(column, size)
                n, sums = totals.get(size, (0, 0))
                totals[size] = n + len(x), sums + x.sum(0)
        if totals:
            yield pa.RecordBatch.from_pydict({
                "size": pa.array(list(totals), pa.int32()), "n": pa.array([n for n, _ in totals.values()], pa.int64()),
                "sums": pa.array([s.tolist() for _, s in totals.values()], pa.list_(pa.int64()))})

    parts = vectors.select("embedding").mapInArrow(run, "size int, n long, sums array<long>")
    rows = (parts.select("size", "n", F.posexplode("sums").alias("at", "value")).groupBy("size", "at")
            .agg(F.sum("n").alias("n"), F.sum("value").alias("value")).where("n > 0"))
    best = rows.where("at = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if best is None:
        return Centre(0, np.zeros(0, np.int64))
    sums = rows.where(F.col("size") == best["size"]).orderBy("at").select("value").collect()
    return Centre(best["n"], np.array([r["value"] for r in sums], np.int64))


def _covariance(vectors: DataFrame, centre: Centre, view: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Covariance of ``view`` of the centred vectors; ``size`` is the length of its result."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for b in batches:
            y = view(centre.shares(_usable(b.column(0), len(centre.sums))[1]))
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"products": _lists(total.reshape(1, -1))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, size * size))
        for b in batches:
            total += b.column(0).flatten().to_numpy().reshape(-1, size * size).sum(0)
        yield pa.RecordBatch.from_pydict({"products": _lists(total)})

    parts = cut(vectors.select("embedding").mapInArrow(products, "products array<double>"))
    while (tasks := parts.count()) > FAN_IN:
        parts = cut(parts.repartition(-(-tasks // FAN_IN)).mapInArrow(add, "products array<double>"))
    return sum((np.array(r["products"]) for r in parts.collect()), np.zeros(size * size)).reshape(size, size) / centre.n


@dataclass
class Whitening:
    """A fitted projection: apply it to the table it was fitted on or to any other."""

    centre: Centre
    projection: np.ndarray  # one column per component
    explained: np.ndarray  # share of each component in the whole variance
    identity_error: float  # how far the components' covariance is from the identity, at worst

    def apply(self, vectors: DataFrame, key: str = "vec_id") -> DataFrame:
        """``key``, deviation and the whitened vector of each usable row.

        deviation sums the squares of n * x - sum over all dimensions, exactly; it is null where it
        does not fit in 64 bits.
        """
        centre, projection = self.centre, self.projection

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                rows, x = _usable(b.column(1), len(centre.sums))
                apart = x * centre.n - centre.sums
                fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
                yield pa.RecordBatch.from_pydict({
                    key: b.column(0).take(pa.array(rows)), "deviation": pa.array((apart ** 2).sum(1), mask=~fits),
                    "whitened": _lists(centre.shares(x) @ projection)})

        rows = vectors.select(key, "embedding")
        return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, deviation long, whitened array<double>")


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on all vectors in the column ``embedding``.

    Vectors that are null or hold null, infinite or NaN entries are left out, here and when the result
    is applied, as are those of a length other than the most common one. Directions in which the
    vectors don't vary give no component, so equal vectors, or none, give none at all.
    """
    centre = find_centre(vectors)
    if centre.n == 0:
        return Whitening(centre, np.zeros((0, 0)), np.zeros(0), 0.0)
    covariance = _covariance(vectors, centre, lambda y: y, len(centre.sums))
    values, directions = leading_eigenpairs(covariance, components)
    projection = directions / np.sqrt(values)
    if not len(values):
        return Whitening(centre, projection, values, 0.0)
    check = _covariance(vectors, centre, lambda y: y @ projection, len(values))
    return Whitening(centre, projection, values / np.trace(covariance), float(np.abs(check - np.eye(len(values))).max()))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's components, one row each."""
    vectors = read_table(spark, tables_dir, "embeddings")
    fit = fit_whitening(vectors)
    shares = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return (fit.apply(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.centre.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error")))
