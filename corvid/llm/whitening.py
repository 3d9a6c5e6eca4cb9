"""Whiten embeddings: project them on their principal components and scale each to variance one."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.texts import small_batches
from corvid.llm.vectors import matrix, read_embeddings, whole_vectors
from corvid.session import shared_dir

EXACT = "decimal(38,0)"
# Components with less than this share of the variance are rounding errors of none.
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """What :func:`with_whitened` applies; ``explained`` is each component's share of the variance.

    ``identity_error`` is the largest entry by which the covariance of the
    whitened vectors, measured on them, differs from the identity matrix.
    """

    n: int
    centre: np.ndarray  # the whole number nearest to each dimension's mean
    rest: np.ndarray  # n times what the mean has beyond it
    projection: np.ndarray
    explained: list[float | None]
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre) - self.rest / max(self.n, 1)) @ self.projection


def square_sums(values: np.ndarray) -> list[int]:
    """The exact sum of squares of each row of whole numbers."""
    bound = int(np.abs(values).max(initial=0)) ** 2 * max(values.shape[1], 1)
    exact = values.astype(np.float64 if bound < 2**53 else np.int64 if bound < 2**63 else object)
    return [int(s) for s in (exact * exact).sum(1)]


def totals(vectors: DataFrame, measure: Callable[[np.ndarray], list], kind: str) -> list:
    """The sum over all vectors of each number that ``measure`` gives for a matrix of some of them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: list | None = None
        for batch in batches:
            found = measure(matrix(batch.column(0)))
            sums = [a + b for a, b in zip(sums, found)] if sums else found
        if sums:
            value = pa.decimal128(38, 0) if kind == EXACT else pa.float64()
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums, value)], ["place", "total"])

    rows = vectors.select("x").mapInArrow(partial, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return [row["total"] for row in rows.orderBy("place").collect()]


def covariance(n: int, sums: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix from exact sums, by polarisation.

    ``squares`` holds the sum of squares of each dimension, then of the sum
    of each pair of dimensions. A pair's covariance is half of what the
    variance of its sum has beyond the two variances.
    """
    dims = len(sums)
    own = [n * q - s * s for q, s in zip(squares, sums)]
    pairs = iter(squares[dims:])
    out = np.zeros((dims, dims))
    for a in range(dims):
        out[a, a] = own[a] / n**2
        for b in range(a + 1, dims):
            both = n * next(pairs) - (sums[a] + sums[b]) ** 2
            out[a, b] = out[b, a] = (both - own[a] - own[b]) / (2 * n**2)
    return out


def fit(vectors: DataFrame, components: int = 16) -> Whitening:
    """Principal components of the distinct vectors in the column ``x`` (equally long arrays of whole numbers).

    Copies of a vector meet in partial aggregation, however many there are.
    The distinct ones are written to the shared folder and read three times:
    for the means, for the squares of centred values, and to measure the
    result. Vectors are centred on whole numbers and what the means have
    beyond those is taken off exactly, so covariances have no rounding error
    before the last division. What reaches the Spark driver depends on the
    number of dimensions only.

    Without vectors there are no components. A component without variance
    whitens to NaN.
    """
    spark = vectors.sparkSession
    small_batches(spark)
    folder = f"{shared_dir(spark)}/whitening-{uuid.uuid4().hex}"
    vectors.select("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    n = distinct.count()
    sums = [int(s) for s in totals(distinct, lambda x: x.sum(0).tolist(), EXACT)]
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)

    def squares(x: np.ndarray) -> list[int]:
        values = np.ascontiguousarray((x - centre).T)
        pairs = [square_sums(values[a] + values[a + 1 :]) for a in range(len(values))]
        return sum(pairs, square_sums(values))

    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    matrix_ = covariance(n, rest, [int(q) for q in totals(distinct, squares, EXACT)]) if n else np.zeros((0, 0))
    values, axes = np.linalg.eigh(matrix_)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(matrix_))
    varied = values > NO_VARIANCE * trace
    projection = axes / np.sqrt(np.where(varied, values, np.nan))
    model = Whitening(n, centre, np.array(rest, np.int64), projection, [float(v) / trace if trace else None for v in values])

    used = np.flatnonzero(varied)
    if len(used):
        found = totals(distinct, lambda x: [*(y := model.apply(x)[:, used]).sum(0).tolist(), *(y.T @ y).ravel().tolist()], "double")
        means, products = np.array(found[: len(used)]) / n, np.array(found[len(used) :]).reshape(len(used), -1) / n
        model.identity_error = float(np.abs(products - np.outer(means, means) - np.eye(len(used))).max())
    return model


def with_whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with a column ``whitened``: one value for each component, and the exact ``deviation``.

    ``deviation`` is the sum over dimensions of ``(n * x - S) ** 2``, where
    ``S / n`` is the mean: the squared distance from the mean, times ``n ** 2``.
    """

    @F.arrow_udf(f"whitened array<double>, deviation {EXACT}")
    def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            x = matrix(column)
            far = square_sums(model.n * (x - model.centre) - model.rest)
            yield pa.StructArray.from_arrays(
                [pa.array(model.apply(x).tolist(), pa.list_(pa.float64())), pa.array(far, pa.decimal128(38, 0))], ["whitened", "deviation"]
            )

    return vectors.withColumn("_whitened", whiten("x")).select(*vectors.columns, "_whitened.*")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, a row each.

    Entries are taken in steps of 1/64. ``deviation`` is null where it has no
    room in 64 bits, ``whitened`` where the component has no variance.
    """
    vectors = whole_vectors(read_embeddings(spark, tables_dir), 64, 1_000_000)
    model = fit(vectors)
    shares = F.array(*[F.lit(share).cast("double") for share in model.explained]).cast("array<double>")
    parts = with_whitened(vectors, model).select("id", "deviation", F.posexplode(F.arrays_zip("whitened", shares.alias("explained"))).alias("place", "part"))
    return parts.select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        F.nullif("part.whitened", F.lit(math.nan)).alias("whitened"),
        F.col("part.explained").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
