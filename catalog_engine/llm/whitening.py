"""Embedding whitening: principal components of all vectors, scaled to unit variance, from bit-sliced exact sums.

Components become whole numbers.  To learn how the dimensions vary together, each
dimension of a slice of vectors is shifted to start at zero and cut into bit planes, and
every plane is packed across the vectors into machine words.  The vectors that have bit a
in one dimension and bit b in another are then the set bits of two planes' AND, and their
number, weighted by 2^(a + b), adds up to the exact sum of products.  Sums of all slices
stay whole numbers until they are centred; only then the covariance becomes floating
point and is split into eigenvectors.  Every distinct vector counts once.

Vectors that are null or hold null or non-finite entries are left out.  A shorter vector
counts as if zeros followed, and entries beyond 2^40 count as that.  Repeated rows are
whitened each on their own.  Components without variance have no rows, so an empty table
gives none, nor does one whose vectors are all equal; ``deviation`` is null where it does
not fit into a long.  Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.llm.batches import stored, table

SCALE = 64
OFFSET = 1_000_000  # added to the whole numbers; the sums leave it out
COMPONENTS = 16
LARGEST = float(1 << 40)
FLAT = 1e-12  # components with a smaller share of the variance are rounding errors


@dataclass
class Whitening:
    n: int  # distinct vectors
    sums: list[int]  # per dimension
    axes: np.ndarray  # a column for each component: its eigenvector over the root of its eigenvalue
    explained: np.ndarray


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x) of all vectors with finite entries only; x holds whole numbers, as many in each row."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(finite)
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0

    def whole(c):
        return F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c * SCALE))).cast("long")

    filled = F.concat(F.transform("embedding", whole), F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("embedding")))
    return vectors.select("vec_id", filled.alias("x"))


def rows_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def bit_planes(x: np.ndarray) -> np.ndarray:
    """Words by (bit, dimension, 64 rows) of non-negative numbers; rows are filled up with zeros."""
    words = -(-len(x) // 64)
    planes = np.zeros((int(x.max(initial=0)).bit_length(), x.shape[1], words * 8), np.uint8)
    for bit in range(len(planes)):
        packed = np.packbits((x >> bit & 1).astype(bool), axis=0)
        planes[bit, :, :len(packed)] = packed.T
    return planes.view(np.uint64)


def products(x: np.ndarray) -> np.ndarray:
    """Exact sums over all rows of x_i * x_j, as Python numbers."""
    low = x.min(axis=0)
    shifted = x - low
    planes, dims = bit_planes(shifted), x.shape[1]
    out = np.zeros((dims, dims), object)
    for a in range(len(planes)):
        for b in range(a, len(planes)):
            both = np.array([np.bitwise_count(one & planes[b]).sum(axis=1, dtype=np.int64) for one in planes[a]])
            out += (both if a == b else both + both.T).astype(object) * (1 << a + b)
    low, sums = low.astype(object), shifted.sum(axis=0).astype(object)
    return out + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def summed(vectors: DataFrame, products_of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all tasks of a square matrix that is made from the rows of each slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(products_of(rows_of(batch)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            i, j = np.indices(total.shape, np.int32)
            values = total.ravel().tolist()
            values = pa.array(map(Decimal, values), pa.decimal128(38, 0)) if total.dtype == object else pa.array(values)
            yield pa.record_batch([pa.array(i.ravel()), pa.array(j.ravel()), values], ["i", "j", "value"])

    cells = vectors.mapInArrow(run, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    size = max((cell["i"] + 1 for cell in cells), default=0)
    out = np.zeros((size, size), object)
    for cell in cells:
        out[cell["i"], cell["j"]] = int(cell["value"]) if kind.startswith("decimal") else cell["value"]
    return out


def with_one(x: np.ndarray) -> np.ndarray:
    """A last column of ones, so that products with it are sums."""
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the components from a table of distinct vectors ``x``; None without vectors."""
    found = summed(distinct, lambda x: products(with_one(x)), "decimal(38,0)")
    if not found.size:
        return None
    n, sums = found[-1, -1], found[-1, :-1]
    centred = n * found[:-1, :-1] - np.outer(sums, sums)
    covariance = np.array([[cell / (n * n) for cell in row] for row in centred.tolist()]).reshape(len(sums), len(sums))
    values, vectors = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    order = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > FLAT * trace]
    return Whitening(n, sums.tolist(), vectors[:, order] / np.sqrt(values[order]), values[order] / (trace or 1.0))


def whitened(x: np.ndarray, model: Whitening) -> np.ndarray:
    return (x - np.array([s / model.n for s in model.sums])) @ model.axes


def deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """Sum of (n x - sum)^2 over the dimensions; sums that wrap around come out right if the result fits."""
    rough = ((x * float(model.n) - np.array(model.sums, float)) ** 2).sum(axis=1)
    wrap = [(s + (1 << 63)) % (1 << 64) - (1 << 63) for s in [model.n, *model.sums]]
    apart = x * np.int64(wrap[0]) - np.array(wrap[1:], np.int64)
    return pa.array((apart * apart).sum(axis=1), mask=rough >= 2.0 ** 63)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of every vector and component.

    ``n`` is the number of distinct vectors, ``deviation`` how far the vector lies from
    their mean, in exact numbers, ``explained`` the component's share of all variance, and
    ``identity_error`` how far the covariance of the whitened vectors is from the identity.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    vectors = whole_numbers(embeddings)
    distinct = stored(vectors.select("x").distinct(), "whitening")
    model = fit(distinct, components)
    if model is None or not len(model.explained):
        return embeddings.sparkSession.createDataFrame([], schema)

    def squares(x: np.ndarray) -> np.ndarray:
        values = with_one(whitened(x, model))
        return values.T @ values

    found = summed(distinct, squares, "double").astype(float) / model.n
    error = float(np.abs(found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1]) - np.eye(len(found) - 1)).max())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.explained)
        for batch in batches:
            if batch.num_rows:
                x, rows = rows_of(batch), np.repeat(np.arange(batch.num_rows), k)
                yield pa.record_batch(
                    [batch.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(rows), model.n, np.int64)), deviations(x, model).take(pa.array(rows)),
                     pa.array(whitened(x, model).ravel()), pa.array(np.tile(model.explained, len(x))),
                     pa.array(np.full(len(rows), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, schema)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of every stored embedding."""
    return whiten(table(spark, folder, "embeddings"))
