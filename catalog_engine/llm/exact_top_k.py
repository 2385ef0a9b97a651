"""Exact top-k search by inner product, reading sorted lists without random access.

For every dimension the candidates of a shard are a list sorted by that component.
A query reads each list from the end that its own component favours.  What was read of
a candidate adds up to its lower bound, with a list's last entry standing for each
component not read yet; its upper bound takes the entry that the list has reached
instead.  Reading stops for a query when the candidates whose upper bound reaches its
k-th highest lower bound are few; all others cannot qualify, and the scores of the few
are resolved exactly.  A block of queries reads together: each step adds the entries
that are new to it, as a matrix product.

Shards and blocks of queries have a fixed size, so no task holds more for more
data; each pair of them gives at most k rows a query, and the best k of these are
the result.  Comparing a set of queries with all rows is (queries x rows) work.

Vectors that are null or hold null or non-finite components take no part, shorter
vectors count as filled up with zeros, repeated ids are rows of their own, ties go
to the smaller id, an empty table gives no rows, and other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_engine.llm.batches import matrix, table

SCALE = 64
TOP = 20
QUERY_EVERY = 20
QUERY_ROWS = 512
SHARD_ROWS = 8192
RESOLVED = 16  # times k candidates may be left when reading stops
STEPS = (0.5, 0.75, 1)  # shares of the lists after which bounds are compared


def usable(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def exact_type(queries: np.ndarray, rows: np.ndarray) -> type:
    """The fastest number type in which every sum of products, and of differences between them, is exact."""
    bound = 4 * float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64


def read_lists(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
               k: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """(number of a query, candidates that can be among its k best, entries read of each list) for every query."""
    n, kind = len(rows), queries.dtype
    order = np.argsort(rows, axis=0, kind="stable").T
    lists = np.take_along_axis(rows.T, order, axis=1)
    least, most = lists[:, :1], lists[:, -1:]
    lowest = np.iinfo(np.int64).min if kind == np.int64 else -np.inf
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    active = np.arange(len(queries))
    lower = up @ least + down @ most + np.zeros(n, kind)
    unread = np.ones((2, *lists.shape), kind)
    depth = 0
    # Numbers too large for exact bounds are read to the end at once.
    for share in STEPS if kind != np.int64 else STEPS[-1:]:
        begin, depth = depth, min(n, max(math.ceil(share * n), RESOLVED * k))
        new = np.zeros_like(unread)
        for side, part, end in ((0, slice(n - depth, n - begin), least), (1, slice(begin, depth), most)):
            np.put_along_axis(new[side], order[:, part], lists[:, part] - end, axis=1)
            np.put_along_axis(unread[side], order[:, part], 0, axis=1)
        lower += up[active] @ new[0] + down[active] @ new[1]
        own = query_ids[active][:, None] == ids
        lower[own] = lowest
        upper = lower
        if depth < n:
            upper = lower + (up[active] * (lists[:, n - depth] - least[:, 0])) @ unread[0]
            upper += (down[active] * (lists[:, depth - 1] - most[:, 0])) @ unread[1]
        take = n - min(k, n)
        left = (upper >= np.partition(lower, take, axis=1)[:, take, None]) & ~own
        done = (left.sum(axis=1) <= RESOLVED * k) | (depth == n)
        for i in np.flatnonzero(done):
            yield active[i], np.flatnonzero(left[i]), depth
        active, lower = active[~done], lower[~done]
        if not len(active):
            break


def shard_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of each query's k best candidates of a shard, its own id left out."""
    if not len(ids) or not len(query_ids):
        return (np.zeros(0, np.int64),) * 3
    width = max(queries.shape[1], rows.shape[1])
    queries, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, rows))
    kind = exact_type(queries, rows)
    queries, rows = queries.astype(kind), rows.astype(kind)
    out = []
    for i, few, _ in read_lists(query_ids, queries, ids, rows, k):
        scores = rows[few] @ queries[i]
        best = np.lexsort((ids[few], -scores))[:k]
        out.append((np.full(len(best), query_ids[i]), ids[few[best]], scores[best].astype(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*out))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = TOP, query_rows: int = QUERY_ROWS,
          shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k candidates of highest inner product for every query.

    Both inputs: (vec_id long, vector array<long>).
    """
    blocks = max(1, math.ceil(queries.count() / query_rows))
    shards = max(1, math.ceil(candidates.count() / shard_rows))

    def placed(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = []
        for side in (left, right):
            side = side.combine_chunks()
            vectors = side.column("vector").combine_chunks()
            vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
            sides += [side.column("vec_id").to_numpy(), matrix(vectors, np.int64)]
        return pa.table(list(map(pa.array, shard_top_k(*sides, k))), ["query_id", "vec_id", "score"])

    keys = ["block", "shard"]
    found = (placed(queries, "block", blocks, "shard", shards).groupBy(*keys)
             .cogroup(placed(candidates, "shard", shards, "block", blocks).groupBy(*keys))
             .applyInArrow(run, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth stored vector, the 20 others of highest inner product in whole 64ths."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")).cast("long"))
    vectors = (table(spark, folder, "embeddings").filter(usable("embedding"))
               .select(F.col("vec_id").cast("long"), whole.alias("vector")))
    return top_k(vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors)
