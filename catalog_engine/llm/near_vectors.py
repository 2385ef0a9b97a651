"""Near-duplicate vectors of equal label, found by binary codes of random rotations.

Each vector is stored with a code, the signs of its components after random
rotations, and a correction factor, the inner product of the rotated vector with
its own code.  Dividing a code's inner product with another rotated vector by the
factor estimates the cosine of the two without bias, and the factor also bounds
the error: for a cosine c it is at most sqrt(1 - c^2) * sqrt(1 - f^2) / f.  So a
pair whose estimate is further below the threshold than that is no link for
certain; the cosines of all other pairs are computed exactly.

Only pairs that lie on the same side of some random planes meet.  Each of several
tables groups the vectors of a label by planes of its own; the number of planes grows
with the logarithm of the largest label and the number of tables with it, such that a
pair at the threshold is missed by all tables with a probability of at most ``miss``,
and closer pairs far less often.  For small labels, and for all if ``miss`` is 0, that is
one table without planes, in which all pairs meet.  A pair counts in the first table in which it agrees.  Equal
vectors are one row until the end, groups that are too large are dealt to pairs
of parts, and a group hands on counts and one link per vector, not its pairs.

Vectors without a label, null or zero vectors, and vectors that hold null or
non-finite components link with nothing.  Shorter vectors count as filled up with
zeros, an empty table gives no rows, and other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.llm.batches import matrix, table, whole_groups
from catalog_engine.llm.exact_top_k import usable
from catalog_engine.llm.linking import connected_components, meet, roots
from catalog_engine.session import ensure_checkpoint_dir

THRESHOLD = 0.93
MISS = 1e-5
GROUP_ROWS = 64  # vectors that agree in a table's bits by chance, on average
MOST_ROWS = 2048
ROTATIONS = 4
SEED = 7


def plan_tables(largest: int, threshold: float, miss: float) -> tuple[int, int]:
    """Planes per table and number of tables for labels of up to ``largest`` distinct vectors."""
    bits = 0 if miss <= 0 else max(0, round(math.log2(max(1, largest) / GROUP_ROWS)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, 1 if agree == 1 else math.ceil(math.log(miss) / math.log(1 - agree))


def rotations(width: int) -> np.ndarray:
    """Random orthogonal matrices, side by side; the same in every task."""
    rng = np.random.default_rng([SEED, width])
    return np.hstack([np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(ROTATIONS)])


def planes(width: int, bits: int, tables: int) -> np.ndarray:
    """Whole-numbered normals of all tables' planes, side by side; the same in every task."""
    rng = np.random.default_rng([SEED, width, bits])
    return np.round(1024 * rng.standard_normal((width, tables * bits))).astype(np.int64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (as bits) and correction factors of unit vectors."""
    rotated = vectors @ rotations(vectors.shape[1])
    factors = np.abs(rotated).sum(axis=1) / (ROTATIONS * math.sqrt(vectors.shape[1]))
    return rotated > 0, factors


def table_keys(vectors: np.ndarray, bits: int, tables: int, first: int | None = None) -> np.ndarray:
    """For every unit vector and table, or only the ``first`` ones, the number that the sides of its planes make.

    Sums of whole numbers, so that a vector gets the same keys wherever they are computed.
    """
    first = tables if first is None else first
    sides = np.round(vectors * (1 << 30)).astype(np.int64) @ planes(vectors.shape[1], bits, tables)[:, :first * bits] > 0
    return sides.reshape(len(vectors), first, bits) @ (np.int64(1) << np.arange(bits))


def linked_pairs(vectors: np.ndarray, codes: np.ndarray, factors: np.ndarray, parts: np.ndarray, at: int, bits: int, tables: int,
                 threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a group whose cosine reaches the threshold, and which meet in table ``at`` first."""
    width = vectors.shape[1]
    signs = np.where(codes, np.float32(1), np.float32(-1)) / np.float32(ROTATIONS * math.sqrt(width))
    estimates = (signs @ rotations(width).T.astype(np.float32)) @ vectors.T.astype(np.float32) / factors[:, None].astype(np.float32)
    slack = math.sqrt(1 - threshold**2) * np.sqrt(np.maximum(0, 1 - factors**2)) / factors
    a, b = np.nonzero(np.triu(estimates >= (threshold - slack - 1e-4)[:, None].astype(np.float32), 1))
    apart = parts[a] != parts[b] if parts.min() != parts.max() else slice(None)
    a, b = a[apart], b[apart]
    near = np.zeros(len(a), bool)
    for start in range(0, len(a), 1 << 16):
        cut = slice(start, start + (1 << 16))
        near[cut] = np.einsum("ij,ij->i", vectors[a[cut]], vectors[b[cut]]) >= threshold
    a, b = a[near], b[near]
    if at and len(a):
        used, places = np.unique(np.concatenate([a, b]), return_inverse=True)
        keys = table_keys(vectors[used], bits, tables, at)
        new = ~(keys[places[:len(a)]] == keys[places[len(a):]]).any(axis=1)
        a, b = a[new], b[new]
    return a, b


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, miss: float = MISS) -> DataFrame:
    """(vec_id, n_links, component_id) of every vector; input: (vec_id, embedding, label)."""
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), "label",
                          F.transform("embedding", lambda x: x.cast("double")).alias("vector"))
    able = F.col("label").isNotNull() & usable("vector") & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(able, F.col("vector")))
    # Equal vectors of a label are one node, named after the smallest id.
    nodes = (rows.filter("vector IS NOT NULL").groupBy("label", "vector")
             .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint())
    sizes = nodes.groupBy("label").count().agg(F.max("count")).first()
    width = nodes.agg(F.max(F.size("vector"))).first()[0] or 1
    bits, tables = plan_tables(sizes[0] or 0, threshold, miss)

    def unit(lists: pa.ListArray) -> np.ndarray:
        values = matrix(lists, np.float64)
        values = np.pad(values, ((0, 0), (0, width - values.shape[1])))
        values /= np.abs(values).max(axis=1, keepdims=True)
        return values / np.linalg.norm(values, axis=1, keepdims=True)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = unit(batch.column("vector"))
                codes, factors = encode(values)
                keys = table_keys(values, bits, tables)
                yield pa.record_batch(
                    [*(batch.column(c) for c in ("node", "label", "copies", "vector")), pa.array(factors),
                     pa.array([code.tobytes() for code in np.packbits(codes, axis=1)], pa.binary()), pa.array(keys.tolist(), pa.list_(pa.int64()))],
                    ["node", "label", "copies", "vector", "factor", "code", "keys"])

    label_type = nodes.schema["label"].dataType.simpleString()
    coded = nodes.select("node", "label", "copies", "vector").mapInArrow(
        place, f"node long, label {label_type}, copies long, vector array<double>, factor double, code binary, keys array<long>")
    placed = coded.select("node", F.xxhash64("label").alias("label"), "copies", "vector", "factor", "code",
                          F.posexplode("keys").alias("at", "key"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_rows, bounds in whole_groups(batches, ["label", "at", "key", "part_a", "part_b"]):
            group_rows = group_rows.combine_chunks()
            ids, copies, factors, at, parts = (group_rows.column(c).to_numpy()
                                               for c in ("node", "copies", "factor", "at", "part"))
            found: list[tuple] = []
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if high - low < 2:
                    continue
                part = group_rows.slice(low, high - low)
                codes = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(high - low, -1)
                codes = np.unpackbits(codes, axis=1, count=ROTATIONS * width).astype(bool)
                own = slice(low, high)
                a, b = linked_pairs(unit(pa.concat_arrays(part.column("vector").chunks)), codes, factors[own],
                                    parts[own], int(at[low]), bits, tables, threshold)
                if len(a):
                    links = np.zeros(high - low, np.int64)
                    np.add.at(links, a, copies[own][b])
                    np.add.at(links, b, copies[own][a])
                    linked = np.flatnonzero(links)
                    found.append((ids[own][linked], ids[own][roots(high - low, a, b)[linked]], links[linked]))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b", "links"])

    groups = meet(placed, ["label", "at", "key"], "node", MOST_ROWS)
    links = groups.mapInArrow(link, "a long, b long, links long").checkpoint()
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    found = (nodes.join(counts, "node", "left").join(connected_components(links.select("a", "b")), "node", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")).checkpoint())
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every stored vector; the first vector of each group is kept."""
    found = near_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
