"""What near-duplicate operators share: groups in which rows of a bucket meet, and connected components of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_engine.session import ensure_checkpoint_dir


def meet(rows: DataFrame, keys: list[str], node: str, most: int) -> DataFrame:
    """Repeat rows so that any two of a bucket stand together in one group of at most about ``2 * most`` rows.

    A bucket that is larger than ``most`` is dealt to parts by a hash of ``node``.
    Groups are the buckets' pairs of parts: columns ``part_a`` and ``part_b``; ``part``
    is the row's own.  The result is sorted by keys and parts within partitions.
    """
    large = rows.groupBy(*keys).agg(F.count("*").alias("_size")).filter(F.col("_size") > most)
    parts = F.ceil(F.coalesce("_size", F.lit(1)) / most).cast("int")
    dealt = (rows.join(large, keys, "left")
             .withColumn("_parts", parts)
             .withColumn("part", F.pmod(F.xxhash64(node), "_parts").cast("int"))
             .withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
             .withColumn("part_a", F.least("part", "_with")).withColumn("part_b", F.greatest("part", "_with"))
             .drop("_size", "_parts", "_with"))
    group = [*keys, "part_a", "part_b"]
    return dealt.repartition(*group).sortWithinPartitions(*group)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of the component of each of n nodes that are linked by the pairs (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours and itself.  Only
    minima are grouped, so a node with very many links is no special case.  The
    links of each round are checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
             .checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            lowest.select("u", F.col("low").alias("v")))
        edges = small.filter("u <> v").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
