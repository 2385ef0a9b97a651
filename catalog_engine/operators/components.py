"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_engine.session import ensure_checkpoint_dir


def lowest_connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, lowest): for every node of the links, the smallest node that it is connected to, itself included.

    In each round a node, and the node it points to, take over the smallest label among the
    node's neighbours; then every label is replaced by the label of the node it names.  So
    even long chains need few rounds.  Only minima are grouped, which makes a node with very
    many links no special case, and each round's labels are checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.explode(F.array(F.struct(F.col(a).alias("node"), F.col(b).alias("other")),
                                          F.struct(F.col(b).alias("node"), F.col(a).alias("other"))))).select("col.*")
    ends = ends.distinct().checkpoint()
    labels = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest")).checkpoint()
    before = None
    while True:
        near = (ends.join(labels.select(F.col("node").alias("other"), F.col("lowest").alias("near")), "other")
                .groupBy("node").agg(F.min("near").alias("near")))
        offers = labels.join(near, "node").select(
            F.explode(F.array(F.struct("node", F.least("lowest", "near").alias("lowest")),
                              F.struct(F.col("lowest").alias("node"), F.least("lowest", "near").alias("lowest"))))).select("col.*")
        better = offers.groupBy("node").agg(F.min("lowest").alias("lowest"))
        jumped = better.select(F.col("node").alias("lowest"), F.col("lowest").alias("next"))
        labels = better.join(jumped, "lowest").select("node", F.col("next").alias("lowest")).checkpoint()
        # Labels only ever fall, so an equal sum means that none has changed.
        now = labels.agg(F.sum(F.col("lowest").cast("decimal(38,0)"))).first()[0]
        if now == before:
            return labels
        before = now
