"""Titles that the catalog holds under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_engine.operators.record_linkage import planted_accuracy, same_things
from catalog_engine.plans.catalog import stored_clean_titles
from catalog_engine.session import job_dir
from catalog_engine.sources.sinks import write_version


def duplicate_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of ids that mean one title, with the learned probability and the lowest id of their group.

    Beside the pairs, the job stores how well it finds damaged copies planted in the
    same catalog (``accuracy``: copies, recall, links, precision).
    """
    titles, folder = stored_clean_titles(spark, base_dir), job_dir(spark, "duplicate_titles", base_dir)
    pairs = spark.read.parquet(write_version(same_things(titles), f"{folder}/pairs"))
    write_version(planted_accuracy(titles, pairs), f"{folder}/accuracy")
    return pairs
