"""Surrogate keys and key checks.

``dense_key`` numbers rows 1..n in a total order without moving all rows into
one partition: the rows are range-partitioned by the order, numbered within each
range, and each range adds the row count of the ranges before it.  The table of
per-range counts has one row per partition, so its size is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_engine.session import ensure_checkpoint_dir


def _order_cols(order_by: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def dense_key(df: DataFrame, order_by: list, name: str, partitions: int | None = None) -> DataFrame:
    """Keys 1..n in ``order_by`` order for a table of any size.

    The order must be total (unique) for the keys to be deterministic.  The
    range-partitioned frame is checkpointed so that the per-range counts and the
    per-range numbering come from the same partition boundaries, also after an
    executor is lost.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = _order_cols(order_by)
    # Within a range partition sorted by the order, monotonically_increasing_id
    # is (partition index << 33) + record number, so the record number is the
    # row's place in its range without another shuffle.
    # Without an explicit count, AQE sizes the ranges to the data by merging
    # neighbouring ones, which keeps them in order.
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    ranged = (ranged.sortWithinPartitions(*cols)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("long"), 33) + 1)
              .checkpoint(eager=True))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna({"_offset": 0})
    return (ranged.join(F.broadcast(offsets), on="_range")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_range", "_local", "_offset"))


def check_unique_key(df: DataFrame, columns: list[str], check: str, nullable: bool = False) -> DataFrame:
    """Violations of a primary-key or unique constraint: repeated values, and NULLs unless allowed.

    Output: check, kind ('null' or 'repeated'), key_value as text, rows.
    """
    key = F.col(columns[0]) if len(columns) == 1 else F.struct(*columns)
    as_text = F.col(columns[0]).cast("string") if len(columns) == 1 else F.to_json(key)
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    is_null = F.col(columns[0]).isNull()
    for c in columns[1:]:
        is_null = is_null | F.col(c).isNull()
    repeated = counted.filter(~is_null & (F.col("rows") > 1)).select(
        F.lit(check).alias("check"), F.lit("repeated").alias("kind"), as_text.alias("key_value"), "rows")
    if nullable:
        return repeated
    nulls = counted.filter(is_null).groupBy().agg(F.sum("rows").alias("rows")).filter(F.col("rows").isNotNull()) \
        .select(F.lit(check).alias("check"), F.lit("null").alias("kind"),
                F.lit(None).cast("string").alias("key_value"), F.col("rows").cast("long").alias("rows"))
    return repeated.unionByName(nulls)


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                      check: str) -> DataFrame:
    """Non-NULL child key values without a parent row, with how many child rows carry each."""
    parents = parent.select(F.col(parent_column).alias(column)).distinct()
    return (child.filter(F.col(column).isNotNull())
            .join(parents, on=column, how="left_anti")
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(check).alias("check"), F.lit("orphan").alias("kind"),
                    F.col(column).cast("string").alias("key_value"), "rows"))
