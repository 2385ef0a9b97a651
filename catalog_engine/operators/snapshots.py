"""Full and differential snapshots of a table, and restoring from them.

A differential holds, per key, what changed since the full snapshot: keys only
in the current table are inserts, keys only in the snapshot are deletes, and
keys whose *set of distinct rows* differs are updates.  Both sides are grouped
together by all columns, where NULLs are equal, and each distinct row notes which
sides hold it; a key's rows only meet as these flags, combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_diff(current: DataFrame, base: DataFrame, key: str = "item_id") -> DataFrame:
    """(op, <all columns>) rows that turn ``base`` into ``current``.

    'insert' and 'update' give one row per distinct current row of the key;
    'delete' gives one row with the key and every other column NULL.
    """
    columns = current.columns
    sides = current.select("*", F.lit(True).alias("_current"), F.lit(False).alias("_base")).unionByName(
        base.select(*columns, F.lit(False).alias("_current"), F.lit(True).alias("_base")))
    rows = sides.groupBy(*columns).agg(F.max("_current").alias("_current"), F.max("_base").alias("_base"))
    changed = rows.groupBy(key).agg(
        F.max("_current").alias("_in_current"), F.max("_base").alias("_in_base"),
        F.max(F.col("_current") != F.col("_base")).alias("_differs")).filter("_differs")
    op = F.when(~F.col("_in_base"), "insert").when(~F.col("_in_current"), "delete").otherwise("update")
    classified = changed.select(key, op.alias("op"))
    upserts = (classified.filter(F.col("op") != "delete").join(rows.filter("_current"), key)
               .select("op", *columns))
    deletes = classified.filter(F.col("op") == "delete").select(
        "op", *[F.col(c) if c == key else F.lit(None).cast(current.schema[c].dataType).alias(c) for c in columns])
    return upserts.unionByName(deletes)


def snapshot_restore(base: DataFrame, diff: DataFrame, key: str = "item_id") -> DataFrame:
    """The table rebuilt from a full snapshot and a differential: distinct rows."""
    columns = base.columns
    kept = base.join(diff.select(key).distinct(), key, "left_anti").select(*columns)
    upserts = diff.filter(F.col("op") != "delete").select(*columns)
    return kept.unionByName(upserts).distinct()
