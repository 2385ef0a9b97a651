"""Backup jobs for the raw title table: full snapshot, differential, restore.

Snapshots are versioned folders (see ``sources.sinks``): a new copy becomes the
current one only once it is completely written, and readers always take the
newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_engine.operators.snapshots import snapshot_diff, snapshot_restore
from catalog_engine.session import job_dir
from catalog_engine.sources.sinks import write_version
from catalog_engine.sources.tables import RAW_TITLE_COLUMNS, RAW_TITLE_SCHEMA, read_table

DIFF_COLUMNS = ["op"] + RAW_TITLE_COLUMNS


def backup_full_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write a zstd-compressed full copy of the raw table and return the copy as read back."""
    raw = read_table(spark, base_dir, "anime_raw")
    path = write_version(raw, f"{job_dir(spark, 'backup', base_dir)}/full", compression="zstd")
    return spark.read.schema(RAW_TITLE_SCHEMA).parquet(path)


def differential(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot_diff(read_table(spark, base_dir, "anime_raw"), read_table(spark, base_dir, "catalog_backup"))


def backup_differential(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows inserted, updated or deleted since the last full backup; written as the new differential."""
    path = write_version(differential(spark, base_dir), f"{job_dir(spark, 'backup', base_dir)}/differential")
    return spark.read.parquet(path).select(*DIFF_COLUMNS)


def restore_from_backup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table rebuilt from the full backup plus the differential, written to a new location."""
    diff = backup_differential(spark, base_dir)
    restored = snapshot_restore(read_table(spark, base_dir, "catalog_backup"), diff)
    path = write_version(restored, f"{job_dir(spark, 'backup', base_dir)}/restored")
    return spark.read.schema(RAW_TITLE_SCHEMA).parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Sets of distinct rows per item_id are compared with
# IS NOT DISTINCT FROM on every column.

_ALL = ", ".join(RAW_TITLE_COLUMNS)
_SAME = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in RAW_TITLE_COLUMNS)

BACKUP_FULL_SNAPSHOT_SQL = f"SELECT {_ALL} FROM anime_raw"

BACKUP_DIFFERENTIAL_SQL = f"""
WITH cur AS (SELECT DISTINCT {_ALL} FROM anime_raw),
old AS (SELECT DISTINCT {_ALL} FROM catalog_backup),
cur_only AS (SELECT DISTINCT item_id FROM cur a WHERE NOT EXISTS (SELECT 1 FROM old b WHERE {_SAME})),
old_only AS (SELECT DISTINCT item_id FROM old a WHERE NOT EXISTS (SELECT 1 FROM cur b WHERE {_SAME})),
changed AS (SELECT item_id FROM cur_only UNION SELECT item_id FROM old_only),
ops AS (
  SELECT c.item_id,
         CASE WHEN c.item_id NOT IN (SELECT item_id FROM old) THEN 'insert'
              WHEN c.item_id NOT IN (SELECT item_id FROM cur) THEN 'delete' ELSE 'update' END AS op
  FROM changed c)
SELECT ops.op, cur.* FROM ops JOIN cur ON ops.item_id = cur.item_id WHERE ops.op <> 'delete'
UNION ALL
SELECT 'delete', item_id, {", ".join("NULL" for _ in RAW_TITLE_COLUMNS[1:])} FROM ops WHERE op = 'delete'
"""

RESTORE_FROM_BACKUP_SQL = f"""
WITH diff AS ({BACKUP_DIFFERENTIAL_SQL})
SELECT DISTINCT * FROM (
  SELECT {_ALL} FROM catalog_backup WHERE item_id NOT IN (SELECT item_id FROM diff)
  UNION ALL
  SELECT {_ALL} FROM diff WHERE op <> 'delete')
"""
