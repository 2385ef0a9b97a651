"""Readers for the catalog's stored tables, each with its declared schema.

Reading with an explicit schema skips schema inference, fails loudly on a
changed file layout, and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TITLE_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ranking", T.IntegerType()),
    T.StructField("genres", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("studio", T.StringType()),
    T.StructField("premiered", T.StringType()),
    T.StructField("synopsis", T.StringType()),
    T.StructField("episodes", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("rating", T.StringType()),
    T.StructField("members", T.IntegerType()),
    T.StructField("favorites", T.IntegerType()),
    T.StructField("crawler", T.StringType()),
    T.StructField("load_batch", T.IntegerType()),
    T.StructField("crawled_at", T.TimestampType()),
])

RAW_TITLE_COLUMNS = [f.name for f in RAW_TITLE_SCHEMA.fields]

SCHEMAS: dict[str, T.StructType] = {
    "anime_raw": RAW_TITLE_SCHEMA,
    "catalog_backup": RAW_TITLE_SCHEMA,
    "page_fetches": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]),
    "watch_lists": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]),
    "seed_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "access_log": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("principal_id", T.LongType()),
        T.StructField("object_id", T.LongType()),
        T.StructField("permission", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "principals": T.StructType([
        T.StructField("principal_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("principal_type", T.StringType()),
    ]),
    "securables": T.StructType([
        T.StructField("object_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("object_type", T.StringType()),
    ]),
    "permission_grants": T.StructType([
        T.StructField("principal_id", T.LongType()),
        T.StructField("object_id", T.LongType()),
        T.StructField("permission", T.StringType()),
        T.StructField("state", T.StringType()),
    ]),
    "role_members": T.StructType([
        T.StructField("role_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table of the folder ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def scan_table(spark: SparkSession, source: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored Parquet table, whole or projected to ``columns``."""
    df = spark.read.parquet(source)
    return df.select(*columns) if columns else df
