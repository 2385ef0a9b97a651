"""Writers: new tables, appends by column name, CSV export, versioned folders.

A *versioned folder* keeps every write in its own sub-folder ``v=<millis>-<id>``.
Spark's job commit writes ``_SUCCESS`` last, so a reader that picks the newest
version carrying that marker never sees a half-written copy; the previous copy
stays readable until the new one is complete.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def create_table_as(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Store a query result as a new table; fails when the target already exists."""
    df.write.mode("errorifexists").format(fmt).save(target)


def align_to_schema(df: DataFrame, schema) -> DataFrame:
    """Select the target's columns by name and type; columns the frame lacks become NULL."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def append_rows(df: DataFrame, target: str, schema=None, key: list[str] | None = None) -> None:
    """Append rows to a Parquet table by column name.

    ``schema`` is the target's schema (read from the target when it exists).
    With ``key``, rows whose key (compared NULL-safely) is already stored are
    skipped, which makes a repeated run of the same job append nothing twice.
    """
    spark = df.sparkSession
    exists = path_exists(spark, target) and path_exists(spark, target.rstrip("/") + "/_SUCCESS")
    if exists:
        stored = spark.read.parquet(target)
        schema = schema or stored.schema
    out = align_to_schema(df, schema) if schema is not None else df
    if exists and key:
        seen = stored.select(*[F.col(k).alias(f"_seen_{k}") for k in key]).distinct()
        cond = None
        for k in key:
            c = F.col(k).eqNullSafe(F.col(f"_seen_{k}"))
            cond = c if cond is None else cond & c
        out = out.join(seen, cond, how="left_anti")
    out.write.mode("append").parquet(target)


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Newest complete version folder under ``root``, or None."""
    fs, jpath = _jvm_fs(spark, root)
    if not fs.exists(jpath):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("v=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                f"{root.rstrip('/')}/{name}/_SUCCESS")):
            return f"{root.rstrip('/')}/{name}"
    return None


def write_version(df: DataFrame, root: str, compression: str = "zstd",
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new complete version below ``root`` and return its folder."""
    path = new_version_path(root)
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


# Bumped whenever a stored intermediate (clean table, features) changes meaning.
PIPELINE_VERSION = "3"


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short digest of the files under ``paths``: names, sizes and modification times."""
    parts = [PIPELINE_VERSION]
    for path in paths:
        fs, jpath = _jvm_fs(spark, path)
        if not fs.exists(jpath):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(jpath, True)
        listed = []
        while files.hasNext():
            st = files.next()
            listed.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        parts.append(";".join(sorted(listed)))
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]


def stored(spark: SparkSession, root: str, fingerprint: str, build, schema=None) -> DataFrame:
    """The table ``build()`` makes from an input with this fingerprint, written once and then reused.

    A complete stored version for the same fingerprint is read back instead of
    being rebuilt; a changed input (or pipeline version) gives a new fingerprint.
    """
    folder = f"{root.rstrip('/')}/fp={fingerprint}"
    path = latest_version(spark, folder) or write_version(build(), folder)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    path = latest_version(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # NULL gets its own marker so that an empty string (written quoted) reads back as ''.
    # Texts that begin with a backslash get a second one, so none is taken for the marker.
    "nullValue": "\\N",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header line, quoting fields that hold quotes, commas or line breaks.

    Replaces the previous export at ``path``.
    """
    marked = {f.name: F.when(F.startswith(f.name, F.lit("\\")), F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name))
              for f in df.schema.fields if f.dataType.typeName() == "string"}
    df.withColumns(marked).write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a CSV written by :func:`export_csv` with its declared schema."""
    read = spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    return read.withColumns({f.name: F.when(F.startswith(f.name, F.lit("\\")), F.substring(f.name, 2, 2**31 - 1)).otherwise(F.col(f.name))
                             for f in schema.fields if f.dataType.typeName() == "string"})


def read_database(spark: SparkSession, url: str, query: str, properties: dict | None = None,
                  partition_column: str | None = None, lower: int | None = None,
                  upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Load a SQL query's result from an external database over JDBC.

    With ``partition_column`` and bounds, Spark issues ``num_partitions`` range
    queries in parallel instead of one single-task read.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    if partition_column is not None:
        reader = (spark.read.format("jdbc").option("url", url)
                  .option("dbtable", f"({query}) q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions or 8)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_database(df: DataFrame, url: str, table: str, properties: dict | None = None,
                   batch_size: int = 1000) -> None:
    """Insert records into an external database table over JDBC, in batches per partition."""
    writer = (df.write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", table).option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
