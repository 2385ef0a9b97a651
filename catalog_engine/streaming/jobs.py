"""Structured Streaming versions of the incremental catalog jobs.

Every job reads a folder of arriving Parquet files (one file per arrival, taken
in arrival order), keeps its progress in a checkpoint folder, and can be stopped
and restarted: file sinks commit through their own log, and ``foreachBatch``
sinks write each micro-batch's output under its batch id with dynamic
partition overwrite, so a replayed batch replaces its own output instead of
adding to it.  State that must survive between micro-batches (running means,
titles already inserted) is stored as tables versioned by batch id; a batch
always reads the state of the batches before it, which makes a replay
reproduce the same result.

Each ``run_*`` function processes everything available and returns when done
(``trigger(availableNow=True)``); the same query runs continuously with a
processing-time trigger.
"""

from __future__ import annotations

import sys
from decimal import Decimal

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_engine.functions.parsers import duration_minutes, half_up_div, to_hundredths
from catalog_engine.operators import access as A
from catalog_engine.operators import cleaning as C
from catalog_engine.sources.sinks import _jvm_fs

# The running-mean scan runs on executors; ship it by value, like the other task-side functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _source(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def clean_stream_rows(df: DataFrame) -> DataFrame:
    """Stateless per-row cleaning: sentinels unified, default episodes, minutes computed."""
    studio = F.trim(F.col("studio"))
    studio_na = F.col("studio").isNull() | (F.lower(studio) == C.STUDIO_SENTINELS[0].lower())
    premiered_na = F.col("premiered").isNull() | F.col("premiered").isin(C.PREMIERED_SENTINELS)
    return df.withColumns({
        "premiered": F.when(premiered_na, F.lit(C.MISSING)).otherwise(F.col("premiered")),
        "studio": F.when(studio_na, F.lit(C.MISSING)).otherwise(F.col("studio")),
        "episodes": F.coalesce(F.col("episodes"), F.lit(1)),
        "duration_min": duration_minutes("duration"),
    })


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_clean_stream(spark: SparkSession, source_dir: str, schema: T.StructType, output_dir: str,
                     checkpoint_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Clean arriving raw rows into a table partitioned by load_batch; returns the table."""
    cleaned = clean_stream_rows(_source(spark, source_dir, schema, files_per_trigger))
    query = (cleaned.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir).partitionBy("load_batch")
             .trigger(availableNow=True).start(output_dir))
    _await(query)
    return spark.read.parquet(output_dir)


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


VERDICTS_SCHEMA = "accepted boolean, rule string, message string, rows long, violations long, batch_id int, load_batch int"


def run_validate_stream(spark: SparkSession, source_dir: str, schema: T.StructType, arrived_dir: str,
                        verdicts_dir: str, checkpoint_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Commit or reject each arriving crawl run (load_batch) as a whole by the range rules.

    Rows are kept in ``arrived_dir`` by run and micro-batch.  When more rows of a run
    arrive, the run is decided again from all of its rows; ``verdicts_dir`` holds the
    latest decision per run, with the first failing rule's message.  Both are
    overwritten per partition, so a replayed micro-batch is written once.  The
    committed rows are those whose run stands accepted.
    """
    messages = F.create_map(*[x for k, v in C.RULE_MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    stored = T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())])

    def decide(batch: DataFrame, batch_id: int) -> None:
        _overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), arrived_dir, ["load_batch", "batch_id"])
        runs = [row["load_batch"] for row in batch.select("load_batch").distinct().collect()]
        so_far = spark.read.schema(stored).parquet(arrived_dir).filter(
            F.col("load_batch").isin(runs) & (F.col("batch_id") <= batch_id))
        verdicts = C.validate_batches(so_far).select(
            "accepted", F.col("first_rule").alias("rule"), F.element_at(messages, F.col("first_rule")).alias("message"),
            "rows", "violations", F.lit(batch_id).alias("batch_id"), "load_batch")
        _overwrite_partitions(verdicts, verdicts_dir, ["load_batch"])

    query = (_source(spark, source_dir, schema, files_per_trigger).writeStream
             .foreachBatch(decide).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    _await(query)
    if not _has_data(spark, verdicts_dir):
        return spark.createDataFrame([], schema)
    accepted = spark.read.schema(VERDICTS_SCHEMA).parquet(verdicts_dir).filter("accepted").select("load_batch")
    return spark.read.schema(stored).parquet(arrived_dir).join(accepted, "load_batch", "left_semi").select(
        *schema.fieldNames())


def _has_data(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def _versions(spark: SparkSession, root: str) -> list[str]:
    fs, jpath = _jvm_fs(spark, root)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath)
                  if st.isDirectory() and st.getPath().getName().startswith("v="))


STATE_SCHEMA = "episodes int, sum_h decimal(38,0), n long"
_SCAN_SCHEMA = "episodes int, load_batch int, mean_h decimal(38,0), sum_h decimal(38,0), n long, last boolean"


def _running_means(pdf):
    """One episode count's runs in order: the mean each run imputes, and the state after each run."""
    import pandas as pd

    pdf = pdf.sort_values("load_batch")
    s = int(pdf["prior_sum"].iloc[0])
    n = int(pdf["prior_n"].iloc[0])
    out = []
    for lb, ks, kn, r in zip(pdf["load_batch"], pdf["known_sum"], pdf["known_n"], pdf["missing"]):
        s, n = s + int(ks), n + int(kn)
        mean = (2 * s + n) // (2 * n) if n else None
        if mean is not None:
            s, n = s + mean * int(r), n + int(r)
        out.append((int(pdf["episodes"].iloc[0]), int(lb), None if mean is None else Decimal(mean), Decimal(s), n, False))
    out[-1] = out[-1][:5] + (True,)
    return pd.DataFrame(out, columns=["episodes", "load_batch", "mean_h", "sum_h", "n", "last"])


def run_impute_stream(spark: SparkSession, source_dir: str, schema: T.StructType, output_dir: str,
                      state_dir: str, checkpoint_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Fill missing minutes of arriving rows with the running mean of equal episode counts.

    The running (sum of hundredths, count) per episode count is state, one
    version ``v=<batch id>`` per micro-batch.  Inside a micro-batch the crawl
    runs are applied in ascending order: per (episodes, run) the known sum and
    count and the number of missing values are aggregated, a scan over each
    episode count's runs (a handful of rows per group) yields the mean every run
    imputes -- earlier runs' imputed values included -- and one join fills the
    rows.  Stored rows are never revised; a replayed batch reads the state of
    the batches before it and rewrites the same output.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = clean_stream_rows(batch)
        version = f"v={batch_id:012d}"
        earlier = [v for v in _versions(spark, state_dir) if v < version]
        prior = (spark.read.schema(STATE_SCHEMA).parquet(f"{state_dir}/{earlier[-1]}") if earlier
                 else spark.createDataFrame([], STATE_SCHEMA))
        per_run = rows.groupBy("episodes", "load_batch").agg(
            F.coalesce(F.sum(to_hundredths("duration_min")), F.lit(0)).cast("decimal(38,0)").alias("known_sum"),
            F.count(to_hundredths("duration_min")).alias("known_n"),
            F.count_if(F.col("duration_min").isNull()).alias("missing"))
        with_prior = per_run.join(prior.select("episodes", F.col("sum_h").alias("prior_sum"),
                                               F.col("n").alias("prior_n")), "episodes", "left").fillna(
            {"prior_n": 0}).withColumn("prior_sum", F.coalesce("prior_sum", F.lit(0).cast("decimal(38,0)")))
        scanned = with_prior.groupBy("episodes").applyInPandas(_running_means, schema=_SCAN_SCHEMA)
        scanned = spark.read.parquet(_write_scratch(scanned, f"{state_dir}/scan/{version}"))
        means = scanned.select("episodes", "load_batch", (F.col("mean_h") / F.lit(100)).cast("double").alias("_mean"))
        out = (rows.join(means, ["episodes", "load_batch"], "left")
               .withColumn("duration_min", F.coalesce(F.col("duration_min"), F.col("_mean")))
               .select(*rows.columns))
        # By micro-batch as well: a run may arrive in several, and none replaces another's rows.
        _overwrite_partitions(out.withColumn("batch_id", F.lit(batch_id)), output_dir, ["load_batch", "batch_id"])
        touched = scanned.filter("last").select("episodes", "sum_h", "n")
        state = (prior.join(touched.select("episodes"), "episodes", "left_anti").unionByName(touched))
        state.write.mode("overwrite").parquet(f"{state_dir}/{version}")

    query = (_source(spark, source_dir, schema, files_per_trigger).writeStream
             .foreachBatch(step).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    _await(query)
    return spark.read.parquet(output_dir).drop("batch_id")


def _write_scratch(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def not_seen(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows whose name was not inserted before; the names grow, so they are never collected to be broadcast."""
    return rows.join(seen.hint("merge"), "name", "left_anti")


def run_insert_new_stream(spark: SparkSession, source_dir: str, schema: T.StructType, output_dir: str,
                          seen_dir: str, checkpoint_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Insert arriving rows only for titles never inserted before, across micro-batches and restarts.

    Within a micro-batch the first row per name wins (load_batch, crawled_at,
    item_id) through a map-side-combined ``min``; names inserted by earlier
    micro-batches are kept as state partitioned by batch id.  NULL names are
    always inserted.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        named = batch.filter(F.col("name").isNotNull())
        first = C.pick_per_key(named, ["name"], ["load_batch", "crawled_at", "item_id"])
        if _has_data(spark, seen_dir):
            seen = (spark.read.parquet(seen_dir).filter(F.col("batch_id") < batch_id).select("name"))
            first = not_seen(first, seen)
        inserted = first.unionByName(batch.filter(F.col("name").isNull())).withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(inserted, output_dir, ["batch_id"])
        stored = spark.read.parquet(output_dir).filter(F.col("batch_id") == batch_id)
        _overwrite_partitions(stored.filter(F.col("name").isNotNull()).select("name", "batch_id"), seen_dir,
                              ["batch_id"])

    query = (_source(spark, source_dir, schema, files_per_trigger).writeStream
             .foreachBatch(step).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    _await(query)
    return spark.read.parquet(output_dir).drop("batch_id")


def run_access_stream(spark: SparkSession, source_dir: str, schema: T.StructType, principals: DataFrame,
                      grants: DataFrame, memberships: DataFrame, output_dir: str, checkpoint_dir: str,
                      files_per_trigger: int = 1) -> DataFrame:
    """Label access requests as they arrive, each request_id once, however late it or a copy of it arrives.

    Labelled requests are stored by the date of the request and by micro-batch.  A
    copy carries the original's time, so a micro-batch is compared only with the
    stored requests of the dates that it holds.  The permission catalog is a static
    side, summarized once.
    """
    per_perm, owners = A.permission_summary(principals, grants, memberships)
    labels = "request_id long, principal_id long, object_id long, permission string, allowed boolean"
    stored = f"{labels}, requested_on date, batch_id int"

    def label(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["request_id"]).withColumn("requested_on", F.to_date("requested_at"))
        if _has_data(spark, output_dir):
            dates = [row[0] for row in new.select("requested_on").distinct().collect()]
            known = spark.read.schema(stored).parquet(output_dir).filter(
                F.col("requested_on").isin(dates) & (F.col("batch_id") < batch_id))
            new = new.join(known.select("request_id"), "request_id", "left_anti")
        labelled = A.label_requests(new, per_perm, owners, keep=("requested_on",))
        _overwrite_partitions(labelled.withColumn("batch_id", F.lit(batch_id)), output_dir, ["requested_on", "batch_id"])

    query = (_source(spark, source_dir, schema, files_per_trigger).writeStream
             .foreachBatch(label).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    _await(query)
    if not _has_data(spark, output_dir):
        return spark.createDataFrame([], labels)
    return spark.read.schema(stored).parquet(output_dir).drop("requested_on", "batch_id")
