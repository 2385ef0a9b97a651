"""How the recommender's vocabulary changes from crawl run to crawl run.

A run adds titles, and it moves the mean durations that stand in for missing ones; both
change how often terms occur.  Titles are kept with the run that brought them, so their
terms are counted once and carried on to later runs.  Only what later runs can change is
worked out again for each of them: the minutes of titles that lack their own, counted
together per number of episodes, and titles that are one record but for their minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_engine.operators import cleaning as C
from catalog_engine.operators import normalize as N
from catalog_engine.operators import text_vectors as V
from catalog_engine.plans.catalog import raw_titles
from catalog_engine.session import job_dir
from catalog_engine.sources.sinks import write_version

ENTERED, LEFT = "entered", "left"


def terms(texts: DataFrame, by: list[str], times: str = "1") -> DataFrame:
    """(by..., term, n): how often the terms of ``description`` occur, each text counted ``times`` times."""
    counted = texts.withColumn("key", F.struct(*by, F.expr(times).alias("times")))
    return V.tokenize(counted, key="key").groupBy(*[F.col(f"key.{c}").alias(c) for c in by], "term").agg(F.sum("key.times").alias("n"))


def term_totals(raw: DataFrame, folder: str) -> tuple[DataFrame, list[int]]:
    """(run, term, total) over the descriptions of all titles that the rows of runs up to this one make, and all runs."""
    spark = raw.sparkSession
    runs = sorted(row[0] for row in raw.select("load_batch").distinct().collect())  # one number per crawl run

    def since(run: str | Column) -> Column:
        return F.explode(F.filter(F.array(*map(F.lit, runs)), lambda r: r >= run)).alias("run")

    rows = C.add_duration_minutes(C.fill_defaults(C.drop_blank_rows(raw))).select("episodes", "duration_min", "load_batch")
    sums = C.group_sums(rows, "duration_min", ["episodes", "load_batch"])
    means = C.means_of(sums.select("episodes", "sum", "n", since(F.col("load_batch"))).groupBy("episodes", "run").agg(
        F.sum("sum").alias("sum"), F.sum("n").alias("n")), ["episodes", "run"])
    means = spark.read.parquet(write_version(means, f"{folder}/means"))

    # The first crawl of a title holds for all later runs, so every title has one row.
    clean = C.finish_clean(C.stage_rules(raw, impute=False))
    same = [c for c in N.COLLAPSE_KEYS if c != "duration_min"]
    titles = N.with_list_sets(N.normalize_catalog(clean)).dropna(subset=same).withColumn("record", F.xxhash64(*same))
    titles = spark.read.parquet(write_version(titles, f"{folder}/titles"))
    twins = titles.groupBy("record").agg(F.count("*").alias("n")).filter("n > 1")

    single = titles.join(twins, "record", "left_anti")
    first_mean = means.groupBy("episodes").agg(F.min("run").alias("first"))
    lacking = single.filter("duration_min IS NULL").join(first_mean, "episodes").withColumn("run", F.greatest("load_batch", "first"))
    # Minutes of 0.0 have no term of their own; the mean's terms are counted apart.
    brought = single.filter("duration_min IS NOT NULL").withColumn("run", F.col("load_batch")).unionByName(
        lacking.drop("first").withColumn("duration_min", F.lit(0.0)))
    described = N.merge_equal_records(brought, by=("run",)).select("run", V.description().alias("description"))
    steady = terms(described, ["run"]).select("term", "n", since(F.col("run")))

    groups = lacking.groupBy("episodes", F.col("run").alias("from")).agg(F.count("*").alias("titles"))
    filled = groups.join(means, "episodes").filter("run >= from").select("run", "titles", F.col("mean").cast("string").alias("description"))
    minutes = terms(filled, ["run"], "titles")

    again = titles.join(twins, "record", "left_semi").select("*", since(F.col("load_batch"))).join(means, ["episodes", "run"], "left")
    again = N.merge_equal_records(again.withColumn("duration_min", F.coalesce("duration_min", "mean")), by=("run",))
    merged = terms(again.select("run", V.description().alias("description")), ["run"])

    every = steady.unionByName(minutes).unionByName(merged)
    return every.groupBy("run", "term").agg(F.sum("n").alias("total")), runs


def vocabulary_drift(spark: SparkSession, base_dir: str, max_features: int = V.DEFAULT_MAX_FEATURES) -> DataFrame:
    """Per crawl run, the terms that enter and leave the vocabulary of the ``max_features`` most frequent ones.

    ``rank`` and ``total`` are those of the vocabulary that holds the term: this run's if it
    entered, the one before if it left.
    """
    totals, runs = term_totals(raw_titles(spark, base_dir), job_dir(spark, "vocabulary_history", base_dir))
    order = Window.partitionBy("run").orderBy(F.desc("total"), "term")
    held = totals.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= max_features)
    held = held.withColumn("at", F.array_position(F.array(*map(F.lit, runs)), F.col("run")))
    by_run = Window.partitionBy("term").orderBy("at")
    enters = ~F.coalesce(F.lag("at").over(by_run) == F.col("at") - 1, F.lit(False))
    leaves = ~F.coalesce(F.lead("at").over(by_run) == F.col("at") + 1, F.lit(False)) & (F.col("at") < len(runs))
    change = lambda when, at, name: F.when(when, F.struct(at.alias("at"), F.lit(name).alias("change")))
    changes = held.withColumn("changes", F.array_compact(F.array(
        change(enters, F.col("at"), ENTERED), change(leaves, F.col("at") + 1, LEFT))))
    return changes.select("term", "rank", "total", F.inline("changes")).select(
        F.element_at(F.array(*map(F.lit, runs)), F.col("at").cast("int")).alias("load_batch"), "term", "change", "rank", "total")
