"""Jobs over the raw title table: column cleaning steps, load checks, the clean table.

Each public function takes a SparkSession and the folder holding the stored
tables and returns a lazy DataFrame; the jobs that must keep something (the
clean table, quarantined rows, merged targets, appended rows) write it below the
session's working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.functions.parsers import blank_name, duration_minutes, normalize_rating, release_year
from catalog_engine.operators import cleaning as C
from catalog_engine.session import job_dir
from catalog_engine.sources.sinks import append_rows, input_fingerprint, stored, write_version
from catalog_engine.sources.tables import RAW_TITLE_SCHEMA, read_table, table_path

ROW_ID = ["item_id", "load_batch", "crawled_at"]


def raw_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "anime_raw")


def clean_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean catalog (one validated row per item_id), lazily from the raw table."""
    clean, _ = C.clean_catalog(raw_titles(spark, base_dir))
    return clean


def _raw_fingerprint(spark: SparkSession, base_dir: str) -> str:
    return input_fingerprint(spark, [table_path(base_dir, "anime_raw")])


def stored_staged_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows after steps (1)-(6) with the first rule each breaks, stored once per raw-table state."""
    return stored(spark, job_dir(spark, "staged_titles", base_dir), _raw_fingerprint(spark, base_dir),
                  lambda: C.stage_rules(raw_titles(spark, base_dir)))


def stored_clean_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean catalog as a stored table, rebuilt only when the raw table's files change.

    Every report, the star schema and the recommender read this one copy.
    """
    return stored(spark, job_dir(spark, "clean_snapshot", base_dir), _raw_fingerprint(spark, base_dir),
                  lambda: C.finish_clean(stored_staged_titles(spark, base_dir)))


def drop_blank_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose title is present and not only spaces."""
    return C.drop_blank_rows(raw_titles(spark, base_dir)).select("item_id", "name", "load_batch", "crawled_at")


def trim_studio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Studio text without leading and trailing U+0020 spaces, every raw row."""
    return C.trim_columns(raw_titles(spark, base_dir), ["studio"]).select(*ROW_ID, "studio")


def replace_sentinels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premiered and (trimmed) studio with missing-value markers unified to 'N/A'."""
    df = C.trim_columns(raw_titles(spark, base_dir), ["studio"])
    return C.replace_sentinels(df).select(*ROW_ID, "premiered", "studio")


def fill_default_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unknown episode counts default to one episode."""
    return C.fill_defaults(raw_titles(spark, base_dir)).select(*ROW_ID, "episodes")


def duration_minutes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration text of every raw row converted to minutes."""
    return raw_titles(spark, base_dir).select(*ROW_ID, "duration", duration_minutes("duration").alias("duration_min"))


def normalize_rating_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age ratings of the form 'code - comment' shortened to their code."""
    return raw_titles(spark, base_dir).select(*ROW_ID, normalize_rating("rating").alias("rating"))


def release_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release year text of every clean title."""
    return clean_titles(spark, base_dir).select("item_id", "premiered", release_year("premiered").alias("year"))


def impute_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing minutes filled with the mean of rows having the same episode count."""
    df = C.drop_blank_rows(raw_titles(spark, base_dir))
    df = C.add_duration_minutes(C.fill_defaults(df))
    return C.impute_group_mean(df, "duration_min", "episodes").select(*ROW_ID, "episodes", "duration_min")


def dedup_by_item_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """One raw row per item_id: the earliest crawl."""
    return C.dedup_by_key(raw_titles(spark, base_dir)).select("item_id", "name", "members", "load_batch",
                                                             "crawled_at")


def validate_load_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl run: rule-breaking rows and whether the run would be committed."""
    return C.validate_batches(raw_titles(spark, base_dir))


def load_batch_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl run: repeats, blank names, unreadable durations and rule violations."""
    raw = raw_titles(spark, base_dir)
    minutes = duration_minutes("duration")
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    distinct_rows = per_row.groupBy("load_batch").agg(F.count(F.lit(1)).alias("_distinct"))
    per_batch = raw.groupBy("load_batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("item_id").alias("distinct_items"),
        F.count_if(blank_name("name")).alias("blank_names"),
        F.count_if(F.col("duration").isNotNull() & minutes.isNull()).alias("unreadable_duration"),
    )
    checks = C.validate_batches(raw).select("load_batch", "violations")
    return (per_batch.join(distinct_rows, "load_batch").join(checks, "load_batch")
            .select("load_batch", "rows", "distinct_items",
                    (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
                    "blank_names", "unreadable_duration", "violations"))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, and per column its type and non-NULL count, in one pass over the table."""
    raw = raw_titles(spark, base_dir)
    fields = raw.schema.fields
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}")
                                                         for i, f in enumerate(fields)])
    stacked = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(fields)])
    return (counts.select(F.col("_rows").alias("rows"), F.inline(stacked))
            .select("position", "column_name", "data_type", "rows", "non_null"))


def clean_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored clean table (rebuilt when the raw files change), with rejected rows quarantined.

    Both come from one stored pass over the raw table; rejected rows are
    written with the first rule they break and its message.
    """
    rejected = C.rejected_rows(stored_staged_titles(spark, base_dir))
    write_version(rejected, f"{job_dir(spark, 'clean_catalog', base_dir)}/quarantine")
    return stored_clean_titles(spark, base_dir)


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl run and range rule: how many rows the cleaning step rejects, with the rule's message.

    A row counts under the first rule it breaks (score, then ranking, then
    counts); rows with a blank name are dropped before the rules and never count.
    """
    rejected = C.rejected_rows(stored_staged_titles(spark, base_dir))
    return rejected.groupBy("load_batch", "rule", "message").agg(F.count(F.lit(1)).alias("rows"))


def insert_new_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the latest crawl run whose title no earlier run stored; first arrival wins.

    Appends the inserted rows to the working copy of the raw table (rows already
    appended by an earlier run of the job are not appended again).
    """
    raw = raw_titles(spark, base_dir)
    last = raw.select(F.max("load_batch")).scalar()
    arriving = raw.filter(F.col("load_batch") == last)
    stored_names = raw.filter(F.col("load_batch") < last).select("name").filter(F.col("name").isNotNull())
    named = arriving.filter(F.col("name").isNotNull()).join(stored_names.distinct(), "name", "left_anti")
    first = C.pick_per_key(named, ["name"], ["crawled_at", "item_id"])
    inserted = first.unionByName(arriving.filter(F.col("name").isNull()))
    append_rows(inserted, job_dir(spark, "raw_titles", base_dir), schema=RAW_TITLE_SCHEMA,
                key=RAW_TITLE_SCHEMA.fieldNames())
    return inserted.select("item_id", "name", "load_batch", "crawled_at")


def latest_crawl_per_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crawl runs merged as upserts by item_id: the newest record of every title.

    The merge target lives in the working folder; each run writes a new version
    holding the newest row per item_id of (previous target + incoming rows).
    """
    from catalog_engine.sources.sinks import read_latest

    raw = raw_titles(spark, base_dir)
    root = job_dir(spark, "latest_crawl", base_dir)
    target = read_latest(spark, root, schema=RAW_TITLE_SCHEMA)
    incoming = raw if target is None else target.unionByName(raw)
    merged = C.latest_by_key(incoming)
    path = write_version(merged, root)
    return spark.read.schema(RAW_TITLE_SCHEMA).parquet(path).select(
        "item_id", "name", "score", "members", "favorites", "load_batch", "crawled_at")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the stored tables registered as views by name).
# Independent statements of what the jobs above return, used by the tests.

DURATION_MINUTES_EXPR = r"""
CASE
  WHEN regexp_matches(duration, '(?i)^([0-9]+) hr\. ([0-9]+) min\.$')
    THEN CAST(TRY_CAST(regexp_extract(duration, '(?i)^([0-9]+) hr\. ([0-9]+) min\.$', 1) AS BIGINT) * 60
              + TRY_CAST(regexp_extract(duration, '(?i)^([0-9]+) hr\. ([0-9]+) min\.$', 2) AS BIGINT) AS DOUBLE)
  WHEN regexp_matches(duration, '(?i)^([0-9]+) min\. per ep\.$')
    THEN CAST(TRY_CAST(regexp_extract(duration, '(?i)^([0-9]+) min\. per ep\.$', 1) AS BIGINT) AS DOUBLE)
  WHEN regexp_matches(duration, '(?is)^([0-9]+) min\.?( .*)?$')
    THEN CAST(TRY_CAST(regexp_extract(duration, '(?is)^([0-9]+) min\.?( .*)?$', 1) AS BIGINT) AS DOUBLE)
  WHEN regexp_matches(duration, '(?i)^([0-9]+) hr\.?$')
    THEN CAST(TRY_CAST(regexp_extract(duration, '(?i)^([0-9]+) hr\.?$', 1) AS BIGINT) * 60 AS DOUBLE)
  WHEN regexp_matches(duration, '(?i)^([0-9]+) sec\.?$')
    THEN ((TRY_CAST(regexp_extract(duration, '(?i)^([0-9]+) sec\.?$', 1) AS BIGINT) * 200 + 60) // 120) / 100.0
END
"""

RATING_EXPR = """
CASE WHEN rating LIKE '%-%' THEN
  CASE WHEN lower(rating) LIKE 'g%' THEN 'G'
       WHEN lower(rating) LIKE 'pg-13%' THEN 'PG-13'
       WHEN lower(rating) LIKE 'r+%' THEN 'R+'
       WHEN lower(rating) LIKE 'pg%' THEN 'PG'
       WHEN lower(rating) LIKE 'none%' THEN 'None'
       ELSE 'R-17+' END
ELSE rating END
"""

# Tie-break of the one-row-per-item_id picks: the remaining raw columns in table
# order, NULL first (the order of a struct comparison).
_REST = [c for c in RAW_TITLE_SCHEMA.fieldNames() if c not in ("item_id", "load_batch", "crawled_at")]
EARLIEST_FIRST = ", ".join(["load_batch", "crawled_at"] + [f"{c} NULLS FIRST" for c in _REST])
LATEST_FIRST = ", ".join(["load_batch DESC", "crawled_at DESC"] + [f"{c} DESC NULLS LAST" for c in _REST])

BREAKS_SCORE = "coalesce(score < 0 OR score > 10, false)"
BREAKS_RANKING = "coalesce(ranking <= 0, false)"
BREAKS_COUNTS = "coalesce(members < 0 OR favorites < 0, false)"

DROP_BLANK_NAMES_SQL = """
SELECT item_id, name, load_batch, crawled_at FROM anime_raw
WHERE name IS NOT NULL AND regexp_matches(name, '[^ ]')
"""

TRIM_STUDIO_SQL = "SELECT item_id, load_batch, crawled_at, trim(studio, ' ') AS studio FROM anime_raw"

REPLACE_SENTINELS_SQL = """
SELECT item_id, load_batch, crawled_at,
       CASE WHEN premiered IS NULL OR premiered = '?' THEN 'N/A' ELSE premiered END AS premiered,
       CASE WHEN studio IS NULL OR lower(trim(studio, ' ')) = 'none found, add some' THEN 'N/A'
            ELSE trim(studio, ' ') END AS studio
FROM anime_raw
"""

FILL_DEFAULT_EPISODES_SQL = "SELECT item_id, load_batch, crawled_at, coalesce(episodes, 1) AS episodes FROM anime_raw"

DURATION_MINUTES_SQL = f"""
SELECT item_id, load_batch, crawled_at, duration, {DURATION_MINUTES_EXPR} AS duration_min FROM anime_raw
"""

NORMALIZE_RATING_SQL = f"SELECT item_id, load_batch, crawled_at, {RATING_EXPR} AS rating FROM anime_raw"

IMPUTED_ROWS_SQL = f"""
WITH base AS (
  SELECT *, coalesce(episodes, 1) AS episodes_filled, {DURATION_MINUTES_EXPR} AS duration_min
  FROM anime_raw WHERE name IS NOT NULL AND regexp_matches(name, '[^ ]')
), peers AS (
  SELECT episodes_filled, sum(CAST(round(duration_min * 100) AS BIGINT)) AS sh, count(*) AS n
  FROM base WHERE duration_min IS NOT NULL GROUP BY episodes_filled
)
SELECT base.* EXCLUDE (episodes, duration_min, episodes_filled), base.episodes_filled AS episodes,
       coalesce(base.duration_min, ((2 * peers.sh + peers.n) // (2 * peers.n)) / 100.0) AS duration_min
FROM base LEFT JOIN peers ON base.episodes_filled = peers.episodes_filled
"""

IMPUTE_DURATION_SQL = f"""
SELECT item_id, load_batch, crawled_at, episodes, duration_min FROM ({IMPUTED_ROWS_SQL})
"""

CLEAN_CATALOG_SQL = f"""
WITH imputed AS ({IMPUTED_ROWS_SQL}),
kept AS (
  SELECT * REPLACE (
    CASE WHEN premiered IS NULL OR premiered = '?' THEN 'N/A' ELSE premiered END AS premiered,
    CASE WHEN studio IS NULL OR lower(trim(studio, ' ')) = 'none found, add some' THEN 'N/A'
         ELSE trim(studio, ' ') END AS studio,
    {RATING_EXPR} AS rating)
  FROM imputed
  WHERE NOT {BREAKS_SCORE} AND NOT {BREAKS_RANKING} AND NOT {BREAKS_COUNTS}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY {EARLIEST_FIRST}, duration_min NULLS FIRST) AS rn
  FROM kept
)
SELECT item_id, name, score, ranking, genres, item_type, studio, premiered, synopsis, episodes, status, duration,
       duration_min, popularity, rating, members, favorites, crawler, load_batch, crawled_at
FROM ranked WHERE rn = 1
"""

RELEASE_YEAR_SQL = f"""
SELECT item_id, premiered, CASE WHEN premiered = 'N/A' THEN premiered ELSE right(premiered, 4) END AS year
FROM ({CLEAN_CATALOG_SQL})
"""

DEDUP_BY_ITEM_ID_SQL = f"""
SELECT item_id, name, members, load_batch, crawled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY {EARLIEST_FIRST}) AS rn
  FROM anime_raw) WHERE rn = 1
"""

VALIDATE_LOAD_BATCHES_SQL = f"""
SELECT load_batch, count(*) AS rows,
       count(*) FILTER (WHERE {BREAKS_SCORE} OR {BREAKS_RANKING} OR {BREAKS_COUNTS}) AS violations,
       count(*) FILTER (WHERE {BREAKS_SCORE} OR {BREAKS_RANKING} OR {BREAKS_COUNTS}) = 0 AS accepted,
       CASE WHEN bool_or({BREAKS_SCORE}) THEN 'score' WHEN bool_or({BREAKS_RANKING}) THEN 'ranking'
            WHEN bool_or({BREAKS_COUNTS}) THEN 'counts' END AS first_rule
FROM anime_raw GROUP BY load_batch
"""

LOAD_BATCH_QUALITY_SQL = f"""
WITH d AS (SELECT load_batch, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM anime_raw) GROUP BY load_batch)
SELECT r.load_batch, count(*) AS rows, count(DISTINCT item_id) AS distinct_items,
       count(*) - any_value(d.distinct_rows) AS repeated_rows,
       count(*) FILTER (WHERE name IS NULL OR NOT regexp_matches(name, '[^ ]')) AS blank_names,
       count(*) FILTER (WHERE duration IS NOT NULL AND ({DURATION_MINUTES_EXPR}) IS NULL) AS unreadable_duration,
       count(*) FILTER (WHERE {BREAKS_SCORE} OR {BREAKS_RANKING} OR {BREAKS_COUNTS}) AS violations
FROM anime_raw r JOIN d ON r.load_batch = d.load_batch GROUP BY r.load_batch
"""

QUARANTINE_REPORT_SQL = f"""
WITH r AS (
  SELECT load_batch,
         CASE WHEN {BREAKS_SCORE} THEN 'score' WHEN {BREAKS_RANKING} THEN 'ranking'
              WHEN {BREAKS_COUNTS} THEN 'counts' END AS rule
  FROM anime_raw WHERE name IS NOT NULL AND regexp_matches(name, '[^ ]'))
SELECT load_batch, rule,
       CASE rule WHEN 'score' THEN 'Score must be between 0 and 10'
                 WHEN 'ranking' THEN 'Ranking must be a positive number'
                 ELSE 'Members and Favorites must be non-negative' END AS message,
       count(*) AS rows
FROM r WHERE rule IS NOT NULL GROUP BY load_batch, rule
"""

INSERT_NEW_TITLES_SQL = """
WITH last AS (SELECT max(load_batch) AS b FROM anime_raw),
arriving AS (SELECT * FROM anime_raw WHERE load_batch = (SELECT b FROM last)),
stored AS (SELECT DISTINCT name FROM anime_raw WHERE load_batch < (SELECT b FROM last) AND name IS NOT NULL),
fresh AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY crawled_at, item_id) AS rn
  FROM arriving WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM stored))
SELECT item_id, name, load_batch, crawled_at FROM fresh WHERE rn = 1
UNION ALL
SELECT item_id, name, load_batch, crawled_at FROM arriving WHERE name IS NULL
"""

LATEST_CRAWL_PER_ITEM_SQL = f"""
SELECT item_id, name, score, members, favorites, load_batch, crawled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY {LATEST_FIRST}) AS rn
  FROM anime_raw) WHERE rn = 1
"""
