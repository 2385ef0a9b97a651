"""Jobs that follow the catalog over time: refreshing the stored clean table, and the version history of every title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_engine.operators import cleaning as C
from catalog_engine.operators.as_of import as_of_join
from catalog_engine.plans.backup import BACKUP_DIFFERENTIAL_SQL, differential
from catalog_engine.plans.catalog import (BREAKS_COUNTS, BREAKS_RANKING, BREAKS_SCORE, CLEAN_CATALOG_SQL,
                                          DURATION_MINUTES_EXPR, EARLIEST_FIRST, RATING_EXPR, raw_titles)
from catalog_engine.plans.recommend import Features, TITLE_INDEX_SQL, matched_entries
from catalog_engine.plans.reports import preview
from catalog_engine.session import ensure_checkpoint_dir, job_dir
from catalog_engine.sources.sinks import create_table_as, input_fingerprint, new_version_path, stored, write_version
from catalog_engine.sources.tables import RAW_TITLE_COLUMNS, read_table, table_path

RECORDED = RAW_TITLE_COLUMNS[RAW_TITLE_COLUMNS.index("name"):RAW_TITLE_COLUMNS.index("favorites") + 1]


def clean_table_of_backup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean table as it stood at the last full backup, stored once per state of the backup."""
    fingerprint = input_fingerprint(spark, [table_path(base_dir, "catalog_backup")])
    return stored(spark, job_dir(spark, "clean_backup", base_dir), fingerprint,
                  lambda: C.clean_catalog(read_table(spark, base_dir, "catalog_backup"))[0])


def refresh_clean_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored clean table brought up to date: only titles whose raw rows changed are cleaned again.

    Rows of other titles stay as they are, imputed minutes included.  Missing minutes of
    the changed titles are imputed from the whole table as it then stands.  The result
    is stored as a new table, touched rows that break a range rule are quarantined, and
    the first rows are shown.
    """
    ensure_checkpoint_dir(spark)
    root = job_dir(spark, "refreshed_catalog", base_dir)
    touched = differential(spark, base_dir).select("item_id").distinct().checkpoint()
    changed_rows = raw_titles(spark, base_dir).join(touched, "item_id", "left_semi")
    staged = C.stage_rules(changed_rows, impute=False)
    write_version(C.rejected_rows(staged), f"{root}/quarantine")

    untouched = clean_table_of_backup(spark, base_dir).join(touched, "item_id", "left_anti")
    table = (untouched.withColumn("touched", F.lit(False))
             .unionByName(C.finish_clean(staged).withColumn("touched", F.lit(True))).checkpoint())
    means = C.group_means(table, "duration_min", "episodes")
    refreshed = C.update_touched(table, touched, "item_id",
                                 lambda rows: C.fill_missing(rows, means, "duration_min", "episodes"))
    path = new_version_path(f"{root}/table")
    create_table_as(refreshed.select(*C.CLEAN_COLUMNS, "touched"), path)
    result = spark.read.parquet(path)
    preview(result, ["item_id"]).show()
    return result


def title_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the crawls recorded of every title, from when until when: one row per version.

    A reading is what one crawl saw at one time; of several rows for it the latest load
    counts.  A reading that differs from the one before it begins a new version, also if
    it returns to older values.  Readings are reduced to one per title and time before
    they are put in order, so repeated rows of a title never meet in one task.
    """
    latest = raw_titles(spark, base_dir).withColumn("_order", -F.col("load_batch"))
    readings = C.pick_per_key(latest, ["item_id", "crawled_at"], ["_order"]).select("item_id", "crawled_at", *RECORDED)
    in_time = Window.partitionBy("item_id").orderBy("crawled_at")
    recorded = F.struct(*RECORDED)
    begins = ~recorded.eqNullSafe(F.lag(recorded).over(in_time))
    versions = (readings.withColumn("_begins", begins.cast("int")).withColumn("version", F.sum("_begins").over(in_time).cast("int"))
                .groupBy("item_id", "version")
                .agg(F.min("crawled_at").alias("valid_from"), F.count(F.lit(1)).alias("observations"),
                     *[F.first(c).alias(c) for c in RECORDED]))
    until = F.lead("valid_from").over(Window.partitionBy("item_id").orderBy("version"))
    return versions.withColumn("valid_to", until).select("item_id", "version", "valid_from", "valid_to", "observations", *RECORDED)


def watched_title_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the catalog said about a title at the moment a user listed it, one row per matched watch-list entry.

    Entries older than the title's first reading keep their row, with NULLs.
    """
    matched = matched_entries(Features(spark, base_dir), read_table(spark, base_dir, "watch_lists"))
    said = ["score", "ranking", "members", "episodes", "status"]
    versions = title_history(spark, base_dir).select("item_id", "version", "valid_from", "valid_to", *said)
    return as_of_join(matched.select("entry_id", "user_id", "item_id", "added_at"), versions, "item_id", "added_at", "valid_from", "valid_to").select(
        "entry_id", "user_id", "item_id", "added_at", "version", *said)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_CLEAN = ", ".join(c for c in C.CLEAN_COLUMNS if c != "duration_min")

REFRESH_CLEAN_CATALOG_SQL = f"""
WITH touched AS (SELECT DISTINCT item_id FROM ({BACKUP_DIFFERENTIAL_SQL})),
cleaned AS (
  SELECT * REPLACE (
    coalesce(episodes, 1) AS episodes,
    CASE WHEN premiered IS NULL OR premiered = '?' THEN 'N/A' ELSE premiered END AS premiered,
    CASE WHEN studio IS NULL OR lower(trim(studio, ' ')) = 'none found, add some' THEN 'N/A'
         ELSE trim(studio, ' ') END AS studio,
    {RATING_EXPR} AS rating), {DURATION_MINUTES_EXPR} AS duration_min
  FROM anime_raw
  WHERE item_id IN (SELECT item_id FROM touched) AND name IS NOT NULL AND regexp_matches(name, '[^ ]')
    AND NOT {BREAKS_SCORE} AND NOT {BREAKS_RANKING} AND NOT {BREAKS_COUNTS}
), fresh AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY {EARLIEST_FIRST}, duration_min NULLS FIRST) AS rn FROM cleaned
), whole AS (
  SELECT {_CLEAN}, duration_min, false AS touched FROM ({CLEAN_CATALOG_SQL.replace("anime_raw", "catalog_backup")})
  WHERE item_id NOT IN (SELECT item_id FROM touched)
  UNION ALL SELECT {_CLEAN}, duration_min, true FROM fresh WHERE rn = 1
), peers AS (
  SELECT episodes, sum(CAST(round(duration_min * 100) AS BIGINT)) AS sh, count(*) AS n
  FROM whole WHERE duration_min IS NOT NULL GROUP BY episodes
)
SELECT {", ".join("w." + c for c in C.CLEAN_COLUMNS).replace("w.duration_min", """
       CASE WHEN w.touched AND w.duration_min IS NULL THEN ((2 * p.sh + p.n) // (2 * p.n)) / 100.0
            ELSE w.duration_min END AS duration_min""")}, w.touched
FROM whole w LEFT JOIN peers p ON w.episodes = p.episodes
"""

_RECORDED = ", ".join(RECORDED)

TITLE_HISTORY_SQL = f"""
WITH readings AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, crawled_at ORDER BY load_batch DESC,
                                 {", ".join(f"{c} NULLS FIRST" for c in [*RECORDED, "crawler"])}) AS rn
    FROM anime_raw) WHERE rn = 1
), compared AS (
  SELECT *, lag(item_id) OVER w IS NULL
            OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in RECORDED)} AS begins
  FROM readings WINDOW w AS (PARTITION BY item_id ORDER BY crawled_at)
), numbered AS (
  SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY item_id ORDER BY crawled_at) AS version FROM compared
), sizes AS (SELECT item_id, version, count(*) AS observations FROM numbered GROUP BY item_id, version)
SELECT n.item_id, n.version, n.crawled_at AS valid_from,
       lead(n.crawled_at) OVER (PARTITION BY n.item_id ORDER BY n.version) AS valid_to, s.observations, {_RECORDED}
FROM numbered n JOIN sizes s ON n.item_id = s.item_id AND n.version = s.version WHERE n.begins
"""

WATCHED_TITLE_VERSIONS_SQL = f"""
WITH {TITLE_INDEX_SQL}, h AS ({TITLE_HISTORY_SQL})
SELECT w.entry_id, w.user_id, idx.item_id, w.added_at, h.version, h.score, h.ranking, h.members, h.episodes, h.status
FROM watch_lists w JOIN idx ON w.title = idx.name
LEFT JOIN h ON h.item_id = idx.item_id AND h.valid_from <= w.added_at AND (h.valid_to IS NULL OR w.added_at < h.valid_to)
"""
