"""Report tables behind the catalog charts, over the clean catalog and its star schema.

Group counts use partial (map-side) aggregation; shares are computed from
integer counts with exact half-up rounding; ranks are assigned after the
aggregation, over one row per label, so no window ever sees raw rows.
Scalars that a report needs (a total, the score range) are scalar subqueries in
the plan, not values pulled to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_engine.functions.parsers import half_up_div, release_year
from catalog_engine.operators import normalize as N
from catalog_engine.plans.catalog import CLEAN_CATALOG_SQL
from catalog_engine.plans.star import star_tables
from catalog_engine.session import job_dir
from catalog_engine.sources.sinks import write_version


def share_of_total(counts: DataFrame, n: str = "n", places: int = 1) -> Column:
    """``100 * n / sum(n)`` rounded half-up to ``places`` decimals (a column of ``counts``)."""
    total = counts.select(F.sum(n)).scalar()
    scale = 10 ** places
    return (half_up_div(F.col(n) * (100 * scale), total) / float(scale)).cast("double")


def count_by_genre(spark: SparkSession, base_dir: str, tables: N.StarSchema | None = None) -> DataFrame:
    """Title-genre links per genre (repeated tokens count twice)."""
    t = tables or star_tables(spark, base_dir)
    return t["genre_links"].groupBy("genre").agg(F.count(F.lit(1)).alias("n"))


def count_by_studio(spark: SparkSession, base_dir: str, tables: N.StarSchema | None = None) -> DataFrame:
    """Title-studio links per studio, 'N/A' included."""
    t = tables or star_tables(spark, base_dir)
    return t["studio_links"].groupBy("studio").agg(F.count(F.lit(1)).alias("n"))


def status_shares(spark: SparkSession, base_dir: str, tables: N.StarSchema | None = None) -> DataFrame:
    """Titles per airing status (NULL is a group) with percentage shares."""
    t = tables or star_tables(spark, base_dir)
    counts = t.clean.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("status", "n", share_of_total(counts).alias("share"))


def rating_shares(spark: SparkSession, base_dir: str, tables: N.StarSchema | None = None) -> DataFrame:
    """Titles per age rating, largest first, with percentage shares."""
    t = tables or star_tables(spark, base_dir)
    # An item has a rating key exactly when its rating is not NULL, so the
    # dimension join reduces to a filter.
    counts = (t.clean.filter(F.col("rating").isNotNull())
              .groupBy("rating").agg(F.count(F.lit(1)).alias("n")))
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("rating"))))
    return ranked.select("rank", "rating", "n", share_of_total(counts).alias("share"))


def count_by_year(spark: SparkSession, base_dir: str, tables: N.StarSchema | None = None) -> DataFrame:
    """Titles per release year, oldest first; 'N/A' years excluded, empty years not filled in."""
    t = tables or star_tables(spark, base_dir)
    years = (t.clean.filter(F.col("premiered").isNotNull())
             .select(release_year("premiered").alias("year")).filter(F.col("year") != "N/A"))
    counts = years.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.row_number().over(Window.orderBy("year")).alias("rank"), "year", "n")


def type_shares(spark: SparkSession, base_dir: str, tables: N.StarSchema | None = None) -> DataFrame:
    """Named titles per type with percentage shares."""
    t = tables or star_tables(spark, base_dir)
    counts = (t.clean.filter(F.col("item_type").isNotNull())
              .groupBy("item_type").agg(F.count("name").alias("n")))
    return counts.select("item_type", "n", share_of_total(counts).alias("share"))


def frequency_weights(counts: DataFrame, label: str, max_words: int = 200) -> DataFrame:
    """Word-cloud weights: the ``max_words`` most frequent labels, each count over the largest."""
    top = counts.orderBy(F.desc("n"), F.asc(label)).limit(max_words)
    w = Window.orderBy(F.desc("n"), F.asc(label))
    return top.select(F.row_number().over(w).alias("rank"), label, "n",
                      (F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"))


def genre_word_weights(spark: SparkSession, base_dir: str, tables: N.StarSchema | None = None) -> DataFrame:
    t = tables or star_tables(spark, base_dir)
    return frequency_weights(count_by_genre(spark, base_dir, t), "genre")


def studio_word_weights(spark: SparkSession, base_dir: str, tables: N.StarSchema | None = None) -> DataFrame:
    t = tables or star_tables(spark, base_dir)
    return frequency_weights(count_by_studio(spark, base_dir, t), "studio")


def top_by_members(spark: SparkSession, base_dir: str, n: int = 10, tables: N.StarSchema | None = None) -> DataFrame:
    """The ``n`` titles with the most members; ties by item_id."""
    t = tables or star_tables(spark, base_dir)
    top = (t.clean.filter(F.col("members").isNotNull())
           .select("item_id", "name", "members")
           .orderBy(F.desc("members"), F.asc("item_id")).limit(n))
    return top.select(F.row_number().over(Window.orderBy(F.desc("members"), F.asc("item_id"))).alias("rank"),
                      "item_id", "name", "members")


def preview(df: DataFrame, order_by: list, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a result in a stated order (a top-n, planned as one sorted limit)."""
    return df.orderBy(*order_by).limit(n)


def _scores(t: N.StarSchema) -> DataFrame:
    return t.clean.select("score").filter(F.col("score").isNotNull())


def histogram(scores: DataFrame, column: str = "score", bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; the last bin is closed; empty bins kept.

    A single distinct value widens the range to [v - 0.5, v + 0.5].
    """
    spark = scores.sparkSession
    stats = scores.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    lo_raw = stats.select("lo").scalar()
    hi_raw = stats.select("hi").scalar()
    lo = F.when(lo_raw == hi_raw, lo_raw - 0.5).otherwise(lo_raw)
    hi = F.when(lo_raw == hi_raw, hi_raw + 0.5).otherwise(hi_raw)
    width = (hi - lo) / bins
    binned = scores.select(F.least(F.floor((F.col(column) - lo) / width) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"), (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .filter(lo_raw.isNotNull()))


def score_histogram(spark: SparkSession, base_dir: str, tables: N.StarSchema | None = None) -> DataFrame:
    """Distribution of clean title scores in ten equal-width bins."""
    t = tables or star_tables(spark, base_dir)
    return histogram(_scores(t))


def kernel_density(values: DataFrame, column: str = "score", points: int = 200, bins: int = 10) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced points over [min, max].

    Bandwidth is Scott's rule, ``stddev_samp * n^(-1/5)``; ``scaled`` multiplies
    the density by ``n * (max - min) / bins`` to overlay a histogram.  Values are
    first reduced to (value, multiplicity); each distinct value then adds its
    contribution to every point through an array, and the per-point sums are
    combined map-side, so the work is (distinct values x points) with no join.
    """
    stats = values.agg(F.count(column).alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi"),
                       F.stddev_samp(column).alias("sd"))
    n = stats.select("n").scalar()
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    h = stats.select(F.col("sd") * F.pow(F.col("n").cast("double"), -0.2)).scalar()
    counted = values.groupBy(column).agg(F.count(F.lit(1)).alias("_m"))
    prepared = counted.select(F.col(column).alias("v"), "_m", lo.alias("lo"), hi.alias("hi"), h.alias("h"),
                              n.alias("n")).filter((F.col("n") >= 2) & (F.col("h") > 0))
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    contributions = prepared.select(
        "n", "lo", "hi", "h",
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(points - 1)),
            lambda k: F.col("_m") * F.exp(-F.pow((F.col("lo") + k * step - F.col("v")) / F.col("h"), 2) / 2),
        )).alias("k", "c"))
    sums = contributions.groupBy("k").agg(F.sum("c").alias("s"), F.first("n").alias("n"), F.first("lo").alias("lo"),
                                          F.first("hi").alias("hi"), F.first("h").alias("h"))
    density = F.col("s") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    return sums.select(
        (F.col("k") + 1).cast("int").alias("point"),
        (F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / (points - 1)).alias("x"),
        density.alias("density"),
        (density * F.col("n") * (F.col("hi") - F.col("lo")) / bins).alias("scaled"),
    )


def score_density(spark: SparkSession, base_dir: str, tables: N.StarSchema | None = None) -> DataFrame:
    """Smoothed score distribution: Gaussian kernel density at 200 points."""
    t = tables or star_tables(spark, base_dir)
    return kernel_density(_scores(t))


def genre_score_summary(spark: SparkSession, base_dir: str, tables: N.StarSchema | None = None) -> DataFrame:
    """Per genre: titles carrying it (once each) and their score count, mean, min and max."""
    t = tables or star_tables(spark, base_dir)
    links = t["genre_links"].select("item_id", "genre").distinct()
    scored = links.join(t.clean.select("item_id", "score"), "item_id")
    return scored.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"), F.count("score").alias("scored"), F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))


def genres_by_year(spark: SparkSession, base_dir: str, tables: N.StarSchema | None = None) -> DataFrame:
    """Genre link counts per release year (repeats counted), 'N/A' years excluded."""
    t = tables or star_tables(spark, base_dir)
    years = t.clean.select("item_id", release_year("premiered").alias("year")).filter(
        F.col("year").isNotNull() & (F.col("year") != "N/A"))
    return (t["genre_links"].join(years, "item_id")
            .groupBy("year", "genre").agg(F.count(F.lit(1)).alias("n")))


def studio_member_totals(spark: SparkSession, base_dir: str, tables: N.StarSchema | None = None) -> DataFrame:
    """Per studio: its titles (once each) and their total and mean members."""
    t = tables or star_tables(spark, base_dir)
    links = t["studio_links"].select("item_id", "studio").distinct()
    joined = links.join(t.clean.select("item_id", "members"), "item_id")
    return joined.groupBy("studio").agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum(F.col("members").cast("long")).alias("members_total"),
        (F.sum(F.col("members").cast("long")) / F.count("members")).alias("members_mean"))


def _chart(df: DataFrame, chart: str, label: Column, value: Column, order: list[Column]) -> DataFrame:
    return df.select(F.lit(chart).alias("chart"), F.row_number().over(Window.orderBy(*order)).alias("position"),
                     label.cast("string").alias("label"), value.cast("double").alias("value"))


def chart_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data of all eight catalog charts as one long (chart, position, label, value) table.

    Each chart is also written as its own table below the working folder.  All
    eight derive from one stored copy of the clean table.
    """
    t = star_tables(spark, base_dir)
    charts = {
        "genre": _chart(count_by_genre(spark, base_dir, tables=t), "genre", F.col("genre"), F.col("n"),
                        [F.asc_nulls_first("genre")]),
        "studio": _chart(count_by_studio(spark, base_dir, tables=t), "studio", F.col("studio"), F.col("n"),
                         [F.asc_nulls_first("studio")]),
        "status": _chart(status_shares(spark, base_dir, tables=t), "status", F.col("status"), F.col("n"),
                         [F.asc_nulls_first("status")]),
        "rating": _chart(rating_shares(spark, base_dir, tables=t), "rating", F.col("rating"), F.col("n"), [F.asc("rank")]),
        "year": _chart(count_by_year(spark, base_dir, tables=t), "year", F.col("year"), F.col("n"), [F.asc("rank")]),
        "type": _chart(type_shares(spark, base_dir, tables=t), "type", F.col("item_type"), F.col("n"),
                       [F.asc_nulls_first("item_type")]),
        "top_members": _chart(top_by_members(spark, base_dir, tables=t), "top_members", F.col("name"), F.col("members"),
                              [F.asc("rank")]),
        "score_histogram": _chart(score_histogram(spark, base_dir, tables=t), "score_histogram", F.col("bin"), F.col("n"),
                                  [F.asc("bin")]),
    }
    root = job_dir(spark, "chart_datasets", base_dir)
    out = None
    for name, df in charts.items():
        path = write_version(df, f"{root}/{name}")
        stored = spark.read.parquet(path)
        out = stored if out is None else out.unionByName(stored)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports, built on the clean-catalog SQL.

_CLEAN = f"clean AS ({CLEAN_CATALOG_SQL})"
_GENRE_LINKS = """genre_links AS (
  SELECT item_id, trim(unnest(string_split(genres, ',')), ' ') AS genre FROM clean WHERE genres IS NOT NULL)"""
_STUDIO_LINKS = """studio_links AS (
  SELECT item_id, trim(unnest(string_split(studio, ',')), ' ') AS studio FROM clean WHERE studio IS NOT NULL)"""
_YEAR = "CASE WHEN premiered = 'N/A' THEN premiered ELSE right(premiered, 4) END"


def _share_sql(n: str = "n") -> str:
    return f"((2 * 1000 * {n} + sum({n}) OVER ()) // (2 * sum({n}) OVER ())) / 10.0"


COUNT_BY_GENRE_SQL = f"""
WITH {_CLEAN}, {_GENRE_LINKS}
SELECT genre, count(*) AS n FROM genre_links GROUP BY genre
"""

COUNT_BY_STUDIO_SQL = f"""
WITH {_CLEAN}, {_STUDIO_LINKS}
SELECT studio, count(*) AS n FROM studio_links GROUP BY studio
"""

STATUS_SHARES_SQL = f"""
WITH {_CLEAN}, c AS (SELECT status, count(*) AS n FROM clean GROUP BY status)
SELECT status, n, {_share_sql()} AS share FROM c
"""

RATING_SHARES_SQL = f"""
WITH {_CLEAN}, c AS (SELECT rating, count(*) AS n FROM clean WHERE rating IS NOT NULL GROUP BY rating)
SELECT CAST(row_number() OVER (ORDER BY n DESC, rating) AS INTEGER) AS rank, rating, n, {_share_sql()} AS share
FROM c
"""

COUNT_BY_YEAR_SQL = f"""
WITH {_CLEAN}, c AS (
  SELECT {_YEAR} AS year, count(*) AS n FROM clean
  WHERE premiered IS NOT NULL AND {_YEAR} <> 'N/A' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS rank, year, n FROM c
"""

TYPE_SHARES_SQL = f"""
WITH {_CLEAN}, c AS (SELECT item_type, count(name) AS n FROM clean WHERE item_type IS NOT NULL GROUP BY item_type)
SELECT item_type, n, {_share_sql()} AS share FROM c
"""


def _word_weights_sql(counts_sql: str, label: str) -> str:
    return f"""
WITH counts AS ({counts_sql}),
top AS (SELECT * FROM counts ORDER BY n DESC, {label} LIMIT 200)
SELECT CAST(row_number() OVER (ORDER BY n DESC, {label}) AS INTEGER) AS rank, {label}, n,
       n / max(n) OVER () AS weight
FROM top
"""


GENRE_WORD_WEIGHTS_SQL = _word_weights_sql(COUNT_BY_GENRE_SQL, "genre")
STUDIO_WORD_WEIGHTS_SQL = _word_weights_sql(COUNT_BY_STUDIO_SQL, "studio")

TOP_BY_MEMBERS_SQL = f"""
WITH {_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY members DESC, item_id) AS INTEGER) AS rank, item_id, name, members
FROM clean WHERE members IS NOT NULL ORDER BY members DESC, item_id LIMIT 10
"""

SCORE_HISTOGRAM_SQL = f"""
WITH {_CLEAN}, s AS (SELECT score FROM clean WHERE score IS NOT NULL),
r AS (SELECT CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
             CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi,
             count(*) AS n FROM s),
b AS (SELECT CAST(least(floor((s.score - r.lo) / ((r.hi - r.lo) / 10)) + 1, 10) AS INTEGER) AS bin, count(*) AS n
      FROM s, r GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11))
SELECT g.bin, r.lo + (g.bin - 1) * ((r.hi - r.lo) / 10) AS lower, r.lo + g.bin * ((r.hi - r.lo) / 10) AS upper,
       coalesce(b.n, 0) AS n
FROM g CROSS JOIN r LEFT JOIN b ON g.bin = b.bin
WHERE r.n > 0
"""

SCORE_DENSITY_SQL = f"""
WITH {_CLEAN}, s AS (SELECT score FROM clean WHERE score IS NOT NULL),
r AS (SELECT count(*) AS n, min(score) AS lo, max(score) AS hi,
             stddev_samp(score) * pow(count(*), -0.2) AS h FROM s),
g AS (SELECT CAST(range AS INTEGER) AS point FROM range(1, 201))
SELECT g.point, r.lo + (g.point - 1) * (r.hi - r.lo) / 199 AS x,
       sum(exp(-pow((r.lo + (g.point - 1) * (r.hi - r.lo) / 199 - s.score) / r.h, 2) / 2))
         / (r.n * r.h * sqrt(2 * pi())) AS density,
       sum(exp(-pow((r.lo + (g.point - 1) * (r.hi - r.lo) / 199 - s.score) / r.h, 2) / 2))
         / (r.n * r.h * sqrt(2 * pi())) * r.n * (r.hi - r.lo) / 10 AS scaled
FROM g CROSS JOIN r CROSS JOIN s
WHERE r.n >= 2 AND r.h > 0
GROUP BY g.point, r.lo, r.hi, r.n, r.h
"""

GENRE_SCORE_SUMMARY_SQL = f"""
WITH {_CLEAN}, {_GENRE_LINKS}, links AS (SELECT DISTINCT item_id, genre FROM genre_links)
SELECT l.genre, count(*) AS titles, count(c.score) AS scored, avg(c.score) AS mean_score,
       min(c.score) AS min_score, max(c.score) AS max_score
FROM links l JOIN clean c ON l.item_id = c.item_id GROUP BY l.genre
"""

GENRES_BY_YEAR_SQL = f"""
WITH {_CLEAN}, {_GENRE_LINKS}
SELECT {_YEAR} AS year, g.genre, count(*) AS n
FROM genre_links g JOIN clean c ON g.item_id = c.item_id
WHERE c.premiered IS NOT NULL AND {_YEAR} <> 'N/A' GROUP BY 1, 2
"""

STUDIO_MEMBER_TOTALS_SQL = f"""
WITH {_CLEAN}, {_STUDIO_LINKS}, links AS (SELECT DISTINCT item_id, studio FROM studio_links)
SELECT l.studio, count(*) AS titles, CAST(sum(c.members) AS BIGINT) AS members_total,
       sum(c.members) / count(c.members) AS members_mean
FROM links l JOIN clean c ON l.item_id = c.item_id GROUP BY l.studio
"""

CHART_DATASETS_SQL = f"""
SELECT 'genre' AS chart, CAST(row_number() OVER (ORDER BY genre NULLS FIRST) AS INTEGER) AS position,
       genre AS label, CAST(n AS DOUBLE) AS value FROM ({COUNT_BY_GENRE_SQL})
UNION ALL
SELECT 'studio', CAST(row_number() OVER (ORDER BY studio NULLS FIRST) AS INTEGER), studio, CAST(n AS DOUBLE)
FROM ({COUNT_BY_STUDIO_SQL})
UNION ALL
SELECT 'status', CAST(row_number() OVER (ORDER BY status NULLS FIRST) AS INTEGER), status, CAST(n AS DOUBLE)
FROM ({STATUS_SHARES_SQL})
UNION ALL
SELECT 'rating', rank, rating, CAST(n AS DOUBLE) FROM ({RATING_SHARES_SQL})
UNION ALL
SELECT 'year', rank, year, CAST(n AS DOUBLE) FROM ({COUNT_BY_YEAR_SQL})
UNION ALL
SELECT 'type', CAST(row_number() OVER (ORDER BY item_type NULLS FIRST) AS INTEGER), item_type, CAST(n AS DOUBLE)
FROM ({TYPE_SHARES_SQL})
UNION ALL
SELECT 'top_members', rank, name, CAST(members AS DOUBLE) FROM ({TOP_BY_MEMBERS_SQL})
UNION ALL
SELECT 'score_histogram', bin, CAST(bin AS VARCHAR), CAST(n AS DOUBLE) FROM ({SCORE_HISTOGRAM_SQL})
"""
