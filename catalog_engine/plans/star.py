"""Jobs that build, check and re-join the star schema of the clean catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.operators import normalize as N
from catalog_engine.plans.catalog import CLEAN_CATALOG_SQL, raw_titles, stored_clean_titles
from catalog_engine.sources.tables import table_path
from catalog_engine.session import job_dir
from catalog_engine.sources.sinks import input_fingerprint, stored


def star_tables(spark: SparkSession, base_dir: str) -> N.StarSchema:
    """The nine normalized tables of the stored clean catalog.

    Each keyed table is stored on first use, per state of the raw table's
    files, so the normalization job, the key checks and the single-table
    queries number rows once and then share the result.
    """
    root = job_dir(spark, "star_schema", base_dir)
    fingerprint = input_fingerprint(spark, [table_path(base_dir, "anime_raw")])

    def store(name, build):
        return stored(spark, f"{root}/{name}", fingerprint, build)

    return N.normalize_catalog(stored_clean_titles(spark, base_dir), store)


def statistics_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures table: one keyed row per clean title, keys in item_id order."""
    return star_tables(spark, base_dir)["statistics"]


def premieres_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_tables(spark, base_dir)["premieres"]


def ratings_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_tables(spark, base_dir)["ratings"]


def item_types_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_tables(spark, base_dir)["item_types"]


def genres_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_tables(spark, base_dir)["genres"]


def studios_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_tables(spark, base_dir)["studios"]


def item_genres_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_tables(spark, base_dir)["item_genres"]


def item_studios_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_tables(spark, base_dir)["item_studios"]


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key violations of the raw table's item_id and of every normalized table."""
    return N.key_violations(star_tables(spark, base_dir), raw=raw_titles(spark, base_dir))


class KeyViolationError(RuntimeError):
    pass


def write_star_schema(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All nine tables, stored (built if this raw-table state has none yet) and read back."""
    tables = star_tables(spark, base_dir)
    return {name: df for name, df in tables.items()}


def normalize_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all nine tables, check every key on what was written, return ``items``.

    The check reads the written tables back, so it verifies what readers will
    see; any violation fails the job.
    """
    written = write_star_schema(spark, base_dir)
    violations = N.key_violations(written)
    found = violations.select(F.count(F.lit(1))).first()[0]
    if found:
        raise KeyViolationError(f"{found} star schema key violations, e.g. {violations.limit(5).collect()}")
    return written["items"]


def denormalized_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine tables re-joined: one row per title x genre link x studio link."""
    return N.denormalize(star_tables(spark, base_dir))


def collapsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.collapse_catalog(star_tables(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the star schema, built on the clean-catalog SQL.


_CLEAN = f"clean AS ({CLEAN_CATALOG_SQL})"

STATISTICS_TABLE_SQL = f"""
WITH {_CLEAN}
SELECT row_number() OVER (ORDER BY item_id) AS statistic_id, ranking, favorites, score, popularity, members
FROM clean
"""

PREMIERES_DIMENSION_SQL = f"""
WITH {_CLEAN}
SELECT row_number() OVER (ORDER BY premiered) AS premiered_id, premiered
FROM (SELECT DISTINCT premiered FROM clean WHERE premiered IS NOT NULL)
"""

RATINGS_DIMENSION_SQL = f"""
WITH {_CLEAN}
SELECT row_number() OVER (ORDER BY rating) AS rating_id, rating
FROM (SELECT DISTINCT rating FROM clean WHERE rating IS NOT NULL)
"""

ITEM_TYPES_DIMENSION_SQL = f"""
WITH {_CLEAN}
SELECT row_number() OVER (ORDER BY item_type) AS item_type_id, item_type
FROM (SELECT DISTINCT item_type FROM clean WHERE item_type IS NOT NULL)
"""


def _tokens_sql(column: str, label: str) -> str:
    return f"""tokens AS (
  SELECT item_id, pos, trim(tok, ' ') AS {label}
  FROM (SELECT item_id, unnest(string_split({column}, ',')) AS tok,
               generate_subscripts(string_split({column}, ','), 1) AS pos
        FROM clean WHERE {column} IS NOT NULL))"""


GENRES_DIMENSION_SQL = f"""
WITH {_CLEAN}, {_tokens_sql('genres', 'genre')}
SELECT row_number() OVER (ORDER BY genre) AS genre_id, genre FROM (SELECT DISTINCT genre FROM tokens)
"""

STUDIOS_DIMENSION_SQL = f"""
WITH {_CLEAN}, {_tokens_sql('studio', 'studio')}
SELECT row_number() OVER (ORDER BY studio) AS studio_id, studio FROM (SELECT DISTINCT studio FROM tokens)
"""

ITEM_GENRES_BRIDGE_SQL = f"""
WITH {_CLEAN}, {_tokens_sql('genres', 'genre')},
dim AS (SELECT row_number() OVER (ORDER BY genre) AS genre_id, genre FROM (SELECT DISTINCT genre FROM tokens))
SELECT row_number() OVER (ORDER BY t.item_id, t.pos) AS item_genre_id, t.item_id, d.genre_id
FROM tokens t JOIN dim d ON t.genre = d.genre
"""

ITEM_STUDIOS_BRIDGE_SQL = f"""
WITH {_CLEAN}, {_tokens_sql('studio', 'studio')},
dim AS (SELECT row_number() OVER (ORDER BY studio) AS studio_id, studio FROM (SELECT DISTINCT studio FROM tokens))
SELECT row_number() OVER (ORDER BY t.item_id, t.pos) AS item_studio_id, t.item_id, d.studio_id
FROM tokens t JOIN dim d ON t.studio = d.studio
"""

NORMALIZE_CATALOG_SQL = f"""
WITH {_CLEAN},
p AS (SELECT row_number() OVER (ORDER BY premiered) AS premiered_id, premiered
      FROM (SELECT DISTINCT premiered FROM clean WHERE premiered IS NOT NULL)),
r AS (SELECT row_number() OVER (ORDER BY rating) AS rating_id, rating
      FROM (SELECT DISTINCT rating FROM clean WHERE rating IS NOT NULL)),
t AS (SELECT row_number() OVER (ORDER BY item_type) AS item_type_id, item_type
      FROM (SELECT DISTINCT item_type FROM clean WHERE item_type IS NOT NULL))
SELECT c.item_id, c.name, c.duration_min, c.synopsis, c.episodes, c.status,
       row_number() OVER (ORDER BY c.item_id) AS statistic_id, p.premiered_id, r.rating_id, t.item_type_id
FROM clean c LEFT JOIN p ON c.premiered = p.premiered LEFT JOIN r ON c.rating = r.rating
LEFT JOIN t ON c.item_type = t.item_type
"""

DENORMALIZED_CATALOG_SQL = f"""
WITH {_CLEAN}, {_tokens_sql('genres', 'genre')},
studio_tokens AS (
  SELECT item_id, trim(unnest(string_split(studio, ',')), ' ') AS studio FROM clean WHERE studio IS NOT NULL)
SELECT c.item_id, c.name, c.synopsis, c.episodes, c.status, c.duration_min, g.genre, s.studio, c.rating,
       c.premiered, c.item_type, c.ranking, c.popularity
FROM clean c JOIN tokens g ON c.item_id = g.item_id JOIN studio_tokens s ON c.item_id = s.item_id
WHERE c.rating IS NOT NULL AND c.premiered IS NOT NULL AND c.item_type IS NOT NULL
"""

COLLAPSED_CATALOG_SQL = f"""
WITH denorm AS ({DENORMALIZED_CATALOG_SQL})
SELECT min(item_id) AS item_id, name, synopsis, episodes, status, duration_min, rating, premiered, item_type,
       ranking, popularity,
       array_to_string(list_sort(list_distinct(list(genre))), ', ') AS genres,
       array_to_string(list_sort(list_distinct(list(studio))), ', ') AS studios
FROM denorm
WHERE name IS NOT NULL AND synopsis IS NOT NULL AND episodes IS NOT NULL AND status IS NOT NULL
  AND duration_min IS NOT NULL AND rating IS NOT NULL AND premiered IS NOT NULL AND item_type IS NOT NULL
  AND ranking IS NOT NULL AND popularity IS NOT NULL
GROUP BY name, synopsis, episodes, status, duration_min, rating, premiered, item_type, ranking, popularity
"""

KEY_VIOLATIONS_SQL = """
SELECT 'anime_raw.item_id' AS "check", 'repeated' AS kind, CAST(item_id AS VARCHAR) AS key_value, count(*) AS rows
FROM anime_raw WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT 'anime_raw.item_id', 'null', NULL, count(*) FROM anime_raw WHERE item_id IS NULL HAVING count(*) > 0
"""
