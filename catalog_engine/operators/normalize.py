"""Split the clean catalog into a star schema with surrogate keys, and join it back.

Tables (first column is the key):

* ``items``        item_id, name, duration_min, synopsis, episodes, status,
                   statistic_id, premiered_id, rating_id, item_type_id
* ``statistics``   statistic_id, ranking, favorites, score, popularity, members
* ``premieres``, ``ratings``, ``item_types``  (id, value) dimensions
* ``genres``, ``studios``                      (id, name) dimensions of list tokens
* ``item_genres``, ``item_studios``            bridges, one keyed row per list token

Dimension keys follow the code-point order of their values; the statistics and
bridge keys follow item_id (then token position), so every key is reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_engine.functions.parsers import release_year
from catalog_engine.operators.keys import check_foreign_key, check_unique_key, dense_key

MEASURES = ["ranking", "favorites", "score", "popularity", "members"]


def explode_list(df: DataFrame, column: str, keep: list[str], sep: str = ",",
                 token: str = "token") -> DataFrame:
    """One row per list token with its 0-based position; tokens lose surrounding U+0020 spaces.

    NULL gives no rows; an empty text gives one empty token; empty tokens are kept.
    """
    return (df.select(*keep, F.posexplode(F.split(F.col(column), sep)).alias("pos", "_raw"))
            .withColumn(token, F.trim(F.col("_raw"))).drop("_raw"))


def build_dimension(df: DataFrame, column: str, key: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` with keys 1..n in code-point order."""
    values = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return dense_key(values, [column], key).select(key, column)


def build_list_dimension(df: DataFrame, column: str, key: str, label: str) -> DataFrame:
    """Distinct tokens of a comma list with keys 1..n in code-point order.

    Studio and genre names grow with the catalog, so they are numbered per
    range partition rather than in one window.
    """
    tokens = explode_list(df, column, keep=[], token=label).select(label).distinct()
    return dense_key(tokens, [label], key).select(key, label)


def build_bridge(df: DataFrame, column: str, dim: DataFrame, dim_key: str, label: str,
                 bridge_key: str) -> DataFrame:
    """Many-to-many table: one row per list token, repeats kept, keyed by (item_id, position)."""
    tokens = explode_list(df, column, keep=["item_id"], token=label)
    linked = tokens.join(dim, on=label, how="inner")
    return dense_key(linked, ["item_id", "pos"], bridge_key).select(bridge_key, "item_id", dim_key)


def number_items(clean: DataFrame) -> DataFrame:
    """Clean items with ``statistic_id``: the rank of their item_id, found on the ids alone."""
    return clean.join(dense_key(clean.select("item_id"), ["item_id"], "statistic_id"), "item_id")


class StarSchema:
    """The nine tables of the star schema, each built on first use from the clean catalog."""

    NAMES = ["items", "statistics", "premieres", "ratings", "item_types", "genres", "item_genres", "studios",
             "item_studios"]

    def __init__(self, clean: DataFrame, store=None):
        """``store(name, build)``, when given, persists each keyed table on first use and returns it read back."""
        self.clean = clean
        self._store = store
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            build = getattr(self, "_build_" + name)
            keyed = name in self.NAMES or name == "numbered"
            self._built[name] = self._store(name, build) if self._store and keyed else build()
        return self._built[name]

    def items(self):
        return [(n, self[n]) for n in self.NAMES]

    def _build_numbered(self) -> DataFrame:
        return number_items(self.clean)

    def _build_statistics(self) -> DataFrame:
        return self["numbered"].select("statistic_id", *MEASURES)

    def _build_premieres(self) -> DataFrame:
        return build_dimension(self.clean, "premiered", "premiered_id")

    def _build_ratings(self) -> DataFrame:
        return build_dimension(self.clean, "rating", "rating_id")

    def _build_item_types(self) -> DataFrame:
        return build_dimension(self.clean, "item_type", "item_type_id")

    def _build_genres(self) -> DataFrame:
        return build_list_dimension(self.clean, "genres", "genre_id", "genre")

    def _build_studios(self) -> DataFrame:
        return build_list_dimension(self.clean, "studio", "studio_id", "studio")

    def _build_items(self) -> DataFrame:
        return (self["numbered"]
                .join(self["premieres"], on="premiered", how="left")
                .join(self["ratings"], on="rating", how="left")
                .join(self["item_types"], on="item_type", how="left")
                .select("item_id", "name", "duration_min", "synopsis", "episodes", "status",
                        "statistic_id", "premiered_id", "rating_id", "item_type_id"))

    def _build_genre_links(self) -> DataFrame:
        """(item_id, pos, genre) per genre token, without surrogate keys (for reports)."""
        return explode_list(self.clean, "genres", keep=["item_id"], token="genre")

    def _build_studio_links(self) -> DataFrame:
        """(item_id, pos, studio) per studio token, without surrogate keys (for reports)."""
        return explode_list(self.clean, "studio", keep=["item_id"], token="studio")

    def _build_item_genres(self) -> DataFrame:
        return build_bridge(self.clean, "genres", self["genres"], "genre_id", "genre", "item_genre_id")

    def _build_item_studios(self) -> DataFrame:
        return build_bridge(self.clean, "studio", self["studios"], "studio_id", "studio", "item_studio_id")


def normalize_catalog(clean: DataFrame, store=None) -> StarSchema:
    """The nine tables of the star schema from the clean catalog (one row per item_id)."""
    return StarSchema(clean, store)


PRIMARY_KEYS = {
    "items": "item_id", "statistics": "statistic_id", "premieres": "premiered_id", "ratings": "rating_id",
    "item_types": "item_type_id", "genres": "genre_id", "item_genres": "item_genre_id", "studios": "studio_id",
    "item_studios": "item_studio_id",
}
UNIQUE_KEYS = {"genres": "genre", "studios": "studio"}
FOREIGN_KEYS = [
    ("items", "statistic_id", "statistics", "statistic_id"),
    ("items", "premiered_id", "premieres", "premiered_id"),
    ("items", "rating_id", "ratings", "rating_id"),
    ("items", "item_type_id", "item_types", "item_type_id"),
    ("item_genres", "item_id", "items", "item_id"),
    ("item_genres", "genre_id", "genres", "genre_id"),
    ("item_studios", "item_id", "items", "item_id"),
    ("item_studios", "studio_id", "studios", "studio_id"),
]


def key_violations(tables, raw: DataFrame | None = None) -> DataFrame:
    """Primary-key, unique and foreign-key violations across the tables (and the raw table's item_id)."""
    parts = []
    if raw is not None:
        parts.append(check_unique_key(raw, ["item_id"], "anime_raw.item_id"))
    for table, key in PRIMARY_KEYS.items():
        parts.append(check_unique_key(tables[table], [key], f"{table}.{key}"))
    for table, key in UNIQUE_KEYS.items():
        parts.append(check_unique_key(tables[table], [key], f"{table}.{key}", nullable=True))
    for child, col, parent, pcol in FOREIGN_KEYS:
        parts.append(check_foreign_key(tables[child], col, tables[parent], pcol, f"{child}.{col}"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def denormalize(tables) -> DataFrame:
    """Inner joins of the nine tables: one row per item x genre link x studio link.

    An item missing any link (NULL key, no genre or no studio token) is absent.
    Surrogate keys only connect tables that all derive from the clean catalog,
    and an item has a dimension key exactly when its value is not NULL, so the
    join is computed from the clean rows and their token links without
    numbering anything.
    """
    t = tables
    clean = t.clean.dropna(subset=["rating", "premiered", "item_type"]).drop("studio", "genres")
    return (clean.join(t["genre_links"].select("item_id", "genre"), "item_id")
            .join(t["studio_links"].select("item_id", "studio"), "item_id")
            .select("item_id", "name", "synopsis", "episodes", "status", "duration_min", "genre", "studio",
                    "rating", "premiered", "item_type", "ranking", "popularity"))


COLLAPSE_KEYS = ["name", "synopsis", "episodes", "status", "duration_min", "rating", "premiered", "item_type",
                 "ranking", "popularity"]


def collapse_catalog(tables) -> DataFrame:
    """One row per distinct title record with its sorted, distinct genre and studio lists.

    Equivalent to grouping the denormalized join by its ten scalar columns, but
    each item's genres and studios are first reduced to one set per item, so the
    genre x studio fan-out is never built.  Items equal in all ten columns merge
    under their lowest item_id; a NULL in any of them drops the row.
    """
    return merge_equal_records(with_list_sets(tables))


def with_list_sets(tables) -> DataFrame:
    """Clean items that have genre and studio tokens, with the distinct ones as arrays."""
    genre_sets = tables["genre_links"].groupBy("item_id").agg(F.collect_set("genre").alias("_g"))
    studio_sets = tables["studio_links"].groupBy("item_id").agg(F.collect_set("studio").alias("_s"))
    return tables.clean.join(genre_sets, "item_id").join(studio_sets, "item_id")


def merge_equal_records(wide: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per record without NULLs, within each value of the columns ``by``."""
    grouped = wide.dropna(subset=COLLAPSE_KEYS).groupBy(*by, *COLLAPSE_KEYS).agg(
        F.min("item_id").alias("item_id"),
        F.array_distinct(F.flatten(F.collect_list("_g"))).alias("_g"),
        F.array_distinct(F.flatten(F.collect_list("_s"))).alias("_s"),
    )
    return grouped.select(
        *by, "item_id", "name", "synopsis", "episodes", "status", "duration_min", "rating", "premiered", "item_type",
        "ranking", "popularity",
        F.array_join(F.array_sort("_g"), ", ").alias("genres"),
        F.array_join(F.array_sort("_s"), ", ").alias("studios"),
    )


def with_release_year(clean: DataFrame) -> DataFrame:
    return clean.withColumn("year", release_year("premiered"))
