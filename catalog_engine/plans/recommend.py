"""Recommendation jobs: collapsed catalog, TF-IDF features, similar titles, watch-list profiles.

Item vectors are written once per run (``tfidf`` below the working folder) and
read back, so both recommenders and all block products reuse one stored copy
instead of re-deriving the whole cleaning and normalization lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_engine.functions.parsers import strip_ws
from catalog_engine.functions.stopwords import ENGLISH_STOP_WORDS
from catalog_engine.operators import text_vectors as V
from catalog_engine.operators.close_texts import close_pairs
from catalog_engine.operators.co_listing import closest_by_lists
from catalog_engine.operators.factorization import factorize
from catalog_engine.operators.similarity import top_k_cosine
from catalog_engine.plans.star import COLLAPSED_CATALOG_SQL, collapsed
from catalog_engine.session import job_dir
from catalog_engine.sources.sinks import export_csv, input_fingerprint, read_csv, stored, write_version
from catalog_engine.sources.tables import read_table, table_path

COLLAPSED_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("synopsis", T.StringType()),
    T.StructField("episodes", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("duration_min", T.DoubleType()),
    T.StructField("rating", T.StringType()),
    T.StructField("premiered", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("ranking", T.IntegerType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("genres", T.StringType()),
    T.StructField("studios", T.StringType()),
])


def collapsed_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct title record with sorted, distinct genre and studio lists."""
    return collapsed(spark, base_dir)


def export_catalog_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the collapsed catalog as CSV with a header (replacing the last export) and read it back."""
    path = job_dir(spark, "catalog_csv", base_dir)
    export_csv(collapsed(spark, base_dir), path)
    return read_csv(spark, path, COLLAPSED_SCHEMA)


def catalog_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text description of every collapsed title."""
    return V.build_description(collapsed(spark, base_dir))


def description_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case terms of every description, stop words removed, 1-based positions."""
    return V.tokenize(catalog_descriptions(spark, base_dir))


def vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 1,500 most frequent terms (total occurrences) with the number of items holding each."""
    return V.fit_vocabulary(description_tokens(spark, base_dir))


class Features:
    """Stored recommender features of one input folder: items, vocabulary, vectors, each made when a job first needs it."""

    def __init__(self, spark: SparkSession, base_dir: str, max_features: int = V.DEFAULT_MAX_FEATURES):
        self._spark, self._base_dir, self._max_features = spark, base_dir, max_features
        self._root = job_dir(spark, "tfidf", base_dir)
        self._fingerprint = input_fingerprint(spark, [table_path(base_dir, "anime_raw")]) + f"-{max_features}"

    def _stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return stored(self._spark, f"{self._root}/{name}", self._fingerprint, build)

    @cached_property
    def items(self) -> DataFrame:
        return self._stored("items", lambda: V.build_description(collapsed(self._spark, self._base_dir)))

    @cached_property
    def vocabulary(self) -> DataFrame:
        return self._stored("vocabulary", lambda: V.fit_vocabulary(V.tokenize(self.items), max_features=self._max_features))

    @cached_property
    def vectors(self) -> DataFrame:
        return self._stored("vectors", lambda: V.tfidf(V.tokenize(self.items), self.vocabulary, self.items.count()))

    def packed_items(self) -> DataFrame:
        """Every item (with or without terms) as (cid, name, idx, val)."""
        packed = V.pack_vectors(self.vectors, "item_id")
        return (self.items.select("item_id", "name").join(packed, "item_id", "left")
                .select(F.col("item_id").alias("cid"), "name",
                        F.coalesce("idx", F.array().cast("array<int>")).alias("idx"),
                        F.coalesce("val", F.array().cast("array<double>")).alias("val")))

    def title_index(self) -> DataFrame:
        """Exact name -> lowest item_id."""
        return self.items.groupBy("name").agg(F.min("item_id").alias("item_id"))


def tfidf_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-length TF-IDF vector of every title description (stored for reuse)."""
    return Features(spark, base_dir).vectors.select("item_id", "term", "weight")


def similar_items_topk(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every title, its ``k`` most similar other titles by cosine of TF-IDF vectors."""
    feats = Features(spark, base_dir)
    items = feats.packed_items()
    queries = items.select(F.col("cid").alias("qid"), "idx", "val")
    top = top_k_cosine(queries, items, k=k, exclude_self=True)
    return top.select(F.col("qid").alias("item_id"), "rank", F.col("cid").alias("other_id"),
                      F.col("name").alias("other_name"), "similarity")


def approx_similar_items_topk(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Approximate ``k`` nearest titles for every title by random-hyperplane hashing (exact similarities)."""
    from catalog_engine.operators.approx_similarity import approx_top_k_cosine

    top = approx_top_k_cosine(Features(spark, base_dir).packed_items(), k=k)
    return top.select(F.col("qid").alias("item_id"), "rank", F.col("cid").alias("other_id"),
                      F.col("name").alias("other_name"), "similarity")


def resolve(requests: DataFrame, index: DataFrame, title: str = "title") -> DataFrame:
    """Left join of requests to the exact-name index: item_id is NULL for unknown or NULL titles."""
    return requests.join(index.withColumnRenamed("name", title), title, "left")


def resolve_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each requested title resolved to the lowest item_id of that exact name, or NULL."""
    requests = read_table(spark, base_dir, "seed_requests")
    index = collapsed(spark, base_dir).groupBy("name").agg(F.min("item_id").alias("item_id"))
    return resolve(requests, index).select("request_id", "title", "item_id")


def recommend_similar_titles(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every title request, the ``k`` most similar catalog titles, never the title itself."""
    feats = Features(spark, base_dir)
    requests = read_table(spark, base_dir, "seed_requests")
    resolved = resolve(requests, feats.title_index()).filter(F.col("item_id").isNotNull())
    items = feats.packed_items()
    seeds = resolved.select("item_id").distinct().join(items.withColumnRenamed("cid", "item_id"), "item_id")
    queries = seeds.select(F.col("item_id").alias("qid"), "idx", "val")
    top = top_k_cosine(queries, items, k=k, exclude_self=True)
    synopsis = feats.items.select(F.col("item_id").alias("cid"), "synopsis")
    return (resolved.select("request_id", F.col("item_id").alias("qid"))
            .join(top, "qid").join(synopsis, "cid")
            .select("request_id", "rank", F.col("cid").alias("item_id"), "name", "synopsis", "similarity"))


def matched_entries(feats: Features, watch: DataFrame) -> DataFrame:
    """Watch-list entries whose title is exactly a catalog name, with that name's lowest item_id."""
    return (watch.filter(F.col("title").isNotNull())
            .join(feats.title_index().withColumnRenamed("name", "title"), "title"))


def count_entries(matched: DataFrame) -> DataFrame:
    """(user_id, item_id, times): matched entries counted, so a title listed many times is one row."""
    return matched.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("times"))


def profiles_from(feats: Features, listed: DataFrame) -> DataFrame:
    """(user_id, entries, idx, val): mean vector of each user's matched entries, repeats counted.

    Each listed title brings its terms as small numbers and one factor to its user, where
    they are summed; a row per term of every title would be several times as large.
    """
    idf = [row[0] for row in feats.vocabulary.orderBy("rank").select(V.inverse_frequency(F.lit(feats.items.count()))).collect()]
    lists = (listed.join(V.count_terms(feats.vectors, "item_id", len(idf)), "item_id", "left").groupBy("user_id")
             .agg(F.sum("times").alias("entries"),
                  F.collect_list(F.when(F.col("terms").isNotNull(), F.struct((F.col("times") * F.col("scale")).alias("scale"), "terms"))).alias("_lists")))
    summed = lists.select("user_id", "entries", V.sum_counted("_lists", idf).alias("_sum"))
    return summed.select("user_id", "entries", "_sum.idx", F.transform("_sum.val", lambda weight: weight / F.col("entries")).alias("val"))


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's taste vector: the mean TF-IDF vector of the titles on their watch list."""
    feats = Features(spark, base_dir)
    listed = count_entries(matched_entries(feats, read_table(spark, base_dir, "watch_lists")))
    terms = feats.vocabulary.select((F.col("rank") - 1).alias("idx"), "term")
    weights = profiles_from(feats, listed).select("user_id", "entries", F.inline(F.arrays_zip("idx", "val")))
    return weights.join(F.broadcast(terms), "idx").select("user_id", "term", F.col("val").alias("weight"), "entries")


def same_name(feats: Features) -> DataFrame:
    """(item_id, cid): the lowest id of every name with each id of that name."""
    return feats.title_index().join(feats.items.select("name", F.col("item_id").alias("cid")), "name").select("item_id", "cid")


def closest_to_profiles(feats: Features, listed: DataFrame, k: int, folder: str) -> DataFrame:
    """(qid, rank, cid, name, similarity): for every user the ``k`` items closest to the profile of the listed ones.

    Items with the name of a listed one don't count, whatever their id.
    """
    # The profiles are counted, then multiplied: store them once so both read the same rows.
    profiles = profiles_from(feats, listed).select(F.col("user_id").alias("qid"), "idx", "val")
    queries = listed.sparkSession.read.parquet(write_version(profiles, folder))
    known = listed.join(same_name(feats), "item_id").select(F.col("user_id").alias("qid"), "cid")
    return top_k_cosine(queries, feats.packed_items(), k=k, normalize_queries=True, exclusions=known)


def recommend_for_watch_lists(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every user, the ``k`` titles closest to their profile, excluding titles already listed.

    A candidate is excluded when its name is one of the user's matched titles
    (every item of that name, not only the lowest id).
    """
    feats = Features(spark, base_dir)
    folder = job_dir(spark, "watch_profiles", base_dir)
    matched = matched_entries(feats, read_table(spark, base_dir, "watch_lists"))
    listed = spark.read.parquet(write_version(count_entries(matched), f"{folder}/listed"))
    top = closest_to_profiles(feats, listed, k, f"{folder}/packed")
    synopsis = feats.items.select(F.col("item_id").alias("cid"), "synopsis")
    return (top.join(synopsis, "cid")
            .select(F.col("qid").alias("user_id"), "rank", F.col("cid").alias("item_id"), "name", "synopsis",
                    "similarity"))


def evaluate_watch_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Hide the title that each user listed last, recommend from the other entries, and see at which rank it comes back.

    All entries of that name are hidden, and users who listed only one title are left
    out.  ``hit_rank`` is NULL if the ``k`` recommendations miss it.  The result is
    stored, and beside it, as ``summary``, the number of users, the share of hits and the
    mean reciprocal rank; the summary is also shown.
    """
    feats = Features(spark, base_dir)
    folder = job_dir(spark, "watch_evaluation", base_dir)
    matched = matched_entries(feats, read_table(spark, base_dir, "watch_lists"))
    newest = F.max(F.struct("added_at", "entry_id")).alias("newest")
    listed = spark.read.parquet(write_version(
        matched.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("times"), newest), f"{folder}/listed"))
    hidden = listed.groupBy("user_id").agg(F.max(F.struct("newest", "item_id")).alias("_new")).select("user_id", F.col("_new.item_id").alias("hidden_id"))
    left = listed.join(hidden, "user_id").filter("item_id <> hidden_id")
    users = left.groupBy("user_id", "hidden_id").agg(F.sum("times").alias("entries"))
    top = closest_to_profiles(feats, left.select("user_id", "item_id", "times"), k, f"{folder}/profiles")
    names = same_name(feats).withColumnRenamed("item_id", "hidden_id")
    hits = (users.join(names, "hidden_id").join(top.select(F.col("qid").alias("user_id"), "cid", "rank"), ["user_id", "cid"])
            .groupBy("user_id").agg(F.min("rank").alias("hit_rank")))
    ranks = users.join(hits, "user_id", "left").select("user_id", F.col("hidden_id").alias("item_id"), "entries", "hit_rank")
    result = spark.read.parquet(write_version(ranks, f"{folder}/users"))
    summary = result.agg(F.count(F.lit(1)).alias("users"), F.avg(F.col("hit_rank").isNotNull().cast("int")).alias("hit_share"),
                         F.avg(F.coalesce(1 / F.col("hit_rank"), F.lit(0.0))).alias("mean_reciprocal_rank"))
    spark.read.parquet(write_version(summary, f"{folder}/summary")).show()
    return result


def learn_watch_factors(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten numbers for every user and every title, learned from who lists what; descriptions play no part.

    One row per user (``kind`` 'user') and title ('title'), with its number of matched
    entries.  The vectors are stored, and so are, as ``recommendations``, the ``k`` titles
    with the largest products that each user has not listed.
    """
    feats = Features(spark, base_dir)
    folder = job_dir(spark, "watch_factors", base_dir)
    matched = matched_entries(feats, read_table(spark, base_dir, "watch_lists"))
    pairs = spark.read.parquet(write_version(matched.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("entries")), f"{folder}/pairs"))
    if pairs.isEmpty():
        return spark.createDataFrame([], "kind string, id bigint, entries bigint, factors array<double>")
    users, items, _ = factorize(pairs, folder)
    row = lambda kind, frame, key: frame.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "entries", "factors")
    factors = spark.read.parquet(write_version(row("user", users, "user_id").unionByName(row("title", items, "item_id")), f"{folder}/factors"))

    places = F.sequence(F.lit(0), F.size("factors") - 1)
    names = feats.items.select("item_id", "name")
    top = top_k_cosine(users.select(F.col("user_id").alias("qid"), places.alias("idx"), F.col("factors").alias("val")),
                       items.join(names, "item_id").select(F.col("item_id").alias("cid"), "name", places.alias("idx"), F.col("factors").alias("val")),
                       k=k, exclusions=pairs.select(F.col("user_id").alias("qid"), F.col("item_id").alias("cid")))
    write_version(top.select(F.col("qid").alias("user_id"), "rank", F.col("cid").alias("item_id"), "name", F.col("similarity").alias("score")),
                  f"{folder}/recommendations")
    return factors


def also_watched_titles(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every title, the ``k`` titles that stand on the most similar set of users' watch lists."""
    feats = Features(spark, base_dir)
    matched = matched_entries(feats, read_table(spark, base_dir, "watch_lists"))
    listed = spark.read.parquet(write_version(matched.select(F.col("user_id").alias("list_id"), "item_id").distinct(),
                                              f"{job_dir(spark, 'also_watched', base_dir)}/listed"))
    return closest_by_lists(listed, feats.items.select("item_id", "name"), k)


def recommendation_coverage(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """How widely the watch-list recommender spreads: per recommended title, the users it reaches.

    One row per title that appears in at least one user's top ``k``:
    ``users`` = users it is recommended to, ``share`` = users / users with a
    recommendation list, ``mean_rank`` = its average position in those lists;
    ``rank`` orders titles by users descending, then item_id.  Titles never
    recommended have no row, so the row count over the catalog size is the
    recommender's coverage.
    """
    from catalog_engine.operators.keys import dense_key

    # Read twice below: stored, so that the recommendations are made once.
    recs = spark.read.parquet(write_version(recommend_for_watch_lists(spark, base_dir, k).select("user_id", "rank", "item_id", "name"),
                                            f"{job_dir(spark, 'coverage', base_dir)}/recommended"))
    listed = recs.select(F.count_distinct("user_id")).scalar()
    per_title = recs.groupBy("item_id", "name").agg(F.count(F.lit(1)).alias("users"),
                                                   F.avg("rank").alias("mean_rank"))
    ranked = dense_key(per_title, [F.desc("users"), F.asc("item_id")], "rank")
    return ranked.select("rank", "item_id", "name", "users", (F.col("users") / listed).alias("share"), "mean_rank")


def title_watch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watch-list entries and distinct users per resolved catalog title, most watched first.

    Entries are counted per (title, user) first, so a title on a large share of
    all lists is combined map-side; the rank over all titles is numbered per
    range partition rather than in one global window.
    """
    from catalog_engine.operators.keys import dense_key

    items = collapsed(spark, base_dir)
    index = items.groupBy("name").agg(F.min("item_id").alias("item_id"))
    watch = read_table(spark, base_dir, "watch_lists").filter(F.col("title").isNotNull())
    per_user = (watch.join(index.withColumnRenamed("name", "title"), "title")
                .groupBy("item_id", "title", "user_id").agg(F.count(F.lit(1)).alias("_e")))
    counts = per_user.groupBy("item_id", "title").agg(F.sum("_e").alias("entries"), F.count(F.lit(1)).alias("users"))
    ranked = dense_key(counts, [F.desc("entries"), F.asc("item_id")], "rank")
    return ranked.select("rank", "item_id", F.col("title").alias("name"), "entries", "users")


def _loose(c) -> F.Column:
    return F.lower(strip_ws(c))


def unresolved_watch_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watch-list titles matching no catalog title exactly, with counts and whether a loose match exists."""
    names = collapsed(spark, base_dir).select("name").distinct()
    watch = read_table(spark, base_dir, "watch_lists").filter(F.col("title").isNotNull())
    unmatched = watch.join(names.withColumnRenamed("name", "title"), "title", "left_anti")
    per_user = unmatched.groupBy("title", "user_id").agg(F.count(F.lit(1)).alias("_e"))
    counts = per_user.groupBy("title").agg(F.sum("_e").alias("entries"), F.count(F.lit(1)).alias("users"))
    loose = names.select(_loose("name").alias("_k")).distinct().withColumn("loose_match", F.lit(True))
    return (counts.join(loose, _loose("title") == F.col("_k"), "left")
            .select("title", "entries", "users", F.coalesce("loose_match", F.lit(False)).alias("loose_match")))


def suggest_catalog_titles(spark: SparkSession, base_dir: str, most: int = 2) -> DataFrame:
    """For every typed title that the catalog lacks, the catalog title most likely meant, at most ``most`` edits away.

    Case and outer white space do not count.  Titles without a close one keep their row, with NULLs.
    """
    items = Features(spark, base_dir).items.select("item_id", "name")
    typed = (read_table(spark, base_dir, "watch_lists").select("title")
             .unionByName(read_table(spark, base_dir, "seed_requests").select("title")).filter(F.col("title").isNotNull())
             .groupBy("title").agg(F.count(F.lit(1)).alias("mentions"))
             .join(items.select(F.col("name").alias("title")), "title", "left_anti"))
    meant = items.groupBy(_loose("name").alias("right")).agg(F.min(F.struct("name", "item_id")).alias("item"))
    pairs = close_pairs(typed.select(_loose("title")).distinct(), meant.select("right"), most)
    best = (pairs.join(meant, "right").groupBy("left")
            .agg(F.min(F.struct("distance", "item.name", "item.item_id")).alias("best")))
    return typed.join(best, _loose("title") == F.col("left"), "left").select(
        "title", "best.item_id", "best.name", "best.distance", "mentions")


def approx_title_watchers(spark: SparkSession, base_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per watch-list title from mergeable HLL sketches.

    One pass with map-side sketch merging; small counts are exact because the
    sketch keeps individual hashes until it fills up.
    """
    watch = read_table(spark, base_dir, "watch_lists").filter(F.col("title").isNotNull())
    return watch.groupBy("title").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users_estimate"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  The similarity queries compare every pair by brute
# force (a cross join), which is what the blocked products compute; it is only
# meant for test-sized tables.


STOP_LIST = "[" + ", ".join(f"'{w}'" for w in sorted(ENGLISH_STOP_WORDS)) + "]"

EXPORT_CATALOG_CSV_SQL = COLLAPSED_CATALOG_SQL

CATALOG_DESCRIPTIONS_SQL = f"""
SELECT item_id, name,
       concat_ws(' ', replace(lower(studios), ',', ' '), premiered, CAST(ranking AS VARCHAR),
                 replace(lower(genres), ',', ' '), CAST(episodes AS VARCHAR), status, CAST(duration_min AS VARCHAR),
                 CAST(popularity AS VARCHAR), rating) AS description,
       synopsis
FROM ({COLLAPSED_CATALOG_SQL})
"""

DESCRIPTION_TOKENS_SQL = f"""
WITH d AS ({CATALOG_DESCRIPTIONS_SQL}),
k AS (SELECT item_id, list_filter(regexp_extract_all(lower(description), '[\\p{{L}}\\p{{N}}_]{{2,}}'),
                                  lambda x: NOT list_contains({STOP_LIST}, x)) AS kept FROM d)
SELECT item_id, CAST(generate_subscripts(kept, 1) AS INTEGER) AS position, unnest(kept) AS term FROM k
"""

VOCABULARY_SQL = f"""
WITH t AS ({DESCRIPTION_TOKENS_SQL}),
c AS (SELECT term, count(*) AS total, count(DISTINCT item_id) AS items FROM t GROUP BY term
      ORDER BY total DESC, term LIMIT 1500)
SELECT CAST(row_number() OVER (ORDER BY total DESC, term) AS INTEGER) AS rank, term, total, items FROM c
"""

TFIDF_VECTORS_SQL = f"""
WITH t AS ({DESCRIPTION_TOKENS_SQL}),
v AS ({VOCABULARY_SQL}),
n AS (SELECT count(*) AS n FROM ({COLLAPSED_CATALOG_SQL})),
tf AS (SELECT t.item_id, t.term, count(*) * (ln((1 + any_value(n.n)) / (1 + any_value(v.items))) + 1) AS w
       FROM t JOIN v ON t.term = v.term CROSS JOIN n GROUP BY t.item_id, t.term)
SELECT item_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY item_id)) AS weight FROM tf
"""

TITLE_INDEX_SQL = f"idx AS (SELECT name, min(item_id) AS item_id FROM ({COLLAPSED_CATALOG_SQL}) GROUP BY name)"

RESOLVE_TITLES_SQL = f"""
WITH {TITLE_INDEX_SQL}
SELECT r.request_id, r.title, idx.item_id FROM seed_requests r LEFT JOIN idx ON r.title = idx.name
"""

TITLE_WATCH_COUNTS_SQL = f"""
WITH {TITLE_INDEX_SQL},
c AS (SELECT idx.item_id, any_value(idx.name) AS name, count(*) AS entries, count(DISTINCT w.user_id) AS users
      FROM watch_lists w JOIN idx ON w.title = idx.name GROUP BY idx.item_id)
SELECT row_number() OVER (ORDER BY entries DESC, item_id) AS rank, item_id, name, entries, users FROM c
"""

UNRESOLVED_WATCH_TITLES_SQL = f"""
WITH names AS (SELECT DISTINCT name FROM ({COLLAPSED_CATALOG_SQL})),
loose AS (SELECT DISTINCT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS k FROM names)
SELECT w.title, count(*) AS entries, count(DISTINCT w.user_id) AS users,
       bool_or(lower(regexp_replace(w.title, '^\\s+|\\s+$', '', 'g')) IN (SELECT k FROM loose)) AS loose_match
FROM watch_lists w WHERE w.title IS NOT NULL AND w.title NOT IN (SELECT name FROM names)
GROUP BY w.title
"""

USER_PROFILES_SQL = f"""
WITH {TITLE_INDEX_SQL}, vec AS ({TFIDF_VECTORS_SQL}),
m AS (SELECT w.user_id, idx.item_id FROM watch_lists w JOIN idx ON w.title = idx.name),
e AS (SELECT user_id, count(*) AS entries FROM m GROUP BY user_id),
s AS (SELECT m.user_id, vec.term, sum(vec.weight) AS sw FROM m JOIN vec ON m.item_id = vec.item_id
      GROUP BY m.user_id, vec.term)
SELECT s.user_id, s.term, s.sw / e.entries AS weight, e.entries FROM s JOIN e ON s.user_id = e.user_id
WHERE s.sw <> 0
"""

SIMILAR_ITEMS_TOPK_SQL = f"""
WITH items AS ({COLLAPSED_CATALOG_SQL}), vec AS ({TFIDF_VECTORS_SQL}),
dots AS (SELECT a.item_id AS i, b.item_id AS j, sum(a.weight * b.weight) AS dot
         FROM vec a JOIN vec b ON a.term = b.term AND a.item_id <> b.item_id GROUP BY 1, 2),
pairs AS (SELECT x.item_id, y.item_id AS other_id, y.name AS other_name, round(coalesce(d.dot, 0), 9) AS similarity
          FROM items x JOIN items y ON x.item_id <> y.item_id
          LEFT JOIN dots d ON d.i = x.item_id AND d.j = y.item_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_name, other_id) AS rank
           FROM pairs)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_id, other_name, similarity FROM ranked WHERE rank <= 10
"""

RECOMMEND_SIMILAR_TITLES_SQL = f"""
WITH {TITLE_INDEX_SQL}, top AS ({SIMILAR_ITEMS_TOPK_SQL}), items AS ({COLLAPSED_CATALOG_SQL})
SELECT r.request_id, top.rank, top.other_id AS item_id, top.other_name AS name, items.synopsis, top.similarity
FROM seed_requests r JOIN idx ON r.title = idx.name JOIN top ON top.item_id = idx.item_id
JOIN items ON items.item_id = top.other_id
"""

RECOMMEND_FOR_WATCH_LISTS_SQL = f"""
WITH {TITLE_INDEX_SQL}, items AS ({COLLAPSED_CATALOG_SQL}), vec AS ({TFIDF_VECTORS_SQL}),
m AS (SELECT w.user_id, idx.item_id, w.title FROM watch_lists w JOIN idx ON w.title = idx.name),
e AS (SELECT user_id, count(*) AS entries FROM m GROUP BY user_id),
p AS (SELECT m.user_id, vec.term, sum(vec.weight) / any_value(e.entries) AS weight
      FROM m JOIN vec ON m.item_id = vec.item_id JOIN e ON e.user_id = m.user_id GROUP BY m.user_id, vec.term),
pn AS (SELECT user_id, sqrt(sum(weight * weight)) AS norm FROM p GROUP BY user_id),
dots AS (SELECT p.user_id, vec.item_id, sum(p.weight * vec.weight) AS dot FROM p JOIN vec ON p.term = vec.term
         GROUP BY 1, 2),
cand AS (SELECT e.user_id, i.item_id, i.name, i.synopsis FROM e CROSS JOIN items i
         WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.user_id = e.user_id AND m.title = i.name)),
scored AS (SELECT c.*, round(CASE WHEN pn.norm IS NULL OR pn.norm = 0 THEN 0
                                  ELSE coalesce(d.dot, 0) / pn.norm END, 9) AS similarity
           FROM cand c LEFT JOIN pn ON pn.user_id = c.user_id
           LEFT JOIN dots d ON d.user_id = c.user_id AND d.item_id = c.item_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, name, item_id) AS rank
           FROM scored)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, name, synopsis, similarity FROM ranked WHERE rank <= 10
"""

RECOMMENDATION_COVERAGE_SQL = f"""
WITH recs AS ({RECOMMEND_FOR_WATCH_LISTS_SQL}),
per AS (SELECT item_id, any_value(name) AS name, count(*) AS users, avg(rank) AS mean_rank FROM recs
        GROUP BY item_id)
SELECT row_number() OVER (ORDER BY users DESC, item_id) AS rank, item_id, name, users,
       users / (SELECT count(DISTINCT user_id) FROM recs) AS share, mean_rank
FROM per
"""

ALSO_WATCHED_TITLES_SQL = f"""
WITH {TITLE_INDEX_SQL},
m AS (SELECT DISTINCT w.user_id, idx.item_id, idx.name FROM watch_lists w JOIN idx ON w.title = idx.name),
u AS (SELECT item_id, count(*) AS users FROM m GROUP BY item_id),
p AS (SELECT a.item_id, b.item_id AS other_id, any_value(b.name) AS other_name, count(*) AS common
      FROM m a JOIN m b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2),
s AS (SELECT p.*, round(common / sqrt(CAST(ua.users AS DOUBLE) * ub.users), 9) AS similarity
      FROM p JOIN u ua ON ua.item_id = p.item_id JOIN u ub ON ub.item_id = p.other_id),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_name, other_id) AS rank FROM s)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_id, other_name, common, similarity FROM r WHERE rank <= 10
"""

EVALUATE_WATCH_RECOMMENDATIONS_SQL = f"""
WITH {TITLE_INDEX_SQL}, items AS ({COLLAPSED_CATALOG_SQL}), vec AS ({TFIDF_VECTORS_SQL}),
entries AS (SELECT w.user_id, idx.item_id, w.title, w.added_at, w.entry_id FROM watch_lists w JOIN idx ON w.title = idx.name),
hidden AS (SELECT user_id, title AS hidden, item_id AS hidden_id FROM
           (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY added_at DESC, entry_id DESC) AS n FROM entries) WHERE n = 1),
m AS (SELECT e.*, h.hidden, h.hidden_id FROM entries e JOIN hidden h ON e.user_id = h.user_id WHERE e.title <> h.hidden),
e AS (SELECT user_id, hidden, hidden_id, count(*) AS entries FROM m GROUP BY ALL),
p AS (SELECT m.user_id, vec.term, sum(vec.weight) AS weight FROM m JOIN vec ON m.item_id = vec.item_id GROUP BY ALL),
pn AS (SELECT user_id, sqrt(sum(weight * weight)) AS norm FROM p GROUP BY user_id),
dots AS (SELECT p.user_id, vec.item_id, sum(p.weight * vec.weight) AS dot FROM p JOIN vec ON p.term = vec.term GROUP BY 1, 2),
scored AS (SELECT e.user_id, e.hidden, i.item_id, i.name, round(coalesce(d.dot / nullif(pn.norm, 0), 0), 9) AS similarity
           FROM e CROSS JOIN items i LEFT JOIN pn ON pn.user_id = e.user_id
           LEFT JOIN dots d ON d.user_id = e.user_id AND d.item_id = i.item_id
           WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.user_id = e.user_id AND m.title = i.name)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, name, item_id) AS rank FROM scored),
hits AS (SELECT user_id, min(rank) AS rank FROM ranked WHERE rank <= 10 AND name = hidden GROUP BY user_id)
SELECT e.user_id, e.hidden_id AS item_id, e.entries, CAST(hits.rank AS INTEGER) AS hit_rank FROM e LEFT JOIN hits ON hits.user_id = e.user_id
"""
