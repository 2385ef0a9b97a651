"""TF-IDF weights and recommendations on a tiny hand-made catalog, plus a NumPy brute-force check."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_engine.operators import text_vectors as V

# Five made-up descriptions; 'the' is a stop word, so item e has no terms but counts in N.
TINY = [(1, "a", "action drama"), (2, "b", "action drama"), (3, "c", "action action comedy"),
        (4, "d", "comedy romance"), (5, "e", "the")]


@pytest.fixture(scope="module")
def tiny(spark):
    items = spark.createDataFrame(TINY, "item_id long, name string, description string")
    tokens = V.tokenize(items)
    vocab = V.fit_vocabulary(tokens)
    vectors = V.tfidf(tokens, vocab, items.count())
    packed = V.pack_vectors(vectors, "item_id")
    cands = (items.join(packed, "item_id", "left")
             .select(F.col("item_id").alias("cid"), "name",
                     F.coalesce("idx", F.array().cast("array<int>")).alias("idx"),
                     F.coalesce("val", F.array().cast("array<double>")).alias("val")))
    return items, vectors, cands


def test_tfidf_weights(tiny):
    _, vectors, _ = tiny
    got = {(r.item_id, r.term): round(r.weight, 6) for r in vectors.collect()}
    assert got[(1, "action")] == 0.638711 and got[(1, "drama")] == 0.769447
    assert got[(3, "action")] == 0.856606 and got[(3, "comedy")] == 0.515971
    assert got[(4, "comedy")] == 0.627914 and got[(4, "romance")] == 0.778283
    assert not [k for k in got if k[0] == 5]


def test_vectors_have_unit_norm(spark, data_root):
    from catalog_engine.plans.recommend import Features

    feats = Features(spark, os.path.join(data_root, "sf0.001"))
    norms = feats.vectors.groupBy("item_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("n")).collect()
    assert norms and all(abs(r.n - 1.0) < 1e-9 for r in norms)


def test_approximate_watchers_are_close(spark, data_root):
    from catalog_engine.plans.recommend import approx_title_watchers
    from catalog_engine.sources.tables import read_table

    base = os.path.join(data_root, "sf0.01")
    exact = (read_table(spark, base, "watch_lists").filter(F.col("title").isNotNull())
             .groupBy("title").agg(F.count_distinct("user_id").alias("n")))
    joined = approx_title_watchers(spark, base).join(exact, "title", "full_outer")
    total = joined.count()
    assert joined.filter(F.col("n").isNull() | F.col("users_estimate").isNull()).count() == 0
    close = joined.filter(F.abs(F.col("users_estimate") - F.col("n")) <= 0.05 * F.col("n")).count()
    assert close / total >= 0.95
    assert joined.filter((F.col("n") < 10) & (F.col("users_estimate") != F.col("n"))).count() == 0


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_sums_of_counted_terms_equal_sums_of_vectors(spark, tiny):
    items, vectors, _ = tiny
    idf = [r[0] for r in V.fit_vocabulary(V.tokenize(items)).orderBy("rank").select(V.inverse_frequency(F.lit(items.count()))).collect()]
    # More users than are summed at a time; user u lists one title u % 3 + 1 times and another once.
    listed = spark.range(700).selectExpr("id AS user", "explode(array(struct(id % 4 + 1 AS item_id, id % 3 + 1 AS times), struct(5 AS item_id, 1L AS times))) AS e").select("user", "e.*")
    lists = (listed.join(V.count_terms(vectors, "item_id", len(idf)), "item_id").groupBy("user")
             .agg(F.collect_list(F.struct((F.col("times") * F.col("scale")).alias("scale"), "terms")).alias("lists")))
    found = {r.user: dict(zip(r.s.idx, r.s.val)) for r in lists.select("user", V.sum_counted("lists", idf).alias("s")).collect()}
    of = {}
    for r in vectors.collect():
        of.setdefault(r.item_id, {})[r.term_index] = r.weight
    assert len(found) == 700
    for user, sums in found.items():
        assert sums == pytest.approx({t: w * (user % 3 + 1) for t, w in of[user % 4 + 1].items()})


def test_features_are_made_when_needed(spark, data_root):
    from catalog_engine.plans.recommend import Features
    from catalog_engine.sources.sinks import latest_version

    feats = Features(spark, os.path.join(data_root, "sf0.001"), max_features=77)
    feats.title_index().count()
    assert latest_version(spark, f"{feats._root}/items/fp={feats._fingerprint}")
    assert not latest_version(spark, f"{feats._root}/vectors/fp={feats._fingerprint}")


def test_coverage_makes_recommendations_once(spark, data_root):
    from catalog_engine.plans.recommend import recommendation_coverage

    assert "MapInArrow" not in plan_of(recommendation_coverage(spark, os.path.join(data_root, "sf0.001")))
