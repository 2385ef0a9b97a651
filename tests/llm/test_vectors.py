"""Top-k search and near-duplicate vectors against brute force over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_engine.llm.exact_top_k import nearest_vectors, read_lists, shard_top_k, top_k
from catalog_engine.llm.near_vectors import encode, near_vectors, plan_tables, planes, rotations, table_keys, ROTATIONS

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters, copies, and rows that cannot take part."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 16))
    near = centres[rng.integers(0, 60, 900)] + rng.standard_normal((900, 16)) * rng.choice([0.02, 0.15, 0.3], (900, 1))
    rows = [(i, v.astype(np.float32).tolist(), int(rng.integers(0, 2)), "x") for i, v in enumerate(near)]
    rows += [(900 + i, rows[0][1], 1, "x") for i in range(300)]
    rows += [(2000, None, 1, "x"), (2020, [1.0] * 15 + [None], 1, "x"), (2040, [math.nan] * 16, 1, "x"),
             (2060, [math.inf] * 16, 1, "x"), (2080, [0.0] * 16, 1, "x"), (2100, rows[1][1], None, "x")]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_links_and_components_equal_brute_force(vectors):
    rows, frame = vectors
    able = {i: (np.array(v, float), label) for i, v, label, _ in rows
            if label is not None and v is not None and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(list(able))
    unit = np.array([v / np.linalg.norm(v) for v, _ in able.values()])
    labels = np.array([label for _, label in able.values()])
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    component = ids.copy()
    while True:
        new = np.where(links, component, ids.max() + 1).min(axis=1)
        if (new == component).all():
            break
        component = new
    expected = {i: (0, i) for i, *_ in rows} | {
        int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, links.sum(axis=1), component)}
    found = near_vectors(frame).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected and len(found) == len(rows)


def test_tables_follow_the_size():
    assert plan_tables(50, 0.93, 1e-5) == (0, 1)
    for largest in (10**4, 10**9):
        bits, tables = plan_tables(largest, 0.93, 1e-5)
        assert largest / 2**bits < 100 and (1 - (1 - math.acos(0.93) / math.pi) ** bits) ** tables <= 1e-5


def test_error_bound_and_bias_of_estimates():
    rng = np.random.default_rng(4)
    x = rng.standard_normal((3000, 32))
    y = x + rng.standard_normal((3000, 32)) * rng.uniform(0, 2, (3000, 1))
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
    codes, factors = encode(x)
    signs = np.where(codes, 1, -1) / (ROTATIONS * math.sqrt(32))
    estimates = ((signs @ rotations(32).T) * y).sum(axis=1) / factors
    cosines = (x * y).sum(axis=1)
    error = estimates - cosines
    assert (np.abs(error) <= np.sqrt(1 - cosines**2) * np.sqrt(1 - factors**2) / factors + 1e-9).all()
    assert abs(error.mean()) < 0.01


def brute_force(rows, k):
    able = [(i, np.floor(64 * np.array(v, float)).astype(int)) for i, v, *_ in rows
            if v is not None and None not in v and np.isfinite(v).all()]
    for i, q in able:
        if i % 20 == 0:
            best = sorted((-int(v @ q), j) for j, v in able if j != i)[:k]
            yield from ((i, rank, j, -score) for rank, (score, j) in enumerate(best, 1))


def test_top_k_equals_brute_force(spark, vectors, tmp_path):
    rows, frame = vectors
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = nearest_vectors(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(rows, 20))


def test_top_k_over_many_shards(spark, vectors):
    rows, frame = vectors
    whole = frame.filter("vec_id < 1200").select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    found = top_k(whole.filter("vec_id % 20 = 0"), whole, k=5, query_rows=20, shard_rows=300).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(rows[:1200], 5))


@pytest.mark.parametrize("fall, most", [(0.5, 0.5), (1.0, 1.0)])
def test_lists_are_read_only_as_far_as_needed(fall, most):
    """Where few components decide, most entries stay unread; nothing that can qualify is left out."""
    rng = np.random.default_rng(5)
    rows = np.floor(64 * rng.standard_normal((4000, 24)) * fall ** np.arange(24))
    ids, chosen = np.arange(4000), np.arange(0, 4000, 200)
    depths = []
    for i, few, depth in read_lists(chosen, rows[chosen], ids, rows, 20):
        others = ids != chosen[i]
        scores = rows @ rows[chosen[i]]
        assert set(np.flatnonzero(others & (scores >= np.sort(scores[others])[-20]))) <= set(few)
        depths.append(depth)
    assert len(depths) == len(chosen) and 0 < np.mean(depths) <= most * len(rows)


def test_few_candidates_and_large_numbers():
    ids = np.arange(3)
    rows = np.array([[2**40, 1], [2**20, 3], [-5, 2]])
    found = shard_top_k(ids[:1], rows[:1], ids, rows, 20)
    assert [c.tolist() for c in found] == [[0, 0], [1, 2], [2**60 + 3, -5 * 2**40 + 2]]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_vectors(empty).collect() == []
    whole = empty.select("vec_id", F.col("embedding").cast("array<long>").alias("vector"))
    assert top_k(whole, whole).collect() == []


def test_tables_miss_as_few_pairs_as_planned():
    assert plan_tables(1_000_000, 0.93, 0) == (0, 1)
    bits, tables = plan_tables(1_000_000, 0.93, 0.02)
    rng = np.random.default_rng(5)
    a, other = rng.standard_normal((2, 20_000, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other -= (other * a).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    missed = ~(table_keys(a, bits, tables) == table_keys(b, bits, tables)).any(axis=1)
    assert planes(32, bits, tables).shape == (32, bits * tables) and missed.mean() < 0.03
