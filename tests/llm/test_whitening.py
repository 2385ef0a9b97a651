"""Embedding whitening: exact sums against plain ones, whitened values against numpy, and odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from catalog_engine.llm.whitening import products, whiten

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("spread", [0, 1, 50, 1 << 40])
def test_bit_planes_give_exact_products(spread):
    rng = random.Random(spread)
    x = np.array([[rng.randint(-spread, spread) for _ in range(5)] for _ in range(131)], np.int64)
    wide = x.astype(object)
    assert (products(x) == wide.T @ wide).all()


def test_whitened_values(spark):
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) / 8).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate([*data, data[0], data[0]])]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5).selectExpr("*", "'other' AS component", "1 AS n")
    found = whiten(frame).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * data.astype(float)).astype(np.int64)
    x = np.vstack([x, x[:1], x[:1]])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(found) == 302 * 16 and (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    assert (found["deviation"].to_numpy().reshape(-1, 16) == ((n * x - sums) ** 2).sum(axis=1)[:, None]).all()
    assert np.allclose(found["explained"][:16], (values / values.sum())[:-17:-1])
    expected = (x - sums / n) @ axes[:, :-17:-1] / np.sqrt(values[:-17:-1])
    assert np.allclose(np.abs(found["whitened"].to_numpy().reshape(-1, 16)), np.abs(expected), atol=1e-8)


def test_odd_rows(spark):
    rows = [(0, None), (1, [1.0, None]), (2, [math.nan, 1.0]), (3, [math.inf, 1.0]), (4, [1.0, 2.0]), (5, [2.0]), (6, []), (7, [1e30, 0.0])]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id for r in found} == {4, 5, 6, 7} and {r.component for r in found} <= {1, 2}
    assert all(math.isfinite(r.whitened) for r in found)
    assert whiten(spark.createDataFrame(rows[4:5] * 3, SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame(rows[:4], SCHEMA)).collect() == []
