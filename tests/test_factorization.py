"""Factorization of watch lists: the loss it reports and reaches, against plain alternating least squares."""

from __future__ import annotations

import os

import numpy as np
import pytest
from catalog_engine.plans.recommend import learn_watch_factors
from catalog_engine.session import job_dir
from catalog_engine.sources.sinks import latest_version

RANK, PENALTY = 10, 0.1


def loss(entries: np.ndarray, users: np.ndarray, items: np.ndarray) -> float:
    listed = entries > 0
    lengths = (listed.sum(1) * (users ** 2).sum(1)).sum() + (listed.sum(0) * (items ** 2).sum(1)).sum()
    return ((1 + entries) * (listed - users @ items.T) ** 2).sum() + PENALTY * lengths


def plain_loss(entries: np.ndarray, rounds: int = 20) -> float:
    """Least squares for all users and then all items, from random vectors."""

    def side(entries: np.ndarray, given: np.ndarray) -> np.ndarray:
        left = np.einsum("ui,ij,ik->ujk", 1 + entries, given, given) + PENALTY * (entries > 0).sum(1)[:, None, None] * np.eye(RANK)
        return np.linalg.solve(left, (((1 + entries) * (entries > 0)) @ given)[:, :, None])[:, :, 0]

    items = np.random.default_rng(0).normal(size=(entries.shape[1], RANK))
    for _ in range(rounds):
        users = side(entries, items)
        items = side(entries.T, users)
    return loss(entries, users, items)


def matrix(pairs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = pairs.toPandas()
    users, at = np.unique(rows["user_id"], return_inverse=True)
    items, of = np.unique(rows["item_id"], return_inverse=True)
    entries = np.zeros((len(users), len(items)))
    entries[at, of] = rows["entries"]
    return entries, users, items


def test_stored_watch_lists(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = learn_watch_factors(spark, base).collect()
    folder = job_dir(spark, "watch_factors", base)
    read = lambda name: spark.read.parquet(latest_version(spark, f"{folder}/{name}"))
    entries, user_ids, item_ids = matrix(read("pairs"))
    users = {r.id: r for r in rows if r.kind == "user"}
    items = {r.id: r for r in rows if r.kind == "title"}
    assert sorted(users) == user_ids.tolist() and sorted(items) == item_ids.tolist() and len(rows) == len(users) + len(items)
    assert [users[u].entries for u in user_ids] == entries.sum(1).tolist() and [items[i].entries for i in item_ids] == entries.sum(0).tolist()
    x, y = (np.stack([side[key].factors for key in sorted(side)]) for side in (users, items))
    assert loss(entries, x, y) <= 1.01 * plain_loss(entries)

    scores = np.where(entries > 0, -np.inf, np.round(x @ y.T, 9))
    found = {(r.user_id, r["rank"]): r for r in read("recommendations").collect()}
    for at, user in enumerate(user_ids.tolist()):
        best = np.sort(scores[at][np.isfinite(scores[at])])[::-1][:10]
        assert [found[user, k + 1].score for k in range(len(best))] == pytest.approx(best.tolist(), abs=1e-8)
        assert all(entries[at, np.searchsorted(item_ids, found[user, k + 1].item_id)] == 0 for k in range(len(best)))
