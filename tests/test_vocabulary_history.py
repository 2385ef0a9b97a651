"""Vocabulary per crawl run: equal to building the vocabulary anew from the rows of all runs up to each one."""

from __future__ import annotations

import os

import pytest

from catalog_engine.operators import cleaning as C
from catalog_engine.operators import normalize as N
from catalog_engine.operators import text_vectors as V
from catalog_engine.plans.recommend import vocabulary
from catalog_engine.plans.vocabulary_history import vocabulary_drift
from catalog_engine.sources.tables import RAW_TITLE_SCHEMA, read_table


def built_anew(raw, size: int) -> dict[str, tuple[int, int]]:
    clean, _ = C.clean_catalog(raw)
    items = V.build_description(N.collapse_catalog(N.normalize_catalog(clean)))
    return {r.term: (r["rank"], r.total) for r in V.fit_vocabulary(V.tokenize(items), max_features=size).collect()}


def expected_changes(raw, size: int) -> set[tuple]:
    before, out = {}, set()
    for run in sorted(r[0] for r in raw.select("load_batch").distinct().collect()):
        now = built_anew(raw.filter(f"load_batch <= {run}"), size)
        out |= {(run, term, "entered", *now[term]) for term in now.keys() - before.keys()}
        out |= {(run, term, "left", *before[term]) for term in before.keys() - now.keys()}
        before = now
    return out


@pytest.mark.parametrize("size", [6, 40, 1500])
def test_equals_building_anew(spark, tmp_path, size):
    # Made-up titles: minutes that follow the mean, one record under two ids that differ in minutes only, and late peers.
    row = lambda item, run, duration, episodes=12, name=None, **more: {c: None for c in RAW_TITLE_SCHEMA.names} | {
        "item_id": item, "name": name or f"t{item}", "load_batch": run, "duration": duration, "episodes": episodes, "genres": "Action, Drama",
        "studio": "Sun", "premiered": "Fall 2001", "synopsis": "s", "status": "Finished", "rating": "PG", "item_type": "TV", "ranking": 10 + item % 5,
        "popularity": 90, "crawler": "http"} | more
    rows = [row(1, 1, "24 min"), row(2, 1, None), row(3, 1, None, episodes=7), row(4, 2, "50 min"), row(1, 2, "99 min"), row(5, 2, "37 min", name="twin"),
            row(6, 3, None, name="twin", ranking=10), row(5, 3, "1 min"), row(7, 3, "30 min", episodes=7, genres="Comedy"), row(8, 4, "37 min"),
            row(9, 4, None, studio=None, genres="Comedy, Music"), row(10, 4, "2 hr.", score=11.0), row(11, 4, "12 min", genres=None), row(12, 6, "37 min", name="twin")]
    raw = spark.createDataFrame([tuple(r[c] for c in RAW_TITLE_SCHEMA.names) for r in rows], RAW_TITLE_SCHEMA)
    raw.write.parquet(f"{tmp_path}/anime_raw.parquet")
    assert {tuple(r) for r in vocabulary_drift(spark, str(tmp_path), size).collect()} == expected_changes(raw, size)


def test_stored_titles(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    changes = [tuple(r) for r in vocabulary_drift(spark, base, 100).collect()]
    held = set()
    for _, term, change, _, _ in sorted(changes, key=lambda c: (c[0], c[2] == "entered")):
        (held.add if change == "entered" else held.remove)(term)
    assert held == {r.term for r in vocabulary(spark, base).filter("rank <= 100").collect()}
    raw = read_table(spark, base, "anime_raw")
    now, before = (built_anew(raw.filter(f"load_batch <= {run}"), 100) for run in (30, 29))
    assert {c[1] for c in changes if c[0] == 30} == now.keys() ^ before.keys()
