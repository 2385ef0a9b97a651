"""Refreshing the clean table and title histories on small made-up crawls."""

from __future__ import annotations

from datetime import datetime

from catalog_engine.operators.cleaning import CLEAN_COLUMNS
from catalog_engine.plans.catalog import clean_titles
from catalog_engine.plans.refresh import refresh_clean_catalog, title_history
from catalog_engine.sources.tables import RAW_TITLE_SCHEMA


def rows(spark, *values):
    """Raw rows from (item_id, load_batch, day of the reading, members, duration)."""
    made = [{"item_id": i, "name": f"title {i}", "load_batch": batch, "crawled_at": datetime(2024, 1, day), "members": members,
             "duration": duration, "crawler": "http"} for i, batch, day, members, duration in values]
    return spark.createDataFrame([tuple(row.get(c) for c in RAW_TITLE_SCHEMA.fieldNames()) for row in made], RAW_TITLE_SCHEMA)


def test_unchanged_table_is_the_stored_one(spark, tmp_path):
    raw = rows(spark, (1, 1, 1, 5, "20 min."), (2, 1, 1, 5, "Unknown"), (2, 1, 1, 5, "Unknown"))
    for name in ("anime_raw", "catalog_backup"):
        raw.write.parquet(f"{tmp_path}/{name}.parquet")
    found = refresh_clean_catalog(spark, str(tmp_path))
    assert not found.filter("touched").count()
    assert sorted(found.select(*CLEAN_COLUMNS).collect()) == sorted(clean_titles(spark, str(tmp_path)).collect())


def test_only_touched_titles_change(spark, tmp_path):
    old = [(1, 1, 1, 5, "20 min."), (2, 1, 1, 5, "Unknown"), (3, 1, 1, 5, "Unknown"), (4, 1, 1, 5, "10 min.")]
    rows(spark, *old).write.parquet(f"{tmp_path}/catalog_backup.parquet")
    # Title 3 is read again, title 4 is gone, title 5 is new and breaks a rule, title 6 is new.
    rows(spark, *old[:3], (3, 2, 8, 7, "Unknown"), (5, 2, 8, -1, "5 min."), (6, 2, 8, 1, "45 min.")).write.parquet(
        f"{tmp_path}/anime_raw.parquet")
    found = {r.item_id: (r.touched, r.duration_min) for r in refresh_clean_catalog(spark, str(tmp_path)).collect()}
    # Title 2 keeps the mean of 20 and 10; title 3 gets that of 20, 15 and 45.
    assert found == {1: (False, 20.0), 2: (False, 15.0), 3: (True, 26.67), 6: (True, 45.0)}


def test_history_orders_by_reading_time(spark, tmp_path):
    crawls = [(1, 1, 1, 5, None), (1, 1, 1, 5, None), (1, 2, 8, 6, None), (1, 4, 5, 5, None), (1, 5, 20, 5, None), (1, 6, 8, 7, None)]
    rows(spark, *crawls).write.parquet(f"{tmp_path}/anime_raw.parquet")
    found = [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.observations, r.members)
             for r in title_history(spark, str(tmp_path)).orderBy("version").collect()]
    assert found == [(1, 1, 8, 2, 5), (2, 8, 20, 1, 7), (3, 20, None, 1, 5)]
