"""Snapshot diff/restore laws and dense surrogate keys, on small made-up tables."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalog_engine.operators.keys import dense_key
from catalog_engine.operators.snapshots import snapshot_diff, snapshot_restore

SCHEMA = "item_id long, name string, score double"

row = st.tuples(st.integers(1, 6), st.one_of(st.none(), st.sampled_from(["a", "b", "é"])),
                st.one_of(st.none(), st.sampled_from([0.0, 1.5, 7.25])))


def _order(r):
    return tuple((v is None, v if v is not None else 0) for v in r)


def test_diff_literal(spark):
    base = spark.createDataFrame([(1, "a", 1.5), (2, "b", None), (3, "c", 2.0), (3, "c", 2.0)], SCHEMA)
    cur = spark.createDataFrame([(1, "a", 1.5), (2, "b", 0.0), (4, None, None), (3, "c", 2.0)], SCHEMA)
    got = sorted(tuple(r) for r in snapshot_diff(cur, base).collect())
    assert got == [("insert", 4, None, None), ("update", 2, "b", 0.0)]
    gone = spark.createDataFrame([(1, "a", 1.5)], SCHEMA)
    assert sorted(tuple(r) for r in snapshot_diff(gone, base).collect()) == [
        ("delete", 2, None, None), ("delete", 3, None, None)]


@settings(max_examples=15, deadline=None)
@given(st.lists(row, max_size=12), st.lists(row, max_size=12))
def test_restore_reproduces_current(spark, current_rows, base_rows):
    cur = spark.createDataFrame(current_rows, SCHEMA)
    base = spark.createDataFrame(base_rows, SCHEMA)
    restored = snapshot_restore(base, snapshot_diff(cur, base))
    assert sorted(map(tuple, restored.collect()), key=_order) == sorted(set(map(tuple, cur.collect())), key=_order)


def test_dense_key_is_one_to_n_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("w"))
    keyed = dense_key(df, ["v", "w"], "k", partitions=7).collect()
    ordered = sorted(keyed, key=lambda r: (r.v, r.w))
    assert [r.k for r in ordered] == list(range(1, 5001))
