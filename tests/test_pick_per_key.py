"""The one-row-per-key pick (dedup, latest record, first arrival) against a plain-Python statement."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from catalog_engine.operators.cleaning import pick_per_key

SCHEMA = "item_id long, load_batch int, crawled_at long, name string, members int"

# Made-up rows; item 1 is a hot key holding about a third of them.
row = st.tuples(st.sampled_from([1, 1, 1, 2, 3, 4, 5, 6]), st.integers(1, 3), st.integers(0, 2),
                st.one_of(st.none(), st.sampled_from(["a", "b", "ō"])), st.one_of(st.none(), st.integers(0, 5)))


def _order(value):
    # NULL before any value, as in a struct comparison.
    return (value is not None, value if value is not None else 0)


def _python_pick(rows, latest):
    best = {}
    for r in rows:
        key = tuple(_order(v) for v in (r[1], r[2], r[3], r[4]))
        cur = best.get(r[0])
        if cur is None or (key > cur[0] if latest else key < cur[0]):
            best[r[0]] = (key, r)
    return sorted((v[1] for v in best.values()), key=lambda r: r[0])


@settings(max_examples=20, deadline=None)
@given(st.lists(row, min_size=1, max_size=40), st.booleans())
def test_pick_matches_python(spark, rows, latest):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted((tuple(r) for r in pick_per_key(df, ["item_id"], ["load_batch", "crawled_at"], latest).collect()),
                 key=lambda r: r[0])
    assert got == _python_pick(rows, latest)
