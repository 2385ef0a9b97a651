"""Linked records and connected components against plain versions."""

from __future__ import annotations

import random
from itertools import combinations

from catalog_engine.operators.components import lowest_connected
from catalog_engine.operators.record_linkage import FIELDS, SETS, same_things
from catalog_engine.plans.catalog import stored_clean_titles
from catalog_engine.plans.duplicates import duplicate_titles
from catalog_engine.session import job_dir
from catalog_engine.sources.sinks import latest_version


def lowest(links) -> dict[int, int]:
    group = {n: n for link in links for n in link}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def field(row, name: str):
    text = str(row[name] if row[name] is not None else "").strip().lower()
    if name in SETS:
        return frozenset(p.strip() for p in text.split(",")) - {"", "?", "n/a", "unknown"} or None
    return None if text in ("", "?", "n/a", "unknown") else text


def check_rules(items, pairs) -> None:
    """Pairs that a rule settles are there or not, every pair once, and groups are connected."""
    values = {r["item_id"]: [field(r, f) for f in FIELDS] for r in items}
    found = [(r.left_id, r.right_id) for r in pairs]
    assert len(set(found)) == len(found)
    groups = lowest(found)
    assert all(r.left_id < r.right_id and 0.5 <= r.probability <= 1 and r.group_id == groups[r.left_id] for r in pairs)
    for a, b in combinations(sorted(values), 2):
        both = [(x, y) for x, y in zip(values[a], values[b]) if x is not None and y is not None]
        agree = sum(x == y for x, y in both)
        named = any(x is not None and x == y for x, y in list(zip(values[a], values[b]))[:2])
        if named and agree >= 6 and len(both) - agree <= 1:
            assert (a, b) in found
        if not named or len(both) - agree >= agree:
            assert (a, b) not in found


def test_components(spark):
    rng = random.Random(3)
    chain = list(range(1, 200))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((1000, i) for i in range(1001, 1300)), (5000, 5000), (-3, 2000), (2000, 7)]
    found = {r.node: r.lowest for r in lowest_connected(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == lowest(links)
    assert lowest_connected(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_odd_records(spark):
    full = ["Moon Tower", "A tower.", "Drama, Action", "Kite", "TV", "Fall 2001", "12", "24 min.", "PG"]
    rows = [  # made up for the test
        full,
        full,  # an equal record
        [" moon tower ", "a TOWER.", "action,Drama,,drama", "kite", "tv", "Fall 2002", "12", "24 min.", "?"],  # one field differs
        ["Moon Tower", None, None, None, None, None, None, None, None],
        ["Moon Tower", "Other.", "Music", "Bell", "OVA", "Fall 2009", "1", "3 min.", "G"],  # only the name
        ["Unknown", "N/A", "Drama, Action", "Kite", "TV", "Fall 2001", "12", "24 min.", "PG"],  # all but name and text
        [None] * 9,
        [None] * 9,
        ["Kite Song", "A song.", ",", "", "TV", "", "12", "", "PG"],
    ]
    items = spark.createDataFrame([(i, *row) for i, row in enumerate(rows, 1)], "item_id long, " + ", ".join(f"{f} string" for f in FIELDS))
    pairs = same_things(items).collect()
    check_rules(items.collect(), pairs)
    assert {(1, 2), (1, 3), (2, 3)} <= {(r.left_id, r.right_id) for r in pairs}
    assert same_things(items.limit(0)).count() == 0


def test_stored_titles(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pairs = duplicate_titles(spark, folder).collect()
    check_rules(stored_clean_titles(spark, folder).collect(), pairs)
    accuracy = spark.read.parquet(latest_version(spark, f"{job_dir(spark, 'duplicate_titles', folder)}/accuracy")).collect()
    assert len(accuracy) == 1 and accuracy[0].copies > 30
    assert accuracy[0].recall >= 0.9 and accuracy[0].precision >= 0.95
