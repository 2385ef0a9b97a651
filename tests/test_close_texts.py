"""Close texts and title suggestions, against comparing everything with everything."""

from __future__ import annotations

import os
import random

from catalog_engine.operators.close_texts import close_pairs, pairs_to_compare
from catalog_engine.plans.recommend import collapsed_catalog, suggest_catalog_titles
from catalog_engine.sources.tables import read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_close_pairs_equal_brute_force(spark):
    rng = random.Random(5)
    sides = [sorted({"".join(rng.choices("abō", k=rng.randrange(0, 9))) for _ in range(120)}) for _ in range(2)]
    frames = [spark.createDataFrame([(t,) for t in side], "text string") for side in sides]
    for most in (1, 2):
        found = {tuple(r) for r in close_pairs(*frames, most).collect()}
        assert found == {(a, b, edits(a, b)) for a in sides[0] for b in sides[1] if edits(a, b) <= most}


def test_suggestions_equal_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    items = [(r.name, r.item_id) for r in collapsed_catalog(spark, folder).collect()]
    names = {name for name, _ in items}
    typed = [r.title for t in ("watch_lists", "seed_requests") for r in read_table(spark, folder, t).select("title").collect()]
    expected = {}
    for title in {t for t in typed if t is not None and t not in names}:
        key = title.strip().lower()
        near = [(n, i) for n, i in items if abs(len(n.strip()) - len(key)) <= 2]
        distance, name, item = min(((edits(key, n.strip().lower()), n, i) for n, i in near), default=(3, None, None))
        expected[title] = (item, name, distance, typed.count(title)) if distance <= 2 else (None, None, None, typed.count(title))
    found = {r.title: tuple(r)[1:] for r in suggest_catalog_titles(spark, folder).collect()}
    assert found == expected and any(row[0] for row in found.values())


def test_a_common_word_does_not_make_texts_meet(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=8))
    texts = spark.createDataFrame([(f"{word()} summer {word()}",) for _ in range(300)], "text string").cache()
    compared = pairs_to_compare(texts, texts, 2).distinct().count()
    assert 300 <= compared < 600
