"""Source divergence: all pairs and terms against a plain version, run-length columns, and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from catalog_engine.llm import source_divergence as module
from catalog_engine.llm.source_divergence import diverging_sources, runs, source_divergence

COLUMNS = ["lang", "source", "text"]
WORD = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(documents: list[tuple], most_terms: int = 200) -> set[tuple]:
    """The same result, term by term for each pair of sources."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in documents:
        words = [word.translate(SMALL) for word in WORD.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = set()
    ranked = lambda found: enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode())), 1)
    for lang in held:
        terms = [term for term, n in held[lang].items() if n >= 3]
        own = {source: n for (of, source), n in counts.items() if of == lang}

        def shares(n: Counter) -> dict[str, int]:
            total = sum(n[term] for term in terms) + len(terms)
            return {term: 1 + 10 ** 9 * (n[term] + 1) // total for term in terms}

        p, q = {source: shares(n) for source, n in own.items()}, shares(sum(own.values(), Counter()))
        for source in own:
            pairs = [(sum((p[source][t] - p[other][t]) ** 2 // p[other][t] for t in terms), other) for other in own if other != source]
            typical = [((p[source][t] - q[t]) ** 2 // q[t], t) for t in terms if own[source][t] and p[source][t] > q[t]]
            out |= {(lang, source, "pair", item, value, rank) for rank, (value, item) in ranked(pairs)}
            out |= {(lang, source, "term", item, value, rank) for rank, (value, item) in ranked(typical) if rank <= most_terms}
    return out


def result(frame) -> set[tuple]:
    rows = [tuple(r) for r in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("block_rows", [7, 100_000])
def test_equals_a_plain_version(spark, monkeypatch, block_rows):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    rng = random.Random(block_rows)
    words = [f"{a}{b}" for a in "aBcdé" for b in "xyzÉ漢"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "", None]),
             " ".join(rng.choices(words, [1.3 ** -i for i in range(25)], k=rng.randrange(40)))) for _ in range(150)]
    rows += [("fr", "a", None), ("fr", "b", "once only"), ("xx", "alone", "word word " * 3), ("en", "s1", "long " * 40_000)]
    frame = spark.createDataFrame(rows, COLUMNS).repartition(4).selectExpr("*", "'x' AS term", "1 AS n", "'y' AS item", "2 AS total")
    assert result(source_divergence(frame)) == plain(rows)
    assert result(source_divergence(frame, most_terms=2)) == plain(rows, 2)


def test_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert result(diverging_sources(spark, folder)) == plain(
        [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select(*COLUMNS).collect()])


def test_runs_join_equal_neighbours():
    starts = np.array([0, 2, 3, 6, 7, 9])
    borders, values = runs(np.array([1, 2, 4]), np.array([5, 5, 1]), starts)
    assert borders.tolist() == [0, 2, 6, 7, 9] and values.tolist() == [0, 5, 0, 1, 0]


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
