"""Quality rules: counts against a plain reading, outliers among usual texts, and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from catalog_engine.llm.text_outliers import document_outliers, judge, repeated, text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(inside),
            sum(a == b for a, b in zip(words, words[1:])))


def test_counts(documents):
    rng = random.Random(1)
    texts = ["".join(rng.choices(["a ", "b ", "é x ", "a\n", "\n", "\t", "| ", "#"], k=rng.randrange(300))) for _ in range(200)]
    texts += ["", " \n", "a b c d e f g h " * 2, "a b c d e f g h", "same line\nsame line\n \n \n", "a b " * 50_000]
    found = {r.doc_id: tuple(r)[3:] for r in text_counts(documents(texts)).collect()}
    assert found == {i: plain_counts(text) for i, text in enumerate(texts)}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=5))
def test_windows_do_not_cross_texts(texts):
    codes = np.array([c for text in texts for c in text], np.int64)
    owners = np.repeat(np.arange(len(texts)), [len(text) for text in texts]).astype(np.int64)
    found = repeated(codes, owners)
    for i, text in enumerate(texts):
        assert found[owners == i].sum() == plain_counts(" ".join(map(str, text)))[4]


def usual(rng: random.Random) -> str:
    words = ["".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) for _ in range(400)]
    return " ".join(rng.choices(words, k=rng.randrange(60, 400)))


def test_outliers_do_not_move_the_estimate(spark, documents):
    rng = random.Random(2)
    good, copy = [usual(rng) for _ in range(200)], usual(rng)
    bad = [" ".join(word + rng.choice(["###", "$$$", "%%%"]) for word in usual(rng).split()) for _ in range(60)]
    bad += [" ".join(word for word in usual(rng).split()[:12] for _ in range(7)) for _ in range(5)]
    rows = {r.doc_id: r for r in judge(documents([*good, *[copy] * 300, *bad], extra=["distance", "centre"])).collect()}
    assert all(rows[i].kept for i in range(500)) and not any(rows[i].kept for i in range(500, 565))


def test_labelled_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    judged = document_outliers(spark, folder).filter("NOT base_failed").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    kept = Counter({(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()})
    assert kept[1, True] / (kept[1, True] + kept[1, False]) > 0.995
    assert kept[0, False] / (kept[0, True] + kept[0, False]) > 0.95


def test_odd_rows(spark, documents):
    texts = [None, "", "few words", "one " * 30, usual(random.Random(3))]
    without_language = documents(texts).selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang", "source")
    rows = {r.doc_id: r for r in judge(without_language).collect()}
    assert [rows[i].base_failed for i in range(5)] == [True, True, True, True, False]
    assert [rows[i].kept for i in range(5)] == [False] * 4 + [True] and rows[0].lang == "" and rows[0].n_words == 0
    assert judge(documents([])).collect() == []
    assert not any(r.kept for r in judge(documents([None, ""])).collect())
