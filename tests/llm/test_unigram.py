"""Token counts and sampled segmentations against all segmentations of a word, listed one by one."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pytest

from catalog_engine.llm.sampled_segmentation import (decode_segmentations, log_inclusion, mix, path_ids, sample_segmentations,
                                                       sample_slice)
from catalog_engine.llm.token_counts import MODEL, count_tokens
from catalog_engine.llm.unigram import SPACE, Vocabulary, best_paths, build_lattice, total_scores

TEXTS = [None, "", " ", "the", "The cat sat  on\n the mat. ", "naïve 中文 \U0001f600 ￿", "a" * 3000, "word " * 5000, "the"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def segmentations(word: str, vocabulary: Vocabulary) -> list[tuple[float, int]]:
    """(log-probability, number of ids) of every segmentation."""
    piece_ids = {piece: i for i, piece in enumerate(vocabulary.pieces) if np.isfinite(vocabulary.log_probs[i])
                 and i not in vocabulary.byte_ids}
    found = [[(0.0, 0)]]
    for end in range(1, len(word) + 1):
        here = []
        for start in range(end):
            part = word[start:end]
            if part in piece_ids:
                here += [(p + vocabulary.log_probs[piece_ids[part]], n + 1) for p, n in found[start]]
            elif len(part) == 1:
                size = len(part.encode())
                here += [(p + size * vocabulary.byte_log_prob, n + size) for p, n in found[start]]
        found.append(here)
    return found[-1]


WORDS = ["", "the", "then", "thermal", "ing", "日本", "x\ny", "zqx", "Ünal"]


def test_scores_on_the_shared_trie(vocabulary):
    lattice = build_lattice(pa.array(WORDS), vocabulary)
    (scores, sizes), totals = best_paths(lattice), total_scores(lattice)
    for word, end in zip(WORDS, lattice.ends):
        every = segmentations(SPACE + word, vocabulary)
        best = max(p for p, _ in every)
        assert math.isclose(scores[end], best) and sizes[end] == min(n for p, n in every if math.isclose(p, best))
        assert math.isclose(totals[end], math.log(sum(math.exp(p) for p, _ in every)), abs_tol=1e-9)


def test_counts_of_texts(documents, vocabulary):
    rows = {r.doc_id: r for r in count_tokens(documents(TEXTS, extra=["n_tokens"])).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = text.split(" ") if text else []
        assert rows[i].n_words == len(words)
        if max(map(len, words), default=0) < 12:
            known = {w: max((p, -n) for p, n in segmentations(SPACE + w, vocabulary)) for w in set(words)}
            assert rows[i].n_tokens == sum(-known[w][1] for w in words)


def test_samples_are_distinct_and_decode_to_the_text(documents, vocabulary):
    sampled = sample_segmentations(documents(TEXTS, extra=["ids"]), k=4)
    rows = sampled.collect()
    decoded = {(r.doc_id, r.sample): r.text for r in decode_segmentations(sampled).collect()}
    again = sample_segmentations(documents(TEXTS).repartition(1), k=4).collect()
    assert sorted(map(tuple, ((r.doc_id, r.sample, tuple(r.ids)) for r in rows))) == sorted(
        map(tuple, ((r.doc_id, r.sample, tuple(r.ids)) for r in again)))
    by_text: dict[int, list] = {}
    for r in rows:
        assert decoded[r.doc_id, r.sample] == TEXTS[r.doc_id] and r.decodes and r.n_tokens == len(r.ids)
        assert r.log_inclusion <= 0 and r.log_prob <= 1e-9
        by_text.setdefault(r.doc_id, []).append(tuple(r.ids))
    assert set(by_text) == {i for i, t in enumerate(TEXTS) if t}
    for i, samples in by_text.items():
        every = math.prod(len(segmentations(SPACE + w, vocabulary)) for w in TEXTS[i].split(" ")) if len(TEXTS[i]) < 20 else 4
        assert len(set(samples)) == len(samples) == min(4, every)


def test_decoding_odd_rows(spark, vocabulary):
    the, byte = vocabulary.pieces.index(SPACE + "the"), int(vocabulary.byte_ids[0xFF])
    rows = [(1, 1, None), (2, 1, []), (3, 1, [the, the]), (4, 1, [the, byte])]
    found = decode_segmentations(spark.createDataFrame(rows, "doc_id long, sample int, ids array<int>").coalesce(1)).collect()
    assert [r.text for r in found] == [None, "", "the the", "the\ufffd"]
    assert not sample_segmentations(spark.createDataFrame([(1, f"a{SPACE}b")], "doc_id long, text string"), k=1).first().decodes


def test_samples_follow_the_distribution(vocabulary):
    """Two texts' worth of words; how often each pair of samples comes up, against the exact chances."""
    words, n, k = ["the", "in"], 40_000, 2
    lattice = build_lattice(pa.array(words), vocabulary)
    codes = np.tile([0, 1], n)
    seeds = mix(np.arange(n, dtype=np.uint64))
    paths, phis, keys, threshold = sample_slice(lattice, codes, np.arange(n + 1) * 2, seeds, k)
    texts = [p + q for p, _ in segmentations(SPACE + words[0], vocabulary) for q, _ in segmentations(SPACE + words[1], vocabulary)]
    chances = np.exp(texts) / np.exp(texts).sum()
    assert (keys[0] >= keys[1]).all() and (keys[1] >= threshold).all()
    first, second = np.exp(phis)
    for chance in np.unique(chances.round(12)):
        same = np.isclose(chances, chance)
        expected_first = chances[same].sum()
        expected_second = sum(p * (chances[same].sum() - p * s) / (1 - p) for p, s in zip(chances, same))
        for seen, expected in ((first, expected_first), (second, expected_second)):
            assert abs(np.isclose(seen, chance, rtol=1e-6).mean() - expected) < 5 * math.sqrt(expected / n) + 1e-4
    # Probabilities over inclusion scores sum up to one on average.
    assert abs((np.exp(phis - log_inclusion(phis, threshold))).sum(axis=0).mean() - 1) < 0.02
    ids, sizes = path_ids(lattice, paths[1], len(codes), vocabulary.byte_ids)
    assert sizes.sum() == len(ids)


def test_empty_table(documents):
    assert count_tokens(documents([])).collect() == [] == sample_segmentations(documents([])).collect()
