"""Quality classifier: a plain Kneser-Ney model on small texts, held-out accuracy, and odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from catalog_engine.llm.quality import classify, discounts, document_quality, perplexities, train


def plain_log_prob(texts: list[str], scored: str) -> float:
    """Interpolated modified Kneser-Ney, written down word by word; every word is in the vocabulary."""
    pairs = Counter(p for t in texts for p in zip(["<s>", *t.split()], t.split()))
    d = discounts([sum(c == n for c in pairs.values()) for n in (1, 2, 3, 4)])
    cut = lambda c: d[min(c, 3) - 1]
    total, freed, before = Counter(), defaultdict(float), Counter()
    for (first, second), c in pairs.items():
        total[first] += c
        freed[first] += cut(c)
        before[second] += 1
    vocabulary = len(before) + 1  # with the unknown word
    mass = sum(before.values()) + 0.5 * vocabulary
    log_prob = 0.0
    for first, second in zip(["<s>", *scored.split()], scored.split()):
        lower = (before[second] + 0.5) / mass
        left = freed[first] / total[first] if total[first] else 1.0
        c = pairs[first, second]
        log_prob += math.log((c - cut(c)) / total[first] * (c > 0) + left * lower if c else left * lower)
    return log_prob


@pytest.mark.parametrize("shard_keys", [5, 1 << 20])
@pytest.mark.parametrize("common_pairs", [0, 20, 10_000])
@pytest.mark.parametrize("common_words", [0, 4, 10_000])
def test_perplexity_equals_a_plain_model(documents, common_words, common_pairs, shard_keys):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefgh", [8, 7, 6, 5, 4, 3, 2, 1], k=rng.randrange(1, 30))) for _ in range(60)]
    scored = ["a b c", "h h h g", "a", "h g f e d c b a " * 50]
    model = train(documents(texts), common_words, common_pairs, shard_keys)
    found = {r.doc_id: r for r in perplexities(documents(scored), model).collect()}
    for i, text in enumerate(scored):
        expected = math.exp(-plain_log_prob(texts, text) / len(text.split()))
        assert found[i].n_words == len(text.split()) and math.isclose(found[i].perplexity, expected, rel_tol=1e-4)


def test_every_trusted_word_is_learned(documents):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(20_000)]
    texts = [" ".join(rng.sample(words, 500)) for _ in range(100)]
    scored = [texts[0], " ".join(words[:300]), "never heard of"]
    found = {r.doc_id: r for r in perplexities(documents(scored), train(documents(texts))).collect()}
    for i, text in enumerate(scored):
        assert math.isclose(found[i].perplexity, math.exp(-plain_log_prob(texts, text) / len(text.split())), rel_tol=1e-4)


def test_copies_of_a_long_text_do_not_displace_other_words(documents):
    rng = random.Random(4)
    long = " ".join(f"w{i}" for i in range(9_000))
    others = [" ".join(rng.choices("abcdefgh", k=30)) for _ in range(20)]
    texts = [long] * 40 + others
    found = {r.doc_id: r for r in perplexities(documents([others[0], long]), train(documents(texts))).collect()}
    for i, text in enumerate([others[0], long]):
        assert math.isclose(found[i].perplexity, math.exp(-plain_log_prob(texts, text) / len(text.split())), rel_tol=1e-4)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    judged = document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    kept = Counter({(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()})
    assert kept[1, True] / (kept[1, True] + kept[1, False]) > 0.985
    assert kept[0, False] / (kept[0, True] + kept[0, False]) > 0.8


def test_short_documents_are_judged_mildly(spark, documents):
    rng = random.Random(3)
    usual = [" ".join(rng.choices("abcdefgh", k=40)) for _ in range(400)]
    labels = spark.createDataFrame([(i, 1) for i in range(400)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in classify(documents([*usual, "unheard", "unheard " * 100]), labels).collect()}
    assert rows[400].judged < rows[401].judged and math.isclose(rows[401].bar, rows[400].bar)
    assert not rows[401].kept and sum(rows[i].kept for i in range(400)) >= 395


def test_odd_rows(spark, documents):
    texts = [None, "", "  \n", "good words here", "good words here", "x" * 100_000, "good " * 20_000]
    labels = spark.createDataFrame([(3, 1), (3, 0), (4, 1), (6, 1), (5, None), (99, 1)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in classify(documents(texts, extra=["bar", "perplexity", "trusted_id"]), labels).collect()}
    assert set(rows) == set(range(7)) and not any(rows[i].kept or rows[i].n_words for i in range(3))
    none = labels.filter("false")
    assert [r.kept for r in classify(documents(texts), none).orderBy("doc_id").collect()] == [False] * 3 + [True] * 4
    assert classify(documents([]), labels).collect() == []
