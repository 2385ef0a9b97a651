"""SimHash near-duplicates against fingerprints and links computed one by one."""

from __future__ import annotations

import random

import xxhash

from catalog_engine.llm.linking import connected_components
from catalog_engine.llm.simhash import fingerprint, keep_first, near_fingerprints, shard_links, simhash_components


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], radius: int = 3) -> dict[int, int]:
    component = {}
    for first in sorted(prints):
        if first not in component:
            near = [first]
            while near:
                node = near.pop()
                component[node] = first
                near += [n for n in prints if n not in component and (prints[n] ^ prints[node]).bit_count() <= radius
                         and n not in near]
    return component


TEXTS = [None, "", " \n", "One", "one", "ÄB ab", "a b c d", "A\tb  c\nd", "x y z", *[
    " ".join(random.Random(i // 4).choices("abcdefghijklmnop", k=900)[: 900 - i % 4]) for i in range(40)], "w " * 100_000]


def test_components_equal_plain_links(documents):
    expected = {i: plain_fingerprint(t or "") for i, t in enumerate(TEXTS)}
    components = plain_components(expected)
    rows = simhash_components(documents(TEXTS, extra=["component_id", "fingerprint"])).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {
        i: (expected[i], components[i]) for i in expected}
    kept = keep_first(documents(TEXTS)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(components.values()))


def test_many_shingles():
    text = " ".join(random.Random(5).choices("abcdefgh", k=3000))
    assert fingerprint(text) == plain_fingerprint(text)


def test_crowded_shards(spark):
    """More close fingerprints than one group may hold, all with the same high bits."""
    rng = random.Random(1)
    values = {rng.getrandbits(14) for _ in range(6000)} | {0b111 << 60}
    prints = dict(enumerate(sorted(values)))
    frame = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in prints.items()], "doc_id long, fingerprint long")
    moved = {r.fingerprint: r.component_id for r in near_fingerprints(frame).collect()}
    assert {i: moved.get(v, i) for i, v in prints.items()} == plain_components(prints)


def test_tree_finds_what_a_scan_finds():
    rng = random.Random(2)
    values = list({rng.getrandbits(9) for _ in range(60)} | {rng.getrandbits(64) for _ in range(60)})
    expected = plain_components(dict(enumerate(values)))
    found = dict(enumerate(range(len(values)))) | {b: a for a, b in shard_links(values, 3)}
    assert found == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(300)] + [(900, 901), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_empty_table(documents):
    assert simhash_components(documents([])).collect() == []
