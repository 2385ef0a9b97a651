"""SimHash near-duplicates: documents whose fingerprints differ in few bits, found with BK-trees.

A fingerprint has one bit for each bit of a 64-bit hash: set if it is set in over
half of the hashes of the document's shingles.  Equal fingerprints are one node
from here on.  If two fingerprints differ in at most r bits, they agree in one of
r + 1 bands, so each band's value is a shard, and a link lies whole in a shard.
Per shard the fingerprints form a BK-tree: the children of a node are keyed by
their distance to it, and a search within r bits follows only the edges whose key
differs from the distance to the node by at most r.  Each search takes what it
finds out of the tree, so a crowd of near copies costs no search of all pairs, and
only one link per fingerprint and shard is handed on.  Shards stay with the tasks
that search them; only a shard that is too large is dealt to pairs of parts.

Null and empty texts have no words and the fingerprint zero, which links like any
other.  Repeated rows keep their number, an empty table gives no rows, and other
columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.llm.batches import table, text_slices, texts, whole_groups, without
from catalog_engine.llm.linking import connected_components, meet
from catalog_engine.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
SHARD_ROWS = 2048


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text; A-Z count as a-z, and words end at ASCII white space."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[:max(1, len(words) - shingle_words + 1)]
    stops = ends[min(shingle_words, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), stops.tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255):  # so many fit into the bytes that are added up
        bits = np.unpackbits(hashes[at:at + 255].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.array([fingerprint(text, shingle_words) for text in texts(batch).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


class BKTree:
    """Distinct numbers by Hamming distance; a search takes out what it finds."""

    def __init__(self, values: list[int]) -> None:
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        self.parents = [-1] * len(values)
        self.waiting = [1] * len(values)  # numbers at or below a node that were not found yet
        self.found = [False] * len(values)
        for new in range(1, len(values)):
            node = 0
            while True:
                self.waiting[node] += 1
                distance = (values[new] ^ values[node]).bit_count()
                below = self.children[node].get(distance)
                if below is None:
                    self.children[node][distance] = new
                    self.parents[new] = node
                    break
                node = below

    def take(self, node: int) -> None:
        self.found[node] = True
        while node >= 0:
            self.waiting[node] -= 1
            node = self.parents[node]

    def take_within(self, value: int, radius: int) -> list[int]:
        taken, nodes = [], [0]
        while nodes:
            node = nodes.pop()
            if self.waiting[node]:
                distance = (value ^ self.values[node]).bit_count()
                if distance <= radius and not self.found[node]:
                    taken.append(node)
                nodes += [below for key, below in self.children[node].items() if abs(key - distance) <= radius]
        for node in taken:
            self.take(node)
        return taken


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """For distinct numbers, links (first, other) from the first of each component to all others of it."""
    if len(values) == 2:
        return [(0, 1)] if (values[0] ^ values[1]).bit_count() <= radius else []
    tree, links = BKTree(values), []
    for first in range(len(values)):
        if not tree.found[first]:
            tree.take(first)
            near = tree.take_within(values[first], radius)
            while near:
                node = near.pop()
                links.append((first, node))
                near += tree.take_within(values[node], radius)
    return links


def near_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(fingerprint, component_id) for every distinct fingerprint; ``prints``: (doc_id, fingerprint).

    The result is checkpointed, so that a join of all documents with it can split a
    fingerprint that very many of them share.
    """
    ensure_checkpoint_dir(prints.sparkSession)
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    cuts = [64 * band // (radius + 1) for band in range(radius + 2)]
    bands = F.array(*[F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << high - low) - 1))
                      for low, high in zip(cuts, cuts[1:])])
    shards = nodes.select("fingerprint", "node", F.posexplode(bands).alias("band", "value"))
    keys = ["band", "value", "part_a", "part_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, keys):
            values = rows.column("fingerprint").to_numpy().view(np.uint64).tolist()
            ids = rows.column("node").to_numpy()
            a, b = [], []
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if high - low > 1:
                    for first, other in shard_links(values[low:high], radius):
                        a.append(low + first)
                        b.append(low + other)
            yield pa.record_batch([pa.array(ids[np.array(side, np.int64)]) for side in (a, b)], ["a", "b"])

    links = meet(shards, ["band", "value"], "fingerprint", SHARD_ROWS).mapInArrow(run, "a long, b long")
    components = connected_components(links)
    return (nodes.join(components, "node", "left")
            .select("fingerprint", F.coalesce("component", "node").alias("component_id")).checkpoint())


def simhash_components(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id): the component is the smallest doc_id that a document reaches over links."""
    ensure_checkpoint_dir(documents.sparkSession)
    prints = fingerprints(documents, shingle_words).checkpoint()
    return prints.join(near_fingerprints(prints, radius), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest doc_id stays."""
    found = simhash_components(documents, shingle_words, radius)
    return without(documents, found.filter("doc_id <> component_id").select("doc_id"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every stored document."""
    found = simhash_components(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
