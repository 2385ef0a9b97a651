"""Distinct sampled segmentations of whole texts, without replacement, by perturbed best-first search.

A text's segmentations are the paths through its lattice, read from the end.  The
whole set has a random key from a Gumbel distribution; where paths part, the keys
of the branches are drawn such that their maximum is the key of what they come from
and each branch is distributed as if drawn alone.  Following the maximum gives one
segmentation.  The next one begins at the branch with the highest key that was left
aside, and so on: the k segmentations of highest key, which is a sample without
replacement.  The (k + 1)-th key is the threshold that turns probabilities into
inclusion scores.  All texts of a slice are searched together, one segmentation
each at a time, and random numbers come from a hash of the document's number and
the place in its text, so a document gets the same samples wherever it is read.

A text with fewer than k segmentations gives all of them, with a score of 0 (sure).
Null and empty texts have none.  Repeated rows give repeated results, an empty table
gives no rows, and other columns of the input are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.llm.batches import encode_words, ragged, table, text_slices, texts
from catalog_engine.llm.token_counts import MODEL
from catalog_engine.llm.unigram import SPACE, Lattice, Vocabulary, build_lattice, total_scores

SAMPLES = 2
SEED = 17
SLICE_BYTES = 2 << 20
SCHEMA = "doc_id long, sample int, n_tokens long, log_prob double, log_inclusion double, ids array<int>, decodes boolean"


def mix(x: np.ndarray) -> np.ndarray:
    """A hash of 64-bit numbers whose bits are all as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, neither included."""
    return ((mix(keys) >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


def branch_keys(phi: np.ndarray, most: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Gumbel keys of branches with log-probability ``phi``, given that they are at most ``most``."""
    return phi - np.log(np.exp(phi - most) - np.log(chances))


HIGHEST = 37.0  # no key exceeds its log-probability by more: the smallest -log of a uniform number is 2 ** -53


class Chances:
    """For the edges of a lattice: log-probability among the edges into the same node, that node, and shares to draw by."""

    def __init__(self, lattice: Lattice) -> None:
        totals = total_scores(lattice)
        counts = np.diff(lattice.first)
        self.nodes = np.repeat(np.arange(len(counts)), counts)
        self.logs = totals[lattice.starts] + lattice.log_probs - totals[self.nodes]
        sums = np.cumsum(np.exp(self.logs))
        before = np.concatenate([[0], sums])[lattice.first[self.nodes]]
        self.first = lattice.first
        self.shares = sums - before
        self.shares[lattice.first[1:][counts > 0] - 1] = 1

    def draw(self, nodes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The edge into each node on which a number between 0 and 1 falls."""
        edges = self.first[nodes]
        beyond = np.flatnonzero(self.shares[edges] <= numbers)
        while len(beyond):
            edges[beyond] += 1
            beyond = beyond[self.shares[edges[beyond]] <= numbers[beyond]]
        return edges


class Branches:
    """Per text the highest keys among the branches that were left aside."""

    FIELDS = (("key", float), ("phi", float), ("word", np.int64), ("step", np.int64), ("edge", np.int64), ("sample", np.int64))

    def __init__(self, n_texts: int, size: int) -> None:
        self.best = {name: np.zeros((n_texts, size), kind) for name, kind in self.FIELDS}
        self.best["key"][:] = -np.inf

    def offer(self, text: np.ndarray, **new: np.ndarray) -> None:
        """Put in what is higher than the lowest that is kept."""
        while len(text):
            rows = np.arange(len(self.best["key"]))
            lowest = self.best["key"].argmin(axis=1)
            higher = new["key"] > self.best["key"][rows, lowest][text]
            text, new = text[higher], {name: column[higher] for name, column in new.items()}
            top = np.full(len(rows), -np.inf)
            np.maximum.at(top, text, new["key"])
            chosen = np.flatnonzero(new["key"] == top[text])
            chosen = chosen[np.unique(text[chosen], return_index=True)[1]]
            for name, column in new.items():
                self.best[name][text[chosen], lowest[text[chosen]]] = column[chosen]
            left = np.ones(len(text), bool)
            left[chosen] = False
            text, new = text[left], {name: column[left] for name, column in new.items()}

    def take(self) -> dict[str, np.ndarray]:
        rows = np.arange(len(self.best["key"]))
        highest = self.best["key"].argmax(axis=1)
        taken = {name: column[rows, highest] for name, column in self.best.items()}
        self.best["key"][rows, highest] = -np.inf
        return taken


def descend(lattice: Lattice, chances: Chances, words: np.ndarray, text_of: np.ndarray, nodes: np.ndarray, steps: np.ndarray,
            salts: np.ndarray, phi: np.ndarray, keys: np.ndarray, sample: int,
            branches: Branches) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Draw a path from a node of each of the words to its start; words stand in order of the texts.

    Which branch has the highest key does not depend on how high it is, so the branch
    to follow is drawn first, and the keys of the others only where they can matter.
    ``phi`` and ``keys`` are, per text, the log-probability so far and the key of the
    path.  Returns the path as (word, step, edge) and the log-probability per text.
    """
    path = []
    place, at, step = np.arange(len(words)), nodes, steps
    gained = np.zeros(len(words))  # log-probability within a word so far
    while True:
        on = at > 0
        place, at, step = place[on], at[on], step[on]
        if not len(place):
            break
        salt = mix(salts[place] + step.astype(np.uint64))
        edge = chances.draw(at, uniform(salt))
        path.append((place, step, edge, salt, gained[place]))
        gained[place] += chances.logs[edge]
        at, step = lattice.starts[edge], step + 1
    texts_here = text_of[words]
    new_phi = phi + np.bincount(texts_here, gained, minlength=len(phi))
    if not path:
        return *(np.zeros(0, np.int64),) * 3, new_phi
    # Texts are read from the end: what comes after a word in the text comes before it on the path.
    later = np.cumsum(gained[::-1])[::-1] - gained
    last = np.searchsorted(texts_here, np.arange(len(phi)), side="right") - 1
    before = phi[texts_here] + later - later[last[texts_here]]
    place, step, edge, salt, gain = map(np.concatenate, zip(*path))
    text, reached = texts_here[place], before[place] + gain

    def offer(chosen: np.ndarray) -> None:
        node = chances.nodes[edge[chosen]]
        first, counts = lattice.first[node], lattice.first[node + 1] - lattice.first[node]
        others, owner = ragged(first, counts), np.repeat(chosen, counts)
        number = others - lattice.first[chances.nodes[others]] + 1
        aside = others != edge[owner]
        others, owner, number = others[aside], owner[aside], number[aside]
        total = reached[owner] + chances.logs[others]
        key = branch_keys(total, keys[text[owner]], uniform(salt[owner] + number.astype(np.uint64)))
        branches.offer(text[owner], key=key, phi=total, word=words[place[owner]], step=step[owner], edge=others,
                       sample=np.full(len(owner), sample))

    near = reached > phi[text] - HIGHEST
    offer(np.flatnonzero(near))
    offer(np.flatnonzero(~near & (reached + HIGHEST > branches.best["key"].min(axis=1)[text])))
    return words[place], step, edge, new_phi


def sample_slice(lattice: Lattice, codes: np.ndarray, starts: np.ndarray, seeds: np.ndarray,
                 k: int) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray]], np.ndarray, np.ndarray, np.ndarray]:
    """k rounds of paths (word, step, edge), with log-probability and key per text and round, and the threshold.

    The words of text i are ``codes[starts[i]:starts[i + 1]]``.  A key of minus infinity
    means that the text has no further segmentation.
    """
    chances = Chances(lattice)
    n_texts, n_words = len(starts) - 1, len(codes)
    text_of = np.repeat(np.arange(n_texts), np.diff(starts))
    ends = lattice.ends[codes]
    place = (np.arange(n_words) - starts[text_of]).astype(np.uint64)
    branches = Branches(n_texts, k)
    phi, keys = np.zeros(n_texts), -np.log(-np.log(uniform(seeds)))
    salts = mix(seeds[text_of] + (place << np.uint64(16)))
    *path, phi = descend(lattice, chances, np.arange(n_words), text_of, ends, np.zeros(n_words, np.int64), salts, phi, keys, 0,
                         branches)
    paths, phis, all_keys = [tuple(path)], [phi], [keys]
    for sample in range(1, k):
        branch = branches.take()
        there = np.isfinite(branch["key"])
        # The text after the branch is the parent's, the branch's edge follows, and the rest is drawn anew.
        kept = []
        for parent in range(sample):
            word, step, edge = paths[parent]
            text = text_of[word]
            keep = there[text] & (branch["sample"][text] == parent)
            keep &= (word > branch["word"][text]) | (word == branch["word"][text]) & (step < branch["step"][text])
            kept.append((word[keep], step[keep], edge[keep]))
        kept.append(tuple(branch[name][there] for name in ("word", "step", "edge")))
        redo = np.flatnonzero(there[text_of] & (np.arange(n_words) <= branch["word"][text_of]))
        split = redo == branch["word"][text_of[redo]]
        nodes = np.where(split, lattice.starts[branch["edge"][text_of[redo]]], ends[redo])
        steps = np.where(split, branch["step"][text_of[redo]] + 1, 0)
        fresh = mix(salts[redo] + np.uint64(sample << 8))
        *path, phi = descend(lattice, chances, redo, text_of, nodes, steps, fresh, branch["phi"], branch["key"], sample, branches)
        paths.append(tuple(map(np.concatenate, zip(*kept, path))))
        phis.append(phi)
        all_keys.append(branch["key"])
    return paths, np.array(phis), np.array(all_keys), branches.take()["key"]


def path_ids(lattice: Lattice, path: tuple, n_words: int, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vocabulary ids of a path in order of the text, and how many ids each word has."""
    word, step, edge = path
    steps = np.bincount(word, minlength=n_words)
    order = np.empty(len(word), np.int64)
    order[(np.cumsum(steps))[word] - 1 - step] = edge
    pieces, sizes = lattice.pieces[order], lattice.sizes[order]
    ids = np.repeat(pieces, sizes)
    begins = np.cumsum(sizes) - sizes
    for i in np.flatnonzero(pieces < 0):
        ids[begins[i]:begins[i] + sizes[i]] = byte_ids[list(chr(-1 - pieces[i]).encode("utf-8", "surrogatepass"))]
    owners = np.repeat(np.arange(n_words), steps)
    return ids, np.bincount(owners, sizes, minlength=n_words).astype(np.int64)


def log_inclusion(phi: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Logarithm of the probability that a key of log-probability ``phi`` exceeds the threshold."""
    with np.errstate(over="ignore"):
        x = phi - threshold
        return np.where(x < -30, x, np.log(-np.expm1(-np.exp(np.maximum(x, -30)))))


def spelled(vocabulary: Vocabulary) -> pa.LargeBinaryArray:
    """The bytes that each id stands for."""
    parts = [piece.replace(SPACE, " ").encode() for piece in vocabulary.pieces]
    for value, i in enumerate(vocabulary.byte_ids):
        parts[i] = bytes([value])
    return pa.array(parts, pa.large_binary())


def decode(lists: pa.ListArray, spelling: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
    """The UTF-8 text that each list of ids stands for, without the space that starts its first word."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    if not sizes.any():
        return pc.if_else(lists.is_valid(), pa.scalar(b"", pa.large_binary()), None)
    joined = spelling.take(lists.flatten())
    _, ends, data = joined.buffers()
    bounds = np.frombuffer(ends, np.int64)[np.concatenate([[0], np.cumsum(sizes)])]
    data = np.delete(np.frombuffer(data, np.uint8), bounds[:-1][sizes > 0])
    bounds = bounds - np.concatenate([[0], np.cumsum(sizes > 0)])
    whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return pc.if_else(lists.is_valid(), whole, None)


def decode_segmentations(segmentations: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, sample, text): the texts of stored segmentations (doc_id, sample, ids).

    NULL ids give a NULL text, no ids an empty one.  Bytes that are no text, which only
    ids from elsewhere can give, become replacement characters.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = spelled(Vocabulary(model_file))
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False)
            slices = np.cumsum(sizes) // SLICE_BYTES  # of rows with about so many ids together
            for begin, end in pairwise([0, *(np.flatnonzero(np.diff(slices)) + 1), len(sizes)]):
                part = batch.slice(begin, end - begin)
                found = decode(part.column("ids"), spelling)
                try:
                    text = found.cast(pa.large_string()).cast(pa.string())
                except pa.ArrowInvalid:
                    text = pa.array([None if t is None else t.decode(errors="replace") for t in found.to_pylist()], pa.string())
                yield pa.record_batch([part.column("doc_id"), part.column("sample"), text], ["doc_id", "sample", "text"])

    return segmentations.select("doc_id", "sample", "ids").mapInArrow(run, "doc_id long, sample int, text string")


def sample_segmentations(documents: DataFrame, k: int = SAMPLES, seed: int = SEED, model_file: str | None = None) -> DataFrame:
    """k distinct segmentations per document, from the highest key down.

    ``log_prob`` is a segmentation's own probability, ``log_inclusion`` the
    logarithm of its probability of being among the samples, given the threshold.
    ``decodes`` says whether the ids give back the text; a text that holds the
    vocabulary's own mark for a space comes back with a space instead.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model_file)
        spelling = spelled(vocabulary)
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            batch = batch.filter(pc.greater(pc.binary_length(texts(batch)), 0))
            if not batch.num_rows:
                continue
            codes, starts, words = encode_words(pc.split_pattern(texts(batch), " "))
            lattice = build_lattice(words, vocabulary)
            doc_ids = batch.column("doc_id").to_numpy()
            source = texts(batch).cast(pa.large_binary())
            seeds = mix(doc_ids.astype(np.uint64) + mix(np.array([seed], np.uint64)))
            paths, phis, keys, threshold = sample_slice(lattice, codes, starts, seeds, k)
            for sample, (path, phi, key) in enumerate(zip(paths, phis, keys), 1):
                ids, sizes = path_ids(lattice, path, len(codes), vocabulary.byte_ids)
                n_tokens = np.add.reduceat(sizes, starts[:-1])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_tokens)]), pa.int32()),
                                                 pa.array(ids, pa.int32()))
                rows = pa.record_batch(
                    [pa.array(doc_ids), pa.array(np.full(len(doc_ids), sample), pa.int32()), pa.array(n_tokens), pa.array(phi),
                     pa.array(log_inclusion(phi, threshold)), lists, pc.equal(decode(lists, spelling), source)],
                    ["doc_id", "sample", "n_tokens", "log_prob", "log_inclusion", "ids", "decodes"])
                yield rows.filter(pa.array(np.isfinite(key)))

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled segmentations of every stored document."""
    return sample_segmentations(table(spark, folder, "documents"))
