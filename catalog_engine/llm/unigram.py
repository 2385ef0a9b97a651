"""Unigram lattices of many words at once, on one trie that shares their prefixes.

The words of a slice are put into a trie level by level.  A piece of the vocabulary
that ends at a trie node is an edge from the node where it starts, so the edges into
a node, and every score summed over them, are found once for all words that share
the prefix.  Characters without a piece fall back to their UTF-8 bytes.

The vocabulary file's pieces stand in the order in which they were merged, from
common to rare; their log-probabilities follow from this order by Zipf's law.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from catalog_engine.llm.batches import ragged

SPACE = "▁"  # marks the space before a word
ZIPF_SHIFT = 2.7


class Vocabulary:
    """Pieces with log-probabilities, and a trie over them as sorted (node, character) keys."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = [model.is_control(i) or model.is_unknown(i) for i in range(len(self.pieces))]
        byte = [model.is_byte(i) for i in range(len(self.pieces))]
        self.byte_ids = np.flatnonzero(byte)
        ranks = np.cumsum([not (s or b) for s, b in zip(special, byte)])
        weights = 1 / (ranks + ZIPF_SHIFT)
        weights[self.byte_ids] = 1 / (ranks[-1] + ZIPF_SHIFT)
        weights[special] = 0
        with np.errstate(divide="ignore"):
            self.log_probs = np.log(weights / weights.sum())
        self.byte_log_prob = self.log_probs[self.byte_ids[0]]
        next_node: dict[tuple[int, str], int] = {}
        ends: dict[int, int] = {}
        for i, piece in enumerate(self.pieces):
            if not special[i] and not byte[i]:
                node = 0
                for char in piece:
                    node = next_node.setdefault((node, char), len(next_node) + 1)
                ends[node] = i
        keys = np.array([node << 21 | ord(char) for node, char in next_node], np.int64)
        order = np.argsort(keys)
        self.keys, self.targets = keys[order], np.fromiter(next_node.values(), np.int64)[order]
        self.piece_at = np.full(len(next_node) + 1, -1)
        self.piece_at[list(ends)] = list(ends.values())

    def step(self, nodes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Nodes that are reached by one character each; -1 where no piece goes on."""
        keys = nodes << 21 | chars
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.targets[at], -1)


@dataclass
class Lattice:
    """Edges into trie node n are ``first[n]:first[n + 1]``; node 0 is the start of every word.

    An edge has a start node and a piece, or -1 - character for its bytes.
    """

    ends: np.ndarray  # trie node of every word
    first: np.ndarray
    starts: np.ndarray
    pieces: np.ndarray
    log_probs: np.ndarray
    sizes: np.ndarray  # pieces or bytes that an edge stands for
    levels: np.ndarray  # where the nodes of each length begin


def utf8_sizes(chars: np.ndarray) -> np.ndarray:
    return 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)


def build_lattice(words: pa.Array, vocabulary: Vocabulary) -> Lattice:
    """The shared lattice of the words, each with a space before it."""
    order = pc.sort_indices(words).to_numpy()
    ordered = words.take(pa.array(order))
    lengths = pc.utf8_length(ordered).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    chars = np.frombuffer("".join([SPACE + word for word in ordered.to_pylist()]).encode("utf-32-le"), np.uint32).astype(np.int64)
    begins = np.cumsum(lengths) - lengths
    node_of = np.zeros(len(words), np.int64)
    active = np.arange(len(words))
    # Pieces under way at the nodes of the last level: start node, place in the vocabulary's trie.
    open_first, open_starts, open_at = np.array([0, 0]), np.zeros(0, np.int64), np.zeros(0, np.int64)
    level, n_nodes, edges, counts, levels = 0, 1, [], [np.zeros(1, np.int64)], [0, 1]
    while len(active):
        parents, char = node_of[active], chars[begins[active] + level]
        new = np.ones(len(active), bool)
        new[1:] = (parents[1:] != parents[:-1]) | (char[1:] != char[:-1])
        node_of[active] = n_nodes - 1 + np.cumsum(new)
        parents, char = parents[new], char[new]
        # Each node goes on with its parent's pieces, from long to short, and begins one at the parent.
        before = parents - levels[-2]
        own = np.diff(open_first)[before]
        owners = np.repeat(np.arange(len(parents)), own + 1)
        last = np.cumsum(own + 1) - 1
        starts, at = np.empty(len(owners), np.int64), np.zeros(len(owners), np.int64)
        going_on = np.ones(len(owners), bool)
        going_on[last] = False
        source = ragged(open_first[before], own)
        starts[going_on], at[going_on] = open_starts[source], open_at[source]
        starts[last] = parents
        at = vocabulary.step(at, char[owners])
        pieces = np.where(at >= 0, vocabulary.piece_at[at], -1)
        fallback = np.zeros(len(owners), bool)
        fallback[last] = pieces[last] < 0
        is_edge = (pieces >= 0) | fallback
        bytes_of = utf8_sizes(char[owners])
        edges.append((starts[is_edge], np.where(fallback, -1 - char[owners], pieces)[is_edge],
                      np.where(fallback, bytes_of * vocabulary.byte_log_prob, vocabulary.log_probs[pieces])[is_edge],
                      np.where(fallback, bytes_of, 1)[is_edge]))
        counts.append(np.bincount(owners[is_edge], minlength=len(parents)))
        alive = at >= 0
        open_first = np.concatenate([[0], np.cumsum(np.bincount(owners[alive], minlength=len(parents)))])
        open_starts, open_at = starts[alive], at[alive]
        n_nodes += len(parents)
        levels.append(n_nodes)
        level += 1
        active = active[lengths[active] > level]
    ends = np.empty(len(words), np.int64)
    ends[order] = node_of
    columns = [np.concatenate(c) for c in zip(*edges)] if edges else [np.zeros(0, np.int64)] * 4
    return Lattice(ends, np.concatenate([[0], np.cumsum(np.concatenate(counts))]), *columns, np.array(levels))


def best_paths(lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """Per node the score of the best segmentation of its prefix, and how many pieces that has."""
    scores, sizes = np.zeros(lattice.levels[-1]), np.zeros(lattice.levels[-1], np.int64)
    for low, high in zip(lattice.levels[1:-1], lattice.levels[2:]):
        edges = slice(lattice.first[low], lattice.first[high])
        first = lattice.first[low:high] - lattice.first[low]
        starts = lattice.starts[edges]
        through = scores[starts] + lattice.log_probs[edges]
        scores[low:high] = np.maximum.reduceat(through, first)
        best = through == np.repeat(scores[low:high], np.diff(lattice.first[low:high + 1]))
        sizes[low:high] = np.minimum.reduceat(np.where(best, sizes[starts] + lattice.sizes[edges], np.iinfo(np.int64).max), first)
    return scores, sizes


def total_scores(lattice: Lattice) -> np.ndarray:
    """Per node the logarithm of the summed probabilities of all segmentations of its prefix."""
    totals = np.zeros(lattice.levels[-1])
    for low, high in zip(lattice.levels[1:-1], lattice.levels[2:]):
        edges = slice(lattice.first[low], lattice.first[high])
        first = lattice.first[low:high] - lattice.first[low]
        through = totals[lattice.starts[edges]] + lattice.log_probs[edges]
        most = np.maximum.reduceat(through, first)
        through -= np.repeat(most, np.diff(lattice.first[low:high + 1]))
        totals[low:high] = most + np.log(np.add.reduceat(np.exp(through), first))
    return totals
