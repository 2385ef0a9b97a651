"""Hierarchical multi-length packing of tokenized documents into training windows.

Every partition packs its own documents, so no text or token crosses the network:

1. A document's full windows of the longest size stand alone; its rest is routed
   to the smallest context size (tier) that holds it.
2. Tiers are packed from the longest rest down.  The gap that a rest leaves in its
   window is filled with the longest rests of shorter tiers that fit, and what
   remains of the gap with the beginning of the shortest rest, which is cut.
3. Windows of all tiers are dealt to step groups of equal token totals.

So every window is full.  Only what is left at the end of a partition is too short
for a window; it goes into ever shorter windows of a power of two each.

Documents end with an end-of-text id.  Null texts count as empty (their one id is
the end-of-text id), repeated rows are packed as often as they occur, very long
documents are cut into windows, an empty table gives no rows, and other columns
of the input are ignored.  A task that runs again gives the same windows, as long
as its partition is read in the same order; stored files are.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.llm.batches import encode_words, ragged, table, text_slices, texts

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 16 * 2048
END_OF_TEXT = 1
POOL = 4096  # rests that wait for a window at the same time
# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CONTROL = "<|endoftext|>"  # the vocabulary's own control string, one id wherever it stands
# Words that white space or a control string keeps from being encoded apart from their text.
NOT_APART = r"^$|^[\s\x0b\x1c-\x1f\x{85}\p{Z}]|[\s\x0b\x1c-\x1f\x{85}\p{Z}]$|<\|endoftext\|>"

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, window int, "
          "step_group long, ids binary")


def load_encoding(tokenizer_dir: str) -> tiktoken.Encoding:
    """The byte-level vocabulary with its control string."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={CONTROL: len(ranks)})


def opens_word(encoding: tiktoken.Encoding) -> np.ndarray:
    """By id, whether the token begins with a space."""
    return np.array([encoding.decode_single_token_bytes(i).startswith(b" ") for i in range(encoding.n_vocab)])


def tokenize(values: pa.Array, encoding: tiktoken.Encoding, opens: np.ndarray, end: int) -> list[np.ndarray]:
    """Ids of every text as unsigned 32-bit numbers, with the ``end`` id after each.

    A token never crosses the space before a word, so the distinct words of a slice
    are encoded once, all in one text; a token that begins with a space starts the
    next word.  Texts in which white space meets white space, or that hold a control string, are encoded on their own.
    """
    codes, starts, words = encode_words(pc.split_pattern(values, " "))
    uneven = pc.match_substring_regex(words, NOT_APART)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], pc.if_else(uneven, "x", words)), " ")
    flat = encoding.encode_to_numpy(" " + joined[0].as_py(), disallowed_special=()) if len(words) else np.zeros(0, np.uint32)
    begins = np.flatnonzero(opens[flat])
    lengths = np.diff(begins, append=len(flat))
    uneven = uneven.to_numpy(zero_copy_only=False)
    out = []
    for text, begin, stop in zip(values.to_pylist(), starts[:-1], starts[1:]):
        rest = codes[begin + 1:stop]
        if uneven[rest].any():
            parts = [encoding.encode(text, allowed_special="all")]
        else:
            first = text[:text.find(" ")] if len(rest) else text
            parts = [encoding.encode(first, allowed_special="all"), flat[ragged(begins[rest], lengths[rest])]]
        out.append(np.concatenate([*parts, [end]]).astype(np.uint32))
    return out


class Packer:
    """Packs documents as they come; gives pieces (doc_id, start, ids, doc_tokens, sequence, offset, window, group)."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, pool: int, first_id: int) -> None:
        self.tiers, self.step_tokens, self.pool = tiers, step_tokens, pool
        self.rests: list[tuple] = []  # sorted by length: (length, order of arrival, doc_id, start, ids, doc_tokens)
        self.sequence = self.group = first_id
        self.arrived = 0
        self.groups: dict[int, int] = {}  # step groups that are not full: tokens they can take
        self.pieces: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        longest, start = self.tiers[-1], 0
        while len(ids) - start >= longest:
            self.emit([(longest, 0, doc_id, start, ids[start:start + longest], len(ids))], longest)
            start += longest
        if start < len(ids):
            self.wait(doc_id, start, ids[start:], len(ids))
        while len(self.rests) > self.pool:
            self.fill_window()

    def wait(self, doc_id: int, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        self.arrived += 1
        insort(self.rests, (len(ids), self.arrived, doc_id, start, ids, doc_tokens), key=lambda rest: rest[:2])

    def fill_window(self) -> None:
        """One window of the longest rest's tier, filled from shorter rests."""
        taken = [self.rests.pop()]
        window = next(tier for tier in self.tiers if tier >= taken[0][0])
        gap = window - taken[0][0]
        while gap and self.rests:
            fits = bisect_right(self.rests, gap, key=lambda rest: rest[0])
            if fits:
                taken.append(self.rests.pop(fits - 1))
            else:
                _, order, doc_id, start, ids, doc_tokens = self.rests.pop(0)
                taken.append((gap, order, doc_id, start, ids[:gap], doc_tokens))
                self.wait(doc_id, start + gap, ids[gap:], doc_tokens)
            gap -= taken[-1][0]
        if not gap:
            self.emit(taken, window)
            return
        for rest in taken:  # the last rests: together shorter than a window
            self.last.append(rest)

    def emit(self, taken: list[tuple], window: int) -> None:
        room = [(left, group) for group, left in self.groups.items() if left >= window]
        left, group = min(room, default=(self.step_tokens, None))
        if group is None:
            group, self.group = self.group, self.group + 1
        self.groups[group] = left - window
        if left == window:
            del self.groups[group]
        offset = 0
        for length, _, doc_id, start, ids, doc_tokens in taken:
            self.pieces.append((doc_id, start, length, doc_tokens, self.sequence, offset, window, group,
                                ids.tobytes()))
            offset += length
        self.sequence += 1

    def finish(self) -> None:
        self.last: list[tuple] = []
        while self.rests:
            self.fill_window()
        total = sum(rest[0] for rest in self.last)
        while total:
            window = 1 << total.bit_length() - 1
            taken, gap = [], window
            while gap:
                length, order, doc_id, start, ids, doc_tokens = self.last.pop(0)
                if length > gap:
                    self.last.insert(0, (length - gap, order, doc_id, start + gap, ids[gap:], doc_tokens))
                    length, ids = gap, ids[:gap]
                taken.append((length, order, doc_id, start, ids, doc_tokens))
                gap -= length
            self.emit(taken, window)
            total -= window

    def take(self) -> pa.RecordBatch:
        columns, self.pieces = list(zip(*self.pieces)) or [()] * 9, []
        types = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                               [part.split()[0] for part in PIECES.split(", ")])


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS, end: int = END_OF_TEXT) -> DataFrame:
    """One row per piece of a document in a window.

    ``start`` and ``length`` say which of the document's ``doc_tokens`` ids the piece
    holds, ``ids`` are these as little-endian unsigned 32-bit numbers, ``offset`` is
    their place in window ``sequence_id``, whose size is ``window``; the windows of a
    ``step_group`` hold ``step_tokens`` ids together.  ``tiers`` are powers of two.
    """
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_dir)
        opens = opens_word(encoding)
        packer = Packer(tiers, step_tokens, POOL, TaskContext.get().partitionId() << 40)
        for batch in text_slices(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenize(texts(batch), encoding, opens, end)):
                packer.add(doc_id, ids)
            yield packer.take()
        packer.finish()
        yield packer.take()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of the stored documents lies in the training windows, with a checksum per piece."""
    pieces = pack_documents(table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "window", "step_group")
