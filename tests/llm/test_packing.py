"""Packing: every token lies in one place, windows are full, and ids are those of the vocabulary's own library."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from catalog_engine.llm.packing import load_encoding, opens_word, pack_documents, tokenize

TEXTS = [None, "", " ", "a", "two words", "  leading and   inner\n\n space \n", "word " * 9000, "<|endoftext|>", "one<|endoftext|> two <|endoftext|>three  <|endoftext|> <|endoftext", "x" * 5000,
         *[f"document {i} " * (i % 97) for i in range(400)]]


def reference_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [[*e.ids, 1] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_every_token_once_in_full_windows(documents):
    expected = reference_ids([t or "" for t in TEXTS])
    rows = pack_documents(documents(TEXTS, extra=["start", "ids"])).collect()
    pieces, windows, groups = defaultdict(list), defaultdict(list), defaultdict(int)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(expected[r.doc_id])
        pieces[r.doc_id].append((r.start, ids))
        windows[r.sequence_id].append((r.offset, r.length, r.window))
        groups[r.step_group] += r.length
    for doc, ids in enumerate(expected):
        assert [i for _, piece in sorted(pieces[doc]) for i in piece] == ids
        assert sorted(start for start, _ in pieces[doc])[0] == 0
    for window in windows.values():
        at = 0
        for offset, length, size in sorted(window):
            assert offset == at
            at += length
        assert at == size and size & (size - 1) == 0 and size <= 2048
    assert max(groups.values()) <= 16 * 2048


ENCODING = load_encoding(os.environ["TOKENIZER_DIR"])
OPENS = opens_word(ENCODING)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="ab'sé1 \n\t  !中", max_size=20), min_size=1, max_size=6))
def test_word_dictionary_changes_no_id(texts):
    assert [ids.tolist() for ids in tokenize(pa.array(texts), ENCODING, OPENS, 1)] == [
        [*ENCODING.encode_ordinary(text), 1] for text in texts]


def test_empty_table(documents):
    assert pack_documents(documents([])).collect() == []
