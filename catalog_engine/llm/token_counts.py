"""Token counts of whole texts under a unigram vocabulary, computed once per shared prefix.

The distinct words of a slice of documents go into one trie; the forward scores of
the best segmentation are computed level by level, once for every prefix, and the
counts stored at the words' last nodes are summed up per document.  Of equally good
segmentations the shortest counts.

Null and empty texts have no tokens, white space other than a single space is part
of the word before or after it, repeated rows give repeated results, an empty table
gives no rows, and other columns of the input are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.llm.batches import encode_words, table, text_slices, texts
from catalog_engine.llm.unigram import Vocabulary, best_paths, build_lattice

MODEL = "piece_bpe_32k.model"


def count_tokens(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_tokens, log_prob) of every document's best segmentation."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model_file)
        for batch in text_slices(batches):
            values = texts(batch)
            codes, starts, words = encode_words(pc.split_pattern(values, " "))
            lattice = build_lattice(words, vocabulary)
            scores, sizes = best_paths(lattice)
            filled = pc.binary_length(values).to_numpy(zero_copy_only=False) > 0
            ends = lattice.ends[codes]
            totals = [np.where(filled, np.add.reduceat(column, starts[:-1]), 0)
                      for column in (np.ones(len(codes), np.int64), sizes[ends], scores[ends])]
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, totals)],
                                  ["doc_id", "n_words", "n_tokens", "log_prob"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, n_tokens long, log_prob double")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every stored document."""
    return count_tokens(table(spark, folder, "documents"))
