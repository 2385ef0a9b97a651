"""Quality rules: fixed limits first, then robust multivariate outliers of each language and source.

Every document is counted out: its words, their characters, symbols, repeated lines, words
in passages of eight words that the text holds twice or more, and words that repeat the one
before.  Documents that pass the fixed limits get a short vector of transformed shares.

A language and source's usual vector, and how its entries vary together, are estimated by
minimum covariance determinant: starting at the medians, the three quarters of the documents
that lie nearest are taken anew until their covariance stops shrinking, so what is odd has no
say in what is usual.  Documents far from it by Mahalanobis distance are rejected.  Sums per
language and source are all that tasks hand on, so one source may hold most documents.

Some entries hardly vary in clean text, and some sources have few documents.  So every
entry is given a least spread, below which differences mean nothing, and each estimate is mixed
with ``PRIOR`` documents' worth of the whole table's medians and spread.

Null texts hold no words, and documents without words fail the limits.  Null languages and
sources count as empty ones.  Repeated rows are judged each on their own, an empty table
gives no rows, and other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.llm.batches import encode_words, stored, table, text_slices, texts

LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
WINDOW = 8
SYMBOLS = b"#*$%&|<>"

# Entries of the vector: the least spread of each, and how it comes from the counts.
LEAST_SPREAD = {
    "word_length": 0.05,
    "symbols": 0.03,
    "lines": 0.05,
    "repeats": 0.1,
    "echoes": 0.1,
}
VECTOR = {
    "word_length": "ln(word_chars / n_words)",
    "symbols": "sqrt(n_symbols / word_chars)",
    "lines": "sqrt(n_dup_lines / n_words)",
    "repeats": "sqrt(n_repeat_words / n_words)",
    "echoes": "sqrt(n_echoes / n_words)",
}
PRIOR = 10
NEAREST = 0.75  # share of the documents that make up an estimate
WIDER = 1.41  # the covariance of the nearest three quarters of a normal distribution in five dimensions is so much too small
FARTHEST = 50.0  # squared distance; one in a billion vectors of a normal distribution lies beyond it
MOST_STEPS = 20
GROUP = ["lang", "source"]


def repeated(codes: np.ndarray, owners: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Whether each word lies in a window of ``window`` words, a power of two, that its text holds twice or more."""
    inside = np.zeros(len(codes) + 1, np.int64)
    width, names = 1, codes.astype(np.int64)
    while width < window and len(names) > width:
        left, right = names[:-width], names[width:]
        width *= 2
        if width == window:
            same = owners[:len(left)] == owners[window - 1:]
            at = np.flatnonzero(same)
            left, right = left[at], right[at]
            order = np.lexsort((right, left, owners[at]))
            equal = (np.diff(left[order]) == 0) & (np.diff(right[order]) == 0) & (np.diff(owners[at][order]) == 0)
            twice = np.concatenate([equal, [False]]) | np.concatenate([[False], equal]) if len(order) else np.zeros(0, bool)
            found = at[order[twice]]
            np.add.at(inside, found, 1)
            np.add.at(inside, found + window, -1)
        else:
            names = np.unique(left * (names.max() + 1) + right, return_inverse=True)[1]
    return np.cumsum(inside[:-1]) > 0


def repeated_lines(values: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier one."""
    codes, starts, lines = encode_words(pc.split_pattern(values, "\n"))
    owners = np.repeat(np.arange(len(values)), np.diff(starts))
    wordy = pc.not_equal(pc.ascii_trim_whitespace(lines), "").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
    owners, keys = owners[wordy], np.unique(owners[wordy] * np.int64(max(1, len(lines))) + codes[wordy])
    return np.bincount(owners, minlength=len(values)) - np.bincount(keys // max(1, len(lines)), minlength=len(values))


def symbols(values: pa.Array) -> np.ndarray:
    """Symbols in each text."""
    joined, sizes = values.cast(pa.large_binary()), pc.binary_length(values).to_numpy(zero_copy_only=False)
    is_symbol = np.zeros(256, np.uint8)
    is_symbol[list(SYMBOLS)] = 1
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(values) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    before = np.concatenate([[0], np.cumsum(is_symbol[data], dtype=np.int64)])
    ends = np.cumsum(sizes, dtype=np.int64)
    return before[ends] - before[ends - sizes]


def text_counts(documents: DataFrame) -> DataFrame:
    """(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_echoes) of every document."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echoes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values = texts(batch)
            codes, starts, words = encode_words(pc.ascii_split_whitespace(values))
            owners = np.repeat(np.arange(len(values)), np.diff(starts))
            lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
            real = lengths[codes] > 0 if len(codes) else np.zeros(0, bool)
            codes, owners = codes[real], owners[real]
            count = lambda weights=None: np.bincount(owners, weights, minlength=len(values)).astype(np.int64)
            echo = (np.diff(codes, prepend=-1) == 0) & (np.diff(owners, prepend=-1) == 0)
            found = [count(), count(lengths[codes] if len(codes) else None), symbols(values), repeated_lines(values),
                     count(repeated(codes, owners)), count(echo)]
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", *GROUP)), *map(pa.array, found)], ["doc_id", *GROUP, *names])

    plain = documents.select(F.col("doc_id").cast("long"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in GROUP],
                             F.col("text").cast("string"))
    return plain.mapInArrow(run, "doc_id long, lang string, source string, " + ", ".join(f"{n} long" for n in names))


def distance() -> Column:
    """Squared Mahalanobis distance of the vector ``v`` from ``centre``, by the matrix ``inverse``."""
    apart = [F.col("v")[i] - F.col("centre")[i] for i in range(len(VECTOR))]
    return sum(F.col("inverse")[i * len(VECTOR) + j] * a * b for i, a in enumerate(apart) for j, b in enumerate(apart))


def estimates(sums: DataFrame, medians: np.ndarray, spread: np.ndarray) -> DataFrame:
    """(lang, source, centre, inverse, size) from each group's ``n``, sum vector ``first`` and sums of products ``second``.

    ``size`` is the logarithm of the covariance's determinant.
    """
    dims, least = len(VECTOR), np.diag(np.square(list(LEAST_SPREAD.values())))
    prior = np.diag(spread ** 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy().astype(float)[:, None]
            mean = batch.column("first").flatten().to_numpy().reshape(-1, dims) / n
            second = batch.column("second").flatten().to_numpy().reshape(-1, dims, dims) / n[:, :, None]
            own = n / (n + PRIOR)
            centre = own * mean + (1 - own) * medians
            own = own[:, :, None]
            covariance = own * WIDER * (second - mean[:, :, None] * mean[:, None, :]) + (1 - own) * prior + least
            inverse = np.linalg.inv(covariance).reshape(-1, dims * dims)
            yield pa.record_batch([batch.column("lang"), batch.column("source"), pa.array(list(centre)), pa.array(list(inverse)),
                                   pa.array(np.linalg.slogdet(covariance)[1])], [*GROUP, "centre", "inverse", "size"])

    return sums.mapInArrow(run, "lang string, source string, centre array<double>, inverse array<double>, size double")


def usual_vectors(vectors: DataFrame) -> DataFrame:
    """(lang, source, centre, inverse): the minimum covariance determinant estimate of every language and source."""
    dims = range(len(VECTOR))
    entries = [F.col("v")[i] for i in dims]
    half = lambda columns: F.array(*[F.percentile_approx(c, 0.5, 10_000) for c in columns])
    medians = np.array(vectors.agg(half(entries)).first()[0] or [0.0] * len(dims), float)
    spread = 1.4826 * np.array(vectors.agg(half([F.abs(c - float(m)) for c, m in zip(entries, medians)])).first()[0]
                               or [0.0] * len(dims), float)

    start = np.diag(1 / (spread ** 2 + np.square(list(LEAST_SPREAD.values())))).ravel().tolist()
    found = vectors.groupBy(*GROUP).agg(half(entries).alias("centre")).withColumn("inverse", F.array(*map(F.lit, start)))
    size = None
    for _ in range(MOST_STEPS):
        near = vectors.join(found, GROUP).select(*GROUP, "v", distance().alias("far"))
        bars = near.groupBy(*GROUP).agg(F.percentile_approx("far", NEAREST, 10_000).alias("bar"))
        sums = near.join(bars, GROUP).filter("far <= bar").groupBy(*GROUP).agg(
            F.count("*").alias("n"), F.array(*map(F.sum, entries)).alias("first"),
            F.array(*[F.sum(a * b) for a in entries for b in entries]).alias("second"))
        found = stored(estimates(sums, medians, spread), "text_outliers")
        before, size = size, found.agg(F.sum("size")).first()[0]
        if size is None or before is not None and before - size < 1e-3:
            break
    return found.drop("size")


def judge(documents: DataFrame) -> DataFrame:
    """Counts and verdict of every document: ``base_failed`` by the fixed limits, ``distance`` from its source's usual text, ``kept``."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counts = stored(text_counts(documents).withColumn("base_failed", failed), "text_outliers")
    vectors = counts.withColumn("v", F.when(~F.col("base_failed"), F.array(*map(F.expr, VECTOR.values()))))
    usual = usual_vectors(vectors.filter("NOT base_failed").select(*GROUP, "v"))
    return (vectors.join(usual, GROUP, "left").withColumn("distance", distance())
            .withColumn("kept", F.coalesce(F.col("distance") <= FARTHEST, F.lit(False)))
            .drop("v", "centre", "inverse"))


def document_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every stored document."""
    return judge(table(spark, folder, "documents"))
