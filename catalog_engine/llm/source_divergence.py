"""Source divergence audit: how far the words of every source lie from those of the other sources of its language.

A source's words are a column of counts over the language's vocabulary.  Most words are
rare, so the vocabulary is reordered until equal counts stand together: words with the same
counts in all sources are one row with a length, and rows are sorted by their counts.  Each
column is then run-length encoded.  To compare two sources, the borders of their runs are
intersected, the difference is computed once for each piece and multiplied by its length.
Blocks of rows are compared in different tasks, and their sums added up.

Relative frequencies are whole numbers of parts per billion, and all arithmetic is exact.

Null texts, languages and sources count as empty ones.  A source without words is still
compared with the others, repeated rows count each on their own, an empty table gives no
rows, and other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_engine.llm.batches import encode_words, stored, table, text_slices, texts

LEAST_DOCUMENTS = 3
MOST_TERMS = 200
BLOCK_ROWS = 100_000
PARTS = 1_000_000_000
SORTED_BY = 16  # sources whose counts order the rows of a block

# Bytes of a text: letters and all beyond ASCII stay, A-Z become small, everything else ends a word.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def words_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Every word's code and row, and the distinct words."""
    values = values.cast(pa.large_string())
    _, offsets, data = values.buffers()
    plain = pa.LargeStringArray.from_buffers(len(values), offsets, pa.py_buffer((data or pa.py_buffer(b"")).to_pybytes().translate(WORD_BYTES)),
                                             offset=values.offset)
    codes, starts, words = encode_words(pc.ascii_split_whitespace(plain))
    owners = np.repeat(np.arange(len(values)), np.diff(starts))
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
    return codes[real], owners[real], words


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents) over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values = texts(batch)
            codes, owners, words = words_of(values)
            lang, source = (batch.column(c).dictionary_encode().indices.to_numpy().astype(np.int64) for c in ("lang", "source"))
            _, first, group = np.unique(lang * len(values) + source, return_index=True, return_inverse=True)
            size = max(1, len(words))
            once, n = np.unique(owners * np.int64(size) + codes, return_counts=True)
            keys = group[once // size] * size + once % size
            found, at, documents_with = np.unique(keys, return_inverse=True, return_counts=True)
            n = np.bincount(at, n, minlength=len(found)).astype(np.int64)
            of = pa.array(first[found // size])
            yield pa.record_batch([batch.column("lang").take(of), batch.column("source").take(of),
                                   words.take(pa.array(found % size)).cast(pa.string()), pa.array(n), pa.array(documents_with)],
                                  ["lang", "source", "term", "n", "documents"])

    return documents.mapInArrow(run, "lang string, source string, term string, n long, documents long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(count: Column, total: Column) -> Column:
    """Parts per billion, one more than none: ``total`` is the sum of all counts and one for each term."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.expr("1L") + F.call_function("div", wide(F.lit(PARTS)) * wide(count + 1), wide(total))


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """The same for numbers in memory."""
    if counts.max(initial=0) >= (1 << 63) // PARTS - 1:
        counts = counts.astype(object)
    return (1 + PARTS * (counts + 1) // total).astype(np.int64)


def runs(at: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode a column: where its runs start, and their counts.

    It holds ``counts`` in the rows ``at`` and zeros elsewhere; row i takes the places from ``starts[i]`` on.
    """
    borders = np.concatenate([[0], starts[at], starts[at + 1]])
    values = np.concatenate([[0], counts, np.zeros(len(at), np.int64)])
    # Where a row's end is the next one's start, the start comes last and holds.
    order = np.lexsort((np.concatenate([[0], np.full(len(at), 2), np.full(len(at), 1)]), borders))
    borders, values = borders[order], values[order]
    last = np.append(np.diff(borders) != 0, True)
    borders, values = borders[last], values[last]
    new = np.append(True, np.diff(values) != 0)
    return borders[new], values[new]


def compare_runs(rows: pa.Table, sources: pa.Table) -> pa.Table:
    """(lang, source, item, value) of all pairs of a language's sources over one block of vocabulary rows."""
    names = sources.column("source").to_pylist()
    totals = sources.column("total").to_pylist()
    if not rows.num_rows or len(names) < 2:
        return pa.table({"lang": pa.array([], pa.string()), "source": pa.array([], pa.string()), "item": pa.array([], pa.string()),
                         "value": pa.array([], pa.int64())})
    cells = rows.column("cells").combine_chunks()
    row = np.repeat(np.arange(rows.num_rows), np.diff(cells.offsets.to_numpy()))
    flat = cells.flatten()
    column = pc.index_in(flat.field("source"), pa.array(names)).to_numpy()
    counts = flat.field("n").to_numpy()

    of_column = np.split(np.argsort(column, kind="stable"), np.cumsum(np.bincount(column, minlength=len(names)))[:-1])
    keys = np.zeros((min(SORTED_BY, len(names)), rows.num_rows), np.int64)
    for key, k in zip(keys, sorted(range(len(names)), key=lambda k: len(of_column[k]))[-len(keys):]):
        key[row[of_column[k]]] = counts[of_column[k]]  # the fullest column comes last and orders first
    order = np.lexsort(keys)
    place = np.argsort(order)
    starts = np.concatenate([[0], np.cumsum(rows.column("length").to_numpy()[order])])

    encoded = []
    for k, total in enumerate(totals):
        at = place[row[of_column[k]]]
        sort = np.argsort(at)
        borders, values = runs(at[sort], counts[of_column[k]][sort], starts)
        encoded.append((borders, shares(values, total)))
    out = []
    for a, (borders, p) in enumerate(encoded):
        for b in range(a):
            both = np.union1d(borders, encoded[b][0])
            both = both[both < starts[-1]]
            length = np.diff(both, append=starts[-1])
            mine = p[np.searchsorted(borders, both, "right") - 1]
            other = encoded[b][1][np.searchsorted(encoded[b][0], both, "right") - 1]
            square = (mine - other) ** 2
            out.append((names[a], names[b], int((square // other * length).sum())))
            out.append((names[b], names[a], int((square // mine * length).sum())))
    source, item, value = zip(*out)
    return pa.table({"lang": pa.repeat(sources.column("lang")[0], len(out)), "source": pa.array(source), "item": pa.array(item),
                     "value": pa.array(value, pa.int64())})


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every language and source.

    Part ``pair`` holds the divergence from each other source of the language, part
    ``term`` the terms that the source uses more than the language does, up to rank
    ``most_terms``.  Terms in fewer than ``least_documents`` documents of the language
    do not count.
    """
    documents = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = stored(term_counts(documents).groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("cells"))
        .filter(F.col("documents") >= least_documents).drop("documents"), "source_divergence")
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("words"))
    cells = terms.select("lang", "term", F.col("n").alias("all"), F.inline("cells"))
    sources = stored(
        documents.select("lang", "source").distinct().join(cells.groupBy("lang", "source").agg(F.sum("n").alias("own")), ["lang", "source"], "left")
        .join(languages, "lang", "left").fillna(0).withColumn("total", F.col("own") + F.col("terms")), "source_divergence")

    rows = stored(terms.groupBy("lang", "cells").agg(F.count("*").alias("length")), "source_divergence")
    blocks = -(-rows.count() // BLOCK_ROWS)
    each = sources.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))))
    parts = rows.withColumn("block", F.pmod(F.xxhash64("cells"), F.lit(max(1, blocks))).cast("int")).groupBy("lang", "block").cogroup(
        each.groupBy("lang", "block")).applyInArrow(compare_runs, "lang string, source string, item string, value long")
    others = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
    pairs = others.withColumn("value", F.expr("0L")).unionByName(parts).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(by_value))

    p, q = share(F.col("n"), F.col("total")), share(F.col("all"), F.col("words") + F.col("terms"))
    typical = (cells.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
               .filter("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
               .withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= most_terms))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.select(*columns("pair")).unionByName(typical.select(*columns("term")))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of all stored documents."""
    return source_divergence(table(spark, folder, "documents"))
