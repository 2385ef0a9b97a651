"""Text features of the recommender: descriptions, tokens, vocabulary, TF-IDF vectors.

Vectors are long tables ``(item_id, term, weight)``; the vocabulary is capped
(1,500 terms by default), so it is the one table here whose size has a proven
bound and may be broadcast explicitly.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_engine.functions.parsers import normalize_tags
from catalog_engine.functions.stopwords import ENGLISH_STOP_WORDS

# The sums of lists run on executors; ship them by value, like the other task-side functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximal runs of two or more Unicode word characters (letters, digits, underscore).
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
DEFAULT_MAX_FEATURES = 1500


def description() -> Column:
    """The text each title is compared by: studios, season, rank, genres, episodes,
    status, minutes, popularity and rating, joined by single spaces.

    Name, synopsis and type are not part of it.  Lists are lower-cased with
    commas turned into spaces; numbers print without decimals, minutes with at
    least one fractional digit.
    """
    return F.concat_ws(" ", normalize_tags("studios"), F.col("premiered"), F.col("ranking").cast("string"),
                       normalize_tags("genres"), F.col("episodes").cast("string"), F.col("status"),
                       F.col("duration_min").cast("string"), F.col("popularity").cast("string"), F.col("rating"))


def build_description(collapsed: DataFrame) -> DataFrame:
    """(item_id, name, description, synopsis) of every collapsed title."""
    return collapsed.select("item_id", "name", description().alias("description"), "synopsis")


def tokenize(df: DataFrame, key: str = "item_id", column: str = "description",
             stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """(key, position, term): lower-cased word runs of length >= 2 without stop words, 1-based."""
    stops = sorted(stop_words)
    words = F.regexp_extract_all(F.lower(F.col(column)), F.lit(TOKEN_PATTERN), 0)
    kept = F.filter(words, lambda w: ~w.isin(stops))
    return (df.select(key, F.posexplode(kept).alias("_p", "term"))
            .select(key, (F.col("_p") + 1).cast("int").alias("position"), "term"))


def fit_vocabulary(tokens: DataFrame, key: str = "item_id", max_features: int = DEFAULT_MAX_FEATURES) -> DataFrame:
    """(rank, term, total, items): the terms with the highest total count, ties by term."""
    per_term = tokens.groupBy("term").agg(F.count(F.lit(1)).alias("total"),
                                          F.count_distinct(key).alias("items"))
    top = per_term.orderBy(F.desc("total"), F.asc("term")).limit(max_features)
    return top.select(F.row_number().over(Window.orderBy(F.desc("total"), F.asc("term"))).alias("rank"),
                      "term", "total", "items")


def inverse_frequency(n_docs: Column) -> Column:
    """``ln((1 + N) / (1 + df)) + 1`` of a vocabulary row."""
    return F.log((n_docs + 1) / (F.col("items") + 1)) + 1


def tfidf(tokens: DataFrame, vocabulary: DataFrame, n_docs, key: str = "item_id") -> DataFrame:
    """(key, term, weight, term_index, tf, norm): ``count * (ln((1 + N) / (1 + df)) + 1)``, L2-normalized per key.

    ``n_docs`` (N) counts every document, also those without vocabulary terms;
    it may be a number or a scalar Column.  Only terms with count > 0 get a row.
    """
    n = F.lit(n_docs) if not hasattr(n_docs, "alias") else n_docs
    idf = vocabulary.select("term", "rank", inverse_frequency(n).alias("idf"))
    counted = (tokens.join(F.broadcast(idf), "term")
               .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"), F.first("idf").alias("idf"),
                                         F.first("rank").alias("rank")))
    raw = counted.withColumn("_w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(key)))
    return raw.withColumn("norm", norm).select(key, "term", (F.col("_w") / F.col("norm")).alias("weight"),
                                               (F.col("rank") - 1).alias("term_index"), "tf", "norm")


def pack_vectors(vectors: DataFrame, key: str, weight: str = "weight") -> DataFrame:
    """One row per key with parallel arrays of term indexes and weights."""
    return vectors.groupBy(key).agg(
        F.collect_list(F.struct(F.col("term_index").cast("int").alias("i"), F.col(weight).alias("w"))).alias("_v")
    ).select(key, F.col("_v.i").alias("idx"), F.col("_v.w").alias("val"))


def count_terms(vectors: DataFrame, key: str, vocabulary_size: int) -> DataFrame:
    """(key, terms, scale): every text's term indexes, repeated as often as they occur, and 1 / the norm of its weights.

    This holds what the vector holds in a fraction of its size.
    """
    index = F.col("term_index").cast("smallint" if vocabulary_size <= 1 << 15 else "int")
    return vectors.groupBy(key).agg(F.flatten(F.collect_list(F.array_repeat(index, F.col("tf").cast("int")))).alias("terms"),
                                    (1 / F.first("norm")).alias("scale"))


USERS_SUMMED = 256


def sum_counted(lists: str, idf: list[float]) -> Column:
    """Packed sum (idx, val) of vectors given as an array of (scale, terms), as :func:`count_terms` makes them."""
    weights = np.array(idf)

    @F.arrow_udf("struct<idx: array<int>, val: array<double>>")
    def summed(rows: pa.Array) -> pa.Array:
        starts, idx, val = [np.zeros(1, np.int64)], [], []
        for at in range(0, len(rows), USERS_SUMMED):
            part = rows.slice(at, USERS_SUMMED)
            vectors = part.flatten()
            terms = vectors.field("terms")
            sizes = np.diff(terms.offsets.to_numpy())
            row = np.repeat(np.arange(len(part)), np.diff(part.offsets.to_numpy()))
            cells = np.repeat(row, sizes) * len(weights) + terms.flatten().to_numpy()
            sums = np.bincount(cells, np.repeat(vectors.field("scale").to_numpy(), sizes), len(part) * len(weights))
            held = np.flatnonzero(sums)
            rows_held, terms_held = np.divmod(held, len(weights))
            starts.append(starts[-1][-1] + np.cumsum(np.bincount(rows_held, minlength=len(part))))
            idx.append(terms_held.astype(np.int32))
            val.append(sums[held] * weights[terms_held])
        offsets = pa.array(np.concatenate(starts).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, kind), *parts]))) for kind, parts in ((np.int32, idx), (np.float64, val))]
        return pa.StructArray.from_arrays(lists, ["idx", "val"])

    return summed.asNondeterministic()(F.col(lists))  # so that Spark does not run it again for a filter on its result
