"""Pairs of texts that differ in few characters, without comparing every text with every other.

A text is cut into two pieces more than edits are allowed.  If another text is that
close, at least two pieces stand in it unchanged, each moved by no more places than
there are edits before it.  So texts meet in an equi-join on two pieces, and only those
that meet are compared.  One piece alone is often a common word that very many texts
have in the same place.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unchanged_pairs(most: int) -> list[tuple[int, int, int, int, int]]:
    """(first, last, moved, last_moved, longer): where the first and the last unchanged piece can stand.

    All pieces before the first one and after the last one hold an edit.  ``longer``: by
    how many characters the other text is longer than the one that is cut.
    """
    found = set()
    for first, last in combinations(range(most + 2), 2):
        after = most + 1 - last
        for a, b, c in product(range(most + 1), repeat=3):
            possible = a + b + c <= most and a >= first and c >= after
            if possible and (first or not a) and (after or not c) and (last > first + 1 or not b):
                found |= {(first, last, x, x + y, x + y + z) for x in range(-a, a + 1) for y in range(-b, b + 1) for z in range(-c, c + 1)}
    return sorted(found)


def pairs_to_compare(left: DataFrame, right: DataFrame, most: int) -> DataFrame:
    """(left, right): texts with two pieces in common; no pair within ``most`` edits is missing, and one may come up more than once."""

    def piece(text: str, which: str, moved: Column) -> Column:
        begin, end = (F.floor((F.col(which) + n) * F.col("length") / (most + 2)).cast("int") for n in (0, 1))
        start = begin + moved
        return F.when((start >= 0) & (start + end - begin <= F.char_length(text)), F.col(text).substr(start + 1, end - begin))

    def keyed(texts: DataFrame, text: str, moved: Column, last_moved: Column) -> DataFrame:
        parts = texts.withColumns({"_a": piece(text, "first", moved), "_b": piece(text, "last", last_moved)})
        return (parts.filter(F.col("_a").isNotNull() & F.col("_b").isNotNull())
                .select(text, F.xxhash64("length", "first", "last", "_a", "_b").alias("_key")))

    def each(rows: list[tuple], names: list[str]) -> Column:
        return F.inline(F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(names, row)]) for row in rows]))

    cut_up = right.toDF("right").select("right", F.char_length("right").alias("length"),
                                        each(list(combinations(range(most + 2), 2)), ["first", "last"]))
    tried = (left.toDF("left").select("left", each(unchanged_pairs(most), ["first", "last", "moved", "last_moved", "longer"]))
             .withColumn("length", F.char_length("left") - F.col("longer")).filter("length >= 0"))
    return (keyed(tried, "left", F.col("moved"), F.col("last_moved")).join(keyed(cut_up, "right", F.lit(0), F.lit(0)), "_key")
            .select("left", "right"))


def close_pairs(left: DataFrame, right: DataFrame, most: int = 2) -> DataFrame:
    """(left, right, distance) of all pairs of texts within ``most`` insertions, deletions and substitutions.

    Both inputs have one column of distinct texts; a pair may come up more than once.
    """
    return (pairs_to_compare(left, right, most)
            .select("left", "right", F.levenshtein("left", "right", most).alias("distance")).filter("distance >= 0"))
