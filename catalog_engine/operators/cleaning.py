"""Cleaning of the raw title table: each step a DataFrame -> DataFrame function.

Steps that pick one row per key (deduplication, latest record) are aggregations
of a ``struct`` rather than windows: ``min``/``max`` of a struct is combined
map-side, so a key holding a large share of the rows never lands in one task
whole, and ties are broken deterministically by the remaining columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_engine.functions.parsers import (blank_name, duration_minutes, half_up_div, normalize_rating,
                                              to_hundredths)

# Missing-value markers unified to 'N/A'.
PREMIERED_SENTINELS = ["?"]
STUDIO_SENTINELS = ["None found, add some"]
MISSING = "N/A"

# Range rules checked on every load, in order; a NULL value passes.  The message
# is what a rejected batch reports.
RULE_MESSAGES = {
    "score": "Score must be between 0 and 10",
    "ranking": "Ranking must be a positive number",
    "counts": "Members and Favorites must be non-negative",
}


def rule_breaks() -> list[tuple[str, Column]]:
    """(rule name, condition true when the row breaks it), in rule order."""
    return [
        ("score", F.coalesce((F.col("score") < 0) | (F.col("score") > 10), F.lit(False))),
        ("ranking", F.coalesce(F.col("ranking") <= 0, F.lit(False))),
        ("counts", F.coalesce((F.col("members") < 0) | (F.col("favorites") < 0), F.lit(False))),
    ]


def first_broken_rule() -> Column:
    """Name of the first rule the row breaks, NULL when it passes all."""
    expr = None
    for name, broken in rule_breaks():
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


def drop_blank_rows(df: DataFrame, column: str = "name") -> DataFrame:
    """Drop rows whose ``column`` is NULL or only U+0020 spaces."""
    return df.filter(~blank_name(column))


def trim_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Strip leading and trailing U+0020 spaces (tabs and newlines stay)."""
    return df.withColumns({c: F.trim(F.col(c)) for c in columns})


def replace_sentinels(df: DataFrame, sentinels: dict[str, list[str]] | None = None,
                      value: str = MISSING) -> DataFrame:
    """NULL or a sentinel (compared ignoring case) becomes ``value``."""
    sentinels = sentinels or {"premiered": PREMIERED_SENTINELS, "studio": STUDIO_SENTINELS}
    out = {}
    for c, marks in sentinels.items():
        col = F.col(c)
        out[c] = F.when(col.isNull() | F.lower(col).isin([m.lower() for m in marks]), F.lit(value)).otherwise(col)
    return df.withColumns(out)


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Give NULL cells a default; by default an unknown episode count becomes 1."""
    defaults = defaults or {"episodes": 1}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def add_duration_minutes(df: DataFrame, source: str = "duration", target: str = "duration_min") -> DataFrame:
    return df.withColumn(target, duration_minutes(source))


def group_sums(df: DataFrame, column: str, by: list[str]) -> DataFrame:
    """(by..., sum, n): per group without NULLs, the sum of the non-NULL values in whole hundredths, and their number."""
    hundredths = df.select(*by, to_hundredths(column).alias("_h")).dropna()
    return hundredths.groupBy(*by).agg(F.sum("_h").alias("sum"), F.count(F.lit(1)).alias("n"))


def means_of(sums: DataFrame, by: list[str]) -> DataFrame:
    """(by..., mean) of such sums, rounded half-up to two decimals in exact arithmetic."""
    return sums.select(*by, (half_up_div(F.col("sum"), F.col("n")) / F.lit(100)).cast("double").alias("mean"))


def group_means(df: DataFrame, column: str, by: str) -> DataFrame:
    """(by, mean): per non-NULL ``by``, the mean of the non-NULL values, however large they are."""
    return means_of(group_sums(df, column, [by]), [by])


def fill_missing(df: DataFrame, means: DataFrame, column: str, by: str) -> DataFrame:
    """NULL ``column`` becomes the mean of its ``by``; without one it stays NULL.

    Only rows that lack a value meet the means, so a large group with values moves nowhere.
    """
    filled = df.filter(F.col(column).isNull()).join(means, on=by, how="left").withColumn(column, F.col("mean"))
    return df.filter(F.col(column).isNotNull()).unionByName(filled.select(*df.columns))


def impute_group_mean(df: DataFrame, column: str, by: str) -> DataFrame:
    """NULL ``column`` becomes the mean of its non-NULL values among rows with equal ``by``."""
    return fill_missing(df, group_means(df, column, by), column, by)


def pick_per_key(df: DataFrame, key: list[str], order_by: list[str], latest: bool = False) -> DataFrame:
    """One row per ``key``: the smallest (or largest) by ``order_by``.

    Remaining ties are broken by the other columns in the frame's column order
    (NULL before any value), so the survivor is the same on every run.
    """
    rest = [c for c in df.columns if c not in key and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest])
    agg = F.max(packed) if latest else F.min(packed)
    picked = df.groupBy(*key).agg(agg.alias("_row"))
    return picked.select(*[F.col(k) for k in key], *[F.col(f"_row.{c}").alias(c) for c in order_by + rest]) \
        .select(*df.columns)


def dedup_by_key(df: DataFrame, key: str = "item_id", order_by: list[str] | None = None) -> DataFrame:
    """Keep one row per ``key``: the earliest crawl (lowest load_batch, then crawled_at)."""
    return pick_per_key(df, [key], order_by or ["load_batch", "crawled_at"])


def latest_by_key(df: DataFrame, key: str = "item_id", order_by: list[str] | None = None) -> DataFrame:
    """Upsert semantics over ordered loads: the newest row per ``key``."""
    return pick_per_key(df, [key], order_by or ["load_batch", "crawled_at"], latest=True)


def update_touched(df: DataFrame, touched: DataFrame, key: str,
                   assignments: dict | Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``assignments`` only to rows whose ``key`` is in ``touched``: column -> Column, or a step over these rows.

    The other rows pass through unchanged: a semi join picks the rows to update,
    an anti join the rest, and the two are unioned by name.
    """
    keys = touched.select(key).distinct()
    updated = df.join(keys, key, "left_semi")
    updated = assignments(updated) if callable(assignments) else updated.withColumns(assignments)
    return updated.unionByName(df.join(keys, key, "left_anti"))


def stage_rules(raw: DataFrame, impute: bool = True) -> DataFrame:
    """Steps (1)-(6) of the cleaning, plus ``rule``: the first range rule a row breaks (NULL if none).

    Without ``impute`` missing minutes stay missing, for rows that are to be filled in later.
    """
    staged = drop_blank_rows(raw)
    staged = trim_columns(staged, ["studio"])
    staged = replace_sentinels(staged)
    staged = fill_defaults(staged)
    staged = add_duration_minutes(staged)
    if impute:
        staged = impute_group_mean(staged, "duration_min", "episodes")
    return staged.withColumn("rule", first_broken_rule()).select(*raw.columns, "duration_min", "rule")


def rejected_rows(staged: DataFrame) -> DataFrame:
    """Rows a range rule rejects, with the rule's message."""
    messages = F.create_map(*[x for k, v in RULE_MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    return staged.filter(F.col("rule").isNotNull()).withColumn("message", F.element_at(messages, F.col("rule")))


CLEAN_COLUMNS = ["item_id", "name", "score", "ranking", "genres", "item_type", "studio", "premiered", "synopsis",
                 "episodes", "status", "duration", "duration_min", "popularity", "rating", "members", "favorites",
                 "crawler", "load_batch", "crawled_at"]


def finish_clean(staged: DataFrame) -> DataFrame:
    """Steps (7)-(9): drop rejected rows, shorten ratings, keep the earliest crawl per item_id.

    Ties on (load_batch, crawled_at) fall to the remaining columns in table order.
    """
    kept = staged.filter(F.col("rule").isNull()).drop("rule").withColumn("rating", normalize_rating("rating"))
    return dedup_by_key(kept).select(*CLEAN_COLUMNS)


def clean_catalog(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole-table cleaning in order; returns (clean table, rejected rows with their rule).

    (1) drop blank names; (2) trim studio; (3) unify sentinels of premiered and
    studio; (4) default episodes; (5) duration in minutes; (6) impute missing
    minutes with the mean of equal episode counts; (7) reject range-rule
    breakers; (8) shorten ratings; (9) keep the earliest crawl per item_id.
    """
    staged = stage_rules(raw)
    return finish_clean(staged), rejected_rows(staged)


def validate_batches(df: DataFrame, batch: str = "load_batch") -> DataFrame:
    """Per batch: rows, rule-breaking rows, whether it is accepted, the first rule broken."""
    breaks = rule_breaks()
    any_break = F.lit(False)
    for _, b in breaks:
        any_break = any_break | b
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(any_break).alias("violations")]
    aggs += [F.max(b.cast("int")).alias(f"_b_{name}") for name, b in breaks]
    per = df.groupBy(batch).agg(*aggs)
    first = None
    for name, _ in breaks:
        cond = F.col(f"_b_{name}") == 1
        first = F.when(cond, F.lit(name)) if first is None else first.when(cond, F.lit(name))
    return per.select(
        F.col(batch), "rows", "violations",
        (F.col("violations") == 0).alias("accepted"),
        first.alias("first_rule"),
    )
