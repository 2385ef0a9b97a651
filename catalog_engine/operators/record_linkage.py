"""Record linkage: which rows describe one thing although their fields differ in places.

Two records agree in a field, differ in it, or say nothing because one lacks it.  An
agreement counts the more, the rarer it is among any two records, and the more often it
is found among true pairs.  The first is counted over the whole table, the second is
learned from the compared pairs by expectation maximization, with the pairs that a rule
settles held fixed.  What learning needs of the pairs is how often each pattern of
agreement occurs: at most three to the power of nine numbers, whatever the table's size.

Compared are all pairs that agree in five or more fields, an identifying one among them:
an identifying field and one of ``BLOCKS`` are a join key, and so many agreements always
fill one block.  Equal records are one record with copies until the pairs are written.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_engine.operators.components import lowest_connected
from catalog_engine.session import ensure_checkpoint_dir

FIELDS = ("name", "synopsis", "genres", "studio", "item_type", "premiered", "episodes", "duration", "rating")
IDENTIFYING = ("name", "synopsis")
SETS = ("genres", "studio")
ABSENT = ("", "?", "n/a", "unknown")
BLOCKS = (("synopsis",), ("genres",), ("studio", "rating"), ("premiered", "item_type"), ("duration", "episodes"))
SURE_AGREEMENTS, SURE_DIFFERENCES = 6, 1
DIFFERS, SILENT, AGREES = 0, 1, 2
MOST_ROUNDS = 200


def plain(text: Column) -> Column:
    """Lower-case text without white space around it, NULL where it says that nothing is known."""
    text = F.lower(F.regexp_replace(text.cast("string"), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return F.when(~text.isin(*ABSENT), text)


def plain_set(text: Column) -> Column:
    """The distinct parts between commas in order, NULL where there is none."""
    parts = F.array_sort(F.array_distinct(F.filter(F.transform(F.split(plain(text), ","), plain), lambda p: p.isNotNull())))
    return F.when(F.size(parts) > 0, F.to_json(parts))


def records_of(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(record, copies, values) of distinct records, and (record, item_id); a record is named after its lowest id.

    ``values`` holds one 64-bit hash per field, NULL where the field is absent.
    """
    fields = [plain_set(F.col(f)) if f in SETS else plain(F.col(f)) for f in FIELDS]
    hashed = items.select("item_id", F.array(*[F.when(v.isNotNull(), F.xxhash64(v)) for v in fields]).alias("values")).checkpoint()
    records = hashed.groupBy("values").agg(F.min("item_id").alias("record"), F.count("*").alias("copies"))
    return records, hashed.join(records, "values").select("record", "item_id")


def chance_agreement(records: DataFrame) -> np.ndarray:
    """Per field, how often two different items that both have it agree in it."""
    counts = (records.select("copies", F.posexplode("values").alias("field", "value")).filter("value IS NOT NULL")
              .groupBy("field", "value").agg(F.sum("copies").cast("double").alias("n")))
    found = counts.groupBy("field").agg(F.sum(F.expr("n * (n - 1)")).alias("equal"), F.sum("n").alias("n")).collect()  # a row a field
    chance = np.full(len(FIELDS), 0.5)
    for row in found:
        chance[row.field] = (row.equal + 1) / (row.n * (row.n - 1) + 2)
    return chance


def compare(records: DataFrame) -> DataFrame:
    """(left, right, pairs, pattern) of records that share a join key, and of records with copies to themselves.

    ``pattern`` has a digit per field: 2 agrees, 1 silent, 0 differs.  ``pairs`` counts item pairs.
    """
    def value(field: str) -> Column:
        return F.col("values")[FIELDS.index(field)]

    keys = [(one, *block) for one in IDENTIFYING for block in BLOCKS if one not in block]
    held = F.array(*[F.when(reduce(and_, [value(f).isNotNull() for f in key]), F.xxhash64(*map(value, key))) for key in keys])
    keyed = records.select("record", "copies", "values", F.posexplode(held).alias("key", "held")).filter("held IS NOT NULL")
    left, right = (keyed.select("key", "held", F.struct("record", "copies", "values").alias(side)) for side in "ab")
    levels = F.zip_with("a.values", "b.values", lambda x, y: F.when(x == y, AGREES).when(x != y, DIFFERS).otherwise(SILENT))
    met = left.join(right, ["key", "held"]).filter("a.record < b.record").select("key", "a", "b", levels.alias("levels"))
    # A pair that shares several keys is taken at the first one.
    shared = F.array(*[reduce(and_, [F.col("levels")[FIELDS.index(f)] == AGREES for f in key]) for key in keys])
    met = met.filter(F.array_position(shared, True) == F.col("key") + 1).select(
        F.col("a.record").alias("left"), F.col("b.record").alias("right"), F.expr("a.copies * b.copies").alias("pairs"), "levels")
    same = records.filter("copies > 1").select(
        F.col("record").alias("left"), F.col("record").alias("right"), F.expr("copies * (copies - 1) div 2").alias("pairs"),
        F.transform("values", lambda v: F.when(v.isNull(), SILENT).otherwise(AGREES)).alias("levels"))
    return met.unionByName(same).select("left", "right", "pairs", F.array_join("levels", "").alias("pattern"))


def settled(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which patterns always mean one thing, and which never do."""
    agree, differ = (levels == AGREES).sum(1), (levels == DIFFERS).sum(1)
    identified = (levels[:, [FIELDS.index(f) for f in IDENTIFYING]] == AGREES).any(1)
    never = ~identified | (differ >= agree)
    return identified & (agree >= SURE_AGREEMENTS) & (differ <= SURE_DIFFERENCES), never


def learn(levels: np.ndarray, pairs: np.ndarray, chance: np.ndarray, all_pairs: float) -> np.ndarray:
    """The probability of each pattern that its pairs are true ones."""
    always, never = settled(levels)
    agrees, present = levels == AGREES, levels != SILENT
    probability = np.where(always, 1.0, np.where(never, 0.0, 0.5))
    for _ in range(MOST_ROUNDS):
        true = pairs * np.where(always, 1.0, probability)
        # One imagined pair per field, which agrees in nine of ten cases, keeps every rate between 0 and 1.
        rate = (true @ agrees + 0.9) / (true @ present + 1)
        share = (true.sum() + 0.5) / (all_pairs + 1)
        weight = np.log(share) - np.log1p(-share) + np.where(agrees, np.log(rate / chance), 0).sum(1)
        weight += np.where(levels == DIFFERS, np.log((1 - rate) / (1 - chance)), 0).sum(1)
        new = np.where(never, 0.0, 1 / (1 + np.exp(-np.clip(weight, -500, 500))))
        done = np.abs(new - probability).max(initial=0) < 1e-9
        probability = new
        if done:
            break
    return np.where(always, np.maximum(probability, 0.5), probability)


def same_things(items: DataFrame) -> DataFrame:
    """(left_id, right_id, probability, group_id): pairs of items judged one thing, with the lowest id that they are linked to.

    ``items`` has unique ``item_id`` and the columns ``FIELDS``.
    """
    spark = items.sparkSession
    ensure_checkpoint_dir(spark)
    records, members = records_of(items)
    compared = compare(records).checkpoint()
    patterns = compared.groupBy("pattern").agg(F.sum("pairs").cast("double").alias("pairs")).collect()  # at most 3^9 rows
    n = float(members.count())
    levels = np.array([[int(c) for c in row.pattern] for row in patterns]).reshape(-1, len(FIELDS))
    judged = learn(levels, np.array([row.pairs for row in patterns]), chance_agreement(records), n * (n - 1) / 2)
    kept = [(row.pattern, float(p)) for row, p in zip(patterns, judged) if p >= 0.5]
    links = (compared.join(F.broadcast(spark.createDataFrame(kept, "pattern string, probability double")), "pattern")
             .select("left", "right", "probability"))
    groups = lowest_connected(links, "left", "right").select(F.col("node").alias("left"), F.col("lowest").alias("group_id"))
    return (links.join(groups, "left")
            .join(members.select(F.col("record").alias("left"), F.col("item_id").alias("a")), "left")
            .join(members.select(F.col("record").alias("right"), F.col("item_id").alias("b")), "right")
            .filter("left <> right OR a < b")
            .select(F.least("a", "b").alias("left_id"), F.greatest("a", "b").alias("right_id"), "probability", "group_id"))


def with_planted_copies(items: DataFrame, every: int = 20) -> DataFrame:
    """The items and, under its negative id, a damaged copy of about one in ``every``.

    A copy loses one field and has up to two others replaced; every third is renamed as well.
    More damage to a full record would leave as many fields that differ as fields that agree,
    and such pairs are never judged one thing.
    """
    draw = F.xxhash64("item_id", F.lit("copy"))
    chosen = items.filter((F.col("item_id") > 0) & (F.pmod(draw, F.lit(every)) == 0))
    order = F.array_sort(F.transform(F.array(*map(F.lit, FIELDS[2:])), lambda f: F.struct(F.xxhash64("item_id", f), f.alias("field"))))
    changed = F.pmod(F.xxhash64("item_id", F.lit("changes")), F.lit(3))
    copies = chosen.withColumn("_order", F.transform(order, lambda s: s["field"])).withColumn("_changed", changed)
    new = {f: F.when(F.array_position("_order", f) == 1, F.lit(None))
              .when(F.array_position("_order", f) <= F.col("_changed") + 1, F.concat(F.lit("other "), F.col("item_id").cast("string")))
              .otherwise(F.col(f).cast("string")) for f in FIELDS[2:]}
    renamed = F.pmod(F.xxhash64("item_id", F.lit("name")), F.lit(3)) == 0
    new["name"] = F.when(renamed, F.concat("name", F.lit(" (TV)"))).otherwise(F.col("name"))
    copies = copies.withColumns(new).withColumn("item_id", -F.col("item_id"))
    columns = ["item_id", *FIELDS]
    return items.select("item_id", *[F.col(f).cast("string") for f in FIELDS]).unionByName(copies.select(*columns))


def planted_accuracy(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row on how well damaged copies are found: how many there are, their recall, their links and the links' precision.

    ``pairs`` are those of ``items`` alone.  A copy's link is right if it leads to the
    original or to what was linked with the original before any copy was planted.
    """
    both = with_planted_copies(items)
    group = pairs.select(F.explode(F.array("left_id", "right_id")).alias("id"), "group_id").distinct()
    links = same_things(both).filter("left_id < 0").select(F.abs("left_id").alias("original"), F.abs("right_id").alias("other"))
    links = (links.join(group.toDF("original", "original_group"), "original", "left")
             .join(group.toDF("other", "other_group"), "other", "left")
             .withColumn("itself", F.expr("original = other")))
    right = F.coalesce(F.expr("itself OR original_group = other_group"), F.lit(False))
    found = links.agg(F.count("*").alias("links"), F.count_if(right).alias("right"),
                      F.count_distinct(F.when(F.col("itself"), F.col("original"))).alias("linked"))
    return found.crossJoin(both.agg(F.count_if(F.col("item_id") < 0).alias("copies"))).select(  # one row each
        "copies", F.expr("try_divide(linked, copies)").alias("recall"), "links", F.expr("try_divide(right, links)").alias("precision"))
