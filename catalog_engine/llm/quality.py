"""Quality classifier: perplexity under a Kneser-Ney bigram model of trusted text, with a bar for each language.

Training counts the word pairs of all trusted documents and smooths them with
interpolated modified Kneser-Ney.  Every word of theirs is learned; a word that they do
not hold counts as half a pair.  Words are told apart by 64-bit hashes.  The logarithm of
a pair's probability is split up: a part for its first word (how much it leaves to
unseen pairs), a part for its second word, and, if the pair was seen, a correction.
All three are tables as large as the trusted text makes them.  The most common words and
pairs are looked up where the documents are.  All others are dealt to shards by a hash: each
shard holds its part of the tables, looks up what the documents ask for, and hands back
one sum per document.  Requests and tables travel as packed numbers, as there is one for
about every second word; within a shard they are told apart by 32 bits.

A tenth of the trusted documents is left out of training.  They give each language its
typical word and its bar, so that both hold for text the model has not seen.  A few
words say little about a text: every document is judged as if some more words, all
typical ones, stood in it, which moves short documents most.  The bar is a high
quantile of the perplexities found so, and documents above it are rejected.  Languages
without trusted documents take the values of all left-out documents together.

Null and empty texts, and texts that are all white space, hold no words and are
rejected.  Null languages are a language of their own, repeated labels count once
(a document is trusted if any of them says so), repeated doc_ids are scored
together, and an empty table gives no rows.  Without trusted documents every
document that holds words is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.llm.batches import FREE_SHUFFLES, Scratch, encode_words, session_settings, sized, stored, table, text_slices, texts, without

COMMON_WORDS = 1 << 19
COMMON_PAIRS = 1 << 19
FILTER_BITS = 27  # at most so many address the bits of the filter
SHARD_KEYS = 1 << 20
PACKED_ROWS = 1 << 20
SLICE_BYTES = 4 << 20
BATCH_ROWS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}  # while rows hold packed numbers
LEFT_OUT = 10  # one trusted document in so many sets the bar
QUANTILE = 0.998
TYPICAL_WORDS = 30  # so many are added to every document before it is judged
START, FIRST_WORD = 1, 2
PAIR_KEY = "(shiftleft(first, 21) | shiftrightunsigned(first, 43)) ^ second"
STEPS = 1 << 18  # logarithms of the tables are rounded to so many steps per unit, and lie within 32 of zero



def common(counts: DataFrame, most: int) -> Column:
    """Whether a row is among those of highest ``n``: as many whole steps of a fine logarithmic scale as hold at most ``most`` rows."""
    step = F.floor(8 * F.log2("n"))
    taken, bar = 0, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            break
        bar = row["step"]
    return F.lit(False) if bar is None else step >= bar


def words_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's hash, a negative number, and its row; and how many words each row has.  Words end at white space."""
    codes, starts, words = encode_words(pc.utf8_split_whitespace(pc.utf8_trim_whitespace(values)))
    hashes = hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False).view(np.int64) | np.int64(-1 << 63)
    empty = pc.equal(words, "").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
    owners = np.repeat(np.arange(len(values)), np.diff(starts))[~empty]
    return hashes[codes[~empty]], owners, np.bincount(owners, minlength=len(values))


def count_words(trusted: DataFrame) -> DataFrame:
    """(word, n) over all trusted documents; words are hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, counts = np.unique(words_of(texts(batch))[0], return_counts=True)
            yield pa.record_batch([pa.array(words), pa.array(counts)], ["word", "n"])

    return trusted.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def positions(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted array, and whether it does."""
    if not len(among):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return at, among[at] == values


def word_pairs(values: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word's number, that of the word before it, its row, and how many words each row has.

    The common words, whose hashes are ``known``, have small numbers, which pack well; all others keep their hash.
    """
    words, owners, n_words = words_of(values)
    at, found = positions(words, known)
    seconds = np.where(found, at + FIRST_WORD, words)
    firsts = np.concatenate([[START], seconds[:-1]])[:len(seconds)]
    firsts[np.flatnonzero(np.diff(owners, prepend=-1))] = START
    return firsts, seconds, owners, n_words


def count_pairs(trusted: DataFrame, known: Broadcast) -> DataFrame:
    """(first, second, n) over all trusted documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            firsts, seconds, _, _ = word_pairs(texts(batch), known.value)
            order = np.lexsort((seconds, firsts))
            firsts, seconds = firsts[order], seconds[order]
            new = np.flatnonzero((np.diff(firsts, prepend=0) != 0) | (np.diff(seconds, prepend=0) != 0))
            yield pa.record_batch([pa.array(firsts[new]), pa.array(seconds[new]), pa.array(np.diff(new, append=len(order)))],
                                  ["first", "second", "n"])

    return trusted.select("text").mapInArrow(run, "first long, second long, n long").groupBy("first", "second").agg(
        F.sum("n").alias("n"))


def pair_keys(firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """One number per pair; the same as ``PAIR_KEY``."""
    bits = firsts.view(np.uint64)
    return (bits << np.uint64(21) | bits >> np.uint64(43)).view(np.int64) ^ seconds


def mixed(keys: np.ndarray) -> np.ndarray:
    """Evenly spread numbers, one for each key: the upper half deals keys to shards, the lower tells them apart there."""
    x = keys.view(np.uint64)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ x >> np.uint64(33)) * np.uint64(factor)
    return x ^ x >> np.uint64(33)


def slots(keys: np.ndarray, size: int) -> np.ndarray:
    """The bit that stands for each key in a filter of ``size`` bits, a power of two."""
    return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def key_filter(keys: DataFrame, size: int) -> np.ndarray:
    """A bit array in which the bits of all keys are set; it saves the shards most keys that they do not hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.unique(slots(batch.column(0).to_numpy(), size))
            at = np.flatnonzero(np.diff(bits >> 6, prepend=-1))
            values = np.bitwise_or.reduceat(np.int64(1) << (bits & 63), at) if len(at) else bits
            yield pa.record_batch([pa.array((bits[at] >> 6).astype(np.int32)), pa.array(values)], ["at", "bits"])

    found = keys.mapInArrow(run, "at int, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(size >> 6, np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out


# A row of packed numbers for a shard: part 0 holds table entries, part 1 what the documents of a slice ask for, part 2 what is known of them.
PACKED = "shard int, part int, slice long, ids binary, counts binary, keys binary, numbers binary"
SUMS = "slice long, ids binary, counts binary, numbers binary"  # one number for each document of a slice


def packed_rows(rows: list[dict], schema: str = PACKED) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.record_batch([pa.array([row.get(name) for row in rows], kinds[kind]) for name, kind in fields], [name for name, _ in fields])


def shards_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def planes(values: np.ndarray, size: int) -> bytes:
    """The ``size`` lower bytes of 32-bit numbers, all first ones before all second ones, so that empty ones compress."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :size].T.tobytes()


def from_planes(data: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(data) // size, 4), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return out.view("<u4").ravel()


def packed_tables(entries: DataFrame, shards: int) -> DataFrame:
    """Entries (key, value) of the model, packed by shard."""

    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        hashes, values = mixed(rows.column("key").to_numpy()), rows.column("value").to_numpy()
        order = np.argsort(hashes)  # the upper half deals to shards in order, the lower one is sorted below
        hashes, values = hashes[order], np.round((values[order] + 32) * STEPS).astype(np.uint32)
        bounds, out = np.searchsorted(shards_of(hashes, shards), np.arange(shards + 1)), []
        for shard in np.flatnonzero(np.diff(bounds)).tolist():
            low, high = bounds[shard:shard + 2]
            tags = hashes[low:high].astype(np.uint32)
            sort = np.argsort(tags)
            out.append({"shard": shard, "part": 0, "keys": planes(np.diff(tags[sort], prepend=np.uint32(0)), 4),
                        "numbers": planes(values[low:high][sort], 3)})
        return packed_rows(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            held.append(batch)
            waiting += batch.num_rows
            if waiting >= PACKED_ROWS:
                yield pack(held)
                held, waiting = [], 0
        if waiting:
            yield pack(held)

    return entries.mapInArrow(run, PACKED)


@dataclass
class Model:
    """A trained model.

    ``common`` is what every task holds; its size is bounded: ``words``, sorted hashes of the
    common words; for each of them ``left``, the logarithm of what it leaves to the lower
    order, and ``lower``, that of its lower-order probability; ``unseen``, the same for a
    word that was not seen; ``pairs``, sorted keys of the common pairs, and their
    ``corrections``; and ``filter``, bits of the keys of ``rare``.
    """

    common: Broadcast
    rare: DataFrame  # packed entries of all other words and pairs, to be added to a text's logarithm
    shards: int


def discounts(n: list[int]) -> list[float]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more, from how many pairs have each count."""
    if not n[0] or not n[1]:
        return [0.5, 0.5, 0.5]
    y = n[0] / (n[0] + 2 * n[1])
    found = [i + 1 - (i + 2) * y * n[i + 1] / n[i] if n[i] else 0.0 for i in range(3)]
    return [min(max(d, 0.1), i + 0.9) for i, d in enumerate(found)]


def with_word(pairs: DataFrame, column: str, words: DataFrame, value: str) -> DataFrame:
    """The pairs with a value of one of their words; only pairs in which that word is rare are shuffled."""
    values = words.select(F.col("word").alias(column), value)
    near = pairs.filter(F.col(column) >= 0).join(F.broadcast(values.filter(F.col(column) >= 0)), column)
    return near.unionByName(pairs.filter(F.col(column) < 0).join(values.filter(F.col(column) < 0), column))


def train(trusted: DataFrame, common_words: int = COMMON_WORDS, common_pairs: int = COMMON_PAIRS, shard_keys: int = SHARD_KEYS) -> Model:
    """A bigram model of the texts; the sizes bound what a task holds, not what is learned."""
    context = trusted.sparkSession.sparkContext
    with session_settings(trusted.sparkSession, FREE_SHUFFLES), Scratch(trusted.sparkSession, "quality") as keep:
        counts = keep(count_words(trusted))
        known = np.sort(counts.filter(common(counts, common_words)).select("word").toArrow()["word"].to_numpy())
        pairs = keep(count_pairs(trusted, context.broadcast(known)))

        of_count = {row["n"]: row["count"] for row in pairs.filter("n <= 4").groupBy("n").count().collect()}
        d = discounts([of_count.get(n, 0) for n in (1, 2, 3, 4)])
        discount = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
        mass = pairs.count() + 0.5 * (counts.count() + 1)  # one more for all words that were not seen
        none = F.lit(0)
        words = pairs.select(F.col("first").alias("word"), "n", discount.alias("freed"), none.alias("before")).unionAll(
            pairs.select("second", none, none.cast("double"), F.lit(1)))
        words = keep(words.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("n", "freed", "before")]).select(
            "word", "freed", F.when(F.col("n") > 0, F.log(F.col("freed") / F.col("n"))).otherwise(0.0).alias("left"),
            ((F.col("before") + 0.5) / mass).alias("lower")))

        near = words.filter("word >= 0").select("word", "left", "lower").toArrow()
        left, lower = np.zeros((2, len(known) + FIRST_WORD))
        left[near["word"].to_numpy()], lower[near["word"].to_numpy()] = near["left"].to_numpy(), np.log(near["lower"].to_numpy())
        unseen = float(np.log(0.5 / mass))

        def corrected(some: DataFrame) -> DataFrame:
            full = with_word(with_word(some, "first", words, "freed"), "second", words, "lower")
            return full.select(F.expr(PAIR_KEY).alias("key"), F.log1p((F.col("n") - discount) / F.col("freed") / F.col("lower")).alias("value"))

        often = common(pairs, common_pairs)
        frequent = corrected(pairs.filter(often)).toArrow().sort_by("key")
        far = words.filter("word < 0")
        # A rare word counts as second and then as first word of a pair; at the end of a text the latter is taken back.
        far = far.select(F.col("word").alias("key"), (F.log("lower") - unseen + F.col("left")).alias("value")).unionAll(
            far.filter("left <> 0").select(F.bitwise_not("word"), -F.col("left")))
        keys = pairs.filter(~often).select(F.expr(PAIR_KEY).alias("key")).unionAll(far.select("key"))
        n = keys.count()
        shards = max(1, -(-n // shard_keys))
        held = {"words": known, "left": left, "lower": lower, "unseen": unseen, "pairs": frequent["key"].to_numpy(),
                "corrections": frequent["value"].to_numpy(), "filter": key_filter(keys, 1 << min(FILTER_BITS, (8 * n + 64).bit_length()))}
        rare = stored(packed_tables(corrected(pairs.filter(~often)).unionAll(far), shards), "quality")
    return Model(context.broadcast(held), rare, shards)


def requests(documents: DataFrame, model: Model) -> DataFrame:
    """What is known of each document in its own task, and the rare words and pairs that its shards are asked for."""
    common_at, shards = model.common, model.shards

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_hand = common_at.value
        for number, batch in enumerate(text_slices(batches, max_bytes=SLICE_BYTES), TaskContext.get().partitionId() << 32):
            firsts, seconds, owners, n_words = word_pairs(texts(batch), at_hand["words"])
            logs = np.where(seconds < 0, at_hand["unseen"], at_hand["lower"][np.maximum(seconds, 0)])
            logs += np.where(firsts < 0, 0, at_hand["left"][np.maximum(firsts, 0)])
            keys = pair_keys(firsts, seconds)
            at, found = positions(keys, at_hand["pairs"])
            logs[found] += at_hand["corrections"][at[found]]
            out = [{"shard": number % shards, "part": 2, "slice": number, "ids": batch.column("doc_id").to_numpy().tobytes(),
                    "counts": n_words.astype(np.int64).tobytes(), "numbers": np.bincount(owners, logs, minlength=len(n_words)).tobytes()}]

            rare, last = seconds < 0, np.diff(owners, append=-1) != 0
            keys = np.concatenate([keys[~found], seconds[rare], ~seconds[rare & last]])
            of = np.concatenate([owners[~found], owners[rare], owners[rare & last]])
            bits = slots(keys, 64 * len(at_hand["filter"]))
            held = at_hand["filter"][bits >> 6] >> (bits & 63) & 1 == 1
            hashes, of = mixed(keys[held]), of[held]
            shard = shards_of(hashes, shards)
            order = np.argsort(shard * len(n_words) + of, kind="stable")
            tags, of = hashes[order].astype(np.uint32), of[order]
            bounds = np.searchsorted(shard[order], np.arange(shards + 1))
            for at in np.flatnonzero(np.diff(bounds)).tolist():
                low, high = bounds[at:at + 2]
                out.append({"shard": at, "part": 1, "slice": number, "keys": tags[low:high].tobytes(),
                            "counts": planes(np.bincount(of[low:high], minlength=len(n_words)), 4)})
            yield packed_rows(out)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PACKED)


def answers(rows: DataFrame) -> DataFrame:
    """For every slice, a part of each document's sum from every shard; rows come sorted by shard and part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tables, tags, values = None, [], np.zeros(0, np.uint32), np.zeros(0)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, tables, tags, values = row["shard"], [], np.zeros(0, np.uint32), np.zeros(0)
                if row["part"] == 0:
                    tables.append((np.cumsum(from_planes(row["keys"], 4), dtype=np.uint32), from_planes(row["numbers"], 3) / STEPS - 32))
                    continue
                if tables:
                    tags, values = (np.concatenate(side) for side in zip(*tables))
                    order, tables = np.argsort(tags), []
                    tags, values = tags[order], values[order]
                if row["part"] == 1:
                    where, held = positions(np.frombuffer(row["keys"], np.uint32), tags)
                    counts = from_planes(row["counts"], 4)
                    owners = np.repeat(np.arange(len(counts)), counts)
                    sums = np.bincount(owners[held], values[where[held]], minlength=len(counts))
                    row |= {"counts": None, "numbers": sums.astype(np.float32).tobytes()}
                out.append(row)
            if out:
                yield packed_rows(out, SUMS)

    return rows.mapInArrow(run, SUMS)


def added_up(sums: DataFrame) -> DataFrame:
    """(doc_id, log_prob, n_words) from the parts of each slice, which come sorted: first the row that names its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, n_words, total = (np.zeros(0, kind) for kind in (np.int64, np.int64, float))
        for batch in batches:
            for row in batch.to_pylist():
                if row["ids"] is None:
                    total = total + np.frombuffer(row["numbers"], np.float32)
                    continue
                yield pa.record_batch([pa.array(ids), pa.array(total), pa.array(n_words)], ["doc_id", "log_prob", "n_words"])
                ids, n_words = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["counts"], np.int64)
                total = np.frombuffer(row["numbers"])
        yield pa.record_batch([pa.array(ids), pa.array(total), pa.array(n_words)], ["doc_id", "log_prob", "n_words"])

    return sums.mapInArrow(run, "doc_id long, log_prob double, n_words long")


def perplexities(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_words, perplexity) of every document; null without words."""
    asked = model.rare.unionAll(requests(documents, model)).repartition("shard").sortWithinPartitions("shard", "part")
    sums = answers(asked).repartition("slice").sortWithinPartitions("slice", F.col("ids").isNull())
    found = added_up(sums).groupBy("doc_id").agg(F.sum("log_prob").alias("log_prob"), F.sum("n_words").alias("n_words"))
    return found.select("doc_id", "n_words", F.exp(-F.col("log_prob") / F.nullif("n_words", F.lit(0))).alias("perplexity"))


def by_language(unseen: DataFrame, value: Column) -> Column:
    """An aggregate of the left-out documents per language, as an expression over ``lang``; null without any of them."""
    found = {row["lang"]: row["value"] for row in unseen.cube("lang").agg(value.alias("value")).collect()
             if row["value"] is not None}
    general = F.lit(found.pop(None, None)).cast("double")
    if not found:
        return general
    return F.coalesce(F.create_map(*[F.lit(x) for pair in found.items() for x in pair])[F.col("lang")], general)


def classify(documents: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """(doc_id, lang, n_words, perplexity, judged, bar, kept) of every document; ``labels``: (doc_id, quality), 1 for trusted.

    ``judged`` is the perplexity with the typical words added, which is held against the bar.
    """
    documents = documents.select("doc_id", "text", "lang")
    trusted = labels.filter("quality = 1").select(F.col("doc_id").cast("long").alias("trusted_id")).distinct()
    left_out = F.pmod(F.xxhash64("trusted_id"), F.lit(LEFT_OUT)) == 0
    model = train(documents.join(sized(trusted.filter(~left_out)), F.col("doc_id") == F.col("trusted_id"), "left_semi").select("text"))

    scored = stored(perplexities(documents, model), "quality", BATCH_ROWS)
    languages = documents.select(F.col("doc_id").alias("id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
    scored = scored.join(languages.groupBy("id").agg(F.min("lang").alias("lang")), F.col("doc_id") == F.col("id")).drop("id")
    unseen = stored(scored.join(trusted.filter(left_out), F.col("doc_id") == F.col("trusted_id"), "left_semi"), "quality")

    surprise = F.col("n_words") * F.log("perplexity")
    typical = F.coalesce(by_language(unseen, F.sum(surprise) / F.sum("n_words")), F.log("perplexity"))
    judged = F.exp((surprise + TYPICAL_WORDS * typical) / (F.col("n_words") + TYPICAL_WORDS))
    bar = by_language(unseen.withColumn("judged", judged), F.percentile_approx("judged", quantile, 10_000))
    return (scored.withColumns({"judged": judged, "bar": F.coalesce(bar, F.lit(float("inf")))})
            .select("doc_id", "lang", "n_words", "perplexity", "judged", "bar",
                    F.coalesce(F.col("judged") <= F.col("bar"), F.lit(False)).alias("kept")))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject."""
    return without(documents, classify(documents, labels).filter("NOT kept").select("doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict of every stored document."""
    return classify(table(spark, folder, "documents"), table(spark, folder, "labels"))
