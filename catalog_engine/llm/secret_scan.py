"""Secret scans: a trigram inverted index picks the texts that a rule's pattern can match.

For every slice of documents the postings of the needed trigrams are built in one
pass over the bytes (ASCII letters in lower case).  Each pattern is turned once
into a Boolean trigram query -- literals that every match must hold are joined by
AND, alternatives by OR -- the postings are intersected and united accordingly,
and only the remaining texts are searched with the pattern itself.  A pattern
without a mandatory trigram searches every text.  Documents never leave their
partition, so a source or a text that holds many rows needs no special care.

Null texts count as empty.  Repeated rows give repeated results, an empty table
gives no rows, and other columns of the input are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.llm.batches import table, text_slices, texts

PLACEHOLDER = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A pattern; matches whose ``group`` is shorter than ``least`` characters are dropped after matching."""

    kind: str
    pattern: str
    flags: int = 0
    group: int = 0
    least: int = 0


# Assigned credentials, cloud access keys, and long hexadecimal strings, in the order in which ties are listed.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         re.ASCII | re.IGNORECASE, group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def trigram_query(pattern: str, flags: int = 0) -> tuple | None:
    """Boolean query of trigrams that any text matching the pattern fulfils; None when none is mandatory.

    A query is ("and", parts), ("or", parts) or ("has", trigram in lower case).
    """

    def join(parts: list) -> tuple | None:
        parts = list(dict.fromkeys(p for p in parts if p))
        return parts[0] if len(parts) == 1 else ("and", tuple(parts)) if parts else None

    def of(items: Iterable) -> tuple | None:
        parts, run = [], b""

        def close() -> None:
            nonlocal run
            parts.extend(("has", run[i:i + 3]) for i in range(len(run) - 2))
            run = b""

        for op, arg in items:
            if op is sre.LITERAL:
                char = chr(arg)
                if char.isascii() or not flags & re.IGNORECASE:
                    run += char.encode("utf-8", "surrogatepass").lower()
                    continue
            close()
            if op is sre.SUBPATTERN:
                parts.append(of(arg[3]))
            elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT) and arg[0] > 0:
                parts.append(of(arg[2]))
            elif op is sre.ATOMIC_GROUP:
                parts.append(of(arg))
            elif op is sre.BRANCH:
                choices = [of(choice) for choice in arg[1]]
                parts.append(("or", tuple(choices)) if all(choices) else None)
        close()
        return join(parts)

    return of(sre_parser.parse(pattern, flags))


def query_trigrams(query: tuple | None) -> set[bytes]:
    if query is None:
        return set()
    return {query[1]} if query[0] == "has" else set().union(*map(query_trigrams, query[1]))


def trigram_numbers(trigrams: list[bytes]) -> np.ndarray:
    """For every possible trigram its place in the list, from 1; 0 for those outside."""
    number = np.zeros(1 << 24, dtype=np.uint16)
    number[[int.from_bytes(t, "big") for t in trigrams]] = np.arange(1, len(trigrams) + 1)
    return number


def build_postings(values: list[str], trigrams: list[bytes], number: np.ndarray) -> dict[bytes, np.ndarray]:
    """Ordinals of the texts that hold each of the trigrams, ASCII letters compared in lower case."""
    encoded = [v.encode("utf-8", "surrogatepass") for v in values]
    joined = np.frombuffer(b"".join(encoded).lower() + b"\0\0", dtype=np.uint8)
    ends = np.cumsum([len(v) for v in encoded])
    codes = joined[:-2].astype(np.int32)
    for shift in (1, 2):
        codes <<= 8
        codes |= joined[shift:len(joined) - 2 + shift]
    found = number[codes]
    at = np.flatnonzero(found)
    rows = np.searchsorted(ends, at, side="right")
    within = at + 2 < ends[rows]  # not across two texts
    at, rows = at[within], rows[within]
    which = found[at]
    return {t: np.unique(rows[which == i]) for i, t in enumerate(trigrams, 1)}


def candidates(query: tuple | None, postings: dict[bytes, np.ndarray], n_rows: int) -> np.ndarray:
    """Ordinals of the texts that fulfil a query; all of them without a query."""
    if query is None:
        return np.arange(n_rows)
    if query[0] == "has":
        return postings[query[1]]
    combine = np.intersect1d if query[0] == "and" else np.union1d
    rows = candidates(query[1][0], postings, n_rows)
    for part in query[1][1:]:
        rows = combine(rows, candidates(part, postings, n_rows))
    return rows


def slice_scanner(rules: tuple[Rule, ...]) -> Callable[[list[str]], list[list[tuple[int, int, int, int, int]]]]:
    """A function that finds, per text, sorted (start, rule number, end, value start, value end) in code points."""
    compiled = [re.compile(rule.pattern, rule.flags) for rule in rules]
    queries = [trigram_query(rule.pattern, rule.flags) for rule in rules]
    trigrams = sorted(set().union(*map(query_trigrams, queries)))
    number = trigram_numbers(trigrams)

    def scan(values: list[str]) -> list[list[tuple[int, int, int, int, int]]]:
        postings = build_postings(values, trigrams, number)
        found: list[list] = [[] for _ in values]
        for n, (rule, pattern, query) in enumerate(zip(rules, compiled, queries)):
            for row in candidates(query, postings, len(values)):
                for m in pattern.finditer(values[row]):
                    start, end = m.span(rule.group)
                    if end - start >= rule.least:
                        found[row].append((m.start(), n, m.end(), start, end))
        for spans in found:
            spans.sort()
        return found

    return scan


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document the spans of its secrets: (doc_id, secrets array<struct<kind, start, end>>), by start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = slice_scanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in text_slices(batches):
            spans = [[{"kind": rules[n].kind, "start": start, "end": end} for start, n, end, _, _ in row]
                     for row in scan(texts(batch).to_pylist())]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "secrets"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def redact(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """The text with each of the spans, overlapping ones as one, replaced by a placeholder."""
    parts, done = [], 0
    for start, end in sorted(spans):
        if start >= done:
            parts += [text[done:start], PLACEHOLDER]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All documents, secret values replaced by a placeholder and ``n_chars`` brought up to date."""
    schema = documents.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = slice_scanner(rules)
        for batch in text_slices(batches):
            values = batch.column("text").to_pylist()
            found = scan([v or "" for v in values])
            if any(found):
                lengths = batch.column("n_chars").to_pylist()
                for i, row in enumerate(found):
                    if row:
                        values[i] = redact(values[i], [(start, end) for _, _, _, start, end in row])
                        lengths[i] = len(values[i])
                for name, new in (("text", values), ("n_chars", lengths)):
                    at = batch.schema.get_field_index(name)
                    batch = batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))
            yield batch

    return documents.mapInArrow(run, schema)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every stored document: counts per kind, all spans, and a digest of them."""
    found = find_secrets(table(spark, folder, "documents"))
    listed = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(rule.kind).alias(f"n_{rule.kind}") for rule in RULES],
                        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
