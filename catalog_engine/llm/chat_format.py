"""Chat formatting that is proven by reading it back.

Each turn is rendered by a template of control strings:

    user       [INST] text [/INST]
    system     [SYS] text [/SYS]
    assistant   text</s>
    any other  [ROLE] role [/ROLE] text</s>

The rendered turn is parsed again by a deterministic parser.  If it does not give
back the same role and text, because the text itself holds control strings, these
are escaped by one backslash more than they have and the turn is rendered again.
The parser takes one backslash away, so any text survives, however often it was
formatted before.  A turn begins and ends with its own control strings; rendered
turns can therefore be stored as rows and joined to a conversation in any length,
and a conversation with very many turns is never held in memory.

Null roles and texts count as empty, turns without a number come first, equal turn
numbers are ordered by role and text, repeated rows are turns of their own, an
empty table gives no rows, and other columns of the input are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = re.compile(r"</?s>|\[/?(?:INST|SYS|ROLE)\]")
ESCAPABLE = re.compile(r"([<\[])(\\*)(/?(?:s>|(?:INST|SYS|ROLE)\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|(?:INST|SYS|ROLE)\]))")
FRAMES = {"user": ("[INST]", "[/INST]"), "system": ("[SYS]", "[/SYS]")}
OPENED = {opening: (role, closing) for role, (opening, closing) in FRAMES.items()}

TURNS = "conv_id long, turn long, role string, text string, formatted string, loss_start long, loss_end long"


def escape(text: str) -> str:
    return ESCAPABLE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def render(role: str, text: str) -> str:
    if role in FRAMES:
        opening, closing = FRAMES[role]
        return f"{opening} {text} {closing}"
    return f" {text}</s>" if role == "assistant" else f"[ROLE] {role} [/ROLE] {text}</s>"


def parse(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """The turns of a formatted conversation: role, text, and where the rendered text starts and ends.

    Raises ValueError where a control string stands in a place that the template does not give it.
    """
    at = 0

    def until(expected: str) -> tuple[str, int, int]:
        nonlocal at
        found = CONTROL.search(formatted, at)
        if not found or found[0] != expected or formatted[at:at + 1] != " ":
            raise ValueError(f"expected {expected} after position {at}")
        start, end = at + 1, found.start() - (expected != "</s>")
        if end < start or formatted[end:found.start()].strip(" "):
            raise ValueError(f"no space before {expected} at position {found.start()}")
        at = found.end()
        return formatted[start:end], start, end

    while at < len(formatted):
        opening = CONTROL.match(formatted, at)
        if opening and opening[0] in OPENED:
            role, closing = OPENED[opening[0]]
            at = opening.end()
            text, start, end = until(closing)
        else:
            role = "assistant"
            if opening:
                if opening[0] != "[ROLE]":
                    raise ValueError(f"unexpected {opening[0]} at position {at}")
                at = opening.end()
                role = unescape(until("[/ROLE]")[0])
            text, start, end = until("</s>")
        yield role, unescape(text), start, end


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and where its text lies; control strings are escaped only if the turn needs it."""
    for change in (str, escape):
        formatted = render(role if role in FRAMES or role == "assistant" else change(role), change(text))
        try:
            turns = list(parse(formatted))
        except ValueError:
            continue
        if len(turns) == 1 and turns[0][:2] == (role, text):
            return formatted, *turns[0][2:]
    raise AssertionError(f"a turn of role {role!r} does not survive formatting")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per turn with its rendered text; ``loss_start`` and ``loss_end`` mark an assistant's text in it.

    A conversation is the ``formatted`` texts in order of turn, role and text, with nothing between them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            turns = [format_turn(role, text) for role, text in zip(roles, texts)]
            loss = [role == "assistant" for role in roles]
            bounds = [pa.array([turn[i] if own else None for turn, own in zip(turns, loss)], pa.int64())
                      for i in (1, 2)]
            yield pa.record_batch([*batch.columns, pa.array([turn[0] for turn in turns], pa.string()), *bounds],
                                  [*batch.schema.names, "formatted", "loss_start", "loss_end"])

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return rows.mapInArrow(run, TURNS)


def summarize_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text gives back: turns, their digest, the text under the loss mask.

    Rows are sorted within partitions and hashed as they pass, so only one turn is in memory at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        conv = n_turns = loss_chars = chars = None
        digest = loss = None

        def row() -> tuple:
            return conv, n_turns, digest.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            done = []
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")]
            for conv_id, formatted, start, end in zip(*columns):
                if digest is None or conv_id != conv:
                    if digest is not None:
                        done.append(row())
                    conv, n_turns, loss_chars, chars, digest, loss = conv_id, 0, 0, 0, sha256(), sha256()
                for role, text, _, _ in parse(formatted):
                    n_turns += 1
                    digest.update(f"{role}\n{text}\n".encode())
                chars += len(formatted)
                if start is not None:
                    learned = unescape(formatted[start:end])
                    loss_chars += len(learned)
                    loss.update(learned.encode())
            yield pa.record_batch([pa.array(list(c)) for c in zip(*done)], names) if done else pa.record_batch(
                [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())],
                names)
        if digest is not None:
            yield pa.record_batch([pa.array([v]) for v in row()], names)

    order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return order.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")
