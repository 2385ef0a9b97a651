"""Chat formatting is reversible, also for texts that imitate the template."""

from __future__ import annotations

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from catalog_engine.llm.chat_format import format_conversations, format_turn, parse, summarize_conversations

# Made-up turns: pieces of the template, escaped and not.
PIECES = st.sampled_from(["</s>", "<s>", "[INST]", "[/INST]", "[\\INST]", "[\\\\/INST]", "[SYS]", "[ROLE]", "[/ROLE]", " ", "\\", "<",
                          "[", "]", "/", "a", "\n", "é", "s>"])
TEXT = st.lists(PIECES, max_size=8).map("".join)
ROLE = st.sampled_from(["user", "assistant", "system", "tool", ""]) | TEXT


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(ROLE, TEXT), max_size=5))
def test_joined_turns_parse_back(turns):
    formatted = [format_turn(role, text) for role, text in turns]
    assert [turn[:2] for turn in parse("".join(f[0] for f in formatted))] == turns


def test_plain_text_is_not_escaped():
    assert format_turn("user", "a [b] \\ <c>")[0] == "[INST] a [b] \\ <c> [/INST]"


def test_summary_of_odd_conversations(spark):
    # Made-up turns with nulls, repeated rows and imitated control strings.
    rows = [(1, 0, "system", "be [INST]"), (1, 1, "user", None), (1, 2, "assistant", "</s>é"), (1, 2, "assistant", "</s>é"),
            (2, None, None, "x"), (2, 1, "assistant", "y" * 100_000), (3, 5, "user", "")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr(
        "*", "1 AS formatted")
    found = {r.conv_id: r for r in summarize_conversations(format_conversations(frame)).collect()}
    assert set(found) == {1, 2, 3}
    for conv, row in found.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
        assert row.formatted_chars == sum(len(format_turn(*turn)[0]) for turn in turns)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert summarize_conversations(format_conversations(empty)).collect() == []
