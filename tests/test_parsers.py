"""Literal cases and properties of the column parsers."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catalog_engine.functions.parsers import (duration_minutes, normalize_rating, parse_count, parse_rank,
                                              parse_score, release_year)
from catalog_engine.operators.cleaning import impute_group_mean


def _apply(spark, expr_fn, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn("v")).collect()]


def test_parse_count_literals(spark):
    got = _apply(spark, parse_count, ["1,234", "12", "Unknown", "N/A", "", "-5", "1.5", None, "99999999999", "12\n"])
    assert got == [1234, 12, None, None, None, None, None, None, None, None]


def test_parse_score_literals(spark):
    got = _apply(spark, parse_score, ["8.25", "8.", ".5", "N/A", "1.2.3", "-1", "1e3", "NaN", "", ".", None])
    assert got == [8.25, 8.0, 0.5, None, None, None, None, None, None, None, None]


def test_parse_rank_literals(spark):
    assert _apply(spark, parse_rank, ["12", "#12", "", None, " 3"]) == [12, None, None, None, None]


def test_duration_literals(spark):
    values = ["1 hr. 30 min.", "24 min. per ep.", "5 min.", "2 hr.", "40 sec.", "1 min. 30 sec.", "Unknown", None,
              "1 hr 30 min", "24min", "2 HR.", "45 sec", "3 min", "30 sec.\n"]
    got = _apply(spark, duration_minutes, values)
    assert got == [90.0, 24.0, 5.0, 120.0, 0.67, 1.0, None, None, None, None, 120.0, 0.75, 3.0, None]


def test_rating_literals(spark):
    values = ["G - All Ages", "PG-13 - Teens 13 or older", "PG - Children", "R+ - Mild Nudity", "R - 17+ (violence)",
              "Rx - Adults only", "None", "N/A", None, "pg-13 - lower case"]
    got = _apply(spark, normalize_rating, values)
    assert got == ["G", "PG-13", "PG", "R+", "R-17+", "R-17+", "None", "N/A", None, "PG-13"]


def test_release_year_literals(spark):
    assert _apply(spark, release_year, ["Spring 2014", "N/A", "?", None]) == ["2014", "N/A", "?", None]


def _python_minutes(text):
    """Plain-Python statement of the duration rules, for comparison."""
    if text is None:
        return None
    forms = [
        (r"([0-9]+) hr\. ([0-9]+) min\.", lambda m: int(m[1]) * 60 + int(m[2])),
        (r"([0-9]+) min\. per ep\.", lambda m: int(m[1])),
        (r"([0-9]+) min\.?( .*)?", lambda m: int(m[1])),
        (r"([0-9]+) hr\.?", lambda m: int(m[1]) * 60),
        (r"([0-9]+) sec\.?", lambda m: (int(m[1]) * 200 + 60) // 120 / 100),
    ]
    for pattern, value in forms:
        m = re.fullmatch(pattern, text, flags=re.IGNORECASE | re.DOTALL)
        if m:
            return float(value(m))
    return None


duration_text = st.one_of(
    st.none(),
    st.builds(lambda a, b, form: form.format(a=a, b=b), st.integers(0, 500), st.integers(0, 59),
              st.sampled_from(["{a} hr. {b} min.", "{a} min. per ep.", "{a} min.", "{a} min", "{a} hr.", "{a} hr",
                               "{a} sec.", "{a} sec", "{a} MIN. x", "{a}min", "{a} hr {b} min", "{a} sec. x"])),
    st.text(alphabet="0123456789 hrminsec.perp", max_size=14),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(duration_text, min_size=1, max_size=20))
def test_duration_matches_python_statement(spark, values):
    assert _apply(spark, duration_minutes, values) == [_python_minutes(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="GPRNone-+13 xX", max_size=12)), min_size=1, max_size=20))
def test_rating_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(normalize_rating("v").alias("v"))
    twice = once.select(normalize_rating("v").alias("v"))
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]


def test_strip_is_unicode_aware(spark):
    from catalog_engine.functions.parsers import strip_ws

    got = _apply(spark, strip_ws, ["  a b \n", "\tx", None])
    assert got == ["a b", "x", None]


@pytest.mark.parametrize("text,tokens", [
    ("Sci-Fi Slice of Life N/A 24.0 PG-13 R+", ["sci", "fi", "slice", "life", "24", "pg", "13"]),
    ("café Ōtori_x é", ["café", "ōtori_x"]),
])
def test_tokenize_literals(spark, text, tokens):
    from catalog_engine.operators.text_vectors import tokenize

    df = spark.createDataFrame([(1, text)], "item_id long, description string")
    got = [r.term for r in tokenize(df).orderBy("position").collect()]
    assert got == tokens


def test_means_have_no_upper_limit(spark):
    from catalog_engine.operators.cleaning import group_means

    rows = [(1, 1e9), (1, 10.0), (2, 24.0), (2, 25.5), (3, 3e15), (3, 1.0), (4, None)]
    found = {r.episodes: r["mean"] for r in group_means(spark.createDataFrame(rows, "episodes int, minutes double"), "minutes", "episodes").collect()}
    assert found == {1: 500000005.0, 2: 24.75, 3: 1500000000000000.5}
