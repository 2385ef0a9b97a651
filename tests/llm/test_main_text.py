"""Main text extraction on pages of other layouts than the stored ones, and on all stored pages."""

from __future__ import annotations

import re
from html import unescape

import pytest

from catalog_engine.llm.main_text import extract_main_text, grow_tree, labelled_blocks, main_text, page_texts, predict

LONG = "The committee met again on Tuesday and decided, after a long debate, to repair the old bridge before winter."

PAGES = {
    "article among boilerplate": (
        f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=x>Home</a></nav><article><h1>Bridge</h1>"
        f"<p>{LONG}<p>Yes &amp;\n <b>no</b>.<aside>Our newsletter comes weekly and tells you everything that happened</aside>"
        f"<div class='comments'><p>{LONG}</p></div></article><footer>&copy; Us</footer>",
        f"Bridge\n\n{LONG}\n\nYes & no."),
    "plain containers": (
        f"<body class='has-sidebar'><div id=menu><a>A</a> <a>B</a></div><div><h2>Bridge news</h2><p>{LONG}</p><p>{LONG}</p></div>"
        f"<div class=sidebar><p>{LONG}</p></div><script>var a='<p>x</p>'</script><form>{LONG}</form>",
        f"Bridge news\n\n{LONG}\n\n{LONG}"),
    "no text": ("<ul><li><a>one link</a><li><a>two links</a></ul>", ""),
    "empty": ("", ""), "null": (None, ""), "cut off in a tag": (f"<article><p>{LONG}</p><p <a href='", LONG),
}


def test_layouts(spark):
    rows = [(i, None, html) for i, (html, _) in enumerate(PAGES.values())] * 2
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "0 AS text")
    found = extract_main_text(frame).collect()
    assert len(found) == len(rows)
    for row in found:
        name, (_, expected) = list(PAGES.items())[row.page_id]
        assert (row.text, row.n_chars) == (expected, len(expected)), name


def test_very_long_page():
    tree = grow_tree(*labelled_blocks())
    assert main_text("<article>" + f"<p>{LONG}" * 20_000, tree).count("\n\n") == 19_999
    assert main_text("<b>" * 50_000 + f"<article>{LONG}", tree) == LONG


def test_formulas_stay_in_their_sentence():
    formula = "<math><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation>\\TeX</annotation></math>"
    assert main_text(f"<article><p>{LONG} {formula} holds.</p></article>", grow_tree(*labelled_blocks())) == f"{LONG} E=m holds."


@pytest.mark.parametrize("left_out", range(5))
def test_held_out_accuracy(left_out):
    features, labels = labelled_blocks()
    fold = (features.sum(axis=1).astype(int) % 5) == left_out
    tree = grow_tree(features[~fold], labels[~fold])
    assert sum(predict(tree, row) == bool(label) for row, label in zip(features[fold], labels[fold])) >= 0.7 * fold.sum()


def test_stored_articles_come_back_whole(spark, data_root):
    html = {r.page_id: r.html for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()}
    for row in page_texts(spark, f"{data_root}/sf0.01").collect():
        article = re.search(r"(?s)<article>(.*)</article>", html[row.page_id])[1]
        blocks = [" ".join(unescape(re.sub(r"<br>|</?b>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert row.text == "\n\n".join(filter(None, blocks))


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
