"""Small tables that the tests of this folder build."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A documents table of the given texts, numbered from 0; repeated rows and a clashing column on request."""

    def build(texts, extra=None):
        rows = [(i, text, "en", "src", None if text is None else len(text)) for i, text in enumerate(texts)]
        frame = spark.createDataFrame(rows, DOCUMENT)
        if extra:
            for name in extra:
                frame = frame.selectExpr("*", f"'other' AS {name}")
        return frame.repartition(3) if rows else frame

    return build
