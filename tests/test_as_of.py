"""As-of join: borders, gaps and events before the first version, however time is cut."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from catalog_engine.operators.as_of import as_of_join

START = datetime(2024, 1, 1)


@pytest.mark.parametrize("span_days", [1, 28, 1000])
def test_equals_a_plain_search(spark, span_days):
    rng = random.Random(span_days)
    day = lambda n: START + timedelta(days=n)
    versions = []
    for key in range(4):
        borders = sorted(rng.sample(range(5, 200), 6))
        versions += [(key, v, day(a), day(b)) for v, (a, b) in enumerate(zip(borders, borders[1:]), 1) if v != 3]
        versions.append((key, 9, day(borders[-1]), None if key % 2 else day(400)))
    events = [(i, min(rng.randrange(9), 4), day(rng.randrange(250))) for i in range(400)]
    found = as_of_join(spark.createDataFrame(events, "event long, key long, at timestamp"),
                       spark.createDataFrame(versions, "key long, version int, since timestamp, until timestamp"), "key", "at", "since", "until", span_days)
    expected = {(event, next((v for k, v, a, b in versions if k == key and a <= at and (b is None or at < b)), None)) for event, key, at in events}
    rows = found.select("event", "version").collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(events)
    assert found.filter("false").columns == ["event", "key", "at", "version", "since", "until"]
