"""As-of join: what held at the time of an event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_DAYS = 28


def as_of_join(events: DataFrame, versions: DataFrame, key: str, at: str, begins: str, ends: str, span_days: int = SPAN_DAYS) -> DataFrame:
    """Every event with the version of its key that was in force: ``begins`` <= ``at`` < ``ends``, or ``ends`` is NULL.

    Versions of a key must not overlap.  Events before the first version keep their row,
    with NULLs.  Both sides also meet by span of time, so the events of a very common key
    are dealt to as many tasks as there are spans, and a key with very many versions
    compares an event only with those of its span.
    """
    span = lambda time: F.floor(F.unix_timestamp(time) / (86_400 * span_days))
    last = events.agg(F.max(at)).first()[0]
    if last is None:
        versions, last = versions.limit(0), 0
    end: Column = F.lit(last).cast("timestamp")
    spanned = versions.filter(F.col(begins) <= end).withColumn("_span", F.explode(F.sequence(
        span(F.col(begins)), span(F.greatest(F.col(begins), F.least(F.coalesce(ends, end), end))))))
    return (events.withColumn("_span", span(F.col(at))).alias("e").join(
        spanned.alias("v"), (F.col(f"e.{key}") == F.col(f"v.{key}")) & (F.col("e._span") == F.col("v._span"))
        & (F.col(f"v.{begins}") <= F.col(f"e.{at}")) & (F.col(f"v.{ends}").isNull() | (F.col(f"e.{at}") < F.col(f"v.{ends}"))), "left")
        .select("e.*", *[F.col(f"v.{c}") for c in versions.columns if c != key]).drop("_span"))
