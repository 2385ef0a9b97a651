"""Touched-row updates, previews, appends by column name and JDBC round trips on small made-up tables."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from catalog_engine.operators.cleaning import update_touched
from catalog_engine.plans.reports import preview
from catalog_engine.sources.sinks import append_rows, create_table_as, read_database, write_database


def test_update_touched(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, 5)], "item_id long, episodes int")
    touched = spark.createDataFrame([(2,), (3,), (2,)], "item_id long")
    got = sorted(tuple(r) for r in update_touched(df, touched, "item_id",
                                                  {"episodes": F.coalesce("episodes", F.lit(1))}).collect())
    assert got == [(1, None), (2, 1), (3, 5)]


def test_preview(spark):
    df = spark.range(100).withColumn("v", F.col("id") % 7)
    assert [r.id for r in preview(df, [F.desc("v"), "id"], 3).collect()] == [6, 13, 20]


def test_append_by_column_name(spark, tmp_path):
    target = str(tmp_path / "titles")
    create_table_as(spark.createDataFrame([(1, "a", 3)], "item_id long, name string, episodes int"), target)
    # The arriving row has columns in another order and lacks one; it is aligned by name.
    arriving = spark.createDataFrame([("Dream", 13000)], "name string, item_id long")
    append_rows(arriving, target, key=["item_id"])
    append_rows(arriving, target, key=["item_id"])
    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert got == [(1, "a", 3), (13000, "Dream", None)]


def test_jdbc_round_trip(spark):
    url = f"jdbc:derby:memory:catalog{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = spark.createDataFrame([(1, "a", 2.5), (2, None, None)], "item_id int, name string, score double")
    write_database(rows, url, "titles", props)
    # Spark creates the table with quoted lower-case column names.
    back = read_database(spark, url, 'SELECT "item_id", "name", "score" FROM titles', props)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a", 2.5), (2, None, None)]
    parallel = read_database(spark, url, 'SELECT "item_id", "name" FROM titles', props, partition_column="item_id",
                             lower=1, upper=3, num_partitions=2)
    assert parallel.count() == 2



def test_csv_keeps_texts_that_look_like_the_null_marker(spark, tmp_path):
    from catalog_engine.sources.sinks import export_csv, read_csv

    texts = ["\\N", "\\\\N", "\\", "", None, "a\\Nb", 'say "hi",\nthen \\', " x "]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    export_csv(frame, str(tmp_path / "csv"))
    assert {r.id: r.text for r in read_csv(spark, str(tmp_path / "csv"), frame.schema).collect()} == dict(enumerate(texts))
