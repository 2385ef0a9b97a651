"""Arrow helpers shared by the operators: bounded slices of batches, and words as codes into a batch dictionary."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.session import work_dir

SLICE_BYTES = 8 << 20
BROADCAST_IDS = 4_000_000
# Shuffle files go as soon as a query ends, instead of when the session notices that nothing refers to them any more.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Run what stands within a ``with`` block under other session settings."""
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stored(frame: DataFrame, job: str, settings: dict[str, str] | None = None) -> DataFrame:
    """The frame written to the job's part of the working folder, under the given session settings, and read back."""
    spark = frame.sparkSession
    path = f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"
    with session_settings(spark, FREE_SHUFFLES | (settings or {})):
        frame.write.parquet(path)
    return spark.read.parquet(path)


class Scratch:
    """Stores tables that only the steps within a ``with`` block need, and removes them at its end."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.job, self.made = spark, f"{job}/{uuid.uuid4().hex}", False

    def __call__(self, frame: DataFrame) -> DataFrame:
        self.made = True
        return stored(frame, self.job)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        if self.made:  # the folder is named after a number drawn above, so it holds nothing else
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work_dir(self.spark)}/{self.job}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def sized(ids: DataFrame) -> DataFrame:
    """Ids to join with, sent to every task if they are few enough; a join with more of them is a shuffle."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among the ids, a single column."""
    dropped = ids.toDF("_dropped")
    return documents.join(sized(dropped), documents["doc_id"] == dropped["_dropped"], "left_anti")


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most ``max_bytes`` of text, or one longer row.

    What an operator builds per slice is then bounded by the longest text, not by
    how many rows a batch holds.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The text column, with null texts as empty ones."""
    return pc.fill_null(batch.column(column), "")


def encode_words(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of all rows as codes, where each row's codes start, and the distinct words behind the codes."""
    starts = lists.offsets.to_numpy()
    words = lists.flatten().dictionary_encode()
    return words.indices.to_numpy(zero_copy_only=False), starts - starts[0], words.dictionary


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... for every (start, length), one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return np.zeros(0, dtype=np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)


def matrix(lists: pa.ListArray, dtype: type) -> np.ndarray:
    """Rows of numbers as a matrix; shorter rows are filled up with zeros."""
    starts = lists.offsets.to_numpy()
    lengths = np.diff(starts)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    out = np.zeros((len(lists), lengths.max(initial=0)), dtype)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Batches of rows sorted by ``keys``, recut so that no group is split, and where each group starts and ends."""
    held: list[pa.RecordBatch] = []

    def cut(last: bool) -> tuple[pa.Table, np.ndarray] | None:
        nonlocal held
        rows = pa.Table.from_batches(held).combine_chunks()
        new = np.zeros(max(0, rows.num_rows - 1), dtype=bool)
        for key in keys:
            values = rows.column(key).to_numpy()
            new |= values[1:] != values[:-1]
        bounds = np.concatenate([[0], np.flatnonzero(new) + 1, [rows.num_rows] * last]).astype(np.int64)
        held = [] if last else rows.slice(int(bounds[-1])).to_batches()
        return (rows.slice(0, int(bounds[-1])), bounds) if len(bounds) > 1 else None

    waiting = left = 0
    for batch in batches:
        held.append(batch)
        waiting += batch.num_rows
        if waiting >= 2 * left:  # so a long group is copied few times
            found = cut(last=False)
            waiting = left = sum(b.num_rows for b in held)
            if found:
                yield found
    if waiting:
        yield cut(last=True)
