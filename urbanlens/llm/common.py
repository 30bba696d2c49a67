"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.checkpoints import materialize, shared_folder

__all__ = ["finite_vectors", "materialize", "matrix", "read_table", "shared_folder", "slices", "small_batches", "text_key", "whole_groups"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so few texts at a time become Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices of a batch whose sizes sum to about ``most`` (one row at least)."""
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def text_key(column: str = "text") -> F.Column:
    """64-bit content key of a text; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(column), F.lit("")))


def finite_vectors(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is given and holds finite numbers only."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col(column).isNotNull() & ~bad)


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """List column as double rows of ``width`` numbers; shorter lists are padded with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = np.zeros((len(lists), width))
    sizes = np.diff(np.asarray(lists.offsets))
    values[np.arange(width) < sizes[:, None]] = np.asarray(lists.flatten())
    return values


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int) -> Iterator[pa.Table]:
    """Sorted batches cut anew, so that no value of ``column`` is divided: of ``rows`` rows or as many more as the last group takes."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        values = np.asarray(held.column(column))
        borders, start = np.flatnonzero(values[1:] != values[:-1]) + 1, 0
        while (at := np.searchsorted(borders, start + rows)) < len(borders):
            yield held.slice(start, int(borders[at]) - start).combine_chunks()
            start = int(borders[at])
        held = held.slice(start)
    if held is not None and held.num_rows:
        yield held.combine_chunks()
