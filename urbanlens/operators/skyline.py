"""Rows that no other row of their group beats in several columns at once (the skyline)."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.checkpoints import materialize

# Ship this module's code with the tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Distinct points that are compared with a skyline in one task.
BLOCK = 100_000


def _unbeaten(points: np.ndarray) -> np.ndarray:
    """Indices of the points (lower is better in every column) that no other point beats."""
    order = np.lexsort(points.T[::-1])
    kept = []
    while len(order):
        best = order[0]
        kept.append(best)
        # Equal points don't beat each other, but distinct points are all there are.
        order = order[(points[order] < points[best]).any(1)]
    return np.array(kept, np.int64)


def _reduce(group: str, columns: Sequence[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The skylines of the groups in a partition; only they are held in memory."""
    held: dict = {}
    for batch in batches:
        names = batch.column(group).dictionary_encode()
        points = np.stack([np.asarray(batch.column(c), float) for c in columns], 1)
        codes = np.asarray(names.indices)
        for code, name in enumerate(names.dictionary.to_pylist()):
            new = np.concatenate([held.get(name, points[:0]), points[codes == code]])
            held[name] = new[_unbeaten(new)]
    for name, points in held.items():
        points = np.unique(points, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(points), pa.string()), *map(pa.array, points.T)], [group, *columns])


def _beaten(group: str, columns: Sequence[str], skyline: pa.Table, points: pa.Table) -> pa.Table:
    """How many rows behind ``points`` each skyline point beats."""
    matrix = lambda t: np.stack([np.asarray(t.column(c).combine_chunks(), float) for c in columns], 1)
    best, others, n = matrix(skyline), matrix(points), np.asarray(points.column("n").combine_chunks())
    beats = [int(n[(others >= p).all(1) & (others > p).any(1)].sum()) for p in best]
    return skyline.select([group, *columns]).append_column("beats", pa.array(beats, pa.int64()))


def skyline(rows: DataFrame, group: str, lower: Sequence[str] = (), higher: Sequence[str] = ()) -> DataFrame:
    """(group, columns, beats): the distinct unbeaten value combinations of each group and how many rows they beat.

    A row beats another of its group if it is nowhere worse (``lower`` columns are
    better low, ``higher`` ones high) and somewhere better. Each task first finds the
    skyline of its own rows; only those are brought together per group. All columns
    are numbers without nulls; ``group`` is text without nulls.
    """
    columns = [*lower, *higher]
    signed = lambda c: (F.col(c) if c in lower else -F.col(c)).cast("double").alias(c)
    points = materialize(rows.groupBy(F.col(group), *map(signed, columns)).agg(F.count(F.lit(1)).alias("n")))
    schema = ", ".join([f"{group} string", *(f"{c} double" for c in columns)])
    reduce = partial(_reduce, group, columns)
    local = points.select(group, *columns).mapInArrow(reduce, schema)
    best = materialize(local.repartition(group).mapInArrow(reduce, schema))
    blocks = points.groupBy(group).agg((F.floor(F.count(F.lit(1)) / BLOCK) + 1).alias("_blocks"))
    dealt = points.join(F.broadcast(blocks) if blocks.count() < 100_000 else blocks, group).withColumn(
        "_block", F.pmod(F.xxhash64(*columns), "_blocks")).drop("_blocks")
    every = best.join(blocks, group).withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))).drop("_blocks")
    counted = every.groupBy(group, "_block").cogroup(dealt.groupBy(group, "_block")).applyInArrow(
        partial(_beaten, group, columns), schema + ", beats long")
    found = counted.groupBy(group, *columns).agg(F.sum("beats").alias("beats"))
    return found.select(group, *map(signed, columns), "beats")
