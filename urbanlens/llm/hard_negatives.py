"""Hard negatives from embeddings, found exactly behind bounds from segment summaries.

For each anchor: its nearest vectors of the same label are the positives; for each
positive, the vectors of other labels that score just below it are the hard
negatives. A score is the inner product of vectors rounded down to steps of 1/256,
so it is an integer and ties are real.

Of each vector segment the mean and the deviation are kept. The product of two
segments lies within the product of their deviations around the product of their
means. Summed over few, then over more and shorter segments, these bounds tell
which vectors can't be among the best of any anchor, before exact products are taken.

Anchors and vectors are dealt to blocks of about ``BLOCK`` rows. A task compares one
block of anchors with one block of vectors and returns the few best of each anchor,
so no task and no machine holds all of either.

Vectors that are null, or hold null or non-finite components, take no part, nor do
rows without a label or an id, and vectors longer than ``LONGEST``, whose scores
would not fit 64 bits. A shorter vector counts as padded with zeros. Of rows that
repeat an id, the smallest by label and components counts. An empty table gives none.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.llm.common import finite_vectors, materialize, matrix

STEPS = 256
POSITIVES, NEGATIVES = 5, 3
#: Bounds on a negative's score, in percent of the positive's.
BAND = (50, 95)
#: Segments per vector at each level of the filter.
SEGMENTS = (8, 32)
BLOCK = 1 << 14
LONGEST = 2.0**31 / STEPS
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 512, 4096


class Vectors:
    """Rounded vectors in the order of their ids, with segment summaries."""

    def __init__(self, table: pa.Table, width: int):
        ids, labels = (np.asarray(table.column(c).combine_chunks()) for c in ("vec_id", "label"))
        values = np.floor(matrix(table.column("vector"), width) * STEPS)
        order = np.argsort(ids, kind="stable")
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort((*values.T[::-1], labels, ids))
            order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
        self.order, self.ids, self.labels, self.values = order, ids[order], labels[order], values[order]
        self.length = float(np.sqrt((self.values**2).sum(1).max(initial=0)))
        self.summaries = []
        for parts in SEGMENTS:
            segments = self.values.reshape(len(self.ids), parts, width // parts)
            mean = segments.mean(2, keepdims=True)
            deviation = np.sqrt(((segments - mean) ** 2).sum(2))
            self.summaries.append(((mean[..., 0] * np.sqrt(width // parts)).astype(np.float32), deviation.astype(np.float32)))


def _products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products of integers, in the cheapest type that holds every partial sum."""
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def _possible(anchors: Vectors, rows: Vectors, a: np.ndarray, r: np.ndarray, least: np.ndarray, most: np.ndarray):
    """Which of the anchors ``a`` and rows ``r`` can still have a score between ``least`` and ``most``."""
    slack = 1 + anchors.length * rows.length * 1e-5
    for (mean, deviation), (means, deviations) in zip(anchors.summaries, rows.summaries):
        centre, reach = mean[a] @ means[r].T, deviation[a] @ deviations[r].T + np.float32(slack)
        alive = (centre + reach >= least[a, None]) & (centre - reach <= most[a, None])
        a, r = a[alive.any(1)], r[alive.any(0)]
    return a, r


def best_rows(anchors: Vectors, rows: Vectors, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> tuple[np.ndarray, ...]:
    """(anchor, band, row, score) of the ``k`` best rows for every anchor and band of scores [low, high]."""
    found = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    least = low.copy()
    for start in range(0, len(rows.ids), _ROWS_AT_ONCE):
        parts = [found]
        for first in range(0, len(anchors.ids), _ANCHORS_AT_ONCE):
            a = np.arange(first, min(first + _ANCHORS_AT_ONCE, len(anchors.ids)))
            r = np.arange(start, min(start + _ROWS_AT_ONCE, len(rows.ids)))
            a, r = _possible(anchors, rows, a, r, least.min(1), high.max(1))
            if not len(a) or not len(r):
                continue
            scores = _products(anchors.values[a], rows.values[r], anchors.length * rows.length)
            allowed = ((anchors.labels[a, None] == rows.labels[r]) == same_label) & (anchors.ids[a, None] != rows.ids[r])
            for band in range(low.shape[1]):
                hits = allowed & (scores >= least[a, band, None]) & (scores <= high[a, band, None])
                if len(r) > k and hits.sum() > 4 * k * len(a):
                    inside = np.where(hits, scores, np.iinfo(np.int64).min)
                    hits &= scores >= np.partition(inside, -k, axis=1)[:, -k, None]
                i, j = np.nonzero(hits)
                parts.append((a[i], np.full(len(i), band), r[j], scores[i, j].astype(np.int64)))
        found = tuple(np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((found[2], -found[3], found[1], found[0]))
        anchor, band, _, score = found = tuple(x[order] for x in found)
        group = anchor * low.shape[1] + band
        place = np.arange(len(group)) - np.searchsorted(group, group)
        found = tuple(x[place < k] for x in found)
        # Later rows have larger ids, so they must score higher to come before the last one.
        full = place == k - 1
        least[anchor[full], band[full]] = score[full] + 1
    return found


def _compare(k: int, width: int, anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """Best rows of one block for one block of anchors; anchors with positives ask for negatives."""
    own, others = Vectors(anchors, width), Vectors(rows, width)
    negatives = "scores" in anchors.column_names
    if negatives:
        scores = [anchors.column("scores")[i].as_py() for i in own.order.tolist()]
        low, high = np.full((len(scores), POSITIVES), np.inf), np.full((len(scores), POSITIVES), -np.inf)
        for i, values in enumerate(scores):
            for band, p in enumerate(values):
                low[i, band], high[i, band] = -(-BAND[0] * p // 100), BAND[1] * p // 100
    else:
        low, high = np.full((len(own.ids), 1), -np.inf), np.full((len(own.ids), 1), np.inf)
    anchor, band, row, score = best_rows(own, others, low, high, not negatives, k)
    return pa.table({"anchor_id": own.ids[anchor], "band": band.astype(np.int32), "vec_id": others.ids[row], "score": score})


def _against_all(anchors: DataFrame, vectors: DataFrame, blocks: tuple[int, int], width: int, k: int) -> DataFrame:
    """(anchor_id, band, vec_id, score, rank): the ``k`` best vectors for every anchor and band."""
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", deal(blocks[0]).alias("a"), every(blocks[1]).alias("b"))
    right = vectors.toDF(*vectors.columns).select("*", deal(blocks[1]).alias("b"), every(blocks[0]).alias("a"))
    best = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(
        partial(_compare, k, width), "anchor_id long, band int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: F.Column, vector: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among ``vectors``.

    ``vectors`` has ``vec_id``, ``label`` and the column named by ``vector``. Higher
    scores come first, ties by smaller id. Pairs without a hard negative have no row.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usable = materialize(
        finite_vectors(vectors.where("vec_id is not null and label is not null")
                       .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col(vector).alias("vector")), "vector")
        .where(length < LONGEST).withColumn("anchor", is_anchor))
    total, asking, longest = usable.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("vector"))).first()
    width = -(-max(longest or 1, 1) // SEGMENTS[-1]) * SEGMENTS[-1]
    blocks = asking // BLOCK + 1, total // BLOCK + 1
    anchors, everything = usable.where("anchor").drop("anchor"), usable.drop("anchor")
    positives = materialize(_against_all(anchors, everything, blocks, width, POSITIVES))
    scores = positives.groupBy("anchor_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x.score).alias("scores"))
    negatives = _against_all(
        anchors.join(scores, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), everything, blocks, width, NEGATIVES)
    return positives.select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("band")
    ).join(negatives.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}), ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives(spark, data_dir: str) -> DataFrame:
    """Hard negatives of every 50th vector against all vectors; every seventh label is moved on first, as label noise."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)
