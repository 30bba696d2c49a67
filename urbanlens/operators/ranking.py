"""Ranking, top-k and group selection over aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.operators.ordered import row_numbers


def order_columns(metric: str, key: str | Sequence[str], descending: bool) -> list[Column]:
    """Sort by ``metric`` (nulls last in both directions), ties by key ascending."""
    keys = [key] if isinstance(key, str) else list(key)
    m = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    return [m, *[F.col(k).asc_nulls_last() for k in keys]]


def rank_by(
    df: DataFrame,
    metric: str,
    key: str | Sequence[str],
    descending: bool = True,
    k: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ordered by ``metric`` with a 1-based ``rank``; only the first ``k`` if given.

    With ``k`` the selection is a distributed top-k (each task keeps its best k
    rows) and the k rows are numbered together. Without ``k`` every row is
    numbered by a distributed range numbering, so no task holds all the keys.
    ``df`` is expected to be aggregated already, one row per key.
    """
    order = order_columns(metric, key, descending)
    if k is None:
        return row_numbers(df, order, rank_col).orderBy(rank_col)
    picked = df.orderBy(*order).limit(k)
    return picked.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def first_keys(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` smallest distinct non-null values of ``key``."""
    return df.where(F.col(key).isNotNull()).select(key).distinct().orderBy(key).limit(k)


def top_groups(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null keys (ties by key), with their row counts."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col(key).asc()).limit(k)


def keep_groups(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is among ``groups``.

    ``groups`` comes from a top-k or first-k selection, so its size is bounded
    by k and broadcasting it is safe.
    """
    return df.join(F.broadcast(groups.select(key)), key, "left_semi")


def both_ends(
    df: DataFrame, metric: str, key: str, k: int, low: str = "cheap", high: str = "expensive"
) -> DataFrame:
    """The ``k`` lowest rows ascending, then the ``k`` highest descending, with ``side``.

    With fewer than 2k rows a key can appear on both sides.
    """
    bottom = rank_by(df, metric, key, descending=False, k=k).withColumn("side", F.lit(low))
    top = rank_by(df, metric, key, descending=True, k=k).withColumn("side", F.lit(high))
    return bottom.unionByName(top)


def top_k_with_others(counts: DataFrame, key: str, k: int, others: str = "Others") -> DataFrame:
    """The ``k`` largest counts (ties by key) ranked 1..k, then an ``others`` row.

    The ``others`` row (rank k + 1) holds the sum of all remaining counts and is
    present even when 0. ``counts`` has one row per key and a ``count``.
    """
    top = rank_by(counts, "count", key, k=k).select(F.col("rank").cast("int"), key, "count")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("_all"))
    shown = top.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("_shown"))
    rest = total.unionByName(shown, allowMissingColumns=True).agg(
        (F.coalesce(F.first("_all", ignorenulls=True), F.lit(0))
         - F.coalesce(F.first("_shown", ignorenulls=True), F.lit(0))).cast("bigint").alias("count")
    )
    return top.unionByName(
        rest.select(F.lit(k + 1).alias("rank"), F.lit(others).alias(key), "count")
    )


def append_batches(*frames: DataFrame) -> DataFrame:
    """Union of record batches by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
