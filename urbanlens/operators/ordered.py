"""Order statistics that stay distributed when one group holds most of the rows.

Exact quantiles, box statistics and cumulative positions all need each value's
position in its group's sorted order. A window partitioned by the group would
put a hot group (say a third of all rows) in one task, so positions are found
with a distributed prefix sum instead:

1. pre-aggregate to one row per distinct (group, value) with its row count
   (map-side combine; a value repeated a billion times becomes one row);
2. range-partition those rows by (group, value), so a big group spans many
   tasks, and number each range partition with ``spark_partition_id``;
3. sum the counts per (partition, group) - at most partitions + groups rows -
   and turn them into offsets with a small window;
4. add each row's running count inside its range partition to its offset.

Steps 3 and 4 need the same columns and read the same range exchange, which Spark plans once and reuses
(exchange reuse is on by default; when it is switched off the numbered table is
checkpointed to the cluster's checkpoint folder instead). The partition count
is given explicitly so adaptive execution does not coalesce the range
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.checkpoints import materialize

W = "_w"  # rows per distinct value
BEFORE = "_before"  # rows of the same group that sort before this value
N = "_n"  # rows of the group


def _exchange_reuse(df: DataFrame) -> bool:
    return df.sparkSession.conf.get("spark.sql.exchange.reuse", "true").lower() == "true"


def _range_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def weighted_values(
    df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """One row per distinct non-null (keys, value) with its row count ``_w``.

    Rows with a null key are dropped: a null key forms no group. ``weight`` names
    a column of row counts where ``df`` is pre-aggregated.
    """
    cond = F.col(value).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    return df.where(cond).groupBy(*keys, value).agg(rows.alias(W))


def with_positions(
    weighted: DataFrame,
    keys: Sequence[str],
    value: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_before`` (rows of the group sorting before this value) and ``_n``.

    ``weighted`` has one row per distinct (keys, value) and a count ``_w``;
    keys must be non-null.
    """
    n_parts = partitions or _range_partitions(weighted)
    ranged = weighted.repartitionByRange(n_parts, *keys, value).withColumn(
        "_part", F.spark_partition_id()
    )
    if not _exchange_reuse(weighted):
        # Both reads below must see one numbering of the range partitions.
        # Without exchange reuse, materialise it once in the checkpoint folder.
        ranged = materialize(ranged)
    per_part = ranged.groupBy("_part", *keys).agg(F.sum(W).alias("_part_w"))
    by_key = Window.partitionBy(*keys)
    offsets = per_part.select(
        "_part",
        *keys,
        F.coalesce(
            F.sum("_part_w").over(
                by_key.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_part_w").over(by_key).alias(N),
    )
    inside = Window.partitionBy("_part", *keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("_local", F.coalesce(F.sum(W).over(inside), F.lit(0)))
    return (
        local.join(offsets, ["_part", *keys])
        .withColumn(BEFORE, F.col("_local") + F.col("_offset"))
        .drop("_part", "_local", "_offset")
    )


def row_numbers(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name``: each row's position in the total order ``order``.

    ``order`` must order the rows totally (end it with a unique key). The rows
    are range-partitioned by ``order``, numbered inside each range partition and
    shifted by the row count of the earlier partitions. The offsets table has
    one row per range partition, so its size is bounded by the partition count
    whatever the input size, and no task sees more than its own range.
    """
    n_parts = partitions or _range_partitions(df)
    # Both reads below must see one numbering of the range partitions. They need
    # different columns, so Spark would sample and deal out each one by itself.
    ranged = materialize(df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    inside = Window.partitionBy("_part").orderBy(*order)
    return (
        ranged.withColumn("_local", F.row_number().over(inside))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation between ``a`` and ``b`` as NumPy computes it."""
    return F.when(t >= 0.5, b - (b - a) * (1 - t)).otherwise(a + (b - a) * t)


def _covers(position: Column) -> Column:
    return (F.col(BEFORE) <= position) & (position < F.col(BEFORE) + F.col(W))


def quantiles_from_positions(
    positioned: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float]
) -> DataFrame:
    """Exact, linearly interpolated quantiles from :func:`with_positions` output.

    Returns keys, ``n`` and one column per entry of ``probs``.
    """
    cols = []
    keep = F.lit(False)
    for name, p in probs.items():
        h = (F.col(N) - 1) * F.lit(float(p))
        lo = F.floor(h)
        hi = F.ceil(h)
        cols.append((name, lo, hi))
        keep = keep | _covers(lo) | _covers(hi)
    picked = positioned.where(keep)
    aggs = [F.first(N).alias("n")]
    for name, lo, hi in cols:
        aggs.append(F.max(F.when(_covers(lo), F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(_covers(hi), F.col(value))).alias(f"_{name}_hi"))
    grouped = picked.groupBy(*keys).agg(*aggs)
    out = [*keys, F.col("n").cast("bigint").alias("n")]
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(float(p))
        t = h - F.floor(h)
        out.append(lerp(F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), t).alias(name))
    return grouped.select(*out)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles of non-null ``value`` per group of ``keys`` (null keys dropped).

    Quantiles interpolate linearly between order statistics, as NumPy's default
    method does. Groups with no value are absent. ``keys`` may be empty.
    ``weight`` names a column of row counts where ``df`` is pre-aggregated.
    """
    weighted = weighted_values(df, keys, value, weight)
    return quantiles_from_positions(with_positions(weighted, keys, value), keys, value, probs)


BOX_COLUMNS = ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]


def box_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Box-plot statistics of non-null ``value`` per group.

    Quartiles interpolate linearly; whiskers reach the furthest values within
    1.5 IQR of the box but never inside it; ``n_outliers`` counts values beyond
    the whiskers.
    """
    weighted = weighted_values(df, keys, value)
    q = quantiles_from_positions(
        with_positions(weighted, keys, value), keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        *keys,
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q1") - 1.5 * iqr).alias("_lo_fence"),
        (F.col("q3") + 1.5 * iqr).alias("_hi_fence"),
    )
    # A value below the lower whisker is below the lower fence, and likewise
    # above, so one pass over the fenced values gives whiskers and outliers;
    # the quartiles ride along so the quantile plan is evaluated once.
    v = F.col(value)
    lo_fence, hi_fence = F.col("_lo_fence"), F.col("_hi_fence")
    spread = (
        weighted.join(fences, list(keys))
        .groupBy(*keys)
        .agg(
            F.first("n").alias("n"),
            F.first("q1").alias("q1"),
            F.first("median").alias("median"),
            F.first("q3").alias("q3"),
            F.min(F.when(v >= lo_fence, v)).alias("_wlo"),
            F.max(F.when(v <= hi_fence, v)).alias("_whi"),
            F.sum(F.when((v < lo_fence) | (v > hi_fence), F.col(W)).otherwise(0)).alias(
                "n_outliers"
            ),
        )
    )
    return spread.select(
        *keys,
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.coalesce("_wlo", "q1"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.coalesce("_whi", "q3"), F.col("q3")).alias("whisker_hi"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    )


def cumulative_percent(df: DataFrame, value: str, chunk_rows: int = 100_000) -> DataFrame:
    """Each non-null value with ``cum_pct`` = i / n * 100, i its 1-based sorted position.

    Equal values get distinct consecutive positions, so the result is a multiset
    of (value, cum_pct) with one row per input row. Positions come from the
    prefix sum over distinct values; each value's rows are then re-created in
    chunks of at most ``chunk_rows`` that are spread over tasks, so a value held
    by a third of all rows does not land in one task.
    """
    weighted = weighted_values(df, [], value)
    positioned = with_positions(weighted, [], value)
    n_chunks = F.ceil(F.col(W) / F.lit(chunk_rows)).cast("int")
    chunks = positioned.select(
        value,
        BEFORE,
        N,
        W,
        F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("_chunk"),
    )
    start = F.col("_chunk") * F.lit(chunk_rows) + 1
    end = F.least(start + F.lit(chunk_rows - 1), F.col(W))
    spread = chunks.repartition(_range_partitions(df))
    rows = spread.select(value, BEFORE, N, F.explode(F.sequence(start, end)).alias("_i"))
    return rows.select(
        F.col(value),
        ((F.col(BEFORE) + F.col("_i")) / F.col(N) * 100.0).alias("cum_pct"),
    )
