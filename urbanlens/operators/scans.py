"""Running values over ordered rows, also where one key has a third of all rows.

A window over a key puts all its rows in one task. Here the rows are dealt out by
ranges of (key, order), so a key with very many rows spans several tasks. Each task
works out its own rows; what comes before them is carried over from one row per key
and earlier range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.checkpoints import materialize

PART = "_part"
_EARLIER = (Window.unboundedPreceding, -1)


def in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """The rows dealt to ranges of (keys, order), written once, with the range in ``_part``. Keys must not be null."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *keys, *order).withColumn(PART, F.spark_partition_id()))


def last_before(ranged: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column) -> DataFrame:
    """Add ``before``: ``value`` of the latest earlier row of the same keys where it isn't null."""
    rows = ranged.withColumn("_value", value)
    borders = rows.where("_value is not null").groupBy(PART, *keys).agg(F.max_by("_value", F.struct(*order)).alias("_last"))
    # Ranges without a value still need a row, which takes over what came before.
    borders = rows.select(PART, *keys).distinct().join(borders, [PART, *keys], "left")
    carried = borders.select(PART, *keys, F.last("_last", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(PART).rowsBetween(*_EARLIER)).alias("_carried"))
    inside = Window.partitionBy(PART, *keys).orderBy(*order).rowsBetween(*_EARLIER)
    return (
        rows.withColumn("_inside", F.last("_value", ignorenulls=True).over(inside)).join(carried, [PART, *keys])
        .withColumn("before", F.coalesce("_inside", "_carried")).drop("_value", "_inside", "_carried")
    )


def running_count(ranged: DataFrame, keys: Sequence[str], order: Sequence[str], condition: Column, name: str) -> DataFrame:
    """Add ``name``: how many rows of the same keys, up to and with this one, fulfil ``condition``."""
    rows = ranged.withColumn("_hit", condition.cast("long"))
    carried = rows.groupBy(PART, *keys).agg(F.sum("_hit").alias("_hits")).select(PART, *keys, F.coalesce(F.sum("_hits").over(
        Window.partitionBy(*keys).orderBy(PART).rowsBetween(*_EARLIER)), F.lit(0)).alias("_carried"))
    inside = Window.partitionBy(PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_inside", F.sum("_hit").over(inside)).join(carried, [PART, *keys])
        .withColumn(name, F.col("_inside") + F.col("_carried")).drop("_hit", "_inside", "_carried")
    )
