"""Price history per ad over ordered sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from urbanlens.functions.text import utc_date
from urbanlens.operators.scans import in_ranges, last_before, running_count


def price_periods(sightings: DataFrame) -> DataFrame:
    """Each longest run of sightings of an ad with the same price, and how much the price moved to it.

    ``sightings`` has ``ad``, ``seen_at``, ``sighting_id`` and ``price``; rows without
    one of ad, time and positive price are dropped. An ad seen very often spans
    several tasks.
    """
    order = ["seen_at", "sighting_id", "price"]
    usable = sightings.select("ad", *order).where("ad is not null and seen_at is not null and price > 0")
    rows = last_before(in_ranges(usable, ["ad"], order), ["ad"], order, F.col("price"))
    changed = F.col("before").isNull() | (F.col("before") != F.col("price"))
    local = isinstance(sightings.schema["seen_at"].dataType, TimestampNTZType)
    day = F.to_date("seen_at") if local else utc_date(F.col("seen_at"))
    return (
        running_count(rows, ["ad"], order, changed, "period").groupBy("ad", "period")
        .agg(F.max("price").alias("price"), F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(F.lit(1)).alias("sightings"),
             F.max(F.when(changed, F.col("before"))).alias("_before"))
        .select("ad", "period", "price", "first_day", "last_day", "sightings", (100 * (F.col("price") / F.col("_before") - 1)).alias("change_pct"))
    )
