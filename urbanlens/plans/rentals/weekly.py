"""Different ads per district over any span of weeks, from stored weekly sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlens.functions.text import nonempty, utc_date
from urbanlens.sources.tables import CARD_FETCHES, LISTING_ROWS, read_table

#: Base-2 logarithm of a sketch's buckets: a standard error of 0.7 % at 16 KB a sketch.
SKETCH_SIZE = 14


def weekly_sketches(listings: DataFrame, fetches: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """(district, week, sketch): a distinct-count sketch of the ad urls seen per district and week, named by its Monday.

    Sketches of new weeks can be appended to a stored table; sums of counts could not be.
    """
    seen = listings.where(F.col("district").isNotNull() & nonempty(F.col("url")).isNotNull()).select("row_id", "district", "url").join(
        fetches.select("row_id", "fetched_at"), "row_id")
    week = F.trunc(utc_date(F.col("fetched_at")), "week")
    return seen.groupBy("district", week.alias("week")).agg(F.hll_sketch_agg("url", F.lit(size)).alias("sketch")).where("week is not null")


def ads_by_span(weeks: DataFrame) -> DataFrame:
    """Estimated number of different ads for every span between two weeks in which a district has ads."""
    starts = weeks.select("district", F.col("week").alias("from_week"))
    spans = starts.join(weeks, "district").where("week >= from_week")
    running = Window.partitionBy("district", "from_week").orderBy("week")
    return spans.select("district", "from_week", F.col("week").alias("to_week"), F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running)).alias("ads"))


def ads_by_week_span_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of different ads per district over any span of weeks."""
    return ads_by_span(weekly_sketches(read_table(spark, data_dir, LISTING_ROWS), read_table(spark, data_dir, CARD_FETCHES)))
