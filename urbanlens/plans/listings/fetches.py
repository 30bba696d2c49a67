"""What the record of page fetches tells: copies to fall back on, and how long ads stay online."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlens.operators.scans import in_ranges, last_before
from urbanlens.plans.listings.pages import REMOVED_STATUS, stored_page
from urbanlens.sources.tables import PAGE_FETCHES, read_table


def fallback_copies(fetches: DataFrame) -> DataFrame:
    """For each failed fetch the latest successful one of the same url before it, and its age in seconds.

    Fetches are ordered by time and id. A url fetched very often spans several tasks.
    """
    order = ["attempted_at", "fetch_id"]
    attempts = in_ranges(fetches.where("url is not null").select("url", *order, "page_id", "status", "body_bytes"), ["url"], order)
    good = F.when(stored_page(), F.struct(*order, "page_id"))
    failed = last_before(attempts, ["url"], order, good).where(~stored_page())
    age = F.floor((F.unix_micros("attempted_at") - F.unix_micros("before.attempted_at")) / 1_000_000)
    return failed.select(
        "fetch_id", "url", "attempted_at", F.col("before.fetch_id").alias("good_fetch_id"),
        F.col("before.page_id").alias("good_page_id"), age.cast("long").alias("age_seconds"))


def page_fallback_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored copy that can stand in for each failed fetch of a rental page."""
    return fallback_copies(read_table(spark, data_dir, PAGE_FETCHES))


def online_times(fetches: DataFrame) -> DataFrame:
    """Share of ads still online after each number of days at which ads were removed (Kaplan-Meier estimate).

    An ad is online from its first successful fetch. It is removed at the first
    answer "not found" or "gone" after the last one; without such an answer it was
    still online when last seen, and counts as at risk up to then.
    """
    at = F.struct("attempted_at", "fetch_id")
    attempts = fetches.where("kind = 'detail' and url is not null").select("url", "status", "body_bytes", at.alias("at"))
    seen = attempts.where(stored_page()).groupBy("url").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    gone = F.min(F.when(F.col("status").isin(*REMOVED_STATUS) & (F.col("at") > F.col("last")), F.col("at")))
    ads = attempts.join(seen, "url").groupBy("url").agg(
        F.first("first.attempted_at").alias("start"), F.first("last.attempted_at").alias("last"), gone.attempted_at.alias("gone"))
    whole_days = F.floor((F.unix_micros(F.coalesce("gone", "last")) - F.unix_micros("start")) / 86_400_000_000).cast("int")
    # One row per number of days, whatever the number of ads.
    days = ads.groupBy(whole_days.alias("days")).agg(F.count(F.lit(1)).alias("left"), F.count("gone").alias("removed"))
    longer = Window.orderBy(F.desc("days"))
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.withColumn("at_risk", F.sum("left").over(longer)).where("removed > 0")
        .select("days", "at_risk", "removed", F.product(1 - F.col("removed") / F.col("at_risk")).over(shorter).alias("online_share"))
    )


def ad_online_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long rental ads stay online."""
    return online_times(read_table(spark, data_dir, PAGE_FETCHES))
