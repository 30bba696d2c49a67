"""Listings together with the time their card was fetched: the ad register and the age of postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.text import dated_posting, nonempty, plain_decimal, utc_date
from urbanlens.plans.rentals.cleaning import (
    CONVENTIONAL_UNITS,
    LISTING_FIELDS,
    NUMERIC_COLUMNS,
    PRICE_CAP,
    clean_listings_frame,
    ue_rows,
)
from urbanlens.sources.files import read_text_csv
from urbanlens.sources.tables import CARD_FETCHES, LISTING_ROWS, read_table

# Attributes that an ad keeps from its latest sighting that states them.
REGISTER_ATTRIBUTES = [
    "title", "rooms", "area_m2", "district", "subdistrict", "floor", "total_floors", "furnished",
    "property_type",
]
AGE_BANDS = ["today", "yesterday", "this month", "older", "unknown"]


def with_fetch_time(listings: DataFrame, fetches: DataFrame) -> DataFrame:
    """Listings with the ``fetched_at`` of their row, null where no fetch is recorded."""
    return listings.join(fetches.select("row_id", "fetched_at"), "row_id", "left")


def fold_sightings(seen: DataFrame, time: str, place: str) -> DataFrame:
    """One row per ad url with its latest known values and the first and last ``time`` it was seen.

    Sightings are ordered by ``time``, then ``place``; those without a time come
    first. Price and currency come together from the latest sighting with a usable
    price; every other attribute from the latest one that states it. Each value is
    a grouped maximum, so an ad seen very often is combined before the shuffle.
    """
    price = plain_decimal(F.col("price"))
    currency = F.coalesce("currency", F.lit(CONVENTIONAL_UNITS))

    def latest(present: Column, *values: Column) -> Column:
        return F.max(F.when(present, F.struct(time, place, *values)))

    def attribute(name: str) -> Column:
        value = plain_decimal(F.col(name)) if name in NUMERIC_COLUMNS else nonempty(F.col(name))
        return latest(value.isNotNull(), value.alias("value")).alias(f"_{name}")

    folded = seen.where(nonempty(F.col("url")).isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min(time).alias("_first"),
        F.max(time).alias("_last"),
        latest((price > 0) & (price < PRICE_CAP), price.alias("price"), currency.alias("currency")).alias("_offer"),
        *[attribute(name) for name in REGISTER_ATTRIBUTES],
    )
    title, *others = [F.col(f"_{name}.value").alias(name) for name in REGISTER_ATTRIBUTES]
    return folded.select("url", "sightings", "_first", "_last", title, "_offer.price", "_offer.currency", *others)


def register_ads(listings: DataFrame, fetches: DataFrame) -> DataFrame:
    """One current record per ad, its sightings ordered by fetch time and row_id."""
    seen = with_fetch_time(listings.where(nonempty(F.col("url")).isNotNull()), fetches)
    return fold_sightings(seen, "fetched_at", "row_id").withColumnsRenamed({"_first": "first_seen", "_last": "last_seen"})


def listings_from_crawl_files(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per ad from a folder of listings files, one per crawl, whose columns may differ.

    The day of a crawl is read from the name ``listings-YYYY-MM-DD.csv``; a file
    without one comes before all others.
    """
    rows = read_text_csv(spark, folder, LISTING_FIELDS, keep=("file", "split", "record"))
    day = F.try_to_date(F.nullif(F.regexp_extract("file", r"listings-(\d{4}-\d\d-\d\d)\.csv", 1), F.lit("")), "yyyy-MM-dd")
    seen = rows.select(*LISTING_FIELDS, day.alias("day"), F.struct("file", "split", "record").alias("place"))
    return fold_sightings(seen, "day", "place").withColumnsRenamed({"_first": "first_day", "_last": "last_day"})


def ad_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """All crawls folded into one current record per ad."""
    return register_ads(read_table(spark, data_dir, LISTING_ROWS), read_table(spark, data_dir, CARD_FETCHES))


def age_bands(listings: DataFrame, fetches: DataFrame) -> DataFrame:
    """Listings in conventional units by age of posting on the day of the fetch, with mean price.

    All bands are present. ``unknown`` holds listings without a fetch time or a
    readable date, and those dated after the fetch.
    """
    rows = with_fetch_time(ue_rows(clean_listings_frame(listings)), fetches).select(
        "price", "posted_date", utc_date(F.col("fetched_at")).alias("day"))
    posted = rows.select("price", "day", dated_posting(F.col("posted_date"), F.col("day")).alias("posted"))
    age = F.date_diff("day", "posted")
    band = (
        F.when(age.isNull() | (age < 0), "unknown")
        .when(age == 0, "today")
        .when(age == 1, "yesterday")
        .when(F.trunc("day", "month") == F.trunc("posted", "month"), "this month")
        .otherwise("older")
    )
    found = posted.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"))
    bands = listings.sparkSession.range(0, 1, 1, 1).select(F.explode(F.array(*map(F.lit, AGE_BANDS))).alias("band"))
    return bands.join(found, "band", "left").select("band", F.coalesce("n", F.lit(0)).cast("bigint").alias("listings"), "mean_price")


def rent_listing_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings by age of posting: today, yesterday, this month, older or unknown."""
    return age_bands(read_table(spark, data_dir, LISTING_ROWS), read_table(spark, data_dir, CARD_FETCHES))
