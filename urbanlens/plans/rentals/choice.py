"""Choosing a flat and setting a rent: unbeaten flats and comparable ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlens.operators.skyline import skyline
from urbanlens.plans.rentals.cleaning import CONVENTIONAL_UNITS, clean_listings, ue_rows
from urbanlens.plans.rentals.sightings import ad_register

COMPARABLES = 5


def unbeaten_flats(clean: DataFrame) -> DataFrame:
    """Flats that no other flat of their district beats on price, area and rooms together, with the number they beat."""
    flats = ue_rows(clean).where("district is not null and rooms is not null and area_m2 > 0").select("row_id", "district", "price", "area_m2", "rooms")
    best = skyline(flats, "district", lower=["price"], higher=["area_m2", "rooms"])
    return flats.join(best, ["district", "price", "area_m2", "rooms"]).select("row_id", "district", "price", "area_m2", "rooms", "beats")


def rent_unbeaten_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flats worth a look in each district."""
    return unbeaten_flats(clean_listings(spark, data_dir))


def comparable_ads(register: DataFrame, k: int = COMPARABLES) -> DataFrame:
    """The ``k`` ads nearest in area to every ad, of the same district and rooms.

    Ads of equal area have the same neighbours, so these are sought once per
    (district, rooms, area): of each area only the best ``k`` + 1 ads can matter, and
    only the ``k`` next areas on either side.
    """
    ads = register.where((F.col("currency") == CONVENTIONAL_UNITS) & F.expr("price is not null and district is not null and rooms is not null and area_m2 > 0"))
    place = ["district", "rooms", "area_m2"]
    # Later sightings first, missing ones last, then the smaller url.
    age = F.coalesce(-F.unix_micros("last_seen"), F.lit((1 << 63) - 1))
    ads = ads.select("url", "price", *place, age.alias("age"))
    first = F.row_number().over(Window.partitionBy(*place).orderBy("age", "url"))
    areas = (
        ads.withColumn("n", first).where(F.col("n") <= k + 1).groupBy(*place)
        .agg(F.collect_list(F.struct("age", "url", "area_m2", "price")).alias("ads"))
    )
    around = Window.partitionBy("district", "rooms").orderBy("area_m2").rowsBetween(-k, k)
    candidates = F.transform(F.flatten(F.collect_list("ads").over(around)), lambda x: F.struct(
        F.abs(x.area_m2 - F.col("area_m2")).alias("distance"), x.age.alias("age"), x.url.alias("url"), x.area_m2.alias("area_m2"), x.price.alias("price")))
    nearest = areas.withColumn("near", candidates).select(*place, F.slice(F.array_sort("near"), 1, k + 1).alias("near"))
    own = F.slice(F.filter("near", lambda x: x.url != F.col("url")), 1, k)
    return ads.join(nearest, place).select("url", F.posexplode(own).alias("at", "x")).select(
        "url", (F.col("at") + 1).alias("rank"), F.col("x.url").alias("comparable_url"),
        F.col("x.area_m2").alias("comparable_area_m2"), F.col("x.price").alias("comparable_price"))


def rent_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most comparable flats for every ad."""
    return comparable_ads(ad_register(spark, data_dir))
