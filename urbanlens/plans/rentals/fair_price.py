"""What a flat should cost by its district, area and rooms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.plans.rentals.cleaning import clean_listings, ue_rows


def fair_prices(clean: DataFrame) -> DataFrame:
    """Price, fair price and their ratio for every listing in conventional units with district, rooms and area.

    ln(price) is fitted by least squares with one constant per district and shared
    slopes for ln(area) and rooms. Taking each district's means away leaves a
    regression on two variables, so one row of sums reaches the driver.
    """
    rows = ue_rows(clean).where("district is not null and rooms is not null and area_m2 > 0").select(
        "row_id", "district", "price", F.log("price").alias("y"), F.log("area_m2").alias("x"), F.col("rooms").alias("z"))
    n = F.count(F.lit(1))
    pairs = ["xx", "xz", "zz", "xy", "zy"]
    districts = rows.groupBy("district").agg(
        *[F.avg(c).alias(f"mean_{c}") for c in "xyz"], *[(n * F.covar_pop(*pair)).alias(pair) for pair in pairs])
    xx, xz, zz, xy, zy = (total or 0.0 for total in districts.agg(*[F.sum(pair) for pair in pairs]).first())
    # On variables of equal spread, the cut-off for dependent ones doesn't hang on their units.
    spread = np.sqrt([xx or 1.0, zz or 1.0])
    products = np.array([[xx, xz], [xz, zz]]) / np.outer(spread, spread)
    a, b = (np.linalg.pinv(products, rcond=1e-10, hermitian=True) @ (np.array([xy, zy]) / spread) / spread).tolist()
    fitted = F.col("mean_y") + a * (F.col("x") - F.col("mean_x")) + b * (F.col("z") - F.col("mean_z"))
    return (
        rows.join(districts.select("district", "mean_x", "mean_y", "mean_z"), "district")
        .select("row_id", "district", "price", F.exp(fitted).alias("fair_price"))
        .withColumn("ratio", F.col("price") / F.col("fair_price"))
    )


def rent_fair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price against what its district, area and rooms suggest."""
    return fair_prices(clean_listings(spark, data_dir))
