"""The whole rental report: the tables behind all dashboards, written in one run."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from urbanlens.checkpoints import shared_folder
from urbanlens.plans.rentals import queries
from urbanlens.plans.rentals.cleaning import clean_listings

# The panels of each dashboard, in order.
DASHBOARDS = [
    ["rent_price_histogram", "rent_price_box_by_currency", "rent_currency_share", "rent_price_cumulative", "rent_price_bands", "rent_price_summary"],
    ["rent_top_districts", "rent_district_mean_price", "rent_district_median_price", "rent_district_unit_price", "rent_district_volatility",
     "rent_district_share"],
    ["rent_room_counts", "rent_price_by_rooms", "rent_price_violin", "rent_area_histogram", "rent_unit_price_histogram", "rent_size_summary"],
    ["rent_price_vs_area", "rent_price_vs_rooms", "rent_price_heatmap", "rent_price_by_area_band", "rent_unit_price_vs_area", "rent_correlations"],
    ["rent_cheap_vs_expensive", "rent_room_supply", "rent_district_price_mix", "rent_room_share", "rent_area_by_rooms", "rent_segment_comparison"],
    ["rent_best_value_districts", "rent_market_segments", "rent_leading_district_share", "rent_mean_vs_median", "rent_district_room_mix",
     "rent_key_insights"],
]
#: What the panels read of the cleaned listings.
PANEL_COLUMNS = ["row_id", "price", "currency", "rooms", "area_m2", "district", "is_ue", "price_per_m2"]
#: Panels that are worked out at the same time; small jobs leave most of a cluster idle.
AT_ONCE = 4


def write_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every panel's table as ``out_dir``/<query>.parquet, and an index of them with their row counts.

    The listings are cleaned once, into ``out_dir``/listings.parquet, from which every panel is taken.
    """
    clean_listings(spark, data_dir).select(*PANEL_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/listings.parquet")
    listings = spark.read.parquet(f"{out_dir}/listings.parquet")
    panels = [(d, p, name) for d, names in enumerate(DASHBOARDS, 1) for p, name in enumerate(names, 1)]

    def write(panel: tuple[int, int, str]) -> tuple[int, int, str, int]:
        path = f"{out_dir}/{panel[2]}.parquet"
        getattr(queries, panel[2])(spark, listings).write.mode("overwrite").parquet(path)
        return *panel, spark.read.parquet(path).count()

    with ThreadPoolExecutor(AT_ONCE) as pool:
        index = spark.createDataFrame(list(pool.map(write, panels)), "dashboard int, panel int, query string, rows long")
    index.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/index.parquet")
    return spark.read.parquet(f"{out_dir}/index.parquet")


def rental_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report written to a new folder of the shared checkpoint folder; returns its index."""
    return write_report(spark, data_dir, f"{shared_folder(spark)}/rental-report-{uuid.uuid4().hex}")
