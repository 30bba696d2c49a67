"""Reading the stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a data folder.
Only the columns a job selects are read (Parquet column pruning), and filters on
stored columns reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw tables written by the three collectors.
LISTING_ROWS = "listing_rows"
AD_PAGES = "ad_pages"
VACANCY_ROWS = "vacancy_rows"
API_PAGES = "api_pages"
BUS_ROUTES = "bus_routes"
ROUTE_LINES = "route_lines"
# What the rental collector fetched and when.
CARD_FETCHES = "card_fetches"
PAGE_FETCHES = "page_fetches"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
