"""Typing and filtering of the raw listings table.

Populations used by the rental queries:
    clean  every listing with a usable price (``clean_listings``)
    UE     clean listings priced in conventional units (``is_ue``)
    UEA    UE listings with an area, which carry ``price_per_m2``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.operators.cleaning import coerce_numeric, fill_defaults, filter_range, unit_price
from urbanlens.sources.files import read_text_csv, write_csv
from urbanlens.sources.tables import LISTING_ROWS, read_table

# Conventional units: the currency the rental dashboards are priced in, and
# the currency assumed when a listing names none.
CONVENTIONAL_UNITS = "у.е."
# Prices at or above this are treated as data errors, in every currency.
PRICE_CAP = 10_000_000.0

NUMERIC_COLUMNS = ("price", "rooms", "area_m2", "floor", "total_floors")
CLEAN_COLUMNS = [
    "row_id", "title", "price", "currency", "rooms", "area_m2", "district", "subdistrict",
    "floor", "total_floors", "furnished", "property_type", "posted_date", "url",
    "is_ue", "price_per_m2",
]


def clean_listings_frame(
    raw: DataFrame,
    default_currency: str = CONVENTIONAL_UNITS,
    price_cap: float = PRICE_CAP,
) -> DataFrame:
    """Type and filter raw listing rows (all text) into the cleaned listings table.

    Numbers that are not plain decimals become null; a missing currency becomes
    ``default_currency``; only rows with 0 < price < ``price_cap`` stay, in any
    currency. Repeated rows are kept. A single narrow stage: no shuffle.
    """
    typed = fill_defaults(coerce_numeric(raw, NUMERIC_COLUMNS), {"currency": default_currency})
    kept = filter_range(typed, "price", 0, price_cap, closed="neither")
    return kept.select(
        *[c for c in CLEAN_COLUMNS if c not in ("is_ue", "price_per_m2")],
        (F.col("currency") == F.lit(CONVENTIONAL_UNITS)).alias("is_ue"),
        unit_price(F.col("price"), F.col("area_m2")).alias("price_per_m2"),
    )


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned listings table built from the stored listing rows."""
    return clean_listings_frame(read_table(spark, data_dir, LISTING_ROWS))


def listings_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned listings table built from a listings CSV file, without row ids."""
    return clean_listings_frame(read_text_csv(spark, path, ["row_id", *LISTING_FIELDS])).drop("row_id")


def ue_rows(clean: DataFrame) -> DataFrame:
    """Clean listings priced in conventional units."""
    return clean.where(F.col("is_ue"))


def uea_rows(clean: DataFrame) -> DataFrame:
    """UE listings that state an area."""
    return ue_rows(clean).where(F.col("area_m2").isNotNull())


def write_clean_listings(clean: DataFrame, path: str) -> None:
    """Write the cleaned listings as headed UTF-8 CSV with a byte-order mark, nulls empty."""
    write_csv(clean, path, bom=True)


def listings_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned listings in source order (smallest row_id)."""
    return (
        clean_listings(spark, data_dir)
        .select("row_id", "title", "price", "currency", "rooms")
        .orderBy("row_id")
        .limit(n)
    )


# Fields that make two listing rows the same ad card (every field but row_id).
LISTING_FIELDS = [
    "title", "price", "currency", "rooms", "area_m2", "district", "subdistrict", "floor",
    "total_floors", "furnished", "property_type", "posted_date", "url",
]


def listings_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district, stored listing rows that repeat another row in every field but row_id.

    The same card seen on two index pages is stored twice and counted twice by
    the dashboards; this sizes that double counting. ``rows`` counts all rows of
    the district, ``repeated_rows`` the copies beyond the first of each group of
    equal rows, ``groups`` the groups with copies. Null fields compare equal;
    a null district is its own row. Equal rows are combined map-side.
    """
    rows = read_table(spark, data_dir, LISTING_ROWS)
    copies = rows.groupBy(*LISTING_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        copies.groupBy("district")
        .agg(
            F.sum("_n").alias("rows"),
            F.sum(F.col("_n") - 1).alias("repeated_rows"),
            F.count_if(F.col("_n") > 1).alias("groups"),
        )
        .select(
            "district",
            F.col("rows").cast("bigint"),
            F.col("repeated_rows").cast("bigint"),
            F.col("groups").cast("bigint"),
        )
    )
