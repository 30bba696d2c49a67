"""The request list for the next crawl of both collectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.plans.listings.pages import INDEX_PAGES
from urbanlens.sources.tables import AD_PAGES, API_PAGES, read_table

SEARCH_PAGES, PER_PAGE = 30, 100


def query_parameter(url: Column, name: str) -> Column:
    """The undecoded value of a parameter in the query part of ``url``; null if missing or empty."""
    return F.nullif(F.regexp_extract(url, rf"^[^?]*\?(?:[^&]*&)*?{name}=([^&]*)", 1), F.lit(""))


def plan_crawl(pages: DataFrame, requests: DataFrame, index_pages: int = INDEX_PAGES, search_pages: int = SEARCH_PAGES) -> DataFrame:
    """(collector, page, url): every index page and search page to request, planned once however often it was fetched."""
    address = lambda url: F.substring_index(url, "?", 1)
    page = F.col("page").cast("string")
    rentals = (
        pages.where("kind = 'index' and url is not null").select(address("url").alias("address")).distinct()
        .select("address", F.explode(F.sequence(F.lit(1), F.lit(index_pages))).alias("page"))
        .select(F.lit("rentals").alias("collector"), "page",
                F.when(F.col("page") == 1, F.col("address")).otherwise(F.concat("address", F.lit("?page="), page)).alias("url"))
    )
    url = F.col("request_url")
    vacancies = (
        requests.select(address("request_url").alias("address"), query_parameter(url, "area").alias("area"), query_parameter(url, "professional_role").alias("role"))
        .where("area is not null and role is not null").distinct()
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(search_pages - 1))).alias("page"))
        .select(F.lit("vacancies").alias("collector"), "page", F.concat(
            "address", F.lit("?area="), "area", F.lit("&professional_role="), "role", F.lit("&page="), page, F.lit(f"&per_page={PER_PAGE}")).alias("url"))
    )
    return rentals.union(vacancies)


def crawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All requests of the next crawl, from the searches and addresses of the stored ones."""
    return plan_crawl(read_table(spark, data_dir, AD_PAGES), read_table(spark, data_dir, API_PAGES))
