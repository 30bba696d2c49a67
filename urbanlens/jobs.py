"""Batch jobs that write their outputs, for scheduling with spark-submit.

Each job reads the stored tables under ``data_dir`` and writes under ``out_dir``:

    clean-listings    cleaned listings as headed UTF-8 CSV with a byte-order mark, and as Parquet
    clean-vacancies   cleaned vacancies from the stored vacancies file as headed CSV, and as Parquet
    build-listings    listings built from stored pages (CSV with BOM) and their completeness report
    vacancies         flattened API records as JSON Lines, cleaned vacancies as CSV
    bus-routes        the per-depot summary as CSV
    rental-report     the tables behind all rental dashboards and an index of them, as Parquet
    crawl-plan        the requests of the next crawl as CSV

These read a user's own files instead, given by path:

    listings-from-csv    a listings CSV file; writes what clean-listings writes
    vacancies-from-json  a file with a JSON array of vacancies; writes cleaned vacancies as CSV
    merge-crawls         a folder of listings CSV files, one per crawl; writes one record per ad
    depot-report         a folder of raw route files; writes the per-depot summary as CSV

Run as ``python -m urbanlens <job> <source> <out_dir>``.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from urbanlens.plans import crawl
from urbanlens.plans.listings import pages
from urbanlens.plans.rentals import cleaning, report, sightings
from urbanlens.plans.transit import routes
from urbanlens.plans.vacancies import jobs as vacancy_jobs
from urbanlens.session import build_session
from urbanlens.sources.files import write_csv


def clean_listings_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    _write_listings(spark, cleaning.clean_listings(spark, data_dir), out_dir)


def listings_from_csv_job(spark: SparkSession, path: str, out_dir: str) -> None:
    _write_listings(spark, cleaning.listings_from_csv(spark, path), out_dir)


def _write_listings(spark: SparkSession, clean: DataFrame, out_dir: str) -> None:
    # The typed table first; the CSV is written from it, so cleaning runs once.
    table = os.path.join(out_dir, "listings_clean.parquet")
    clean.write.mode("overwrite").parquet(table)
    cleaning.write_clean_listings(
        spark.read.parquet(table).select(*clean.columns), os.path.join(out_dir, "listings_clean")
    )


def clean_vacancies_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    clean = vacancy_jobs.clean_vacancies(spark, data_dir)
    table = os.path.join(out_dir, "vacancies_clean.parquet")
    clean.write.mode("overwrite").parquet(table)
    vacancy_jobs.write_clean_vacancies(
        spark.read.parquet(table).select(*clean.columns), os.path.join(out_dir, "vacancies_clean_csv")
    )


def build_listings_job(spark: SparkSession, data_dir: str, out_dir: str, card_fields: bool = True) -> None:
    listings = pages.build_listings(spark, data_dir, card_fields=card_fields)
    target = os.path.join(out_dir, "listings")
    # CSV and report read the typed table back, so the page parse runs once.
    table = os.path.join(out_dir, "listings.parquet")
    listings.write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    pages.write_listings(written, target)
    write_csv(pages.build_listings_report(written), os.path.join(out_dir, "listings_completeness"))


def vacancies_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    vacancy_jobs.write_vacancy_records(
        vacancy_jobs.flatten_vacancy_pages(spark, data_dir), os.path.join(out_dir, "vacancies_raw")
    )
    vacancy_jobs.write_clean_vacancies(
        vacancy_jobs.vacancies_from_api(spark, data_dir), os.path.join(out_dir, "vacancies_clean")
    )


def bus_routes_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    routes.write_depot_summary(
        routes.bus_depot_summary(spark, data_dir), os.path.join(out_dir, "bus_network_summary")
    )


def vacancies_from_json_job(spark: SparkSession, path: str, out_dir: str) -> None:
    vacancy_jobs.write_clean_vacancies(
        vacancy_jobs.vacancies_from_json(spark, path), os.path.join(out_dir, "vacancies_clean")
    )


def depot_report_job(spark: SparkSession, folder: str, out_dir: str) -> None:
    routes.write_depot_summary(
        routes.depot_report_from_files(spark, folder), os.path.join(out_dir, "bus_network_summary")
    )


def merge_crawls_job(spark: SparkSession, folder: str, out_dir: str) -> None:
    sightings.listings_from_crawl_files(spark, folder).write.mode("overwrite").parquet(os.path.join(out_dir, "ads.parquet"))


def rental_report_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    report.write_report(spark, data_dir, out_dir)


def crawl_plan_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_csv(crawl.crawl_plan(spark, data_dir), os.path.join(out_dir, "crawl_plan"))


JOBS = {
    "clean-listings": clean_listings_job,
    "clean-vacancies": clean_vacancies_job,
    "build-listings": build_listings_job,
    "vacancies": vacancies_job,
    "bus-routes": bus_routes_job,
    "rental-report": rental_report_job,
    "crawl-plan": crawl_plan_job,
}
# Jobs that read a user's own files.
FILE_JOBS = {
    "listings-from-csv": listings_from_csv_job,
    "vacancies-from-json": vacancies_from_json_job,
    "merge-crawls": merge_crawls_job,
    "depot-report": depot_report_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="urbanlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS | FILE_JOBS))
    parser.add_argument("source", help="folder holding the stored tables as <name>.parquet, or the user's own file or folder")
    parser.add_argument("out_dir", help="folder the job writes its outputs into")
    args = parser.parse_args(argv)
    spark = build_session()
    (JOBS | FILE_JOBS)[args.job](spark, args.source, args.out_dir)
