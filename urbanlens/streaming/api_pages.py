"""Incremental vacancy jobs over search-API pages that keep arriving as Parquet files.

The collector appends its stored responses to a folder; these Structured
Streaming queries pick up only new files on each trigger:

* :func:`stream_vacancy_records` flattens new responses into vacancy records
  and appends them as JSON Lines (the same rules as the batch flattening);
* :func:`stream_refetch_list` keeps per-request state (attempts, last fetch,
  whether any attempt succeeded) and rewrites the current list of requests to
  fetch again after each trigger;
* :func:`stream_new_vacancies` keeps the first sighting of every vacancy and
  rewrites the counts of new vacancies per day and role type.

All keep their progress in a checkpoint folder, so a restarted or failed job
resumes where it stopped. By default the checkpoint goes under the cluster's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from urbanlens.checkpoints import shared_folder
from urbanlens.functions.text import utc_date
from urbanlens.plans.vacancies.jobs import API_ITEMS_PRESENT, flatten_vacancy_pages_frame, role_type_of
from urbanlens.sources.tables import API_PAGES, table_path

API_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def _checkpoint(spark: SparkSession, given: str | None, name: str) -> str:
    if given:
        return given
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("no checkpoint folder: pass one or set spark.checkpoint.dir")
    return os.path.join(base, name)


def read_api_page_stream(spark: SparkSession, pages_dir: str, max_files: int = 100) -> DataFrame:
    """New stored API pages as a stream (Parquet files under ``pages_dir``)."""
    return (
        spark.readStream.schema(API_PAGE_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .parquet(pages_dir)
    )


def stream_vacancy_records(
    spark: SparkSession,
    pages_dir: str,
    out_dir: str,
    checkpoint_dir: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the vacancy records of newly stored responses to ``out_dir`` as JSON Lines."""
    records = flatten_vacancy_pages_frame(read_api_page_stream(spark, pages_dir))
    writer = (
        records.writeStream.format("json")
        .option("path", out_dir)
        .option("ignoreNullFields", "false")
        .option("checkpointLocation", _checkpoint(spark, checkpoint_dir, "vacancy_records"))
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_refetch_list(
    spark: SparkSession,
    pages_dir: str,
    out_dir: str,
    checkpoint_dir: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the list of API requests to fetch again up to date in ``out_dir`` (Parquet).

    State is one row per request url, so it grows with the crawl plan, not with
    the number of stored responses.
    """
    pages = read_api_page_stream(spark, pages_dir)
    ok = (F.col("status") == 200) & F.from_json("body", API_ITEMS_PRESENT)["items"].isNotNull()
    status = pages.groupBy("request_url").agg(
        F.max(F.coalesce(ok, F.lit(False)).cast("int")).alias("_done"),
        F.min("page").alias("page"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        todo = batch.where(F.col("_done") == 0).select(
            "request_url", F.col("page").cast("int"), "attempts", "last_fetched_at"
        )
        todo.write.mode("overwrite").parquet(out_dir)

    writer = (
        status.writeStream.outputMode("complete")
        .option("checkpointLocation", _checkpoint(spark, checkpoint_dir, "api_refetch"))
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_new_vacancies(
    spark: SparkSession,
    pages_dir: str,
    out_dir: str,
    checkpoint_dir: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the number of new vacancies per day and role type up to date in ``out_dir`` (Parquet).

    A vacancy (link) counts on the UTC day of the earliest page that lists it, so a
    page that arrives late can move it. State is that first sighting per link.
    """
    items = flatten_vacancy_pages_frame(read_api_page_stream(spark, pages_dir), ("fetched_at",))
    paid = F.col("salary_from").isNotNull() | F.col("salary_to").isNotNull()
    sighting = F.struct("fetched_at", "page_id", "position", "title", paid.alias("paid"))
    firsts = items.where(F.col("link").isNotNull()).groupBy("link").agg(F.min(sighting).alias("first"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(
            utc_date(F.col("first.fetched_at")).alias("day"), role_type_of(F.col("first.title")).alias("role_type")
        ).agg(F.count(F.lit(1)).alias("new_vacancies"), F.count_if("first.paid").alias("with_salary"))
        counts.write.mode("overwrite").parquet(out_dir)

    writer = (
        firsts.writeStream.outputMode("complete")
        .option("checkpointLocation", _checkpoint(spark, checkpoint_dir, "new_vacancies"))
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def vacancies_new_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """New vacancies per day and role type, after streaming all stored responses."""
    folder = f"{shared_folder(spark)}/new-vacancies-{uuid.uuid4().hex}"
    # A table may be one file; the streaming source takes that only as a pattern.
    pages = table_path(data_dir, f"{{{API_PAGES}}}")
    stream_new_vacancies(spark, pages, f"{folder}/counts", f"{folder}/progress").awaitTermination()
    return spark.read.parquet(f"{folder}/counts")
