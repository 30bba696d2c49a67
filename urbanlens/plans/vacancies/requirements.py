"""Words that set the stated requirements of each role type apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlens.plans.vacancies.jobs import role_type_of
from urbanlens.sources.tables import API_PAGES, read_table

TOP_WORDS = 10
_ITEMS = "items array<struct<name: string, alternate_url: string, snippet: struct<requirement: string>>>"


def requirement_words(pages: DataFrame, top: int = TOP_WORDS) -> DataFrame:
    """The ``top`` words per role type whose share of its vacancies exceeds that among other roles the most.

    Of a vacancy listed more than once the first listing counts. A word counts once
    per vacancy; vacancies whose requirement has no word are left out.
    """
    items = pages.select("page_id", F.posexplode(F.from_json("body", _ITEMS)["items"]).alias("position", "item"))
    first = items.where("item.alternate_url is not null").groupBy("item.alternate_url").agg(
        F.min(F.struct("page_id", "position", F.col("item.name").alias("title"), F.col("item.snippet.requirement").alias("text"))).alias("first"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("first.text", F.lit(r"([\p{L}\p{Nd}]+)")), F.lower))
    vacancies = first.select(role_type_of(F.col("first.title")).alias("role_type"), words.alias("words")).where(F.size("words") > 0)
    # An empty word stands for the vacancy itself, so one count gives words and totals.
    counts = vacancies.select("role_type", F.explode(F.concat("words", F.array(F.lit("")))).alias("word")).groupBy("role_type", "word").agg(F.count(F.lit(1)).alias("vacancies"))
    role, word = Window.partitionBy("role_type"), Window.partitionBy("word")
    totals = counts.where("word = ''").select("role_type", F.col("vacancies").alias("of_role"), F.sum("vacancies").over(word).alias("of_all"))
    others = F.col("of_all") - F.col("of_role")
    shares = (
        counts.withColumn("everywhere", F.sum("vacancies").over(word)).where("word <> ''").join(F.broadcast(totals), "role_type")
        .withColumn("share", 100 * F.col("vacancies") / F.col("of_role"))
        .withColumn("other_share", F.when(others > 0, 100 * (F.col("everywhere") - F.col("vacancies")) / others).otherwise(0.0))
    )
    rank = F.row_number().over(role.orderBy(F.desc(F.round(F.col("share") - F.col("other_share"), 6)), "word"))
    return shares.withColumn("rank", rank).where(F.col("rank") <= top).select("role_type", "rank", "word", "vacancies", "share", "other_share")


def jobs_requirement_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which skills each role type asks for more than others do."""
    return requirement_words(read_table(spark, data_dir, API_PAGES))
