"""Vacancy job: stored search-API pages to cleaned, classified vacancy records and insights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanlens.functions.text import strip_ws
from urbanlens.operators.cleaning import (
    classify,
    convert_currency,
    dedup_first,
    range_midpoint,
    replace_values,
)
from urbanlens.operators.distributions import histogram_with_curve
from urbanlens.operators.ranking import rank_by
from urbanlens.operators.reshape import share_of_total
from urbanlens.operators.stats import disclosure_rate, value_counts
from urbanlens.sources.files import read_json_array_files, write_csv, write_json
from urbanlens.sources.tables import API_PAGES, VACANCY_ROWS, read_table

# Exchange rates to sum; any other currency converts at DEFAULT_RATE.
RATES_TO_SUM = {"UZS": 1.0, "USD": 12_500.0, "EUR": 13_500.0}
DEFAULT_RATE = 1.0
# Currency assumed when a record names none (even one without a salary).
DEFAULT_CURRENCY = "UZS"
# Seniority: the first rule with a keyword in the lower-cased title wins.
LEVEL_RULES = [
    (["junior", "intern", "trainee", "стажер"], "Junior"),
    (["senior", "lead", "старш"], "Senior"),
    (["middle"], "Middle"),
]
LEVEL_DEFAULT = "Not specified"
# Role type, by the same first-match rule.
ROLE_RULES = [
    (["bi", "business intelligence"], "BI / Analytics"),
    (["data scientist", "data science"], "Data Science"),
    (["analyst"], "Data Analyst"),
    (["engineer"], "Data Engineer"),
]
ROLE_DEFAULT = "Other"
# Location spellings mapped to one canonical city name.
LOCATION_ALIASES = {"Акташ (Узбекистан)": "Акташ"}
# Records are duplicates when these agree (nulls equal, before any trimming).
DEDUP_KEYS = ["title", "company", "location"]

# The part of a search-API response the job reads.
API_ITEM = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("employer", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("area", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("alternate_url", T.StringType()),
        T.StructField(
            "salary",
            T.StructType(
                [
                    T.StructField("from", T.DoubleType()),
                    T.StructField("to", T.DoubleType()),
                    T.StructField("currency", T.StringType()),
                ]
            ),
        ),
    ]
)
API_RESPONSE = T.StructType([T.StructField("items", T.ArrayType(API_ITEM))])
# Schema used only to tell whether a body is valid JSON with an ``items`` array.
API_ITEMS_PRESENT = T.StructType([T.StructField("items", T.ArrayType(T.StringType()))])

RECORD_COLUMNS = [
    "title", "company", "location", "link", "salary_from", "salary_to", "currency",
]
CLEAN_EXTRA = ["salary_avg", "salary_uzs", "level", "role_type"]


# ---------------------------------------------------------------- API pages


def flatten_vacancy_pages_frame(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One record per item of each stored API response, in (page_id, position) order.

    Bodies that are not valid JSON or hold no ``items`` array give no rows; an
    item listed twice gives two rows. Missing objects give null fields. Columns of
    the page named in ``keep`` are passed on.
    """
    parsed = pages.select("page_id", *keep, F.from_json("body", API_RESPONSE).alias("r"))
    items = parsed.select("page_id", *keep, F.posexplode("r.items").alias("position", "it"))
    return items.select(
        "page_id",
        *keep,
        F.col("position").cast("int").alias("position"),
        F.col("it.name").alias("title"),
        F.col("it.employer.name").alias("company"),
        F.col("it.area.name").alias("location"),
        F.col("it.alternate_url").alias("link"),
        F.col("it.salary.from").alias("salary_from"),
        F.col("it.salary.to").alias("salary_to"),
        F.col("it.salary.currency").alias("currency"),
    )


def flatten_vacancy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancy records flattened from the stored search-API responses."""
    return flatten_vacancy_pages_frame(read_table(spark, data_dir, API_PAGES))


def write_vacancy_records(records: DataFrame, path: str) -> None:
    """Write flattened records as UTF-8 JSON Lines with explicit nulls."""
    write_json(records, path)


def api_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-API requests to fetch again: no attempt returned 200 with a parseable items array.

    One row per such request_url with its page, number of attempts and last
    fetch time.
    """
    pages = read_table(spark, data_dir, API_PAGES)
    ok = (F.col("status") == 200) & F.from_json("body", API_ITEMS_PRESENT)["items"].isNotNull()
    per_request = pages.groupBy("request_url").agg(
        F.max(F.coalesce(ok, F.lit(False)).cast("int")).alias("_done"),
        F.min("page").alias("page"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_request.where(F.col("_done") == 0).select(
        "request_url", F.col("page").cast("int"), "attempts", "last_fetched_at"
    )


def api_pages_never_requested(spark: SparkSession, data_dir: str, n_pages: int = 30) -> DataFrame:
    """Pages 0 to ``n_pages`` - 1 that no request asked for, for every (area, role) query seen.

    A failed request counts as one; ``api_refetch_list`` has those.
    """
    def parameter(name: str) -> Column:
        return F.nullif(F.regexp_extract("request_url", f"[?&]{name}=([^&]*)", 1), F.lit(""))

    pages = read_table(spark, data_dir, API_PAGES).select(
        parameter("area").alias("area"), parameter("professional_role").alias("professional_role"), "page")
    planned = F.sequence(F.lit(0), F.lit(n_pages - 1))
    return (
        pages.where("area is not null and professional_role is not null")
        .groupBy("area", "professional_role")
        .agg(F.collect_set(F.when(F.col("page").between(0, n_pages - 1), F.col("page").cast("int"))).alias("seen"))
        .select("area", "professional_role", F.explode(F.array_except(planned, "seen")).alias("page"))
    )


def api_page_manifest(
    spark: SparkSession,
    base_url: str,
    areas: list[str],
    roles: list[str],
    n_pages: int = 30,
    per_page: int = 100,
) -> DataFrame:
    """Request URLs of a crawl: pages 0..n_pages-1 for every (area, role) query.

    Lists what to fetch; fetching is left to the collector.
    """
    queries = spark.createDataFrame([(a, r) for a in areas for r in roles], "area string, role string")
    grid = queries.select(
        "area", "role", F.explode(F.sequence(F.lit(0), F.lit(n_pages - 1))).alias("page")
    )
    return grid.select(
        "area",
        "role",
        "page",
        F.format_string(
            "%s?area=%s&professional_role=%s&per_page=%d&page=%d",
            F.lit(base_url), F.col("area"), F.col("role"), F.lit(per_page), F.col("page"),
        ).alias("request_url"),
    )


# ---------------------------------------------------------------- cleaning


def level_of(title: Column) -> Column:
    return classify(title, LEVEL_RULES, LEVEL_DEFAULT)


def role_type_of(title: Column) -> Column:
    return classify(title, ROLE_RULES, ROLE_DEFAULT)


def clean_vacancy_records(records: DataFrame, order: list[str]) -> DataFrame:
    """Deduplicate and enrich vacancy records.

    Keeps the first record (by ``order``) per (title, company, location) as
    given, nulls equal, before any trimming; then adds the salary midpoint,
    the default currency, the salary in sum, seniority level, role type and
    the canonical location. One shuffle (the deduplication).
    """
    firsts = dedup_first(records, DEDUP_KEYS, order)
    avg = range_midpoint(F.col("salary_from"), F.col("salary_to"))
    currency = F.coalesce(F.col("currency"), F.lit(DEFAULT_CURRENCY))
    location = replace_values(strip_ws(F.col("location")), LOCATION_ALIASES)
    return firsts.select(
        *order,
        "title",
        "company",
        location.alias("location"),
        "link",
        "salary_from",
        "salary_to",
        currency.alias("currency"),
        avg.alias("salary_avg"),
        convert_currency(avg, currency, RATES_TO_SUM, DEFAULT_RATE).alias("salary_uzs"),
        level_of(F.col("title")).alias("level"),
        role_type_of(F.col("title")).alias("role_type"),
    )


def clean_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned vacancy records from the stored vacancies file (file order = row_id)."""
    rows = read_table(spark, data_dir, VACANCY_ROWS).select("row_id", *RECORD_COLUMNS)
    return clean_vacancy_records(rows, ["row_id"])


def vacancies_from_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole vacancy job: stored API responses to cleaned records, (page_id, position) as file order."""
    return clean_vacancy_records(flatten_vacancy_pages(spark, data_dir), ["page_id", "position"])


def vacancies_from_json(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned vacancy records from a file that holds one JSON array; ``position`` is the place in it."""
    kinds = {"salary_from": T.DoubleType(), "salary_to": T.DoubleType()}
    schema = T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in RECORD_COLUMNS])
    return clean_vacancy_records(read_json_array_files(spark, path, schema).drop("file"), ["position"])


def write_clean_vacancies(clean: DataFrame, path: str) -> None:
    """Write cleaned vacancies as headed CSV."""
    write_csv(clean, path)


# ---------------------------------------------------------------- insights


def jobs_by_city(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` locations with the most vacancies."""
    counts = value_counts(clean_vacancies(spark, data_dir), "location")
    return rank_by(counts, "count", "location", k=k).select("rank", "location", "count")


def jobs_salary_distribution(
    spark: SparkSession, data_dir: str, bins: int = 20, points: int = 200
) -> DataFrame:
    """Salaries in sum as ``bins`` equal-width bins with a density curve scaled to overlay them."""
    return histogram_with_curve(clean_vacancies(spark, data_dir), "salary_uzs", bins, points)


def jobs_salary_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary in sum per seniority level, highest first; levels without salaries left out."""
    means = (
        clean_vacancies(spark, data_dir)
        .groupBy("level")
        .agg(F.avg("salary_uzs").alias("mean_salary_uzs"), F.count("salary_uzs").alias("n"))
        .where(F.col("mean_salary_uzs").isNotNull())
    )
    return rank_by(means, "mean_salary_uzs", "level").select(
        "rank", "level", "mean_salary_uzs", "n"
    )


def jobs_role_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of vacancies per role type."""
    counts = value_counts(clean_vacancies(spark, data_dir), "role_type")
    # Shares from the plain counts, so the total does not re-run the ranking.
    return rank_by(share_of_total(counts), "count", "role_type").select(
        "rank", "role_type", "count", "pct"
    )


def jobs_salary_transparency(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` companies that most often state a salary (share of their ads)."""
    rates = disclosure_rate(clean_vacancies(spark, data_dir), "company", "salary_avg")
    return rank_by(rates, "rate", "company", k=k).select(
        "rank", "company", "ads", "with_salary", "rate"
    )


# Fields that identify the same vacancy posted again under a new link.
REPOST_FIELDS = ["title", "company", "location", "salary_from", "salary_to", "currency"]


def vacancy_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, vacancies posted again under a different link with the same content.

    A repost group is a set of stored records equal in title, company,
    location, salary bounds and currency (nulls equal) with more than one
    distinct link. ``groups`` counts such groups, ``extra_links`` the links
    beyond the first in each. Null companies form their own row. Records are
    combined per (content, link) map-side before the shuffle.
    """
    rows = read_table(spark, data_dir, VACANCY_ROWS)
    links = rows.groupBy(*REPOST_FIELDS).agg(F.count_distinct("link").alias("_links"))
    reposted = links.where(F.col("_links") > 1)
    return reposted.groupBy("company").agg(
        F.count(F.lit(1)).cast("bigint").alias("groups"),
        F.sum(F.col("_links") - 1).cast("bigint").alias("extra_links"),
    )
