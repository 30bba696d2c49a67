"""Salaries that vacancies don't state, estimated from similar ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.checkpoints import materialize
from urbanlens.operators.ordered import exact_quantiles
from urbanlens.plans.vacancies.jobs import clean_vacancies

# What vacancies have in common, from the closest to the widest group.
SIMILAR = {"location": ["role_type", "level", "location"], "level": ["role_type", "level"], "role": ["role_type"], "all": []}
LEAST_SALARIES = 5


def estimate_salaries(vacancies: DataFrame, least: int = LEAST_SALARIES) -> DataFrame:
    """For each vacancy without a salary the median of the closest group that states at least ``least`` salaries.

    Salaries are counted per group and value first; all medians come from those counts.
    """
    columns = ["role_type", "level", "location", "salary_uzs"]
    rows = materialize(vacancies.select("row_id", *columns))
    counts = materialize(rows.where("salary_uzs is not null").groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")))
    found, answers = rows.where("salary_uzs is null").select("row_id", "role_type", "level", "location"), []
    for basis, keys in SIMILAR.items():
        medians = exact_quantiles(counts, keys, "salary_uzs", {"estimate_uzs": 0.5}, weight="rows")
        if keys:
            medians = medians.where(F.col("n") >= least).select(*keys, F.struct("estimate_uzs", F.lit(basis).alias("basis"), "n").alias(f"_{basis}"))
            found = found.join(medians, keys, "left")
            answers.append(F.col(f"_{basis}"))
        else:
            overall = medians.first()
            answers.append(F.struct(F.lit(overall and overall["estimate_uzs"]).cast("double").alias("estimate_uzs"), F.lit(basis).alias("basis"),
                                    F.lit(overall["n"] if overall else 0).cast("long").alias("n")))
    return found.select("row_id", "role_type", "level", "location", F.coalesce(*answers).alias("_answer")).select(
        "row_id", "role_type", "level", "location", "_answer.*")


def jobs_salary_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """What vacancies that state no salary probably pay."""
    return estimate_salaries(clean_vacancies(spark, data_dir))
