"""Bus-route job: typing the route register and the network figures per depot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.text import clock_hours, plain_decimal, round_half_even
from urbanlens.operators.distributions import histogram_with_curve
from urbanlens.operators.ordered import box_stats
from urbanlens.operators.ranking import rank_by
from urbanlens.operators.reshape import melt
from urbanlens.operators.stats import most_common, one_row, summary_table, value_counts
from urbanlens.sources.delimited import read_delimited_files, scan_delimited_lines
from urbanlens.sources.files import write_csv
from urbanlens.sources.tables import BUS_ROUTES, ROUTE_LINES, read_table

# Text columns of the register, in the order of the depots' file headers.
REGISTER_COLUMNS = [
    "route_number", "filial", "bus_model", "routing_distance", "intermediate_interval",
    "hours_workday", "hours_saturday", "hours_sunday",
]
ROUTE_COLUMNS = [
    "route_number", "filial", "bus_model", "distance", "headway",
    "hours_weekday", "hours_saturday", "hours_sunday",
]
# Day types of the service-hours panel and the column each comes from.
DAY_TYPES = [
    ("Weekday", "hours_weekday"),
    ("Saturday", "hours_saturday"),
    ("Sunday", "hours_sunday"),
]


def type_routes(register: DataFrame, ids: list[str]) -> DataFrame:
    """Distances and headways as plain decimals, service hours from H:M-H:M ranges.

    Anything else (``18,5``, ``12-14``, ``n/a``, ``06.00-22.00``) becomes null.
    A narrow stage with no shuffle.
    """
    return register.select(
        *ids,
        "route_number",
        "filial",
        "bus_model",
        plain_decimal(F.col("routing_distance"), signed=False).alias("distance"),
        plain_decimal(F.col("intermediate_interval"), signed=False).alias("headway"),
        clock_hours(F.col("hours_workday")).alias("hours_weekday"),
        clock_hours(F.col("hours_saturday")).alias("hours_saturday"),
        clock_hours(F.col("hours_sunday")).alias("hours_sunday"),
    )


def clean_bus_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed route register, one row per stored register row."""
    return type_routes(read_table(spark, data_dir, BUS_ROUTES), ["row_id"])


def scan_route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw depot CSV lines (Latin-1, each file with its own delimiter) as text records."""
    return scan_delimited_lines(read_table(spark, data_dir, ROUTE_LINES), REGISTER_COLUMNS)


def routes_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole route job: raw depot files to typed route rows."""
    return type_routes(scan_route_files(spark, data_dir), ["file_id", "line_no"])


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bus_routes(spark, data_dir)


def bus_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance and headway (2 places, halves to even) and the most common bus model."""
    routes = _routes(spark, data_dir)
    means = routes.agg(F.avg("distance").alias("d"), F.avg("headway").alias("h"))
    mode = most_common(routes, "bus_model").select(F.col("mode").alias("modal_bus_model"))
    return one_row(means, mode).select(
        round_half_even(F.col("d")).alias("mean_distance_km"),
        round_half_even(F.col("h")).alias("mean_headway_min"),
        "modal_bus_model",
    )


def bus_routes_per_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routes per depot, most first."""
    counts = _routes(spark, data_dir).groupBy("filial").agg(
        F.count_distinct("route_number").alias("routes")
    )
    return rank_by(counts, "routes", "filial").select("rank", "filial", "routes")


def bus_distance_distribution(
    spark: SparkSession, data_dir: str, bins: int = 20, points: int = 200
) -> DataFrame:
    """Route distances as ``bins`` equal-width bins with an overlaid density curve."""
    return histogram_with_curve(_routes(spark, data_dir), "distance", bins, points)


def bus_weekday_hours_by_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekday service hours per depot, lowest first, depots without hours last."""
    means = _routes(spark, data_dir).groupBy("filial").agg(
        F.avg("hours_weekday").alias("mean_hours_weekday")
    )
    return rank_by(means, "mean_hours_weekday", "filial", descending=False).select(
        "rank", "filial", "mean_hours_weekday"
    )


def bus_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows (not distinct routes) per bus model."""
    counts = value_counts(_routes(spark, data_dir), "bus_model")
    return rank_by(counts, "count", "bus_model").select("rank", "bus_model", "count")


def bus_headway_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of headway per depot."""
    return box_stats(_routes(spark, data_dir), ["filial"], "headway")


def service_hours_long(routes: DataFrame) -> DataFrame:
    """The three hours columns stacked into (day_type, hours), null hours dropped."""
    return melt(routes, [], DAY_TYPES, "day_type", "hours", drop_nulls=True)


def bus_hours_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of service hours for weekday, Saturday and Sunday."""
    return box_stats(service_hours_long(_routes(spark, data_dir)), ["day_type"], "hours")


# Columns of the depot summary: (output, statistic, input column).
SUMMARY_SPEC = [
    ("routes", "distinct", "route_number"),
    ("distance_mean", "mean", "distance"),
    ("distance_min", "min", "distance"),
    ("distance_max", "max", "distance"),
    ("interval_mean", "mean", "headway"),
    ("interval_min", "min", "headway"),
    ("interval_max", "max", "headway"),
    ("workday_hours_avg", "mean", "hours_weekday"),
    ("saturday_hours_avg", "mean", "hours_saturday"),
    ("sunday_hours_avg", "mean", "hours_sunday"),
]


def depot_summary(routes: DataFrame) -> DataFrame:
    """Per depot: distinct routes, distance and headway mean/min/max, mean hours per day type.

    Doubles rounded to 2 places with halves to even; rows ordered by depot.
    """
    return summary_table(routes, "filial", SUMMARY_SPEC, digits=2)


def bus_depot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-depot summary, rounded to 2 places (halves to even), ordered by depot."""
    return depot_summary(_routes(spark, data_dir))


def depot_report_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per-depot summary of all raw route files below ``folder``."""
    return depot_summary(type_routes(read_delimited_files(spark, folder, REGISTER_COLUMNS), []))


def write_depot_summary(summary: DataFrame, path: str) -> None:
    """Write the depot summary as headed CSV, depot first."""
    write_csv(summary, path)


def bus_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the typed register: position, name, type, non-null count and total rows."""
    routes = _routes(spark, data_dir)
    fields = routes.schema.fields
    wide = routes.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("type_name"),
                F.col(f"c{i}").cast("bigint").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select("_rows", F.explode(cells).alias("c")).select(
        "c.position", "c.column_name", "c.type_name", "c.non_null",
        F.col("_rows").cast("bigint").alias("rows"),
    )


def bus_route_depot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route numbers that the register assigns to more than one depot.

    One row per such route number with the number of depots, the depots
    (sorted, comma-separated; at most the number of depots, so the list per route
    is bounded) and the register rows. Rows are combined per (route, depot)
    before the shuffle by route.
    """
    per_depot = read_table(spark, data_dir, BUS_ROUTES).groupBy("route_number", "filial").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        per_depot.groupBy("route_number")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("depots"),
            F.concat_ws(", ", F.array_sort(F.collect_list("filial"))).alias("filials"),
            F.sum("_rows").cast("bigint").alias("rows"),
        )
        .where(F.col("depots") > 1)
    )
