"""The rental dashboards as queries over the cleaned listings.

Each query takes a session and the folder holding the stored tables and returns
the table behind one dashboard panel. In place of the folder it takes listings that
are cleaned already, so that a run of many panels cleans them once.

Grouped figures leave out rows with a null key; districts are compared as exact
text. Ranked results carry a 1-based ``rank``; ties break by the key ascending and
null measures sort last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.text import posting_date, posting_period
from urbanlens.checkpoints import materialize
from urbanlens.operators.distributions import (
    band_counts,
    band_stats,
    histogram,
    violin_stats,
)
from urbanlens.operators.ordered import box_stats, cumulative_percent, exact_quantiles
from urbanlens.operators.ranking import (
    both_ends,
    first_keys,
    keep_groups,
    rank_by,
    top_groups,
    top_k_with_others,
)
from urbanlens.operators.stats import (
    attach_scalars,
    conditional_stats,
    correlation_matrix,
    describe,
    group_extremes,
    group_stats,
    most_common,
    one_row,
    value_counts,
)
from urbanlens.plans.rentals.cleaning import clean_listings, ue_rows, uea_rows

# Price bands of the price-structure panel, right-closed: (0, 300], (300, 500], ...
PRICE_BAND_EDGES = [0, 300, 500, 750, 1000, 1500, 5000]
PRICE_BAND_LABELS = ["<300", "300-500", "500-750", "750-1K", "1K-1.5K", ">1.5K"]
# Market segments, right-closed.
MARKET_SEGMENT_EDGES = [0, 250, 500, 750, 1000, 1500, 2000, 5000]
MARKET_SEGMENT_LABELS = ["<250", "250-500", "500-750", "750-1K", "1K-1.5K", "1.5K-2K", ">2K"]
# Area bands in square metres, right-closed.
AREA_BAND_EDGES = [0, 30, 50, 70, 100, 150, 600]
AREA_BAND_LABELS = ["0-30", "30-50", "50-70", "70-100", "100-150", "150+"]
# The three districts compared by name in the segment panel.
SEGMENT_DISTRICTS = ["Мирабадский район", "Шайхантахурский район", "Сергелийский район"]
# Currencies of the price box panel.
BOX_CURRENCIES = ["у.е.", "$", "сум"]

# The folder holding the stored tables, or the cleaned listings.
Source = str | DataFrame


def _clean(spark: SparkSession, data_dir: Source) -> DataFrame:
    return data_dir if isinstance(data_dir, DataFrame) else clean_listings(spark, data_dir)


def _ue(spark: SparkSession, data_dir: Source) -> DataFrame:
    return ue_rows(_clean(spark, data_dir))


def _uea(spark: SparkSession, data_dir: Source) -> DataFrame:
    return uea_rows(_clean(spark, data_dir))


def _with_district(df: DataFrame) -> DataFrame:
    return df.where(F.col("district").isNotNull())


def _median(
    df: DataFrame, value: str, name: str = "median", weight: str | None = None
) -> DataFrame:
    """One-row frame with the exact median of ``value`` (no row when there is none)."""
    return exact_quantiles(df, [], value, {name: 0.5}, weight).select(name)


def _counted(df: DataFrame, *columns: str) -> DataFrame:
    """A stored table with one row per combination of ``columns`` and its row count ``n``.

    Panels with several figures read this table for each, and the listings only once.
    """
    return materialize(df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")))


def _rows(condition: Column | None = None) -> Column:
    """Number of listings behind the rows of a counted table."""
    n = F.col("n") if condition is None else F.when(condition, F.col("n"))
    return F.coalesce(F.sum(n), F.lit(0))


def _mean(value: str) -> Column:
    """Mean of ``value`` over the listings behind the rows of a counted table."""
    n = F.when(F.col(value).isNotNull(), F.col("n"))
    return F.sum(F.col(value) * n) / F.sum(n)


def _histogram_panel(df: DataFrame, value: str, bins: int, with_median: bool) -> DataFrame:
    values = _counted(df.where(F.col(value).isNotNull()), value)
    stats = values.agg(
        F.min(value).alias("min"), F.max(value).alias("max"), _mean(value).alias("mean")
    ).first().asDict()
    hist = histogram(values, value, bins, stats, "n").select(
        F.col("bin").cast("int").alias("bin"),
        "lo",
        "hi",
        "count",
        F.lit(stats["mean"]).cast("double").alias("mean"),
    )
    if not with_median:
        return hist
    return attach_scalars(hist, _median(values, value, weight="n")).orderBy("bin")


# ---------------------------------------------------------------- price overview


def rent_price_histogram(spark: SparkSession, data_dir: Source, bins: int = 40) -> DataFrame:
    """UE prices in ``bins`` equal-width bins, with the overall mean and median."""
    return _histogram_panel(_ue(spark, data_dir), "price", bins, with_median=True)


def rent_price_box_by_currency(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Box statistics of price for each of the three currencies that has rows."""
    clean = _clean(spark, data_dir).where(F.col("currency").isin(*BOX_CURRENCIES))
    return box_stats(clean, ["currency"], "price")


def rent_price_cumulative(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Every UE price with its cumulative percentage position i / n * 100."""
    return cumulative_percent(_ue(spark, data_dir), "price")


def rent_price_bands(spark: SparkSession, data_dir: Source) -> DataFrame:
    """UE prices counted in labelled right-closed price bands."""
    return band_counts(_ue(spark, data_dir), "price", PRICE_BAND_EDGES, PRICE_BAND_LABELS)


def rent_price_summary(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count, mean, median, deviation, min, max and quartiles of UE prices."""
    return describe(_ue(spark, data_dir), "price")


# ---------------------------------------------------------------- districts


def rent_top_districts(spark: SparkSession, data_dir: Source, k: int = 10) -> DataFrame:
    """The ``k`` districts with the most cleaned listings."""
    counts = (
        _with_district(_clean(spark, data_dir))
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return rank_by(counts, "count", "district", k=k).select("rank", "district", "count")


def rent_district_mean_price(spark: SparkSession, data_dir: Source, k: int = 10) -> DataFrame:
    """The ``k`` districts with the highest mean UE price, with their row counts."""
    means = (
        _with_district(_ue(spark, data_dir))
        .groupBy("district")
        .agg(F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("count"))
    )
    return rank_by(means, "mean_price", "district", k=k).select(
        "rank", "district", "mean_price", "count"
    )


def rent_district_median_price(spark: SparkSession, data_dir: Source, k: int = 10) -> DataFrame:
    """The ``k`` districts with the highest exact median UE price."""
    medians = exact_quantiles(_ue(spark, data_dir), ["district"], "price", {"median_price": 0.5})
    return rank_by(medians.withColumnRenamed("n", "count"), "median_price", "district", k=k).select(
        "rank", "district", "median_price", "count"
    )


def rent_district_unit_price(spark: SparkSession, data_dir: Source, k: int = 10) -> DataFrame:
    """The ``k`` districts with the highest mean of per-listing price per m²."""
    means = (
        _with_district(_uea(spark, data_dir))
        .groupBy("district")
        .agg(F.avg("price_per_m2").alias("mean_price_per_m2"))
    )
    return rank_by(means, "mean_price_per_m2", "district", k=k).select(
        "rank", "district", "mean_price_per_m2"
    )


def rent_district_volatility(spark: SparkSession, data_dir: Source, k: int = 10) -> DataFrame:
    """The ``k`` districts with the largest sample deviation of UE price."""
    spread = (
        _with_district(_ue(spark, data_dir))
        .groupBy("district")
        .agg(F.stddev_samp("price").alias("std_price"), F.count(F.lit(1)).alias("count"))
        .withColumn("std_price", F.when(F.col("count") > 1, F.col("std_price")))
    )
    return rank_by(spread, "std_price", "district", k=k).select(
        "rank", "district", "std_price", "count"
    )


def rent_mean_vs_median(spark: SparkSession, data_dir: Source, k: int = 8) -> DataFrame:
    """Row count, mean and exact median UE price of the ``k`` busiest districts."""
    prices = _counted(_with_district(_ue(spark, data_dir)), "district", "price")
    means = prices.groupBy("district").agg(
        _rows().alias("count"), _mean("price").alias("mean_price")
    )
    ranked = rank_by(means, "count", "district", k=k)
    medians = exact_quantiles(
        keep_groups(prices, ranked, "district"), ["district"], "price", {"median_price": 0.5}, "n"
    ).select("district", "median_price")
    return (
        ranked.join(medians, "district")
        .select("rank", "district", "count", "mean_price", "median_price")
        .orderBy("rank")
    )


def rent_cheap_vs_expensive(spark: SparkSession, data_dir: Source, k: int = 5) -> DataFrame:
    """The ``k`` cheapest and ``k`` dearest districts by mean UE price, with the overall mean."""
    ue = _ue(spark, data_dir)
    means = group_stats(ue, "district", [("mean_price", "mean", "price")])
    ends = both_ends(means, "mean_price", "district", k).select(
        "side", F.col("rank").cast("int"), "district", "mean_price"
    )
    return attach_scalars(ends, ue.agg(F.avg("price").alias("overall_mean")))


def rent_best_value_districts(spark: SparkSession, data_dir: Source, k: int = 10) -> DataFrame:
    """The ``k`` districts with the lowest mean price per m²."""
    means = (
        _with_district(_uea(spark, data_dir))
        .groupBy("district")
        .agg(F.avg("price_per_m2").alias("mean_price_per_m2"))
    )
    return rank_by(means, "mean_price_per_m2", "district", descending=False, k=k).select(
        "rank", "district", "mean_price_per_m2"
    )


def rent_district_price_quantiles_approx(
    spark: SparkSession, data_dir: Source, accuracy: int = 10_000
) -> DataFrame:
    """Approximate UE price quartiles per district with bounded memory per group.

    Uses Spark's Greenwald-Khanna sketch: each returned value is a price of the
    district whose rank is within n / ``accuracy`` of the exact rank, and the
    sketch size per group does not grow with the group. For use where exact
    quantiles are too costly.
    """
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        _with_district(_ue(spark, data_dir))
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "district",
            "n",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )


# ---------------------------------------------------------------- rooms and size


def _first_room_counts(df: DataFrame, k: int) -> DataFrame:
    counts = (
        df.where(F.col("rooms").isNotNull())
        .groupBy("rooms")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.orderBy("rooms").limit(k)


def rent_room_counts(spark: SparkSession, data_dir: Source, k: int = 6) -> DataFrame:
    """Cleaned listings for each of the ``k`` smallest room counts."""
    return _first_room_counts(_clean(spark, data_dir), k).select("rooms", "count")


def rent_room_supply(spark: SparkSession, data_dir: Source, k: int = 5) -> DataFrame:
    """UE listings for each of the ``k`` smallest room counts."""
    return _first_room_counts(_ue(spark, data_dir), k).select("rooms", "count")


def rent_price_by_rooms(spark: SparkSession, data_dir: Source, k: int = 5) -> DataFrame:
    """Mean UE price and row count for each of the ``k`` smallest room counts."""
    stats = (
        _ue(spark, data_dir)
        .where(F.col("rooms").isNotNull())
        .groupBy("rooms")
        .agg(F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("count"))
    )
    return stats.orderBy("rooms").limit(k)


def rent_area_by_rooms(spark: SparkSession, data_dir: Source, k: int = 5) -> DataFrame:
    """Mean area of UEA listings for each of the ``k`` smallest room counts."""
    stats = (
        _uea(spark, data_dir)
        .where(F.col("rooms").isNotNull())
        .groupBy("rooms")
        .agg(F.avg("area_m2").alias("mean_area"))
    )
    return stats.orderBy("rooms").limit(k)


def rent_price_violin(
    spark: SparkSession, data_dir: Source, k: int = 5, points: int = 100
) -> DataFrame:
    """Price density curves with mean, median, min and max for the ``k`` smallest room counts.

    Density: Gaussian kernel, Scott bandwidth h = s * n^(-1/5), at ``points``
    points from the group's min to max. A group without spread gives one row
    with null point, x and density.
    """
    prices = _counted(_ue(spark, data_dir), "rooms", "price")
    return violin_stats(prices, "rooms", "price", first_keys(prices, "rooms", k), points, "n")


def rent_area_histogram(spark: SparkSession, data_dir: Source, bins: int = 30) -> DataFrame:
    """UE areas in ``bins`` equal-width bins, with the mean and median area."""
    return _histogram_panel(_ue(spark, data_dir), "area_m2", bins, with_median=True)


def rent_unit_price_histogram(spark: SparkSession, data_dir: Source, bins: int = 30) -> DataFrame:
    """Price per m² of UEA listings in ``bins`` equal-width bins, with its mean."""
    return _histogram_panel(_uea(spark, data_dir), "price_per_m2", bins, with_median=False)


def rent_size_summary(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rows, rows with rooms and with area, modal rooms, and area and price-per-m² centres."""
    sizes = _counted(_ue(spark, data_dir), "rooms", "area_m2", "price_per_m2")
    counts = sizes.agg(
        _rows().alias("rows"),
        _rows(F.col("rooms").isNotNull()).alias("with_rooms"),
        _rows(F.col("area_m2").isNotNull()).alias("with_area"),
        _mean("area_m2").alias("mean_area"),
        _mean("price_per_m2").alias("mean_price_per_m2"),
    )
    mode = most_common(sizes, "rooms", weight="n").select(F.col("mode").alias("modal_rooms"))
    return one_row(
        counts, mode, _median(sizes, "area_m2", "median_area", "n"),
        _median(sizes, "price_per_m2", "median_price_per_m2", "n"),
    ).select(
        "rows", "with_rooms", "with_area", F.col("modal_rooms").cast("double"), "mean_area",
        "median_area", "mean_price_per_m2", "median_price_per_m2",
    )


# ---------------------------------------------------------------- relationships


def rent_price_vs_area(spark: SparkSession, data_dir: Source) -> DataFrame:
    """UEA points (area, price, rooms) with the Pearson correlation of area and price.

    The correlation is a scalar subquery: computed once, then attached to every
    point in the same plan, so the points keep their partitioning.
    """
    uea = _uea(spark, data_dir)
    r = correlation_matrix(uea, ["area_m2", "price"]).where(
        (F.col("var_x") == "area_m2") & (F.col("var_y") == "price")
    ).select("r").scalar()
    return uea.select("row_id", "area_m2", "price", "rooms", r.cast("double").alias("r"))


def rent_price_vs_rooms(spark: SparkSession, data_dir: Source) -> DataFrame:
    """UE points (rooms, price, area) for listings with a room count."""
    return (
        _ue(spark, data_dir)
        .where(F.col("rooms").isNotNull())
        .select("row_id", "rooms", "price", "area_m2")
    )


def rent_unit_price_vs_area(spark: SparkSession, data_dir: Source) -> DataFrame:
    """UEA points (area, price per m², price)."""
    return _uea(spark, data_dir).select("row_id", "area_m2", "price_per_m2", "price")


def rent_correlations(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Pearson correlation matrix of price, area and rooms over UEA rows, long form."""
    return correlation_matrix(_uea(spark, data_dir), ["price", "area_m2", "rooms"])


def rent_price_by_area_band(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Mean, exact median and count of UEA price in labelled right-closed area bands."""
    return band_stats(_uea(spark, data_dir), "area_m2", AREA_BAND_EDGES, AREA_BAND_LABELS, "price")


def rent_market_segments(spark: SparkSession, data_dir: Source) -> DataFrame:
    """UE prices counted in seven labelled right-closed market segments."""
    return band_counts(_ue(spark, data_dir), "price", MARKET_SEGMENT_EDGES, MARKET_SEGMENT_LABELS)


def rent_segment_comparison(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Truncated mean UE price and row count in nine fixed, possibly overlapping segments."""
    rooms, area, district = F.col("rooms"), F.col("area_m2"), F.col("district")
    segments = [
        ("rooms_1", rooms == 1.0),
        ("rooms_2", rooms == 2.0),
        ("rooms_3", rooms == 3.0),
        ("area_lt_50", area < 50),
        ("area_50_80", (area >= 50) & (area < 80)),
        ("area_gt_80", area > 80),
        *[(d, district == F.lit(d)) for d in SEGMENT_DISTRICTS],
    ]
    stats = conditional_stats(_ue(spark, data_dir), "price", segments)
    return stats.select("segment", F.col("mean").cast("bigint").alias("mean_price"), "count")


def rent_key_insights(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Headline figures of the UE market in one row."""
    ue = materialize(
        _ue(spark, data_dir).groupBy("district", "rooms", "price").agg(
            F.count(F.lit(1)).alias("n"),
            *[f(c).alias(f"{name}_{c}") for c in ("area_m2", "price_per_m2")
              for name, f in (("sum", F.sum), ("count", F.count))],
        )
    )
    overall = ue.agg(
        _rows().alias("n"),
        _mean("price").alias("mean_price"),
        F.try_divide(F.sum("sum_area_m2"), F.sum("count_area_m2")).alias("mean_area"),
    )
    per_district = _with_district(ue).groupBy("district").agg(
        _mean("price").alias("m_price"),
        F.try_divide(F.sum("sum_price_per_m2"), F.sum("count_price_per_m2")).alias("m_ppm2"),
    )
    price_ends = group_extremes(
        per_district, "district", "m_price",
        ("cheapest_district", "_cheap", "dearest_district", "_dear"),
    )
    value_ends = group_extremes(
        per_district, "district", "m_ppm2",
        ("best_value_district", "best_value_ppm2", "_worst", "_worst_v"),
    )
    mode = most_common(ue, "rooms", weight="n").select(F.col("mode").alias("modal_rooms"))
    row = one_row(overall, _median(ue, "price", "median_price", "n"), price_ends, value_ends, mode)
    return row.select(
        F.col("n").cast("bigint"),
        "mean_price",
        "median_price",
        "best_value_district",
        "best_value_ppm2",
        "dearest_district",
        F.col("_dear").cast("bigint").alias("dearest_mean"),
        "cheapest_district",
        F.col("_cheap").cast("bigint").alias("cheapest_mean"),
        F.col("modal_rooms").cast("double"),
        "mean_area",
    )


def rent_unit_price_by_district_rooms(spark: SparkSession, data_dir: Source, k: int = 5) -> DataFrame:
    """Mean and exact median price per m² for the first ``k`` districts by ``k`` smallest rooms.

    Over UEA rows with a district and rooms; both axes in sort order. Every
    (rooms, district) pair of the axes is present, with null statistics and
    count 0 where no listing falls in it.
    """
    rows = _counted(
        _with_district(_uea(spark, data_dir)).where(F.col("rooms").isNotNull()),
        "rooms", "district", "price_per_m2",
    )
    districts = [r["district"] for r in first_keys(rows, "district", k).collect()]
    rooms = [r["rooms"] for r in first_keys(rows, "rooms", k).collect()]
    if not districts:
        return spark.createDataFrame(
            [],
            "rooms double, district string, mean_price_per_m2 double, "
            "median_price_per_m2 double, count bigint",
        )
    cells = rows.where(F.col("rooms").isin(*rooms) & F.col("district").isin(*districts))
    stats = cells.groupBy("rooms", "district").agg(
        _mean("price_per_m2").alias("mean_price_per_m2"), _rows().alias("count")
    )
    medians = exact_quantiles(
        cells, ["rooms", "district"], "price_per_m2", {"median_price_per_m2": 0.5}, "n"
    ).drop("n")
    # Every (rooms, district) pair of the axes, built in one partition; the
    # statistics hold at most k * k rows each.
    pairs = F.array(*[
        F.struct(F.lit(r).cast("double").alias("rooms"), F.lit(d).alias("district"))
        for r in rooms for d in districts
    ])
    grid = spark.range(0, 1, 1, 1).select(F.inline(pairs))
    return (
        grid.join(F.broadcast(stats), ["rooms", "district"], "left")
        .join(F.broadcast(medians), ["rooms", "district"], "left")
        .select(
            "rooms", "district", "mean_price_per_m2", "median_price_per_m2",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("rooms", "district")
    )


# ---------------------------------------------------------------- posting dates


def rent_listings_by_posting_month(spark: SparkSession, data_dir: Source) -> DataFrame:
    """UE listings per posting month, with the mean and exact median price.

    Postings dated with day, month name and year fall in their calendar month
    (``period`` ``yyyy-MM``, ``first_day`` its first day). Relative dates
    (``today``, ``yesterday``), dates without a year (``no year``) and missing
    or unreadable dates (``unknown``) cannot be placed in a month without the
    fetch date, so each kind is one row with a null ``first_day``. Months come
    first in date order, then the labelled rows by name. The group count is
    small, every aggregate is combined map-side, and the median uses the
    distributed exact quantile, so a period holding most rows spreads over tasks.
    """
    ue = _ue(spark, data_dir)
    first_day = F.trunc(posting_date(F.col("posted_date")), "month")
    dated = ue.select("price", "posted_date", first_day.alias("first_day")).select(
        posting_period(F.col("posted_date"), F.col("first_day")).alias("period"),
        "first_day",
        "price",
    )
    stats = dated.groupBy("period").agg(
        F.max("first_day").alias("first_day"),
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("mean_price"),
    )
    medians = exact_quantiles(dated, ["period"], "price", {"median_price": 0.5}).select(
        "period", "median_price"
    )
    return (
        stats.join(medians, "period", "left")
        .select("period", "first_day", "listings", "mean_price", "median_price")
        .orderBy(F.col("first_day").asc_nulls_last(), "period")
    )
