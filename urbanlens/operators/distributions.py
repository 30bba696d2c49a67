"""Distribution aggregates: equal-width histograms, labelled bands and density curves.

Histogram edges and curve grids depend on a handful of scalars (min, max, count,
deviation); those are computed with one aggregation and used as literals, so the
per-row work is plain column arithmetic. Grids are bounded by their parameters
(bins, points), which is what makes broadcasting them safe.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlens.checkpoints import materialize
from urbanlens.operators.ordered import W, weighted_values


def value_range(df: DataFrame, value: str) -> dict:
    """Count, min, max, mean and sample deviation of non-null ``value`` (one small job)."""
    row = (
        df.where(F.col(value).isNotNull())
        .agg(
            F.count(value).alias("n"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
        )
        .first()
    )
    return row.asDict()


def weighted_range(values: DataFrame, value: str, weight: str) -> dict:
    """:func:`value_range` of a pre-aggregated table, ``weight`` being its row counts.

    The deviation comes from the distances to the mean, in a second job over
    the same small table, so large values lose no digits.
    """
    x, w = F.col(value), F.col(weight)
    found = values.where(x.isNotNull())
    stats = found.agg(
        F.coalesce(F.sum(w), F.lit(0)).alias("n"), F.min(x).alias("min"), F.max(x).alias("max"),
        (F.sum(x * w) / F.sum(w)).alias("mean"),
    ).first().asDict()
    stats["std"] = None
    if stats["n"] > 1:
        far = x - F.lit(stats["mean"])
        squares = found.agg(F.sum(far * far * w)).first()[0]
        stats["std"] = 0.0 if stats["min"] == stats["max"] else math.sqrt(squares / (stats["n"] - 1))
    return stats


def histogram_edges(lo: float | None, hi: float | None, bins: int) -> tuple[float, float, float]:
    """First edge, last edge and step of ``bins`` equal-width bins over lo..hi.

    A constant column spans value - 0.5 to value + 0.5; an empty one 0 to 1.
    """
    if lo is None or hi is None:
        lo, hi = 0.0, 1.0
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi, (hi - lo) / bins


def _edge(i: Column, lo: float, hi: float, step: float, bins: int) -> Column:
    # Edges as NumPy's linspace builds them: i * step + lo, the last one exactly hi.
    return F.when(i >= bins, F.lit(hi)).otherwise(i.cast("double") * F.lit(step) + F.lit(lo))


def bin_index(x: Column, lo: float, hi: float, step: float, bins: int) -> Column:
    """0-based bin of ``x``: left-closed bins, the last closed on both ends.

    The index from the scaled offset is corrected by one where rounding put a
    value on the wrong side of its bin's edges.
    """
    raw = F.floor((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(bins))).cast("int")
    first = F.least(raw, F.lit(bins - 1))
    lowered = F.when(x < _edge(first, lo, hi, step, bins), first - 1).otherwise(first)
    return F.when(
        (x >= _edge(lowered + 1, lo, hi, step, bins)) & (lowered != bins - 1), lowered + 1
    ).otherwise(lowered)


def histogram(
    df: DataFrame, value: str, bins: int, stats: dict | None = None, weight: str | None = None
) -> DataFrame:
    """Equal-width histogram of non-null ``value`` over its min..max.

    Returns ``bin`` (0-based), ``lo``, ``hi`` and ``count`` for every bin,
    empty bins included. ``weight`` names a column of row counts where ``df`` is
    pre-aggregated; ``stats`` is then needed.
    """
    stats = stats or value_range(df, value)
    rows = F.col(weight) if weight else F.lit(1)
    lo, hi, step = histogram_edges(stats["min"], stats["max"], bins)
    x = F.col(value)
    counts = (
        df.where(x.isNotNull() & (x >= lo) & (x <= hi))
        .select(bin_index(x, lo, hi, step, bins).alias("bin"), rows.alias("_rows"))
        .groupBy("bin")
        .agg(F.sum("_rows").alias("count"))
    )
    spark = df.sparkSession
    # One partition: the joined grid is then already in one ordered partition.
    grid = spark.range(0, bins, 1, 1).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin")
    # ``counts`` has at most ``bins`` rows.
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            b,
            _edge(b, lo, hi, step, bins).alias("lo"),
            _edge(b + 1, lo, hi, step, bins).alias("hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def band_index(x: Column, edges: Sequence[float]) -> Column:
    """1-based index of the right-closed band (a, b] holding ``x``.

    The index is the number of edges below ``x``: 0 below the first edge (or
    for null), ``len(edges)`` above the last. Every comparison is evaluated
    unconditionally, so generated code computes ``x`` once and shares it.
    """
    above = [(x > F.lit(float(e))).cast("int") for e in edges]
    total = above[0]
    for a in above[1:]:
        total = total + a
    return F.coalesce(total, F.lit(0))


def band_label(x: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed band (a, b] holding ``x``; null outside all bands."""
    names = F.array(F.lit(None).cast("string"), *[F.lit(label) for label in labels])
    return F.try_element_at(names, band_index(x, edges) + 1)


def band_stats(
    df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str], value: str
) -> DataFrame:
    """Mean, exact median and row count of ``value`` per right-closed band of ``col``.

    Every band is present, in order; an empty band has count 0 and null
    statistics. Rows outside all bands are dropped.
    """
    from urbanlens.operators.ordered import exact_quantiles

    banded = df.select(band_label(F.col(col), edges, labels).alias("band"), value).where(
        F.col("band").isNotNull()
    )
    means = banded.groupBy("band").agg(
        F.avg(value).alias(f"mean_{value}"), F.count(F.lit(1)).alias("count")
    )
    medians = exact_quantiles(banded, ["band"], value, {f"median_{value}": 0.5}).drop("n")
    # Both sides hold at most one row per band.
    return (
        band_table(df, labels)
        .join(F.broadcast(means), "band", "left")
        .join(F.broadcast(medians), "band", "left")
        .select(
            "ord", "band", f"mean_{value}", f"median_{value}",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("ord")
    )


def violin_stats(
    df: DataFrame, key: str, value: str, keys: DataFrame, points: int = 100, weight: str | None = None
) -> DataFrame:
    """Per selected group: a density curve over the group's min..max, with mean, median, min, max.

    ``keys`` holds the chosen groups (a bounded selection, broadcast). Density
    is a Gaussian kernel with Scott bandwidth h = s * n^(-1/5) at ``points``
    points; a group without spread gives one row with null point, x and
    density. Values are pre-aggregated per (group, value) before the grid;
    ``weight`` names a column of row counts where ``df`` already is.
    """
    from urbanlens.operators.ordered import exact_quantiles

    rows = df.join(F.broadcast(keys.select(key)), key, "left_semi")
    counted = weighted_values(rows, [key], value, weight)
    v, w = F.col(value), F.col(W)
    means = counted.groupBy(key).agg(
        F.sum(w).alias("n"), (F.sum(v * w) / F.sum(w)).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max")
    )
    far = v - F.col("mean")
    # ``means`` has one row per selected group.
    spread = F.sqrt(F.sum(far * far * w) / (F.col("n") - 1))
    moments = counted.join(F.broadcast(means), key).groupBy(key, "n", "mean", "min", "max").agg(
        F.when((F.col("n") > 1) & (F.col("min") < F.col("max")), spread).alias("std")
    )
    medians = exact_quantiles(rows, [key], value, {"median": 0.5}, weight).select(key, "median")
    bw = F.col("std") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = moments.join(medians, key).withColumn(
        "_h", F.when((F.col("n") > 1) & (F.col("std") > 0), bw)
    )
    # ``stats`` has one row per selected group, bounded by the selection.
    weighted = counted.join(
        F.broadcast(stats.where(F.col("_h").isNotNull())), key
    )
    i = F.col("point")
    x = grid_x(i, F.col("min"), F.col("max"), points)
    z = (x - F.col(value)) / F.col("_h")
    curves = (
        weighted.select(
            key, value, W, "_h", "n", "min", "max",
            F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        )
        .groupBy(key, "point")
        .agg(
            F.sum(F.col(W) * F.exp(-(z * z) / 2.0)).alias("_k"),
            F.first("_h").alias("_h"),
            F.first("n").alias("n"),
            F.first("min").alias("min"),
            F.first("max").alias("max"),
        )
        .select(
            key,
            F.col("point").cast("int").alias("point"),
            x.alias("x"),
            (F.col("_k") / (F.col("n") * F.col("_h") * F.lit(math.sqrt(2.0 * math.pi)))).alias(
                "density"
            ),
        )
    )
    flat = stats.where(F.col("_h").isNull()).select(
        key,
        F.lit(None).cast("int").alias("point"),
        F.lit(None).cast("double").alias("x"),
        F.lit(None).cast("double").alias("density"),
    )
    summary = stats.select(key, "mean", "median", "min", "max")
    return (
        curves.unionByName(flat)
        .join(F.broadcast(summary), key)
        .select(key, "point", "x", "density", "mean", "median", "min", "max")
        .orderBy(key, "point")
    )


def band_table(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """The bands in order: ``ord`` (1-based) and ``band``, built inside the JVM."""
    i = F.col("id").cast("int") + 1
    names = F.array(*[F.lit(label) for label in labels])
    return df.sparkSession.range(0, len(labels), 1, 1).select(
        i.alias("ord"), F.element_at(names, i).alias("band")
    )


def band_counts(
    df: DataFrame, value: str, edges: Sequence[float], labels: Sequence[str]
) -> DataFrame:
    """Row counts in labelled right-closed bands, every band present (0 if empty).

    One global aggregate with a conditional count per band: each task sends a
    single partial row, so nothing is shuffled by key, and a hot band costs no
    more than any other. The one-row result is expanded to one row per band.
    """
    i = F.col("_i")
    cells = F.array(*[
        F.struct(
            F.lit(n + 1).alias("ord"),
            F.lit(label).alias("band"),
            F.count_if(i == n + 1).cast("bigint").alias("count"),
        )
        for n, label in enumerate(labels)
    ])
    banded = df.select(band_index(F.col(value), edges).alias("_i"))
    return banded.agg(cells.alias("_bands")).select(F.inline("_bands"))


def grid_x(i: Column, lo: float | Column, hi: float | Column, points: int) -> Column:
    """The i-th of ``points`` evenly spaced points from lo to hi inclusive."""
    lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
    step = (hi_c - lo_c) / F.lit(float(points - 1))
    return F.when(i == points - 1, hi_c).otherwise(i.cast("double") * step + lo_c)


def kde_bandwidth(n: float, std: float) -> float:
    """Scott's rule: h = s * n^(-1/5)."""
    return std * n ** (-1.0 / 5.0)


def density_curve(
    df: DataFrame, value: str, points: int, stats: dict | None = None, scale: float = 1.0,
    weight: str | None = None,
) -> DataFrame:
    """Gaussian kernel density of non-null ``value`` at ``points`` points over min..max.

    Returns ``idx``, ``x`` and ``density`` (times ``scale``). Empty when the
    sample deviation is null or 0. The sum runs over distinct values weighted
    by their counts, each expanded to the bounded grid and summed per point
    with map-side partial aggregation. ``weight`` names a column of row counts
    where ``df`` is pre-aggregated; ``stats`` is then needed.
    """
    stats = stats or value_range(df, value)
    n, std = stats["n"], stats["std"]
    spark = df.sparkSession
    if not n or std is None or std == 0 or math.isnan(std):
        return spark.createDataFrame([], "idx int, x double, density double")
    h = kde_bandwidth(float(n), float(std))
    lo, hi = float(stats["min"]), float(stats["max"])
    weighted = weighted_values(df, [], value, weight)
    i = F.col("idx")
    x = grid_x(i, lo, hi, points)
    z = (x - F.col(value)) / F.lit(h)
    norm = 1.0 / (float(n) * h * math.sqrt(2.0 * math.pi))
    return (
        weighted.select(value, W, F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("idx"))
        .groupBy("idx")
        .agg(F.sum(F.col(W) * F.exp(-(z * z) / 2.0)).alias("_k"))
        .select(
            i.cast("int").alias("idx"),
            x.alias("x"),
            (F.col("_k") * F.lit(norm * scale)).alias("density"),
        )
        .orderBy("idx")
    )


def histogram_with_curve(
    df: DataFrame, value: str, bins: int = 20, points: int = 200
) -> DataFrame:
    """Histogram rows (kind ``bin``) and a density curve scaled to overlay them (kind ``curve``).

    The curve is multiplied by n times the bin width. Columns: kind, idx, x,
    x_hi, value. ``df`` is read once, into a stored table of values and their
    row counts that range, bins and curve share.
    """
    values = materialize(weighted_values(df, [], value))
    stats = weighted_range(values, value, W)
    hist = histogram(values, value, bins, stats, W).select(
        F.lit("bin").alias("kind"),
        F.col("bin").alias("idx"),
        F.col("lo").alias("x"),
        F.col("hi").alias("x_hi"),
        F.col("count").cast("double").alias("value"),
    )
    lo, hi, step = histogram_edges(stats["min"], stats["max"], bins)
    curve = density_curve(values, value, points, stats, float(stats["n"]) * step, W).select(
        F.lit("curve").alias("kind"),
        F.col("idx"),
        F.col("x"),
        F.lit(None).cast("double").alias("x_hi"),
        F.col("density").alias("value"),
    )
    return hist.unionByName(curve)
