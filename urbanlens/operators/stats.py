"""Aggregations: summaries, modes, completeness, correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlens.operators.ordered import exact_quantiles


def one_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row aggregates with distinct columns into a single row, in one job.

    A frame with no row contributes nulls. Each frame is an aggregate, so the
    union holds one row per frame.
    """
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f, allowMissingColumns=True)
    cols = [c for f in frames for c in f.columns]
    return union.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def attach_scalars(rows: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``rows``.

    Each column is a scalar subquery over ``scalars`` (Spark merges subqueries
    over the same plan into one), so ``rows`` keeps its partitioning and no
    task has to see all of them. An empty ``scalars`` gives nulls.
    """
    return rows.select(*rows.columns, *[scalars.select(c).scalar().alias(c) for c in scalars.columns])


def describe(df: DataFrame, value: str) -> DataFrame:
    """One row: count, mean, median, sample deviation, min, max, q1 and q3 of ``value``.

    Quantiles are exact and interpolate linearly.
    """
    moments = df.agg(
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    q = exact_quantiles(df, [], value, {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    return one_row(moments, q).select(
        "count",
        "mean",
        "median",
        F.when(F.col("count") > 1, F.col("std")).alias("std"),
        "min",
        "max",
        "q1",
        "q3",
    )


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Rows per non-null value of ``col`` (partially aggregated)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


# Named per-group statistics for :func:`group_stats`.
GROUP_STATS = {
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "std": F.stddev_samp,
    "count": F.count,
    "distinct": F.count_distinct,
}


def group_stats(df: DataFrame, key: str, spec: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Per non-null key, the statistics in ``spec`` as (output, stat name, column).

    Stat names are those of ``GROUP_STATS``; a sample deviation over one row is
    null. Medians and other quantiles come from the exact quantile operator.
    """
    aggs = [GROUP_STATS[stat](F.col(c)).alias(out) for out, stat, c in spec]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    outs = []
    for out, stat, c in spec:
        col = F.col(out)
        if stat == "std":
            col = F.when(F.col("_rows") > 1, col)
        outs.append(col.alias(out))
    return grouped.select(key, *outs)


def summary_table(
    df: DataFrame, key: str, spec: Sequence[tuple[str, str, str]], digits: int | None = 2
) -> DataFrame:
    """:func:`group_stats` with doubles rounded (halves to even) and rows ordered by key."""
    from pyspark.sql import types as T

    from urbanlens.functions.text import round_half_even

    table = group_stats(df, key, spec)
    cols = []
    for field in table.schema.fields:
        c = F.col(field.name)
        if digits is not None and isinstance(field.dataType, T.DoubleType):
            c = round_half_even(c, digits)
        elif isinstance(field.dataType, T.IntegerType | T.LongType):
            c = c.cast("bigint")
        cols.append(c.alias(field.name))
    return table.select(*cols).orderBy(key)


def disclosure_rate(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per non-null key: rows, rows where ``col`` is present and their share."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("ads"), F.count(col).alias("with_salary"))
        .withColumn("rate", F.col("with_salary") / F.col("ads"))
    )


def conditional_stats(df: DataFrame, value: str, conditions: Sequence[tuple[str, Column]],
                      name: str = "segment") -> DataFrame:
    """Mean of ``value`` and row count under each named condition, in one pass.

    Conditions may overlap or leave gaps; an empty segment has a null mean.
    Returns one row per condition, in the given order.
    """
    aggs = []
    for i, (_, cond) in enumerate(conditions):
        aggs.append(F.avg(F.when(cond, F.col(value))).alias(f"_m{i}"))
        aggs.append(F.count_if(cond).alias(f"_c{i}"))
    wide = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(label).alias(name),
                F.col(f"_m{i}").alias("mean"),
                F.col(f"_c{i}").cast("bigint").alias("count"),
            )
            for i, (label, _) in enumerate(conditions)
        ]
    )
    return wide.select(F.explode(cells).alias("_s")).select("_s.*")


def most_common(
    df: DataFrame, value: str, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """The most frequent non-null ``value`` per group (smallest value on a tie).

    Counts are pre-aggregated per (keys, value) and the winner picked with a
    partially aggregated min over (-count, value), so no group is gathered.
    Returns keys, ``mode`` and ``mode_count``. ``weight`` names a column of row
    counts where ``df`` is pre-aggregated.
    """
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(rows.alias("_c"))
    )
    best = F.min(F.struct((-F.col("_c")).alias("neg"), F.col(value).alias("v")))
    picked = counts.groupBy(*keys).agg(best.alias("_best"))
    return picked.select(
        *keys,
        F.col("_best.v").alias("mode"),
        (-F.col("_best.neg")).cast("bigint").alias("mode_count"),
    )


def present(c: Column) -> Column:
    """Present means not null and not empty text."""
    return c.isNotNull() & (c.cast("string") != F.lit(""))


def completeness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: total rows, present and missing counts and missing percentage.

    One aggregation pass, then the wide row is unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c in columns:
        aggs.append(F.count_if(present(F.col(c))).alias(f"p_{c}"))
    wide = df.agg(*aggs)
    long = wide.unpivot("_total", [f"p_{c}" for c in columns], "_col", "present")
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(f"p_{c}"), F.lit(i))])
    return long.select(
        F.substring(F.col("_col"), 3, 1_000_000).alias("column_name"),
        F.col("_total").cast("bigint").alias("total"),
        F.col("present").cast("bigint").alias("present"),
        (F.col("_total") - F.col("present")).cast("bigint").alias("missing"),
        F.try_divide(F.lit(100.0) * (F.col("_total") - F.col("present")), F.col("_total")).alias(
            "missing_pct"
        ),
        order[F.col("_col")].alias("_ord"),
    ).orderBy("_ord").drop("_ord")


def pearson(x: str, y: str) -> Column:
    """Pearson r over rows where both are present; null for fewer than two or a constant."""
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise Pearson correlations in long form: var_x, var_y, r (all ordered pairs).

    All pairs come from one aggregation pass. The diagonal is 1 where the
    variable has spread over at least two rows, else null.
    """
    aggs = []
    names = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            name = f"r_{i}_{j}"
            names.append((name, a, b))
            if i == j:
                aggs.append(F.when(F.regr_sxx(F.col(a), F.col(a)) > 0, F.lit(1.0)).alias(name))
            elif i < j:
                aggs.append(pearson(a, b).alias(name))
    wide = df.agg(*aggs)
    rows = []
    for name, a, b in names:
        i, j = columns.index(a), columns.index(b)
        src = f"r_{min(i, j)}_{max(i, j)}"
        rows.append(F.struct(F.lit(a).alias("var_x"), F.lit(b).alias("var_y"), F.col(src).alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def group_extremes(
    means: DataFrame, key: str, metric: str, names: tuple[str, str, str, str]
) -> DataFrame:
    """One row: key and value of the lowest and of the highest non-null ``metric``.

    Ties go to the smallest key. ``names`` gives the four output columns (low
    key, low value, high key, high value). One partially aggregated pass over
    the per-group table.
    """
    low_key, low, high_key, high = names
    agg = means.where(F.col(metric).isNotNull() & F.col(key).isNotNull()).agg(
        F.min(F.struct(F.col(metric).alias("m"), F.col(key).alias("k"))).alias("_low"),
        F.min(F.struct((-F.col(metric)).alias("m"), F.col(key).alias("k"))).alias("_high"),
    )
    return agg.select(
        F.col("_low.k").alias(low_key),
        F.col("_low.m").alias(low),
        F.col("_high.k").alias(high_key),
        (-F.col("_high.m")).alias(high),
    )
