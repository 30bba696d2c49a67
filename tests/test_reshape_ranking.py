"""Reshaping, share, ranking and cleaning operators on small hand-built rows."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from urbanlens.operators import cleaning, ranking, stats
from urbanlens.plans.rentals import queries


def test_top_k_with_others_present_when_empty(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 5), ("c", 1)], "k string, count long")
    got = [tuple(r) for r in ranking.top_k_with_others(counts, "k", 5).orderBy("rank").collect()]
    assert got == [(1, "a", 5), (2, "b", 5), (3, "c", 1), (6, "Others", 0)]
    got2 = [tuple(r) for r in ranking.top_k_with_others(counts, "k", 1).orderBy("rank").collect()]
    assert got2 == [(1, "a", 5), (2, "Others", 6)]


def test_both_ends_may_repeat_keys(spark):
    means = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", None)], "k string, m double")
    got = sorted(tuple(r[c] for c in ("side", "rank", "k")) for r in ranking.both_ends(means, "m", "k", 2).collect())
    assert got == [("cheap", 1, "a"), ("cheap", 2, "b"), ("expensive", 1, "b"), ("expensive", 2, "a")]


def test_conditional_and_group_stats(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 10.0), (None, 4.0)], "k string, v double")
    seg = {r["segment"]: (r["mean"], r["count"]) for r in stats.conditional_stats(
        df, "v", [("small", df.v < 5), ("none", df.v > 100)]).collect()}
    assert seg == {"small": (8.0 / 3.0, 3), "none": (None, 0)}
    g = {r["k"]: (r["m"], r["s"]) for r in stats.group_stats(df, "k", [("m", "mean", "v"), ("s", "std", "v")]).collect()}
    assert g["a"] == (2.0, pytest.approx(np.std([1, 3], ddof=1)))
    assert g["b"] == (10.0, None)
    assert None not in g


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([(" 12.5 ", None), ("1e3", "x"), (None, None)], "Price string, Cur string")
    conf = cleaning.conform_columns(df, order=["price", "cur", "missing"], lower=True)
    assert conf.columns == ["price", "cur"]
    typed = cleaning.fill_defaults(cleaning.coerce_numeric(conf, ["price"]), {"cur": "у.е."})
    assert [tuple(r) for r in typed.collect()] == [(12.5, "у.е."), (None, "x"), (None, "у.е.")]
    nums = spark.createDataFrame([(0.0,), (1.0,), (5.0,), (None,)], "x double")
    assert [r.x for r in cleaning.filter_range(nums, "x", 0, 5).collect()] == [1.0]
    assert [r.x for r in cleaning.filter_range(nums, "x", 0, 5, closed="both").collect()] == [0.0, 1.0, 5.0]
    assert cleaning.drop_missing(nums, ["x"]).count() == 3


def test_approx_quartiles_within_rank_error(spark, sf001):
    approx = {r["district"]: r for r in queries.rent_district_price_quantiles_approx(spark, sf001).collect()}
    ue = queries._ue(spark, sf001).where("district is not null").select("district", "price").toPandas()
    for district, group in ue.groupby("district"):
        prices = np.sort(group["price"].to_numpy())
        n = len(prices)
        row = approx[district]
        assert row["n"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            value = row[name]
            assert value in prices
            lo = np.searchsorted(prices, value, side="left")
            hi = np.searchsorted(prices, value, side="right")
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_summary_table_rounds_half_even_and_orders(spark):
    df = spark.createDataFrame(
        [("b", "r1", 0.125), ("b", "r2", 0.125), ("a", "r1", 1.015), ("a", "r1", None)],
        "k string, r string, v double",
    )
    got = [tuple(r) for r in stats.summary_table(
        df, "k", [("routes", "distinct", "r"), ("mean", "mean", "v"), ("top", "max", "v")]).collect()]
    assert got == [("a", 1, 1.01, 1.01), ("b", 2, 0.12, 0.12)]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_full_ranking_is_numbered_across_range_partitions(spark, reuse):
    rng = np.random.default_rng(7)
    counts = rng.integers(0, 50, size=500).tolist()
    rows = [(f"k{i:03d}", int(c)) for i, c in enumerate(counts)]
    # Many equal counts, so the key must break ties across partition boundaries.
    df = spark.createDataFrame(rows, "key string, count bigint").repartition(5)
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = [(r["rank"], r["key"], r["count"]) for r in
               ranking.rank_by(df, "count", "key").collect()]
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, k, c) for i, (k, c) in enumerate(expected)]


def test_full_ranking_of_empty_input(spark):
    df = spark.createDataFrame([], "key string, count bigint")
    assert ranking.rank_by(df, "count", "key").collect() == []


def test_attached_scalars_are_null_without_a_scalar_row(spark):
    rows = spark.createDataFrame([(1,), (2,)], "bin int")
    none = spark.createDataFrame([], "median double, mean double")
    got = [tuple(r) for r in stats.attach_scalars(rows, none).orderBy("bin").collect()]
    assert got == [(1, None, None), (2, None, None)]
    one = spark.createDataFrame([(3.5, 2.0)], "median double, mean double")
    got = [tuple(r) for r in stats.attach_scalars(rows, one).orderBy("bin").collect()]
    assert got == [(1, 3.5, 2.0), (2, 3.5, 2.0)]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_full_ranking_of_many_keys_with_another_column(spark, reuse):
    from urbanlens.operators.ordered import row_numbers, with_positions

    before = spark.conf.get("spark.sql.exchange.reuse", "true")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        keys = spark.range(200_000).select(
            (F.col("id") * 7919 % 200_003).alias("key"), F.concat(F.lit("name "), F.col("id")).alias("name"))
        ranked = row_numbers(keys, [F.col("key")])
        wrong = ranked.withColumn("before", F.lag("rank").over(Window.partitionBy(F.lit(1)).orderBy("key"))).where(
            "rank <> coalesce(before, 0) + 1")
        assert (ranked.count(), wrong.count()) == (200_000, 0)
        weighted = spark.range(200_000).select(F.lit("a").alias("g"), (F.col("id") * 7919 % 200_003).alias("v"), F.lit(1).alias("_w"))
        placed = with_positions(weighted, ["g"], "v").withColumn("before", F.row_number().over(Window.partitionBy("g").orderBy("v")) - 1)
        assert placed.where("_before <> before or _n <> 200000").count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_completeness_of_a_table_without_rows(spark):
    from urbanlens.operators.stats import completeness

    got = completeness(spark.createDataFrame([], "a string"), ["a"]).first()
    assert (got["total"], got["missing_pct"]) == (0, None)
