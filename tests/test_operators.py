"""Generic operators against NumPy and plain-Python versions of the same statistics."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from urbanlens.operators import distributions, ordered, stats
from urbanlens.operators.cleaning import dedup_first


def _frame(spark, pairs, schema="g string, v double"):
    return spark.createDataFrame(pairs, schema)


def _groups(pairs):
    out = {}
    for g, v in pairs:
        if g is not None and v is not None:
            out.setdefault(g, []).append(v)
    return out


def _skewed(seed, n=3000):
    rng = np.random.default_rng(seed)
    # One hot group holds most rows; values repeat heavily.
    groups = rng.choice(["hot", "a", "b", None], size=n, p=[0.7, 0.15, 0.1, 0.05])
    values = np.round(rng.lognormal(5, 1, size=n), 1)
    values[rng.random(n) < 0.3] = 300.0
    vals = [None if rng.random() < 0.02 else float(v) for v in values]
    return [(None if g is None else str(g), v) for g, v in zip(groups, vals)]


@pytest.mark.parametrize("partitions", [1, 5])
def test_exact_quantiles_match_numpy(spark, partitions):
    pairs = _skewed(1)
    df = _frame(spark, pairs).repartition(partitions)
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p90": 0.9}
    got = {r["g"]: r for r in ordered.exact_quantiles(df, ["g"], "v", probs).collect()}
    for g, vals in _groups(pairs).items():
        assert got[g]["n"] == len(vals)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(np.percentile(vals, p * 100), rel=1e-12)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=40))
def test_exact_quantiles_small_samples(spark, values):
    df = _frame(spark, [("x", float(v)) for v in values])
    row = ordered.exact_quantiles(df, [], "v", {"m": 0.5, "q": 0.3}).first()
    assert row["m"] == pytest.approx(np.percentile(values, 50))
    assert row["q"] == pytest.approx(np.percentile(values, 30))


def _box(vals):
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    iqr = q3 - q1
    a = np.asarray(vals)
    lo = a[a >= q1 - 1.5 * iqr].min()
    hi = a[a <= q3 + 1.5 * iqr].max()
    lo, hi = min(lo, q1), max(hi, q3)
    return q1, med, q3, lo, hi, int(((a < lo) | (a > hi)).sum())


def test_box_stats_match_brute_force(spark):
    pairs = _skewed(2)
    got = {r["g"]: r for r in ordered.box_stats(_frame(spark, pairs), ["g"], "v").collect()}
    for g, vals in _groups(pairs).items():
        q1, med, q3, lo, hi, out = _box(vals)
        r = got[g]
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
        assert (r["whisker_lo"], r["whisker_hi"]) == pytest.approx((lo, hi))
        assert r["n_outliers"] == out


def test_cumulative_percent_is_positional(spark):
    pairs = _skewed(3)
    df = _frame(spark, pairs)
    got = sorted((r["v"], r["cum_pct"]) for r in ordered.cumulative_percent(df, "v", 97).collect())
    vals = sorted(v for _, v in pairs if v is not None)
    n = len(vals)
    expected = [(v, (i + 1) / n * 100) for i, v in enumerate(vals)]
    assert len(got) == n
    assert [v for v, _ in got] == [v for v, _ in expected]
    assert [c for _, c in got] == pytest.approx([c for _, c in expected])


@pytest.mark.parametrize("bins", [1, 7, 40])
def test_histogram_matches_numpy(spark, bins):
    pairs = _skewed(4)
    vals = [v for _, v in pairs if v is not None]
    rows = distributions.histogram(_frame(spark, pairs), "v", bins).collect()
    counts, edges = np.histogram(vals, bins=bins)
    assert [r["count"] for r in rows] == counts.tolist()
    assert [r["lo"] for r in rows] == pytest.approx(edges[:-1].tolist())
    assert rows[-1]["hi"] == edges[-1]


def test_histogram_of_constant_column(spark):
    rows = distributions.histogram(_frame(spark, [("a", 3.0)] * 4), "v", 4).collect()
    counts, edges = np.histogram([3.0] * 4, bins=4)
    assert [r["count"] for r in rows] == counts.tolist()
    assert [r["lo"] for r in rows] == pytest.approx(edges[:-1].tolist())


def test_density_curve_matches_formula(spark):
    pairs = _skewed(5)
    vals = np.asarray([v for _, v in pairs if v is not None])
    rows = distributions.density_curve(_frame(spark, pairs), "v", 50).collect()
    n, s = len(vals), vals.std(ddof=1)
    h = s * n ** (-0.2)
    xs = np.linspace(vals.min(), vals.max(), 50)
    dens = [np.exp(-(((x - vals) / h) ** 2) / 2).sum() / (n * h * math.sqrt(2 * math.pi)) for x in xs]
    assert [r["x"] for r in rows] == pytest.approx(xs.tolist())
    assert [r["density"] for r in rows] == pytest.approx(dens, rel=1e-9)


def test_density_curve_empty_without_spread(spark):
    assert distributions.density_curve(_frame(spark, [("a", 1.0)] * 3), "v", 10).count() == 0


def test_most_common_breaks_ties_by_smallest(spark):
    df = _frame(spark, [("a", 2.0), ("a", 1.0), ("a", 2.0), ("a", 1.0), ("a", None), ("b", 5.0)])
    got = {r["g"]: (r["mode"], r["mode_count"]) for r in stats.most_common(df, "v", ["g"]).collect()}
    assert got == {"a": (1.0, 2), "b": (5.0, 1)}


def test_correlation_matrix_handles_constant_and_nulls(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, None, 5.0), (4.0, 7.9, 5.0)]
    df = spark.createDataFrame(rows, "x double, y double, c double")
    got = {(r["var_x"], r["var_y"]): r["r"] for r in stats.correlation_matrix(df, ["x", "y", "c"]).collect()}
    both = [(x, y) for x, y, _ in rows if y is not None]
    expected = np.corrcoef([b[0] for b in both], [b[1] for b in both])[0, 1]
    assert got[("x", "y")] == pytest.approx(expected)
    assert got[("y", "x")] == got[("x", "y")]
    assert got[("x", "x")] == 1.0
    assert got[("c", "c")] is None and got[("x", "c")] is None


def test_dedup_first_keeps_lowest_order_with_null_keys_equal(spark):
    rows = [(5, "a", None, "x"), (2, "a", None, "y"), (3, "b", "k", "z"), (9, "b", "k", "w")]
    df = spark.createDataFrame(rows, "id long, k1 string, k2 string, payload string")
    got = sorted(tuple(r) for r in dedup_first(df, ["k1", "k2"], ["id"]).collect())
    assert got == [(2, "a", None, "y"), (3, "b", "k", "z")]


def test_exact_quantiles_without_exchange_reuse(spark):
    pairs = _skewed(6)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r["g"]: r["m"] for r in ordered.exact_quantiles(
            _frame(spark, pairs).repartition(3), ["g"], "v", {"m": 0.5}).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    for g, vals in _groups(pairs).items():
        assert got[g] == pytest.approx(np.percentile(vals, 50))


def test_operators_on_empty_input(spark):
    empty = _frame(spark, [], "g string, v double")
    hist = distributions.histogram(empty, "v", 4).collect()
    assert [r["count"] for r in hist] == [0, 0, 0, 0]
    assert (hist[0]["lo"], hist[-1]["hi"]) == (0.0, 1.0)
    summary = stats.describe(empty, "v").collect()
    assert len(summary) == 1 and summary[0]["count"] == 0 and summary[0]["median"] is None
    assert ordered.exact_quantiles(empty, ["g"], "v", {"m": 0.5}).count() == 0
    assert ordered.box_stats(empty, ["g"], "v").count() == 0
    assert ordered.cumulative_percent(empty, "v").count() == 0
    assert distributions.density_curve(empty, "v", 10).count() == 0
    keys = spark.createDataFrame([], "g string")
    assert distributions.violin_stats(empty, "g", "v", keys, 10).count() == 0
    assert [tuple(r) for r in stats.most_common(empty, "v").collect()] == [(None, None)]
    assert stats.most_common(empty, "v", ["g"]).count() == 0


def test_band_counts_and_labels_at_edges_nulls_and_nan(spark):
    edges, labels = [0.0, 10.0, 20.0], ["low", "high"]
    values = [None, float("nan"), -1.0, 0.0, 0.5, 10.0, 10.5, 20.0, 20.5, 15.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [tuple(r) for r in distributions.band_counts(df, "x", edges, labels).collect()]
    # Right-closed bands: (0, 10] holds 0.5 and 10; (10, 20] holds 10.5, 15 and 20.
    assert got == [(1, "low", 2), (2, "high", 3)]
    labelled = df.select(distributions.band_label(F.col("x"), edges, labels).alias("b"))
    assert sorted((r["b"] or "-") for r in labelled.collect()) == sorted(
        ["-", "-", "-", "-", "low", "low", "high", "high", "-", "high"]
    )


def test_band_counts_of_empty_input(spark):
    df = spark.createDataFrame([], "x double")
    got = [tuple(r) for r in distributions.band_counts(df, "x", [0.0, 1.0], ["a"]).collect()]
    assert got == [(1, "a", 0)]
