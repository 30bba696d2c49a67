"""Flats posted again under another url, found by record linkage.

A repost has another url and price, and may lack a detail or state another one. Ads
are compared where they agree in all attributes but one and their prices lie close.
How much each agreement and each price change tells is learned from the ads
themselves: chance agreement from how common the values are, agreement among reposts
by expectation maximisation over the patterns of all compared pairs. Pairs that are
more likely the same flat than not are linked, and linked ads form a flat.

Ads with equal content are compared once. Urls only name the ads.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlens.checkpoints import materialize
from urbanlens.functions.text import nonempty, plain_decimal
from urbanlens.operators.components import connected_components
from urbanlens.plans.rentals.cleaning import NUMERIC_COLUMNS

ATTRIBUTES = ["title", "rooms", "area_m2", "district", "subdistrict", "floor", "total_floors", "furnished", "property_type"]
#: Prices are compared in steps of one percent, up to this many.
PRICE_STEPS = 10
#: Stated attributes that two ads must have in common; fewer tell nothing.
LEAST_STATED = 4
_MISSING, _DIFFERS, _AGREES = 0, 1, 2


def _contents(ads: DataFrame) -> DataFrame:
    """(values, price, id, ads): distinct contents with the smallest url; values are hashes, null where not stated."""
    value = lambda c: plain_decimal(F.col(c)).cast("string") if c in NUMERIC_COLUMNS else nonempty(F.col(c))
    hashed = lambda c: F.when(value(c).isNotNull(), F.xxhash64(F.lit(c), value(c)))
    price = plain_decimal(F.col("price"))
    return ads.select("url", F.array(*map(hashed, ATTRIBUTES)).alias("values"), F.when(price > 0, price).alias("price"))


def _patterns(contents: DataFrame) -> DataFrame:
    """(a, b, pattern) of all contents that agree in all attributes but one, with prices close or both missing."""
    def without(i: int) -> Column:
        rest = F.transform("values", lambda x, at: F.when(at != i, x))
        return F.when(F.size(F.array_compact(rest)) >= LEAST_STATED, F.xxhash64(F.lit(i), rest))

    others = F.array(*map(without, range(len(ATTRIBUTES))))
    band = F.coalesce(F.floor(F.log("price") / math.log1p(PRICE_STEPS / 100)), F.lit(-1)).cast("int")
    keyed = contents.select("id", "values", "price", band.alias("band"), F.explode(F.array_compact(others)).alias("key"))
    left = keyed.select("key", F.explode(F.when(F.col("band") >= 0, F.array("band", F.col("band") - 1)).otherwise(F.array("band"))).alias("near"),
                        F.col("band").alias("own"), F.struct("id", "values", "price").alias("a"))
    right = keyed.select("key", F.col("band").alias("near"), F.struct("id", "values", "price").alias("b"))
    # Sizes are estimated without the rows that explode adds, so either side could seem small enough to broadcast.
    pairs = left.join(right.hint("merge"), ["key", "near"]).where((F.col("own") != F.col("near")) | (F.col("a.id") < F.col("b.id")))
    code = lambda x, y: F.when(x.isNull() | y.isNull(), _MISSING).when(x == y, _AGREES).otherwise(_DIFFERS)
    low, high = F.least("a.price", "b.price"), F.greatest("a.price", "b.price")
    change = F.when(F.col("a.price").isNotNull() & F.col("b.price").isNotNull(), F.round(100 * (1 - low / high)).cast("int")).otherwise(-1)
    return pairs.select(
        F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"),
        F.concat(F.zip_with("a.values", "b.values", code), F.array(change)).alias("pattern")
    ).where(F.element_at("pattern", -1) <= PRICE_STEPS).distinct()


def _chance(contents: DataFrame) -> tuple[list[float], np.ndarray]:
    """How often two ads agree by chance: per attribute, and per price change in percent."""
    values = contents.select(F.posexplode("values").alias("at", "value")).where("value is not null").groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
    shares = {r["at"]: r.share for r in values.groupBy("at").agg((F.sum(F.col("n").cast("double") ** 2) / F.sum("n") ** 2).alias("share")).collect()}
    # One row per percent of price, whatever the number of ads.
    steps = contents.where("price is not null").groupBy(F.round(F.log("price") / math.log(1.01)).cast("int").alias("step")).agg(F.count(F.lit(1)).alias("n")).collect()
    prices, total = Counter({r.step: r.n for r in steps}), max(sum(r.n for r in steps), 1)
    changes = [sum(n * prices[s + k] for s, n in prices.items()) * (2 if k else 1) / total**2 for k in range(PRICE_STEPS + 1)]
    return [shares.get(i, 1.0) for i in range(len(ATTRIBUTES))], np.maximum(changes, 1e-12)


def fit_weights(patterns: list[tuple[list[int], int]], ads: int, agree: list[float], changes: np.ndarray, rounds: int = 50) -> list[bool]:
    """For each (pattern, pairs), whether its pairs are more likely the same flat than not."""
    codes = np.array([p for p, _ in patterns]).reshape(-1, len(ATTRIBUTES) + 1)
    pairs, change = np.array([n for _, n in patterns], float), codes[:, -1]
    stated, same = codes[:, :-1] != _MISSING, codes[:, :-1] == _AGREES
    agree = np.clip(agree, 1e-9, 1 - 1e-9)
    known = change >= 0
    by_chance = np.where(stated, np.where(same, np.log(agree), np.log1p(-agree)), 0).sum(1) + np.where(known, np.log(changes[change]), 0)
    all_pairs = max(ads * (ads - 1) / 2, 1)
    share, among, moved = min(0.1 * ads / all_pairs, 0.5), np.full(len(ATTRIBUTES), 0.9), np.full(PRICE_STEPS + 1, 1 / (PRICE_STEPS + 1))
    for _ in range(rounds):
        by_repost = np.where(stated, np.where(same, np.log(among), np.log1p(-among)), 0).sum(1) + np.where(known, np.log(moved[change]), 0)
        odds = by_repost - by_chance + math.log(share) - math.log1p(-share)
        likely = pairs / (1 + np.exp(-np.clip(odds, -500, 500)))
        share = np.clip(likely.sum() / all_pairs, 1e-300, 0.5)
        among = (likely @ same + 9) / (likely @ stated + 10)
        moved = (np.bincount(change[known], likely[known], PRICE_STEPS + 1) + 0.1) / (likely[known].sum() + 0.1 * (PRICE_STEPS + 1))
    return (odds > 0).tolist()


def link_reposts(ads: DataFrame) -> DataFrame:
    """(url, flat): ``flat`` is the smallest url among all ads taken for the same flat. ``ads`` has one row per url."""
    rows = materialize(_contents(ads))
    contents = materialize(rows.groupBy("values", "price").agg(F.min("url").alias("id"), F.count(F.lit(1)).alias("ads")))
    patterns = materialize(_patterns(contents))
    # Patterns are as many as the attributes allow, however many ads there are.
    counts = [(list(r.pattern), r.n) for r in patterns.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).collect()]
    if not counts:
        return rows.select("url", F.col("url").alias("flat"))
    linked = [p for (p, _), same in zip(counts, fit_weights(counts, contents.count(), *_chance(contents))) if same]
    chosen = F.concat_ws(",", "pattern").isin([",".join(map(str, p)) for p in linked])
    flats = connected_components(patterns.where(chosen).select("a", "b"))
    found = contents.join(flats, F.col("id") == F.col("node"), "left").select(
        "values", F.coalesce("price", F.lit(-1.0)).alias("price"), F.when(F.size(F.array_compact("values")) >= LEAST_STATED, F.coalesce("root", "id")).alias("flat"))
    return rows.withColumn("price", F.coalesce("price", F.lit(-1.0))).join(found, ["values", "price"], "left").select("url", F.coalesce("flat", "url").alias("flat"))
