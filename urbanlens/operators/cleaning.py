"""Cleaning operators: keep-first deduplication, rule-based labels, currency conversion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row (smallest ``order``) per key; null keys count as equal.

    Written as a grouped ``min`` over a struct that starts with the order
    columns, so Spark combines duplicates map-side before the shuffle and a key
    shared by a large part of the rows never reaches one task whole.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    row = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    firsts = df.groupBy(*[F.col(k) for k in keys]).agg(F.min(row).alias("_first"))
    return firsts.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [*order, *rest]]).select(
        *df.columns
    )


def classify(text: Column, rules: Sequence[tuple[Sequence[str], str]], default: str) -> Column:
    """Label of the first rule with a keyword contained in lower-cased ``text``.

    Null text takes the default.
    """
    lowered = F.lower(text)
    expr = None
    for words, label in rules:
        cond = None
        for w in words:
            c = lowered.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr, F.lit(default)) if expr is not None else F.lit(default)


def convert_currency(
    amount: Column, currency: Column, rates: Mapping[str, float], default_rate: float = 1.0
) -> Column:
    """``amount`` times the rate of ``currency``; unknown currencies use ``default_rate``.

    The rate table is a literal map evaluated inside generated code.
    """
    pairs = []
    for code, rate in rates.items():
        pairs += [F.lit(code), F.lit(float(rate))]
    rate = F.coalesce(F.try_element_at(F.create_map(*pairs), currency), F.lit(float(default_rate)))
    return amount * rate


def replace_values(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; others pass through."""
    expr = c
    for old, new in mapping.items():
        expr = F.when(c == F.lit(old), F.lit(new)).otherwise(expr)
    return expr


def range_midpoint(lo: Column, hi: Column) -> Column:
    """Mean of the present bounds: one bound gives itself, none gives null."""
    return F.coalesce((lo + hi) / 2.0, lo, hi)


def conform_columns(
    df: DataFrame,
    order: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    lower: bool = False,
) -> DataFrame:
    """Lower-case and rename column names, then keep ``order`` (absent names skipped)."""
    out = df
    if lower:
        out = out.toDF(*[c.lower() for c in out.columns])
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    if order is not None:
        out = out.select(*[c for c in order if c in out.columns])
    return out


def coerce_numeric(df: DataFrame, columns: Sequence[str], signed: bool = True) -> DataFrame:
    """Text columns to doubles: plain decimals (after stripping) keep their value, others null."""
    from urbanlens.functions.text import plain_decimal

    return df.select(
        *[plain_decimal(F.col(c), signed).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls of the named columns with their defaults."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every named column is present."""
    return df.dropna(subset=list(columns))


def filter_range(df: DataFrame, col: str, lo=None, hi=None, closed: str = "neither") -> DataFrame:
    """Rows with ``col`` inside the range; ``closed`` is neither, left, right or both.

    A missing bound leaves that side open.
    """
    c = F.col(col)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & ((c >= lo) if closed in ("left", "both") else (c > lo))
    if hi is not None:
        cond = cond & ((c <= hi) if closed in ("right", "both") else (c < hi))
    return df.where(cond)


def segment(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose ``col`` equals one of ``values``."""
    return df.where(F.col(col).isin(*values))


def unit_price(price: Column, size: Column) -> Column:
    """``price / size`` where size is present and not 0, else null."""
    return F.when(size.isNotNull() & (size != 0), price / size)
