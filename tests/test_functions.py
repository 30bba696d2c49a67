"""Column functions and cleaning rules on hand-derived edge cases."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from urbanlens.functions import text
from urbanlens.plans.rentals import cleaning, queries
from urbanlens.plans.vacancies import jobs


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_price_text(spark):
    values = ["4 500 000 сўм", "1 200.50 у.е.", "400-500 $", "сумма по договору", "10 у.е./м²", "125 у. е."]
    assert _one(spark, values, text.amount_of) == ["4500000", "1200", "400", None, "10", "125"]
    assert _one(spark, values, text.currency_of) == ["сум", "у.е.", "$", "сум", "у.е.", "у.е."]
    assert _one(spark, values, text.has_price_marker) == [True] * 6


def test_rooms_from_title(spark):
    values = ["2-комнатная", "3-хонали", "4 xonali", "1-х комнатная", "Квартира 5 комн", None, "без номера"]
    assert _one(spark, values, text.rooms_from_title) == [2, 3, 4, None, 5, None, None]


def test_clock_hours(spark):
    values = ["06:00-22:30", "6:00 - 22:00", "22:00-06:00", "06.00-22.00", "06:00:00-22:00:00", None, "closed"]
    assert _one(spark, values, text.clock_hours) == [16.5, 16.0, -16.0, None, None, None, None]


def test_plain_decimal_and_strip(spark):
    values = [" 12 ", "12.50", "-3", "1e3", "12,5", "", " 7　", "5.", ".5", "1​"]
    assert _one(spark, values, text.plain_decimal) == [12.0, 12.5, -3.0, None, None, None, 7.0, None, None, None]
    assert _one(spark, ["-3"], lambda c: text.plain_decimal(c, signed=False)) == [None]
    assert _one(spark, ["\tАкташ  ", "x​"], text.strip_ws) == ["Акташ", "x​"]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (16.225,), (2.5,)], "x double")
    got = [r[0] for r in df.select(text.round_half_even(F.col("x"))).collect()]
    assert got == [round(0.125, 2), 1.01, 16.23, 2.5]


def _table(tmp_path, name, frame):
    d = tmp_path / "data"
    d.mkdir(exist_ok=True)
    frame.to_parquet(d / f"{name}.parquet", index=False)
    return str(d)


def test_clean_listings_price_filter(spark, tmp_path):
    # Listing rows made up for the test.
    rows = pd.DataFrame({
        "row_id": [1, 2, 3, 4, 5, 6],
        "title": ["a", "b", "c", "d", "e", "f"],
        "price": ["0", "1", "9999999", "10000000", "n/a", "300"],
        "currency": [None, "$", "сум", None, None, None],
        "rooms": ["2.0", None, "x", None, None, None],
        "area_m2": ["0", "40", None, None, None, "50"],
        "district": [None] * 6, "subdistrict": [None] * 6, "floor": [None] * 6,
        "total_floors": [None] * 6, "furnished": [None] * 6, "property_type": [None] * 6,
        "posted_date": [None] * 6, "url": [None] * 6,
    })
    d = _table(tmp_path, "listing_rows", rows)
    got = {r["row_id"]: r for r in cleaning.clean_listings(spark, d).collect()}
    assert sorted(got) == [2, 3, 6]
    assert got[2]["price_per_m2"] == pytest.approx(1 / 40) and got[2]["is_ue"] is False
    assert got[6]["currency"] == "у.е." and got[6]["is_ue"] is True
    bands = {r["band"]: r["count"] for r in queries.rent_price_bands(spark, d).collect()}
    assert bands["<300"] == 1 and sum(bands.values()) == 1


def test_price_band_edges(spark, tmp_path):
    prices = ["300", "301", "5000", "5001"]
    rows = pd.DataFrame({
        "row_id": range(4), "title": ["t"] * 4, "price": prices, "currency": ["у.е."] * 4,
        **{c: [None] * 4 for c in ["rooms", "area_m2", "district", "subdistrict", "floor",
                                   "total_floors", "furnished", "property_type", "posted_date", "url"]},
    })
    d = _table(tmp_path, "listing_rows", rows)
    bands = {r["band"]: r["count"] for r in queries.rent_price_bands(spark, d).collect()}
    assert bands == {"<300": 1, "300-500": 1, "500-750": 0, "750-1K": 0, "1K-1.5K": 0, ">1.5K": 1}


def test_clean_vacancies_rules(spark, tmp_path):
    # Vacancy records made up for the test.
    rows = pd.DataFrame({
        "row_id": [1, 2, 3, 4, 5, 6, 7, 8],
        "title": ["Senior Analyst / Junior Enterprise Architect", "Системный аналитик (middle/senior)",
                  "Data Analytics Engineering Trainee", "BI developer", None, "x", "x", "Аналитик"],
        "company": ["A", "B", "C", "D", "E", "F", "F", "G"],
        "location": ["Ташкент", "Акташ (Узбекистан)", " Ташкент ", "Ташкент", None, "Ташкент", "Ташкент ", "Ташкент"],
        "link": [f"l{i}" for i in range(8)],
        "salary_from": [6000000.0, 2200.0, 2000.0, 1000.0, None, None, None, 10.0],
        "salary_to": [None, 3000.0, None, None, None, None, None, 20.0],
        "currency": ["UZS", "USD", "EUR", "RUR", None, None, None, "KZT"],
    })
    d = _table(tmp_path, "vacancy_rows", rows)
    got = {r["row_id"]: r for r in jobs.clean_vacancies(spark, d).collect()}
    assert got[1]["level"] == "Junior" and got[1]["salary_uzs"] == 6000000.0
    assert got[2]["level"] == "Senior" and got[2]["salary_avg"] == 2600.0 and got[2]["salary_uzs"] == 32500000.0
    assert got[2]["location"] == "Акташ"
    assert (got[3]["level"], got[3]["role_type"]) == ("Junior", "Data Engineer")
    assert got[3]["salary_uzs"] == 27000000.0 and got[3]["location"] == "Ташкент"
    assert got[4]["role_type"] == "BI / Analytics" and got[4]["salary_uzs"] == 1000.0
    assert (got[5]["level"], got[5]["role_type"], got[5]["currency"]) == ("Not specified", "Other", "UZS")
    assert got[5]["salary_avg"] is None
    # Records differing only by a trailing space in the location are both kept.
    assert 6 in got and 7 in got
    assert got[8]["role_type"] == "Other" and got[8]["salary_uzs"] == 15.0


def test_posting_dates(spark):
    values = ["5 мая 2024", " 31 декабря 2023\n", "31 февраля 2024", "5 Мая 2024", "5 mai 2024",
              "Сегодня", "вчера ", "12 июня", "2024-05-05", "", None]
    dates = _one(spark, values, text.posting_date)
    assert [d.isoformat() if d else None for d in dates] == [
        "2024-05-05", "2023-12-31", None, "2024-05-05", None, None, None, None, None, None, None,
    ]
    periods = _one(spark, values, lambda c: text.posting_period(c, F.trunc(text.posting_date(c), "month")))
    assert periods == ["2024-05", "2023-12", "unknown", "2024-05", "unknown", "today", "yesterday",
                       "no year", "unknown", "unknown", "unknown"]


def test_listings_by_posting_month(spark, tmp_path):
    # Listing rows made up for the test: two in May, one unpriced, one in dollars, relative dates.
    posted = ["5 мая 2024", "20 мая 2024", "1 мая 2024", "3 мая 2024", "Сегодня", "Сегодня", None]
    prices = ["100", "300", None, "900", "200", "400", "50"]
    currencies = [None, "у.е.", None, "$", None, None, None]
    n = len(posted)
    rows = pd.DataFrame({
        "row_id": range(n), "title": ["t"] * n, "price": prices, "currency": currencies,
        **{c: [None] * n for c in ["rooms", "area_m2", "district", "subdistrict", "floor",
                                   "total_floors", "furnished", "property_type", "url"]},
        "posted_date": posted,
    })
    d = _table(tmp_path, "listing_rows", rows)
    got = [(r["period"], r["listings"], r["mean_price"], r["median_price"])
           for r in queries.rent_listings_by_posting_month(spark, d).collect()]
    assert got == [("2024-05", 2, 200.0, 200.0), ("today", 2, 300.0, 300.0), ("unknown", 1, 50.0, 50.0)]
