"""Ad register, posting ages, fair prices, fetch triage and new vacancies on rows made up for the tests."""

import datetime as dt
import json

import numpy as np
import pytest
from urbanlens.plans.rentals.cleaning import LISTING_FIELDS
from urbanlens.plans.rentals.fair_price import fair_prices
from urbanlens.plans.rentals.sightings import age_bands, register_ads
from urbanlens.streaming.api_pages import API_PAGE_SCHEMA, stream_new_vacancies


def at(day, month=5, hour=12):
    return dt.datetime(2024, month, day, hour)


def listings(spark, rows):
    schema = "row_id long, " + ", ".join(f"{c} string" for c in LISTING_FIELDS)
    return spark.createDataFrame([(i, *(row.get(c) for c in LISTING_FIELDS)) for i, row in enumerate(rows)], schema)


def fetches(spark, times):
    return spark.createDataFrame([(i, t) for i, t in enumerate(times) if t], "row_id long, fetched_at timestamp")


def test_register_keeps_the_latest_known_values(spark):
    rows = [
        {"url": "a", "price": "500", "currency": "$", "rooms": "2", "title": "old"},
        {"url": "a", "price": "0", "rooms": "many", "title": "", "district": " X "},
        {"url": "a", "price": "700", "rooms": "3", "title": "undated"},
        {"url": "", "price": "1"}, {"price": "1"}, {"url": "b"},
    ]
    got = {r["url"]: r for r in register_ads(listings(spark, rows), fetches(spark, [at(1), at(2), None, at(1), at(1), None])).collect()}
    assert set(got) == {"a", "b"}
    a = got["a"]
    assert (a["sightings"], a["first_seen"], a["last_seen"]) == (3, at(1), at(2))
    assert (a["price"], a["currency"], a["rooms"], a["title"], a["district"]) == (500.0, "$", 2.0, "old", " X ")
    assert tuple(got["b"])[1:] == (1,) + (None,) * 13


def test_posting_ages(spark):
    cases = [
        (" СЕГОДНЯ ", at(10), "today"), ("Вчера", at(10), "yesterday"), ("10 мая", at(10), "today"),
        ("9 мая 2024", at(10), "yesterday"), ("1 Мая", at(10), "this month"), ("30 апреля", at(10), "older"),
        ("11 мая", at(10), "older"), ("11 мая 2024", at(10), "unknown"), ("31 июня", at(10), "unknown"),
        ("29 февраля", dt.datetime(2023, 3, 1), "older"), ("5 foo", at(10), "unknown"), (None, at(10), "unknown"),
        ("Сегодня", None, "unknown"),
    ]
    for text, time, band in cases:
        rows = listings(spark, [{"price": "100", "posted_date": text}])
        got = {r["band"]: (r["listings"], r["mean_price"]) for r in age_bands(rows, fetches(spark, [time]).union(fetches(spark, [None]))).collect()}
        assert len(got) == 5 and got[band] == (1, 100.0), (text, got)


@pytest.mark.parametrize("dependent", [False, True])
def test_fair_prices_match_least_squares(spark, dependent):
    rng = np.random.default_rng(1)
    districts, rooms = rng.integers(0, 4, 60), rng.integers(1, 5, 60).astype(float)
    area = np.exp(rooms) if dependent else rng.uniform(20, 90, 60)
    districts[0] = 9
    price = 10 * area ** 0.8 * rng.uniform(0.7, 1.4, 60)
    rows = [(i, str(d), float(p), float(z), float(m), True) for i, (d, p, z, m) in enumerate(zip(districts, price, rooms, area))]
    rows += [(98, None, 5.0, 1.0, 30.0, True), (99, "1", 5.0, 1.0, 0.0, True)]
    clean = spark.createDataFrame(rows, "row_id long, district string, price double, rooms double, area_m2 double, is_ue boolean")
    got = {r["row_id"]: r for r in fair_prices(clean).collect()}
    design = np.column_stack([districts[:, None] == np.unique(districts), np.log(area), rooms]).astype(float)
    want = np.exp(design @ np.linalg.lstsq(design, np.log(price), rcond=None)[0])
    assert len(got) == 60
    assert np.allclose([got[i]["fair_price"] for i in range(60)], want, rtol=1e-8)
    assert got[0]["ratio"] == pytest.approx(1)
    assert fair_prices(clean.limit(0)).collect() == []


def test_new_vacancies_count_late_pages(spark, tmp_path):
    def arrive(page_id, time, *items):
        body = json.dumps({"items": [{"name": name, "alternate_url": link, "salary": pay and {"from": pay}} for name, link, pay in items]})
        spark.createDataFrame([(page_id, "q", 0, 200, time, body)], API_PAGE_SCHEMA).write.mode("append").parquet(str(tmp_path / "in"))
        stream_new_vacancies(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "progress")).awaitTermination()
        return {tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()}

    day = dt.date(2024, 5, 2)
    assert arrive(1, at(2), ("Data Analyst", "x", 5.0), ("Cook", "y", None), ("Cook", None, None)) == {
        (day, "Data Analyst", 1, 1), (day, "Other", 1, 0)}
    assert arrive(2, at(1), ("Data Engineer", "x", None)) == {(dt.date(2024, 5, 1), "Data Engineer", 1, 0), (day, "Other", 1, 0)}
