"""Histories, spans, comparables and skylines against plain loops, on rows made up for the tests."""

import datetime as dt
import json
import random
import re
from collections import Counter, defaultdict

import pytest

from urbanlens.operators.scans import in_ranges, last_before, running_count
from urbanlens.operators.skyline import skyline
from urbanlens.plans.listings.prices import price_periods
from urbanlens.plans.rentals import queries
from urbanlens.plans.rentals.choice import comparable_ads
from urbanlens.plans.rentals.cleaning import clean_listings
from urbanlens.plans.rentals.report import write_report
from urbanlens.plans.rentals.sightings import listings_from_crawl_files
from urbanlens.plans.rentals.weekly import ads_by_span, weekly_sketches
from urbanlens.plans.vacancies.jobs import ROLE_RULES
from urbanlens.plans.vacancies.requirements import requirement_words
from urbanlens.sources.tables import API_PAGES, read_table

START = dt.datetime(2024, 5, 1)


def test_running_values_of_a_key_with_most_rows(spark):
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 0.8 else rnd.choice("abc"), i, rnd.choice([None, None, None, 1, 2])) for i in range(3000)]
    ranged = in_ranges(spark.createDataFrame(rows, "k string, i int, v int"), ["k"], ["i"], 13)
    assert ranged.where("k = 'hot'").select("_part").distinct().count() > 5
    found = running_count(last_before(ranged, ["k"], ["i"], ranged["v"]), ["k"], ["i"], ranged["v"].isNotNull(), "n")
    got = {(r.k, r.i): (r.before, r.n) for r in found.collect()}
    last, n = {}, Counter()
    for k, i, v in rows:
        n[k] += v is not None
        assert got[k, i] == (last.get(k), n[k])
        last[k] = v or last.get(k)


def test_price_periods(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice([1, 1, 1, 2, None]), START + dt.timedelta(hours=rnd.randint(0, 900)), i, rnd.choice([50.0, 100.0, 100.0, 0.0, None])) for i in range(800)]
    table = spark.createDataFrame(rows, "ad long, seen_at timestamp, sighting_id long, price double")
    want = []
    for ad in (1, 2):
        runs = []
        for _, at, _, price in sorted((r for r in rows if r[0] == ad and r[3]), key=lambda r: r[1:]):
            if not runs or runs[-1][0] != price:
                runs.append([price, at.date(), at.date(), 0])
            runs[-1][2], runs[-1][3] = at.date(), runs[-1][3] + 1
        want += [(ad, i + 1, *r, None if i == 0 else 100 * (r[0] / runs[i - 1][0] - 1)) for i, r in enumerate(runs)]
    assert sorted(map(tuple, price_periods(table).collect()), key=lambda r: r[:2]) == want
    assert price_periods(table.limit(0)).collect() == []


def test_comparable_ads(spark):
    rnd = random.Random(5)
    rows = [(f"u{i:03}", rnd.choice(["у.е.", "у.е.", "$"]), rnd.choice([None, 100.0 + i]), rnd.choice(["X", "X", "Y"]), rnd.choice([1.0, 2.0, None]),
             rnd.choice([0.0, 30.0, 30.0, 31.5, 40.0, 47.0, 90.0]), rnd.choice([None, START, START + dt.timedelta(days=rnd.randint(0, 3))])) for i in range(200)]
    table = spark.createDataFrame(rows, "url string, currency string, price double, district string, rooms double, area_m2 double, last_seen timestamp")
    ads = [r for r in rows if r[1] == "у.е." and r[2] and r[4] and r[5]]
    want = set()
    for a in ads:
        others = [b for b in ads if b[3:5] == a[3:5] and b[0] != a[0]]
        others.sort(key=lambda b: (abs(b[5] - a[5]), b[6] is None, -(b[6].timestamp() if b[6] else 0), b[0]))
        want |= {(a[0], i, b[0], b[5], b[2]) for i, b in enumerate(others[:5], 1)}
    assert len(want) > 200 and {tuple(r) for r in comparable_ads(table).collect()} == want


def test_skyline_of_many_partitions(spark, monkeypatch):
    monkeypatch.setattr("urbanlens.operators.skyline.BLOCK", 50)
    rnd = random.Random(6)
    rows = [(rnd.choice("aab"), float(rnd.randint(1, 40)), float(rnd.randint(1, 30)), float(rnd.randint(1, 4))) for _ in range(900)]
    beats = lambda a, b: a[0] == b[0] and a[1] <= b[1] and a[2] >= b[2] and a[3] >= b[3] and a != b
    want = {(*r, sum(beats(r, o) for o in rows)) for r in rows if not any(beats(o, r) for o in rows)}
    found = skyline(spark.createDataFrame(rows, "g string, p double, a double, r double").repartition(7), "g", lower=["p"], higher=["a", "r"])
    assert {tuple(r) for r in found.collect()} == want


def test_ads_by_span_within_the_stated_error(spark):
    rnd = random.Random(8)
    rows = [(i, rnd.choice(["X", "X", "Y", None]), f"u{rnd.randint(0, 9000)}", START + dt.timedelta(days=rnd.randint(0, 40))) for i in range(40_000)]
    rows += [(90_000, "Z", "", START), (90_001, "Z", "one", START)]
    listings = spark.createDataFrame([r[:3] for r in rows], "row_id long, district string, url string")
    fetches = spark.createDataFrame([(r[0], r[3]) for r in rows], "row_id long, fetched_at timestamp")
    seen = defaultdict(set)
    for _, district, url, at in rows:
        if district and url:
            seen[district, at.date() - dt.timedelta(days=at.weekday())].add(url)
    got = {(r.district, r.from_week, r.to_week): r.ads for r in ads_by_span(weekly_sketches(listings, fetches)).collect()}
    want = {(d, a, b): len(set().union(*(u for (e, w), u in seen.items() if e == d and a <= w <= b))) for d, a in seen for e, b in seen if d == e and a <= b}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= max(1, 0.03 * n) for k, n in want.items())


def test_requirement_words(spark, sf0001):
    first = {}
    for page in sorted(read_table(spark, sf0001, API_PAGES).collect(), key=lambda r: r.page_id):
        try:
            items = json.loads(page.body or "null")
        except ValueError:
            continue
        for item in (items or {}).get("items") or []:
            if item.get("alternate_url"):
                first.setdefault(item["alternate_url"], item)
    roles, everyone = defaultdict(list), []
    for item in first.values():
        words = {w.lower() for w in re.findall(r"[^\W_]+", (item.get("snippet") or {}).get("requirement") or "")}
        if words:
            title = (item.get("name") or "").lower()
            roles[next((role for keys, role in ROLE_RULES if any(k in title for k in keys)), "Other")].append(words)
            everyone.append(words)
    want = {}
    for role, own in roles.items():
        rest = len(everyone) - len(own)
        share = {w: (100 * sum(w in v for v in own) / len(own), 100 * (sum(w in v for v in everyone) - sum(w in v for v in own)) / rest if rest else 0.0) for w in set().union(*own)}
        for rank, (word, shares) in enumerate(sorted(share.items(), key=lambda x: (-round(x[1][0] - x[1][1], 6), x[0].encode()))[:10], 1):
            want[role, rank] = (word, *map(pytest.approx, shares))
    got = {(r.role_type, r["rank"]): (r.word, r.share, r.other_share) for r in requirement_words(read_table(spark, sf0001, API_PAGES)).collect()}
    assert len(want) > 20 and got == want


def test_merged_crawl_files(spark, tmp_path):
    (tmp_path / "listings-2024-05-02.csv").write_text("url,price,rooms,title\na,500,2,\"new\nline\"\na,0,x,\nb,7,,\n,9,9,nobody\n")
    (tmp_path / "listings-2024-05-01.csv").write_text("TITLE,FURNISHED,URL,PRICE\nold,Да,a,400\n")
    (tmp_path / "listings.csv").write_text("url,district\na,X\nc,Y\n")
    got = {r.url: r for r in listings_from_crawl_files(spark, str(tmp_path)).collect()}
    assert set(got) == {"a", "b", "c"}
    a, day = got["a"], lambda n: dt.date(2024, 5, n)
    assert (a.sightings, a.first_day, a.last_day, a.title, a.price, a.rooms, a.district, a.furnished) == (4, day(1), day(2), "new\nline", 500.0, 2.0, "X", "Да")
    assert (got["c"].first_day, got["c"].price, got["b"].price) == (None, None, 7.0)
