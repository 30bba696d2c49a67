"""Panels and jobs on tables small enough to work out every figure by hand.

All rows are made up for the tests.
"""

import csv
import math

import pytest

from urbanlens import jobs
from urbanlens.plans.rentals import queries as rent
from urbanlens.plans.rentals.cleaning import LISTING_FIELDS
from urbanlens.plans.transit import routes
from urbanlens.plans.vacancies import jobs as vacancies

# Six prices in conventional units (the last one by default), one in another
# currency, and three that cleaning drops.
LISTINGS = [
    ("200", "у.е.", "1", "40", "A"),
    ("300", "у.е.", "1", "50", "A"),
    ("400", "у.е.", "2", "50", "A"),
    ("600", "у.е.", "2", "60", "B"),
    ("1000", "у.е.", "3", "100", "B"),
    ("500", None, "2", None, "B"),
    ("5000000", "сум", "2", "50", "A"),
    ("n/a", "у.е.", "2", "50", "A"),
    ("0", "у.е.", "2", "50", "A"),
    ("20000000", "у.е.", "2", "50", "A"),
]
# The second record repeats the first with another salary, so it doesn't count.
VACANCIES = [
    ("Junior analyst", "X", "T", 100.0, 300.0, "USD"),
    ("Junior analyst", "X", "T", 900.0, 900.0, "USD"),
    ("Senior analyst", "Y", "T", 4e6, 6e6, None),
    ("Middle analyst", "Y", "T", None, None, None),
]
ROUTES = [
    ("1", "North", "M", "10", "10", "06:00-22:00", "closed", "08:00-20:00"),
    ("1", "North", "M", "20", "15", "06:00-22:00", "closed", "08:00-20:00"),
    ("2", "South", "M", "20", "n/a", "07:00-19:30", "07:00-19:00", "closed"),
    ("3", "South", "K", "30", "20", "07:00-20:30", "07:00-19:00", "closed"),
    ("4", "South", "K", "18,5", "20", None, None, None),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")

    def store(name, columns, rows, schema):
        filled = [(i, *(dict(zip(columns, r)).get(c.split()[0]) for c in schema)) for i, r in enumerate(rows)]
        spark.createDataFrame(filled, ", ".join(["row_id long", *schema])).write.parquet(str(folder / f"{name}.parquet"))

    store("listing_rows", ["price", "currency", "rooms", "area_m2", "district"], LISTINGS, [f"{c} string" for c in LISTING_FIELDS])
    store("vacancy_rows", ["title", "company", "location", "salary_from", "salary_to", "currency"], VACANCIES,
          ["title string", "company string", "location string", "link string", "salary_from double", "salary_to double", "currency string"])
    store("bus_routes", routes.REGISTER_COLUMNS, ROUTES, [f"{c} string" for c in routes.REGISTER_COLUMNS])
    return str(folder)


def rounded(rows):
    return [tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in rows]


def test_segments(spark, data_dir):
    got = {r.segment: (r.mean_price, r["count"]) for r in rent.rent_segment_comparison(spark, data_dir).collect()}
    assert {s: got.pop(s) for s in ("rooms_1", "rooms_2", "rooms_3")} == {"rooms_1": (250, 2), "rooms_2": (500, 3), "rooms_3": (1000, 1)}
    assert {s: got.pop(s) for s in ("area_lt_50", "area_50_80", "area_gt_80")} == {
        "area_lt_50": (200, 1), "area_50_80": (433, 3), "area_gt_80": (1000, 1)}
    assert set(got.values()) == {(None, 0)}


def test_price_histogram(spark, data_dir):
    got = rent.rent_price_histogram(spark, data_dir, bins=4).collect()
    assert [(r.lo, r.hi, r["count"]) for r in got] == [(200, 400, 2), (400, 600, 2), (600, 800, 1), (800, 1000, 1)]
    assert {(r["mean"], r["median"]) for r in got} == {(500.0, 450.0)}


def kernel_density(values, x):
    n = len(values)
    mean = sum(values) / n
    h = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1)) * n ** -0.2
    return sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in values) / (n * h * math.sqrt(2 * math.pi))


def test_price_violins(spark, data_dir):
    got = rent.rent_price_violin(spark, data_dir, points=3).collect()
    groups = {1.0: ([200, 300], 250.0, 250.0), 2.0: ([400, 500, 600], 500.0, 500.0)}
    want = [
        (rooms, i, x, pytest.approx(kernel_density(prices, x)), mean, median, prices[0], prices[-1])
        for rooms, (prices, mean, median) in groups.items()
        for i, x in enumerate([prices[0], (prices[0] + prices[-1]) / 2, prices[-1]])
    ]
    # One flat has no spread, hence no curve.
    assert [tuple(r) for r in got] == [*want, (3.0, None, None, None, 1000.0, 1000.0, 1000.0, 1000.0)]


@pytest.mark.parametrize("panel, values, counts", [
    (vacancies.jobs_salary_distribution, [2.5e6, 5e6], [1, 1]),
    (routes.bus_distance_distribution, [10, 20, 20, 30], [1, 3]),
])
def test_histograms_with_a_curve(spark, data_dir, panel, values, counts):
    got = panel(spark, data_dir, bins=2, points=3).collect()
    low, high = values[0], values[-1]
    middle, width = (low + high) / 2, (high - low) / 2
    assert sorted(tuple(r) for r in got if r.kind == "bin") == [("bin", 0, low, middle, counts[0]), ("bin", 1, middle, high, counts[1])]
    assert sorted(tuple(r) for r in got if r.kind == "curve") == [
        ("curve", i, x, None, pytest.approx(kernel_density(values, x) * len(values) * width)) for i, x in enumerate([low, middle, high])]


def test_histogram_with_a_curve_of_equal_and_of_no_values(spark):
    from urbanlens.operators.distributions import histogram_with_curve

    # Three times 0.1 divided by 3 isn't 0.1, but there is no spread.
    same = histogram_with_curve(spark.createDataFrame([(0.1,)] * 3 + [(None,)], "x double"), "x", bins=2).collect()
    assert [(r.kind, r.x, r.x_hi, r.value) for r in same] == [
        ("bin", -0.4, pytest.approx(0.1), 0.0), ("bin", pytest.approx(0.1), 0.6, 3.0)]
    none = histogram_with_curve(spark.createDataFrame([(None,)], "x double"), "x", bins=2).collect()
    assert [(r.kind, r.x, r.x_hi, r.value) for r in none] == [("bin", 0.0, 0.5, 0.0), ("bin", 0.5, 1.0, 0.0)]


def written_rows(folder, encoding="utf-8"):
    rows = []
    for part in sorted(folder.glob("part-*.csv")):
        with part.open(encoding=encoding, newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_depot_summary_file(spark, data_dir, tmp_path):
    jobs.bus_routes_job(spark, data_dir, str(tmp_path))
    assert [",".join(r.values()) for r in written_rows(tmp_path / "bus_network_summary")] == [
        "North,1,15.0,10.0,20.0,12.5,10.0,15.0,16.0,,12.0",
        "South,3,25.0,20.0,30.0,20.0,20.0,20.0,13.0,12.0,",
    ]


def test_clean_listings_file(spark, data_dir, tmp_path):
    jobs.clean_listings_job(spark, data_dir, str(tmp_path))
    rows = sorted(written_rows(tmp_path / "listings_clean", "utf-8-sig"), key=lambda r: int(r["row_id"]))
    assert [(r["price"], r["currency"], r["area_m2"]) for r in rows[3:]] == [
        ("600.0", "у.е.", "60.0"), ("1000.0", "у.е.", "100.0"), ("500.0", "у.е.", ""), ("5000000.0", "сум", "50.0")]


def test_clean_vacancies_file(spark, data_dir, tmp_path):
    jobs.clean_vacancies_job(spark, data_dir, str(tmp_path))
    rows = sorted(written_rows(tmp_path / "vacancies_clean_csv"), key=lambda r: int(r["row_id"]))
    assert [(r["row_id"], r["level"], r["currency"], r["salary_uzs"] and float(r["salary_uzs"])) for r in rows] == [
        ("0", "Junior", "USD", 2.5e6), ("2", "Senior", "UZS", 5e6), ("3", "Middle", "UZS", "")]
