"""Single files that many tasks read, against Python's own readers. All content is made up for the tests."""

import csv
import io
import json
import random

import pytest
from pyspark.sql import types as T

from urbanlens.plans.rentals.sightings import listings_from_crawl_files
from urbanlens.sources.files import read_json_array_files, read_text_csv
from urbanlens.sources.records import read_lines

COLUMNS = ["title", "price", "url"]


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield spark
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def odd_text(rnd):
    piece = lambda: rnd.choice(["a", '"', ",", "\n", "\r\n", "\\", "{", "}", "[", "]", "},{", " ", "é", "квартира", '\\"', "x" * 40])
    return "".join(piece() for _ in range(rnd.randint(0, 12)))


def splits(spark, path):
    return read_lines(spark, str(path)).select("file", "split").distinct().count()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_csv_with_line_breaks_in_cells(small_splits, tmp_path, end):
    rnd = random.Random(end)
    rows = [[odd_text(rnd) for _ in COLUMNS] for _ in range(300)] + [["y" * 3000 + "\n" * 900, "1", "long"], ["last", "", " end "]]
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=end, quoting=csv.QUOTE_ALL).writerows([["URL", "price", "Title", "more"]] + [[u, p, t, "-"] for t, p, u in rows])
    (tmp_path / "a.csv").write_bytes(("﻿" + out.getvalue()).encode())
    assert splits(small_splits, tmp_path / "a.csv") > 10
    got = read_text_csv(small_splits, str(tmp_path / "a.csv"), [*COLUMNS, "missing"], keep=("split", "record")).collect()
    ordered = [tuple(r)[2:] for r in sorted(got, key=lambda r: (r.split, r.record))]
    assert ordered == [(*(c or None for c in r), None) for r in rows]


def test_csv_files_with_other_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text("title,url\none,1\n\ntwo\n")
    (tmp_path / "b.csv").write_text('URL,extra,TITLE\n3,",",three')
    (tmp_path / "c.csv").write_text("")
    got = read_text_csv(spark, str(tmp_path), ["url", "title"]).collect()
    assert sorted(map(tuple, got), key=str) == [("1", "one"), ("3", "three"), (None, "two")]
    assert read_text_csv(spark, str(tmp_path / "c.csv"), ["url"]).collect() == []


@pytest.mark.parametrize("style", [{"indent": 4}, {"indent": 0}, {"separators": (",\n", ":")}, {}])
def test_json_arrays(small_splits, tmp_path, style):
    rnd = random.Random(1)
    rows = [{"title": odd_text(rnd), "n": i, "inner": {"a": [odd_text(rnd), {}]}} for i in range(200)] + [{"title": None}, {}]
    text = json.dumps(rows, ensure_ascii=False, **style)
    if style.get("indent") == 0:
        text = text.replace("},\n{", "}, {")
    (tmp_path / "a.json").write_text("﻿" + text + "\n\n")
    assert splits(small_splits, tmp_path / "a.json") > (10 if style else 0)
    inner = T.StructType([T.StructField("a", T.ArrayType(T.StringType()))])
    schema = T.StructType([T.StructField("title", T.StringType()), T.StructField("n", T.LongType()), T.StructField("inner", inner)])
    got = sorted(read_json_array_files(small_splits, str(tmp_path / "a.json"), schema).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(len(rows)))
    assert [(r.title, r.n) for r in got] == [(r.get("title"), r.get("n")) for r in rows]
    assert all(r.inner.a[0] == row["inner"]["a"][0] for r, row in zip(got, rows[:200]))


def test_csv_header_with_line_breaks(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\n\n"ti""\n\ntle",url\n"o\nne",1\n')
    (tmp_path / "b.csv").write_text("\nurl\n2\nurl\n")
    got = read_text_csv(spark, str(tmp_path), ["url", 'ti"\n\ntle']).collect()
    assert sorted(map(tuple, got), key=str) == [("1", "o\nne"), ("2", None), ("url", None)]


def test_cells_are_read_from_one_array(spark, tmp_path):
    columns = [f"c{i}" for i in range(5)]
    (tmp_path / "a.csv").write_text(",".join(columns) + "\n" + ",".join(map(str, range(5))) + "\n")
    rows = read_text_csv(spark, str(tmp_path), columns)
    # A copy of the array for each column makes code that Java doesn't compile.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("array(c0#") == 2  # header and records
    assert tuple(rows.first()) == tuple(map(str, range(5)))


def test_csv_records_are_parsed_once_and_stay_in_their_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text("title,price\none,1\ntwo,2\n")
    rows = read_text_csv(spark, str(tmp_path), ["price", "title"]).where("price > 0 and price < 9 and title <> ''")
    plan = rows._jdf.queryExecution()
    assert plan.optimizedPlan().toString().count("from_csv") == 2  # header and records
    assert "strategy=broadcast" in plan.optimizedPlan().toString()
    assert sorted(map(tuple, rows.collect())) == [("1", "one"), ("2", "two")]


def test_csv_lines_are_read_once_for_headers_and_once_for_records(small_splits, tmp_path):
    (tmp_path / "a.csv").write_text("title,price\n" + "one,1\n" * 300)
    (tmp_path / "b.csv").write_text("PRICE,title\n2,two\n")
    rows = read_text_csv(small_splits, str(tmp_path), ["price", "title"])
    assert sorted(map(tuple, rows.collect())) == [("1", "one")] * 300 + [("2", "two")]
    # What the headers' pass found out of each split is stored, so the records need one more pass.
    # Splits that begin inside a record would be read again for it; here none does.
    final = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan text") == 1


def test_crawl_files_are_parsed_once(spark, tmp_path):
    (tmp_path / "listings-2024-05-01.csv").write_text("url,PRICE\nu1,5\n")
    (tmp_path / "listings-2024-05-02.csv").write_text("price,url\n6,u1\n")
    ads = listings_from_crawl_files(spark, str(tmp_path))
    assert ads._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 2
    assert [(r.url, r.sightings, r.price) for r in ads.collect()] == [("u1", 2, 6.0)]
