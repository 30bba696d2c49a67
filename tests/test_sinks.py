"""Sinks and sources round trips, and the batch jobs that write outputs."""

import csv
import json
from pathlib import Path

import pytest

from urbanlens import jobs
from urbanlens.sources.files import BOM, read_csv, read_json_array_files, write_csv, write_json


def _part_files(folder: Path, suffix: str) -> list[Path]:
    return sorted(p for p in folder.iterdir() if p.name.startswith("part-") and p.name.endswith(suffix))


def test_csv_round_trip_with_bom_quotes_and_nulls(spark, tmp_path):
    # Values made up for the test: quotes, delimiters, leading spaces, empty text and nulls.
    rows = [("a \"quoted\", text", 1.5, None), ("  padded ", None, ""), (None, 32500000.0, "x")]
    df = spark.createDataFrame(rows, "name string, amount double, note string").coalesce(1)
    out = tmp_path / "csv"
    write_csv(df, str(out), bom=True)
    files = _part_files(out, ".csv")
    raw = files[0].read_text(encoding="utf-8")
    assert raw.startswith(BOM + "name,amount,note")
    with files[0].open(encoding="utf-8-sig", newline="") as f:
        parsed = list(csv.reader(f))
    assert parsed[1][0] == 'a "quoted", text'
    assert parsed[2][0] == "  padded "
    back = read_csv(spark, str(out), df.schema).collect()
    assert sorted(map(tuple, back), key=str) == sorted(
        [("a \"quoted\", text", 1.5, None), ("  padded ", None, None), (None, 32500000.0, "x")], key=str
    )


def test_json_keeps_explicit_nulls(spark, tmp_path):
    df = spark.createDataFrame([("Ташкент", None)], "city string, salary double").coalesce(1)
    write_json(df, str(tmp_path / "j"))
    line = _part_files(tmp_path / "j", ".json")[0].read_text(encoding="utf-8").strip()
    assert json.loads(line) == {"city": "Ташкент", "salary": None}
    assert "Ташкент" in line


def test_json_array_files_keep_order(spark, tmp_path):
    from pyspark.sql import types as T

    (tmp_path / "a.json").write_text(json.dumps([{"n": "x"}, {"n": "y"}, {"n": None}], indent=2))
    schema = T.StructType([T.StructField("n", T.StringType())])
    got = [(r["position"], r["n"]) for r in read_json_array_files(spark, str(tmp_path / "a.json"), schema).collect()]
    assert sorted(got) == [(0, "x"), (1, "y"), (2, None)]


def test_api_page_manifest(spark):
    from urbanlens.plans.vacancies import jobs as vacancy_jobs

    rows = vacancy_jobs.api_page_manifest(spark, "https://api.jobs.example/vacancies", ["1"], ["10", "11"], 2)
    urls = sorted(r["request_url"] for r in rows.collect())
    assert urls == [
        f"https://api.jobs.example/vacancies?area=1&professional_role={role}&per_page=100&page={p}"
        for role in ("10", "11") for p in (0, 1)
    ]


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    jobs.main(["bus-routes", sf001, str(tmp_path)])
    summary = spark.read.option("header", "true").csv(str(tmp_path / "bus_network_summary"))
    assert summary.columns[0] == "filial"
    assert summary.count() > 0
