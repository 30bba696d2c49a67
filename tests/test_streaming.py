"""Incremental jobs give the same answers as the batch jobs, across two arrivals of files."""

import pyarrow.parquet as pq

from urbanlens.plans.vacancies import jobs
from urbanlens.streaming import api_pages


def _arrive(src, dest, part, rows):
    dest.mkdir(exist_ok=True)
    pq.write_table(src.slice(rows[0], rows[1] - rows[0]), dest / f"part-{part}.parquet")


def test_streams_match_batch(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/api_pages.parquet")
    landing = tmp_path / "landing"
    half = table.num_rows // 2
    records, refetch = tmp_path / "records", tmp_path / "refetch"
    ck1, ck2 = str(tmp_path / "ck1"), str(tmp_path / "ck2")

    _arrive(table, landing, 0, (0, half))
    api_pages.stream_vacancy_records(spark, str(landing), str(records), ck1).awaitTermination()
    api_pages.stream_refetch_list(spark, str(landing), str(refetch), ck2).awaitTermination()
    _arrive(table, landing, 1, (half, table.num_rows))
    api_pages.stream_vacancy_records(spark, str(landing), str(records), ck1).awaitTermination()
    api_pages.stream_refetch_list(spark, str(landing), str(refetch), ck2).awaitTermination()

    got = spark.read.schema(jobs.flatten_vacancy_pages(spark, sf001).schema).json(str(records))
    want = jobs.flatten_vacancy_pages(spark, sf001)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)

    got_todo = sorted(map(tuple, spark.read.parquet(str(refetch)).collect()), key=str)
    want_todo = sorted(map(tuple, jobs.api_refetch_list(spark, sf001).collect()), key=str)
    assert got_todo == want_todo


def test_api_pages_never_requested(spark, tmp_path):
    from urbanlens.plans.vacancies.jobs import api_pages_never_requested

    # Made-up requests: one query with three pages seen, one without an area.
    rows = [("https://api.example/v?area=97&professional_role=96&page=0", 0), ("https://api.example/v?professional_role=96&page=2&area=97", 2),
            ("https://api.example/v?area=97&professional_role=96&page=44", 44), ("https://api.example/v?area=&professional_role=96&page=1", 1)]
    spark.createDataFrame(rows, "request_url string, page int").write.parquet(str(tmp_path / "api_pages.parquet"))
    got = {tuple(r) for r in api_pages_never_requested(spark, str(tmp_path), 4).collect()}
    assert got == {("97", "96", 1), ("97", "96", 3)}
