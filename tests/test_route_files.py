"""Depot route files: the Spark scan against Python's csv module, line by line."""

import csv

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from urbanlens.plans.transit import routes

CANDIDATES = [";", ",", "\t", "|"]


def brute_force(lines: pd.DataFrame) -> set:
    """The documented rules, written plainly with the csv module."""
    out = set()
    for file_id, group in lines.groupby("file_id"):
        group = group.sort_values("line_no")
        text = {r.line_no: r.raw.decode("latin-1") for r in group.itertuples()}
        header = text.get(1)
        if header is None:
            continue
        delim = max(CANDIDATES, key=lambda d: (header.count(d), -CANDIDATES.index(d)))
        n_fields = len(next(csv.reader([header], delimiter=delim, quotechar='"')))
        for line_no, line in text.items():
            if line_no == 1 or line == "" or line == header:
                continue
            fields = next(csv.reader([line], delimiter=delim, quotechar='"'))
            if len(fields) > n_fields:
                continue
            fields = [f if f != "" else None for f in fields]
            fields += [None] * (8 - len(fields))
            out.add((int(file_id), int(line_no), *fields[:8]))
    return out


def scanned(spark, data_dir) -> set:
    return {tuple(r) for r in routes.scan_route_files(spark, data_dir).collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scan_matches_csv_module(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = pd.read_parquet(f"{data_dir}/route_lines.parquet")
    assert scanned(spark, data_dir) == brute_force(lines)


def test_scan_odd_lines(spark, tmp_path):
    # Lines made up for the test: each file has its own delimiter, quoting and bad rows.
    header = "Route number;Filial;Bus Model;Routing distance;Intermediate interval;" \
        "Working hours (working day);Working hours (Saturday);Working hours (Sunday);Remarque"
    files = {
        0: [
            header,
            '12;7;Midi;18,5;12;06:00-22:30;;;"été ""spécial""; à voir"',
            "",
            header,
            "13;7;Midi",
            "14;7;Midi;1;2;3;4;5;6;7",
        ],
        1: [
            header.replace(";", "|"),
            "12A|Markaziy|EcoBus|18.53|12-14|6:15 - 22:40|closed||",
        ],
    }
    rows = []
    lid = 0
    for fid, lines in files.items():
        for i, text in enumerate(lines):
            rows.append((lid, fid, i + 1, text.encode("latin-1")))
            lid += 1
    table = pa.table(
        {
            "line_id": pa.array([r[0] for r in rows], pa.int64()),
            "file_id": pa.array([r[1] for r in rows], pa.int64()),
            "line_no": pa.array([r[2] for r in rows], pa.int32()),
            "raw": pa.array([r[3] for r in rows], pa.binary()),
        }
    )
    pq.write_table(table, tmp_path / "route_lines.parquet")
    got = scanned(spark, str(tmp_path))
    assert got == {
        (0, 2, "12", "7", "Midi", "18,5", "12", "06:00-22:30", None, None),
        (0, 5, "13", "7", "Midi", None, None, None, None, None),
        (1, 2, "12A", "Markaziy", "EcoBus", "18.53", "12-14", "6:15 - 22:40", "closed", None),
    }
    typed = {
        (r["file_id"], r["line_no"]): r
        for r in routes.routes_from_files(spark, str(tmp_path)).collect()
    }
    assert typed[(0, 2)]["distance"] is None
    assert typed[(0, 2)]["hours_weekday"] == 16.5
    assert typed[(1, 2)]["distance"] == 18.53
    assert typed[(1, 2)]["headway"] is None
    assert typed[(1, 2)]["hours_weekday"] == pytest.approx(22 + 40 / 60 - (6 + 15 / 60))
