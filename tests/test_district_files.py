"""Exported files are read back with Python's own CSV reader."""

import csv
from collections import Counter
from datetime import date

import pytest

from rentlens.plans import inputs, listing_jobs
from rentlens.sources import tables
from rentlens.sources.district_files import export_by_district
from tests.conftest import data_dir

SCHEMA = "title string, amount double, day date, rooms int, district string"
ROWS = [('plain', 12000000.0, date(2026, 3, 1), 2, "old town"), ('say "hi", twice', 0.1, None, None, "old town"),
        ("two\nlines\r\n", None, date(999, 1, 2), 0, "old town"), ("", -2.5, None, 1, "old town"), (None, None, None, None, "a=b"),
        (" комната ", 1e300, None, 1, "a=b")]


def _records(path):
    raw = path.read_bytes()
    assert raw.startswith(b"\xef\xbb\xbf") and raw.count(b"\xef\xbb\xbf") == 1
    with open(path, encoding="utf-8-sig", newline="") as file:
        return list(csv.reader(file))


def test_files_hold_all_rows_of_many_parts(spark, tmp_path):
    rows = spark.createDataFrame(ROWS * 50, SCHEMA).repartition(6)
    (tmp_path / "old town.csv").write_text("an earlier file")
    (tmp_path / "other.csv").write_text("of a district without rows")
    files = export_by_district(rows, str(tmp_path), ".csv", part_rows=7)
    assert sorted(map(tuple, files.collect())) == [
        ("a=b", "a=b.csv", True, "title,amount,day,rooms"), ("old town", "old town.csv", True, "title,amount,day,rooms")]
    header, *records = _records(tmp_path / "old town.csv")
    assert header == ["title", "amount", "day", "rooms"]
    assert Counter(map(tuple, records)) == {
        ("plain", "12000000", "2026-03-01", "2"): 50, ('say "hi", twice', "0.1", "", ""): 50,
        ("two\nlines\r\n", "", "0999-01-02", "0"): 50, ("", "-2.5", "", "1"): 50}
    assert Counter(map(tuple, _records(tmp_path / "a=b.csv")[1:])) == {("", "", "", ""): 50, (" комната ", "1.0E300", "", "1"): 50}
    assert (tmp_path / "other.csv").read_text() == "of a district without rows"
    assert sorted(p.name for p in tmp_path.iterdir() if not p.name.startswith(".")) == ["a=b.csv", "old town.csv", "other.csv"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_manifest_counts_what_the_tables_hold(spark, folder):
    path = data_dir(folder)
    expected = {}
    for kind, rows in (("cleaned", inputs.cleaned(spark, path)), ("details", tables.card_details(spark, path))):
        for r in rows.collect():
            count = expected.setdefault((kind, r.district), [0, 0])
            count[0] += 1
            count[1] += sum(v in (None, "") for v in r)
    found = listing_jobs.export_district_csv(spark, path)
    assert {(r.kind, r.district): [r.records, r.empty_fields] for r in found.collect()} == expected
    assert [t for _, t in found.dtypes] == ["string", "string", "string", "boolean", "string", "bigint", "bigint"]
