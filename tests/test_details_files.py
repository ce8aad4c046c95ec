"""Details files saved as CSV text, with records and files damaged on purpose for the test."""

import csv
import io
import random
from datetime import date

import pytest

from rentlens import schemas
from rentlens.plans import detail_jobs
from rentlens.sources import tables, writers
from rentlens.sources.details_files import read_details_files, split_records
from tests.conftest import data_dir

HEADER = "card_id,area,number_rooms,furniture,condition,date"
NOTHING = (None,) * 6


@pytest.fixture
def load(spark):
    def rows(*contents):
        files = spark.createDataFrame([(n, "oldtown", None, c) for n, c in enumerate(contents)], schemas.DETAILS_FILES)
        return [tuple(r)[1:2] + tuple(r)[3:] for r in sorted(read_details_files(files).collect())]
    return rows


def test_values_and_problems(load):
    lines = ['IDa,55.20,2,1,"fresh, ""new""\nand dry",2026-04-05', "IDb,,2.0,,,2026-4-5", "IDc,60 м²,2-3,да,x,2026-02-30",
             "", "IDd,1,1,да,x,21.03.2026", "IDe,1,1,0,x,2026-None-21", "IDf,1", "IDg,1,1,0,x,2026-01-01,more", 'IDh,1,1,0,"cut']
    assert load("\ufeff" + "\r\n".join([HEADER, *lines])) == [
        (1, "IDa", "55.20", 2, 1, 'fresh, "new"\nand dry', date(2026, 4, 5), None),
        (2, "IDb", None, 2, None, None, date(2026, 4, 5), None),
        (3, "IDc", "60 м²", None, None, "x", None, "number_rooms"),
        (4, "IDd", "1", 1, None, "x", None, "furniture"),
        (5, "IDe", "1", 1, 0, "x", None, "date"),
        *[(n, *NOTHING, "fields") for n in (6, 7, 8)]]


def test_column_order_and_files_without_header(load):
    assert load("title,date,card_id\nA,2026-01-02,IDa\n", "\r\n", "", "IDa,55,2\n", None, HEADER) == sorted([
        (1, "IDa", None, None, None, None, date(2026, 1, 2), None), *[(0, *NOTHING, "header")] * 4], key=lambda r: -r[0])


def test_records_equal_those_written():
    draw = random.Random(1)
    for _ in range(500):
        rows = [[draw.choice(["", "a", 'q"', "x,y", "two\nlines", "é", '"', "\r\n"]) for _ in range(3)] for _ in range(4)]
        text = io.StringIO()
        csv.writer(text, lineterminator=draw.choice(["\n", "\r\n"])).writerows(rows)
        assert list(split_records(text.getvalue())) == [(r, True) for r in rows]


def test_every_record_goes_to_one_of_two_tables(spark, tmp_path):
    output = str(tmp_path / "details")
    loaded = detail_jobs.run_load_details(tables.details_files(spark, data_dir("sf0.001")), output)
    good, bad = loaded.records.filter("problem is null"), loaded.errors.count()
    columns = schemas.DETAIL_COLUMNS
    table = writers.read_partitioned(spark, output, schemas.DETAILS).select(*columns)
    assert sorted(map(repr, table.collect())) == sorted(map(repr, good.select(*columns).collect()))
    assert bad > 0 and good.count() + bad == loaded.records.select("file_id", "record_no").distinct().count()
