"""Per-district CSV files: fixed schemas, byte-order marks, quoting, districts from names.

The files are made up for the test.
"""

import os
import tempfile
from datetime import date

from rentlens.sources import csv_files

LISTING_HEADER = ("title,url,price_raw,price_value,price_currency,location_text,posted_date_raw,"
                  "posted_date,time_raw,card_id,district_id,district_name\n")


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def _folder():
    folder = tempfile.mkdtemp(prefix="run-csv-")
    _write(folder, "riverside.csv", "\ufeff" + LISTING_HEADER
           + '"Two rooms, quiet","https://rent.example.test/d/a-IDa1.html","5 000 сум",5000.0,'
             'сум,"Line one\nline two",Сегодня,2026-03-02,10:47,a1,41,riverside\n'
           + ',https://rent.example.test/d/a-IDa1.html,,,,,,,,a1,41,riverside\n')
    _write(folder, "riverside_cleaned.csv", "\ufeff" + LISTING_HEADER
           + 'T,https://rent.example.test/d/a-IDa1.html,1 сум,1.0,сум,,,,,a1,41,riverside\n')
    _write(folder, "upper-orchard.csv", "\ufeff" + LISTING_HEADER
           + 'Q "quoted",https://rent.example.test/d/b-IDb2.html,,,,,,,,483e3,27,upper-orchard\n')
    _write(folder, "upper-orchard_cards_details.csv",
           "\ufeffcard_id,area,number_rooms,furniture,condition,date\n"
           "483e3,1 000,2,1,Евроремонт,2026-01-05\n00123,,,,,\n")
    return folder


def test_raw_listing_files(spark):
    folder = _folder()
    rows = csv_files.read_raw_listings_csv(spark, folder).collect()
    assert sorted(r.district for r in rows) == ["riverside", "riverside", "upper-orchard"]
    first = [r for r in rows if r.title == "Two rooms, quiet"][0]
    assert first.price_raw == "5 000 сум" and first.price_value == 5000.0
    assert first.location_text == "Line one\nline two"
    assert first.posted_date == date(2026, 3, 2) and first.district_id == 41
    image = [r for r in rows if r.district == "riverside" and r.title is None][0]
    assert image.price_raw is None and image.price_value is None
    quoted = [r for r in rows if r.district == "upper-orchard"][0]
    assert quoted.title == 'Q "quoted"' and quoted.card_id == "483e3"


def test_cleaned_and_details_files(spark):
    folder = _folder()
    cleaned = csv_files.read_cleaned_listings_csv(spark, folder).collect()
    assert [(r.district, r.title) for r in cleaned] == [("riverside", "T")]
    details = sorted(csv_files.read_details_csv(spark, folder).collect(), key=lambda r: r.card_id)
    assert [(r.card_id, r.area, r.number_rooms, r.district) for r in details] == [
        ("00123", None, None, "upper-orchard"), ("483e3", "1 000", 2, "upper-orchard")]
    assert "\ufeff" not in "".join(csv_files.read_details_csv(spark, folder).columns)


def test_counts_per_kind_and_one_district(spark):
    folder = _folder()
    counts = {(r.kind, r.district): r.rows for r in csv_files.rows_by_file_kind(spark, folder).collect()}
    assert counts == {("raw", "riverside"): 2, ("cleaned", "riverside"): 1, ("raw", "upper-orchard"): 1}
    one = {(r.kind, r.district): r.rows
           for r in csv_files.rows_by_file_kind(spark, folder, "riverside").collect()}
    assert one == {("raw", "riverside"): 2, ("cleaned", "riverside"): 1}
