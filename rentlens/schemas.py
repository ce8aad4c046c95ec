"""Explicit schemas of every table the jobs read or write.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

DISTRICTS = T.StructType([
    T.StructField("district_id", T.IntegerType()),
    T.StructField("district", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

SEARCH_PAGES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("district_id", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("fetched_on", T.DateType()),
])

AD_PAGES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("fetched_on", T.DateType()),
])

# Listing rows as written by a search-page crawl, without the partition column.
LISTING_FIELDS = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("price_raw", T.StringType()),
    T.StructField("price_value", T.DoubleType()),
    T.StructField("price_currency", T.StringType()),
    T.StructField("location_text", T.StringType()),
    T.StructField("posted_date_raw", T.StringType()),
    T.StructField("posted_date", T.DateType()),
    T.StructField("time_raw", T.StringType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("district_id", T.IntegerType()),
    T.StructField("district_name", T.StringType()),
])

LISTINGS = T.StructType(LISTING_FIELDS.fields + [T.StructField("district", T.StringType())])

# Details rows as written by a details run, without the partition column.
DETAIL_FIELDS = T.StructType([
    T.StructField("card_id", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("number_rooms", T.IntegerType()),
    T.StructField("furniture", T.IntegerType()),
    T.StructField("condition", T.StringType()),
    T.StructField("date", T.DateType()),
])

DETAILS = T.StructType(DETAIL_FIELDS.fields + [T.StructField("district", T.StringType())])

# Details files as text, one row per file.
DETAILS_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("district", T.StringType()),
    T.StructField("saved_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

LISTING_COLUMNS = [f.name for f in LISTINGS.fields]
DETAIL_COLUMNS = [f.name for f in DETAILS.fields]

TABLE_SCHEMAS = {
    "districts": DISTRICTS,
    "search_pages": SEARCH_PAGES,
    "ad_pages": AD_PAGES,
    "raw_listings": LISTINGS,
    "card_details": DETAILS,
    "details_files": DETAILS_FILES,
}
