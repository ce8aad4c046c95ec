"""rentlens: Spark jobs for classified rental listings.

The package turns archives of fetched search-result pages and single-ad pages into
typed listing and details tables, cleans them, and reports rent per square metre by
district and renovation condition.  Every job is a DataFrame transformation, so one
plan covers all districts and Spark decides how to partition and shuffle the work.

Layout:

* ``sources``   readers and writers: page archives, Parquet tables, per-district CSV files
* ``functions`` column expressions (prices, footers, dates, areas) and the HTML parsers
* ``operators`` table-level steps: cards, cleaning, captures, details, pricing, reports
* ``plans``     end-to-end jobs, each callable as ``job(spark, data_dir)``
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["config"]
