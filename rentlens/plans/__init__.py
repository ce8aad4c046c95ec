"""End-to-end jobs.  Every public function takes ``(spark, data_dir)``, where
``data_dir`` holds the Parquet tables, and returns a DataFrame."""
