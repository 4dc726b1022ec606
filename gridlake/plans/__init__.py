"""End-to-end jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder that holds the lake's raw tables
(``land_monthly.parquet``, ``nuts_regions.parquet``, ...).
"""
