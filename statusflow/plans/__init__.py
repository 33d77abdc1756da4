"""End-to-end jobs: each reads the tables under a folder and returns a DataFrame.

Every job takes ``(spark, table_dir)`` where ``table_dir`` holds the tables as
``<name>.parquet`` (see :mod:`statusflow.sources`).
"""
