"""Runnable jobs: each reads the raw tables from a folder and returns a DataFrame.

Every job function takes ``(spark, folder)`` where ``folder`` holds
``<table>.parquet`` files. SQL constants beside a job state the same result
in portable SQL over views named after the tables; the test suite runs them
in DuckDB and compares.
"""
