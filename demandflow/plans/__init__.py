"""Runnable jobs: each function reads the tables of a warehouse folder and
returns the job's result as a DataFrame (writing its outputs where it has any).

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one
``<table>.parquet`` per table; the DataFrame-level building blocks live in
:mod:`demandflow.operators`.
"""
