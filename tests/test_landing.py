"""The landing folder: replaced by every run, with a bound on rows per file."""

import os

import pyarrow.parquet as pq

from demandflow.plans.outputs import forecast_landing
from demandflow.sinks.landing import land_forecast
from demandflow.sources.tables import read_table
from tests.oracle import rows_of_spark


def test_landing_twice_leaves_one_copy(spark, data_root):
    tables = os.path.join(data_root, "odd")
    first = rows_of_spark(forecast_landing(spark, tables))
    assert rows_of_spark(forecast_landing(spark, tables)) == first
    assert len(first) == read_table(spark, tables, "fcst_export").count()


def test_files_keep_their_row_bound(spark, data_root, scratch):
    feed = read_table(spark, os.path.join(data_root, "odd"), "fcst_export")
    assert land_forecast(feed, f"{scratch}/landed", rows_per_file=10).count() == feed.count()
    files = [os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/landed") for f in names if f.endswith(".parquet")]
    assert files and max(pq.ParquetFile(f).metadata.num_rows for f in files) <= 10
