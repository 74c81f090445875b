"""Forecast buckets shared out over months, against a minute-by-minute count, and versions over syncs."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from demandflow import schemas
from demandflow.plans.insights import spread_over_months, time_phased_demand
from demandflow.plans.outputs import latest_versions
from demandflow.sources.tables import read_table

T = dt.datetime
MINUTES = [
    (T(2016, 1, 30), 10080), (T(2016, 2, 25, 6, 30), 10080), (T(2016, 12, 31, 23, 59), 2), (T(2016, 1, 1), 31 * 1440),
    (T(2016, 1, 31, 23, 0), 60), (T(2016, 1, 15), 100 * 1440), (T(2016, 5, 31), 0), (T(2016, 5, 31), -5), (T(2016, 5, 31), None),
]


@pytest.mark.parametrize("start, minutes", MINUTES)
def test_share_of_each_month_is_its_share_of_minutes(spark, start, minutes):
    row = ("a", None, None, start, minutes, Decimal(12), start)
    got = {(r["cal_year"], r["cal_month"]): r["cases"] for r in spread_over_months(spark.createDataFrame([row], schemas.FCST_EXPORT)).collect()}
    touched = [start + dt.timedelta(minutes=k) for k in range(minutes or 0)] or [start]
    want = {month: 12 * n / len(touched) for month, n in Counter((t.year, t.month) for t in touched).items()}
    assert got == pytest.approx(want)


def test_null_start_and_null_cases_keep_their_rows(spark):
    rows = [("a", None, None, None, 60, Decimal(3), None), ("b", None, None, T(2016, 1, 31), 2880, None, None), (None, None, None, T(2016, 1, 1), 5, Decimal(1), None)]
    got = {tuple(r) for r in spread_over_months(spark.createDataFrame(rows, schemas.FCST_EXPORT)).collect()}
    assert got == {("a", None, None, 3.0), ("b", 2016, 1, None), ("b", 2016, 2, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_months_of_a_sku_sum_to_its_joined_rows(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    joined = read_table(spark, tables, "fcst_export").join(read_table(spark, tables, "item_master"), "sku")
    want = {r["sku"]: r["qty"] for r in joined.selectExpr("sku", "cast(qty as double) qty").groupBy("sku").sum("qty").toDF("sku", "qty").collect()}
    got = defaultdict(lambda: None)
    for r in time_phased_demand(spark, tables).collect():
        got[r["sku"]] = (got[r["sku"]] or 0) + r["cases"] if r["cases"] is not None else got[r["sku"]]
    assert set(got) == set(want)
    assert all(got[s] == pytest.approx(want[s], abs=1e-6) if want[s] is not None else got[s] is None for s in want)


def test_latest_versions_of_latest_versions_are_the_same(spark, data_root):
    once = latest_versions(read_table(spark, f"{data_root}/odd", "fcst_export"))
    assert sorted(map(repr, once.collect())) == sorted(map(repr, latest_versions(once).collect()))
