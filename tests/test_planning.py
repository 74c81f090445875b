"""Planning studies against plain computations on made-up rows."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from demandflow import schemas
from demandflow.plans.planning import covered_spans, smoothed_demand
from demandflow.plans.serving import widen_items
from demandflow.sinks.loads import read_target
from demandflow.sources.tables import read_table

START = dt.datetime(2016, 3, 1)


def test_spans_equal_a_count_of_minutes(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["a", "b", None]), rng.choice(["g", None]), "l", START + dt.timedelta(minutes=rng.randrange(400)), rng.randrange(-1, 25))
            for _ in range(250)]
    rows += rows[:20] + [("c", "g", "l", START, 10), ("c", "g", "l", START + dt.timedelta(minutes=10), 5), ("c", "g", "l", None, 5), ("d", None, None, START, None)]
    forecast = spark.createDataFrame([(*r[:4], r[4]) for r in rows], "sku string, dmd_group string, loc string, start_ts timestamp_ntz, dur_min int")
    got = {(r["sku"], r["dmd_group"], r["loc"], r["span_start"]): (r["span_end"], r["buckets"], round(r["double_minutes"], 6))
           for r in covered_spans(forecast).collect()}
    want, buckets = {}, defaultdict(set)
    for *key, start, minutes in rows:
        if start and minutes and minutes > 0:
            buckets[tuple(key)].add((int((start - START).total_seconds() // 60), minutes))
    for key, own in buckets.items():
        depth = defaultdict(int)
        for begin, minutes in own:
            for m in range(begin, begin + minutes):
                depth[m] += 1
        for first in [m for m in depth if m - 1 not in depth]:
            last = first
            while last in depth:
                last += 1
            inside = range(first, last)
            want[(*key, START + dt.timedelta(minutes=first))] = (
                START + dt.timedelta(minutes=last), sum(b in inside for b, _ in own), sum(depth[m] > 1 for m in inside))
    assert got == want


def test_baseline_equals_month_by_month_smoothing(spark, data_root):
    shipments = read_table(spark, os.path.join(data_root, "odd"), "shipments")
    monthly, skus, last = defaultdict(float), set(), 0
    for r in shipments.collect():
        month = r["ship_date"].year * 12 + r["ship_date"].month
        last = max(last, month)
        if r["sku"] is not None:
            skus.add(r["sku"])
            monthly[r["sku"], month] += float(r["cases"] or 0)
    got = {r["sku"]: (r["size"], r["chance"], r["cases"]) for r in smoothed_demand(shipments).collect()}
    assert set(got) == skus
    for sku in skus:
        size = chance = 0.0
        for month in range(min(m for _, m in monthly), last + 1):
            demand = monthly.get((sku, month), 0.0)
            if demand > 1e-9:
                size, chance = (size + 0.1 * (demand - size), chance + 0.1 * (1 - chance)) if chance else (demand, 1.0)
            else:
                chance -= 0.1 * chance
        assert got[sku] == pytest.approx((size, chance, size * chance))


def test_widening_twice_changes_nothing(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    items = read_table(spark, tables, "item_master")
    read_table(spark, tables, "sku_serving").write.parquet(f"{scratch}/items")
    first = widen_items(items, f"{scratch}/items")
    rows = sorted(map(str, read_target(spark, f"{scratch}/items").collect()))
    assert len(rows) == first.rows_written > first.rows_before
    assert widen_items(items, f"{scratch}/items").rows_written == 0
    assert sorted(map(str, read_target(spark, f"{scratch}/items").collect())) == rows
    assert read_target(spark, f"{scratch}/items").columns == schemas.ITEM_MASTER.fieldNames()
