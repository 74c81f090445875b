"""Serving-table loads: append by new key, staged replacement, routing by width."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from demandflow import schemas
from demandflow.operators.keys import NarrowInputError
from demandflow.plans.serving import refresh_forecast, sync_items
from demandflow.sinks import loads
from demandflow.sinks.loads import EmptyInputError, append_new_rows, read_target, replace_table, routed_load
from tests.builders import GOLDEN_FORECAST, GOLDEN_ITEMS, import_df, items_df

KV = "k string, v string"


def _write(spark, path, rows, schema=KV):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)
    return path


def _rows(spark, path):
    return sorted((tuple(r) for r in read_target(spark, path).collect()), key=repr)


def _audit(spark, path):
    return spark.read.parquet(path).collect() if os.path.exists(path) else []


@pytest.mark.parametrize(
    "before, incoming, after, audited",
    [
        ([("1", "a"), ("2", "b")], [("2", "x"), ("3", "c")], [("1", "a"), ("2", "b"), ("3", "c")], 1),
        ([("1", "a"), ("2", "b"), ("3", "c")], [("2", "x"), ("3", "c")], [("1", "a"), ("2", "b"), ("3", "c")], 0),
        ([("1", "a")], [("3", "c"), ("3", "d")], [("1", "a"), ("3", "c"), ("3", "d")], 2),
        ([(None, "a")], [(None, "b"), ("1", "c")], [(None, "a"), ("1", "c")], 1),
        ([("0", "a")], [("0", "b")], [("0", "a")], 0),
        ([("1", "a")], [], [("1", "a")], 0),
    ],
)
def test_append_scenarios(spark, scratch, before, incoming, after, audited):
    target = _write(spark, f"{scratch}/target", before)
    source = spark.createDataFrame(incoming, KV)
    result = append_new_rows(source, target, f"{scratch}/audit")
    assert _rows(spark, target) == sorted(after, key=repr)
    assert len(_audit(spark, f"{scratch}/audit")) == audited
    assert result.rows_written == audited and result.rows_after == len(after)


def test_item_audit_message_prints_missing_as_none(spark, scratch):
    target = _write(spark, f"{scratch}/target", [("1", "a")])
    append_new_rows(spark.createDataFrame([("2", None)], KV), target, f"{scratch}/audit")
    (row,) = _audit(spark, f"{scratch}/audit")
    assert row["message"] == "2 | None uploaded" and row["target"] == "sku_serving"


def _fcst_rows(*pairs):
    return [(i + 1, sku, 1, 2016, Decimal(c), Decimal(c)) for i, (sku, c) in enumerate(pairs)]


def test_replace_swaps_in_new_rows(spark, scratch):
    target = _write(spark, f"{scratch}/fcst", _fcst_rows(("1", 1), ("2", 2)), schemas.FCST_SERVING)
    new = spark.createDataFrame(_fcst_rows(("2", 5), ("3", 6)), schemas.FCST_SERVING)
    replace_table(new, target, f"{scratch}/audit")
    assert [r["sku"] for r in read_target(spark, target).orderBy("rn").collect()] == ["2", "3"]
    assert len(_audit(spark, f"{scratch}/audit")) == 2


def test_empty_replace_keeps_target(spark, scratch):
    target = _write(spark, f"{scratch}/fcst", _fcst_rows(("1", 1)), schemas.FCST_SERVING)
    with pytest.raises(EmptyInputError):
        replace_table(spark.createDataFrame([], schemas.FCST_SERVING), target)
    assert [r["sku"] for r in read_target(spark, target).collect()] == ["1"]


def test_failed_replace_keeps_target(spark, scratch):
    target = _write(spark, f"{scratch}/fcst", _fcst_rows(("1", 1)), schemas.FCST_SERVING)
    # A made-up corrupted row: "x" cannot become a row number, so computing the new rows fails midway.
    bad = spark.createDataFrame([("x", "2", 1, 2016, "1", "1")], "rn string, sku string, m int, y int, c string, l string")
    with pytest.raises(Exception):
        replace_table(bad, target)
    assert [r["sku"] for r in read_target(spark, target).collect()] == ["1"]


def test_narrow_input_is_rejected_before_writing(spark, scratch):
    target = _write(spark, f"{scratch}/fcst", _fcst_rows(("1", 1)), schemas.FCST_SERVING)
    narrow = spark.createDataFrame([(1, "2", 1, 2016, Decimal(1))], "a long, b string, c int, d int, e decimal(28,4)")
    with pytest.raises(NarrowInputError):
        replace_table(narrow, target)
    assert read_target(spark, target).count() == 1


def test_wider_input_binds_leading_columns_by_position(spark, scratch):
    target = _write(spark, f"{scratch}/t3", [("1", "a", "x")], "k string, v string, w string")
    wide = spark.createDataFrame([tuple(f"{c}{i}" for c in "abcdefgh") for i in range(1)],
                                 ", ".join(f"c{i} string" for i in range(8)))
    append_new_rows(wide, target)
    assert ("a0", "b0", "c0") in _rows(spark, target)
    assert read_target(spark, target).columns == ["k", "v", "w"]


def test_routing_by_width(spark, scratch):
    items_target = _write(spark, f"{scratch}/items", [("1", "a", Decimal(1), "b", "s")], schemas.SKU_SERVING)
    fcst_target = _write(spark, f"{scratch}/fcst", _fcst_rows(("1", 1)), schemas.FCST_SERVING)
    eight = items_df(spark, [("2", "new", 1)]).select(*schemas.ITEM_MASTER.fieldNames()[:8])
    routed_load(eight, items_target, fcst_target)
    assert read_target(spark, items_target).count() == 2
    seven = spark.createDataFrame(_fcst_rows(("9", 9)), schemas.FCST_SERVING).withColumn("extra", F.lit("x"))
    routed_load(seven, items_target, fcst_target)
    assert [r["sku"] for r in read_target(spark, fcst_target).collect()] == ["9"]


def test_sync_and_refresh_are_safe_to_rerun(spark, scratch):
    items = items_df(spark, GOLDEN_ITEMS)
    item_target = _write(spark, f"{scratch}/items", [("A", "x", Decimal(1), "b", "s")], schemas.SKU_SERVING)
    first = sync_items(items, item_target)
    second = sync_items(items, item_target)
    assert first.rows_written == 6 and second.rows_written == 0

    fc = import_df(spark, GOLDEN_FORECAST)
    fcst_target = _write(spark, f"{scratch}/fcst", _fcst_rows(("1", 1)), schemas.FCST_SERVING)
    refresh_forecast(fc, items, fcst_target)
    once = _rows(spark, fcst_target)
    refresh_forecast(fc, items, fcst_target)
    assert _rows(spark, fcst_target) == once and len(once) == 9


def _stop(*_):
    raise KeyboardInterrupt


def test_stop_between_rows_and_audit_is_finished_by_the_next_run(spark, scratch, monkeypatch):
    target, audit = _write(spark, f"{scratch}/target", [("1", "a")]), f"{scratch}/audit"
    source = spark.createDataFrame([("2", "b"), ("3", "c")], KV).repartition(2)
    monkeypatch.setattr(loads, "item_audit", _stop)
    with pytest.raises(KeyboardInterrupt):
        append_new_rows(source, target, audit)
    assert read_target(spark, target).count() == 3 and not _audit(spark, audit)
    monkeypatch.undo()
    assert append_new_rows(source, target, audit).rows_written == 0
    assert len(_audit(spark, audit)) == 2 and read_target(spark, target).count() == 3


def test_a_stopped_load_is_not_read_and_is_written_anew(spark, scratch):
    target, audit = _write(spark, f"{scratch}/target", [("1", "a")]), f"{scratch}/audit"
    source = spark.createDataFrame([("2", "b"), ("3", "c")], KV).repartition(2)
    stopped = _write(spark, f"{target}/load-000001", [("2", "b")])
    os.remove(f"{stopped}/_SUCCESS")  # as a stop while the load's files are moved into place leaves it
    assert _rows(spark, target) == [("1", "a")]
    assert append_new_rows(source, target, audit).rows_written == 2
    assert _rows(spark, target) == [("1", "a"), ("2", "b"), ("3", "c")] and len(_audit(spark, audit)) == 2


@pytest.mark.parametrize("with_target", [False, True])
def test_stop_between_a_swap_and_its_audit_is_finished_by_the_next_run(spark, scratch, monkeypatch, with_target):
    target, audit = f"{scratch}/fcst", f"{scratch}/audit"
    if with_target:
        _write(spark, target, _fcst_rows(("1", 1)), schemas.FCST_SERVING)
    new = spark.createDataFrame(_fcst_rows(("2", 5), ("3", 6)), schemas.FCST_SERVING)
    monkeypatch.setattr(loads, "forecast_audit", _stop)
    with pytest.raises(KeyboardInterrupt):
        replace_table(new, target, audit)
    monkeypatch.undo()
    assert replace_table(new.limit(1), target, audit).rows_before == 2
    assert sorted(r["sku"] for r in _audit(spark, audit)) == ["2", "2", "3"]


@pytest.mark.parametrize("rows_next", [0, 1])
def test_stop_inside_a_swap_gets_the_old_table_back(spark, scratch, rows_next):
    target = _write(spark, f"{scratch}/fcst", _fcst_rows(("1", 1)), schemas.FCST_SERVING)
    os.rename(target, f"{scratch}/.fcst.previous-0")  # as a stop after the first of the swap's two renames leaves it
    new = spark.createDataFrame(_fcst_rows(("2", 5))[:rows_next], schemas.FCST_SERVING).withColumn("extra", F.lit("x"))
    if rows_next:
        assert replace_table(new, target).rows_before == 1
    else:
        with pytest.raises(EmptyInputError):
            replace_table(new, target)
    assert [r["sku"] for r in read_target(spark, target).collect()] == (["2"] if rows_next else ["1"])
    assert read_target(spark, target).columns == schemas.FCST_SERVING.fieldNames()
