"""Streams: rows arriving in several files and across a restart count once."""

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from demandflow import schemas
from demandflow.sinks.loads import read_target
from demandflow.sources.tables import read_table, stream_table
from demandflow.streaming.demand import (
    MONTH_KEYS, PERIOD_KEYS, current_sums, matrix_from_sums, rollup_from_sums, stream_month_sums, stream_period_sums,
)
from demandflow.streaming.runner import run_to_end
from demandflow.operators import matrix as M
from demandflow.operators.matrix import period_case_sums_single_pass
from demandflow.operators.rollup import monthly_case_sums, monthly_rollup
from tests.oracle import rows_of_spark


def _drop(df, folder, part):
    df.write.mode("overwrite").parquet(os.path.join(folder, f"drop_{part}"))


def _split(df, n):
    # Split by published time so later files carry later (and late) rows.
    ordered = df.withColumn("_slice", F.ntile(n).over(Window.orderBy("published_at")))
    return [ordered.where(F.col("_slice") == i + 1).drop("_slice") for i in range(n)]


def test_matrix_stream_resumes_and_counts_each_row_once(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    fc = read_table(spark, tables, "fcst_export")
    items = read_table(spark, tables, "item_master")
    nets = read_table(spark, tables, "networks")
    landing = os.path.join(scratch, "landing")
    parts = _split(fc, 3)
    work = os.path.join(scratch, "work")

    _drop(parts[0], landing, 0)
    run_to_end(stream_period_sums(stream_table(spark, f"{landing}/*", "fcst_export"), work))
    for i in (1, 2):
        _drop(parts[i], landing, i)
    # A restart with the same work folder picks up only the new files.
    run_to_end(stream_period_sums(stream_table(spark, f"{landing}/*", "fcst_export"), work))
    run_to_end(stream_period_sums(stream_table(spark, f"{landing}/*", "fcst_export"), work))

    got = matrix_from_sums(current_sums(spark, work, PERIOD_KEYS, period_case_sums_single_pass(fc)), items, nets)
    want = M.network_matrix(fc, items, nets).select("network", "sku", *schemas.month_columns())
    assert rows_of_spark(got) == rows_of_spark(want)


def test_rollup_stream_counts_late_rows(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    fc = read_table(spark, tables, "fcst_import")
    items = read_table(spark, tables, "item_master")
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    for i, part in enumerate(_split(fc.withColumnRenamed("loaded_at", "published_at"), 2)):
        _drop(part.withColumnRenamed("published_at", "loaded_at"), landing, i)
    run_to_end(stream_month_sums(stream_table(spark, f"{landing}/*", "fcst_import", max_files_per_trigger=1), work))
    got = rollup_from_sums(current_sums(spark, work, MONTH_KEYS, monthly_case_sums(fc)), items)
    assert rows_of_spark(got) == rows_of_spark(monthly_rollup(fc, items))


def test_item_stream_appends_each_new_row_once_across_a_replay(spark, data_root, scratch):
    from demandflow.streaming.items import append_handler
    from demandflow.streaming.items import stream_item_sync

    tables = os.path.join(data_root, "odd")
    items = read_table(spark, tables, "item_master")
    target = os.path.join(scratch, "sku_serving")
    read_table(spark, tables, "sku_serving").write.parquet(target)
    before = read_target(spark, target).count()
    landing = os.path.join(scratch, "landing")
    halves = items.randomSplit([0.5, 0.5], seed=3)
    work = os.path.join(scratch, "work")
    audit = os.path.join(scratch, "audit")

    _drop(halves[0], landing, 0)
    run_to_end(stream_item_sync(stream_table(spark, f"{landing}/*", "item_master"), target, work, audit))
    # Replaying a finished batch, as after a stop before its commit, adds nothing.
    append_handler(spark, target, work, audit)(halves[0], 0)
    _drop(halves[1], landing, 1)
    run_to_end(stream_item_sync(stream_table(spark, f"{landing}/*", "item_master"), target, work, audit))

    keys = read_table(spark, tables, "sku_serving").select("sku").distinct()
    expected_new = items.join(keys, items["sku"].eqNullSafe(keys["sku"]), "left_anti").count()
    assert read_target(spark, target).count() == before + expected_new
    assert spark.read.parquet(audit).count() == expected_new


def test_validation_stream_replay_writes_each_row_once(spark, data_root, scratch):
    from demandflow.streaming.validation import read_tagged, stream_validation, tagging_handler

    tables = os.path.join(data_root, "odd")
    fc = read_table(spark, tables, "fcst_export")
    items = read_table(spark, tables, "item_master")
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    _drop(fc, landing, 0)
    run_to_end(stream_validation(stream_table(spark, f"{landing}/*", "fcst_export"), items, work))
    # Replaying batch 0 (as after a stop before its commit) rewrites the same folders.
    tagging_handler(items, work)(fc, 0)
    tagged = read_tagged(spark, work)
    assert tagged.count() == fc.count()
    assert rows_of_spark(tagged.drop("reason")) == rows_of_spark(fc)


def test_item_stream_finishes_a_batch_that_was_written_in_part(spark, scratch):
    from demandflow.streaming.items import append_handler

    def rows(codes):
        schema = "sku string, description string"
        return spark.createDataFrame([(str(c), "made up") for c in codes], schema).repartition(3)

    target, audit = f"{scratch}/items", f"{scratch}/audit"
    rows([0]).write.parquet(target)
    append_handler(spark, target, f"{scratch}/one", None)(rows(range(1, 31)), 0)
    (load,) = [f for f in os.listdir(target) if f.startswith("load-")]
    # As a stop part-way leaves it: some files are missing and nothing marks the load complete.
    os.remove(f"{target}/{load}/{sorted(f for f in os.listdir(f'{target}/{load}') if f.startswith('part-'))[0]}")
    os.remove(f"{target}/{load}/_SUCCESS")
    assert read_target(spark, target).count() == 1
    append_handler(spark, target, f"{scratch}/one", audit)(rows(range(1, 31)), 0)
    assert read_target(spark, target).count() == 31 and spark.read.parquet(audit).count() == 30
    # Another stream on the same target starts with a batch 0 of its own.
    append_handler(spark, target, f"{scratch}/two", audit)(rows([30, 31]), 0)
    assert read_target(spark, target).count() == 32 and spark.read.parquet(audit).count() == 31


def test_small_batch_writes_only_its_own_keys(spark, data_root, scratch):
    fc = read_table(spark, os.path.join(data_root, "odd"), "fcst_export").where("sku is not null")
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    one = fc.select("sku").first()["sku"]
    _drop(fc, landing, 0)
    run_to_end(stream_period_sums(stream_table(spark, f"{landing}/*", "fcst_export"), work))
    _drop(fc.where(F.col("sku") == one), landing, 1)
    run_to_end(stream_period_sums(stream_table(spark, f"{landing}/*", "fcst_export"), work))
    newest = spark.read.parquet(f"{work}/sums").groupBy("batch").agg(F.collect_set("sku").alias("skus")).orderBy(F.desc("batch"))
    assert newest.first()["skus"] == [one]


def test_reading_sums_needs_few_folders_after_many_batches(spark, data_root, scratch):
    fc = read_table(spark, os.path.join(data_root, "odd"), "fcst_export").where("sku is not null")
    landing, work, batches = f"{scratch}/landing", f"{scratch}/work", 13
    for part in range(batches):
        _drop(fc.where(F.pmod(F.xxhash64("sku", "start_ts"), F.lit(batches)) == part).coalesce(1), landing, part)
    run_to_end(stream_period_sums(stream_table(spark, f"{landing}/*", "fcst_export", max_files_per_trigger=1), work))
    like = period_case_sums_single_pass(fc)
    sums = current_sums(spark, work, PERIOD_KEYS, like)
    read = {f.rsplit("/", 2)[1] for f in sums.inputFiles()}
    assert read == {f"batch={b}" for b in range(9, batches)}
    assert rows_of_spark(sums) == rows_of_spark(like)
