"""Streams that keep the demand matrix and the monthly rollup current.

The stream keeps summed cases per code and period (per code and calendar month
for the rollup) as its state.  Each micro-batch writes the new sums of the keys
it changed to a folder of its own, and every tenth batch all of them, so that a
reader needs ten folders at most; the current sums are each key's newest.  The
report joins them to the static item master, so pounds always use the current
case weights.  A replayed batch finds its folder written and leaves it, so each
row counts once across restarts and a reader always finds complete sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandflow import schemas
from demandflow.functions import periods as P
from demandflow.operators.matrix import period_case_sums_single_pass
from demandflow.operators.networks import match_labels
from demandflow.operators.pricing import priced_totals
from demandflow.operators.rollup import monthly_case_sums
from demandflow.session import complete_folders, new_run_dir, path_exists
from demandflow.sources.tables import read_table, single_file_glob, stream_table
from demandflow.streaming.runner import run_to_end, start_batches

QTY_COLS = [f"q_{n}" for n in range(1, P.REPORT_MONTHS + 1)]

PERIOD_KEYS = ["sku"]
MONTH_KEYS = ["sku", "cal_month", "cal_year"]
# Every so many batches the folder holds all current sums, not only the changed ones.
WHOLE_EVERY = 10


def _newest(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's sums from its latest ``batch``, without that column."""
    values = [c for c in sums.columns if c not in (*keys, "batch")]
    newest = sums.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
    return newest.select(*keys, "newest.*")


def _changes_writer(path: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{path}/batch={batch_id}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return
        if batch_id % WHOLE_EVERY == WHOLE_EVERY - 1:
            earlier = _recent_sums(spark, path, batch)
            batch = _newest(earlier.union(batch.withColumn("batch", F.lit(batch_id).cast("long"))), keys).select(*batch.columns)
        batch.write.mode("overwrite").parquet(folder)

    return write


def _recent_sums(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Sums with their ``batch`` since the last folder that holds all of them."""
    schema = T.StructType([*like.schema.fields, T.StructField("batch", T.LongType())])
    batches = sorted(int(name.removeprefix("batch=")) for name in complete_folders(spark, path, "batch="))
    whole = max((b for b in batches if b % WHOLE_EVERY == WHOLE_EVERY - 1), default=0)
    folders = [f"{path}/batch={b}" for b in batches if b >= whole]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], schema)


def current_sums(spark: SparkSession, work_dir: str, keys: list[str], like: DataFrame) -> DataFrame:
    """Each key's newest sums, with the columns of ``like``; no rows before the first batch."""
    return _newest(_recent_sums(spark, f"{work_dir}/sums", like), keys).select(*like.columns)


def stream_period_sums(forecast_stream: DataFrame, work_dir: str, available_now: bool = True):
    """Keep per-code period case sums of a forecast stream in ``work_dir/sums``."""
    sums = period_case_sums_single_pass(forecast_stream)
    return start_batches(sums, _changes_writer(f"{work_dir}/sums", PERIOD_KEYS), f"{work_dir}/checkpoint",
                         output_mode="update", available_now=available_now)


def matrix_from_sums(sums: DataFrame, items: DataFrame, networks: DataFrame) -> DataFrame:
    """``network, sku, month_1..``: the closed-bounds matrix from per-code sums."""
    matched = match_labels(items.select("sku", "description", "case_weight"), networks).select(
        "network", "sku", "case_weight"
    )
    out = priced_totals(sums, matched, [], QTY_COLS, item_group_cols=["network"],
                        lbs_names=schemas.month_columns(P.REPORT_MONTHS))
    return out.select("network", "sku", *schemas.month_columns(P.REPORT_MONTHS))


def demand_matrix_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the export stream over what has arrived and return the current matrix."""
    work_dir = work_dir or new_run_dir(spark, "demand_matrix_stream")
    stream = stream_table(spark, single_file_glob(tables_dir, "fcst_export"), "fcst_export")
    run_to_end(stream_period_sums(stream, work_dir))
    sums = current_sums(spark, work_dir, PERIOD_KEYS, period_case_sums_single_pass(read_table(spark, tables_dir, "fcst_export")))
    return matrix_from_sums(sums, read_table(spark, tables_dir, "item_master"), read_table(spark, tables_dir, "networks"))


def stream_month_sums(forecast_stream: DataFrame, work_dir: str, available_now: bool = True):
    """Keep per-code monthly case sums of a forecast stream in ``work_dir/sums``."""
    sums = monthly_case_sums(forecast_stream)
    return start_batches(sums, _changes_writer(f"{work_dir}/sums", MONTH_KEYS), f"{work_dir}/checkpoint",
                         output_mode="update", available_now=available_now)


def rollup_from_sums(sums: DataFrame, items: DataFrame) -> DataFrame:
    out = priced_totals(sums, items.select("sku", "case_weight"), ["cal_month", "cal_year"], ["qty"],
                        lbs_names=["lbs"], cases_names=["cases"])
    return out.select("sku", "cal_month", "cal_year", "cases", "lbs")


def monthly_rollup_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the import stream over what has arrived and return the current monthly rollup."""
    work_dir = work_dir or new_run_dir(spark, "monthly_rollup_stream")
    stream = stream_table(spark, single_file_glob(tables_dir, "fcst_import"), "fcst_import")
    run_to_end(stream_month_sums(stream, work_dir))
    sums = current_sums(spark, work_dir, MONTH_KEYS, monthly_case_sums(read_table(spark, tables_dir, "fcst_import")))
    return rollup_from_sums(sums, read_table(spark, tables_dir, "item_master"))
