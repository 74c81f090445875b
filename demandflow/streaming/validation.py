"""Stream that tags arriving export rows usable or quarantined.

Each micro-batch is tagged against the static item master and written once to
``tagged/batch_id=<id>``, split by status.  A replayed batch overwrites its own
folder, so no row is written twice across restarts and none is dropped for
arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from demandflow import schemas
from demandflow.plans.outputs import write_validation
from demandflow.plans.quality import tag_forecast_rows
from demandflow.session import new_run_dir, path_exists
from demandflow.sources.tables import read_table, single_file_glob, stream_table
from demandflow.streaming.runner import run_to_end, start_batches


def tagging_handler(items: DataFrame, work_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_validation(tag_forecast_rows(batch, items), f"{work_dir}/tagged/batch_id={batch_id}")

    return handle


def stream_validation(forecast_stream: DataFrame, items: DataFrame, work_dir: str, available_now: bool = True):
    return start_batches(forecast_stream, tagging_handler(items, work_dir), f"{work_dir}/checkpoint",
                         available_now=available_now)


def read_tagged(spark: SparkSession, work_dir: str) -> DataFrame:
    """All rows written so far: usable rows (null reason) and quarantined rows."""
    schema = T.StructType([*schemas.FCST_EXPORT.fields, T.StructField("reason", T.StringType())])
    if not path_exists(spark, f"{work_dir}/tagged"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{work_dir}/tagged").select(*schema.fieldNames())


def forecast_validation_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Tag the export stream's arrived rows and return every tagged row."""
    work_dir = work_dir or new_run_dir(spark, "forecast_validation_stream")
    stream = stream_table(spark, single_file_glob(tables_dir, "fcst_export"), "fcst_export")
    run_to_end(stream_validation(stream, read_table(spark, tables_dir, "item_master"), work_dir))
    return read_tagged(spark, work_dir)
