"""Stream that appends item rows with new codes to the serving item table.

The codes that count as "already served" are those in the target when the
stream first starts; they are saved in the work folder on that first start,
so a restart compares against the same set.

Each micro-batch is a load of its own in the target, named by the stream and
the batch.  A batch that is replayed after a stop finds its load complete and
leaves it, or writes it anew, so each row is appended once.  A second stream
on the same target has its own batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from demandflow.operators.keys import conform_to_target, key_set, rows_with_new_keys
from demandflow.session import materialize, path_exists
from demandflow.sinks.loads import ITEM_TARGET, item_audit, read_target, write_missing_audits
from demandflow.streaming.runner import start_batches


def _saved(spark: SparkSession, path: str, make) -> DataFrame:
    """The table at ``path``, made on first use."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        materialize(make(), path)
    return spark.read.parquet(path)


def append_handler(spark: SparkSession, target_path: str, work_dir: str, audit_path: str | None):
    target = read_target(spark, target_path)
    key = target.columns[0]
    keys = _saved(spark, f"{work_dir}/initial_keys", lambda: key_set(target, key))
    stream = _saved(spark, f"{work_dir}/stream_id", lambda: spark.createDataFrame([(uuid.uuid4().hex,)], "id string")).first()["id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        load = f"{target_path}/load-{stream}-{batch_id:012d}"
        if not path_exists(spark, f"{load}/_SUCCESS"):
            rows_with_new_keys(conform_to_target(batch, target.schema), keys, key).write.mode("overwrite").parquet(load)
        write_missing_audits(spark, target_path, audit_path, ITEM_TARGET, item_audit)

    return handle


def stream_item_sync(item_stream: DataFrame, target_path: str, work_dir: str, audit_path: str | None = None,
                     available_now: bool = True):
    """Start the item stream's append into ``target_path`` with its checkpoint in ``work_dir``."""
    spark = item_stream.sparkSession
    return start_batches(item_stream, append_handler(spark, target_path, work_dir, audit_path),
                         f"{work_dir}/checkpoint", available_now=available_now)
