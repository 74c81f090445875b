"""Global row numbers and ranks without moving all rows into one partition.

``row_number() OVER (ORDER BY k)`` with no PARTITION BY puts every row in a
single task.  Here the rows are sorted over the whole cluster and written to
the shared work area.  Each file then holds the rows that follow those of the
file before it, and Parquet readers know every row's place in its file, so a
row's number is that place plus the rows of all earlier files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandflow.session import new_run_dir


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    out_col: str = "rn",
    partition_by: Sequence[str] = (),
    buckets: int | None = None,
    start: int = 1,
    stage_dir: str | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order within ``partition_by``.

    Like ``row_number()``: no gaps, ties in any order.  ``partition_by``
    columns must not be null.  The rows are sorted into ``buckets`` files, by
    default one per shuffle partition.  The result has the input columns plus
    ``out_col`` (BIGINT).
    """
    spark = df.sparkSession
    path = f"{stage_dir or new_run_dir(spark, 'numbering')}/sorted"
    # The hash lets rows with equal keys spread over several files.
    keys = [*[F.col(c).asc() for c in partition_by], *order_by, F.xxhash64(*df.columns).asc()]
    ordered = df.repartitionByRange(buckets, *keys).sortWithinPartitions(*keys) if buckets else df.orderBy(*keys)
    ordered.write.mode("overwrite").parquet(path)

    rows = spark.read.schema(df.schema).parquet(path).select("*", F.col("_metadata.file_name").alias("_file"),
                                                             F.col("_metadata.row_index").alias("_row"))
    # One row per file that a task wrote; their names hold the task's number.
    sizes = sorted(rows.groupBy("_file").count().collect(), key=lambda r: (int(re.match(r"part-(\d+)", r["_file"])[1]), r["_file"]))
    before = accumulate([r["count"] for r in sizes], initial=0)
    offsets = spark.createDataFrame([(r["_file"], n) for r, n in zip(sizes, before)], "_file string, _before bigint")
    numbered = rows.join(F.broadcast(offsets), "_file").withColumn(out_col, F.col("_before") + F.col("_row") + start)
    if partition_by:
        first = numbered.groupBy(*partition_by).agg(F.min(out_col).alias("_first"))
        numbered = numbered.join(first, [*partition_by]).withColumn(out_col, F.col(out_col) - F.col("_first") + start)
    return numbered.select(*df.columns, out_col)


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    out_col: str = "rank",
    partition_by: Sequence[str] = (),
    buckets: int | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """``rank()`` over ``keys`` ascending with nulls last, within ``partition_by``.

    Rows with equal keys (nulls equal to nulls) share the number of their
    first row.  The result has the input columns plus ``out_col`` (BIGINT).
    """
    numbered = number_rows(df, [F.col(k).asc_nulls_last() for k in keys], out_col, partition_by, buckets, stage_dir=stage_dir)
    key = F.struct(*[F.col(c) for c in (*partition_by, *keys)])  # a struct of nulls equals another
    first = numbered.groupBy(key.alias("_key")).agg(F.min(out_col).alias(out_col))
    return numbered.drop(out_col).withColumn("_key", key).join(first, "_key").select(*df.columns, out_col)
