"""Balanced contiguous shards by global byte-size prefix sums.

Documents are put in id order and cut where the running total of their sizes
passes equal shares of the whole.  The running total is global, yet no task
sees all rows: ids are range-partitioned, one total per partition is summed
up in order, and each partition adds the total before it to its own running
sum.  Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandflow.llm.common import read_corpus, stage

SHARDS = 16


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every row a shard in ``[0, shards)`` and a gapless slot within it.

    A row's size is its text's UTF-8 length plus one.  Shards are contiguous
    in id order (null ids first; rows with one id by checksum) and their byte
    totals differ by less than two documents.  Null and empty texts have size
    1 and checksum 0; with fewer rows than shards some shards stay empty.
    Columns: the id, ``size``, ``text_crc32``, ``shard``, ``slot``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = ["id", "text_crc32", "row_id"]
    rows = stage(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.monotonically_increasing_id().alias("row_id"),
        ),
        "shard_sizes",
    )
    parts = stage(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shard_ranges")

    # One row per partition: this window is as small as the partition list.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
    )
    whole = totals.agg(F.sum("bytes").alias("total"))

    within = Window.partitionBy("part").orderBy(*order)
    # A document belongs where its middle byte falls: cuts are then never off by more than half a document.
    middle = F.col("bytes_before") + F.sum("size").over(within) - F.col("size") / 2
    placed = stage(
        parts.join(stage(offsets.join(F.broadcast(whole)), "shard_offsets"), "part").select(
            "id", "size", "text_crc32",
            F.floor(middle * shards / F.col("total")).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(within) - 1).alias("position"),
        ),
        "shard_rows",
    )
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))  # at most one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    return shard_by_bytes(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
