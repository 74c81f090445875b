"""Documents drawn so that together they resemble a target collection.

Every document is described by the runs of one and two words it holds, hashed
into buckets.  Comparing how often a bucket occurs in the target collection
and in the documents gives an array with one gain per bucket; a document's
weight is the mean gain of its features.  Adding Gumbel noise, a hash of the
document's id, to the weight and taking the highest scores draws documents
without replacement, each with odds that grow with its weight.

The scores are ranked by a radix sort over the cluster: one stable counting
sort for each digit of the composite key (score, then id), least significant
digit first.  Rows lie in blocks of consecutive positions.  Counts by digit and
block, summed up in order, give each row its place in the next pass, so no
task ever sees more than one block of rows or one digit of the counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from demandflow.llm.common import plain_words, read_corpus, rows_with_ids, stage

BUCKETS = 10_000
LONGEST_RUN = 2
SEED = 7
# Shorter documents are never drawn.
LEAST_WORDS = 20
PERCENT = 25
DIGIT_BITS = 11


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """Bucket of every run of up to ``LONGEST_RUN`` words: the CRC-32 of its text, folded."""
    sums = list(map(crc32, words))
    found = sums.copy()
    for size in range(1, LONGEST_RUN):
        # The checksum of a run goes on from that of the run one word shorter.
        sums = list(map(crc32, words[size:], map(crc32, repeat(b" "), sums)))
        found += sums
    return np.array(found, np.int64) % BUCKETS


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(plain_words(text.as_py())), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int32()), pa.array(total)], ["bucket", "n"])

    sums = docs.select(text_col).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():  # one row per bucket
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents, rounded down."""
    all_own, all_target = int(own.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_own / ((s + 1) * all_target))) for s, t in zip(own.tolist(), target.tolist())
    ])


def text_weight(text: Column, gains: np.ndarray) -> Column:
    """``n_words``, ``n_features`` and ``weight`` (the features' mean gain, rounded down; 0 without any) of a text."""
    kinds = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    @arrow_udf("n_words long, n_features long, weight long")
    def weighted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for text in batch:
                words = plain_words(text.as_py())
                buckets = feature_buckets(words)
                rows.append((len(words), len(buckets), int(gains[buckets].sum()) // max(1, len(buckets))))
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(kinds))

    return weighted(text)


def gumbel_noise(id_col: str, seed: int = SEED) -> Column:
    """Thousandths of a standard Gumbel variable made from a row's id, rounded down; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def key_digits(rows: DataFrame, key: Column) -> list[Column]:
    """A long key in digits, least significant first, leaving out leading digits that all rows share."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    differing = 0 if low is None else (low ^ high) % 2**64
    unsigned = F.coalesce(key, F.lit(0)).bitwiseXOR(F.lit(-(2**63)))  # negative keys come first
    return [
        F.shiftrightunsigned(unsigned, k).bitwiseAND(F.lit(2**DIGIT_BITS - 1)).cast("int")
        for k in range(0, differing.bit_length(), DIGIT_BITS)
    ]


def radix_sort(rows: DataFrame, digits: list[Column]) -> DataFrame:
    """Add ``position``, counted from 0 in the order of ``digits``, the least significant of which comes first.

    Rows with equal digits follow each other in any order.  Counts are kept by
    digit and block; blocks hold about as many rows as there are blocks.
    """
    placed = stage(rows.withColumn("block", F.spark_partition_id().cast("long"))
                   .withColumn("position", F.monotonically_increasing_id()), "radix_rows")
    size = math.isqrt(placed.count()) + 1
    for digit in digits or [F.lit(0)]:
        dealt = placed.withColumn("digit", digit)
        cells = dealt.groupBy("digit", "block").agg(F.count("*").alias("n"))
        earlier_blocks = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        # One row per digit value, at most 2 ** DIGIT_BITS: this window and broadcast stay small.
        earlier_digits = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
        starts = cells.groupBy("digit").agg(F.sum("n").alias("n")).select(
            "digit", F.coalesce(F.sum("n").over(earlier_digits), F.lit(0)).alias("start")
        )
        offsets = cells.select("digit", "block", F.coalesce(F.sum("n").over(earlier_blocks), F.lit(0)).alias("before")).join(
            F.broadcast(starts), "digit"
        )
        within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("position"))
        target = F.col("start") + F.col("before") + F.col("within") - 1
        moved = dealt.withColumn("within", within).join(offsets, ["digit", "block"]).withColumn("position", target)
        placed = stage(moved.withColumn("block", F.floor(F.col("position") / size)).select(*placed.columns), "radix_pass")
    return placed.drop("block")


def rank_by_likeness(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rank the ``percent`` of documents drawn by how much they resemble the texts of ``target``.

    Returns a row for every document: the id (a whole number), ``n_features``,
    ``weight``, ``score`` and ``rank``, from 1 for the highest score (ties to
    the smaller id, null ids last); it is null for documents that were not
    drawn.  Null and empty texts have no features and weight 0, and are never
    drawn; repeated rows are ranked one by one.  With an empty ``target``, rare
    features weigh most.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    scored = stage(
        docs.select(F.col(id_col).cast("long").alias("id"), text_weight(F.col(text_col), gains).alias("found")).select(
            "id", "found.*", (F.col("found.weight") + gumbel_noise("id", seed)).alias("score")
        ),
        "document_scores",
    )
    fit = F.col("n_words") >= LEAST_WORDS
    drawn = scored.where(fit)
    digits = [*key_digits(drawn, F.col("id")), F.col("id").isNull().cast("int"), *key_digits(drawn, F.bitwise_not("score"))]
    last = drawn.count() * percent // 100
    ranked = radix_sort(drawn, digits).withColumn("rank", F.when(F.col("position") < last, F.col("position") + 1))
    rest = scored.where(~fit).withColumn("rank", F.lit(None).cast("long"))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).union(rest.select(*columns))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that :func:`rank_by_likeness` draws, with all their columns.

    Rows that share an id are drawn together; rows without an id never are.
    """
    ranks = rank_by_likeness(docs, target, percent, seed).where("rank is not null and doc_id is not null")
    return rows_with_ids(docs, "doc_id", stage(ranks.select(F.col("doc_id").alias("id")).distinct(), "drawn_documents"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight and rank when a quarter of them is drawn to resemble the benchmark texts."""
    return rank_by_likeness(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
