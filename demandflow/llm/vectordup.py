"""Near-duplicate embeddings by Euclidean p-stable hashing.

A vector of length one is projected on a few random directions; each
projection is shifted and cut into steps of equal width.  Near vectors fall
into the same steps more often than far ones.  Several such tables make a
miss as unlikely as ``MISS``; vectors that meet in any table are compared by
their exact cosine.

Equal vectors are one class with a count.  A bucket of any size is cut into
blocks that are compared two at a time, so no task holds a whole bucket.  A
block pair returns how many links each vector has and what it is connected
to, not the links themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from demandflow.llm.common import mix64, read_corpus, stage
from demandflow.llm.components import connected_components, with_components
from demandflow.llm.neighbours import usable

PROJECTIONS = 5
MISS = 1e-6
# Width of a step over the distance at which vectors still count as near.
STEP = 4.0
BLOCK = 1000
# Linked vectors that a task returns at a time; most buckets hold only a few.
ROWS_PER_BATCH = 10_000


def table_count(projections: int = PROJECTIONS, step: float = STEP, miss: float = MISS) -> int:
    """Tables needed so that vectors at the limit of nearness meet in none with probability ``miss``."""
    tail = math.erfc(step / math.sqrt(2))
    same = 1 - tail - 2 / (math.sqrt(2 * math.pi) * step) * (1 - math.exp(-step * step / 2))
    return math.ceil(math.log(miss) / math.log(1 - same**projections))


def bucket_keys(vectors: np.ndarray, width: float, tables: int) -> np.ndarray:
    """One 64-bit key per vector and table."""
    random = np.random.default_rng([3, vectors.shape[1]])
    directions = random.standard_normal((vectors.shape[1], tables * PROJECTIONS))
    steps = np.floor(vectors @ directions / width + random.random(tables * PROJECTIONS)).astype(np.int64).view(np.uint64)
    keys = np.broadcast_to(np.arange(1, tables + 1, dtype=np.uint64), (len(vectors), tables))
    for k in range(PROJECTIONS):
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + steps[:, k::PROJECTIONS])
    return keys.view(np.int64)


def compare_block_pair(rows: pd.DataFrame, cosine: float) -> pd.DataFrame | None:
    """Links per vector not counted in an earlier table, and the smallest id it is connected to here; None without links."""
    vectors = np.stack(rows["unit_vector"].to_numpy())
    near = vectors @ vectors.T >= cosine
    np.fill_diagonal(near, False)
    if not near.any():
        return None
    keys = np.stack(rows["keys"].to_numpy())
    ids, copies, blocks = (rows[c].to_numpy() for c in ("id", "copies", "block"))
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        near &= blocks[:, None] != blocks
    counted = near.copy()
    for earlier in keys.T[: rows["table"].iloc[0]]:
        counted &= earlier[:, None] != earlier
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(near, root, np.iinfo(np.int64).max).min(1))
        if (lower == root).all():
            break
        root = lower
    linked = near.any(1)
    return pd.DataFrame({"id": ids, "links": counted @ copies, "root": root})[linked]


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Groups of equal keys from sorted batches; a group cut by a batch's end is put together."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat((rest, batch), ignore_index=True)
        marks = batch[keys].to_numpy()
        ends = np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1
        for a, b in zip(np.append(0, ends[:-1]), ends):
            yield batch.iloc[a:b]
        rest = batch.iloc[ends[-1] if len(ends) else 0 :]
    if rest is not None and len(rest):
        yield rest


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Returns per row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable over links) and ``kept``.
    Null, zero and non-finite vectors, and those with a null label or id, are
    linked with nothing.  Vectors of different lengths are never near.
    """
    tables = table_count()
    width = STEP * math.sqrt(2 - 2 * cosine)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    takes_part = F.col("id").isNotNull() & F.col("label").isNotNull() & usable("vector")
    rows = stage(rows.withColumn("print", F.when(takes_part, F.struct("label", F.xxhash64("vector"), F.hash("vector")))), "embeddings")
    classes = rows.where("print is not null").groupBy("print").agg(
        F.min(F.struct("id", "vector")).alias("first"), F.count("*").alias("copies")
    )

    @pandas_udf("unit_vector array<double>, keys array<long>")
    def hashed(batch: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"unit_vector": pd.Series([None] * len(batch), dtype=object), "keys": pd.Series([None] * len(batch), dtype=object)})
        for _, same in batch.groupby(batch.map(len)):  # vectors of one length at a time
            block = np.stack(same)
            block = block / np.abs(block).max(1)[:, None]
            block = block / np.linalg.norm(block, axis=1)[:, None]
            for at, vector, key in zip(same.index, block, bucket_keys(block, width, tables)):
                out.at[at, "unit_vector"], out.at[at, "keys"] = vector, key
        return out

    classes = stage(classes.select("print", "copies", "first.id", hashed("first.vector").alias("h")).select("print", "copies", "id", "h.*"), "vector_classes")
    bucket = ["bucket", "table"]
    met = classes.select("id", "print.label", F.posexplode("keys").alias("table", "key")).select(
        "id", "table", F.xxhash64("label", "key").alias("bucket")
    )
    shared = met.groupBy(*bucket).agg(F.count("*").alias("members")).where("members > 1")
    met = stage(met.join(shared, bucket), "vector_buckets")

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    cut = met.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    pairs = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *bucket, "id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    unit = [*bucket, "low", "high"]
    work = pairs.join(classes.select("id", "copies", "unit_vector", "keys"), "id").repartition(*unit).sortWithinPartitions(*unit)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for group in _whole_groups(batches, unit):
            found = compare_block_pair(group, cosine) if len(group) > 1 else None
            if found is not None:
                held.append(found)
                size += len(found)
            if size >= ROWS_PER_BATCH:
                yield pd.concat(held)
                held, size = [], 0
        if held:
            yield pd.concat(held)

    found = stage(work.mapInPandas(compare, "id long, links long, root long"), "vector_links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "root"))
    groups = with_components(classes.select("print", "copies", "id"), "id", components).join(counts, "id", "left").select(
        "print", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.select("id", "print").join(groups, "print", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, as groups."""
    return near_duplicate_vectors(read_corpus(spark, tables_dir, "embeddings"))
