"""Approximate nearest neighbours by inner product with an adaptive dimension scan.

Vectors are grouped into lists around centroids.  A query probes the lists
whose centroids are nearest.  Inside a list, vectors and query are rotated at
random and kept in blocks of columns; the distance is summed up block by
block.  After each block a hypothesis test asks whether a candidate whose
partial distance is already this large could still be nearer than the nearest
ones known so far, and drops it if not.  The first ones known are the nearest of a sample of all
vectors; vectors are taken in slices, so the test becomes tighter as a list is
read.  What remains is scored exactly on the original vectors.

Largest inner product becomes smallest distance by one more dimension that
fills every vector up to the largest norm.  Centroids and the number of lists
to probe come from a bounded sample; every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from demandflow.llm.common import read_corpus, stage

NEAREST = 20
SAMPLE = 20_000
LIST_SIZE = 2000
MOST_LISTS = 4096
# Share of a sample's true neighbours that the probed lists must hold.
COVERAGE = 0.98
# Rows of a list, and queries on it, that one task group takes at a time, and rows that are compared at once.
ROWS, QUERIES, SLICE = 16_000, 2000, 64
COLUMNS = 8
# How far above the expected share a partial distance must be to give a candidate up.
CAUTION = 2.1


def usable(vector: str) -> Column:
    """Whether a vector is there, finite in every component and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T


@dataclass
class Lists:
    """Rotation, centroids and how many of the nearest lists to probe."""

    largest: float
    rotation: np.ndarray
    centroids: np.ndarray
    probes: int

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Stored vectors, filled up to the largest norm and rotated."""
        rest = np.sqrt(np.maximum(self.largest**2 - (vectors * vectors).sum(1), 0))
        return np.column_stack((vectors, rest)) @ self.rotation

    def lift_query(self, vectors: np.ndarray) -> np.ndarray:
        """Queries, scaled to the largest norm: the order of their neighbours stays the same."""
        scaled = vectors * (self.largest / np.linalg.norm(vectors, axis=1))[:, None]
        return np.column_stack((scaled, np.zeros(len(vectors)))) @ self.rotation


def fit_lists(sample: np.ndarray, largest: float, rows: int, nearest: int = NEAREST, rounds: int = 10) -> Lists:
    """Centroids by k-means on the sample, and the probes that cover its own nearest neighbours."""
    random = np.random.default_rng(5)
    width = sample.shape[1] + 1
    rotation = np.linalg.qr(random.standard_normal((width, width)))[0]
    lists = Lists(largest, rotation, np.empty((0, width)), 1)
    points = lists.lift(sample)
    count = int(min(max(1, rows // LIST_SIZE), MOST_LISTS, len(points)))
    lists.centroids = points[random.choice(len(points), count, replace=False)]
    for _ in range(rounds if count > 1 else 0):
        own = squared_distances(points, lists.centroids).argmin(1)
        sizes = np.bincount(own, minlength=count)
        sums = np.zeros_like(lists.centroids)
        np.add.at(sums, own, points)
        lists.centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], lists.centroids)
    own = squared_distances(points, lists.centroids).argmin(1)
    tried = random.choice(len(points), min(300, len(points)), replace=False)
    queries = lists.lift_query(sample[tried])
    near = np.argsort(squared_distances(queries, points), axis=1)[:, 1 : nearest + 1]
    order = squared_distances(queries, lists.centroids).argsort(1).argsort(1)
    ranks = np.take_along_axis(order, own[near], 1)
    lists.probes = int(np.quantile(ranks, COVERAGE)) + 1 if ranks.size else count
    return lists


def nearest_of(queries: np.ndarray, sample: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's ``nearest`` rows of a sample, and a bound within which the nearest of all vectors lie."""
    nearest = min(nearest, len(sample))
    places, bounds = [], []
    for at in range(0, len(queries), SLICE):
        away = squared_distances(queries[at : at + SLICE], sample)
        places.append(np.argpartition(away, nearest - 1, axis=1)[:, :nearest])
        bounds.append(np.take_along_axis(away, places[-1], 1).max(1))
    return np.concatenate(places), np.concatenate(bounds) * (1 + 1e-9) + 1e-9


def scan(queries: np.ndarray, points: np.ndarray, nearest: int, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) of each query's ``nearest`` points within its ``bound``, found by partial distances."""
    known = np.full((len(queries), nearest), np.inf)
    found = np.full((len(queries), nearest), -1)
    for start in range(0, len(points), SLICE):
        away = slice_distances(queries, points[start : start + SLICE], np.minimum(known.max(1), bound))
        place = np.broadcast_to(np.arange(start, start + away.shape[1]), away.shape)
        known, found = np.hstack((known, away)), np.hstack((found, place))
        best = np.argpartition(known, nearest - 1, axis=1)[:, :nearest]
        known, found = np.take_along_axis(known, best, 1), np.take_along_axis(found, best, 1)
    query, at = np.nonzero(known < np.inf)
    return query, found[query, at]


def slice_distances(queries: np.ndarray, points: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Squared distances; infinite for points given up because they are unlikely to lie within a query's ``bound``."""
    width = points.shape[1]
    partial = squared_distances(queries[:, :COLUMNS], points[:, :COLUMNS])
    seen = min(COLUMNS, width)
    q, p = np.nonzero(partial <= (bound * share_at(seen, width))[:, None])
    partial = partial[q, p]
    while seen < width:
        block = slice(seen, seen + COLUMNS)
        gap = queries[q, block] - points[p, block]
        partial += np.einsum("ij,ij->i", gap, gap)
        seen = min(seen + COLUMNS, width)
        stays = partial <= bound[q] * share_at(seen, width)
        q, p, partial = q[stays], p[stays], partial[stays]
    away = np.full((len(queries), len(points)), np.inf)
    away[q, p] = partial
    return away


def share_at(seen: int, width: int) -> float:
    """Largest share of a distance that ``seen`` of ``width`` columns reach by chance; a little over 1 for all of them."""
    return seen / width * (1 + CAUTION * np.sqrt((1 - seen / width) / seen)) ** 2 + 1e-9


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """For each query the ``nearest`` vectors found by inner product, largest first.

    Both tables have a long id and an array of numbers.  Vectors that are null,
    zero, not finite or of another length than most take no part; equal rows
    count once; a vector is no candidate for a query with its own id.  With too few
    candidates a query gets all.  Columns: ``query_id``, ``rank`` (from 1;
    ties to the smaller id), the id column, ``score``.
    """
    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable("vector")).distinct()

    stored, asked = stage(clean(vectors), "vectors"), stage(clean(queries), "query_vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    lengths = stored.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows"), F.max(norm).alias("largest"))
    usual = lengths.orderBy(F.desc("rows"), "length").first()
    if usual is None:
        return stored.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    stored, asked = (df.where(F.size("vector") == usual["length"]) for df in (stored, asked))
    picked = stored.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    sample, sample_ids = np.stack(picked["vector"]), picked["id"].to_numpy()
    lists = fit_lists(sample, usual["largest"], usual["rows"], nearest)

    @pandas_udf("int")
    def nearest_list(batch: pd.Series) -> pd.Series:
        return pd.Series(squared_distances(lists.lift(np.stack(batch)), lists.centroids).argmin(1) if len(batch) else [], dtype="int32")

    placed = stage(stored.select("id", "vector", nearest_list("vector").alias("list")), "vector_lists")
    sizes = placed.groupBy("list").agg(F.count("*").alias("size")).toPandas()  # at most MOST_LISTS rows
    held = np.zeros(len(lists.centroids), np.int64)
    held[sizes["list"]] = sizes["size"]

    reference = lists.lift(sample)

    @pandas_udf("lists array<int>, bound double, known array<struct<id: long, score: double>>")
    def probed_lists(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                yield pd.DataFrame({"lists": [], "bound": [], "known": []})
                continue
            vectors = np.stack(batch)
            lifted = lists.lift_query(vectors)
            order = squared_distances(lifted, lists.centroids).argsort(1)
            enough = (held[order].cumsum(1) <= nearest).sum(1) + 1  # short lists: go on until there are candidates enough
            probed = [row[: max(lists.probes, n)] for row, n in zip(order, enough)]
            # One more than asked for: a query may find itself.
            places, bounds = nearest_of(lifted, reference, nearest + 1)
            known = [
                [{"id": k, "score": x} for k, x in zip(sample_ids[p].tolist(), (sample[p] * v).sum(1).tolist())]
                for p, v in zip(places, vectors)
            ]
            # Where the sample has too few vectors they bound nothing.
            yield pd.DataFrame({"lists": probed, "bound": bounds if len(sample) > nearest else np.inf, "known": known})

    probed = stage(asked.select("id", "vector", probed_lists("vector").alias("probed")).select("id", "vector", "probed.*"), "list_probes")
    known = probed.select(F.col("id").alias("query_id"), F.explode("known").alias("k")).select("query_id", "k.*").where("query_id != id")
    probes = probed.select("id", "vector", "bound", F.explode("lists").alias("list"))
    asks = {r["list"]: r["count"] for r in probes.groupBy("list").count().collect()}
    # A list of any size is scanned in parts of some ROWS vectors by turns of some QUERIES queries.
    cells = placed.sparkSession.createDataFrame(
        [(k, -(-int(n) // ROWS), -(-asks.get(k, 0) // QUERIES)) for k, n in enumerate(held) if n and k in asks],
        "list int, parts int, turns int",
    )

    def spread(over: str) -> Column:
        return F.pmod(F.xxhash64("id"), over).cast("int")

    def each(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    points = placed.join(F.broadcast(cells), "list").select("list", spread("parts").alias("part"), each("turns").alias("turn"), "id", "vector")
    probes = probes.join(F.broadcast(cells), "list").select("list", each("parts").alias("part"), spread("turns").alias("turn"), "id", "vector", "bound")

    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if points.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        x, y = np.stack(points["vector"]), np.stack(queries["vector"])
        q, p = scan(lists.lift_query(y), lists.lift(x), nearest + 1, queries["bound"].to_numpy())
        found = pd.DataFrame({"query_id": queries["id"].to_numpy()[q], "id": points["id"].to_numpy()[p], "score": (x[p] * y[q]).sum(1)})
        found = found[found["query_id"] != found["id"]].sort_values(["query_id", "score", "id"], ascending=[True, False, True])
        return found.groupby("query_id").head(nearest)

    unit = ["list", "part", "turn"]
    found = points.groupBy(*unit).cogroup(probes.groupBy(*unit)).applyInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    found = found.union(known).dropDuplicates(["query_id", "id"])
    best = found.withColumn("rank", rank).where(F.col("rank") <= nearest)
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    vectors = read_corpus(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
