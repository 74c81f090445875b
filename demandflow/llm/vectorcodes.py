"""Vector codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds: assign every part to its nearest
entry, then move each entry to the mean of its parts.  Vectors are kept in
blocks, each with one cover tree per part position.  A node of the tree is a
ball around one of its points and knows, from cumulative sums, the total of
the points inside.  When the triangle inequality proves that a whole ball lies
nearest to one entry, its total is added at once; only balls between entries
are opened, down to small ones whose points are compared one by one.

Components are whole numbers, so sums, distances and ties are exact and every
run gives the same codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.llm.common import read_corpus, stage

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Scaled components are held within this size, so that squared distances stay exact in double precision.
LARGEST = 2**23
BLOCK_ROWS = 4096
# Balls of so few points are compared point by point.
LEAF = 32
# Label sums up to this many are broadcast: some 40 bytes each.
BROADCAST_LABELS = 1_000_000


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact for whole numbers up to ``LARGEST``; one column at a time keeps memory at one matrix."""
    total = np.zeros((len(points), len(entries)))
    for column in range(points.shape[1]):
        total += np.subtract.outer(points[:, column], entries[:, column]) ** 2
    return total


@dataclass
class CoverTree:
    """Balls over points.  A ball's points follow each other, its centre first; so do its child balls."""

    order: np.ndarray  # row of the given table for each point
    points: np.ndarray
    balls: np.ndarray  # first point, end of points, first child ball, end of child balls
    radii: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray) -> CoverTree:
        order = np.arange(len(points))
        balls, radii = [[0, len(points), 0, 0]], []
        for ball in balls:  # grows while it is read: children come after their parent's siblings
            begin, end = ball[:2]
            inside = order[begin:end].copy()
            away = ((points[inside] - points[inside[0]]) ** 2).sum(1)
            radii.append(np.sqrt(away.max()))
            ball[2] = ball[3] = len(balls)
            if end - begin <= LEAF or not radii[-1]:
                continue
            # Child balls have half the radius; each centre lies outside the balls before it.
            reach = away.max() / 4
            while len(inside):
                near = away <= reach
                order[begin : begin + near.sum()] = inside[near]
                balls.append([begin, begin + int(near.sum()), 0, 0])
                begin, inside = balls[-1][1], inside[~near]
                if len(inside):
                    away = ((points[inside] - points[inside[0]]) ** 2).sum(1)
            ball[3] = len(balls)
        return cls(order, points[order], np.array(balls), np.array(radii))

    def nearest(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of points with one nearest entry, as arrays of begins, ends and entries; ties to the first entry."""
        distinct = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        entries = entries[distinct]
        open_balls = np.zeros(1, int)
        while len(open_balls):
            begin, end, child, last_child = self.balls[open_balls].T
            radius = self.radii[open_balls]
            away = squared_distances(self.points[begin], entries)
            best = away.argmin(1)
            if len(entries) > 1:
                first, second = np.sqrt(np.partition(away, 1, axis=1)[:, :2]).T
                whole = (radius == 0) | (second - first > 2 * radius + 1e-6)
            else:
                whole = np.ones(len(best), bool)
            yield begin[whole], end[whole], distinct[best[whole]]
            leaf = ~whole & (child == last_child)
            members = spans(begin[leaf], end[leaf])
            if len(members):
                yield members, members + 1, distinct[squared_distances(self.points[members], entries).argmin(1)]
            inner = ~whole & ~leaf
            open_balls = spans(child[inner], last_child[inner])


def spans(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each begin to before its end."""
    sizes = ends - begins
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


TREES = "ids array<long>, labels array<string>, trees array<struct<order: binary, points: binary, balls: binary, radii: binary>>"


def plant_trees(vectors: DataFrame, width: int) -> DataFrame:
    """Blocks of vectors (``id``, ``label``, ``vector`` of ``width`` numbers) with a cover tree per part position."""

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = batch[start : start + BLOCK_ROWS]
                parts = np.split(whole_numbers(np.stack(block["vector"])), PARTS, axis=1)
                trees = [CoverTree.over(part) for part in parts]
                packed = [{"order": t.order.astype(np.int32).tobytes(), "points": t.points.astype(np.int32).tobytes(),
                           "balls": t.balls.astype(np.int32).tobytes(), "radii": t.radii.tobytes()} for t in trees]
                yield pd.DataFrame({"ids": [block["id"].tolist()], "labels": [block["label"].tolist()], "trees": [packed]})

    assert width % PARTS == 0
    return vectors.mapInPandas(plant, TREES)


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(SCALE * vectors.astype(float)), -LARGEST, LARGEST)


def unpack(tree: dict) -> CoverTree:
    order = np.frombuffer(tree["order"], np.int32)
    points = np.frombuffer(tree["points"], np.int32).reshape(len(order), -1).astype(float)
    return CoverTree(order, points, np.frombuffer(tree["balls"], np.int32).reshape(-1, 4).astype(int), np.frombuffer(tree["radii"]))


def move_entries(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One of Lloyd's rounds: each entry becomes the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = codebooks.shape

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for part, tree in enumerate(map(unpack, trees)):
                    before = np.vstack((np.zeros(width), tree.points.cumsum(0))).astype(np.int64)
                    for begin, end, entry in tree.nearest(codebooks[part]):
                        np.add.at(sums[part], entry, before[end] - before[begin])
                        np.add.at(counts[part], entry, end - begin)
        part, entry = np.nonzero(counts)
        if len(part):
            yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "total": list(sums[part, entry])})

    found = blocks.select("trees").mapInPandas(total, "part int, entry int, n long, total array<long>")
    sums = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[k]).alias(f"t{k}") for k in range(width)])
    moved = codebooks.copy()
    for part, entry, n, *means in sums.collect():  # one row per entry
        moved[part, entry] = [t // n for t in means]
    return moved


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``code`` (two hex digits per part) and ``error`` (squared distance to the coded vector)."""

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, labels, trees in zip(batch["ids"], batch["labels"], batch["trees"]):
                codes, error = np.zeros((len(ids), len(trees)), np.uint8), np.zeros(len(ids), np.int64)
                for part, tree in enumerate(map(unpack, trees)):
                    own = np.zeros(len(ids), int)
                    for begin, end, entry in tree.nearest(codebooks[part]):
                        own[spans(begin, end)] = np.repeat(entry, end - begin)
                    codes[tree.order, part] = own
                    error[tree.order] += ((tree.points - codebooks[part][own]) ** 2).sum(1).astype(np.int64)
                yield pd.DataFrame({"id": ids, "label": labels, "code": [row.tobytes().hex() for row in codes], "error": error})

    return blocks.mapInPandas(encoded, "id long, label string, code string, error long")


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as (part position, entry, component).

    The codebooks start from the ``ENTRIES`` vectors of smallest id.  Vectors
    that are null or hold a null or non-finite component take no part.
    Shorter vectors, and all when their length does not divide into ``PARTS``,
    are filled up with zeros.  Repeated rows count and are returned each time;
    a table without vectors gives no rows and no entries.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // PARTS) * PARTS
    filled = kept.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    first = filled.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()
    start = whole_numbers(np.array([r["vector"] for r in first]).reshape(-1, width))
    codebooks = start.reshape(len(first), PARTS, width // PARTS).swapaxes(0, 1).copy()
    blocks = stage(plant_trees(filled, width), "vector_trees")
    for _ in range(rounds if first else 0):
        codebooks = move_entries(blocks, codebooks)
    return encode(blocks, codebooks), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's code and error, its label's total error, and a checksum of the codebooks."""
    codes, codebooks = compress_vectors(read_corpus(spark, tables_dir, "embeddings"))
    codes = stage(codes, "vector_codes")
    totals = stage(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    totals = F.broadcast(totals) if totals.count() <= BROADCAST_LABELS else totals
    text = ",".join(str(int(x)) for x in codebooks.ravel())
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error",
        F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256"),
    )
