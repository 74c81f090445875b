"""Vector codes against plain Lloyd rounds over all pairs of parts and entries."""

import hashlib

import numpy as np

from demandflow.llm.vectorcodes import CoverTree, compress_vectors, embedding_codes

NAN, INF = float("nan"), float("inf")


def _plain(vectors, rounds=2):
    whole = np.floor(256 * vectors.astype(float)).astype(int).reshape(len(vectors), 16, -1).swapaxes(0, 1)
    books = whole[:, :64].copy()

    def assign():
        return ((whole[:, :, None] - books[:, None]) ** 2).sum(3)

    for _ in range(rounds):
        own = assign().argmin(2)
        for part in range(16):
            for entry in set(own[part]):
                mine = whole[part][own[part] == entry]
                books[part, entry] = mine.sum(0) // len(mine)
    away = assign()
    return away.argmin(2).T, away.min(2).sum(0), books


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string, id int, code int")


def test_codes_and_errors_equal_plain_rounds(spark, tmp_path):
    random = np.random.default_rng(1)
    vectors = (random.standard_normal((700, 48)) * 0.2).astype(np.float32)
    vectors[5:40] = vectors[4]  # copies among the first entries
    vectors[300:500] = vectors[299]  # and many later ones
    rows = [(k, v.tolist(), None if k % 3 else "ab"[k % 2], 1, 2) for k, v in enumerate(vectors)]
    odd = [(-1, None, "a", 1, 2), (-2, [NAN] * 48, "a", 1, 2), (-3, [None] * 48, None, 1, 2), (-4, [INF] * 48, None, 1, 2)]
    _table(spark, rows + odd).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r["vec_id"]: r for r in embedding_codes(spark, str(tmp_path)).collect()}
    codes, errors, books = _plain(vectors)
    assert sorted(got) == list(range(700))
    assert all(got[k]["code"] == bytes(codes[k].tolist()).hex() and got[k]["error"] == errors[k] for k in got)
    labels = [r[2] for r in rows]
    assert all(got[k]["label_error"] == sum(e for e, x in zip(errors, labels) if x == labels[k]) for k in (0, 1, 3))
    want = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert {r["codebooks_sha256"] for r in got.values()} == {want}


def test_few_short_and_repeated_vectors(spark):
    rows = [(1, [0.5] * 20, "a", 1, 2), (1, [0.5] * 20, "a", 1, 2), (2, [], "a", 1, 2), (None, [1e30] * 20, None, 1, 2)]
    codes, books = compress_vectors(_table(spark, rows))
    assert books.shape == (16, 4, 2) and sorted(r["error"] for r in codes.collect()) == [0, 0, 0, 0]
    codes, books = compress_vectors(_table(spark, []))
    assert codes.count() == 0 and books.size == 0


def test_most_balls_are_assigned_whole():
    random = np.random.default_rng(2)
    centres = random.integers(-4000, 4000, (30, 4))
    points = (centres[random.integers(0, 30, 4000)] + random.integers(-60, 60, (4000, 4))).astype(float)
    tree = CoverTree.over(points)
    runs = [(b, e) for begins, ends, _ in tree.nearest(centres.astype(float)) for b, e in zip(begins, ends)]
    assert sum(e - b for b, e in runs) == 4000
    assert len(runs) < 400
