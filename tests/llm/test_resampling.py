"""Drawing documents like a target collection, against a plain computation of the same rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from demandflow.llm.resampling import draw_like, key_digits, radix_sort, rank_by_likeness


def _features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _expected(docs, target, percent):
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10000
    own = Counter(bucket(f) for _, text in docs for f in _features(text)[1])
    wanted = Counter(bucket(f) for text in target for f in _features(text)[1])
    S, T = own.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (S + 10000) / ((own[b] + 1) * (T + 10000))))
    rows = []
    for doc_id, text in docs:
        words, features = _features(text)
        weight = sum(gain(bucket(f)) for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(features), weight, score, len(words)))
    order = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(order[: len(order) * percent // 100])}
    return sorted(((*r[:4], ranks.get(r[0])) for r in rows), key=str)


def test_ranks_equal_a_plain_computation(spark, documents):
    random.seed(3)
    words = "Über ÀB river town People-who live_there 42 don't x1".split()
    docs = [(k * 7919 - 400_000, " ".join(random.choices(words, k=random.randrange(60)))) for k in range(300)]
    docs += [(2**62, "river " * 30), (None, "town " * 30), (10**7, None), (10**7 + 1, ""), (10**7 + 2, "\x00 - \n"),
             (10**7 + 3, "People " * 50_000)]
    target = ["river town people", "River river", None, ""]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(target)], "item_id long, text string")
    got = sorted((tuple(r) for r in rank_by_likeness(documents(docs), table, 60).collect()), key=str)
    assert got == _expected(docs, target, 60)
    drawn = draw_like(documents(docs), table, 60)
    assert sorted(r["doc_id"] for r in drawn.collect()) == sorted(r[0] for r in got if r[4] and r[0] is not None)


def test_repeated_rows_and_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    twice = rank_by_likeness(documents([(1, "word " * 20)] * 4), none, 50).collect()
    assert sorted(r["rank"] or 0 for r in twice) == [0, 0, 1, 2]
    assert rank_by_likeness(documents([]), none).count() == 0


def test_radix_sort_orders_long_keys_of_both_signs(spark):
    random.seed(4)
    keys = [random.randrange(-(2**63), 2**63) for _ in range(500)] + [-1, 0, 1, 2**63 - 1, -(2**63)] + [5] * 300
    rows = spark.createDataFrame([(k,) for k in keys], "key long")
    got = radix_sort(rows, key_digits(rows, F.col("key"))).orderBy("position").collect()
    assert [r["key"] for r in got] == sorted(keys)
    assert [r["position"] for r in got] == list(range(len(keys)))
