"""Corpus jobs on tables written for the test: held-out rules, plain recomputation, and the stages of the pipeline."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from demandflow.llm.language import document_languages, identify, language_profiles
from demandflow.llm.mixing import mix_sources
from demandflow.llm.ngrams import document_perplexity
from demandflow.llm.quality import document_quality
from demandflow.llm.sharding import shard_by_bytes

# Made-up texts: sentences of two languages, and the same words shouted as bad text.
WORDS = {"en": "the river flows through this old town where people meet and talk about their work every morning".split(),
         "de": "der fluss zieht durch die alte stadt und viele leute sprechen dort jeden morgen über ihre arbeit".split()}


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def prose(lang, lines=5):
    return "\n".join(" ".join(random.choices(WORDS[lang], k=14)) + "." for _ in range(lines))


def shouted(lang):
    return "\n".join("!! ".join(random.choices(WORDS[lang], k=9)).upper() for _ in range(5))


@pytest.fixture(scope="module")
def corpus(spark, documents, tmp_path_factory):
    """240 good and 60 bad documents of two languages, with labels; every tenth good text occurs twice."""
    random.seed(17)
    rows = []
    for k in range(300):
        lang = ("en", "de")[k % 2]
        text = rows[-2][1] if k % 20 == 12 else shouted(lang) if k % 5 == 4 else prose(lang)
        rows.append((k, text, lang, "web" if k % 3 else "books"))
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(rows).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k % 5 != 4), 0) for k in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows


def test_languages_of_held_out_documents(spark, documents, corpus, tmp_path):
    folder, rows = corpus
    got = {r["doc_id"]: r for r in document_languages(spark, folder).collect()}
    assert len(got) == len(rows)
    assert all(got[k]["held_out"] == (fold(k, 5) == 0) and got[k]["lang_pred"] == lang for k, _, lang, _ in rows)
    # Wrong languages on held-out documents change nothing.
    documents([(k, t, "xx" if fold(k, 5) == 0 else lang) for k, t, lang, _ in rows]).write.parquet(f"{tmp_path}/documents.parquet")
    again = {r["doc_id"]: r for r in document_languages(spark, str(tmp_path)).collect()}
    assert again == got


def test_language_matches_plain_counts(documents):
    random.seed(4)

    def top(texts, size):
        grams = Counter()
        for text in texts:
            line = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
            grams.update(c for c in line if c != " ")
            grams.update(line[k : k + 2] for k in range(len(line) - 1))
            grams.update(line[k : k + 3] for k in range(len(line) - 2) if line[k + 1] != " ")
        return sorted(grams, key=lambda g: (-grams[g], code(g)))[:size]

    def code(gram):
        value = 0
        for c in gram:
            value = value << 21 | ord(c)
        return value

    train = [(k, prose(lang, 2), lang) for k, lang in enumerate(["en", "de"] * 10)]
    profiles = {lang: top([t for _, t, x in train if x == lang], 80) for lang in WORDS}
    asked = [(100 + k, " ".join(random.choices(WORDS["en"] + WORDS["de"], k=1 + k % 7))) for k in range(40)]
    found = documents(asked).select("text", identify(F.col("text"), language_profiles(documents(train), 80)).alias("f"))
    for r in found.collect():
        mine = top([r["text"]], 80)
        apart = {lang: sum(abs(k - p.index(g)) if g in p else 80 for k, g in enumerate(mine)) for lang, p in profiles.items()}
        best = min(sorted(apart), key=apart.get)
        assert r["f"]["lang_pred"] == best and r["f"]["score"] == pytest.approx(1 - apart[best] / (80 * len(mine)))


def test_word_counts_behind_the_base_score(spark, corpus):
    folder, rows = corpus
    tokens = {k: text.encode().lower().split() + [None] for k, text, _, _ in rows}
    counts = Counter(w for k, words in tokens.items() if fold(k, 5) != 1 for w in words)
    total = sum(counts.values())
    got = document_perplexity(spark, folder).collect()
    assert len(got) == len(rows)
    for r in got:
        words = tokens[r["doc_id"]]
        assert r["held_out"] == (fold(r["doc_id"], 5) == 1) and r["train_tokens"] == total
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert r["base_score"] == pytest.approx(base) and base < r["score"] < 0


def test_quality_of_held_out_documents(spark, corpus, tmp_path):
    folder, rows = corpus
    got = {r["doc_id"]: r for r in document_quality(spark, folder).collect()}
    assert all(got[k]["held_out"] == (fold(k, 4) == 2) for k, *_ in rows)
    assert all(got[k]["predicted"] == int(k % 5 != 4) for k, *_ in rows if got[k]["held_out"] and k % 20 != 12 and k % 20 != 14)
    # Turned labels of held-out documents change no score.
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    turned = [(k, int(k % 5 != 4) ^ (fold(k, 4) == 2), 0) for k, *_ in rows]
    spark.createDataFrame(turned, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    again = {r["doc_id"]: r["score"] for r in document_quality(spark, str(tmp_path)).collect()}
    assert again == pytest.approx({k: r["score"] for k, r in got.items()})


def test_shards_match_one_running_total(documents):
    random.seed(8)
    rows = [(k, random.choice([None, "", "é" * random.randrange(90), "x" * random.randrange(400)])) for k in random.sample(range(10**6), 500)]
    sizes = {k: len((t or "").encode()) + 1 for k, t in rows}
    total, before, want, slots = sum(sizes.values()), 0, {}, Counter()
    for k in sorted(sizes):
        shard = int((before + sizes[k] / 2) * 7 // total)
        want[k] = (shard, slots[shard])
        slots[shard] += 1
        before += sizes[k]
    assert {r["doc_id"]: (r["shard"], r["slot"]) for r in shard_by_bytes(documents(rows), 7).collect()} == want


def test_copies_match_the_inverted_distribution(documents):
    random.seed(9)
    rows = [(k, "y" * random.randrange(60), "en", random.choice(["a", "b", "b", "b", None])) for k in range(600)]
    docs, weights = documents(rows), {"a": 3.0, "b": 1.0}
    size = Counter()
    for _, text, _, source in rows:
        size[source] += len(text) + 1
    want = {}
    for r in docs.select("doc_id", "source", F.expr("xxhash64(11, doc_id, text) & 9007199254740991").alias("draw")).collect():
        rate = weights.get(r["source"], 0) / 4 * 2 * sum(size.values()) / size[r["source"]]
        copies, term = 0, math.exp(-rate)
        reached = term
        while rate and reached <= r["draw"] / 2**53:
            copies += 1
            term *= rate / copies
            reached += term
        if copies:
            want[r["doc_id"]] = copies
    assert Counter(r["doc_id"] for r in mix_sources(docs, weights, epochs=2.0).collect()) == want


def test_each_stage_decides_and_returns_documents(spark, documents, corpus):
    folder, rows = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality"](spark, docs, folder)
    kept = {r["doc_id"] for r in good.collect()}
    assert kept == {k for k, text, *_ in rows if "!!" not in text} and good.columns == docs.columns

    # Rows with one id, with no id but one text, and a text with one word changed near its end.
    words = [f"w{k}" for k in range(100)]
    near = [(1, " ".join(words)), (2, " ".join(words[:-1] + ["z"])), (3, "quite another text"), (3, "quite another text"),
            (None, "no id here"), (None, "no id here"), (4, None), (5, "")]
    one_each = stages["near_duplicates"](spark, documents(near), folder)
    assert sorted(one_each.select("doc_id").toPandas()["doc_id"].fillna(0)) == [0, 1, 3, 4, 5]
    assert one_each.columns == docs.columns

    mixed = stages["mixture"](spark, docs, folder)
    assert mixed.schema == docs.schema and mixed.exceptAll(mixed.dropDuplicates()).count() > 0
    assert mixed.subtract(docs).count() == 0

    pieces = stages["pieces"](spark, docs, folder)
    assert pieces.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).count() == 0
    assert pieces.count() == len(rows) and pieces.where("size(pieces) = 0").count() == 0


def test_pipeline_runs_over_the_table(spark, corpus):
    folder, rows = corpus
    out = corpus_pipeline.run(spark, folder)
    texts = {text for _, text, *_ in rows if "!!" not in text}
    assert {r["text"] for r in out.collect()} <= texts and out.count() > 100 and "pieces" in out.columns
