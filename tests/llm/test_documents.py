"""Document operators on small made-up tables, against brute force, round trips and known answers."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from demandflow.llm import neardup
from demandflow.llm.common import read_corpus, tidy
from demandflow.llm.language import identify, language_profiles
from demandflow.llm.mixing import mix_sources, repetition_rates
from demandflow.llm.neardup import near_duplicates
from demandflow.llm.ngrams import _HASHES, END, fit_language_model, language_score, pair_keys, score_texts
from demandflow.llm.pieces import (
    TEXTS_AT_ONCE, PieceTransducer, _portions, decode_pieces, encode_and_decode, encode_pieces, read_model,
)
from demandflow.llm.quality import Lines, fit_quality, quality_score
from demandflow.llm.sharding import shard_by_bytes


def test_shards_are_contiguous_gapless_and_even(documents, odd_texts):
    random.seed(1)
    rows = odd_texts[:-1] + [(k, "x" * random.randrange(200)) for k in range(10, 400)]
    got = shard_by_bytes(documents(rows), 4).collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for r in got:
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 201
    for shard in range(4):
        part = sorted((r for r in got if r["shard"] == shard), key=lambda r: r["slot"])
        assert [r["slot"] for r in part] == list(range(len(part)))
        ids = [r["doc_id"] for r in part if r["doc_id"] is not None]
        assert ids == sorted(ids)
    assert {(r["size"], r["text_crc32"]) for r in got if r["doc_id"] in (1, 2)} == {(1, 0)}
    assert shard_by_bytes(documents([]), 4).count() == 0


def test_mixture_meets_target_shares_and_repeats_its_choices(documents, odd_texts):
    rows = [(k, "x" * 50, "en", "big" if k % 10 else "small") for k in range(4000)]
    docs = documents(rows)
    mixed = mix_sources(docs, {"big": 1, "small": 1})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 2000) < 250 for n in counts.values())
    per_doc = Counter(r["doc_id"] for r in mixed.where("source = 'small'").collect())
    share_twice = sum(n == 2 for n in per_doc.values()) / 400
    assert abs(share_twice - math.exp(-5) * 5**2 / 2) < 0.06
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, mix_sources(docs, {"big": 1, "small": 1}).collect()))
    assert set(mixed.columns) == set(docs.columns) and mixed.schema["copy"].dataType.typeName() == "integer"
    odd = documents(odd_texts)
    assert mix_sources(odd, epochs=50.0).count() > 100  # null is a source of its own, with a large mean
    assert mix_sources(documents([])).count() == 0
    assert {r["source"]: r["share"] for r in repetition_rates(docs, {"big": 1}).collect()} == {"big": 1.0, "small": 0.0}


def test_language_is_found_and_texts_without_letters_are_unknown(spark, documents, odd_texts):
    samples = {"en": "the quick brown fox jumps over the lazy dog and then the other dog barks",
               "de": "der schnelle braune fuchs springt über den faulen hund und dann bellt der hund"}
    train = documents([(k, t, lang) for k, (lang, t) in enumerate(samples.items())] + [(9, None, "en"), (10, "x", None)])
    profiles = language_profiles(train)
    asked = documents([(20, "The dog and the fox"), (21, "der hund und der fuchs"), *odd_texts])
    got = {r["doc_id"]: r["f"] for r in asked.select("doc_id", identify(F.col("text"), profiles).alias("f")).collect()}
    assert got[20]["lang_pred"] == "en" and got[21]["lang_pred"] == "de"
    assert all(got[k]["lang_pred"] == "und" and got[k]["score"] == 0 for k in (1, 2, 3, 4))
    assert all(0 <= x["score"] <= 1 for x in got.values())
    none = documents([(1, "text")]).select(identify(F.col("text"), language_profiles(documents([]))).alias("f")).first()
    assert none["f"]["lang_pred"] == "und"


def test_quality_separates_shouting_from_prose(spark, documents, odd_texts):
    # Made-up texts: prose is good, shouted words are bad.
    random.seed(2)
    words = "some plain words about rivers, towns and the people who live there".split()

    def text(good):
        lines = [" ".join(random.choices(words, k=12)) for _ in range(4)]
        return "\n".join(lines) + "." if good else "\n".join(x.upper().replace(" ", "!! ") for x in lines)

    docs = documents([(k, text(k % 2)) for k in range(200)])
    labels = spark.createDataFrame([(k, k % 2) for k in range(150)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality_score(F.col("text"), model).alias("s")).collect()}
    assert all((scores[k] >= 0.7) == (k % 2 == 1) for k in range(150, 200))
    half = Lines.of([text(True).strip(".") + "\n" + text(False)])
    assert (model.good_lines(half) > 0.5).tolist() == [True] * 4 + [False] * 4
    odd = documents(odd_texts).select(quality_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in odd)
    blank = fit_quality(docs, labels.where("false"))
    assert {r["s"] for r in docs.select(quality_score(F.col("text"), blank).alias("s")).collect()} == {0.5}


def _shingles(text, width):
    words = (text or "").lower().split()
    width = min(width, len(words))
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(documents, odd_texts, width, percent):
    random.seed(width)
    base = [[f"w{random.randrange(500)}" for _ in range(120)] for _ in range(8)]
    rows = list(odd_texts)
    for k in range(160):  # a group of many near copies, and smaller ones
        words = list(base[0] if k < 100 else base[k % 8])
        for _ in range(random.randrange(7)):
            words[random.randrange(120)] = f"v{random.randrange(10_000)}"
        rows.append((100 + k, " ".join(words)))
    sets = {}
    for doc_id, text in rows:
        if doc_id is not None:
            sets[doc_id] = _shingles(text, width)
    root = {k: k for k in sets}
    for _ in range(len(sets)):
        before = dict(root)
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    got = near_duplicates(documents(rows), width, percent).collect()
    assert len(got) == len(rows)
    for r in got:
        if r["doc_id"] is None:
            assert r["component_id"] is None and r["kept"]
        else:
            assert r["component_id"] == root[r["doc_id"]] and r["n_shingles"] == len(sets[r["doc_id"]])
            assert r["kept"] == (r["doc_id"] == r["component_id"])


def test_near_duplicates_of_nothing(documents):
    assert near_duplicates(documents([])).count() == 0


def test_language_model_gives_probabilities(documents, odd_texts):
    texts = ["a b a b c", "a b c", "b c a a", "c"]
    docs = documents(list(enumerate(texts)))
    model = fit_language_model(docs, order=2)
    # After any history the probabilities of all next tokens, and of an unknown one, add up to 1.
    for history in ("a", "b", "unheard"):
        assert sum(10 ** _step(model, history, w) for w in ("a", "b", "c", "never", None)) == pytest.approx(1)
    steps = [_step(model, "b", "c"), _step(model, "c", "never"), _step(model, "never", None)]
    longer, shorter = model.score(["a b c never", "a b"])["score"]
    assert longer - shorter == pytest.approx(sum(steps) - _step(model, "b", None))
    scored = documents(odd_texts).select("doc_id", language_score(F.col("text"), model).alias("s")).collect()
    empty = next(r["s"] for r in scored if r["doc_id"] == 2)
    assert empty["n_tokens"] == 1 and all(math.isfinite(r["s"]["score"]) for r in scored)
    assert fit_language_model(documents([])).score(["a b"])["score"].tolist() == [0.0]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_matches_direct_counts(documents, order):
    random.seed(3)
    texts = [" ".join(random.choices("abcde", [8, 4, 2, 1, 1], k=random.randrange(12))) for _ in range(60)]
    model = fit_language_model(documents(list(enumerate(texts))), order=order)
    chance = _direct_model(texts, order)
    for text in ["a b a c", "e e d", "", "a never b a", "a b"]:
        tokens = ["<"] * (order - 1) + text.split() + [">"]
        want = sum(math.log10(chance(tuple(tokens[k - order + 1 : k + 1]))) for k in range(order - 1, len(tokens)))
        assert model.score([text])["score"][0] == pytest.approx(want)


@pytest.mark.parametrize("order, spread_tokens", [(2, 1_000_000), (3, 1_000_000), (3, 20), (4, 20)])
def test_tables_are_scored_in_key_ranges_like_single_texts(documents, order, spread_tokens):
    random.seed(5)
    texts = [" ".join(random.choices("abcdefgh", [30, 9, 5, 3, 2, 1, 1, 1], k=random.randrange(15))) for _ in range(90)]
    model = fit_language_model(documents(list(enumerate(texts))), order=order, spread_tokens=spread_tokens)
    asked = [*texts[:20], None, "", "a never b a", "never", "never ever a a a a"]
    rows = [(2**60 + k, t) for k, t in enumerate(asked)] + [(None, "a b"), (2**60, "a b")]
    got = score_texts(documents(rows).select("doc_id", "text"), model)
    assert got.columns == ["doc_id", "n_tokens", "n_known", "base_score", "score"] and "lookup" not in vars(model)
    chance = _direct_model(texts, order)
    want = []
    for doc_id, text in rows:
        tokens = ["<"] * (order - 1) + (text or "").split() + [">"]
        want.append((doc_id or 0, len(tokens) - order + 1, sum(math.log10(chance(tuple(tokens[k - order + 1 : k + 1]))) for k in range(order - 1, len(tokens)))))
    found = sorted((r["doc_id"] or 0, r["n_tokens"], r["score"]) for r in got.collect())
    assert [x[:2] for x in found] == [x[:2] for x in sorted(want)]
    assert [x[2] for x in found] == pytest.approx([x[2] for x in sorted(want)])


def test_fourfold_copies_leave_chances_for_unseen_words(documents):
    random.seed(7)
    texts = [" ".join(random.choices([f"w{k}" for k in range(300)], k=12)) for _ in range(150)]
    docs = documents([(k, t) for k, t in enumerate(texts * 4 + [" ".join(random.choices("abcdefgh", k=9)) for _ in range(40)])])
    scores = fit_language_model(docs).score(["w1 w2 never w3", "w5 w5 w5", *texts[:5]])["score"]
    assert np.isfinite(scores).all()


def test_language_model_uses_two_words_before(documents):
    docs = documents([(k, t) for k, t in enumerate(["x a one", "y a two"] * 5)])
    likely, unlikely = fit_language_model(docs).score(["x a one", "x a two"])["score"]
    assert likely > unlikely + 0.3


def test_only_texts_in_the_languages_of_the_corpus_stay(spark, data_root):
    # Sentences made up for this test; the second group's languages are not in the corpus.
    known = ["Yesterday evening we went to the cinema, but the film was so boring that we drove home earlier than planned.",
             "Gestern Abend waren wir im Kino, aber der Film war so langweilig, dass wir früher nach Hause gefahren sind.",
             "Mélangez la farine avec les oeufs et laissez reposer la pâte pendant une demi-heure.",
             "Mi abuela vive en un pueblo pequeño cerca del mar y cultiva tomates."]
    foreign = ["La mattina presto il mercato si riempie di gente che compra frutta e verdura, mentre i bambini vanno a scuola.",
               "Wij hebben gisteren een nieuwe fiets gekocht omdat de oude niet meer gerepareerd kon worden.",
               "Igår kväll gick vi på bio men filmen var så tråkig att vi åkte hem tidigare än vi hade tänkt."]
    docs = read_corpus(spark, f"{data_root}/sf0.1", "documents").select("doc_id", "text", "lang")
    more = spark.createDataFrame([(-1 - k, t, None) for k, t in enumerate(known + foreign)], docs.schema)
    kept = keep_known_languages(spark, docs.union(more), "")
    assert {r["text"] for r in kept.where("doc_id < 0").collect()} == set(known)
    assert kept.where("doc_id >= 0").count() == docs.where("doc_id >= 0 and text rlike '\\\\p{L}'").count()


def _direct_model(texts, order):
    """Modified Kneser-Ney from plain counters: a function from a tuple of words to the last one's probability."""
    counts = Counter()
    for text in texts:
        tokens = ["<"] * (order - 1) + text.split() + [">"]
        counts.update(tuple(tokens[k - order + 1 : k + 1]) for k in range(order - 1, len(tokens)))
    levels = {order: counts}
    for k in range(order - 1, 0, -1):
        levels[k] = Counter(gram[1:] for gram in levels[k + 1])
    off = {}
    for k, level in levels.items():
        n1, n2, n3, n4 = (sum(n == c for n in level.values()) for c in (1, 2, 3, 4))
        off[k] = [0, 0.5, 1.0, 1.5]
        if n1 and n2 and n3 and n4:
            y = n1 / (n1 + 2 * n2)
            off[k] = [0] + [min(max(d, 0.1), c) for c, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]

    def chance(gram):
        if not gram:
            return 1 / (len(levels[1]) + 1)
        level, taken = levels[len(gram)], off[len(gram)]
        after = [n for g, n in level.items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        n = level[gram]
        return (max(n - taken[min(n, 3)], 0) + sum(taken[min(x, 3)] for x in after) * chance(gram[1:])) / sum(after)

    return chance


def _step(model, history, word):
    """log10 P(word | history), straight from the model's arrays; None is the end of a text."""
    def lookup(w):
        place, _ = model.words.find(np.array([_HASHES[END if w is None else w.encode()]], np.uint64).view(np.int64))
        return place

    left, right = lookup(history), lookup(word)
    _, (total, kept, _) = model.numbers.find(left)
    _, (_, _, share) = model.numbers.find(right)
    share = model.unknown if right[0] < 0 else share[0]
    n = int(model.pairs.find(pair_keys(left, right))[1][0][0]) if left[0] >= 0 <= right[0] else 0
    return math.log10(max(n - model.taken[min(n, 3)], 0) / total[0] + kept[0] * share if total[0] else share)


def test_pieces_equal_the_library_and_decode_to_the_text(documents, odd_texts):
    model = read_model()
    transducer = PieceTransducer(model)
    random.seed(3)
    texts = ["", "  a   b ", "\x00\n\t　漢字かな 🎉x", "x" * 500, "don't stop -- 12345"]
    texts += ["".join(random.choice("ab e\n1.漢é tionthe") for _ in range(60)) for _ in range(500)]
    assert all(transducer.encode(t).tolist() == transducer.model.encode(t) for t in texts)
    docs = documents(odd_texts + list(enumerate(texts, 100)))
    ids = encode_pieces(F.col("text"), model)
    both = encode_and_decode(F.col("text"), model)
    for r in docs.select("text", ids.alias("ids"), decode_pieces(ids, model).alias("back"), both.alias("both")).collect():
        assert r["back"] == r["text"] and (r["ids"] is None) == (r["text"] is None)
        assert r["both"]["pieces"] == r["ids"] and r["both"]["decoded"] == r["text"]
    assert documents([]).select(ids).count() == 0


def test_pieces_stay_apart_as_joining_by_rank_leaves_them():
    """Random pairs of pieces against joining their characters again, the best rank first."""
    neighbours = PieceTransducer(read_model()).neighbours
    names, ranks = neighbours.names, neighbours.ranks
    known = [k for k, name in enumerate(names) if name in ranks]
    random.seed(5)
    for left, right in zip(random.choices(known, k=5000), random.choices(known, k=5000)):
        parts = list(names[left] + names[right])
        while joins := [(ranks[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            at = min(joins)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        assert neighbours[left * len(names) + right] == (parts == [names[left], names[right]])


def test_blocks_find_every_link_between_components(spark, monkeypatch):
    """Many sets near the threshold in one bucket, dealt over several small blocks, against brute force."""
    monkeypatch.setattr(neardup, "BLOCK", 2000)
    numbers = np.random.default_rng(3)
    base = [f"w{k}" for k in range(120)]
    texts = []
    for k in range(60):
        words = list(base)
        for at in numbers.integers(0, 120, 1 + k % 6):
            words[at] = f"x{numbers.integers(0, 9)}"
        texts.append(" ".join(words))
    sets = [set(zip(*(t.split()[i:] for i in range(3)))) for t in texts]
    root = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in neardup.near_duplicates(docs, 3, 85).collect()} == dict(enumerate(root))

    # Every set a component of its own: the blocks alone must connect what brute force connects.
    rows = docs.select(F.lit(1).cast("long").alias("band"), F.col("doc_id").alias("id"), F.col("doc_id").alias("component"),
                       (F.col("doc_id") == 0).alias("top"), F.lit(118).alias("n"), neardup.set_bytes(3)("text").alias("shingles"))
    compare = neardup._grouped(lambda held: neardup.linked_members(held, 85))
    found = dict(enumerate(range(60)))
    for a, b in neardup.in_blocks(rows).mapInPandas(compare, "a long, b long").collect():
        low, high = sorted((found[a], found[b]))
        found = {k: low if v == high else v for k, v in found.items()}
    assert found == dict(enumerate(root)) and len(set(root)) > 1


def test_pieces_are_passed_on_in_portions():
    texts = pa.array([str(k) for k in range(2 * TEXTS_AT_ONCE + 1)])
    portions = list(_portions(iter([texts, texts[:0]])))
    assert [len(x) for x in portions] == [TEXTS_AT_ONCE, TEXTS_AT_ONCE, 1]
    assert pa.concat_arrays(portions) == texts


def test_memory_is_returned_once_the_batches_are_done(monkeypatch):
    seen = []
    monkeypatch.setattr("demandflow.llm.common.return_memory", lambda: seen.append("returned"))
    for batch in tidy(lambda batches: (x + 1 for x in batches))(iter([1, 2])):
        seen.append(batch)
    assert seen == [2, 3, "returned"]
