"""License scanning against plain phrase search and regular expressions over words."""

import random
import re

import pytest
from pyspark.sql import functions as F

from demandflow.llm.common import plain_words
from demandflow.llm.licenses import NOTICES, PHRASES, Automaton, Template, document_licenses, license_places


def test_phrases_equal_plain_search(spark, documents, odd_texts, tmp_path):
    random.seed(5)
    words = "under the mit MIT License apache License, version 2 2.0 cc by BY-nc nc".split()
    rows = [(k, " ".join(random.choices(words, k=200))) for k in range(10, 200)] + odd_texts
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((tuple(r) for r in document_licenses(spark, str(tmp_path)).collect()), key=str)
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    want = []
    for doc_id, text in rows:
        own = re.findall("[0-9a-z]+", (text or "").lower())
        places = [(k, label) for k in range(len(own)) for phrase, label in phrases.items()
                  if own[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        want.append((doc_id, len(own), len(places), min(starts, default=None), max(starts, default=None),
                     ",".join(sorted({label for _, label in places}))))
    assert [r[:6] for r in got] == sorted(want, key=str)
    assert all(set(filter(None, r[5].split(","))) <= set(r[6].split(",")) and 0 <= r[7] <= 1 for r in got)


def test_regions_match_like_a_regular_expression():
    random.seed(6)
    template = Template("t", "x", "a <<beginOptional>>b <<beginOptional>>c <<endOptional>><<endOptional>>a <<var;match=.+>> b c")
    automaton = Automaton([template])
    pattern = re.compile(r"(?=(a (b (c )?)?a (\w+ ){0,40}b c)\b)")
    for _ in range(300):
        words = random.choices("abcd", k=random.randrange(80))
        text = " ".join(words)
        want = [(0, m.start() // 2, (m.start() + len(m[1])) // 2) for m in pattern.finditer(text)]
        assert list(automaton.matches(plain_words(text))) == want


@pytest.mark.parametrize("text, label", [
    ("This work is licensed under the GNU General Public License, version 3.", "gpl-3"),
    ("it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2", "gpl-2"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this program (the \"Program\"), "
     "to deal in the Software without restriction", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met:", "bsd"),
])
def test_notices_and_grants(text, label):
    templates = PHRASES + NOTICES
    assert {templates[n].label for n, *_ in Automaton(templates).matches(plain_words(text))} == {label}
    changed = plain_words(text.replace("General", "Major").replace("free of charge", "for a fee").replace("binary", "other"))
    assert not list(Automaton(templates).matches(changed))


def test_unknown_markup_and_open_regions_are_rejected():
    for text in ("a <<other>> b", "a <<beginOptional>> b"):
        with pytest.raises(ValueError):
            Automaton([Template("t", "x", text)])


def test_places_of_wording(documents):
    found = documents([(1, "Released under the MIT License. Released under the MIT License.")]).select(
        license_places(F.col("text"), PHRASES).alias("f")).first()["f"]
    assert found["n_words"] == 10 and found["covered"] == 8
    assert [(p["label"], p["first"], p["last"]) for p in found["places"]] == [("mit", 1, 4), ("mit", 6, 9)]
