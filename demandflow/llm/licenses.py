"""License wording in texts, found with templates that mark optional and replaceable regions.

Templates use the markup of published license lists: wording between
``<<beginOptional>>`` and ``<<endOptional>>`` may be left out, and in place of
``<<var;...>>`` up to ``REPLACED_WORDS`` words of any kind may stand.  All
other words are mandatory: they must follow each other exactly, while case,
punctuation and line breaks do not count.

The templates are compiled into one automaton over words.  It starts at every
word that can begin a template and follows the text until no template can
match any more; the longest match of each template counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from demandflow.llm.common import plain_words, read_corpus

REPLACED_WORDS = 40
# The automaton forgets the states it worked out when it holds this many.
CACHED_STATES = 50_000
MARKUP = re.compile(r"(?s)<<(.*?)>>")


class Template(NamedTuple):
    name: str
    label: str
    text: str


# Phrases that name a license wherever they stand.
PHRASES = [
    Template("phrase", "mit", "under the MIT License"),
    Template("phrase", "apache-2", "Apache License, Version 2"),
    Template("phrase", "cc-by-nc", "CC BY-NC"),
]

# Notices and grants of common licenses.
NOTICES = [
    Template("identifier", "mit", "SPDX-License-Identifier: MIT"),
    Template("identifier", "apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("identifier", "gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template("identifier", "gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template("identifier", "bsd", "SPDX-License-Identifier: BSD"),
    Template("notice", "gpl-2", "GNU General Public License<<beginOptional>> (GPL)<<endOptional>>"
             "<<beginOptional>> as published by the Free Software Foundation<<endOptional>>"
             "<<beginOptional>>; either<<endOptional>> version 2"),
    Template("notice", "gpl-3", "GNU General Public License<<beginOptional>> (GPL)<<endOptional>>"
             "<<beginOptional>> as published by the Free Software Foundation<<endOptional>>"
             "<<beginOptional>>, either<<endOptional>> version 3"),
    Template("notice", "lgpl", "GNU <<beginOptional>>Lesser <<endOptional>><<beginOptional>>Library <<endOptional>>"
             "General Public License<<beginOptional>> (LGPL)<<endOptional>>, version 2.1"),
    Template("notice", "mpl-2", "subject to the terms of the Mozilla Public License, v<<beginOptional>>ersion<<endOptional>> 2.0"),
    Template("notice", "cc-by-sa", "CC BY-SA"),
    Template("notice", "cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("grant", "mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
             "<<var;name=object;original=this software and associated documentation files (the \"Software\");match=.+>>, "
             "to deal in the Software without restriction"),
    Template("grant", "isc", "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software "
             "<<beginOptional>>and its documentation <<endOptional>>for any purpose with or without fee is hereby granted"),
    Template("grant", "bsd", "Redistribution and use <<beginOptional>>of this software <<endOptional>>in source and binary forms, "
             "with or without modification, are permitted provided that the following conditions are met"),
    Template("grant", "apache-2", "Licensed <<var;name=holder;original=;match=.*>>under the Apache License, Version 2.0 "
             "(the \"License\"); you may not use this <<var;name=object;original=file;match=.+>> except in compliance with the License"),
]


class Automaton:
    """Templates as one automaton over words; sets of its places are worked out as texts need them."""

    def __init__(self, templates: Iterable[Template]):
        self.words: list[dict[bytes, int]] = [{}]  # by place: the next place after a word
        self.free: dict[int, int] = {}  # the next place after any word
        self.skips: dict[int, list[int]] = {}  # places reached without a word
        self.ends: dict[int, int] = {}  # number of the template that ends at a place
        for number, template in enumerate(templates):
            self.ends[self.compile(template.text)] = number
        self.states: dict[frozenset[int], State] = {}
        self.start = self.state({0})

    def place(self) -> int:
        self.words.append({})
        return len(self.words) - 1

    def compile(self, text: str) -> int:
        """Add a template's places, from a skip out of place 0; returns the last one."""
        at, optional = self.place(), []
        self.skips.setdefault(0, []).append(at)
        for index, piece in enumerate(MARKUP.split(text)):
            if index % 2 == 0:
                for word in plain_words(piece):
                    self.words[at][word] = after = self.place()
                    at = after
            elif piece.startswith("var"):
                first, region = at, []
                for _ in range(REPLACED_WORDS):
                    self.free[at] = after = self.place()
                    at = after
                    region.append(at)
                at = self.place()
                for place in (first, *region):
                    self.skips.setdefault(place, []).append(at)
            elif piece == "beginOptional":
                optional.append(at)
            elif piece == "endOptional":
                # A place of its own: what follows must not look like part of the region.
                inside, at = at, self.place()
                for place in (inside, optional.pop()):
                    self.skips.setdefault(place, []).append(at)
            else:
                raise ValueError(f"unknown markup <<{piece}>>")
        if optional:
            raise ValueError("an optional region does not end")
        return at

    def state(self, places: Iterable[int]) -> State:
        reached, open_places = set(places), list(places)
        while open_places:
            for place in self.skips.get(open_places.pop(), ()):
                if place not in reached:
                    reached.add(place)
                    open_places.append(place)
        key = frozenset(reached)
        if key not in self.states:
            if len(self.states) >= CACHED_STATES:
                self.states.clear()
            self.states[key] = State(self, key)
        return self.states[key]

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(template number, first word, last word) of every place where a template matches, longest match each."""
        start, count = self.start, len(words)
        for first in [k for k, word in enumerate(words) if word in start.known]:
            state, at, found = start, first, {}
            while at < count and (state := state.after(words[at])) is not None:
                for number in state.ends:
                    found[number] = at
                at += 1
            for number, last in found.items():
                yield number, first, last


class State:
    """A set of places: the templates that end in it and the sets that follow it."""

    def __init__(self, automaton: Automaton, places: frozenset[int]):
        self.automaton, self.places = automaton, places
        self.ends = [automaton.ends[p] for p in places if p in automaton.ends]
        self.known = {word for p in places for word in automaton.words[p]}
        self.next: dict[bytes | None, State | None] = {}

    def after(self, word: bytes) -> State | None:
        key = word if word in self.known else None
        if key not in self.next:
            reached = {self.automaton.free[p] for p in self.places if p in self.automaton.free}
            if key is not None:
                reached |= {self.automaton.words[p][word] for p in self.places if word in self.automaton.words[p]}
            self.next[key] = self.automaton.state(reached) if reached else None
        return self.next[key]


FOUND = "n_words long, covered long, places array<struct<name: string, label: string, first: long, last: long>>"


def license_places(text: Column, templates: list[Template]) -> Column:
    """Where license wording stands in a text.

    ``n_words`` counts the text's words, ``covered`` those inside license
    wording, and ``places`` lists each match with the template's name and
    label and its first and last word, counted from 0.  Null and empty texts
    have no words and no places.
    """
    place = pa.struct([("name", pa.string()), ("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())])
    found = pa.struct([("n_words", pa.int64()), ("covered", pa.int64()), ("places", pa.list_(place))])

    @arrow_udf(FOUND)
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = Automaton(templates)
        for batch in batches:
            rows = []
            for text in batch:
                words, places, covered, end = plain_words(text.as_py()), [], 0, 0
                for number, first, last in automaton.matches(words):
                    places.append({"name": templates[number].name, "label": templates[number].label, "first": first, "last": last})
                    covered += max(0, last + 1 - max(first, end))
                    end = max(end, last + 1)
                rows.append({"n_words": len(words), "covered": covered, "places": places})
            yield pa.array(rows, found)

    return scanned(text)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document, and the share of its words inside license wording."""
    places = F.col("found.places")
    base = F.filter(places, lambda p: p["name"] == "phrase")

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda p: p["label"]))), ",")

    docs = read_corpus(spark, tables_dir, "documents")
    found = docs.select("doc_id", license_places(F.col("text"), PHRASES + NOTICES).alias("found"))
    return found.select(
        "doc_id", "found.n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["first"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(places).alias("labels"),
        F.when(F.col("found.n_words") > 0, F.col("found.covered") / F.col("found.n_words")).otherwise(0.0).alias("score"),
    )
