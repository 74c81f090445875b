"""Interpolated modified Kneser-Ney language model over word sequences.

The probability of a word after the ``order - 1`` words before it is its
discounted count there, plus the discounted mass times its probability after
one word less.  Shorter sequences count by their number of different
predecessors.  The shortest are interpolated with an equal share for every
word, known or not.

Counting runs in Spark over all training texts.  Words get numbers, and
sequences are dealt by the word before their last.  All that a probability
needs then lies in one range, whose counts are stored as one packed file.
What follows a frequent word is spread over several ranges; only the totals of
its histories are added up across them.

A table is scored the same way (:func:`score_texts`): its sequences go to their
ranges, each file is read once, and sums come back to the texts.  For single
texts and columns (:func:`language_score`) the counts are also laid out, on first use,
as sorted arrays that workers map into memory (:mod:`demandflow.llm.arrays`).
The driver holds only file names and a few totals.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from demandflow.llm.arrays import SortedArrays, read_part, write_part
from demandflow.llm.common import WordHashes, id_bucket, mix64, read_corpus, stage, tidy, words_of
from demandflow.session import new_run_dir, session_setting

HOLD_OUT_FOLDS, HELD_OUT = 5, 1
# Words in the longest sequences that are counted.
ORDER = 3
END = b"\n"  # no word holds white space
SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Tokens whose sequences one task can hold: some 24 bytes each, three times over.
RANGE_TOKENS = 4_000_000
# What follows a word that occurs more often is spread over several ranges.
SPREAD_TOKENS = 1_000_000
# Texts, and characters of texts, that are counted or looked up together.
TEXTS_AT_ONCE = 2000
CHARACTERS_AT_ONCE = 8_000_000
# Shuffled sequences are as large as the texts, so they go once the job that needs them ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASHES = WordHashes()


def portions(texts: list[str | None]) -> Iterator[slice]:
    """Runs of texts that are handled together."""
    start = size = 0
    for at, text in enumerate(texts, 1):
        size += len(text or "")
        if at == len(texts) or at - start == TEXTS_AT_ONCE or size >= CHARACTERS_AT_ONCE:
            yield slice(start, at)
            start, size = at, 0


def token_places(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the different words, each token's place among them, and the texts' token counts.

    An end closes each text.
    """
    words = [[*words_of(text), END] for text in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    tokens = np.empty(lengths.sum(), object)
    tokens[:] = list(chain.from_iterable(words))
    places, distinct = pd.factorize(tokens)
    hashes, rank = np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)).view(np.int64), return_inverse=True)
    return hashes, rank[places], lengths


def sequences(ids: np.ndarray, lengths: np.ndarray, start: int, order: int) -> np.ndarray:
    """One column per token: the ``order - 1`` tokens before it and itself; ``start`` before a text's first."""
    place = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.stack([np.where(place >= back, np.roll(ids, back), start) for back in range(order - 1, -1, -1)])


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)) * SPREAD).view(np.int64)


def sequence_keys(words: np.ndarray) -> np.ndarray:
    """A key for each column of word numbers; a single word is its own.

    From three words on, the upper half of a key comes from the words before
    the last, so all that follows a history lies in one key range.
    """
    if len(words) == 1:
        return words[0].astype(np.int64)
    if len(words) == 2:
        return pair_keys(*words)
    before = sequence_keys(words[:-1]).view(np.uint64)
    last = mix64(mix64(before) + words[-1].astype(np.uint64) * SPREAD)
    return (before >> np.uint64(32) << np.uint64(32) | last >> np.uint64(32)).view(np.int64)


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Which of ``ranges`` equal parts of the signed 64-bit numbers each key lies in."""
    return (((keys >> 32) + (1 << 31)) * ranges >> 32).astype(np.int32)


def _word_tallies(texts: DataFrame, ranges: int) -> DataFrame:
    """Counts of each word's hash in every portion of the texts, with the hash's range."""
    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch["text"])
            for part in portions(texts):
                keys, places, _ = token_places(texts[part])
                yield pd.DataFrame({"range": _range_of(keys, ranges), "key": keys, "n": np.bincount(places)})

    return texts.mapInPandas(tidy(tally), "range int, key long, n long")


def _added_up(batches: Iterator[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their total counts from batches in key order."""
    parts = [(b["key"].to_numpy(np.int64), b["n"].to_numpy(np.int64)) for b in batches if len(b)]
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keys, n = (np.concatenate(x) for x in zip(*parts))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(n, starts)


def _summed(words: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``words`` in word order, and the totals of their ``sums``."""
    order = np.lexsort(words[::-1])
    words, sums = words[:, order], sums[:, order]
    starts = np.flatnonzero(np.append(True, (words[:, 1:] != words[:, :-1]).any(0)))[: words.shape[1]]
    return words[:, starts], np.add.reduceat(sums, starts, axis=1) if len(starts) else sums


def _packed(kind: str, words: np.ndarray, sums: np.ndarray, ranges: int) -> pd.DataFrame:
    """One row per key range with its sequences and sums, column by column."""
    part = _range_of(sequence_keys(words), ranges)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    table = np.concatenate((words, sums)).astype(np.uint32)[:, order]
    return pd.DataFrame({"kind": kind, "range": found, "data": [x.tobytes() for x in np.split(table, starts[1:], axis=1)]})


def _unpacked(batches: Iterator[pd.DataFrame], length: int, sums: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, their words and their total sums."""
    tables = [np.frombuffer(x, np.uint32).reshape(length + sums, -1) for b in batches for x in b["data"]]
    table = np.concatenate(tables, axis=1) if tables else np.empty((length + sums, 0), np.uint32)
    keys = sequence_keys(table[:length])
    order = np.argsort(keys)
    keys, table = keys[order], table[:, order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[: len(keys)]
    total = np.add.reduceat(table[length:], starts, axis=1, dtype=np.int64) if len(starts) else table[length:].astype(np.int64)
    return keys[starts], table[:length, starts], total


def _dealt(packed: DataFrame, kind: str, ranges: int) -> DataFrame:
    return packed.where(F.col("kind") == kind).select("range", "data").repartitionById(ranges, F.col("range"))


def _in_ranges(rows: DataFrame, ranges: int) -> DataFrame:
    return rows.repartitionById(ranges, F.col("range")).drop("range").sortWithinPartitions("key")


def discounts(seen: list[int]) -> np.ndarray:
    """Amounts to take off counts of 0, 1, 2 and more, from how many keys have counts of 1, 2, 3 and 4."""
    if min(seen) == 0:  # too little text to estimate them
        return np.array([0, 0.5, 1.0, 1.5])
    rate = seen[0] / (seen[0] + 2 * seen[1])
    # Where many texts are copies an estimate can be 0 or less, which would leave nothing for unseen words.
    return np.clip([0] + [k - (k + 1) * rate * seen[k] / seen[k - 1] for k in (1, 2, 3)], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def _after_longer(words: np.ndarray, chance: np.ndarray, counted: SortedArrays, histories: SortedArrays, taken: np.ndarray) -> np.ndarray:
    """Probability of the last words given all before them, from the ``chance`` given one word less."""
    keys, at = np.unique(sequence_keys(words[:-1]), return_inverse=True)
    total, *seen = (x[at].astype(float) for x in histories.find(keys)[1])
    kept = taken[1:] @ np.stack(seen) / np.maximum(total, 1)
    total = np.where((words[:-1] < 0).any(0), 0, total)
    keys, at = np.unique(sequence_keys(words), return_inverse=True)
    n = np.where((words < 0).any(0), 0, counted.find(keys)[1][0][at]).astype(float)
    above = np.maximum(n - taken[np.minimum(n, 3).astype(int)], 0)
    return np.where(total > 0, above / np.maximum(total, 1) + kept * chance, chance)


def _count_longer(packed: DataFrame, length: int, folder: str, ranges: int) -> tuple[tuple[SortedArrays, SortedArrays, np.ndarray], DataFrame]:
    """Store the counts of sequences of ``length`` words; also returns the sequences one word shorter."""
    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, words, (n,) = _unpacked(batches, length, 1)
        if not len(keys):
            return
        seen = [int((n == k).sum()) for k in (1, 2, 3, 4)]
        files = [(write_part(folder, keys, [n.astype(np.uint32)]), keys[0], len(keys), *seen)]
        # All sequences with one history are here: its total, and how many of them occur once, twice and more.
        before = sequence_keys(words[:-1])
        order = np.argsort(before, kind="stable")
        before, n = before[order], n[order]
        starts = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        sums = [np.add.reduceat(x, starts).astype(np.uint32) for x in (n, n == 1, n == 2, n > 2)]
        files.append((write_part(folder, before[starts], sums), before[0], len(starts), 0, 0, 0, 0))
        for kind, file in zip(("counts", "histories"), files):
            yield pd.DataFrame([(kind, 0, None, *file)], columns=columns)
        shorter = _packed("shorter", *_summed(words[1:], np.ones((1, len(keys)), np.int64)), ranges)
        yield shorter.assign(file=None, first=0, size=0, n1=0, n2=0, n3=0, n4=0)[columns]

    schema = "kind string, range int, data binary, file string, first long, size long, n1 long, n2 long, n3 long, n4 long"
    columns = [c.split()[0] for c in schema.split(", ")]
    stored = stage(_dealt(packed, "counts", ranges).mapInPandas(store, schema), "word_sequences")
    parts = stored.where("file is not null").drop("data").toPandas()

    def arrays(kind: str, types: list[str]) -> SortedArrays:
        return SortedArrays(folder, list(parts[parts["kind"] == kind][["file", "first", "size"]].itertuples(index=False, name=None)), types)

    taken = discounts([int(x) for x in parts[["n1", "n2", "n3", "n4"]].sum()])
    level = arrays("counts", ["u4"]), arrays("histories", ["u4"] * 4), taken
    return level, stored.where("kind = 'shorter'").withColumn("kind", F.lit("counts"))


@dataclass
class LookupModel:
    """Arrays for scoring texts one by one: by word hash (count), pair key (count) and word number (total, kept mass, own share).

    ``longer`` has, for each length from 3 words on, the counts by sequence
    key, the total and numbers of counts of 1, 2 and more by the key of the words
    before the last, and the discounts.
    """

    words: SortedArrays
    pairs: SortedArrays
    numbers: SortedArrays
    tokens: int
    taken: np.ndarray
    unknown: float
    longer: list[tuple[SortedArrays, SortedArrays, np.ndarray]]

    def score(self, texts: list[str | None]) -> pd.DataFrame:
        """Per text: tokens, known tokens, add-half unigram and model log10 probability."""
        distinct, where, lengths = token_places(texts)
        places, (counts,) = self.words.find(distinct)
        ids, counts = places[where], counts[where]
        vocabulary = len(self.words)
        words = sequences(ids, lengths, vocabulary, 2 + len(self.longer))
        before = words[-2]

        known, at = np.unique(np.concatenate((ids, before)), return_inverse=True)
        _, (total, kept, share) = self.numbers.find(known)
        share = np.where(known < 0, self.unknown, share)[at[: len(ids)]]
        total, kept = total[at[len(ids) :]], kept[at[len(ids) :]]

        pairs, at = np.unique(pair_keys(before, ids), return_inverse=True)
        n = self.pairs.find(pairs)[1][0][at].astype(float)
        n[(ids < 0) | (before < 0)] = 0
        above = np.maximum(n - self.taken[np.minimum(n, 3).astype(int)], 0)
        chance = np.where(total > 0, above / np.maximum(total, 1) + kept * share, share)
        for length, (counted, histories, taken) in enumerate(self.longer, 3):
            chance = _after_longer(words[-length:], chance, counted, histories, taken)
        base = (counts + 0.5) / (self.tokens + 0.5 * (vocabulary + 1))
        starts = np.cumsum(lengths) - lengths
        return pd.DataFrame({
            "n_tokens": lengths, "n_known": np.add.reduceat((counts > 0).astype(int), starts),
            "base_score": np.add.reduceat(np.log10(base), starts), "score": np.add.reduceat(np.log10(chance), starts),
        })


def _squeezed(table: np.ndarray) -> bytes:
    """Rows of 32-bit numbers, the first mostly in runs, compressed byte by byte of the numbers."""
    table = np.array(table, np.uint32, order="C")
    table[0, 1:] -= table[0, :-1].copy()
    planes = np.ascontiguousarray(table.view(np.uint8).reshape(*table.shape, 4).transpose(0, 2, 1))
    return np.array(table.shape, np.int64).tobytes() + pa.compress(planes, codec="zstd", asbytes=True)


def _unsqueezed(data: bytes) -> np.ndarray:
    rows, columns = (int(x) for x in np.frombuffer(data, np.int64, 2))
    planes = np.frombuffer(pa.decompress(memoryview(data)[16:], 4 * rows * columns, codec="zstd"), np.uint8)
    table = np.ascontiguousarray(planes.reshape(rows, 4, columns).transpose(0, 2, 1)).view(np.uint32)[..., 0]
    table[0] = np.cumsum(table[0], dtype=np.uint32)
    return table


def _keys(words: np.ndarray, leader: np.ndarray) -> np.ndarray:
    """A 64-bit key for each column of word numbers; those with the same leader lie together, which keeps lookups near."""
    key = np.full(words.shape[1], len(words), np.uint64)
    for row in words:
        key = mix64(key * SPREAD + row.astype(np.uint64))
    return (mix64(leader.astype(np.uint64) * SPREAD) >> np.uint64(48) << np.uint64(48) | key >> np.uint64(16)).view(np.int64)


def _added(keys: np.ndarray, *sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, the place of one of each, and the totals of their sums."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[: len(keys)]
    return keys[starts], order[starts], [np.add.reduceat(x[order], starts, dtype=np.int64) if len(keys) else x for x in sums]


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key among sorted ones, and whether it is there."""
    if len(keys) > 1000:  # neighbours are found in the same memory
        order = np.argsort(wanted)
        at = np.empty(len(wanted), np.int64)
        at[order] = np.searchsorted(keys, wanted[order])
    else:
        at = np.searchsorted(keys, wanted)
    at = np.minimum(at, max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


@dataclass
class Dealing:
    """Which range a sequence belongs to: that of the word before its last, or one of several after a frequent word."""

    ranges: int
    frequent: np.ndarray
    spread: np.ndarray

    def spreads(self, before: np.ndarray) -> np.ndarray:
        at, hit = _found(self.frequent, before)
        return np.where(hit, self.spread[at] if len(self.spread) else 1, 1)

    def portions(self, words: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Each range with its different columns of ``words`` and ``text``, and how often they occur, packed.

        The last two words come first.
        """
        before, last = (x.astype(np.uint64) for x in words[-2:])
        spread = self.spreads(words[-2]).astype(np.uint64)
        part = ((mix64(before * SPREAD) >> np.uint64(8)) + mix64(last * SPREAD) % spread) % np.uint64(self.ranges)
        # In order of range, word before the last, the other words' hash and text, as far as 64 bits hold them.
        high = self.ranges.bit_length()
        free = 64 - high - int(self.frequent[-1]).bit_length()
        others = mix64(words[0].astype(np.uint64) * SPREAD + last) >> np.uint64(64 - free)
        texts = np.uint64((1 << free // 2) - 1)
        order = np.argsort(part << np.uint64(64 - high) | before << np.uint64(free) | others & ~texts | text.astype(np.uint64) & texts)
        table = np.concatenate((np.roll(words, 2, 0), text[None])).astype(np.uint32).take(order, 1)
        starts = np.flatnonzero(np.append(True, (table[:, 1:] != table[:, :-1]).any(0)))[: len(order)]
        table = np.concatenate((table.take(starts, 1), np.diff(starts, append=len(order)).astype(np.uint32)[None]))
        found, cuts = np.unique(part[order[starts]], return_index=True)
        for k, columns in zip(found, np.split(table, cuts[1:], axis=1)):
            yield int(k), _squeezed(columns)


def _levels(keys: np.ndarray, words: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, words and counts of the longest sequences, then of shorter ones by different predecessors, down to pairs."""
    yield keys, words, n
    while len(words) > 2:
        words = words[1:]
        keys, at, (n,) = _added(_keys(words, words[-2]), np.ones(words.shape[1], np.uint32))
        words = words.take(at, 1)
        yield keys, words, n


def _history_sums(words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """By the key of all words but the last: the total, and how many sequences occur once, twice and more."""
    keys, _, sums = _added(_keys(words[:-1], words[-2]), n, n == 1, n == 2, n > 2)
    return keys, sums


def _key_sums(kind: str, keys: np.ndarray, sums: np.ndarray, part: np.ndarray) -> pd.DataFrame:
    """One row per range with its sorted keys and their sums."""
    found, starts = np.unique(part, return_index=True)
    table = np.concatenate((keys.view(np.uint32).reshape(-1, 2).T[::-1], sums)).astype(np.uint32)
    return pd.DataFrame({"kind": kind, "range": found.astype(np.int32), "data": [_squeezed(x) for x in np.split(table, starts[1:], axis=1)]})


def _store_sums(rows: DataFrame, kind: str, width: int, folder: str, ranges: int) -> tuple[SortedArrays, np.ndarray]:
    """Add the sums of each key up and store them; also how many first sums are 1, 2, 3, 4 and more than 2."""
    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = [_unsqueezed(x) for b in batches for x in b["data"]]
        if tables:
            table = np.concatenate(tables, axis=1)
            keys, at = np.unique(np.ascontiguousarray(table[1::-1].T).view(np.int64)[:, 0], return_inverse=True)
            sums = [np.bincount(at, x, len(keys)).astype(np.uint32) for x in table[2:]]
            seen = [int((sums[0] == k).sum()) for k in (1, 2, 3, 4)] + [int((sums[0] > 2).sum())]
            yield pd.DataFrame({"file": [write_part(folder, keys, sums)], "first": keys[:1], "size": [len(keys)], "seen": [seen]})

    parts = _dealt(rows, kind, ranges).mapInPandas(tidy(store), "file string, first long, size long, seen array<long>").toPandas()
    arrays = SortedArrays(folder, list(parts[["file", "first", "size"]].itertuples(index=False, name=None)), ["u4"] * width)
    return arrays, np.sum([list(x) for x in parts["seen"]] or [[0] * 5], axis=0)


@dataclass
class LanguageModel:
    """Word counts by hash, one file of sequences for each range, and what spans ranges.

    That is the number of different words before each word, the sums of frequent
    words' histories, and the discounts for single words, pairs and longer sequences.
    """

    order: int
    folder: str
    words: SortedArrays
    tokens: int
    dealing: Dealing
    files: dict[int, str]
    predecessors: SortedArrays
    histories: SortedArrays
    discounts: list[np.ndarray]
    different: int
    unknown: float

    @property
    def ranges(self) -> int:
        return self.dealing.ranges

    @cached_property
    def lookup(self) -> LookupModel:
        return _lookup_model(self)

    @property
    def pairs(self) -> SortedArrays:
        return self.lookup.pairs

    @property
    def numbers(self) -> SortedArrays:
        return self.lookup.numbers

    @property
    def taken(self) -> np.ndarray:
        return self.discounts[1]

    def score(self, texts: list[str | None]) -> pd.DataFrame:
        """Per text: tokens, known tokens, add-half unigram and model log10 probability."""
        return self.lookup.score(texts)


class RangeCounts:
    """One range's sequences in memory, for the probabilities of sequences that belong there."""

    def __init__(self, model: LanguageModel, number: int):
        self.model, self.number = model, number
        file = model.files.get(number)
        table = _unsqueezed(read_part(model.folder, file)) if file else np.zeros((model.order + 1, 0), np.uint32)
        words = np.roll(table[:-1], -2, 0)
        self.levels = []
        for keys, words, n in _levels(_keys(words, words[-2]), words, table[-1]):
            histories, sums = _history_sums(words, n)
            self.levels.insert(0, (keys, n, histories, self._masses(sums, len(words))))

    def _masses(self, sums: list[np.ndarray], length: int) -> np.ndarray:
        """For each history its total and what the discounts take off it; a last row stands for unseen ones."""
        return np.append(np.stack((sums[0], self.model.discounts[length - 1][1:] @ np.stack(sums[1:])), 1), [[0, 0]], 0)

    def chances(self, words: np.ndarray) -> np.ndarray:
        """Probability of each column's last word after those before it."""
        model, before = self.model, words[-2]
        ids, at = np.unique(words[-1].astype(np.int64), return_inverse=True)
        seen = model.predecessors.find(ids)[1][0].astype(float)
        off = model.discounts[0]
        chance = (np.maximum(seen - off[np.minimum(seen, 3).astype(int)], 0) / model.different + model.unknown)[at]
        frequent = np.flatnonzero(model.dealing.spreads(before) > 1)
        for length, (keys, counts, histories, masses) in enumerate(self.levels, 2):
            wanted = _keys(words[-length:-1], before)
            at, hit = _found(histories, wanted)
            found = masses[np.where(hit, at, -1)]
            if len(frequent):
                spread, at = np.unique(wanted[frequent], return_inverse=True)
                found[frequent] = self._masses(model.histories.find(spread)[1], length)[at]
            at, hit = _found(keys, _keys(words[-length:], before))
            n = np.where(hit, counts[at], 0) if len(keys) else np.zeros(len(wanted), np.int64)
            total = np.maximum(found[:, 0], 1)
            above = np.maximum(n - model.discounts[length - 1][np.minimum(n, 3)], 0)
            chance = np.where(found[:, 0] > 0, (above + found[:, 1] * chance) / total, chance)
        return chance


def _lookup_model(model: LanguageModel) -> LookupModel:
    """Lay the model's counts out for lookups in any order."""
    spark = SparkSession.active()
    words, tokens, vocabulary, ranges, folder = model.words, model.tokens, len(model.words), model.ranges, model.folder

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch["file"]:
                table = _unsqueezed(read_part(folder, file))
                yield _packed("counts", *_summed(np.roll(table[:-1], -2, 0).astype(np.int64), table[-1:].astype(np.int64)), ranges)

    files = spark.createDataFrame([(x,) for x in model.files.values()], "file string").repartition(ranges)
    packed, longer = files.mapInPandas(read, "kind string, range int, data binary"), []
    for length in range(model.order, 2, -1):
        level, packed = _count_longer(packed, length, folder, ranges)
        longer.insert(0, level)

    # Rows with a file describe a part and how many of its pairs occur 1, 2, 3 and 4 times; the others describe words.
    columns = ["total", "once", "twice", "more", "before"]

    def store_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, (before, after), (n,) = _unpacked(batches, 2, 1)
        if not len(keys):
            return
        seen = [[int((n == k).sum())] for k in (1, 2, 3, 4)]
        yield pd.DataFrame({"file": [write_part(folder, keys, [n.astype(np.uint32)])], "id": keys[:1]} | dict(zip(columns, [*seen, [len(keys)]])))
        ids, at = np.unique(np.concatenate((before, after)), return_inverse=True)
        left, right = at[: len(keys)], at[len(keys) :]
        sums = [np.bincount(left, w, len(ids)).astype(np.int64) for w in (n, n == 1, n == 2, n > 2)]
        out = pd.DataFrame({"file": None, "id": ids.astype(np.int64)} | dict(zip(columns, [*sums, np.bincount(right, minlength=len(ids))])))
        for at in range(0, len(out), 100_000):
            yield out.iloc[at : at + 100_000]

    schema = "file string, id long, " + ", ".join(f"{c} long" for c in columns)
    stored = stage(_dealt(packed, "counts", ranges).mapInPandas(store_pairs, schema), "word_pairs")
    parts = stored.where("file is not null").toPandas()
    pairs = SortedArrays(folder, list(parts[["file", "id", "before"]].itertuples(index=False, name=None)), ["u4"])
    taken = discounts([int(x) for x in parts[columns[:4]].sum()])

    by_word = stage(stored.where("file is null").groupBy("id").agg(*[F.sum(c).alias(c) for c in columns]), "word_numbers")
    seen = by_word.agg(*[F.count_if(F.col("before") == k) for k in (1, 2, 3, 4)], F.count_if(F.col("before") > 2)).first()
    off = discounts(list(seen[:4]))
    different = max(len(pairs), 1)
    spare = float(off[1:] @ [seen[0], seen[1], seen[4]]) / different
    unknown = spare / (vocabulary + 1) if vocabulary else 1.0

    def store_numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        rows = pd.concat(rows)
        before = rows["before"].to_numpy()
        kept = (rows[["once", "twice", "more"]].to_numpy() @ taken[1:]) / np.maximum(rows["total"].to_numpy(), 1)
        share = np.maximum(before - off[np.minimum(before, 3)], 0) / different + unknown
        keys = rows["key"].to_numpy(np.int64)
        yield pd.DataFrame({"file": [write_part(folder, keys, [rows["total"].to_numpy(np.int64), kept, share])], "first": keys[:1], "size": [len(keys)]})

    in_order = by_word.withColumnRenamed("id", "key").withColumn("range", F.floor(F.col("key") * ranges / (vocabulary + 1)).cast("int"))
    parts = _in_ranges(in_order, ranges).mapInPandas(store_numbers, "file string, first long, size long").toPandas()
    numbers = SortedArrays(folder, list(parts.itertuples(index=False, name=None)), ["i8", "f8", "f8"])
    return LookupModel(words, pairs, numbers, tokens, taken, unknown, longer)


def _numbered(texts: list[str | None], words: SortedArrays, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences of word numbers, the training count of each token, and the texts' token counts.

    The number after all words stands before a text's first word, the next one for unknown words.
    """
    hashes, places, lengths = token_places(texts)
    ids, (counts,) = words.find(hashes)
    ids = np.where(ids < 0, len(words) + 1, ids)
    return sequences(ids[places], lengths, len(words), order), counts[places], lengths


def fit_language_model(docs: DataFrame, text_col: str = "text", order: int = ORDER, spread_tokens: int = SPREAD_TOKENS) -> LanguageModel:
    """Count all texts' sequences of up to ``order`` words, at least 2, and store the model.

    Null texts count as empty; an empty table gives every text score 0.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}")
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_run_dir(spark, "language_model")
    texts = docs.select(F.col(text_col).alias("text"))

    def store_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, n = _added_up(batches)
        if len(keys):
            often = np.flatnonzero(n > spread_tokens)
            yield pd.DataFrame({"file": [write_part(folder, keys, [n])], "first": keys[:1], "size": [len(keys)], "tokens": [n.sum()],
                                "often": [often], "times": [n[often]]})

    with session_setting(spark, FREE_SHUFFLES, "true"):
        counted = _in_ranges(_word_tallies(texts, ranges), ranges)
        parts = counted.mapInPandas(store_words, "file string, first long, size long, tokens long, often array<long>, times array<long>").toPandas()
    parts = parts.sort_values("first")
    words = SortedArrays(folder, list(parts[["file", "first", "size"]].itertuples(index=False, name=None)), ["i8"])
    tokens, vocabulary = int(parts["tokens"].sum()), len(words)
    ranges = max(ranges, tokens // RANGE_TOKENS)

    ends = int(words.find(np.array([_HASHES[END]], np.uint64).view(np.int64))[1][0][0])
    frequent = [(int(k + first), int(n)) for first, ks, ns in zip(words.before, parts["often"], parts["times"]) for k, n in zip(ks, ns)]
    frequent += [(vocabulary, ends)] * (ends > spread_tokens) + [(vocabulary + 1, spread_tokens * ranges)]
    spread = [min(ranges, 1 + n // spread_tokens) for _, n in frequent]
    dealing = Dealing(ranges, np.array([k for k, _ in frequent], np.int64), np.array(spread, np.int64))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch["text"])
            for part in portions(texts):
                found = _numbered(texts[part], words, order)[0]
                yield pd.DataFrame(dealing.portions(found, np.zeros(found.shape[1], np.int64)), columns=["range", "data"]).assign(kind="counts")[["kind", "range", "data"]]

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dealt = [x for b in batches for x in b.itertuples(index=False)]
        if not dealt:
            return
        table, seen = np.concatenate([_unsqueezed(x.data) for x in dealt], axis=1), []
        found = np.roll(table[:-2], -2, 0)
        keys, at, (n,) = _added(_keys(found, found[-2]), table[-1])
        for _, found, n in _levels(keys, found.take(at, 1), n):
            if not seen:
                data = _squeezed(np.concatenate((np.roll(found, 2, 0), n[None])))
                file = write_part(folder, np.frombuffer(data, np.uint8), [])
            seen.insert(0, [int((n == k).sum()) for k in (1, 2, 3, 4)] + [len(n)])
            often = dealing.spreads(found[-2]) > 1
            if often.any():
                keys, sums = _history_sums(found[:, often], n[often])
                yield _key_sums("histories", keys, sums, _range_of(keys, ranges))
        ids, n = np.unique(found[1].astype(np.int64), return_counts=True)
        yield _key_sums("predecessors", ids, n[None], ids * ranges // (vocabulary + 1))
        yield pd.DataFrame({"kind": "file", "range": [dealt[0].range], "data": [json.dumps([file, seen]).encode()]})

    schema = "kind string, range int, data binary"
    with session_setting(spark, FREE_SHUFFLES, "true"):
        stored = stage(_dealt(texts.mapInPandas(tidy(deal), schema), "counts", ranges).mapInPandas(tidy(store), schema), "word_sequences")
        parts = {r["range"]: json.loads(bytes(r["data"])) for r in stored.where("kind = 'file'").collect()}
        predecessors, seen = _store_sums(stored, "predecessors", 1, folder, ranges)
        histories, _ = _store_sums(stored, "histories", 4, folder, ranges)
    levels = np.sum([x for _, x in parts.values()] or [[[0] * 5] * (order - 1)], axis=0)
    off = discounts([int(x) for x in seen[:4]])
    different = max(int(levels[0][4]), 1)
    unknown = float(off[1:] @ seen[[0, 1, 4]]) / different / (vocabulary + 1) if vocabulary else 1.0
    taken = [off] + [discounts([int(x) for x in level[:4]]) for level in levels]
    return LanguageModel(order, folder, words, tokens, dealing, {k: x for k, (x, _) in parts.items()}, predecessors, histories, taken, different, unknown)


def _as_bytes(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as out:
        out.write_table(rows)
    return sink.getvalue().to_pybytes()


def score_texts(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns but the text, with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each row's text.

    Sequences travel to the range that holds their counts, and each text's sums travel back.
    """
    kept = [c for c in docs.columns if c != text_col]
    results = ["n_tokens", "n_known", "base_score", "score"]
    vocabulary = len(model.words)
    names, types = ["range", "portion", "data", "rows"], [pa.int32(), pa.int64(), pa.binary(), pa.binary()]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            for part in portions(texts):
                words, counts, lengths = _numbered(texts[part], model.words, model.order)
                starts = np.cumsum(lengths) - lengths
                base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (vocabulary + 1)))
                sums = lengths, np.add.reduceat((counts > 0).astype(np.int64), starts), np.add.reduceat(base, starts)
                rows = pa.table([*batch.select(kept).slice(part.start, len(lengths)).columns, *map(pa.array, sums)], kept + results[:3])
                for number, data in model.dealing.portions(words, np.repeat(np.arange(len(lengths)), lengths)):
                    yield pa.record_batch([pa.array([x], t) for x, t in zip((number, portion, data, None), types)], names)
                yield pa.record_batch([pa.array([x], t) for x, t in zip((portion % model.ranges, portion, None, _as_bytes(rows)), types)], names)
                portion += 1

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        for batch in batches:
            for number, portion, data, rows in batch.itertuples(index=False):
                if data is not None:
                    if counts is None or counts.number != number:
                        counts = RangeCounts(model, number)
                    table = _unsqueezed(data)
                    chance = counts.chances(np.roll(table[:-2], -2, 0))
                    data = np.bincount(table[-2], np.log10(chance) * table[-1]).tobytes()
                yield pd.DataFrame({"portion": [portion], "data": [data], "rows": [rows]})

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, texts = {}, {}
        for batch in batches:
            for portion, data, rows in zip(*(c.to_pylist() for c in batch.columns)):
                if rows is not None:
                    texts[portion] = rows
                    continue
                short, long = sorted((np.frombuffer(data), sums.get(portion, np.zeros(0))), key=len)
                sums[portion] = long + np.pad(short, (0, len(long) - len(short)))
        for portion, rows in texts.items():
            yield from pa.ipc.open_stream(rows).read_all().append_column("score", pa.array(sums[portion])).to_batches()

    asked = docs.mapInArrow(ask, "range int, portion long, data binary, rows binary")
    answered = asked.repartitionById(model.ranges, F.col("range")).mapInPandas(tidy(answer), "portion long, data binary, rows binary")
    schema = docs.select(*kept, *[F.lit(0).cast("long").alias(c) for c in results[:2]], *[F.lit(0.0).alias(c) for c in results[2:]]).schema
    return answered.repartition("portion").mapInArrow(collect, schema)


def language_score(text: Column, model: LanguageModel) -> Column:
    """A struct of ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for a text column.

    It looks sequences up at random in all counts; whole corpora are scored by :func:`score_texts`.
    """
    lookup = model.lookup

    @pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch)
            parts = [lookup.score(texts[part]) for part in portions(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=["n_tokens", "n_known", "base_score", "score"])

    return scored(text)


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    docs = read_corpus(spark, tables_dir, "documents")
    fold = id_bucket("doc_id", HOLD_OUT_FOLDS)
    model = fit_language_model(docs.where(fold != HELD_OUT))
    held_out = F.coalesce(fold == HELD_OUT, F.lit(False)).alias("held_out")
    scored = score_texts(docs.select("doc_id", held_out, "text"), model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
