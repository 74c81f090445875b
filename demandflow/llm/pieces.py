"""SentencePiece encoding and decoding as shortest paths through a transducer.

The transducer reads normalised characters and writes piece ids.  It has an
arc for every piece, weighted by the piece's score, and for a character
without a piece an arc that writes its UTF-8 bytes.  Composing it with a text
gives a lattice over text positions; the path of least weight (the tropical
semiring's sum) is the encoding.

A byte-pair vocabulary joins pieces in order of rank, which weights alone
cannot express.  But a row of pieces is its encoding exactly when each pair of
neighbours is: so for these vocabularies two arcs may follow each other only
if joining their text again gives the same two pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType
from sentencepiece import sentencepiece_model_pb2

from demandflow.llm.common import read_corpus, tidy

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Words and pairs of pieces that a worker remembers: some 30 MB each.  Words are forgotten when a task ends.
CACHED_WORDS = 200_000
CACHED_PAIRS = 250_000
# Texts whose pieces a worker holds before it passes them on.
TEXTS_AT_ONCE = 500


class Neighbours(dict):
    """Whether one piece may follow another in a vocabulary that joins pieces by rank.

    The key of a pair is the first piece's id times the number of pieces, plus the second's.
    """

    def __init__(self, names: list[str], ranks: dict[str, float]):
        super().__init__()
        self.names, self.ranks = names, ranks
        self.halves: dict[str, tuple[str, str] | None] = {}

    def parts(self, piece: str) -> tuple[str, str] | None:
        """The two texts whose joining completes ``piece``; empty for a character, None if its characters never join to it."""
        if piece not in self.halves:
            parts, last = list(piece), ("", "")
            while len(parts) > 1:
                known = [(self.ranks[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
                if not known:
                    break
                at = min(known)[1]
                last = parts[at], parts[at + 1]
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[piece] = last if len(parts) == 1 else None
        return self.halves[piece]

    def __missing__(self, pair: int) -> bool:
        if len(self) >= CACHED_PAIRS:
            self.clear()
        left, right = (self.names[k] for k in divmod(pair, len(self.names)))
        found = self[pair] = self.parts(left) is not None and self.parts(right) is not None and self.stay_apart(left, right)
        return found

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether no join across the border comes before those that complete the two pieces.

        Takes the joins back one by one, the latest first.  Of equal ones the left comes first.
        """
        ranks, before, or_same = self.ranks, inf, False
        while True:
            across = ranks.get(left + right, inf)
            if across < before or or_same and across == before:
                return False
            made_left, made_right = (ranks[x] if len(x) > 1 else -inf for x in (left, right))
            if made_left == made_right == -inf:
                return True
            if made_left > made_right:
                before, or_same, left = made_left, False, self.parts(left)[1]
            else:
                before, or_same, right = made_right, True, self.parts(right)[0]


class PieceTransducer(dict):
    """Piece ids of each word (a run of spaces and the characters after it), worked out once.

    Ids are kept as packed 32-bit integers, which take a third of a tuple's memory.

    ``model`` is the content of a SentencePiece model file.  The mapping
    forgets its words when it holds ``CACHED_WORDS``.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        ids = range(self.model.get_piece_size())
        names = [self.model.id_to_piece(k) for k in ids]
        self.bytes = {int(names[k][3:-1], 16): k for k in ids if self.model.is_byte(k)}
        special = {k for k in ids if self.model.is_control(k) or self.model.is_unknown(k) or self.model.is_unused(k)}
        weights = {names[k]: -self.model.get_score(k) for k in ids if k not in special and not self.model.is_byte(k)}
        by_rank = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self.neighbours = Neighbours(names, weights) if by_rank else None
        self.arcs = ahocorasick.Automaton()
        for k in ids:
            if names[k] in weights:  # rank order leaves one path, whatever the weights
                self.arcs.add_word(names[k], (len(names[k]), k, 0.0 if by_rank else weights[names[k]]))
        self.arcs.make_automaton()
        self.characters = {x for x in weights if len(x) == 1}
        inner = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in weights)
        # Characters that no longer piece holds stand alone, so they end a word.
        joined = re.escape("".join(sorted({c for piece in weights if len(piece) > 1 for c in piece} - {SPACE})))
        self.words = re.compile("(?s).+" if inner or not joined else f"(?s){SPACE}+[{joined}]*|[{joined}]+|.")
        rules = proto.normalizer_spec
        self.prefix = SPACE * rules.add_dummy_prefix
        self.rewrites = bool(rules.precompiled_charsmap) or rules.remove_extra_whitespaces or not rules.escape_whitespaces
        codes = {k: bytes([b]) for b, k in self.bytes.items()}
        self.text = [codes.get(k, b"" if k in special else n.replace(SPACE, " ").encode()) for k, n in enumerate(names)]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids: list[int] = []
        # A character without a piece ends one path and begins another.
        for known, run in groupby(word, self.characters.__contains__):
            if known:
                ids += self.shortest_path("".join(run))
            elif self.bytes:
                ids += [self.bytes[b] for b in "".join(run).encode("utf-8", "replace")]
            else:
                ids.append(self.model.unk_id())
        found = self[word] = array("i", ids).tobytes()
        return found

    def shortest_path(self, word: str) -> list[int]:
        """Piece ids of least total weight that spell ``word``."""
        best, last, size = [0.0] + [inf] * len(word), [0] * (len(word) + 1), [0] * (len(word) + 1)
        neighbours, pieces = self.neighbours, len(self.text)
        for end, (length, piece, weight) in self.arcs.iter(word):
            end += 1
            start = end - length
            total = best[start] + weight
            if total < best[end] and (neighbours is None or not start or neighbours[last[start] * pieces + piece]):
                best[end], last[end], size[end] = total, piece, length
        path, at = [], len(word)
        while at:
            path.append(last[at])
            at -= size[at]
        return path[::-1]

    def encode(self, text: str) -> np.ndarray:
        # Without rewriting rules a space reads as the mark in the pieces, and one stands before the text.
        text = self.model.normalize(text) if self.rewrites else text and (self.prefix + text).replace(" ", SPACE)
        words = self.words.findall(text)
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that pieces spell, without the space put before the first word."""
        text = b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _transducer(model: bytes) -> PieceTransducer:
    return PieceTransducer(model)


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file, by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _encoded(pieces: PieceTransducer, texts: pa.Array) -> tuple[pa.ListArray, list[np.ndarray | None]]:
    """Piece ids of each text, as Arrow lists and as arrays."""
    rows = [pieces.encode(x.as_py()) if x.is_valid else None for x in texts]
    ends = np.cumsum([0] + [0 if x is None else len(x) for x in rows])
    flat = np.concatenate([np.empty(0, np.int32)] + [x for x in rows if x is not None])
    mask = pa.array([x is None for x in rows], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat), mask=mask), rows


def encode_pieces(text: Column, model: bytes) -> Column:
    """Piece ids of a text column, as ``array<int>``; null for null, empty for an empty text."""

    @arrow_udf(ArrayType(IntegerType()))
    @tidy
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _transducer(model)
        for batch in _portions(batches):
            yield _encoded(pieces, batch)[0]
        pieces.clear()

    return encoded(text)


def encode_and_decode(text: Column, model: bytes) -> Column:
    """``pieces`` (ids) of a text column and the text they decode to (``decoded``), in one pass; nulls for null."""

    @arrow_udf("pieces array<int>, decoded string")
    @tidy
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _transducer(model)
        for batch in _portions(batches):
            lists, rows = _encoded(pieces, batch)
            texts = pa.array([None if x is None else pieces.decode(x.tolist()) for x in rows], pa.string())
            yield pa.StructArray.from_arrays([lists, texts], ["pieces", "decoded"])
        pieces.clear()

    return both(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text that a column of piece ids spells; null for null."""

    @arrow_udf(StringType())
    @tidy
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _transducer(model)
        for batch in batches:
            ends, flat = batch.offsets.to_pylist(), batch.values.to_numpy(zero_copy_only=False)
            texts = [pieces.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.array(texts, pa.string(), mask=batch.is_null().to_numpy(zero_copy_only=False))

    return decoded(ids)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids and the text they decode to."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", encode_and_decode(F.col("text"), read_model()).alias("p"))
    return docs.select("doc_id", F.size("p.pieces").alias("n_pieces"), "p.pieces", "p.decoded")
