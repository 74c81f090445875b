"""What several corpus operators share: table access, staging and text hashing."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.session import materialize, new_run_dir
from demandflow.sources.tables import table_path


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Corpus table ``name`` (documents, embeddings, pages, labels, ...)."""
    return spark.read.parquet(table_path(tables_dir, name))


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work area and read it back.

    Cuts the lineage so that a lost executor costs one stage, and gives the
    optimizer the real size of what follows.
    """
    return materialize(df, new_run_dir(df.sparkSession, job))


def return_memory() -> None:
    """Give freed memory back to the system; allocators would keep it for this process."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def tidy(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function of a task's batches that returns memory once they are done.

    Workers live on between tasks, beside those of other steps and the
    executor's own heap.
    """

    @wraps(function)
    def run(batches: Iterator) -> Iterator:
        yield from function(batches)
        return_memory()

    return run


def id_bucket(column: str, buckets: int) -> Column:
    """Stable fold of a row: CRC-32 of the id's text modulo ``buckets``; null for a null id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets


class WordHashes(dict):
    """64-bit hash of each word, remembered between calls up to ``limit`` words."""

    def __init__(self, limit: int = 50_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


# All bytes of a UTF-8 text but digits, lower-case ASCII letters and those of other characters become spaces.
_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_GAPS = bytes(b if b in _WORD_BYTES else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of digits, ASCII letters (in lower case) and all characters beyond ASCII, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").lower().translate(_GAPS).split() if text else []


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# Ids up to this many are sent to every executor: 8 bytes each, so at most some 50 MB.
BROADCAST_IDS = 3_000_000


def rows_with_ids(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the staged, distinct long ``id`` values of ``ids``.

    Few ids are broadcast, so wide rows stay where they are; more are joined by a shuffle.
    """
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return df.join(wanted, df[column] == wanted["id"], "left_semi")
