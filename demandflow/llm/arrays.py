"""Sorted key-value arrays in the shared work area, memory-mapped by workers.

A table of unique 64-bit keys is dealt over partitions by key range.  Each
partition writes one file: its keys in order, then one array per value column.
Workers map the files into memory, so all workers of a machine share one copy
and only touched pages are read, and look keys up by binary search.
"""

from __future__ import annotations

import mmap
import tempfile
import uuid
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyarrow import fs


def write_part(folder: str, keys: np.ndarray, values: Sequence[np.ndarray]) -> str:
    """Write one part under a name of its own, so that a repeated task never meets its first try."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.bin"
    with store.open_output_stream(f"{path}/{name}") as out:
        for column in (keys, *values):
            out.write(np.ascontiguousarray(column).data)
    return name


def read_part(folder: str, name: str) -> bytes:
    """All bytes of one part."""
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    with store.open_input_stream(path) as source:
        return source.read()


@lru_cache(maxsize=4096)
def _mapped(folder: str, name: str) -> mmap.mmap:
    """The part in memory: mapped in place on a mounted store, else from a copy that goes with this process."""
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    if isinstance(store, fs.LocalFileSystem):
        with open(path, "rb") as file:
            return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return mmap.mmap(copy.fileno(), 0, access=mmap.ACCESS_READ)


class SortedArrays:
    """Lookup in parts given as (file name, first key, number of keys)."""

    def __init__(self, folder: str, parts: Sequence[tuple[str, int, int]], types: Sequence[str]):
        self.folder, self.types = folder, list(types)
        self.parts = sorted(((n, f, c) for n, f, c in parts if c), key=lambda p: p[1])
        self.first = np.array([p[1] for p in self.parts], np.int64)
        self.before = np.cumsum([0] + [p[2] for p in self.parts])

    def __len__(self) -> int:
        return int(self.before[-1])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Position of each key among all (-1: absent) and its values (0 where absent); ``keys`` must be sorted."""
        places = np.full(len(keys), -1, np.int64)
        values = [np.zeros(len(keys), t) for t in self.types]
        cuts = np.append(np.searchsorted(keys, self.first), len(keys))
        for k, (name, _, count) in enumerate(self.parts):
            here = slice(cuts[k], cuts[k + 1])
            if here.start == here.stop:
                continue
            data = _mapped(self.folder, name)
            stored = np.frombuffer(data, np.int64, count)
            at = np.minimum(np.searchsorted(stored, keys[here]), count - 1)
            hit = stored[at] == keys[here]
            places[here] = np.where(hit, at + self.before[k], -1)
            offset = 8 * count
            for column, kind in zip(values, self.types):
                column[here] = np.where(hit, np.frombuffer(data, kind, count, offset)[at], 0)
                offset += np.dtype(kind).itemsize * count
        return places, values
