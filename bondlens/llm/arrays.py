"""Whole texts as byte arrays: tokens, hashes and repeat counts without a Python loop per document.

Spark hands a task its rows as Arrow batches. The functions here look at the
UTF-8 bytes of many texts at once with numpy, a few megabytes at a time, so a
task's memory depends on the longest single text and not on the batch.
A null text counts as empty everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
SECOND_BASE = np.uint64(0xD1342543DE82EF95)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept, and grown when a longer text comes."""
    kept = _powers.get(int(base))
    if kept is None or len(kept) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        kept = _powers[int(base)] = np.multiply.accumulate(steps)
    return kept[:n]


def prefix_hashes(data: np.ndarray, base: np.uint64 = BASE) -> np.ndarray:
    """Polynomial hashes of all prefixes; any span's hash follows from two of them."""
    out = np.empty(len(data) + 1, dtype=np.uint64)
    out[0] = 0
    np.cumsum(_BYTE_VALUES[data] * powers(base, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64 = BASE) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal bytes give equal hashes wherever they lie.

    base: the one that the prefixes were hashed with.
    """
    inverse = powers(np.uint64(pow(int(base), -1, 1 << 64)), len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Some consecutive texts: their bytes end to end, and where each one starts (one more entry at the end)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes whose class is wanted (256 booleans), within single texts."""
        inside = wanted[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        first[edges] = inside[edges]
        stops = self.offsets[1:][self.offsets[:-1] < self.offsets[1:]] - 1
        last[stops] = inside[stops]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """Offsets into sorted positions by text: positions of text i are [out[i], out[i+1])."""
        return np.searchsorted(starts, self.offsets)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def byte_class(spans: str) -> np.ndarray:
    """256 booleans, true for the given characters (one byte each)."""
    out = np.zeros(256, dtype=bool)
    out[list(spans.encode("latin-1"))] = True
    return out


BLANKS = byte_class(" \t\n\x0b\x0c\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def windows(tokens: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` tokens and the positions where they start, never across texts.

    bounds: offsets of the texts in the tokens.
    """
    n = len(tokens) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    rolling = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        rolling *= BASE
        rolling += tokens[k : k + n]
    fits = np.zeros(len(tokens) + 1, dtype=np.int32)
    lengths = np.diff(bounds)
    whole = lengths >= size
    np.add.at(fits, bounds[:-1][whole], 1)
    np.add.at(fits, bounds[1:][whole] - size + 1, -1)
    at = np.flatnonzero(np.cumsum(fits[:n]) > 0)
    return mix(rolling[at]), at


def repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: is there an equal one in the same text at all, and is there an earlier one?"""
    shared = np.zeros(len(hashes), dtype=bool)
    later = np.zeros(len(hashes), dtype=bool)
    if len(hashes) > 1:
        keys = hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        same = ranked[1:] == ranked[:-1]
        later[order[1:]] = same
        shared[order[1:]] = same
        shared[order[:-1]] |= same
    return shared, later


def covered(starts: np.ndarray, size: int | np.ndarray, n: int) -> np.ndarray:
    """For n positions in a row: does any run that begins at ``starts`` and is ``size`` long hold it?"""
    edges = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(starts + size, minlength=n + 1)[: n + 1]
    return np.cumsum(edges[:n]) > 0


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string or binary column into runs of rows with about ``limit`` bytes, at least one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        yield low, high, Texts(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


def unused_name(df: DataFrame, name: str) -> str:
    """A column name that df does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_text_columns(
    df: DataFrame, text: str, fields: list[StructField], measure: Callable[[Texts], list[np.ndarray | pa.Array]],
    keep_text: bool = True,
) -> DataFrame:
    """Add columns that ``measure`` computes from many texts at a time; an input column of the same name gives way.

    Without ``keep_text`` the texts are not sent back.
    """
    names = {f.name.lower() for f in fields}
    keep = [f for f in df.schema if f.name.lower() not in names and (keep_text or f.name != text)]
    passed = [f.name for f in keep]
    sent = passed if text in passed else [*passed, text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, part in text_slices(batch.column(sent.index(text))):
                made = [x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x) for x in measure(part)]
                kept = [batch.column(i).slice(low, high - low) for i in range(len(passed))]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=[*passed, *(f.name for f in fields)])

    return df.select(*[df[f"`{c}`"] for c in sent]).mapInArrow(run, StructType([*keep, *fields]))
