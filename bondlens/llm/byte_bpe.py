"""Byte-level BPE: whole texts to token ids and back.

Texts are cut into pre-tokens by the usual pattern of byte-level tokenizers,
worked out on arrays of character classes. Each pre-token is looked up in two
tiers. A minimal perfect hash over the vocabulary, one slot for each entry,
resolves those that are a token as they stand, which most are. The others are
merged from single bytes: a heap gives the next pair by rank, and links
between the bytes make each merge a constant step.

Ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import heapq
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField

from bondlens.llm.arrays import Texts, mix, prefix_hashes, span_hashes, with_text_columns

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 0
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")  # after an apostrophe
REMEMBERED = 300_000


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    out = np.zeros(0x110000, dtype=np.uint8)
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(0x110000))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            out[found.start() : found.end()] = kind
    return out


def pre_tokens(texts: Texts) -> np.ndarray:
    """Byte positions where pre-tokens start.

    A run of letters, of numbers or of other signs is one pre-token together
    with a single blank before it. White space keeps its last character apart
    unless it ends the text. An apostrophe that starts a pre-token takes the
    letters of a contraction.
    """
    if not len(texts.data):
        return np.empty(0, dtype=np.int64)
    lead = np.flatnonzero((texts.data & 0xC0) != 0x80)
    points = np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    kind = character_classes()[points]
    n = len(points)
    first = np.zeros(n + 1, dtype=bool)  # where texts start, and the end
    first[np.searchsorted(lead, texts.offsets)] = True
    run = first.copy()
    run[1:n] |= kind[1:] != kind[:-1]
    blank = points == 32
    after_blank = np.zeros(n, dtype=bool)
    after_blank[1:] = blank[:-1] & ~first[1:n]

    start = run[:n] & ((kind == SPACE) | ~after_blank)
    start |= (kind == SPACE) & run[1:] & ~first[1:]

    quote = np.flatnonzero((points == 39) & start & run[1:] & ~first[1:])
    for letters in CONTRACTIONS:
        size = len(letters)
        at = quote[quote + size < n]
        for k, letter in enumerate(letters, 1):
            at = at[(points[at + k] == ord(letter)) & ~first[at + k]]
        start[at + 1] = False
        rest = at[at + size + 1 < n] + size + 1
        start[rest] = start[rest] | (kind[rest] == LETTER)
    return lead[start]


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: n keys, n slots, one look each.

    Keys fall into small buckets. Each bucket, the fullest first, gets the
    first displacement that sends all its keys to free slots. A key alone in
    its bucket takes any slot left over, written as a negative number.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        n = len(keys)
        self.n, self.buckets = n, max(1, n // 3)
        bucket = self.bucket(keys)
        self.displacement = np.zeros(self.buckets, dtype=np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        taken = np.zeros(n, dtype=bool)
        self.keys, self.values = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.int64)
        tries = np.arange(1 << 12, dtype=np.uint64)
        for b in np.argsort(-np.diff(cuts), kind="stable"):
            mine = order[cuts[b] : cuts[b + 1]]
            if len(mine) < 2:
                break
            base = 0
            while True:
                d = tries[: 64 if base == 0 else None] + np.uint64(base)
                slots = self.slot(keys[mine][None, :], d[:, None])
                good = ~taken[slots].any(1)
                ranked = np.sort(slots, axis=1)
                good &= (ranked[:, 1:] != ranked[:, :-1]).all(1)
                if good.any():
                    k = int(np.argmax(good))
                    self.displacement[b] = int(d[k])
                    taken[slots[k]] = True
                    break
                base += len(d)
        alone = np.flatnonzero(np.diff(cuts) == 1)
        self.displacement[alone] = -1 - np.flatnonzero(~taken)[: len(alone)]
        slots = self.slots(keys)
        self.keys[slots], self.values[slots] = keys, values

    def bucket(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) % np.uint64(self.buckets)).astype(np.int64)

    def slot(self, keys: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        return (mix(keys + displacement * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.n)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        moved = self.displacement[self.bucket(keys)]
        return np.where(moved < 0, -1 - moved, self.slot(keys, moved.view(np.uint64)))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 for a stranger."""
        slots = self.slots(keys)
        return np.where(self.keys[slots] == keys, self.values[slots], -1)


def ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """values[start : start + size] for each start, end to end."""
    ends = np.cumsum(sizes)
    shift = np.repeat(starts - (ends - sizes), sizes)
    return values[np.arange(len(shift)) + shift]


class Codec:
    """Encoder and decoder for one rank table."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = list(ranks)
        data, offsets = np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum([0, *map(len, tokens)])
        ids = np.fromiter(ranks.values(), dtype=np.int64, count=len(ranks))
        self.data = data
        self.starts, self.sizes = np.zeros(ids.max() + 1, dtype=np.int64), np.zeros(ids.max() + 1, dtype=np.int64)
        self.starts[ids], self.sizes[ids] = offsets[:-1], np.diff(offsets)
        self.merged: dict[int, bytes] = {}

    @cached_property
    def whole(self) -> PerfectHash:
        """Ids of the vocabulary by the hashes of its tokens."""
        ids = np.flatnonzero(self.sizes)
        begin = self.starts[ids]
        return PerfectHash(span_hashes(prefix_hashes(self.data), begin, begin + self.sizes[ids]), ids)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token: again and again the pair of lowest rank becomes one, the leftmost first."""
        ranks, n = self.ranks, len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = after[i]
            if middle < 0 or middle >= n or after[middle] != end:
                continue  # one of the two has been merged since
            after[i], after[middle] = end, -1
            if end < n:
                before[end] = i
                if (r := ranks.get(piece[i : after[end]])) is not None:
                    heapq.heappush(heap, (r, i, after[end]))
            if (p := before[i]) >= 0 and (r := ranks.get(piece[p:end])) is not None:
                heapq.heappush(heap, (r, p, end))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : after[i]]])
            i = after[i]
        return out

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the texts' offsets in them."""
        starts = pre_tokens(texts)
        ends = np.append(starts[1:], len(texts.data))[: len(starts)]
        hashes = span_hashes(prefix_hashes(texts.data), starts, ends)
        ids = self.whole.find(hashes)
        missed = np.flatnonzero(ids < 0)
        keys, first, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
        if len(self.merged) > REMEMBERED:
            self.merged.clear()
        pieces = []
        for key, a, b in zip(keys.tolist(), starts[missed[first]].tolist(), ends[missed[first]].tolist()):
            made = self.merged.get(key)
            if made is None:
                made = self.merged[key] = np.array(self.merge(texts.data[a:b].tobytes()), dtype="<u4").tobytes()
            pieces.append(made)
        table = np.concatenate([ids, np.frombuffer(b"".join(pieces), dtype="<u4")])
        sizes_of = np.array([len(p) // 4 for p in pieces], dtype=np.int64)
        begin, size = np.arange(len(ids)), np.ones(len(ids), dtype=np.int64)
        size[missed] = sizes_of[which]
        begin[missed] = len(ids) + (np.cumsum(sizes_of) - sizes_of)[which]
        counts = np.concatenate([[0], np.cumsum(size)])
        return ragged(table, begin, size).astype("<u4"), counts[np.searchsorted(starts, texts.offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all id sequences end to end, and the sequences' offsets in them."""
        sizes = self.sizes[ids]
        return ragged(self.data, self.starts[ids], sizes), np.concatenate([[0], np.cumsum(sizes)])[offsets]


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def codec(table: bytes) -> Codec:
    """The codec for the lines of a rank file: a token in base64 and its rank."""
    return Codec({base64.b64decode(a): int(b) for a, b in map(bytes.split, table.splitlines())})


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    column = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    )
    return column.cast(pa.binary())


def encode(
    docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids", decoded: str | None = None, keep_text: bool = True
) -> DataFrame:
    """Add a binary column of token ids to every row; a null or empty text has none.

    With a name for ``decoded``, the ids are decoded again in the same pass, so
    that the round trip can be checked. Strings that look like special tokens
    are ordinary text. A column that has a new name already is replaced.
    """

    def run(texts: Texts) -> list[pa.Array]:
        found, offsets = codec(ranks).encode(texts)
        out = [_binary(found.view(np.uint8), offsets * 4)]
        return [*out, _binary(*codec(ranks).decode(found, offsets))] if decoded else out

    fields = [StructField(c, BinaryType()) for c in (ids, decoded) if c]
    return with_text_columns(docs, text, fields, run, keep_text)


def decode(encoded: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of every row stand for; null ids give no bytes."""

    def run(texts: Texts) -> list[pa.Array]:
        data, offsets = codec(ranks).decode(np.ascontiguousarray(texts.data).view("<u4"), texts.offsets // 4)
        return [_binary(data, offsets)]

    return with_text_columns(encoded, ids, [StructField(decoded, BinaryType())], run)
