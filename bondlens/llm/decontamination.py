"""Benchmark decontamination: find benchmark passages in documents by a prefix-filtered join.

Every item is cut into windows of consecutive words. A document holds a window
only if it holds all of the window's shingles (runs of a few words), so it is
enough to join on one of them. Shingles are ordered by how often the corpus has
them, and the rarest stands for its window: the necessary prefix of a set that
must be contained whole. Where a document has that shingle, the position gives
the place where the window would begin; places that stick out of the document
are dropped, and the rest is compared word by word.

The benchmark is compiled in blocks of bounded size. Only one block is in memory
at a time: the documents are scanned for it without moving between machines, its
hits are stored, and the next one takes its place. Most benchmarks are one block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from bondlens.llm.arrays import (
    LOWER, Texts, byte_class, covered, prefix_hashes, span_hashes, text_slices, unused_name, windows,
    with_text_columns,
)
from bondlens.sources.workspace import new_run_dir

WORD = byte_class("abcdefghijklmnopqrstuvwxyz0123456789") | (np.arange(256) >= 128)
WORD_PATTERN = re.compile(rb"[a-z0-9\x80-\xff]+")
BLOCK_BYTES = 4 << 20  # of item texts


def words(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased texts with starts, ends and hashes of their words and the texts' offsets in them."""
    lowered = Texts(LOWER[texts.data], texts.offsets)
    starts, ends = lowered.runs(WORD)
    return lowered, starts, ends, span_hashes(prefix_hashes(lowered.data), starts, ends), lowered.per_text(starts)


@dataclass
class Passages:
    """Windows of a block of items, ready to be looked up by their rarest shingle."""

    shingles: np.ndarray  # sorted; one entry for each window
    offset: np.ndarray  # where in the window the shingle lies
    window: np.ndarray  # index into content
    content: list[bytes]  # the window's words, joined by spaces
    length: np.ndarray  # in words
    items: list[list[str]]  # ids of the items that have the window
    size: int  # words in a shingle
    bits: np.ndarray  # bit table of the shingles


def item_windows(items: list[tuple[str, bytes]], size: int) -> dict[bytes, list[str]]:
    """Each distinct window of the items and the ids that have it; a shorter item is one window."""
    found: dict[bytes, dict[str, None]] = {}
    for name, text in items:
        tokens = WORD_PATTERN.findall(text.lower())
        for k in range(max(1, len(tokens) - size + 1)) if tokens else ():
            found.setdefault(b" ".join(tokens[k : k + size]), {})[name] = None
    return {w: list(names) for w, names in found.items()}


def _shingles(content: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles of the windows, their windows and their places there."""
    texts = Texts(np.frombuffer(b"".join(content), dtype=np.uint8), np.cumsum([0, *map(len, content)]))
    *_, hashes, bounds = words(texts)
    runs, at = windows(hashes, bounds, size)
    owner = np.searchsorted(bounds, at, side="right") - 1
    return runs, owner, at - bounds[owner]


def shingle_counts(docs: DataFrame, text: str, wanted: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often the whole corpus has each wanted shingle. wanted: sorted hashes by words in a shingle."""

    bits = {size: bit_table(keys) for size, keys in wanted.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(keys), dtype=np.int64) for size, keys in wanted.items()}
        for batch in batches:
            for _, _, texts in text_slices(batch.column(0)):
                *_, hashes, bounds = words(texts)
                for size, keys in wanted.items():
                    runs, _ = windows(hashes, bounds, size)
                    at = np.searchsorted(keys, runs[known_at(keys, bits[size], runs)])
                    totals[size] += np.bincount(at, minlength=len(keys))
        for size, total in totals.items():
            found = np.flatnonzero(total)
            columns = [np.full(len(found), size), found, total[found]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["size", "at", "n"])

    each = docs.select(F.col(text).cast("string")).mapInArrow(count, "size long, at long, n long")
    out = {size: np.zeros(len(keys), dtype=np.int64) for size, keys in wanted.items()}
    for size, at, n in each.groupBy("size", "at").agg(F.sum("n")).collect():
        out[size][at] = n
    return out


def bit_table(keys: np.ndarray) -> np.ndarray:
    """Which leading 20 bits the keys have."""
    bits = np.zeros(1 << 20, dtype=bool)
    bits[(keys >> np.uint64(44)).astype(np.int64)] = True
    return bits


def known_at(keys: np.ndarray, bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Positions of the values that are among the sorted keys; the bit table sorts out most of the others."""
    maybe = np.flatnonzero(bits[(values >> np.uint64(44)).astype(np.int64)])
    at = np.searchsorted(keys, values[maybe])
    return maybe[keys[np.minimum(at, len(keys) - 1)] == values[maybe]]


def compile_passages(
    docs: DataFrame, items: list[tuple[str, bytes]], text: str, window: int, shingle: int
) -> list[Passages]:
    """Choose each window's rarest shingle by counts over all documents.

    Windows shorter than a shingle are looked up by all their words at once,
    so there is one table for each length.
    """
    found = item_windows(items, window)
    by_size: dict[int, list[bytes]] = {}
    for content in found:
        by_size.setdefault(min(shingle, content.count(b" ") + 1), []).append(content)
    parts = {size: _shingles(content, size) for size, content in by_size.items()}
    wanted = {size: np.unique(runs) for size, (runs, _, _) in parts.items()}
    counts = shingle_counts(docs, text, wanted) if wanted else {}
    out = []
    for size, (runs, owner, place) in parts.items():
        often = counts[size][np.searchsorted(wanted[size], runs)]
        order = np.lexsort((place, runs, often, owner))
        first = order[np.unique(owner[order], return_index=True)[1]]
        first = first[np.argsort(runs[first], kind="stable")]
        content = by_size[size]
        out.append(Passages(
            runs[first], place[first], owner[first], content, np.array([c.count(b" ") + 1 for c in content]),
            [found[c] for c in content], size,
            bit_table(runs[first]),
        ))
    return out


def _occurrences(
    p: Passages, lowered: Texts, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """(text, first word, window) for every place where a window's words all stand in a row."""
    runs, at = windows(hashes, bounds, p.size)
    hit = known_at(p.shingles, p.bits, runs)
    low, high = np.searchsorted(p.shingles, runs[hit]), np.searchsorted(p.shingles, runs[hit], side="right")
    for step in range(int((high - low).max(initial=0))):
        has = low + step < high
        entry, place = low[has] + step, at[hit[has]]
        owner = np.searchsorted(bounds, place, side="right") - 1
        window, begin = p.window[entry], place - p.offset[entry]
        fits = (begin >= bounds[owner]) & (begin + p.length[window] <= bounds[owner + 1])
        for text, first, w in zip(owner[fits].tolist(), begin[fits].tolist(), window[fits].tolist()):
            last = first + int(p.length[w]) - 1
            span = lowered.data[starts[first] : ends[last]].tobytes()
            if span == p.content[w] or b" ".join(WORD_PATTERN.findall(span)) == p.content[w]:
                yield text, first, w


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 10, shingle: int = 3, keep_text: bool = True,
) -> DataFrame:
    """Add to every document the benchmark passages in it.

    n_words: its words; hit_words: positions of the words inside any
    occurrence of a window; items: sorted ids, as strings, of the items whose
    windows occur. A null or empty text has no words and no hits. An item
    without words matches nothing, one without id marks words but is not
    listed, and repeated items count once. Columns of these names are replaced.
    """
    result = [StructField("n_words", LongType()), StructField("hit_words", ArrayType(LongType())), StructField("items", ArrayType(StringType()))]
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("text"))
    items = items.where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))

    def search(k: int, docs: DataFrame, keep_text: bool) -> tuple[DataFrame, Broadcast]:
        """Hits of one block, and the block, which must live until they are used."""
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).orderBy("id", "text").collect()
        compiled = compile_passages(docs, [(r.id, r.text.encode()) for r in block], text, window, shingle)
        shared = docs.sparkSession.sparkContext.broadcast(compiled)

        def run(texts: Texts) -> list[pa.Array]:
            lowered, starts, ends, hashes, bounds = words(texts)
            spans: list[tuple[int, int]] = []
            names: list[set[str]] = [set() for _ in range(len(texts))]
            for p in shared.value:
                for owner, first, w in _occurrences(p, lowered, starts, ends, hashes, bounds):
                    spans.append((first, int(p.length[w])))
                    names[owner].update(n for n in p.items[w] if n is not None)
            place = np.array(spans, dtype=np.int64).reshape(-1, 2)
            hit = np.flatnonzero(covered(place[:, 0], place[:, 1], len(starts)))
            cut = np.searchsorted(hit, bounds)
            owner = np.repeat(np.arange(len(texts)), np.diff(cut))
            positions = pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(hit - bounds[owner]))
            return [np.diff(bounds), positions, pa.array([sorted(n) for n in names], pa.list_(pa.string()))]

        return with_text_columns(docs, text, result, run, keep_text), shared

    if blocks == 1:
        return search(0, docs, keep_text)[0]

    # Hits depend on the text alone, so those of the other blocks are stored once for each text that has any.
    key = unused_name(docs, "digest")
    keyed = docs.withColumn(key, F.sha2(F.col(text).cast("binary"), 256))
    folder = new_run_dir(docs.sparkSession, "passages")
    for k in range(1, blocks):
        found, shared = search(k, keyed.select(key, text), False)
        found.where(F.size("hit_words") > 0).dropDuplicates([key]).write.parquet(f"{folder}/{k}")
        shared.destroy()
    stored = docs.sparkSession.read.parquet(*[f"{folder}/{k}" for k in range(1, blocks)])
    more = {c: unused_name(docs, f"more_{c}") for c in ("hit_words", "items")}
    others = stored.groupBy(key).agg(*[F.flatten(F.collect_list(c)).alias(name) for c, name in more.items()])
    found, _ = search(0, keyed, keep_text)
    both = {c: F.array_sort(F.array_distinct(F.concat(c, F.coalesce(name, F.slice(c, 1, 0))))) for c, name in more.items()}
    return found.join(others, key, "left").withColumns(both).select([f"`{c}`" for c in found.columns if c != key])
