"""Substring deduplication: bytes covered by a 100-byte string that also starts earlier in the corpus go.

Comparing all suffixes of a corpus at once would mean shuffling every one of
them. Instead, each 100-byte string names an anchor, the 12-byte string in it
with the smallest hash, and a core: the anchor with the bytes around it that
any string with the anchor in that half must have. Equal strings have equal
cores at equal places, so only strings whose core occurs twice can repeat, and
only these are looked at further, in segments that share a core. Only hashes
travel, never the segments.

Where the segments of one core differ, each of their 100-byte strings is
hashed, and equal hashes are brought together in the order of their places. So
a sentence that millions of documents quote in different surroundings is spread
over all tasks. Two 64-bit hashes to different bases stand for a string.

A sample of the texts shows which cores are common. Their rows are dealt to
several tasks, and what is first in its share is then compared with the firsts
of the others. The sample decides only how rows are dealt, never what repeats.

Bytes are not compared before they are removed. Equal segments are told by the
64-bit hashes of their cores and of all their bytes, so among m different
segments of one core a wrong removal has a chance of about m * m / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from bondlens.llm.arrays import BASE, SECOND_BASE, Texts, covered, prefix_hashes, span_hashes, text_slices, with_text_columns
from bondlens.sources.workspace import stored

LENGTH = 100
GRAM = 12
WINDOW = LENGTH - GRAM + 1  # places of an anchor in a string
HALF = WINDOW // 2
PLACE = np.uint64((1 << 31) - 1)
RUN = StructType([StructField("core", LongType()), StructField("digest", LongType()), *(StructField(c, IntegerType()) for c in ("start", "n"))])
PART = 1 << 17  # strings handed on at once
SAMPLED = 10_000  # texts that show which cores are common
OFTEN = 10  # times that a common core occurs in them, at least
SHARE = 20_000  # rows of a common core that are sorted together, about


def anchors(grams: np.ndarray) -> np.ndarray:
    """For each run of WINDOW hashes the place of the smallest, by its upper bits, and of the first among equals."""
    least, size = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), 1
    while size < WINDOW:
        step = min(size, WINDOW - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return (least & PLACE).astype(np.int64)


def anchor_runs(texts: Texts) -> list[pa.Array]:
    """For each text the runs of 100-byte strings with one anchor and core.

    A run has the core's hash, a hash of all its bytes, its first start and
    the number of strings.
    """
    size = len(texts.data)
    if size < LENGTH:
        empty = np.zeros(len(texts) + 1, dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(empty), pa.array([], to_arrow_type(RUN)))]
    at = np.arange(size - GRAM + 1)
    prefix = prefix_hashes(texts.data)
    grams = span_hashes(prefix, at, at + GRAM)
    anchor = anchors(grams)
    owner = np.searchsorted(texts.offsets, np.arange(len(anchor)), side="right") - 1
    whole = np.arange(len(anchor)) + LENGTH <= texts.offsets[owner + 1]
    late = anchor - np.arange(len(anchor)) >= HALF
    new = whole.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | (late[1:] != late[:-1]) | (owner[1:] != owner[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new)
    n = np.add.reduceat(whole, first, dtype=np.int64) if len(first) else first
    begin = anchor[first] - HALF * late[first]
    core = span_hashes(prefix, begin, np.where(late[first], begin + HALF + GRAM, begin + LENGTH - HALF + 1))
    rows = pa.StructArray.from_arrays([
        pa.array(core.view(np.int64)), pa.array(span_hashes(prefix, first, first + n + (LENGTH - 1)).view(np.int64)),
        pa.array((first - texts.offsets[owner[first]]).astype(np.int32)),
        pa.array(n.astype(np.int32)),
    ], names=RUN.names)
    return [pa.ListArray.from_arrays(pa.array(np.searchsorted(first, texts.offsets).astype(np.int32)), rows)]


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each string of the runs, from rows (place, runs, text); one and two are its hashes."""
    for batch in batches:
        for low, high, texts in text_slices(batch.column(2)):
            runs = batch.column(1).slice(low, high - low)
            owner = np.repeat(np.arange(high - low), runs.value_lengths().to_numpy())
            first, n, shares = (runs.flatten().field(c).to_numpy().astype(np.int64) for c in ("start", "n", "shares"))
            shares = np.repeat(shares, n).astype(np.int32)
            start = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            owner = np.repeat(owner, n)
            prefixes = [(prefix_hashes(texts.data, base), base) for base in (BASE, SECOND_BASE)]
            for k in range(0, len(start), PART):
                of, begin = owner[k : k + PART], start[k : k + PART]
                at = begin + texts.offsets[of]
                hashes = [pa.array(span_hashes(prefix, at, at + LENGTH, base).view(np.int64)) for prefix, base in prefixes]
                place = batch.column(0).take(pa.array(of + low))
                columns = [*hashes, place, pa.array(begin.astype(np.int32)), pa.array(shares[k : k + PART])]
                yield pa.RecordBatch.from_arrays(columns, names=["one", "two", "place", "start", "shares"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the marked strings out of each text; the last two columns are the text and its marks."""
    for batch in batches:
        k = batch.num_columns - 2
        for low, high, texts in text_slices(batch.column(k)):
            marks = batch.column(k + 1).slice(low, high - low)
            counts = np.array([len(m) if m is not None else 0 for m in marks.to_pylist()], dtype=np.int64)
            spans = marks.flatten()
            start = spans.field("start").to_numpy().astype(np.int64) + np.repeat(texts.offsets[:-1], counts)
            gone = covered(start, spans.field("n").to_numpy().astype(np.int64) + (LENGTH - 1), len(texts.data))
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            edge = texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]
            first[edge] = gone[edge]
            left = texts.data[~gone].tobytes()
            at = np.concatenate([[0], np.cumsum(~gone)])[texts.offsets]
            kept = pa.array([left[a:b] for a, b in zip(at, at[1:])], pa.binary())
            new = [pa.array(np.diff(texts.offsets)), pa.array(texts.total(gone)), pa.array(texts.total(first)), kept]
            columns = [batch.column(i).slice(low, high - low) for i in range(k)]
            yield pa.RecordBatch.from_arrays([*columns, *new], names=[*batch.schema.names[:k], "n_bytes", "n_removed", "n_spans", "kept"])


def common_cores(source: DataFrame) -> DataFrame:
    """(core, shares) for each core with so many rows that they are dealt to several tasks; a few ten thousand at most."""
    fraction = min(1.0, SAMPLED / max(1, source.count()))
    found = with_text_columns(source.sample(fraction, seed=1), "text", [StructField("runs", ArrayType(RUN))], anchor_runs, keep_text=False)
    counts = found.select(F.explode("runs.core").alias("core")).groupBy("core").agg(F.count("*").alias("n")).where(F.col("n") >= OFTEN)
    return counts.select("core", F.ceil(F.col("n") / (fraction * SHARE)).cast("int").alias("shares")).where("shares > 1").checkpoint()


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the bytes left.

    Earlier means a smaller id, or an earlier start in the same text. Matches
    never cross documents. A null text counts as empty. Documents that share
    an id are ordered by a hash of their text; rows that repeat both id and
    text are one document and keep the same bytes.
    """
    place = F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("copy"))
    source = docs.select(place.alias("place"), F.col(text).alias("text"))
    found = with_text_columns(source, "text", [StructField("runs", ArrayType(RUN))], anchor_runs, keep_text=False)
    runs = found.select("place.*", F.inline("runs")).join(F.broadcast(common_cores(source)), "core", "left")
    runs = runs.withColumn("shares", F.coalesce("shares", F.lit(1)))
    share = F.when(F.col("shares") > 1, F.pmod(F.xxhash64("doc_id", "copy", "start"), "shares")).otherwise(0)

    def repeats(*same: str) -> Column:
        """Is there an earlier row with these values? Rows at the same place don't count."""
        return F.rank().over(Window.partitionBy(*same).orderBy("doc_id", "copy", "start")) > 1

    # Of segments with equal hashes all but the first repeat. Of those that differ, single strings may still be equal.
    core = Window.partitionBy("core", "share")
    mixed = (F.col("shares") > 1) | (F.min("digest").over(core) != F.max("digest").over(core))
    sorted_out = runs.withColumn("share", share).withColumns({"repeats": repeats("core", "share", "digest"), "mixed": mixed})
    at = F.struct("doc_id", "copy").alias("place"), F.struct("start", "n").alias("run")
    segments = stored(sorted_out.where("repeats or mixed").select(*at, "shares", "repeats"), "segments")
    wanted = segments.where("not repeats").groupBy("place").agg(F.collect_set(F.struct("run.*", "shares")).alias("runs"))
    fields = [StructField("one", LongType()), StructField("two", LongType()), source.schema["place"], *(StructField(c, IntegerType()) for c in ("start", "shares"))]
    strings = source.join(wanted, "place").select("place", "runs", "text").mapInArrow(_strings, StructType(fields))
    strings = strings.select("one", "two", "place.*", "start", "shares", F.lit(1).alias("n")).withColumn("share", share)
    strings = strings.withColumn("repeats", repeats("one", "two", "share")).where("repeats or shares > 1")
    hashes = {c: F.when(~F.col("repeats"), F.col(c)) for c in ("one", "two")}  # needed only by the first ones of the shares
    strings = stored(strings.withColumns(hashes).drop("share", "shares"), "strings")
    firsts = strings.where("not repeats").withColumn("repeats", repeats("one", "two"))
    single = strings.union(firsts).where("repeats").select(*at)
    marks = segments.where("repeats").select("place", "run").union(single).groupBy("place").agg(F.collect_set("run").alias("marks"))

    rows = source.join(marks, "place", "left").select("place.doc_id", "text", F.coalesce("marks", F.array().cast("array<struct<start:int,n:int>>")).alias("marks"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return rows.mapInArrow(_cut, schema)
