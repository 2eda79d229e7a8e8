"""Near-duplicate documents: an exact-threshold join of MinHash signatures, confirmed on full shingle sets.

Each text becomes a set of five-word shingles and a signature of 60 MinHash
values of 16 bits. Texts that share 85 % of their shingles differ in 9 values on
average, and in more than 23 about once in 300,000 pairs; at 80 %, in 12 on
average, and in more than 23 about once in 3,000 pairs.

All pairs that differ in at most 23 values are found without comparing
signatures pairwise. The 60 values are cut into 12 chunks of five; 23
differences over 12 chunks leave at least one chunk with no more than one. So
every chunk is looked up five times, each time with another value left out,
and two signatures within the threshold meet in at least one lookup.

Groups of copies are not expanded into pairs. Texts with equal sets are one
node. Each node is first compared with a hub that it meets. Nodes that are
within the threshold of one another then form families, and inside a family
the full shingle sets of all that is still apart are compared, tile by tile.
No step writes a row for each pair.

Pages made from one template meet one another without being copies. Two sets
can only be alike if they share one of their rarest shingles, and such pages
have those to themselves. So nodes that no chain of shared rare shingles joins
are never compared, and many pages of a template take no longer than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from bondlens.llm.arrays import (
    BLANKS, LOWER, Texts, mix, prefix_hashes, repeats, span_hashes, text_slices, windows, with_text_columns,
)
from bondlens.llm.components import connected_components

SHINGLE = 5
VALUES, CHUNK = 60, 5
MOST_DIFFERENT = 2 * (VALUES // CHUNK) - 1
TILE = 4_096  # nodes under one key whose signatures are compared in one go
BLOCK = 250  # texts whose whole sets are compared in one go
COUNTER_BITS = 16  # shingles are counted by as many leading bits of their hashes
MULTIPLIERS = mix(np.arange(1000, 1000 + VALUES, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in text order, and the texts' offsets in them.

    A text of fewer than five words has one shingle, all its words; one without words has none.
    """
    lowered = Texts(LOWER[texts.data], texts.offsets)
    starts, ends = lowered.runs(~BLANKS)
    words, bounds = span_hashes(prefix_hashes(lowered.data), starts, ends), lowered.per_text(starts)
    count = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), count)
    runs, at = windows(words, bounds, SHINGLE)
    of = owner[at]
    few = np.flatnonzero(count[owner] < SHINGLE)
    if len(few):
        place = (few - bounds[owner[few]]).astype(np.uint64)
        terms = mix(words[few] + place)
        first = np.flatnonzero(place == 0)
        whole = mix(np.add.reduceat(terms, first) ^ count[owner[few[first]]].astype(np.uint64))
        runs, of = np.concatenate([runs, whole]), np.concatenate([of, owner[few[first]]])
        order = np.argsort(of, kind="stable")
        runs, of = runs[order], of[order]
    _, again = repeats(runs, of)
    runs, of = runs[~again], of[~again]
    return runs, np.searchsorted(of, np.arange(len(texts) + 1))


def signatures(texts: Texts) -> list[pa.Array | np.ndarray]:
    """Size of each text's shingle set, a hash of the whole set, and its signature (null for an empty set)."""
    runs, bounds = shingles(texts)
    size = np.diff(bounds)
    full = np.flatnonzero(size)
    values = np.zeros((len(full), VALUES), dtype=np.uint16)
    name = np.zeros(len(texts), dtype=np.int64)
    if len(full):
        begin = bounds[:-1][full]
        for k, multiplier in enumerate(MULTIPLIERS):
            values[:, k] = mix(np.minimum.reduceat(runs * multiplier, begin)) & np.uint64(0xFFFF)
        name[full] = (mix(np.add.reduceat(mix(runs ^ np.uint64(77)), begin)) >> np.uint64(1)).view(np.int64)
    out = np.full(len(texts), None, dtype=object)
    out[full] = [v.tobytes() for v in values]
    return [size, name, pa.array(out, pa.binary())]


def lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each (node, signature) the keys under which it meets all signatures within the threshold."""
    for batch in batches:
        if not len(batch):
            continue
        values = _values(batch.column(1)).astype(np.uint64)
        for c in range(VALUES // CHUNK):
            for left_out in range(CHUNK):
                key = np.full(len(batch), 0, dtype=np.uint64)
                for k in range(CHUNK):
                    if k != left_out:
                        key = (key << np.uint64(16)) | values[:, c * CHUNK + k]
                salted = mix(key + MULTIPLIERS[c * CHUNK + left_out])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(salted.view(np.int64))], names=["node", "key"])


def _values(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, VALUES)


def grouped(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each group, from rows sorted by their first ``keys`` columns."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        waiting.append(batch)
        rows = pa.Table.from_batches(waiting)
        values = np.column_stack([rows.column(c).to_numpy() for c in range(keys)])
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1)]
        for a, b in zip(cuts, cuts[1:]):
            yield rows.slice(a, b - a)
        waiting = rows.slice(cuts[-1]).to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)


def _meetings(similarity: int):
    """Compare the signatures of nodes that meet under one key and are in different parts.

    Gives the pairs within the threshold as far as they join what was apart: a
    spanning forest, never more pairs than nodes. Sets whose sizes alone rule
    out the similarity are not compared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, 3):
            rows = rows.sort_by("n_shingles")
            node, part, size = (rows.column(c).to_numpy() for c in ("node", "part", "n_shingles"))
            _, joined, often = np.unique(part, return_inverse=True, return_counts=True)
            if len(often) < 2:
                continue
            values = _values(rows.column("signature").combine_chunks())
            one, two = [], []
            for i in np.flatnonzero(joined != np.argmax(often)):  # the largest part needs no comparison within itself
                low = np.searchsorted(size, size[i] * similarity / 100 - 1e-6)
                high = np.searchsorted(size, size[i] * 100 / similarity + 1e-6, side="right")
                new = low + np.flatnonzero(joined[low:high] != joined[i])
                near = new[(values[new] != values[i]).sum(1) <= MOST_DIFFERENT]
                if len(near):
                    others, first = np.unique(joined[near], return_index=True)
                    one.append(np.full(len(first), node[i]))
                    two.append(node[near[first]])
                    joined[np.isin(joined, others)] = joined[i]
            if one:
                columns = [pa.array(np.concatenate(c)) for c in (one, two)]
                yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    return run


def _families(similarity: int):
    """Links between different parts, from rows (family, i, j, node, part, text).

    Each set is held against all others of its tile at once. As above, only
    links that join what was apart are given.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, 3):
            node, part = (rows.column(c).to_numpy() for c in ("node", "part"))
            _, joined, often = np.unique(part, return_inverse=True, return_counts=True)
            if len(often) < 2:
                continue
            found = [shingles(texts) for _, _, texts in text_slices(rows.column("text"))]
            size = np.concatenate([np.diff(cut) for _, cut in found])
            known, at = np.unique(np.concatenate([runs for runs, _ in found]), return_inverse=True)
            begin, mark, one, two = np.cumsum(size) - size, np.zeros(len(known), dtype=np.int64), [], []
            for k in np.flatnonzero(joined != np.argmax(often)):
                mine = at[begin[k] : begin[k] + size[k]]
                mark[mine] = 1
                common = np.add.reduceat(mark[at], begin)
                mark[mine] = 0
                linked = np.flatnonzero((100 * common >= similarity * (size + size[k] - common)) & (joined != joined[k]))
                if len(linked):
                    others, first = np.unique(joined[linked], return_index=True)
                    one.append(np.full(len(first), node[k]))
                    two.append(node[linked[first]])
                    joined[np.isin(joined, others)] = joined[k]
            if one:
                columns = [pa.array(np.concatenate(c)) for c in (one, two)]
                yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    return run


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How often the texts have shingles whose hashes begin with each value of COUNTER_BITS bits.

    A shingle that very many texts share stands out, whatever else is counted with it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for _, _, part in text_slices(batch.column(0)):
                total += np.bincount(_counter(shingles(part)[0]), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["counter", "n"])

    rows = texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    often = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    often[rows["counter"].to_numpy(dtype=np.int64)] = rows["n"]
    return often


def _counter(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _rarest(similarity: int, often: np.ndarray):
    """From rows (node, text) the shingles of which a text must share one with any text like it, rarest first.

    Of two sets alike, the smaller one must have a common shingle among fewer
    of its rarest ones than the larger; ``few`` marks those.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, texts in text_slices(batch.column(1)):
                runs, bounds = shingles(texts)
                size = np.diff(bounds)
                owner = np.repeat(np.arange(len(size)), size)
                runs = runs[np.lexsort((runs, often[_counter(runs)], owner))]
                place = np.arange(len(runs)) - bounds[owner]
                as_larger = place <= (size - -(-similarity * size // 100))[owner]
                as_smaller = place <= (size - -(-2 * similarity * size // (100 + similarity)))[owner]
                node = batch.column(0).take(pa.array(owner[as_larger] + low))
                columns = [pa.array(runs[as_larger].view(np.int64)), node, pa.array(as_smaller[as_larger])]
                yield pa.RecordBatch.from_arrays(columns, names=["shingle", "node", "few"])

    return run


def kin(texts: DataFrame, similarity: int) -> DataFrame:
    """(node, kin) for each node that shares rare shingles; only nodes of the same kin can be alike."""
    rare = texts.select("node", "text").mapInArrow(_rarest(similarity, shingle_counts(texts)), "shingle long, node long, few boolean").checkpoint()
    hubs = rare.groupBy("shingle").agg(F.min(F.when(F.col("few"), F.col("node"))).alias("a"), F.min("node").alias("p"), F.max("node").alias("q"))
    shared = rare.join(hubs.where("a is not null and p != q").select("shingle", "a"), "shingle")
    return connected_components(shared.select("a", F.col("node").alias("b"))).withColumnRenamed("component", "kin")


def _alike(similarity: int):
    """Of (a, b, text of a, text of b) the pairs whose sets share ``similarity`` percent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for _, high, one in text_slices(batch.column(2)):
                for start, stop, other in text_slices(batch.column(3).slice(low, high - low)):
                    first, cut = shingles(Texts(one.data[one.offsets[start] : one.offsets[stop]], one.offsets[start : stop + 1] - one.offsets[start]))
                    second, other_cut = shingles(other)
                    sizes = np.diff(cut), np.diff(other_cut)
                    owner = np.concatenate([np.repeat(np.arange(stop - start), s) for s in sizes])
                    _, again = repeats(np.concatenate([first, second]), owner)
                    common = np.bincount(owner, again, minlength=stop - start)
                    linked = 100 * common >= similarity * (sizes[0] + sizes[1] - common)
                    yield batch.select([0, 1]).slice(low + start, stop - start).filter(pa.array(linked))
                low = high

    return run


def _tiled(rows: DataFrame, group: str, most: int) -> DataFrame:
    """Deal the nodes of each group, which has n, to tiles (i, j): any two share one, and none has many over 2 * most."""
    tiles = F.ceil(F.col("n") / most).cast("int")
    own = F.pmod(F.xxhash64("node"), tiles).cast("int")
    dealt = rows.select(group, "node", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    return dealt.select(group, "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def _sorted(rows: DataFrame) -> DataFrame:
    """The rows of each tile, named by the first three columns, one after the other in one task."""
    tile = rows.columns[:3]
    return rows.repartition(*tile).sortWithinPartitions(*tile)


def near_duplicate_groups(docs: DataFrame, similarity: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if their common shingles are at least ``similarity``
    percent of all their shingles. component_id is the smallest id among the
    documents reachable over links, and the document with that id is kept. A
    null text, or one without words, is linked with nothing and kept. Repeated
    rows fall into one component and are all marked alike. A document without
    id takes part, but names no component.
    """
    fields = [StructField("n_shingles", LongType()), StructField("node", LongType()), StructField("signature", BinaryType())]
    place = F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("copy"))
    source = docs.select(place.alias("place"), F.col(text).alias("text"))
    rows = with_text_columns(source, "text", fields, signatures, keep_text=False).checkpoint()
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(F.min("place").alias("place"), F.min("signature").alias("signature"), F.min("n_shingles").alias("n_shingles"))

    keys = nodes.select("node", "signature").mapInArrow(lookup_keys, "node long, key long")
    meeting = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    met = keys.join(meeting.select("key", "hub"), "key").checkpoint()
    involved = met.select("node").distinct()
    texts = source.join(nodes.join(involved, "node"), "place")
    texts = texts.select("node", "text").checkpoint()

    def links(pairs: DataFrame) -> DataFrame:
        """Confirm pairs (a, b) on the full sets."""
        one = texts.select(F.col("node").alias("a"), F.col("text").alias("ta"))
        two = texts.select(F.col("node").alias("b"), F.col("text").alias("tb"))
        return pairs.join(one, "a").join(two, "b").select("a", "b", "ta", "tb").mapInArrow(_alike(similarity), "a long, b long")

    nearest = met.where("node != hub").groupBy(F.col("node").alias("a")).agg(F.min("hub").alias("b"))
    found = links(nearest).checkpoint()

    parts = nodes.join(involved, "node").join(connected_components(found), "node", "left").select(
        "node", F.coalesce("component", "node").alias("part"), "n_shingles", "signature"
    ).checkpoint()
    placed = met.select("key", "node").join(parts.select("node", "part"), "node").join(kin(texts, similarity), "node")
    placed = placed.withColumn("key", F.xxhash64("key", "kin"))
    apart = placed.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q"), F.count("*").alias("n"))
    apart = apart.where("p != q").select("key", "n")
    tiles = _tiled(placed.join(apart, "key"), "key", TILE).join(parts, "node")
    near = _sorted(tiles.select("key", "i", "j", "node", "part", "n_shingles", "signature"))
    near = near.mapInArrow(_meetings(similarity), "a long, b long")

    family = connected_components(found.union(near)).withColumnRenamed("component", "family")
    members = parts.select("node", "part").join(family, "node")
    open_ = members.groupBy("family").agg(F.min("part").alias("p"), F.max("part").alias("q"), F.count("*").alias("n"))
    open_ = open_.where("p != q").select("family", "n")
    tiles = _tiled(members.join(open_, "family"), "family", BLOCK)
    tiles = tiles.join(parts.select("node", "part"), "node").join(texts, "node")
    more = _sorted(tiles.select("family", "i", "j", "node", "part", "text"))
    more = more.mapInArrow(_families(similarity), "a long, b long")
    found = found.union(more)

    whole = rows.join(connected_components(found), "node", "left").withColumn("part", F.coalesce("component", "node"))
    names = whole.where("n_shingles > 0").groupBy("part").agg(F.min("place.doc_id").alias("component_id"))
    named = whole.join(names, "part", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("place.doc_id"))
    return named.select("place.doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
