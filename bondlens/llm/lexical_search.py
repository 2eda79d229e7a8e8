"""Ranked lexical search: the best documents for every query text, found with a tree over each side.

A score is a sum over the query's terms: the term's weight, which falls with the
number of documents that have it, times the term's share in the document, which
levels off with repeats and falls with the document's length. So queries and
documents are vectors over terms, and a score is their product.

Both sides are arranged in trees whose nodes hold the largest value of each
coordinate below them. The product of two nodes is never below any score between
a query and a document under them. If it does not reach the weakest score that
still counts for any of those queries, the whole batch is skipped; what is left
at the leaves are the scores themselves. All values are whole numbers, so the
ranking is exact and the same on every run.

Queries are taken in blocks of bounded size. For each block the documents are
reduced to the terms they share with it, stored, and searched task by task; only
the best few of each task are sorted together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from bondlens.llm.arrays import Texts, text_slices, with_text_columns
from bondlens.llm.decontamination import bit_table, known_at, words
from bondlens.sources.workspace import stored

BLOCK_BYTES = 4 << 20  # of query texts
FAN = 8  # children of a node
LEAVES, ENTRIES = 512, 1 << 15  # most documents, and their terms, in one tree

Sparse = tuple[np.ndarray, np.ndarray]  # terms in order, and a value for each


def shared_terms(docs: DataFrame, text: str, keys: np.ndarray) -> DataFrame:
    """Per document with a term: ``n``, its terms with repeats, and the wanted ones as ``terms`` and ``counts``.

    keys: sorted 64-bit hashes of the wanted terms; a term's number is its place there.
    """
    bits = bit_table(keys)

    def run(texts: Texts) -> list[np.ndarray | pa.Array]:
        *_, hashes, bounds = words(texts)
        at = known_at(keys, bits, hashes) if len(keys) else np.zeros(0, dtype=np.int64)
        owner = np.searchsorted(bounds, at, side="right") - 1
        pair, often = np.unique(owner * max(len(keys), 1) + np.searchsorted(keys, hashes[at]), return_counts=True)
        owner, term = np.divmod(pair, max(len(keys), 1))
        cuts = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
        return [np.diff(bounds), *(pa.ListArray.from_arrays(cuts, pa.array(v.astype(np.int32))) for v in (term, often))]

    fields = [StructField("n", LongType()), *(StructField(c, ArrayType(IntegerType())) for c in ("terms", "counts"))]
    return with_text_columns(docs, text, fields, run, keep_text=False).where("n > 0")


def corpus_counts(table: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Number of documents, terms in all of them, and documents by term. A task sends at most one row for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms + 2, dtype=np.int64)
        for batch in batches:
            total[:terms] += np.bincount(batch.column(1).flatten().to_numpy(), minlength=terms)
            total[terms:] += len(batch), batch.column(0).to_numpy().sum(dtype=np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "n"])

    rows = table.select("n", "terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(terms + 2, dtype=np.int64)
    total[rows["term"].to_numpy(dtype=np.int64)] = rows["n"]
    return int(total[terms]), int(total[terms + 1]), total[:terms]


def query_tree(queries: list[Sparse]) -> list[list[Sparse]]:
    """The queries, then nodes over FAN neighbours each with the largest value of every term, up to one root."""
    levels = [queries]
    while len(levels[-1]) > 1:
        above = []
        for k in range(0, len(levels[-1]), FAN):
            terms, values = (np.concatenate(c) for c in zip(*levels[-1][k : k + FAN]))
            order = np.argsort(terms, kind="stable")
            known, first = np.unique(terms[order], return_index=True)
            above.append((known, np.maximum.reduceat(values[order], first) if len(first) else values))
        levels.append(above)
    return levels


class Best:
    """The ``most`` best documents of each query so far, best first; a score of 0 is an empty place."""

    def __init__(self, queries: int, most: int):
        self.scores = np.zeros((queries, most), dtype=np.int64)
        self.ids = np.zeros((queries, most), dtype=np.int64)

    def weakest(self, level: int, node: int) -> int:
        """The score that a document must at least reach to count for any query under a node."""
        under = FAN**level
        return max(1, int(self.scores[node * under : (node + 1) * under, -1].min()))

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[query], scores]), np.concatenate([self.ids[query], ids])
        order = np.lexsort((ids, -scores))[: self.scores.shape[1]]
        self.scores[query], self.ids[query] = scores[order], ids[order]


def search(tree: list[list[Sparse]], owner: np.ndarray, terms: np.ndarray, shares: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Hold one batch of documents, given as (document, term, share) entries, against all queries.

    Documents that are strongest in the same term become neighbours in their tree.
    """
    if not len(owner):
        return
    strongest = np.lexsort((-shares, owner))
    strongest = strongest[np.unique(owner[strongest], return_index=True)[1]]
    order = np.argsort(terms[strongest], kind="stable")
    ids = ids[owner[strongest][order]]
    column = np.empty(owner[-1] + 1, dtype=np.int64)
    column[owner[strongest][order]] = np.arange(len(order))
    known, row = np.unique(terms, return_inverse=True)
    levels = [np.zeros((len(known) + 1, len(order)), dtype=np.int64)]  # the last row stands for all other terms
    levels[0][row, column[owner]] = shares
    while levels[-1].shape[1] > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, levels[-1].shape[1], FAN), axis=1))

    waiting = [(len(tree) - 1, 0, len(levels) - 1, np.zeros(1, dtype=np.int64))]
    while waiting:
        level, node, their_level, nodes = waiting.pop()
        wanted, values = tree[level][node]
        place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        here = known[place] == wanted
        bound = values[here] @ levels[their_level][np.ix_(place[here], nodes)]
        alive = bound >= best.weakest(level, node)
        nodes = nodes[alive]
        if not len(nodes):
            continue
        if level == their_level == 0:
            best.add(node, bound[alive], ids[nodes])
            continue
        if their_level:
            nodes = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
            nodes = nodes[nodes < levels[their_level - 1].shape[1]]
        under = range(node * FAN, min((node + 1) * FAN, len(tree[level - 1]))) if level else (node,)
        waiting.extend((max(level - 1, 0), k, max(their_level - 1, 0), nodes) for k in under)


def _batches(size: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut documents with ``size`` terms each into runs for one tree."""
    ends, low = np.cumsum(size), 0
    while low < len(size):
        fit = int(np.searchsorted(ends, (ends[low - 1] if low else 0) + ENTRIES, side="right"))
        high = min(max(low + 1, fit), low + LEAVES)
        yield low, high
        low = high


def best_documents(
    docs: DataFrame, queries: DataFrame, most: int = 10, text: str = "text", doc_id: str = "doc_id",
    query_text: str = "text", query_id: str = "item_id",
) -> DataFrame:
    """The ``most`` best documents of every query: its id, ``rank`` from 1, the document's id and ``score``.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII; A-Z count as a-z. Equal scores are ordered by document id.
    Only scores above 0 count, so a query may have fewer documents, and a null
    one, or one without known terms, has none. Repeated queries count once;
    repeated documents each take a rank. Document ids are whole numbers; a
    document without id counts in the statistics but can't be returned. Other
    columns play no part. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    items = queries.select(F.col(query_id).alias("id"), F.col(query_text).cast("string").alias("text")).where("text is not null").distinct()
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    id_field = StructField("id", items.schema["id"].dataType)

    def of_block(k: int) -> DataFrame:
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).orderBy("id", "text").collect()
        hashes, bounds = [], [0]
        for _, _, texts in text_slices(pa.array([r.text for r in block], pa.string())):
            *_, found, cuts = words(texts)
            hashes.append(found)
            bounds.extend(cuts[1:] + bounds[-1])
        keys, number = np.unique(np.concatenate([*hashes, np.zeros(0, dtype=np.uint64)]), return_inverse=True)
        table = stored(shared_terms(source, "text", keys), "search")
        n_docs, n_terms, having = corpus_counts(table, len(keys))
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in having], dtype=np.int64)

        known = []
        for at, (low, high) in enumerate(zip(bounds, bounds[1:])):
            terms, often = np.unique(number[low:high], return_counts=True)
            terms, often = terms[having[terms] > 0], often[having[terms] > 0]
            if len(terms):
                known.append((int(terms[weight[terms].argmax()]), at, (terms, often * weight[terms])))
        known.sort(key=lambda q: q[:2])  # queries with the same rarest term are neighbours
        tree = query_tree([q for _, _, q in known])
        ids = pa.array([block[at].id for _, at, _ in known], to_arrow_type(id_field.dataType))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(len(known), most)
            for batch in batches:
                names, n, terms, counts = batch.columns
                size = terms.value_lengths().to_numpy()
                for low, high in _batches(size):
                    owner = np.repeat(np.arange(high - low), size[low:high])
                    tf = counts.slice(low, high - low).flatten().to_numpy().astype(np.int64)
                    m = 25 + 75 * n.slice(low, high - low).to_numpy() * n_docs // n_terms
                    shares = 1_000_000_000 * tf // (1000 * tf + 8 * m[owner])
                    search(tree, owner, terms.slice(low, high - low).flatten().to_numpy(), shares, names.slice(low, high - low).to_numpy(), best)
            query, place = np.nonzero(best.scores)
            columns = [pa.array(query + (k << 32)), ids.take(pa.array(query)), pa.array(best.ids[query, place]), pa.array(best.scores[query, place])]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "id", "doc_id", "score"])

        schema = StructType([StructField("query", LongType()), id_field, StructField("doc_id", LongType()), StructField("score", LongType())])
        if not known:
            return spark.createDataFrame([], schema)
        return table.where("doc_id is not null").select("doc_id", "n", "terms", "counts").mapInArrow(run, schema)

    found = reduce(DataFrame.union, [of_block(k) for k in range(blocks)])
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.select(F.col("id").alias(query_id), "rank", F.col("doc_id").alias(doc_id), "score")
