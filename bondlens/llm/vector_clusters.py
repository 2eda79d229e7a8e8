"""Centroid clustering of embeddings in whole numbers, with most centroids ruled out on a few coordinates.

Vectors are turned into integers first, so every distance, sum and centroid is
exact and a rerun gives the same clusters on any number of machines.

Each vector is stored with its coordinates on the leading principal axes of all
vectors and with the norm of what those axes leave over. For any centroid, the
distance on the leading axes plus the squared difference of the two leftover
norms is never above the true squared distance. Only centroids whose bound does
not exceed the best distance found are compared in full, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from bondlens.sources.workspace import stored

AXES = 12
LARGEST = 1 << 27  # squared distances of vectors within it fit 64 bits
ROWS = 4_096  # vectors held against the centroids at once


def _integers(column: pa.ListArray, size: int, scale: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return np.clip(np.floor(x * scale), -LARGEST, LARGEST).astype(np.int64)


def _matrix(column: pa.Array, dtype: str, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(-1, size)


def principal_axes(vectors: DataFrame, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of all vectors and their leading principal axes; every task sends one row for each component."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if len(batch):
                x = _integers(batch.column(0), size, scale).astype(np.float64)
                x = np.column_stack([x, np.ones(len(x))])
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(total.tolist())], names=["row", "cells"])

    each = vectors.select("vector").mapInArrow(products, "row long, cells array<double>")
    sums = each.groupBy("row").agg(F.array(*[F.sum(F.get("cells", F.lit(k))) for k in range(size + 1)]).alias("cells"))
    total = np.zeros((size + 1, size + 1))
    for row, cells in sums.collect():
        total[row] = cells
    n = max(total[size, size], 1.0)
    mean = total[size, :size] / n
    _, axes = np.linalg.eigh(total[:size, :size] / n - np.outer(mean, mean))
    return mean, axes[:, ::-1][:, :AXES]


@dataclass
class Centroids:
    """Whole-number centroids and how they lie on the leading axes."""

    values: np.ndarray
    mean: np.ndarray
    axes: np.ndarray

    def on_axes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of vectors and the norm of the rest."""
        x = x - self.mean
        lead = x @ self.axes
        return lead, np.sqrt(np.maximum((x * x).sum(1) - (lead * lead).sum(1), 0))

    def nearest(self, x: np.ndarray, lead: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of each vector, the smaller number among equals, and the squared distance to it."""
        their_lead, their_rest = self.on_axes(self.values)
        bound = ((lead[:, None] - their_lead) ** 2).sum(2) + (rest[:, None] - their_rest) ** 2
        first = ((x - self.values[bound.argmin(1)]) ** 2).sum(1)
        norms = (lead * lead).sum(1) + rest * rest, (their_lead * their_lead).sum(1) + their_rest * their_rest
        rounding = 1e-9 * (norms[0][:, None] + norms[1]) + 1e-6
        row, number = np.nonzero(bound - rounding <= first[:, None])
        exact = np.full(bound.shape, np.iinfo(np.int64).max)
        exact[row, number] = ((x[row] - self.values[number]) ** 2).sum(1)
        cluster = exact.argmin(1)
        return cluster, exact[np.arange(len(x)), cluster]


def _assigned(batch: pa.RecordBatch, centroids: Centroids) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, vectors, clusters, distances) for some rows at a time; the last three columns are the stored ones."""
    size, axes = centroids.axes.shape
    for low in range(0, len(batch), ROWS):
        part = batch.slice(low, ROWS)
        x = _matrix(part.column(batch.num_columns - 3), "<i4", size).astype(np.int64)
        lead = _matrix(part.column(batch.num_columns - 2), "<f8", axes)
        yield low, x, *centroids.nearest(x, lead, part.column(batch.num_columns - 1).to_numpy())


def _sums(table: DataFrame, centroids: Centroids) -> tuple[np.ndarray, list[int], list[int]]:
    """Per cluster: componentwise sums of its vectors, their number, and their distances in all."""
    k, size = centroids.values.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 2), dtype=np.int64)
        for batch in batches:
            for _, x, cluster, distance in _assigned(batch, centroids):
                np.add.at(total, cluster, np.column_stack([x, np.ones(len(x), dtype=np.int64), distance]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(total.tolist(), pa.list_(pa.int64()))], names=["cluster", "cells"])

    each = table.select("x", "lead", "rest").mapInArrow(run, "cluster long, cells array<long>")
    rows = each.groupBy("cluster").agg(*[F.sum(F.get("cells", F.lit(c))) for c in range(size + 2)]).collect()
    total = np.zeros((k, size + 2), dtype=np.int64)
    for cluster, *cells in rows:
        total[cluster] = cells
    return total[:, :size], total[:, size].tolist(), total[:, size + 1].tolist()


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
    vector: str = "embedding", vec_id: str = "vec_id",
) -> DataFrame:
    """Per vector: its id, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    A component x becomes floor(scale * x), held within 2**27 either way.
    Vectors that are null, have another number of components than ``size``, or
    hold a null or non-finite one are left out. The first centroids are the
    vectors whose ids, after the seed and a colon, have the smallest SHA-256;
    each round moves every centroid that has vectors to their mean, rounded
    down. distance is squared; the inertias sum it over the cluster and over
    all vectors.

    Repeated rows count each time. Fewer vectors than clusters give fewer
    clusters, and an empty table gives an empty result. Other columns are not
    carried along.
    """
    values = F.col(vector)
    usable = (F.size(values) == size) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    source = vectors.where(usable).select(F.col(vec_id).alias("vec_id"), values.alias("vector"))
    mean, axes = principal_axes(source, size, scale)
    none = Centroids(np.zeros((0, size), dtype=np.int64), mean, axes)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _integers(batch.column(1), size, scale)
            lead, rest = none.on_axes(x)
            columns = [[row.tobytes() for row in m] for m in (x.astype("<i4"), lead.astype("<f8"))]
            columns = [batch.column(0), *(pa.array(c, pa.binary()) for c in columns), pa.array(rest)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "x", "lead", "rest"])

    identity = source.schema["vec_id"]
    fields = [StructField("x", BinaryType()), StructField("lead", BinaryType()), StructField("rest", DoubleType())]
    table = stored(source.mapInArrow(rotate, StructType([identity, *fields])), "vectors")

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = table.orderBy(F.sha2(name, 256), "x").limit(clusters).select("x").collect()
    now = Centroids(np.array([np.frombuffer(r.x, "<i4") for r in first], dtype=np.int64).reshape(-1, size), mean, axes)
    for _ in range(rounds):
        sums, counts, _ = _sums(table, now)
        moved = [s // n if n else old for s, n, old in zip(sums, counts, now.values)]
        now = Centroids(np.array(moved, dtype=np.int64).reshape(-1, size), mean, axes)
    *_, inertia = _sums(table, now)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in now.values.tolist()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, x, cluster, distance in _assigned(batch, now):
                columns = [
                    batch.column(0).slice(low, len(x)), pa.array(cluster.astype(np.int32)), pa.array(distance),
                    pa.array(np.array(inertia)[cluster]), pa.array(np.full(len(x), sum(inertia))), pa.array(digests).take(pa.array(cluster)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in result])

    result = StructType([
        identity, StructField("cluster", IntegerType()), StructField("distance", LongType()), StructField("cluster_inertia", LongType()),
        StructField("inertia", LongType()), StructField("centroid_sha256", StringType()),
    ])
    return table.mapInArrow(assign, result).withColumnRenamed("vec_id", vec_id)
