"""Labelled texts to learn from: all of them, or a bounded sample that a driver can hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlens.plans.sizing import broadcast_if_small


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, chosen by its id alone, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id") -> DataFrame:
    """Every learnable text with its label, as (text, label). Null labels and labels other than 0 and 1 are left out."""
    usable = labels.where(~held_out(doc_id)).select(doc_id, F.col(label).cast("int").alias("label"))
    usable = usable.where(F.col("label").isin(0, 1) & F.col(doc_id).isNotNull())
    return docs.select(doc_id, "text").join(broadcast_if_small(usable), doc_id).select("text", "label")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, doc_id: str = "doc_id") -> DataFrame:
    """At most ``per_class`` learnable texts of each label, as (text, label).

    The rows are those with the smallest hashes of their ids, so a rerun
    learns from the same ones. Null labels and labels other than 0 and 1 are
    left out. The chosen ids are few and bounded, so joining them moves no text.
    """
    usable = labels.where(~held_out(doc_id)).select(doc_id, F.col(label).cast("int").alias("label"))
    order = F.xxhash64(F.col(doc_id)), F.col(doc_id)
    chosen = [usable.where(F.col("label") == k).orderBy(*order).limit(per_class) for k in (0, 1)]
    ids = chosen[0].unionByName(chosen[1]).where(F.col(doc_id).isNotNull())
    return docs.select(doc_id, "text").join(F.broadcast(ids), doc_id).select("text", "label")
