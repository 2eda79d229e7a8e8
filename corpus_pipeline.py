"""Corpus preparation in five steps, each applied to what the one before it kept.

Toxic documents go first, then repeated passages of lines, near-copies and
passages of benchmarks; the last step encodes what is left for training.

``run`` applies the steps to the table of documents in a folder. Each step
takes (spark, docs, folder) and its result is written as Parquet before the
next one reads it, so a lost executor costs no more than one step. An empty
table stays empty, and null texts count as empty ones, which no step removes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.llm import byte_bpe, decontamination, line_dedup, near_dedup
from bondlens.llm.arrays import unused_name
from bondlens.llm.queries import table, toxicity_model
from bondlens.llm.toxicity import score_toxicity
from bondlens.plans.sizing import broadcast_if_small
from bondlens.sources.workspace import new_run_dir, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject.

    Equal texts get equal verdicts, so the rejected ones are known by two hashes
    (96 bits). No task scores texts and writes them at once, which takes much memory.
    """
    hashes = {"long_hash": F.xxhash64("text"), "short_hash": F.hash("text")}
    scored = score_toxicity(docs.select("text", *[h.alias(c) for c, h in hashes.items()]), toxicity_model(spark, folder), keep_text=False)
    rejected = broadcast_if_small(stored(scored.where("predicted = 1").select(*hashes).distinct(), "toxic"))
    names = [unused_name(docs, c) for c in hashes]
    hashed = docs.withColumns(dict(zip(names, hashes.values())))
    return hashed.join(rejected.toDF(*names), names, "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the three-line passages that occur earlier; n_chars follows the text."""
    return line_dedup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies: the smallest id, one without id only if no other has one.

    Rows that repeat both id and text are one document. Ids alone don't tell
    rows apart, so the groups are made over ids and hashes of the texts.
    """
    key = unused_name(docs, "key")
    whole = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("copy"))
    keyed = docs.withColumn(key, whole)
    groups = near_dedup.near_duplicate_groups(keyed.select(key, "text"), doc_id=key)
    kept = groups.where("kept").select(F.col("doc_id").alias(key))
    return keyed.dropDuplicates([key]).join(kept, key, "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = decontamination.find_passages(docs, table(spark, folder, "benchmark"))
    return found.where(F.size("hit_words") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    docs = docs.select("doc_id", "lang", "source", digest.alias("digest"), "text")
    same = F.sha2("decoded", 256) == F.col("digest")
    return byte_bpe.encode(docs, ranks, decoded="decoded", keep_text=False).select(
        "doc_id", "lang", "source", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"), same.alias("round_trip")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to the documents in a folder and return the encoded ones that are left."""
    out, docs = new_run_dir(spark, "corpus"), table(spark, folder, "documents")
    for k, (_, step) in enumerate(STAGES):
        step(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
