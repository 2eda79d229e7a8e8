"""The text operators applied to a folder of tables: each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.llm import (
    byte_bpe, decontamination, exact_dedup, lexical_search, licenses, line_dedup, near_dedup, quality_model, quality_rules,
    substring_dedup, token_counts, toxicity, vector_clusters,
)
from bondlens.llm.sampling import held_out, labelled_sample, labelled_texts
from bondlens.sources.workspace import new_run_dir

LABELLED_PER_CLASS = 8_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    sample = labelled_sample(docs, table(spark, folder, "labels"), "quality", LABELLED_PER_CLASS)
    scored = quality_model.score_quality(docs, quality_model.fit_quality(sample), keep_text=False)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel | None:
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.fit_toxicity(labelled_texts(docs, table(spark, folder, "labels"), "toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, folder), keep_text=False)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, table(spark, folder, "benchmark"), keep_text=False)
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the verdict against trusted text for every document.

    The trusted target is every document labelled as good that is not held out.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    good = table(spark, folder, "labels").where(~held_out() & (F.col("quality").cast("int") == 1)).select("doc_id")
    learnable = docs.where(~held_out()).join(good.hint("merge"), "doc_id", "left_semi")  # planned alike at every size
    target = quality_rules.gram_counts(learnable)
    ratios = quality_rules.log_ratios(target, quality_rules.gram_counts(docs))
    return quality_rules.judge(docs, ratios, keep_text=False)


def piece_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(docs, model, keep_text=False)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks, decoded="decoded", keep_text=False).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the three-line passages that occur earlier, and how many lines went."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies that every document belongs to; the one with the smallest id is kept."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return near_dedup.near_duplicate_groups(docs, similarity=85)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 100-byte strings that start earlier in the corpus, as counts and a digest."""
    cut = substring_dedup.remove_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    return lexical_search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, after three rounds with 16 centroids."""
    return vector_clusters.cluster_vectors(table(spark, folder, "embeddings"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of those with the same text, white space aside."""
    return exact_dedup.exact_duplicates(spark, f"{folder.rstrip('/')}/documents.parquet", new_run_dir(spark, "seen"))
