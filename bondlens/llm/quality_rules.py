"""Quality rules: counts that expose broken texts, then a likelihood ratio against a trusted target.

After plain rules on length and repetition, each text is judged by its byte
n-grams. Two multinomials over hashed n-grams are counted, one over a trusted
target set and one over the whole raw corpus. A text's verdict is the mean log
ratio of its n-grams under the two: text that looks like the target lies above
zero, markup debris and shouting far below. The threshold is fixed, so every
document gets the same verdict in every run; nothing is sampled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from bondlens.llm.arrays import (
    BLANKS, Texts, byte_class, covered, prefix_hashes, repeats, span_hashes, text_slices, windows, with_text_columns,
)

N_GRAM = 4
BUCKET_BITS = 14
SYMBOLS = byte_class("#*$%&|<>")
NEWLINE = byte_class("\n")
CONTINUATION = (np.arange(256) & 0xC0) == 0x80


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams at every byte, and which of them lie within one text."""
    data = texts.data.astype(np.uint32)
    n = max(0, len(data) - N_GRAM + 1)
    packed = np.zeros(n, dtype=np.uint32)
    for k in range(N_GRAM):
        packed = (packed << np.uint32(8)) | data[k : k + n]
    whole = np.ones(n, dtype=bool)
    for k in range(1, N_GRAM):
        at = texts.offsets[1:-1] - k
        whole[at[(at >= 0) & (at < n)]] = False
    return (packed * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS), whole


def gram_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """N-grams by bucket over whole texts. Each task sends at most one row for a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for _, _, texts in text_slices(batch.column(0)):
                buckets, whole = grams(texts)
                total += np.bincount(buckets[whole], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    each = docs.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long")
    rows = each.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(1 << BUCKET_BITS)
    out[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"]
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability for each bucket.

    The raw counts stand behind both with the weight of a thousandth of the
    target, so a bucket that neither set has says nothing.
    """
    base = (raw + 1) / (raw + 1).sum()
    weight = max(target.sum() / 1000, 1.0)
    return np.log((target + weight * base) / (target.sum() + weight)) - np.log(base)


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Words and the four signs of broken text; see ``judge`` for their meaning."""
    n = len(texts)
    starts, ends = texts.runs(~BLANKS)
    prefix = prefix_hashes(texts.data)
    bounds = texts.per_text(starts)
    owner = np.repeat(np.arange(n), np.diff(bounds))

    line_starts, line_ends = texts.runs(~NEWLINE)
    first_word = np.searchsorted(starts, line_starts)
    spoken = first_word < np.searchsorted(starts, line_ends)
    line_owner = np.repeat(np.arange(n), np.diff(texts.per_text(line_starts)))[spoken]
    _, again = repeats(span_hashes(prefix, line_starts[spoken], line_ends[spoken]), line_owner)

    runs, at = windows(span_hashes(prefix, starts, ends), bounds, 8)
    shared, _ = repeats(runs, owner[at])
    repeated = covered(at[shared], 8, len(starts))
    return {
        "n_words": np.diff(bounds),
        "word_chars": texts.total(~(BLANKS | CONTINUATION)[texts.data]),
        "n_symbols": texts.total(SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(line_owner, again, minlength=n).astype(np.int64),
        "n_repeat_words": np.bincount(owner, repeated, minlength=n).astype(np.int64),
    }


def judge(
    docs: DataFrame, ratios: np.ndarray, text: str = "text", least_words: int = 20, most_repeated: int = 30,
    threshold: float = -0.4, keep_text: bool = True,
) -> DataFrame:
    """Add the counts and the verdict to every row.

    n_words: runs of anything but white space; word_chars: characters in them;
    n_symbols: characters common in markup; n_dup_lines: lines with a word that
    equal an earlier line; n_repeat_words: words inside runs of eight that
    occur twice or more in the text. base_failed: too few words, or more than
    ``most_repeated`` percent of them repeated. log_ratio: mean log ratio of
    the text's n-grams, 0 for a text too short to have one. kept: not
    base_failed and log_ratio at or above the threshold.

    A null or empty text has no words and fails. Columns of these names are replaced.
    """

    def run(texts: Texts) -> list[np.ndarray]:
        counts = text_counts(texts)
        buckets, whole = grams(texts)
        value = np.zeros(len(texts.data))
        value[: len(whole)] = ratios[buckets] * whole
        sums = np.concatenate([[0], np.cumsum(value)])
        size = np.maximum(np.diff(texts.offsets) - N_GRAM + 1, 1)
        ratio = (sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]) / size
        failed = (counts["n_words"] < least_words) | (100 * counts["n_repeat_words"] > most_repeated * counts["n_words"])
        return [*counts.values(), failed, ratio, ~failed & (ratio >= threshold)]

    fields = [StructField(c, LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    fields += [StructField("base_failed", BooleanType()), StructField("log_ratio", DoubleType()), StructField("kept", BooleanType())]
    return with_text_columns(docs, text, fields, run, keep_text)
