"""Toxicity classifier: a small convolutional network over hashed word embeddings.

Words are found by their hash, never by a dictionary of strings. A word that
was rare in training shares the embedding of words that begin alike, so a
known stem with an unseen ending still counts. Filters over one, two and three
words slide along the whole text, and the strongest response of each filter
anywhere in it decides. The network is trained on all labelled texts: each task
trains on its own, and what they learned is averaged after every round.

Thresholds are calibrated by language. The language is guessed from the text's
own function words; a score of 0.5 is the threshold of that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, StructField

from bondlens.llm.arrays import LOWER, Texts, byte_class, mix, prefix_hashes, span_hashes, text_slices, with_text_columns
from bondlens.sources.workspace import stored

WORD = byte_class("abcdefghijklmnopqrstuvwxyz0123456789") | (np.arange(256) >= 128)
WIDTHS = (1, 2, 3)
PAD = max(WIDTHS) - 1
STEM_BYTES = 4
STEM_SALT = np.uint64(0x5354454D)
VOCABULARY_BITS = 18
SHARD_TEXTS = 8_000  # texts that one task trains on
JUDGED_TEXTS = 500  # texts that a task judges at a time to find the thresholds

# Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the of and to in is that for was with on are as this by from",
    "de": "der die und den von zu das mit ist des auf für nicht ein dem im",
    "fr": "le la les et des est une du que dans qui par pour au sur avec",
    "es": "el los las de que y en un por con una su para es al lo del se",
}
LANGUAGES = tuple(FUNCTION_WORDS)


def word_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of lower-cased words and of their first letters, and offsets of the texts in them."""
    data = LOWER[texts.data]
    lowered = Texts(data, texts.offsets)
    starts, ends = lowered.runs(WORD)
    prefix = prefix_hashes(data)
    stems = mix(span_hashes(prefix, starts, np.minimum(ends, starts + STEM_BYTES)) ^ STEM_SALT)
    return span_hashes(prefix, starts, ends), stems, texts.per_text(starts)


def _language_keys() -> tuple[np.ndarray, np.ndarray]:
    words = [(w, k) for k, ws in enumerate(FUNCTION_WORDS.values()) for w in ws.split()]
    data = [w.encode() for w, _ in words]
    texts = Texts(np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum([0, *map(len, data)]))
    keys = word_keys(texts)[0]
    order = np.argsort(keys, kind="stable")
    return keys[order], np.array([k for _, k in words])[order]


LANGUAGE_KEYS, LANGUAGE_OF = _language_keys()


def languages(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text the language with most function words in it; the first one if there are none."""
    left = np.searchsorted(LANGUAGE_KEYS, words)
    right = np.searchsorted(LANGUAGE_KEYS, words, side="right")
    votes = np.zeros((len(bounds) - 1, len(LANGUAGES)))
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for step in range(int((right - left).max(initial=0))):  # a word can belong to more than one language
        hit = np.flatnonzero(left + step < right)
        np.add.at(votes, (owner[hit], LANGUAGE_OF[left[hit] + step]), 1)
    return votes.argmax(1)


@dataclass
class Vocabulary:
    """Open table from a key's low bits to a row, with its high bits to tell strangers. Row 0: unknown."""

    tags: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, bits: int = VOCABULARY_BITS) -> tuple[Vocabulary, np.ndarray]:
        """Keys come by importance; one whose slot is taken is left out. Also returns which keys got a row."""
        slots = (keys & np.uint64((1 << bits) - 1)).astype(np.int64)
        _, first = np.unique(slots, return_index=True)
        first.sort()
        tags, rows = np.zeros(1 << bits, dtype=np.uint32), np.zeros(1 << bits, dtype=np.int32)
        tags[slots[first]] = (keys[first] >> np.uint64(32)).astype(np.uint32)
        rows[slots[first]] = np.arange(1, len(first) + 1)
        return cls(tags, rows), first

    def find(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys & np.uint64(len(self.rows) - 1)).astype(np.int64)
        return np.where(self.tags[slots] == (keys >> np.uint64(32)).astype(np.uint32), self.rows[slots], 0)

    def tokens(self, words: np.ndarray, stems: np.ndarray) -> np.ndarray:
        """Rows of known words, else of known stems."""
        rows = self.find(words)
        rare = np.flatnonzero(rows == 0)
        rows[rare] = self.find(stems[rare])
        return rows


def padded(rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' rows with unknown words behind each text, so that no filter reaches into the next one."""
    n = len(bounds) - 1
    out = np.zeros(len(rows) + PAD * n, dtype=np.int64)
    out[np.arange(len(rows)) + PAD * np.repeat(np.arange(n), np.diff(bounds))] = rows
    return out, bounds + PAD * np.arange(n + 1)


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    taps: list[np.ndarray]  # one table for each width and word of a filter: what a word adds to each filter
    bias: np.ndarray
    out: np.ndarray
    base: float
    shift: np.ndarray  # log-odds at the threshold, by language

    def logits(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        tokens, at = padded(rows, bounds)
        if not len(tokens):
            return np.full(len(bounds) - 1, self.base)
        pooled, tap = [], 0
        for width in WIDTHS:
            response = self.taps[tap][tokens]
            for k in range(1, width):
                response[: len(tokens) - k] += self.taps[tap + k][tokens[k:]]
            tap += width
            for p in range(1, PAD + 1):  # filters that begin behind a text see the next one
                response[at[1:] - p] = -np.inf
            best = np.maximum.reduceat(response, at[:-1], axis=0)
            pooled.append(best)
        strongest = np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0)
        return strongest @ self.out + self.base

    def score(self, texts: Texts) -> np.ndarray:
        words, stems, bounds = word_keys(texts)
        logit = self.logits(self.vocabulary.tokens(words, stems), bounds) - self.shift[languages(words, bounds)]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class Network:
    """What is trained: word embeddings and filters, each followed by its sums of squared gradients."""

    embed: np.ndarray
    weight: np.ndarray  # for each width and word of a filter, a matrix from embedding to filters
    rest: np.ndarray  # for each filter its bias and its say in the score; last the base of the score
    squares: tuple[np.ndarray, np.ndarray, np.ndarray]

    @classmethod
    def begin(cls, odds: np.ndarray, dims: int, filters: int, seed: int) -> Network:
        """The first coordinate of an embedding begins as the word's log-odds, the rest at random."""
        rng, total = np.random.default_rng(seed), filters * len(WIDTHS)
        embed, weight = rng.normal(0, 0.1, (len(odds) + 1, dims)), rng.normal(0, 0.1, (sum(WIDTHS), dims, filters))
        embed[1:, 0], embed[0] = odds / 2, 0
        weight[:, 0] += 0.5
        rest = np.concatenate([np.full(total, -0.5), np.full(total, 1 / total), [-1.0]])
        return cls(embed, weight, rest, tuple(np.full_like(p, 1e-3) for p in (embed, weight, rest)))

    def rows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The given words' embeddings and all filters as numbered rows of equal length."""
        dense = np.concatenate([p.ravel() for p in (self.weight, self.rest, *self.squares[1:])])
        width = 2 * self.embed.shape[1]
        dense = np.pad(dense, (0, -len(dense) % width)).reshape(-1, width)
        own = np.hstack([self.embed[words], self.squares[0][words]])
        return np.concatenate([words, len(self.embed) + np.arange(len(dense))]), np.concatenate([own, dense])

    def replace(self, numbers: np.ndarray, values: np.ndarray) -> None:
        """Take over rows made by ``rows``."""
        word, dims = numbers < len(self.embed), self.embed.shape[1]
        self.embed[numbers[word]], self.squares[0][numbers[word]] = values[word, :dims], values[word, dims:]
        dense, at = values[~word][np.argsort(numbers[~word])].ravel(), 0
        for p in (self.weight, self.rest, *self.squares[1:]):
            p[...] = dense[at : at + p.size].reshape(p.shape)
            at += p.size

    def learn(self, texts: list[np.ndarray], y: np.ndarray, seed: int, batch: int = 64, rate: float = 0.05) -> None:
        """Go once through texts, given as rows of the vocabulary, in random order."""
        filters = self.weight.shape[2]
        total = filters * len(WIDTHS)
        for picked in np.array_split(np.random.default_rng(seed).permutation(len(y)), max(1, len(y) // batch)):
            tokens, at = padded(np.concatenate([texts[i] for i in picked]), np.cumsum([0, *(len(texts[i]) for i in picked)]))
            used, tokens = np.unique(tokens, return_inverse=True)
            embed, bias, out, base = self.embed[used], self.rest[:total], self.rest[total:-1], self.rest[-1]
            x = embed[tokens]
            best, where, tap = np.empty((len(picked), total)), np.empty((len(picked), total), dtype=np.int64), 0
            for j, width in enumerate(WIDTHS):
                response = x @ self.weight[tap]
                for k in range(1, width):
                    response[: len(tokens) - k] += x[k:] @ self.weight[tap + k]
                tap += width
                for i, (a, b) in enumerate(zip(at, at[1:] - PAD)):
                    spot = response[a : max(b, a + 1)].argmax(0)
                    columns = slice(j * filters, (j + 1) * filters)
                    where[i, columns] = a + spot
                    best[i, columns] = response[a + spot, np.arange(filters)]
            active = np.maximum(best + bias, 0)
            error = 1 / (1 + np.exp(-np.clip(active @ out + base, -30, 30))) - y[picked]
            back = error[:, None] * out * (active > 0)
            of_embed, of_weight, tap = np.zeros_like(embed), np.zeros_like(self.weight), 0
            for j, width in enumerate(WIDTHS):
                for f in range(filters):
                    c = j * filters + f
                    for k in range(width):
                        at_k = np.minimum(where[:, c] + k, len(tokens) - 1)
                        of_weight[tap + k, :, f] += back[:, c] @ x[at_k]
                        np.add.at(of_embed, tokens[at_k], back[:, c, None] * self.weight[tap + k, :, f])
                tap += width
            of_embed[used == 0] = 0
            self.squares[0][used] += of_embed**2
            self.embed[used] -= rate * of_embed / np.sqrt(self.squares[0][used])
            of_rest = np.concatenate([back.sum(0), error @ active, [error.sum()]])
            for p, g, s in ((self.weight, of_weight, self.squares[1]), (self.rest, of_rest, self.squares[2])):
                s += g * g
                p -= rate * g / np.sqrt(s)

    def model(self, vocabulary: Vocabulary) -> ToxicityModel:
        taps, total = [np.ascontiguousarray(self.embed @ w, dtype=np.float32) for w in self.weight], len(self.rest) // 2
        return ToxicityModel(vocabulary, taps, self.rest[:total], self.rest[total:-1], float(self.rest[-1]), np.zeros(len(LANGUAGES)))


def _arrays(batch: pa.RecordBatch, column: str, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(k, dtype=dtype) for k in batch.column(column).to_pylist()]


def _word_counts(labelled: DataFrame) -> DataFrame:
    """For each word and stem of (text, label) the number of texts with it and of toxic ones among them.

    A task hashes and counts a few texts at a time in one Python process, so its
    memory doesn't grow with the texts, and their hashes are never sent back.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            label = b.column("label").to_numpy()
            for low, high, part in text_slices(b.column("text")):
                words, stems, bounds = word_keys(part)
                each = [np.unique(np.concatenate([words[i:j], stems[i:j]])) for i, j in zip(bounds, bounds[1:])]
                found, at = np.unique(np.concatenate(each), return_inverse=True)
                toxic = np.repeat(label[low:high], [len(k) for k in each])
                counts = [found.view(np.int64), np.bincount(at, minlength=len(found)), np.bincount(at, toxic, len(found)).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in counts], names=["word", "texts", "toxic"])

    counted = labelled.select("text", "label").mapInArrow(count, "word long, texts long, toxic long")
    return counted.groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))


def _telling_words(labelled: DataFrame, sizes: dict[int, int], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Words and stems of at least so many texts with how much likelier they are in toxic ones, clearest first.

    Counted over all texts. Of those that share a slot of the vocabulary only
    the clearest is fetched, so their number is bounded.
    """
    words = _word_counts(labelled)
    odds = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("texts") - F.col("toxic") + 0.5) / (sizes[0] + 1))
    known = words.where(F.col("texts") >= least).select("word", odds.alias("odds")).where("abs(odds) >= 0.7")  # the rest tells nothing
    slot = F.col("word").bitwiseAND((1 << VOCABULARY_BITS) - 1)
    best = known.groupBy(slot.alias("slot")).agg(F.max_by(F.struct("word", "odds"), F.struct(F.abs("odds"), "word")).alias("best"))
    found = best.select("best.*").toArrow()
    keys, odds = found["word"].to_numpy().view(np.uint64), found["odds"].to_numpy()
    order = np.lexsort([keys, -np.abs(odds)])
    return keys[order], odds[order]


def _train_round(texts: DataFrame, network: Network, shards: int, seed: int) -> None:
    """Each shard of the texts trains a copy of the network; what they learned is averaged.

    A word's embedding is averaged over the shards that have the word.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if rows:
            mine = [t for b in rows for t in _arrays(b, "tokens", np.int32)]
            network.learn(mine, np.concatenate([b.column("label").to_numpy() for b in rows]), seed)
            numbers, values = network.rows(np.unique(np.concatenate(mine)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(numbers), *map(pa.array, values.T.copy())], names=names)

    names = ["number", *(f"v{k}" for k in range(2 * network.embed.shape[1]))]
    dealt = texts.repartition(shards, "copy").sortWithinPartitions("copy", "label")
    learned = dealt.mapInArrow(learn, ", ".join([f"{names[0]} long", *(f"{n} double" for n in names[1:])]))
    mean = learned.groupBy("number").agg(*[F.round(F.avg(n), 9).alias(n) for n in names[1:]]).toArrow()
    network.replace(mean["number"].to_numpy(), np.column_stack([mean[n].to_numpy() for n in names[1:]]))


def _thresholds(texts: DataFrame, model: ToxicityModel) -> np.ndarray:
    """For each language the middle of the log-odds at which fewest of the texts set aside are misjudged.

    Log-odds are counted in steps of 0.001. A language with few toxic or few
    other texts takes the threshold of all languages.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), JUDGED_TEXTS):
                b = whole.slice(low, JUDGED_TEXTS)
                rows = _arrays(b, "tokens", np.int32)
                logit = model.logits(np.concatenate(rows), np.cumsum([0, *map(len, rows)]))
                step = np.round(np.clip(logit, -30, 30) * 1000).astype(np.int64)
                yield pa.RecordBatch.from_arrays([b.column("language"), b.column("label"), pa.array(step)], names=["language", "label", "step"])

    counts = texts.mapInArrow(judge, "language int, label int, step long").groupBy("language", "step").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("other")
    ).toArrow()
    spoken, step, toxic, other = (counts[c].to_numpy() for c in ("language", "step", "toxic", "other"))
    if not len(step):
        return np.zeros(len(LANGUAGES))

    def best(chosen: np.ndarray) -> float:
        z, at = np.unique(step[chosen] / 1000, return_inverse=True)
        bad, good = np.bincount(at, toxic[chosen]), np.bincount(at, other[chosen])
        wrong = np.concatenate([[0], np.cumsum(bad)]) + good.sum() - np.concatenate([[0], np.cumsum(good)])
        cuts = np.concatenate([[z[0] - 1], (z[1:] + z[:-1]) / 2, [z[-1] + 1]])
        fewest = np.flatnonzero(wrong == wrong.min())
        return float((cuts[fewest[0]] + cuts[fewest[-1]]) / 2)

    overall, each = best(np.full(len(step), True)), [spoken == k for k in range(len(LANGUAGES))]
    return np.array([best(m) if min(toxic[m].sum(), other[m].sum()) >= 20 else overall for m in each])


def fit_toxicity(
    labelled: DataFrame, least: int = 5, dims: int = 8, filters: int = 8, epochs: int = 4, seed: int = 7
) -> ToxicityModel | None:
    """Train on every row of (text, label), with labels 0 or 1; None without both labels.

    Copies of a text count once. Every fifth text is set aside to calibrate the
    thresholds. Texts stay on the executors; the driver holds only the network.
    """
    once = labelled.groupBy(F.xxhash64("text").alias("copy"), "label").agg(F.first("text").alias("text"))
    aside = F.pmod("copy", F.lit(5)) == 4
    sizes = {r.label: r["count"] for r in once.where(~aside).groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None

    keys, odds = _telling_words(once.where(~aside), sizes, least)
    vocabulary, placed = Vocabulary.of(keys, VOCABULARY_BITS)

    def tokens(texts: Texts) -> list[pa.Array]:
        words, stems, bounds = word_keys(texts)
        rows = vocabulary.tokens(words, stems).astype(np.int32)
        return [pa.array([rows[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()), pa.array(languages(words, bounds).astype(np.int32))]

    fields = [StructField("tokens", BinaryType()), StructField("language", IntegerType())]
    known = stored(with_text_columns(once, "text", fields, tokens, keep_text=False), "toxicity")
    network = Network.begin(odds[placed], dims, filters, seed)
    for k in range(epochs):
        _train_round(known.where(~aside), network, -(-sum(sizes.values()) // SHARD_TEXTS), seed + k)
    model = network.model(vocabulary)
    model.shift = _thresholds(known.where(aside), model)
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, text: str = "text", keep_text: bool = True
) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from 0.5 on) to every row.

    Null and empty texts get the score of a text without known words. With no
    model, because nothing toxic is labelled, every score is 0. Repeated rows
    get equal scores. Columns named score or predicted are replaced.
    """

    def run(texts: Texts) -> list[np.ndarray]:
        score = model.score(texts) if model else np.zeros(len(texts))
        return [score, (score >= 0.5).astype(np.int32)]

    fields = [StructField("score", DoubleType()), StructField("predicted", IntegerType())]
    return with_text_columns(docs, text, fields, run, keep_text)
