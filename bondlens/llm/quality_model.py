"""Quality classifier: an additive model of text measures with a few pairwise interactions.

Every measure of a text (share of symbols, repeated lines, mean word length,
...) is cut into bins. Training boosts shallow trees in turns, one measure at a
time, and adds what each tree says to that measure's lookup table; afterwards
the pairs of measures that explain most of what is left get two-way tables.
A score is then the sum of one table entry per measure and per pair, and each
entry can be read as the effect of that measure on the odds.

Training uses a bounded sample of labelled texts on the driver. Scoring reads
every text in full, in one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructField

from bondlens.llm.arrays import (
    BLANKS, LOWER, Texts, byte_class, prefix_hashes, repeats, span_hashes, windows, with_text_columns,
)

SYMBOLS = byte_class("#*$%&|<>{}[]\\^~=_@+")
MARKS = byte_class("!?.,;:")
SHOUTS = byte_class("!?")
UPPER = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = UPPER | byte_class("abcdefghijklmnopqrstuvwxyz")
DIGITS = byte_class("0123456789")
NEWLINE = byte_class("\n")

MEASURES = (
    "log_words", "word_bytes", "longest_word", "symbols", "marks", "shouts", "upper", "digits", "other_bytes",
    "words_per_line", "repeated_lines", "repeated_windows", "distinct_words", "log_bytes",
)


def measures(texts: Texts) -> np.ndarray:
    """One row of MEASURES for each text; a text without words is all zeros but for its length."""
    n = len(texts)
    size = np.diff(texts.offsets)
    starts, ends = texts.runs(~BLANKS)
    prefix = prefix_hashes(LOWER[texts.data])
    words = span_hashes(prefix, starts, ends)
    bounds = texts.per_text(starts)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    n_words = np.diff(bounds)
    lengths = ends - starts
    longest = np.zeros(n)
    np.maximum.at(longest, owner, lengths)

    line_starts, line_ends = texts.runs(~NEWLINE)
    line_owner = np.repeat(np.arange(n), np.diff(texts.per_text(line_starts)))
    _, line_again = repeats(span_hashes(prefix, line_starts, line_ends), line_owner)
    again_bytes = np.bincount(line_owner, (line_ends - line_starts) * line_again, minlength=n)

    _, word_again = repeats(words, owner)
    runs, at = windows(words, bounds, 8)
    _, run_again = repeats(runs, owner[at])

    share = lambda part, whole: part / np.maximum(whole, 1)
    count = lambda wanted: texts.total(wanted[texts.data])
    letters = count(LETTERS)
    known = LETTERS | DIGITS | SYMBOLS | MARKS | BLANKS
    return np.column_stack([
        np.log1p(n_words), share(np.bincount(owner, lengths, minlength=n), n_words), longest,
        share(count(SYMBOLS), size), share(count(MARKS), size), share(count(SHOUTS), size),
        share(count(UPPER), letters), share(count(DIGITS), size), share(count(~known), size),
        share(n_words, np.bincount(line_owner, minlength=n)), share(again_bytes, size),
        share(np.bincount(owner[at], run_again, minlength=n), n_words),
        share(n_words - np.bincount(owner, word_again, minlength=n), n_words), np.log1p(size),
    ])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, smooth: float) -> np.ndarray:
    """Newton steps of a tree with a few leaves over ordered bins, as one value per bin."""
    cuts = [0, len(gradient)]
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + smooth)
    for _ in range(leaves - 1):
        best = (1e-9, 0)
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gains = gain(a, at) + gain(at, b) - gain(a, b)
                k = int(np.argmax(gains))
                best = max(best, (float(gains[k]), int(at[k])))
        if not best[1]:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + smooth)
    return out


def _quadrants(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[float, np.ndarray]:
    """The best pair of cuts through a two-way table: its gain and one step for each quadrant."""
    g = np.pad(gradient.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    h = np.pad(weight.cumsum(0).cumsum(1), ((1, 0), (1, 0)))

    def parts(t: np.ndarray) -> list[np.ndarray]:
        low, left, top, all_ = t[1:-1, 1:-1], t[1:-1, -1:], t[-1:, 1:-1], t[-1, -1]
        return [low, left - low, top - low, all_ - left - top + low]

    if min(gradient.shape) < 2:
        return 0.0, np.zeros_like(gradient)
    steps = [(a, b + smooth) for a, b in zip(parts(g), parts(h))]
    gains = sum(a * a / b for a, b in steps)
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    out = np.empty_like(gradient)
    value = [float(a[i, j] / b[i, j]) for a, b in steps]
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = value
    return float(gains[i, j] - g[-1, -1] ** 2 / (h[-1, -1] + smooth)), out


@dataclass
class AdditiveModel:
    """Lookup tables by measure and by pair of measures; their sum is the log-odds of label 1."""

    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    base: float = 0.0

    @classmethod
    def fit(
        cls, x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, pair_rounds: int = 50,
        n_pairs: int = 8, rate: float = 0.1, smooth: float = 2.0,
    ) -> AdditiveModel:
        """Learn from rows of measures and labels 0 or 1. Without both labels, every score is the share of ones."""
        if not len(y) or y.min() == y.max():
            return cls(base=0.0 if not len(y) else 4.0 * (2 * float(y[0]) - 1))
        share = y.mean()
        model = cls(base=float(np.log(share / (1 - share))))
        model.edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        codes = model.codes(x)
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        logit = np.full(len(y), model.base)
        for _ in range(rounds):
            for f, table in enumerate(model.tables):
                p = _sigmoid(logit)
                c = codes[f]
                step = rate * _tree(
                    np.bincount(c, y - p, len(table)), np.bincount(c, p * (1 - p), len(table)), 3, smooth
                )
                table += step
                logit += step[c]

        def two_way(i: int, j: int) -> tuple[float, np.ndarray, np.ndarray]:
            p, shape = _sigmoid(logit), (len(model.tables[i]), len(model.tables[j]))
            cell = codes[i] * shape[1] + codes[j]
            sums = [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (y - p, p * (1 - p))]
            return *_quadrants(*sums, smooth), cell

        gains = {pair: two_way(*pair)[0] for pair in combinations(range(x.shape[1]), 2)}
        for pair in sorted(gains, key=gains.get, reverse=True)[:n_pairs]:
            model.pairs[pair] = np.zeros([len(model.tables[k]) for k in pair])
        for _ in range(pair_rounds):
            for pair, table in model.pairs.items():
                _, step, cell = two_way(*pair)
                table += rate * step
                logit += rate * step.ravel()[cell]
        return model

    def codes(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, c, side="right") for e, c in zip(self.edges, x.T)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        codes = self.codes(x)
        logit = np.full(len(x), self.base)
        for table, c in zip(self.tables, codes):
            logit += table[c]
        for (i, j), table in self.pairs.items():
            logit += table[codes[i], codes[j]]
        return _sigmoid(logit)


def fit_quality(sample: DataFrame) -> AdditiveModel:
    """Fit the model to a bounded DataFrame of (text, label); only measures reach the driver."""
    fields = [StructField(m, DoubleType()) for m in MEASURES]
    rows = with_text_columns(sample, "text", fields, lambda t: list(measures(t).T), keep_text=False).toPandas()
    rows = rows.sort_values(list(rows.columns))  # the same model whatever the order of partitions
    return AdditiveModel.fit(rows[list(MEASURES)].to_numpy(), rows["label"].to_numpy(dtype=float))


def score_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text", threshold: float = 0.3, keep_text: bool = True
) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better text) and ``predicted`` (1 from the threshold on) to every row.

    Null and empty texts are scored like any text of length zero. Repeated
    rows get equal scores. Columns named score or predicted are replaced.
    """

    def run(texts: Texts) -> list[np.ndarray]:
        score = model.score(measures(texts))
        return [score, (score >= threshold).astype(np.int32)]

    fields = [StructField("score", DoubleType()), StructField("predicted", IntegerType())]
    return with_text_columns(docs, text, fields, run, keep_text)
