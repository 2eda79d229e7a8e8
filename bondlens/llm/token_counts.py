"""Token counts of whole texts under a SentencePiece model, with huge texts encoded in overlapping chunks.

The library encodes a text in one go, and its memory and time grow with the
text. A huge text is therefore encoded chunk by chunk. Neighbouring chunks
overlap, and their token sequences are spliced inside the overlap at a
boundary that both have and that is proven stable: no entry of the vocabulary
holds the two characters around it side by side, so no merge can ever cross
it, and what stands on one side cannot change the other. Where an overlap has
no such boundary it is widened, at worst until the chunks are one.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField
from sentencepiece import SentencePieceProcessor

from bondlens.llm.arrays import Texts, with_text_columns

SPACE = "▁"  # how the vocabulary writes a space
HUGE = 50_000
CHUNK = 20_000
OVERLAP = 200


class Counter:
    """Counts tokens with one model; ``huge``, ``chunk`` and ``overlap`` are in characters."""

    def __init__(self, model: bytes, huge: int = HUGE, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.encoder = SentencePieceProcessor(model_proto=model)
        pieces = (self.encoder.id_to_piece(i) for i in range(self.encoder.vocab_size()))
        self.inner = {p[k : k + 2] for p in pieces for k in range(len(p) - 1)}
        self.huge, self.chunk, self.overlap = huge, chunk, overlap

    def count(self, texts: list[str]) -> list[int]:
        out = [0] * len(texts)
        short = [i for i, t in enumerate(texts) if len(t) <= self.huge]
        for i, ids in zip(short, self.encoder.encode([texts[i] for i in short], num_threads=1) if short else ()):
            out[i] = len(ids)
        for i, text in enumerate(texts):
            if len(text) > self.huge:
                out[i] = self.spliced(text)
        return out

    def boundaries(self, text: str, at: int) -> dict[int, int]:
        """Offsets in the whole text where a token of the chunk ends, and how many tokens end by there."""
        surfaces = [p.surface for p in self.encoder.encode(text, return_type="proto").pieces]
        # Of the tokens for the bytes of one character, only the last has a surface.
        return {at + end: k for k, (end, s) in enumerate(zip(accumulate(map(len, surfaces)), surfaces), 1) if s}

    def stable(self, text: str, at: int) -> bool:
        pair = text[at - 1 : at + 1]
        return pair.replace(" ", SPACE) not in self.inner and self.encoder.normalize(pair).endswith(pair.replace(" ", SPACE))

    def spliced(self, text: str) -> int:
        """Tokens of a text encoded in chunks. From ``start`` on nothing is counted yet."""
        total, start, low, chunk = 0, 0, 0, self.chunk
        here = self.boundaries(text[:chunk], 0)
        before = 0  # tokens of this chunk that end by start
        while low + chunk < len(text):
            high, overlap, joined = low + chunk, self.overlap, None
            while joined is None and overlap < chunk:
                following = max(start, high - overlap)
                there = self.boundaries(text[following : following + chunk], following)
                common = (p for p in range(high - 1, max(following, start), -1) if p in here and p in there)
                joined = next((p for p in common if self.stable(text, p)), None)
                overlap *= 2
            if joined is None:  # no boundary in the whole chunk: take a longer one
                chunk *= 2
                here = self.boundaries(text[low : low + chunk], low)
                before = here.get(start, 0)
                continue
            total += here[joined] - before
            start, low, here, before = joined, following, there, there[joined]
        return total + max(here.values(), default=0) - before


@lru_cache(maxsize=2)
def _counter(model: bytes) -> Counter:
    return Counter(model)


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", limit: int = 4096, keep_text: bool = True) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    Begin and end tokens are not counted. Null and empty texts have none.
    ``model_path`` is read once, where the job is started. Columns of these
    names are replaced.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def run(texts: Texts) -> list[np.ndarray]:
        column = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(texts.offsets), pa.py_buffer(texts.data))
        tokens = np.array(_counter(model).count(column.to_pylist()), dtype=np.int64)
        return [np.diff(texts.offsets), tokens, tokens > limit]

    fields = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())]
    return with_text_columns(docs, text, fields, run, keep_text)
