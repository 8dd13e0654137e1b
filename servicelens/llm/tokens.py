"""Token counts of whole texts, with huge documents encoded in pieces.

A huge document is encoded in overlapping chunks. Neighbouring chunks are
spliced in their overlap at a place where both tokenisations have a token
boundary that is proven stable: no vocabulary piece holds the two characters
around it side by side, so no merge can ever cross it and what lies on either
side is encoded as in the whole text. If an overlap has no such place, it is
widened and the next chunk is encoded again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

# Documents with more characters are encoded in chunks of this length.
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
_SPACE = "▁"


class Encoder:
    """A SentencePiece model that rewrites no characters but the space."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.joined = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}

    def count(self, texts: list[str], chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[int]:
        """Tokens of each text, without begin or end tokens."""
        short = [t if len(t) <= chunk else "" for t in texts]
        counts = [len(ids) for ids in self.model.encode(short, num_threads=1)]
        return [n if len(t) <= chunk else self._spliced(t, chunk, overlap) for n, t in zip(counts, texts)]

    def _starts(self, text: str, base: int) -> np.ndarray:
        """Where each token of ``text`` starts, in characters from ``base``."""
        pieces = self.model.encode(text, return_type="proto").pieces
        first_bytes = np.flatnonzero((np.frombuffer(text.encode(), dtype=np.uint8) & 0xC0) != 0x80)
        return base + np.searchsorted(first_bytes, [p.begin for p in pieces])

    def _stable(self, text: str, at: int) -> bool:
        return text[at - 1:at + 1].replace(" ", _SPACE) not in self.joined

    def _spliced(self, text: str, chunk: int, overlap: int) -> int:
        total, begin, splice = 0, 0, 0
        starts = self._starts(text[:chunk], 0)
        end = chunk
        while end < len(text):
            wide, place = overlap, None
            while place is None and wide < end - splice:
                begin = end - wide
                following = self._starts(text[begin:begin + chunk + wide], begin)
                common = np.intersect1d(starts, following)
                place = next((int(p) for p in common if begin < p < end and self._stable(text, int(p))), None)
                wide *= 4
            if place is None:
                # Nothing since the last splice is proven: encode on from there.
                # The character before it takes up the prefix that the model
                # puts before every text.
                end, begin = min(len(text), splice + 2 * (end - splice)), max(0, splice - 1)
                starts = self._starts(text[begin:end], begin)
                continue
            total += int(((starts >= splice) & (starts < place)).sum())
            end = min(len(text), begin + chunk + (wide // 4))
            splice, starts = place, following
        return total + int((starts >= splice).sum())


@cache
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def token_counts(docs: DataFrame, model: str | None = None, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) of every row of ``docs``.

    ``model`` is the path of a SentencePiece model, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names; the file
    is read once and sent to the tasks. A null text counts as empty. Nothing
    is shuffled, and only the ids and counts leave a task.
    """
    content = Path(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                counts = encoder.count(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
