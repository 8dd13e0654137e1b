"""Quality of texts by logistic regression on hashed word n-grams.

Words are runs of letters, digits or other signs. Their n-grams, and those of
their shapes (kind, case, whether the word repeats the one before), are hashed
to a fixed number of weights, so that junk shows even in unknown words. The
weights are trained by follow-the-regularised-leader updates, one labelled
text after the other: rare n-grams learn fast, useless ones stay exactly zero.
Labelled texts are dealt into shards that are trained side by side, and their
mean weights are the model. A score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import LETTERS, Slice, mix, prefix_hashes, slices, span_hashes

# Weights, and the longest n-gram.
BUCKETS = 1 << 18
LONGEST = 3
# Updates: step size, its start, and the penalties on size and square.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
PASSES = 4
# Labelled texts that the model is fitted on at most (about), and how many of
# them are trained one after the other.
MOST_LABELS = 20_000
SHARD_ROWS = 5_000

_KIND = np.full(256, 3, dtype=np.uint8)
_KIND[LETTERS] = 1
_KIND[48:58] = 2
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_UPPER = np.zeros(256, dtype=np.int64)
_UPPER[65:91] = 1


def _word_hashes(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, shape and document of each word of a slice."""
    kind = _KIND[part.data]
    new = np.ones(len(kind) + 1, dtype=bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[part.bounds] = True
    edge = np.flatnonzero(new)
    start, end = edge[:-1], edge[1:]
    said = kind[start] > 0 if len(start) else np.empty(0, dtype=bool)
    start, end = start[said], end[said]
    hashed = span_hashes(prefix_hashes(part.data), start, end)
    doc = np.searchsorted(part.bounds, start, side="right") - 1
    capitals = np.concatenate([[0], np.cumsum(_UPPER[part.data])])
    capitals = capitals[end] - capitals[start]
    again = np.zeros(len(start), dtype=np.int64)
    for back in (1, 2):
        again[back:] |= (hashed[back:] == hashed[:-back]) & (kind[start][back:] == 1)
    shape = kind[start] + 4 * np.minimum(capitals, 2) + 12 * again
    return hashed, mix(shape.astype(np.uint64) + np.uint64(77)), doc


def features(part: Slice, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights that each document of a slice uses, how much, and the bounds of
    each document in both. The squares of a document's values add up to 1."""
    hashed, shape, doc = _word_hashes(part)
    n = len(part.bounds) - 1
    cells = [np.arange(n) * buckets]
    for stream in (hashed, shape):
        total = np.zeros(len(stream), dtype=np.uint64)
        for k in range(LONGEST):
            total = mix(total[:len(stream) - k] + stream[k:] + np.uint64(k))
            at = np.flatnonzero(doc[:len(total)] == doc[k:])
            cells.append(doc[at] * buckets + (total[at] % np.uint64(buckets)).astype(np.int64))
    cell, count = np.unique(np.concatenate(cells), return_counts=True)
    owner, value = cell // buckets, np.sqrt(count)
    value /= np.sqrt(np.bincount(owner, weights=count, minlength=n))[owner]
    return (cell % buckets).astype(np.int32), value.astype(np.float32), np.searchsorted(owner, np.arange(n + 1))


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class Leader:
    """Follow-the-regularised-leader state of all weights."""

    def __init__(self, buckets: int):
        self.sums = np.zeros(buckets)
        self.squares = np.zeros(buckets)

    def weights(self, at=slice(None)) -> np.ndarray:
        pull = self.sums[at]
        rate = (BETA + np.sqrt(self.squares[at])) / ALPHA + L2
        return -np.sign(pull) * np.maximum(np.abs(pull) - L1, 0) / rate

    def learn(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        weight = self.weights(at)
        slope = (_probability(weight @ value) - label) * value
        squares = self.squares[at]
        self.squares[at] = squares + slope ** 2
        self.sums[at] += slope - (np.sqrt(squares + slope ** 2) - np.sqrt(squares)) / ALPHA * weight


def _trained(group: pa.Table) -> pa.Table:
    """Weights learned from one shard's texts, in the order of ``turn``."""
    group = group.sort_by("turn").combine_chunks()
    texts: list = []
    for part in slices(group["text"].combine_chunks()):
        at, value, bounds = features(part)
        texts += [(at[a:b], value[a:b]) for a, b in zip(bounds, bounds[1:])]
    leader = Leader(BUCKETS)
    for _ in range(PASSES):
        for (at, value), label in zip(texts, group["label"].to_pylist()):
            leader.learn(at, value, label)
    weights = leader.weights()
    used = np.flatnonzero(weights)
    return pa.table({"bucket": used.astype(np.int32), "weight": weights[used]})


def trained(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELS) -> np.ndarray:
    """Weights fitted on ``labels`` (``doc_id``, ``label`` 0 or 1) of ``docs``.

    Of more than ``most`` labels about that many are used, chosen by a hash of
    their ids; this bounds the texts that are moved. Null labels and ids and
    labels without a document don't count. Without labels all weights are 0.
    """
    known = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").selectExpr(
        "doc_id", "CAST(label AS int) AS label", "xxhash64(doc_id, 11) AS turn")
    n = known.count()
    chosen = known.where(f"pmod(turn, {max(n, most)}) < {most}")
    shards = -(-min(n, most) // SHARD_ROWS) or 1
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .selectExpr("text", "label", "turn", f"CAST(pmod(xxhash64(turn), {shards}) AS int) AS shard")
             .groupBy("shard").applyInArrow(_trained, "bucket int, weight double")
             .groupBy("bucket").agg((F.sum("weight") / shards).alias("weight")))
    weights = np.zeros(BUCKETS, dtype=np.float32)
    for row in found.toLocalIterator():
        weights[row.bucket] = row.weight
    return weights


def scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row of ``docs``.

    Null and empty texts share one score, which rests on the overall share of
    the labels. Repeated rows are scored each time; other columns are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                at, value, bounds = features(part)
                score = _probability(np.add.reduceat(weights[at] * value, bounds[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(score)), pa.array(score.astype(np.float64))],
                    names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
