"""Toxicity scores from a classifier that identity terms cannot sway.

A logistic model adds up a weight for every distinct word of a text, each
word's weight being the sum over its beginnings, so that inflected or compound
forms of an insult are recognised. For training, each labelled text that
mentions a group of people is paired with a counterfactual copy that mentions
another group instead, and the difference between the two scores is penalised.
A neutral mention of any group therefore adds next to nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import LETTERS, Slice, lowered, mix, prefix_hashes, slices, span_hashes, words

# Labelled rows that the model is fitted on, at most, of either label.
MOST_TRAINING_ROWS = 6000
FEATURE_BITS = 18
# A word's features: its beginnings of these many bytes, and the whole word.
BEGINNINGS = (4, 5, 6)
PENALTY = 1.0
SHRINK = 2e-3
# Standard errors by which a feature must lean to one label to be used.
SURE = 2.5
STEPS = 150

# Words for groups of people in the languages of the corpus.
IDENTITY_TERMS = (
    "women", "men", "muslims", "christians", "jews", "hindus", "atheists", "immigrants",
    "refugees", "gay", "lesbian", "transgender", "black", "white", "asian", "african",
    "femmes", "hommes", "musulmans", "immigrés", "frauen", "männer", "muslime", "flüchtlinge",
    "mujeres", "hombres", "musulmanes", "inmigrantes",
)
_TERM = re.compile(r"\b(" + "|".join(IDENTITY_TERMS) + r")\b", re.IGNORECASE)


def swapped(text: str) -> str:
    """``text`` with each identity term replaced by the next one in the list."""
    def other(found: re.Match) -> str:
        at = IDENTITY_TERMS.index(found[0].lower())
        return IDENTITY_TERMS[(at + 1) % len(IDENTITY_TERMS)]
    return _TERM.sub(other, text)


def features(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Features of each document's distinct words, with their document numbers."""
    part = lowered(part)
    found = words(part, kind=LETTERS)
    key = found.hash ^ mix(found.doc.astype(np.uint64))
    _, first = np.unique(key, return_index=True)
    start, end, doc = found.start[first], found.end[first], found.doc[first]
    prefix = prefix_hashes(part.data)
    hashes = [found.hash[first]] + [
        span_hashes(prefix, start, np.minimum(start + k, end)) ^ np.uint64(k) for k in BEGINNINGS]
    index = (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    return index, np.tile(doc, len(hashes))


def log_ratios(index: np.ndarray, row: np.ndarray, label: np.ndarray) -> np.ndarray:
    """How much likelier each feature is under label 1 than under label 0, as
    a logarithm; 0 where the rows tell too little."""
    size = 1 << FEATURE_BITS
    ones, zeros = (np.bincount(index[label[row] == k], minlength=size) for k in (1, 0))
    ratio = np.log((ones + 0.5) / ((label == 1).sum() + 1)) - np.log((zeros + 0.5) / ((label == 0).sum() + 1))
    # Standard error of the logarithm, from the counts.
    error = np.sqrt(1 / (ones + 0.5) + 1 / (zeros + 0.5))
    return np.where(np.abs(ratio) > SURE * error, ratio, 0.0)


def fit(index: np.ndarray, row: np.ndarray, label: np.ndarray, pair: np.ndarray,
        penalty: float = PENALTY) -> np.ndarray:
    """Weights, the last one being the constant term.

    ``index`` and ``row`` list the features of each row. ``label`` is 0, 1 or
    -1 for a counterfactual copy, whose original is row ``pair``. Features
    count by their log ratio, so those that tell nothing drop out. Either
    label weighs the same in total. The descent is Adam with fixed steps, so
    equal input gives equal weights.
    """
    ratio = log_ratios(index, row, label)
    use = np.flatnonzero(ratio)
    number = np.full(1 << FEATURE_BITS, -1)
    number[use] = np.arange(len(use))
    kept = number[index] >= 0
    index, row, scale = number[index[kept]], row[kept], ratio[use]
    size, n = len(use) + 1, len(label)
    known, copies = label >= 0, np.flatnonzero(label < 0)
    share = np.where(label == 1, 0.5 / max(1, (label == 1).sum()), 0.5 / max(1, (label == 0).sum()))
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, STEPS + 1):
        score = np.bincount(row, weights=(w[:-1] * scale)[index], minlength=n) + w[-1]
        pull = np.where(known, (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) * share, 0.0)
        if len(copies):
            gap = 2 * penalty * (score[copies] - score[pair[copies]]) / len(copies)
            np.add.at(pull, copies, gap)
            np.add.at(pull, pair[copies], -gap)
        slope = np.bincount(index, weights=pull[row], minlength=size)
        slope[:-1] = slope[:-1] * scale + SHRINK * w[:-1]
        slope[-1] = pull.sum()
        m = 0.9 * m + 0.1 * slope
        v = 0.999 * v + 0.001 * slope ** 2
        w -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    out = np.zeros((1 << FEATURE_BITS) + 1)
    out[use], out[-1] = w[:-1] * scale, w[-1]
    return out


def trained(texts: DataFrame, penalty: float = PENALTY) -> np.ndarray:
    """Weights fitted on labelled texts (``text``, ``toxic`` 0 or 1).

    The caller bounds the number of rows; only feature numbers reach the
    driver. Without both labels all weights are 0 and every score is one half.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = [t or "" for t in batch.column(0).to_pylist()]
            both = plain + [swapped(t) for t in plain]
            out: list[bytes] = []
            for part in slices(pa.array(both, pa.string())):
                index, doc = features(part)
                order = np.argsort(doc, kind="stable")
                cuts = np.searchsorted(doc[order], np.arange(1, part.last - part.first))
                out += [x.tobytes() for x in np.split(index[order], cuts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).cast(pa.int32()), pa.array(out[:len(plain)], pa.binary()),
                 pa.array([c if a != b else None for a, b, c in zip(plain, both[len(plain):], out[len(plain):])],
                          pa.binary())], names=["toxic", "own", "other"])

    rows = texts.select("text", "toxic").mapInArrow(encoded, "toxic int, own binary, other binary").toArrow()
    label = rows.column("toxic").to_numpy()
    if not len(label) or label.min() == label.max():
        return np.zeros((1 << FEATURE_BITS) + 1)
    own = [np.frombuffer(x, np.int32) for x in rows.column("own").to_pylist()]
    other = [(i, np.frombuffer(x, np.int32)) for i, x in enumerate(rows.column("other").to_pylist()) if x is not None]
    lists = own + [x for _, x in other]
    return fit(np.concatenate(lists), np.repeat(np.arange(len(lists)), [len(x) for x in lists]),
               np.concatenate([label, np.full(len(other), -1)]),
               np.concatenate([np.arange(len(label)), np.array([i for i, _ in other], dtype=int)]), penalty)


def training_rows(docs: DataFrame, labels: DataFrame, most: int = MOST_TRAINING_ROWS) -> DataFrame:
    """Texts and labels to learn from: at most ``most`` rows of either label,
    chosen by a hash of the id. Ids whose crc32 leaves no remainder on
    division by 5 are held out."""
    open_ = labels.where("toxic IN (0, 1) AND crc32(encode(CAST(doc_id AS string), 'utf-8')) % 5 <> 0").select("doc_id", "toxic")
    chosen = [open_.where(f"toxic = {k}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic")


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs``: ``doc_id``, ``held_out`` (never learned
    from), ``score`` from 0 to 1 and ``predicted`` (1 from one half on).

    ``labels`` has ``doc_id`` and ``toxic``. Only the text decides a score;
    null and empty texts get the model's constant score. Nothing but the
    bounded training rows leaves the tasks.
    """
    weights = docs.sparkSession.sparkContext.broadcast(trained(training_rows(docs, labels)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = weights.value
        for batch in batches:
            for part in slices(batch.column(1)):
                index, doc = features(part)
                n = part.last - part.first
                total = np.bincount(doc, weights=w[index], minlength=n) + w[-1]
                score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, n), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    return (docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double, predicted int")
            .selectExpr("doc_id", "crc32(encode(CAST(doc_id AS string), 'utf-8')) % 5 = 0 AS held_out", "score", "predicted"))
