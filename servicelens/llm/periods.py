"""Stretches of a text that repeat the same words with a fixed period.

A run with period ``q`` repeats every word ``q`` words later, at least four
times over. For each power of two ``b``, texts are cut into blocks of ``b``
words. A run with ``b <= q < 2 * b`` holds a whole block together with its
copy ``q`` words on. How far a block differs from each stretch that follows is
the sum of squared differences of the word numbers, which one convolution
gives for all distances at once: exact integers modulo a prime, by a
number-theoretic transform, or term by term for short blocks. Distances
without a difference are confirmed on the words and extended to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .text import Slice, Spans, slices, words

# Shortest run, in words and in periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
# A prime with roots of unity for transforms of up to 2**23 numbers, and a
# generator of its residues. Longer blocks are compared term by term.
PRIME = 998244353
GENERATOR = 3
LONGEST_TRANSFORM = 1 << 23
# Blocks up to this length are convolved term by term, which is faster there.
SHORT_BLOCK = 16
# Numbers held at once while blocks are compared.
_CELLS = 1 << 21


def _transform(rows: np.ndarray, inverse: bool) -> np.ndarray:
    """Number-theoretic transform of each row. The forward one leaves its
    output in bit-reversed order and the inverse one expects that order."""
    m, n = rows.shape
    prime = np.uint64(PRIME)
    halves = [n >> k for k in range(1, n.bit_length())]
    for half in reversed(halves) if inverse else halves:
        root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
        roots = _root_powers(pow(root, -1, PRIME) if inverse else root, half)
        pairs = rows.reshape(m, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        if inverse:
            high = high * roots % prime
            rows = np.stack([(low + high) % prime, (low + prime - high) % prime], axis=2)
        else:
            rows = np.stack([(low + high) % prime, (low + prime - high) * roots % prime], axis=2)
    rows = rows.reshape(m, n)
    return rows * np.uint64(pow(n, -1, PRIME)) % prime if inverse else rows


def _root_powers(root: int, n: int) -> np.ndarray:
    """root**0 to root**(n-1) modulo the prime, by repeated doubling."""
    found = np.ones(1, dtype=np.uint64)
    while len(found) < n:
        found = np.concatenate([found, found * np.uint64(pow(root, len(found), PRIME)) % np.uint64(PRIME)])
    return found[:n]


def _differences(block: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Sum of squared differences of each block and every stretch of the same
    length in the words ``after`` it, modulo the prime."""
    m, size = block.shape
    prime = np.uint64(PRIME)
    turned = np.zeros((m, 2 * size), dtype=np.uint64)
    turned[:, 0] = block[:, 0]
    turned[:, size + 1:] = block[:, :0:-1]
    product = _transform(turned, False) * _transform(after, False) % prime
    crossed = _transform(product, True)[:, :size]
    squares = np.zeros((m, 2 * size + 1), dtype=np.uint64)
    np.cumsum(after * after % prime, axis=1, out=squares[:, 1:])
    own = (block * block % prime).sum(axis=1, keepdims=True)
    return (own + squares[:, size:2 * size] - squares[:, :size] + 2 * (prime - crossed)) % prime


def _occurrences(x: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words and the distances from ``size`` to twice that
    at which they occur again, apart from wrong ones by the modulus."""
    at, distance = [], []
    direct = size <= SHORT_BLOCK or 2 * size > LONGEST_TRANSFORM
    step = max(1, _CELLS // (size * size if size <= SHORT_BLOCK else 4 * size))
    for k in range(0, len(starts), step):
        some = starts[k:k + step]
        block = x[some[:, None] + np.arange(size)]
        after = x[some[:, None] + np.arange(size, 3 * size)]
        if direct:
            zero = np.stack([((block - after[:, d:d + size]) ** 2).sum(axis=1) == 0 for d in range(size)], axis=1)
        else:
            zero = _differences((block % PRIME).astype(np.uint64), (after % PRIME).astype(np.uint64)) == 0
        row, d = np.nonzero(zero)
        at.append(some[row])
        distance.append(d + size)
    return np.concatenate(at), np.concatenate(distance)


def _equal_blocks(x: np.ndarray, at: np.ndarray, distance: np.ndarray, size: int) -> np.ndarray:
    same = np.empty(len(at), dtype=bool)
    step = max(1, _CELLS // size)
    for k in range(0, len(at), step):
        cells = at[k:k + step, None] + np.arange(size)
        same[k:k + step] = (x[cells] == x[cells + distance[k:k + step, None]]).all(axis=1)
    return same


def _extended(x: np.ndarray, at: np.ndarray, distance: np.ndarray, size: int) -> np.ndarray:
    """How many of up to ``size`` words from ``at`` on equal those ``distance`` later."""
    found = np.empty(len(at), dtype=np.int64)
    step = max(1, _CELLS // abs(size))
    ahead = np.arange(size) if size > 0 else -1 - np.arange(-size)
    for k in range(0, len(at), step):
        cells = at[k:k + step, None] + ahead
        differ = x[cells] != x[cells + distance[k:k + step, None]]
        found[k:k + step] = np.where(differ.any(axis=1), differ.argmax(axis=1), abs(size))
    return found


def _covered(runs: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether one of ``runs`` (rows start, end, period) spans each stretch."""
    if not runs.shape[1]:
        return np.zeros(len(start), dtype=bool)
    order = np.argsort(runs[0], kind="stable")
    reach = np.concatenate([[-1], np.maximum.accumulate(runs[1][order])])
    return reach[np.searchsorted(runs[0][order], start, side="right")] >= end


def periodic_runs(x: np.ndarray, again: np.ndarray, longest: int) -> np.ndarray:
    """All runs in the word numbers ``x`` as rows start, end and period.

    ``again`` tells how far on each word occurs next; ``longest`` bounds the
    length of a run. Numbers that occur once separate texts.

    Stretches inside a run with a shorter period repeat it at every multiple
    of that period, so such finds are left out.
    """
    size, runs = 1, np.empty((3, 0), dtype=np.int64)
    n = len(x)
    # Room for a block before the first word and for windows after the last.
    room = 1 << max(longest // LEAST_PERIODS, 1).bit_length()
    x = np.concatenate([-1 - np.arange(room), x, -1 - room - np.arange(4 * room)])
    reach = np.concatenate([again, np.full(-n % room, n + room)])
    while LEAST_PERIODS * size <= longest:
        # In a run every word occurs again within the period.
        starts = np.flatnonzero(reach < 2 * size) * size + room
        if len(starts):
            at, distance = _occurrences(x, starts, size)
            new = ~_covered(runs, at, at + distance + size)
            at, distance = at[new], distance[new]
            same = _equal_blocks(x, at, distance, size)
            order = np.lexsort((at[same], distance[same]))
            at, distance = at[same][order], distance[same][order]
            # Neighbouring blocks with one distance belong together.
            first = np.ones(len(at), dtype=bool)
            first[1:] = (np.diff(at) != size) | (np.diff(distance) != 0)
            last = np.append(first[1:], True) if len(at) else first
            period = distance[first]
            start = at[first] - _extended(x, at[first], period, -size)
            end = at[last] + size + period
            end += _extended(x, at[last] + size, period, size)
            new = (end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)) & ~_covered(runs, start, end)
            runs = np.concatenate([runs, np.stack([start, end, period])[:, new]], axis=1)
        size *= 2
        reach = reach.reshape(-1, 2).max(axis=1)
    runs[:2] -= room
    return runs


def _runs_of_words(spans: Spans, n_docs: int) -> np.ndarray:
    """Runs of a slice's words as rows document, start, end and period, in the
    order of document, start and period. Starts count from the document's first word."""
    n = len(spans.hash)
    counts = np.bincount(spans.doc, minlength=n_docs)
    order = np.argsort(spans.hash, kind="stable")
    equal = spans.hash[order][1:] == spans.hash[order][:-1]
    number = np.empty(n, dtype=np.int64)
    number[order] = np.concatenate([[0], np.cumsum(~equal)]) if n else 0
    place = np.arange(n) + spans.doc
    # One number of its own between documents keeps runs inside them.
    x = n + np.arange(n + n_docs)
    x[place] = number
    again = np.full(n + n_docs, 4 * (n + n_docs), dtype=np.int64)
    again[place[order[:-1]][equal]] = (place[order[1:]] - place[order[:-1]])[equal]
    start, end, period = periodic_runs(x, again, int(counts.max(initial=0)))
    first = np.concatenate([[0], np.cumsum(counts + 1)])
    doc = np.searchsorted(first, start, side="right") - 1
    order = np.lexsort((period, start))
    return np.stack([doc, start - first[doc], end - first[doc], period])[:, order]


def _without_repeats(part: Slice, spans: Spans, runs: np.ndarray) -> list[str]:
    """Each document's words, joined by one space, without those that repeat
    the first period of a run."""
    n_docs = len(part.bounds) - 1
    first = np.searchsorted(spans.doc, np.arange(n_docs))
    cut = np.zeros(len(spans.doc) + 1, dtype=np.int64)
    np.add.at(cut, first[runs[0]] + runs[1] + runs[3], 1)
    np.add.at(cut, first[runs[0]] + runs[2], -1)
    kept = np.flatnonzero(np.cumsum(cut[:-1]) == 0)
    start, end, doc = spans.start[kept], spans.end[kept], spans.doc[kept]
    data = part.data.copy()
    # A word followed by another of its document is followed by white space.
    followed = np.append(doc[1:] == doc[:-1], False)[:len(doc)]
    data[end[followed]] = 0x20
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, end + followed, -1)
    inside = np.cumsum(edges[:-1]) > 0
    ends = np.concatenate([[0], np.cumsum(inside)])[part.bounds]
    text = data[inside].tobytes()
    return [text[a:b].decode() for a, b in zip(ends, ends[1:])]


def without_periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document and its text without their repeats.

    A run is a longest stretch of words whose smallest period ``q`` fits at
    least four times and which has six words or more. Returns ``doc_id``,
    ``n_words``, ``runs`` (array of ``start``, ``length`` and ``period`` in
    words, by start and period) and ``collapsed``: the words joined by one
    space, without those that a run holds after its first period. A null text
    counts as empty: no runs and an empty text. Every row of ``docs`` gives
    one row; repeated and null ids are kept apart, other columns are ignored.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                n = len(part.bounds) - 1
                spans = words(part)
                runs = _runs_of_words(spans, n)
                each = pa.StructArray.from_arrays(
                    [pa.array(runs[1]), pa.array(runs[2] - runs[1]), pa.array(runs[3])], ["start", "length", "period"])
                ends = np.searchsorted(runs[0], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, n), pa.array(np.bincount(spans.doc, minlength=n)),
                     pa.ListArray.from_arrays(pa.array(ends), each),
                     pa.array(_without_repeats(part, spans, runs), pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        found, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of each document.

    Of runs with equal length the one that starts first counts, then the one
    with the shorter period; without runs its columns are null. ``runs_sha256``
    covers one line ``start,length,period`` per run, ``collapsed_sha256`` the
    text without repeats.
    """
    longest = "array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))"
    listed = "array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')"
    return without_periodic_runs(docs).selectExpr(
        "doc_id", "CAST(size(runs) AS long) AS n_runs", f"{longest} AS top", f"sha2({listed}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256").selectExpr(
        "doc_id", "n_runs", "-top.start AS start", "top.length AS length", "-top.period AS period",
        "top.length * 1000 div -top.period AS exponent_milli", "runs_sha256", "collapsed_sha256")
