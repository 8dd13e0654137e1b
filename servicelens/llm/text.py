"""Words, lines and shingles of whole Arrow text columns as numpy arrays.

Texts are handled as UTF-8 bytes. White space is the space and the bytes 0x09
to 0x0D, none of which occurs inside a longer UTF-8 character, so words can be
cut from the bytes of many documents at once. Words, lines and shingles are
represented by 64-bit hashes that do not depend on the process or machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this many bytes, which bounds memory;
# one longer document forms a slice of its own.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Slice:
    """Documents ``first`` to ``last`` of a batch: their bytes, and where each starts."""
    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


@dataclass
class Spans:
    """Stretches of a slice's bytes: starts, ends, document numbers and hashes."""
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column (null counts as empty) into slices of whole documents."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        bounds = offsets[first:last + 1]
        yield Slice(first, last, data[bounds[0]:bounds[-1]], bounds - bounds[0])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every output bit depends on all."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS: dict[int, np.ndarray] = {}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64. Kept for the next call unless
    they are far more than a slice needs."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 4 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix; differences give the hash of any span."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    terms = data.astype(np.uint64)
    terms += np.uint64(1)
    terms *= powers(len(data))
    np.cumsum(terms, out=sums[1:])
    return sums


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * powers(len(prefix), _INVERSE)[start] + (end - start).astype(np.uint64))


def lowered(part: Slice) -> Slice:
    """The same slice with the letters A to Z in lower case."""
    return Slice(part.first, part.last, _LOWER[part.data], part.bounds)


def run_hashes(prefix: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all spans of ``size`` bytes, as ``span_hashes`` gives them."""
    found = prefix[size:] - prefix[:-size]
    found *= powers(len(found), _INVERSE)
    found += np.uint64(size)
    return mix(found)


def words(part: Slice, lower: bool = False, kind: np.ndarray = _IS_WORD) -> Spans:
    """The words of a slice in text order; ``lower`` folds the letters A to Z.
    ``kind`` marks the bytes that words consist of, by default all but white space."""
    data = _LOWER[part.data] if lower else part.data
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = kind[data]
    here, edge = inside[1:-1], np.zeros(len(data) + 1, dtype=bool)
    edge[part.bounds] = True
    start = np.flatnonzero(here & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(here & (~inside[2:] | edge[1:])) + 1
    doc = np.searchsorted(part.bounds, start, side="right") - 1
    return Spans(start, end, doc, span_hashes(prefix_hashes(data), start, end))


def lines(part: Slice) -> Spans:
    """The lines of a slice, split at newline characters."""
    n = len(part.bounds) - 1
    breaks = np.flatnonzero(part.data == 10)
    start = np.sort(np.concatenate([part.bounds[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([part.bounds[1:], breaks]), kind="stable")
    owner = np.concatenate([np.arange(n), np.searchsorted(part.bounds, breaks, side="right") - 1])
    return Spans(start, end, np.sort(owner, kind="stable"),
                 span_hashes(prefix_hashes(part.data), start, end))


def windows(spans: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside one document, and each
    run's first word's number."""
    n = len(spans.hash) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = mix(total + spans.hash[k:k + n])
    at = np.flatnonzero(spans.doc[:n] == spans.doc[size - 1:])
    return total[at], at


def shingle_sets(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct lower-cased word shingles as one sorted array,
    and the bounds of each document in it. A document with fewer than ``size``
    words has its whole word sequence as its one shingle; one without words
    has none."""
    spans = words(part, lower=True)
    n = len(part.bounds) - 1
    hashes, at = windows(spans, size)
    docs = spans.doc[at]
    counts = np.bincount(spans.doc, minlength=n)
    first = np.concatenate([[0], np.cumsum(counts)])
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), dtype=np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        whole[has] = mix(whole[has] + spans.hash[first[short[has]] + k])
    hashes = np.concatenate([hashes, mix(whole ^ np.uint64(size))])
    docs = np.concatenate([docs, short])
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    hashes, docs = hashes[new], docs[new]
    return hashes, np.searchsorted(docs, np.arange(n + 1))
