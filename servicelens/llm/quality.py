"""Quality rules run as a short-circuit cascade.

Each rule looks at measures of one text. On a sample of documents the cascade
times every rule and counts what it rejects, then runs the rules in order of
rejections per second: later rules only see texts that all earlier ones kept.
The order changes the cost, never the verdict, because a text is kept exactly
when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .text import Slice, Spans, lines, slices, windows, words

# Documents on which costs and selectivities are estimated.
SAMPLE_DOCUMENTS = 500

_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = 1
_UPPER = np.zeros(256, dtype=np.int64)
_UPPER[65:91] = 1
_LETTER = _UPPER.copy()
_LETTER[97:123] = 1
_FIRST_BYTE = np.ones(256, dtype=np.int64)
_FIRST_BYTE[0x80:0xC0] = 0


class Measures:
    """Measures of the documents of one slice, each computed when first needed."""

    def __init__(self, part: Slice):
        self.part, self.n = part, len(part.bounds) - 1
        self._known: dict[str, np.ndarray] = {}

    def __getattr__(self, name: str) -> np.ndarray:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._known:
            self._known[name] = getattr(self, f"_{name}")()
        return self._known[name]

    def only(self, keep: np.ndarray) -> Measures:
        """The same for the chosen documents, with what is known of them."""
        if keep.all():
            return self
        size = np.diff(self.part.bounds)
        out = Measures(Slice(0, int(keep.sum()), self.part.data[np.repeat(keep, size)],
                             np.concatenate([[0], np.cumsum(size[keep])])))
        out._known = {k: v[keep] for k, v in self._known.items() if isinstance(v, np.ndarray)}
        return out

    def _per_document(self, table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[self.part.data])])
        return sums[self.part.bounds[1:]] - sums[self.part.bounds[:-1]]

    def _words(self) -> Spans:
        return words(self.part)

    def _n_words(self) -> np.ndarray:
        return np.bincount(self.words.doc, minlength=self.n)

    def _word_chars(self) -> np.ndarray:
        blank = _FIRST_BYTE.copy()
        blank[[0x20, *range(0x09, 0x0E)]] = 0
        return self._per_document(blank)

    def _n_symbols(self) -> np.ndarray:
        return self._per_document(_SYMBOL)

    def _n_upper(self) -> np.ndarray:
        return self._per_document(_UPPER)

    def _n_letters(self) -> np.ndarray:
        return self._per_document(_LETTER)

    def _filled_lines(self) -> Spans:
        """Lines that hold at least one word."""
        found = lines(self.part)
        has = np.searchsorted(self.words.start, found.end) > np.searchsorted(self.words.start, found.start)
        return Spans(found.start[has], found.end[has], found.doc[has], found.hash[has])

    def _n_lines(self) -> np.ndarray:
        return np.bincount(self.filled_lines.doc, minlength=self.n)

    def _n_dup_lines(self) -> np.ndarray:
        found = self.filled_lines
        order = np.lexsort((found.hash, found.doc))
        h, d = found.hash[order], found.doc[order]
        again = (h[1:] == h[:-1]) & (d[1:] == d[:-1])
        return np.bincount(d[1:][again], minlength=self.n)

    def _n_repeat_words(self) -> np.ndarray:
        """Words inside three-word windows that the document holds twice or more."""
        h, at = windows(self.words, 3)
        doc = self.words.doc[at]
        order = np.lexsort((h, doc))
        same = (h[order][1:] == h[order][:-1]) & (doc[order][1:] == doc[order][:-1])
        often = np.zeros(len(h), dtype=bool)
        often[order[1:][same]] = True
        often[order[:-1][same]] = True
        covered = np.zeros(len(self.words.doc), dtype=bool)
        for k in range(3):
            covered[at[often] + k] = True
        return np.bincount(self.words.doc[covered], minlength=self.n)


# True where a rule rejects a document. Few words and heavy repetition are the
# base rules; the others catch markup, shouting, lists and repeated lines.
RULES: dict[str, Callable[[Measures], np.ndarray]] = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "word_length": lambda m: (m.word_chars < 3 * m.n_words) | (m.word_chars > 12 * m.n_words),
    "capitals": lambda m: 2 * m.n_upper > m.n_letters,
    "repeated_lines": lambda m: 10 * m.n_dup_lines > 4 * m.n_lines,
}
BASE_RULES = ("few_words", "repeated_words")


def rule_order(texts: pa.Array, rules: dict = RULES) -> list[str]:
    """Rule names by rejections per second of work on ``texts``, best first.
    Rules that reject nothing come last, the cheapest of them first."""
    rate = {}
    for name, rule in rules.items():
        spent, rejected = 1e-9, 0
        for part in slices(texts):
            begin = time.process_time()
            rejected += int(rule(Measures(part)).sum())
            spent += time.process_time() - begin
        rate[name] = (-rejected / spent, spent)
    return sorted(rate, key=rate.get)


def cascade(measures: Measures, order: list[str], rules: dict = RULES) -> np.ndarray:
    """Numbers of the documents that no rule rejects."""
    left = np.arange(measures.n)
    for name in order:
        keep = ~rules[name](measures)
        left, measures = left[keep], measures.only(keep)
        if not len(left):
            break
    return left


def sampled_order(docs: DataFrame, text: str = "text") -> list[str]:
    """Order of the rules as estimated on a few documents of ``docs``."""
    sample = docs.select(text).limit(SAMPLE_DOCUMENTS).toArrow().column(0).combine_chunks()
    if isinstance(sample, pa.ChunkedArray):
        sample = pa.concat_arrays(sample.chunks) if sample.num_chunks else pa.array([], pa.string())
    return rule_order(sample)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule, with all their columns.

    A null text has no words and is rejected; equal rows are judged alike; an
    empty table stays empty. Nothing is shuffled.
    """
    order = sampled_order(docs, text)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            for part in slices(batch.column(batch.schema.get_field_index(text))):
                keep[part.first + cascade(Measures(part), order)] = True
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(judged, docs.schema)


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each document (``doc_id``, ``text``).

    The cascade runs only on documents that pass the base rules, whose
    measures are reported for every document. Null texts count as empty and
    fail; equal rows get equal results.
    """
    order = [name for name in sampled_order(docs) if name not in BASE_RULES]
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                m = Measures(part)
                failed = np.any([RULES[name](m) for name in BASE_RULES], axis=0)
                kept = np.zeros(m.n, dtype=bool)
                kept[np.flatnonzero(~failed)[cascade(m.only(~failed), order)]] = True
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, m.n),
                     *(pa.array(getattr(m, c).astype(np.int64)) for c in columns),
                     pa.array(failed), pa.array(kept)],
                    names=["doc_id", *columns, "base_failed", "kept"])

    return docs.select("doc_id", "text").mapInArrow(
        judged, "doc_id long, " + ", ".join(f"{c} long" for c in columns)
        + ", base_failed boolean, kept boolean")
