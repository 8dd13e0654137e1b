"""How far the vocabularies of a language's sources differ.

Terms are counted by single-pass indexing: every task keeps postings in memory
and, when its block is full, spills them as a run sorted by term. Each hash
shard merges its runs in the order of their terms and adds up equal ones as
they stream by. Shares of the sources are smoothed, so every source gives
every term of its language a share, also terms that it lacks. Two sources are
compared as if they held no term at all, and a second stream over the merged
terms adds what the terms that they do hold change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written
from .text import LETTERS, Slice, lowered, slices, words

# Documents of a language that must hold a term for it to count.
LEAST_DOCS = 10
# Terms listed per source.
TOP_TERMS = 10
# Postings that a task holds before it spills them.
BLOCK_POSTINGS = 1 << 20
# Shares are whole numbers of this fraction.
UNIT = 1_000_000_000

_RUNS = "lang string, source string, term string, count long, docs long"
_TERMS = "lang string, term string, total long, held array<struct<source: string, count: long>>"


def _slice_postings(part: Slice, group: np.ndarray, n_groups: int) -> pa.Table:
    """Occurrences and documents of each term and group of a slice's documents."""
    spans = words(part, kind=LETTERS)
    n_docs = len(part.bounds) - 1
    letters = lowered(part).data[LETTERS[part.data]]
    offsets = np.concatenate([[0], np.cumsum(spans.end - spans.start)]).astype(np.int32)
    coded = pa.Array.from_buffers(pa.string(), len(spans.start), [
        None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    code = coded.indices.to_numpy().astype(np.int64)
    each, count = np.unique(code * n_docs + spans.doc, return_counts=True)
    posting = each // max(n_docs, 1) * n_groups + group[each % max(n_docs, 1)]
    order = np.argsort(posting, kind="stable")
    posting, first = np.unique(posting[order], return_index=True)
    return pa.table({
        "group": posting % n_groups, "term": coded.dictionary.take(pa.array(posting // n_groups)),
        "count": np.add.reduceat(count[order], first) if len(first) else first,
        "docs": np.diff(np.append(first, len(order)))})


def _indexed(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Runs of postings sorted by term, each as large as memory is given."""
    groups: dict[tuple, int] = {}
    block: list[pa.Table] = []

    def merged() -> pa.Table:
        found = pa.concat_tables(block).group_by(["group", "term"], use_threads=False)
        return found.aggregate([("count", "sum"), ("docs", "sum")]).rename_columns(["group", "term", "count", "docs"])

    def run(found: pa.Table) -> Iterator[pa.RecordBatch]:
        found = found.sort_by([("term", "ascending")])
        lang, source = (pa.array(names, pa.string()) for names in zip(*groups))
        yield from pa.table({"lang": lang.take(found["group"]), "source": source.take(found["group"]),
                             "term": found["term"], "count": found["count"], "docs": found["docs"]}
                            ).combine_chunks().to_batches(max_chunksize=10_000)

    for batch in batches:
        group = np.array([groups.setdefault(pair, len(groups)) for pair in zip(
            batch.column(0).to_pylist(), batch.column(1).to_pylist())], dtype=np.int64)
        for part in slices(batch.column(2)):
            block.append(_slice_postings(part, group[part.first:part.last], len(groups)))
            if sum(map(len, block)) > most:
                block = [merged()]
                if len(block[0]) > most // 2:
                    yield from run(block.pop())
    if block:
        yield from run(merged())


def _starts(found: pa.Table, *names: str) -> np.ndarray:
    """Where a new value of one of the columns begins in sorted postings."""
    new = np.zeros(len(found), dtype=bool)
    new[:1] = True
    for name in names:
        column = found[name].combine_chunks()
        new[1:] |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def _summed(found: pa.Table, first: np.ndarray) -> pa.Table:
    """The rows at ``first`` with the counts of all rows up to the next one."""
    return pa.table({name: np.add.reduceat(found[name].to_numpy(), first) if name in ("count", "docs")
                     else found[name].take(pa.array(first)) for name in found.column_names})


def _merged(batches: Iterator[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """One row per term of the sorted postings, with the sources that hold it.
    Terms in fewer than ``least_docs`` documents are left out."""
    def rows(found: pa.Table) -> pa.RecordBatch:
        first = _starts(found, "lang", "term")
        terms = _summed(found, first)
        keep = terms["docs"].to_numpy() >= least_docs
        size = np.diff(np.append(first, len(found)))
        inside = pa.array(np.repeat(keep, size))
        held = pa.StructArray.from_arrays(
            [found[c].filter(inside).combine_chunks() for c in ("source", "count")], ["source", "count"])
        ends = np.concatenate([[0], np.cumsum(size[keep])]).astype(np.int32)
        lang, term, total = (terms[c].filter(pa.array(keep)).combine_chunks() for c in ("lang", "term", "count"))
        return pa.RecordBatch.from_arrays(
            [lang, term, total, pa.ListArray.from_arrays(pa.array(ends), held)], names=["lang", "term", "total", "held"])

    left = None
    for batch in batches:
        found = pa.Table.from_batches([batch])
        found = pa.concat_tables([left, found]) if left else found
        if len(found):
            found = _summed(found, _starts(found, "lang", "term", "source"))
            # The last term may go on in the next batch.
            last = int(_starts(found, "lang", "term")[-1])
            left = found.slice(last)
            if last:
                yield rows(found.slice(0, last))
    if left:
        yield rows(left)


def term_frequencies(docs: DataFrame, least_docs: int = LEAST_DOCS, block: int = BLOCK_POSTINGS) -> DataFrame:
    """Terms of each language found in at least ``least_docs`` of its documents.

    A term is a longest stretch of letters A to Z, lower-cased, and characters
    beyond ASCII. Returns ``lang``, ``term``, ``total`` (its occurrences) and
    ``held`` (array of ``source`` and ``count``, by source). Null texts,
    languages and sources count as empty ones. A task spills its postings
    once it holds more than ``block``.
    """
    runs = docs.selectExpr(*(f"coalesce({c}, '') AS {c}" for c in ("lang", "source", "text"))).mapInArrow(
        lambda batches: _indexed(batches, block), _RUNS)
    return (runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
            .mapInArrow(lambda batches: _merged(batches, least_docs), _TERMS))


def _share(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (count + 2) / size), three digits at a time so that no
    product outgrows 64 bits."""
    whole, rest = np.divmod(count + 2, size)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digits
    return 1 + whole


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _changes(terms: DataFrame, sizes: dict[str, tuple[list[str], np.ndarray]]) -> DataFrame:
    """What the terms that sources hold add to the gap of each pair of them.

    ``sizes`` gives the sources of a language and what their shares are
    fractions of.
    """
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                held = batch.column(1).filter(pc.equal(batch.column(0), lang))
                names, size = sizes[lang]
                none = _share(np.zeros(len(size), dtype=np.int64), size)
                entry = held.flatten()
                source = pc.index_in(entry.field(0), pa.array(names, pa.string())).to_numpy().astype(np.int64)
                share = _share(entry.field(1).to_numpy(), size[source])
                term = pc.list_parent_indices(held).to_numpy()
                total = sums.setdefault(lang, np.zeros((len(size), len(size)), dtype=np.int64))
                # A source that holds a term against all as if they lacked it.
                kinds, times = np.unique(np.stack([source, share]), axis=1, return_counts=True)
                for s, p, n in zip(*kinds, times):
                    change = n * (_gap(p, none) - _gap(none[s], none))
                    total[s] += change
                    total[:, s] += change
                # Pairs that both hold it: the first with the next, then the one after.
                at, step = np.arange(len(term)), 1
                while len(at):
                    at = at[at + step < len(term)]
                    at = at[term[at] == term[at + step]]
                    a, b, p, q = source[at], source[at + step], share[at], share[at + step]
                    change = _gap(p, q) - _gap(p, none[b]) - _gap(none[a], q) + _gap(none[a], none[b])
                    np.add.at(total, (a, b), change)
                    np.add.at(total, (b, a), change)
                    step += 1
        for lang, total in sums.items():
            names = pa.array(sizes[lang][0], pa.string())
            for s, row in enumerate(total):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(row)), pa.array([sizes[lang][0][s]] * len(row)), names, pa.array(row)],
                    names=["lang", "source", "item", "change"])

    return terms.select("lang", "held").mapInArrow(added, "lang string, source string, item string, change long")


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others, and by which terms.

    With N occurrences of V kept terms, a source or language gives a term the
    share p = 1 + floor(1e9 * (count + 2) / (N + 2 V)). The gap of two shares
    is floor((p - q)^2 / (p + q)). Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``. In part ``pair`` the item is another
    source of the language and the value the sum of gaps over all kept terms.
    In part ``term`` it is one of the ``top`` terms that the source uses more
    than its language does, with its gap. Ranks go by falling value, then item.

    See ``term_frequencies`` for terms and nulls. Sources without kept terms
    take part in the pairs; a language without kept terms has gaps of 0.
    The result holds each pair of a language's sources, so the list of
    sources, its square root, is sent to all tasks.
    """
    terms = written(term_frequencies(docs, least_docs))
    groups = docs.selectExpr("coalesce(lang, '') AS lang", "coalesce(source, '') AS source").distinct()
    held = terms.selectExpr("lang", "inline(held)").groupBy("lang", "source").agg(F.sum("count").alias("n"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("n_lang"))
    sized = written(groups.join(held, ["lang", "source"], "left").join(langs, "lang", "left").selectExpr(
        "lang", "source", "coalesce(kept, 0) AS kept", "greatest(coalesce(n, 0) + 2 * coalesce(kept, 0), 1) AS size",
        "n_lang + 2 * kept AS lang_size"))
    sizes: dict[str, tuple[list, list]] = {}
    for lang, source, size in sized.select("lang", "source", "size").toLocalIterator():
        names, each = sizes.setdefault(lang, ([], []))
        names.append(source)
        each.append(size)
    changes = _changes(terms, {lang: (names, np.array(each)) for lang, (names, each) in sizes.items()})

    share = "1 + CAST({} + 2 AS decimal(20, 0)) * 1000000000 div {}".format
    gap = "(p - q) * (p - q) div (p + q)"
    pairs = (sized.selectExpr("lang", "source", "kept", f"{share(0, 'size')} AS p")
             .join(sized.selectExpr("lang", "source AS item", f"{share(0, 'size')} AS q"), "lang").where("source <> item")
             .join(changes.groupBy("lang", "source", "item").agg(F.sum("change").alias("change")), ["lang", "source", "item"], "left")
             .selectExpr("lang", "source", "'pair' AS part", "item", f"kept * ({gap}) + coalesce(change, 0) AS value"))
    typical = (terms.selectExpr("lang", "term AS item", "total", "inline(held)").join(sized, ["lang", "source"])
               .selectExpr("lang", "source", "item", f"{share('count', 'size')} AS p", f"{share('total', 'lang_size')} AS q")
               .where("p > q").selectExpr("lang", "source", "'term' AS part", "item", f"{gap} AS value"))
    ranked = "CAST(row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS int) AS rank"
    return pairs.selectExpr("*", ranked).union(typical.selectExpr("*", ranked).where(f"rank <= {int(top)}"))
