"""Byte passages that repeat from document to document, removed exactly.

A passage is any stretch of WINDOW bytes that also starts in a document with a
smaller id. Windows are compared where equal ones must meet: every window is
assigned to the smallest hash among the short byte runs inside it, which equal
windows share. Neighbouring windows mostly have the same smallest hash and
travel together as one stretch of text.

First only the hashes are exchanged, which tells the stretches whose hash
occurs in other documents. The text of those stretches alone is then dealt out
by hash, and all their windows are compared. What one slice of documents can
settle by itself is never sent, so a passage that a third of all documents
share adds one entry per slice, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import Slice, mix, prefix_hashes, run_hashes, slices, span_hashes

WINDOW = 50
# Length of the short runs; a window holds WINDOW - RUN + 1 of them.
RUN = 16
# Text whose hashes are compared in one task; comparing takes about 60 times
# its size in memory.
TASK_BYTES = 1 << 22


@dataclass
class Stretches:
    """Neighbouring windows with the same smallest hash: the first window's
    start, the end of the last one, the document's number, and the hash."""
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    key: np.ndarray

    def take(self, at: np.ndarray) -> Stretches:
        return Stretches(self.start[at], self.end[at], self.doc[at], self.key[at])


def stretches(part: Slice, prefix: np.ndarray) -> Stretches:
    n = len(part.data) - WINDOW + 1
    if n <= 0:
        return Stretches(*(np.empty(0, dtype=np.int64) for _ in range(3)), np.empty(0, dtype=np.uint64))
    low = run_hashes(prefix, RUN)
    width, wanted = 1, WINDOW - RUN + 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    doc = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
    whole = doc[:n] == doc[WINDOW - 1:]
    new = np.ones(n, dtype=bool)
    new[1:] = (low[1:] != low[:-1]) | (doc[1:n] != doc[:n - 1]) | ~whole[:-1]
    start = np.flatnonzero(new & whole)
    last = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
    return Stretches(start, last + WINDOW, doc[start], mix(low[start]))


def _short(key: np.ndarray) -> np.ndarray:
    """Half of each hash. Inside one task, which the other half chooses, it is
    nearly as telling, and a false match only sends some text in vain."""
    return (key >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _lists(values: np.ndarray, cuts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))


def _shared_keys(docs: DataFrame, tasks: int) -> DataFrame:
    """``doc_id`` and ``keys``: hashes of its stretches that other documents have."""
    kind = "task int, settled boolean, docs array<long>, keys array<int>"

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in slices(batch.column(1)):
                found = stretches(part, prefix_hashes(part.data))
                key, doc = found.key, ids[part.first + found.doc]
                order = np.lexsort((doc, key))
                key, doc = key[order], doc[order]
                fresh = np.ones(len(key), dtype=bool)
                fresh[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
                key, doc = key[fresh], doc[fresh]
                first = np.ones(len(key), dtype=bool)
                first[1:] = key[1:] != key[:-1]
                several = np.append(~first[1:], False) | ~first
                # One document asks for each hash; the others know already.
                for settled, rows in ((False, np.flatnonzero(first)), (True, np.flatnonzero(several))):
                    task = (key[rows] % np.uint64(tasks)).astype(np.int64)
                    if settled:
                        task = np.full(len(rows), (part.first + int(ids[0] or 0)) % tasks)
                    rows = rows[np.lexsort((doc[rows], task))]
                    task = np.sort(task)
                    names, cuts = np.unique(task, return_index=True)
                    cuts = np.append(cuts, len(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, pa.int32()), pa.array(np.full(len(names), settled)),
                         _lists(doc[rows], cuts, pa.int64()), _lists(_short(key[rows]), cuts, pa.int32())],
                        names=["task", "settled", "docs", "keys"])

    def answered(group: pa.Table) -> pa.Table:
        out_doc, out_key = [], []
        for settled in (True, False):
            rows = group.filter(pa.array(group.column("settled").to_numpy() == settled))
            doc, key = (np.concatenate([np.empty(0, kind), *(c.flatten().to_numpy() for c in rows.column(n).chunks)])
                        for n, kind in (("docs", np.int64), ("keys", np.int32)))
            if not settled:
                order = np.argsort(key, kind="stable")
                doc, key = doc[order], key[order]
                same = np.zeros(len(key) + 1, dtype=bool)
                same[1:-1] = key[1:] == key[:-1]
                again = same[1:] | same[:-1]
                doc, key = doc[again], key[again]
            out_doc.append(doc)
            out_key.append(key)
        doc, key = np.concatenate(out_doc), np.concatenate(out_key)
        order = np.argsort(doc, kind="stable")
        names, cuts = np.unique(doc[order], return_index=True)
        return pa.table({"doc_id": pa.array(names, pa.int64()),
                         "keys": _lists(key[order], np.append(cuts, len(doc)), pa.int32())})

    return (docs.mapInArrow(asked, kind).groupBy("task").applyInArrow(answered, "doc_id long, keys array<int>")
            .groupBy("doc_id").agg(F.flatten(F.collect_list("keys")).alias("keys")))


def _repeated_spans(docs: DataFrame, tasks: int) -> DataFrame:
    """``doc_id``, ``starts`` and ``ends`` of bytes that an earlier document has."""
    kind = ("task int, docs array<long>, offsets array<int>, lengths array<int>, settled array<boolean>, text binary")

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in slices(batch.column(1)):
                prefix = prefix_hashes(part.data)
                found = stretches(part, prefix)
                asked = batch.column(2).slice(part.first, part.last - part.first)
                of = np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy())
                wanted = asked.flatten().to_numpy().view(np.uint32) ^ mix(of.astype(np.uint64))
                found = found.take(np.isin(_short(found.key).view(np.uint32) ^ mix(found.doc.astype(np.uint64)), wanted))
                # Equal stretches of a slice: only the one of the smallest id
                # has to be compared with other slices.
                content = span_hashes(prefix, found.start, found.end)
                doc = ids[part.first + found.doc]
                order = np.lexsort((doc, content))
                lead = np.ones(len(order), dtype=bool)
                lead[1:] = content[order][1:] != content[order][:-1]
                least = doc[order][np.flatnonzero(lead)[np.cumsum(lead) - 1]] if len(order) else doc
                settled = np.zeros(len(order), dtype=bool)
                settled[order] = doc[order] > least
                task = (found.key % np.uint64(tasks)).astype(np.int64)
                rows = np.argsort(task, kind="stable")
                task = np.sort(task)
                names, cuts = np.unique(task, return_index=True)
                cuts = np.append(cuts, len(rows))
                length = found.end[rows] - found.start[rows]
                carried = np.where(settled[rows], 0, length)
                ends = np.cumsum(carried)
                at = np.repeat(found.start[rows] - (ends - carried), carried) + np.arange(ends[-1] if len(ends) else 0)
                text = part.data[at]
                edges = np.concatenate([[0], ends])[cuts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int32()), _lists(doc[rows], cuts, pa.int64()),
                     _lists(found.start[rows] - part.bounds[found.doc[rows]], cuts, pa.int32()),
                     _lists(length, cuts, pa.int32()), _lists(settled[rows], cuts, pa.bool_()),
                     pa.array([text[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())],
                    names=["task", "docs", "offsets", "lengths", "settled", "text"])

    def compared(group: pa.Table) -> pa.Table:
        flat = lambda name: np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in group.column(name).chunks])
        doc, offset, length, settled = (flat(n) for n in ("docs", "offsets", "lengths", "settled"))
        starts, ends, owners = [offset[settled]], [(offset + length)[settled]], [doc[settled]]
        doc, offset, length = doc[~settled], offset[~settled].astype(np.int64), length[~settled].astype(np.int64)
        data = np.frombuffer(b"".join(group.column("text").to_pylist()), dtype=np.uint8)
        prefix = prefix_hashes(data)
        count = length - WINDOW + 1
        own = np.repeat(np.arange(len(doc)), count)
        inside = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
        at = (np.cumsum(length) - length)[own] + inside
        window = run_hashes(prefix, WINDOW)[at] if len(at) else np.empty(0, dtype=np.uint64)
        order = np.lexsort((doc[own], window))
        lead = np.ones(len(order), dtype=bool)
        lead[1:] = window[order][1:] != window[order][:-1]
        hit = np.zeros(len(order), dtype=bool)
        if len(order):
            hit[order] = doc[own][order] > doc[own][order][np.flatnonzero(lead)[np.cumsum(lead) - 1]]
        # Neighbouring windows that repeat form one span.
        begin = hit & ~np.concatenate([[False], hit[:-1] & (own[1:] == own[:-1])])[:len(hit)]
        stop = hit & ~np.concatenate([hit[1:] & (own[1:] == own[:-1]), [False]])[:len(hit)]
        starts.append((offset[own] + inside)[begin])
        ends.append((offset[own] + inside)[stop] + WINDOW)
        owners.append(doc[own[begin]])
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        names, cuts = np.unique(owner[order], return_index=True)
        cuts = np.append(cuts, len(owner))
        return pa.table({"doc_id": pa.array(names, pa.int64()),
                         "starts": _lists(np.concatenate(starts)[order], cuts, pa.int32()),
                         "ends": _lists(np.concatenate(ends)[order], cuts, pa.int32())})

    asking = docs.join(_shared_keys(docs, tasks), "doc_id").select("doc_id", "text", "keys")
    return (asking.mapInArrow(sent, kind).groupBy("task")
            .applyInArrow(compared, "doc_id long, starts array<int>, ends array<int>")
            .groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"),
                                   F.flatten(F.collect_list("ends")).alias("ends")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Texts without the passages of WINDOW bytes or more that start in a
    document with a smaller id as well.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed stretches) and ``kept``, the
    bytes that are left. All passages are judged on the texts as given. A null
    text counts as empty; rows without an id keep their text; rows that repeat
    an id must repeat its text. Texts may hold up to 2**31 bytes.
    """
    named = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    total = named.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = _repeated_spans(named, max(parts, total // TASK_BYTES))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, bytes]] = []
            for text, starts, ends in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                data = (text or "").encode()
                step = np.zeros(len(data) + 2, dtype=np.int32)
                np.add.at(step, np.array(starts or [], dtype=int) + 1, 1)
                np.add.at(step, np.array(ends or [], dtype=int) + 1, -1)
                gone = np.cumsum(step)[:-1] > 0
                kept = np.frombuffer(data, dtype=np.uint8)[~gone[1:]].tobytes()
                rows.append((len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept))
            n, removed, runs, kept_ = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept_, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # Both joins take the same texts by id, so these are shuffled once.
    rest = docs.where("doc_id IS NULL OR text IS NULL").selectExpr(
        "doc_id", "text", "CAST(NULL AS array<int>) AS starts", "CAST(NULL AS array<int>) AS ends")
    return (named.join(spans, "doc_id", "left").select("doc_id", "text", "starts", "ends").union(rest)
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
