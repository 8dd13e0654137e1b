"""Lines that nearly repeat elsewhere in the corpus.

Lines are compared as sets of character shingles. MinHash values of the
shingles are banded with high recall; lines that share a band are verified by
the exact Jaccard similarity of their full shingle sets; union-find over the
cluster joins similar lines, and each component keeps the one line that comes
first. Spark partitions, joins and shuffles; shingles are hashed and compared
as arrays inside its tasks.

Signatures cover the same shingles as the exact comparison, so the chance that
two similar lines share a band follows from their similarity alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import written
from .text import Slice, Spans, lines, mix, slices

SHINGLE = 5
# Sixteen bands of five values: lines at similarity 0.8 share a band in 99.8 % of
# cases.
BANDS = 16
ROWS = 5
# Lines, and characters of them, that are compared with one another in one
# step at most. Larger buckets are cut into blocks.
BLOCK = 2048
BLOCK_CHARS = 4 << 20
# Shingles that are signed at once, few enough for the processor's cache.
_STEP = 1 << 15

_SEEDS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SPREAD, _SPREAD_TWICE = (np.uint64(pow(0x9E3779B97F4A7C15, k, 1 << 64)) for k in (1, 2))
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def _stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder, then free the disk that its shuffles
    took: later steps read the stored table alone."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, "false")
    conf.set(name, "true")
    try:
        return written(df)
    finally:
        conf.set(name, before)


def _text_lines(part: Slice) -> tuple[Spans, np.ndarray]:
    """The lines of a slice that hold more than white space, and the number of
    each in its text, from 0."""
    found = lines(part)
    at = np.arange(len(found.doc)) - np.searchsorted(found.doc, found.doc)
    full = found.end > found.start
    # Few lines begin with white space; only those are looked through.
    for k in np.flatnonzero(full)[_WHITE[part.data[found.start[full]]]]:
        full[k] = not _WHITE[part.data[found.start[k]:found.end[k]]].all()
    return Spans(*(x[full] for x in (found.start, found.end, found.doc, found.hash))), at[full]


def _distinct_lines(part: Slice) -> Spans:
    """One of each group of equal lines of a slice, in text order."""
    found, _ = _text_lines(part)
    first = np.sort(np.unique(found.hash, return_index=True)[1])
    return Spans(found.start[first], found.end[first], found.doc[first], found.hash[first])


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """One value per character of ``data``, and where each character begins;
    None if every character is one byte."""
    if not len(data) or data.max() < 0x80:
        return data, None
    head = (data & 0xC0) != 0x80
    heads, chars = np.append(np.flatnonzero(head), len(data)), data[head].astype(np.uint32)
    wide = np.flatnonzero(chars >= 0x80)
    for k in (1, 2, 3):
        wide = wide[heads[wide] + k < heads[wide + 1]]
        chars[wide] = chars[wide] << np.uint32(8) | data[heads[wide] + k]
    return chars, heads


def _shingles(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the runs of five characters in ``data``, and where those of
    each line begin and end. A shorter line has itself as its one run."""
    chars, heads = _characters(data)
    first, last = (start, end) if heads is None else (np.searchsorted(heads, start), np.searchsorted(heads, end))
    found = np.zeros(len(chars) + 1, dtype=np.uint64)
    for a in range(0, len(chars) - SHINGLE + 1, _STEP):
        one = chars[a:a + _STEP + SHINGLE - 1].astype(np.uint64)
        two = one[:-1] * _SPREAD
        two += one[1:]
        runs = found[a:a + len(one) - SHINGLE + 1]
        np.multiply(two[:-3], _SPREAD_TWICE, out=runs)
        runs += two[2:-1]
        runs *= _SPREAD
        runs += one[4:]
        runs ^= runs >> np.uint64(32)
        runs *= _SPREAD
    short = np.flatnonzero(last - first < SHINGLE)
    whole = np.zeros(len(short), dtype=np.uint64)
    for k in range(SHINGLE - 1):
        has = last[short] - first[short] > k
        whole[has] = mix(whole[has] + chars[first[short[has]] + k] + np.uint64(1))
    found[first[short]] = whole
    return found, first, np.maximum(last - SHINGLE + 1, first + 1)


def _min_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """MinHash values, one row per seed, of lines whose shingles lie between
    ``first`` and ``last``."""
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    best = np.empty((len(_SEEDS), len(first)), dtype=np.uint32)
    room = np.empty(_STEP, dtype=np.uint32)
    a = 0
    while a < len(first):
        b = max(a + 1, int(np.searchsorted(last, first[a] + _STEP)))
        some = hashes[first[a]:last[b - 1]]
        # Every second stretch lies between two lines and is left out.
        bounds = (np.stack([first[a:b], last[a:b]], axis=1).ravel() - first[a])[:-1]
        spread = room[:len(some)] if len(some) <= len(room) else np.empty_like(some)
        # The hashes are random already, so a product orders them anew.
        for k, seed in enumerate(_SEEDS):
            np.multiply(some, seed, out=spread)
            best[k, a:b] = np.minimum.reduceat(spread, bounds)[::2]
        a = b
    return best


def _spots(docs: DataFrame) -> DataFrame:
    """Every line with more than white space: ``key`` (its hash), ``doc_id``
    and ``at``."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found, at = _text_lines(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.hash.view(np.int64)), batch.column(0).take(pa.array(found.doc + part.first)),
                     pa.array(at)], names=["key", "doc_id", "at"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.where("doc_id IS NOT NULL").select("doc_id", "text")
            .mapInArrow(placed, f"key long, doc_id {kind}, at long").distinct())


def _buckets(docs: DataFrame) -> DataFrame:
    """``key`` and ``bucket`` for each band of each line."""
    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                found = _distinct_lines(part)
                least = _min_hashes(*_shingles(part.data, found.start, found.end)).astype(np.uint64)
                for band in range(BANDS):
                    bucket = np.full(len(found.hash), band, dtype=np.uint64)
                    for value in least[band * ROWS:(band + 1) * ROWS]:
                        bucket = mix(bucket + value)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x.view(np.int64)) for x in (found.hash, bucket)], names=["key", "bucket"])

    return docs.where("doc_id IS NOT NULL").select("text").mapInArrow(banded, "key long, bucket long")


def _texts(docs: DataFrame) -> DataFrame:
    """``key`` and ``line`` of each distinct line."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                found, data = _distinct_lines(part), part.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.hash.view(np.int64)),
                     pa.array([data[a:b] for a, b in zip(found.start, found.end)], pa.binary()).cast(pa.string())],
                    names=["key", "line"])

    return (docs.where("doc_id IS NOT NULL").select("text").mapInArrow(cut, "key long, line string")
            .groupBy("key").agg(F.min("line").alias("line")))


def _members(docs: DataFrame) -> DataFrame:
    """``bucket`` and ``key`` of lines that share a bucket. Of buckets with the
    same lines one is kept."""
    # Windows keep the lines beside their bucket's facts, so all of them are
    # signed and shuffled once. Most buckets hold one line and are left out
    # before the facts that only tell shared ones apart are gathered.
    ends = {"lo": "min(key)", "hi": "max(key)"}
    # Copies of a line from several tasks must not cancel out.
    sums = {"n": "count(*)", "low": "sum(key & 16777215)", "high": "sum(shiftrightunsigned(key, 40))"}
    facts, over = [*ends, *sums], "OVER (PARTITION BY bucket)"
    shared = _stored(_buckets(docs).selectExpr("*", *(f"{f} {over} AS {n}" for n, f in ends.items())).where("lo <> hi")
                     .selectExpr("*", *(f"{f} {over} AS {n}" for n, f in sums.items())))
    chosen = shared.groupBy(*facts).agg(F.min("bucket").alias("bucket")).select("bucket")
    return shared.select("bucket", "key").join(chosen, "bucket", "left_semi").distinct()


def _sets(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
    """The distinct values of each stretch of ``hashes``, in order. Sorts the
    stretches in place."""
    new = np.ones(len(hashes), dtype=bool)
    for a, b in zip(first.tolist(), last.tolist()):
        hashes[a:b].sort()
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    new[first] = True
    place = np.concatenate([[0], np.cumsum(new)])
    kept = hashes[new]
    return [kept[a:b] for a, b in zip(place[first].tolist(), place[last].tolist())]


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of all their values."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def _joining(sets: list[np.ndarray], side: np.ndarray, label: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets from different sides that join two groups.

    A set is only compared with those it is not yet joined with, so n sets
    give at most n - 1 pairs, however many are similar. ``label`` names the
    group that each belongs to at first, and is changed."""
    if len(sets) == 2:
        if label[0] != label[1] and side[0] != side[1] and _alike(*sets, percent):
            yield 0, 1
        return
    sizes, groups = np.array([len(s) for s in sets]), len(set(label.tolist()))
    for k, mine in enumerate(sets[:-1]):
        other = np.arange(k + 1, len(sets))
        other = other[(label[other] != label[k]) & (side[other] != side[k])
                      & (100 * np.minimum(sizes[other], sizes[k]) >= percent * np.maximum(sizes[other], sizes[k]))]
        if not len(other):
            continue
        theirs = np.concatenate([sets[o] for o in other])
        same = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
        shared = np.add.reduceat(same, np.cumsum(sizes[other]) - sizes[other], dtype=np.int64)
        for o in other[100 * shared >= percent * (sizes[other] + len(mine) - shared)]:
            if label[o] != label[k]:
                label[label == label[o]] = label[k]
                groups -= 1
                yield k, o
        if groups == 1:
            return


def _links(dealt: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the similar lines of each ``bucket``,
    ``i``, ``j``. Lines of one ``component`` count as joined, and lines with
    the same ``side`` are not compared."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part in slices(batch.column(6)):
                hashes, first, last = _shingles(part.data, part.bounds[:-1], part.bounds[1:])
                facts = (batch.column(c).slice(part.first, len(first)).to_pylist() for c in range(6))
                yield from zip(*facts, _sets(hashes, first, last))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[list, list] = [], []
        for _, group in groupby(rows(batches), itemgetter(0, 1, 2)):
            _, _, _, key, side, component, sets = zip(*group)
            for a, b in _joining(list(sets), np.array(side), np.array(component), percent):
                found[0].append(key[a])
                found[1].append(key[b])
            if len(found[0]) >= BLOCK:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["a", "b"])
                found = [], []
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["a", "b"])

    tasks = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (dealt.select("bucket", "i", "j", "key", "side", "component", "line")
            .repartition(tasks, "bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
            .mapInArrow(linked, "a long, b long"))


def _between_blocks(placed: DataFrame) -> DataFrame:
    """Lines of large buckets (``bucket``, ``block``, ``key``, ``component``)
    once for each pair of blocks that do not form one component."""
    blocks = placed.groupBy("bucket", "block").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    pairs = (blocks.alias("x").join(blocks.alias("y"), F.expr(
        "x.bucket = y.bucket AND x.block < y.block AND least(x.lo, y.lo) <> greatest(x.hi, y.hi)"))
        .selectExpr("x.bucket", "x.block AS i", "y.block AS j", "explode(array(x.block, y.block)) AS block"))
    return placed.join(pairs, ["bucket", "block"]).selectExpr("bucket", "i", "j", "key", "block AS side", "component")


def similar_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Components of similar distinct lines: ``key`` and ``component``. Lines
    that resemble no other line do not appear.

    The lines of a bucket are compared inside one task. A bucket too large for
    that is cut into blocks, each with the bucket's smallest line, which joins
    most of them in linear work; then pairs of blocks that still hold several
    components are compared.
    """
    members = _stored(_members(docs))
    texts = _stored(_texts(docs).join(members.select("key").distinct(), "key", "left_semi"))
    sizes = (members.join(texts.selectExpr("key", "length(line) AS size"), "key").groupBy("bucket")
             .agg(F.min("key").alias("centre"),
                  F.expr(f"CAST(greatest(ceil(count(*) / {BLOCK}), ceil(sum(size) / {BLOCK_CHARS})) AS bigint)")
                  .alias("blocks")))
    placed = _stored(members.join(sizes, "bucket")
                     .selectExpr("*", "pmod(xxhash64(key), blocks) AS block"))
    inside = (placed.join(texts, "key")
              .selectExpr("*", "explode(CASE WHEN key = centre THEN sequence(0L, blocks - 1) ELSE array(block) END) AS i")
              .selectExpr("bucket", "i", "i AS j", "key", "key AS side", "key AS component", "line"))
    links = _stored(_links(inside, percent))
    found = components(links).selectExpr("id AS key", "component")
    large = _stored(placed.where("blocks > 1").select("bucket", "block", "key").join(found, "key", "left")
                    .selectExpr("bucket", "block", "key", "coalesce(component, key) AS component"))
    apart = _stored(_between_blocks(large))
    if apart.isEmpty():
        return found
    return components(links.union(_links(apart.join(texts, "key"), percent))).selectExpr("id AS key", "component")


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines to drop so that one line of each group of similar ones is left.

    Lines are similar when they share ``percent`` of their distinct runs of
    five characters (a shorter line is one run); equal lines always are. The
    line that stays is the first one in the document with the smallest id.
    Returns, per row of ``docs`` with an id: ``doc_id``, ``n_lines`` (lines
    with more than white space), ``n_removed`` and ``removed_lines``, their
    sorted numbers in the text from 0. Null and empty texts have no lines;
    rows that repeat an id are one document.
    """
    spots = _stored(_spots(docs))
    first = spots.groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("place"), F.count("*").alias("n"))
    joined = (first.join(similar_lines(docs, percent), "key", "left")
              .where("n > 1 OR component IS NOT NULL")
              .selectExpr("key", "place", "coalesce(component, key) AS component"))
    joined = _stored(joined)
    stays = joined.groupBy("component").agg(F.min("place").alias("stays"))
    keep = joined.join(stays, "component").select("key", "stays")
    gone = (spots.join(keep, "key").where("doc_id <> stays.doc_id OR at <> stays.at")
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("removed_lines")))
    counts = spots.groupBy("doc_id").agg(F.count("*").alias("n_lines"))
    return (docs.where("doc_id IS NOT NULL").select("doc_id").distinct()
            .join(counts, "doc_id", "left").join(gone, "doc_id", "left")
            .selectExpr("doc_id", "coalesce(n_lines, 0L) AS n_lines",
                        "CAST(coalesce(size(removed_lines), 0) AS bigint) AS n_removed",
                        "coalesce(removed_lines, array()) AS removed_lines"))


def without_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` with the lines in ``removed`` (``doc_id``, ``removed_lines``)
    taken out of their texts."""
    marked = removed.where("size(removed_lines) > 0").selectExpr("doc_id", "removed_lines AS _gone")
    text = ("CASE WHEN _gone IS NULL THEN text ELSE array_join(filter(split(text, '\\n'), "
            "(l, i) -> NOT array_contains(_gone, i)), '\n') END AS text")
    return docs.join(marked, "doc_id", "left").selectExpr(
        *(text if c == "text" else f"`{c}`" for c in docs.columns))
