"""Near-duplicate documents by MinHash bands and odd sketches.

Each document's set of word shingles is sampled by MinHash. Bands of samples
propose links. A second, larger MinHash sample (the smallest hash in each of
many ranges) is folded into a parity bitmap, the odd sketch: the XOR of two
sketches counts the samples that differ, which is precise for similar sets.
Proposals whose sketches differ too much are discarded, the rest are confirmed
on the full shingle sets. Documents with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import written
from .text import mix, shingle_sets, slices

# 24 bands of 4 samples: a pair at similarity 0.8 shares no band in about
# three of a million cases.
BANDS = 24
ROWS = 4
# Ranges of the hashes that give one sample each to the odd sketch, and its size.
RANGES = 2048
SKETCH_BITS = 2048
# Standard deviations of the sketch's estimate by which a proposal may miss
# the threshold before it is discarded.
SURE = 4.0
# Hashes handled at once for one document, which bounds memory for long texts.
_STEP = 4096
# Documents, and bytes of their shingles, that are compared with one another in
# one task at most. Larger groups are cut into blocks.
BLOCK = 1024
BLOCK_BYTES = 32 << 20

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_SIGNED = "doc_id long, n_shingles long, set_key binary, bands array<long>, n_samples int, sketch binary"


def _samples(hashes: np.ndarray) -> np.ndarray:
    """MinHash samples of one set."""
    best = np.full(len(_SEEDS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(hashes), _STEP):
        spread = hashes[None, k:k + _STEP] * _SEEDS[:, None]
        np.minimum(best, (spread ^ (spread >> np.uint64(32))).min(axis=1), out=best)
    return best


def odd_sketches(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parity bitmaps, as packed bytes, of sorted sets of hashes, and how many
    samples each holds."""
    n = len(bounds) - 1
    doc = np.repeat(np.arange(n), np.diff(bounds))
    span = doc * RANGES + (hashes // np.uint64((1 << 64) // RANGES)).astype(np.int64)
    lowest = np.diff(span, prepend=-1) != 0
    cell = doc[lowest] * SKETCH_BITS + (mix(hashes[lowest]) % np.uint64(SKETCH_BITS)).astype(np.int64)
    parity = np.bincount(cell, minlength=SKETCH_BITS * n) & 1
    return (np.packbits(parity.astype(np.uint8).reshape(n, SKETCH_BITS), axis=1),
            np.bincount(doc[lowest], minlength=n))


def close(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, samples: np.ndarray, threshold: float) -> np.ndarray:
    """Whether pairs of sketches can belong to sets of at least ``threshold``
    similarity. ``sizes`` and ``samples`` are sums over the two sets."""
    union = sizes / (1 + threshold)
    filled = RANGES * (1 - np.exp(-union / RANGES))
    differ = samples - 2 * threshold * filled
    # The more of the union is sampled, the less the estimate varies.
    unseen = 1 - filled / np.maximum(union, 1)
    # How many ranges the union fills varies too, most for small sets.
    empty = np.exp(-union / RANGES)
    chance = RANGES * empty * (1 - (1 + union / RANGES) * empty)
    expected = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** np.maximum(differ, 0))
    spread = np.sqrt(4 * filled * threshold * (1 - threshold) * unseen + 4 * threshold ** 2 * chance
                     + 2 * np.maximum(differ, 0) ** 2 / SKETCH_BITS)
    return np.bitwise_count(x ^ y).sum(axis=-1) <= expected + SURE * spread + 1


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Set size, set digest, band hashes and odd sketch of each document."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                hashes, bounds = shingle_sets(part, size)
                n = len(bounds) - 1
                samples = np.array([_samples(hashes[a:b]) for a, b in zip(bounds, bounds[1:])],
                                   dtype=np.uint64).reshape(n, len(_SEEDS))
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)])
                        for x in (hashes, mix(hashes ^ np.uint64(0x51ED27)))]
                digest = np.stack([x[bounds[1:]] - x[bounds[:-1]] for x in sums], axis=1)
                key = np.zeros((n, BANDS), dtype=np.uint64)
                for k in range(ROWS):
                    key = mix(key + samples[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
                sketches, held = odd_sketches(hashes, bounds)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, n),
                    pa.array(np.diff(bounds).astype(np.int64)),
                    pa.array([x.tobytes() for x in digest], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, BANDS * n + 1, BANDS), pa.int32()),
                                             pa.array(key.ravel().view(np.int64))),
                    pa.array(held.astype(np.int32)),
                    pa.array([x.tobytes() for x in sketches], pa.binary())],
                    names=["doc_id", "n_shingles", "set_key", "bands", "n_samples", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(signed, _SIGNED)


def _bits(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), SKETCH_BITS // 8)


def _with_close_sketches(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) that their sketches leave possible."""
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, samples = (batch.column(c).to_numpy() for c in (2, 3))
            keep = close(_bits(batch.column(4)), _bits(batch.column(5)), sizes, samples, threshold)
            yield batch.select([0, 1]).filter(pa.array(keep))

    facts = "id AS {0}, n_shingles AS n{0}, n_samples AS m{0}, sketch AS s{0}"
    return (pairs.join(nodes.selectExpr(*facts.format("a").split(", ")), "a")
            .join(nodes.selectExpr(*facts.format("b").split(", ")), "b")
            .selectExpr("a", "b", "na + nb AS n", "ma + mb AS m", "sa", "sb")
            .mapInArrow(chosen, "a long, b long"))


def shingle_bytes(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``id`` and ``items``, the sorted shingle set, of the documents ``wanted`` (``id``)."""
    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                hashes, bounds = shingle_sets(part, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(bounds) - 1),
                     pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    names=["id", "items"])

    return (docs.select("doc_id", "text").join(wanted.selectExpr("id AS doc_id").distinct(), "doc_id", "left_semi")
            .mapInArrow(as_sets, "id long, items binary"))


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough:
    100 * intersection >= ``percent`` * union."""
    sets = written(shingle_bytes(docs, pairs.selectExpr("a AS id").union(pairs.selectExpr("b")), size))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (pairs.select("a", "b")
            .join(sets.selectExpr("id AS a", "items AS xs"), "a")
            .join(sets.selectExpr("id AS b", "items AS ys"), "b")
            .select("a", "b", "xs", "ys").mapInArrow(compared, "a long, b long"))


def _in_blocks(members: DataFrame, group: str, weight: str = "0") -> DataFrame:
    """Each member once for every pair of blocks (``i``, ``j``) of its group that
    its own block ``mine`` is part of. Groups of one component are left out."""
    sizes = (members.groupBy(group)
             .agg(F.count("*").alias("n"), F.expr(f"sum({weight})").alias("bytes"),
                  F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
             .selectExpr(group, f"CAST(greatest(ceil(n / {BLOCK}), ceil(bytes / {BLOCK_BYTES})) AS int) AS blocks"))
    return (members.join(sizes, group)
            .selectExpr("*", "CAST(pmod(xxhash64(id), blocks) AS int) AS mine")
            .selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
            .selectExpr("* except (other, blocks)", "least(mine, other) AS i", "greatest(mine, other) AS j"))


class _Groups:
    """Union-find over the members of one task. A member is only compared with
    those that it is not yet joined with, so joining n members gives at most
    n - 1 links, however many pairs are similar."""

    def __init__(self, table: pa.Table, threshold: float):
        self.id, self.component, size, held, mine = (
            table.column(c).to_numpy() for c in ("id", "component", "n_shingles", "n_samples", "mine"))
        self.label = np.unique(self.component, return_inverse=True)[1]
        self.bits, self.size, self.held, self.threshold = _bits(table.column("sketch")), size, held, threshold
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        self.left, self.right, self.one_block = np.flatnonzero(mine == i), np.flatnonzero(mine == j), i == j

    def near(self, k: int) -> np.ndarray:
        """Members not yet joined with ``k`` whose sketches are close to its own.
        Inside one block each pair comes up once."""
        other = self.right[np.searchsorted(self.right, k):] if self.one_block else self.right
        other = other[self.label[other] != self.label[k]]
        return other[close(self.bits[other], self.bits[k], self.size[other] + self.size[k],
                           self.held[other] + self.held[k], self.threshold)]

    def join(self, k: int, found: np.ndarray) -> np.ndarray:
        """Join ``k`` with all of ``found``; returns one of each group it met."""
        labels, first = np.unique(self.label[found], return_index=True)
        self.label[np.isin(self.label, labels)] = self.label[k]
        return found[first]


def _neighbourhoods(members: DataFrame, threshold: float) -> DataFrame:
    """Links (``a``, ``b``) that connect all components with members that share
    a bucket and have close sketches."""
    def linked(table: pa.Table) -> pa.Table:
        groups, found = _Groups(table, threshold), [np.empty((2, 0), dtype=np.int64)]
        for k in groups.left:
            met = groups.component[groups.join(k, groups.near(k))]
            found.append(np.stack([np.full(len(met), groups.component[k]), met]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b})

    return _in_blocks(members, "bucket").groupBy("bucket", "i", "j").applyInArrow(linked, "a long, b long").distinct()


def _joining_links(members: DataFrame, threshold: float, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between similar members of a neighbourhood, confirmed
    on the full sets ``items``. Of those inside one task only the ones that join
    two groups are kept."""
    def linked(table: pa.Table) -> pa.Table:
        groups, found = _Groups(table, threshold), [np.empty((2, 0), dtype=np.int64)]
        items = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table.column("items")]
        for k in groups.left:
            near = groups.near(k)
            if not len(near):
                continue
            mine, all_ = items[k], np.concatenate([items[x] for x in near])
            spot = np.minimum(np.searchsorted(mine, all_), len(mine) - 1)
            shared = np.add.reduceat(mine[spot] == all_, np.concatenate([[0], np.cumsum(groups.size[near])[:-1]]), dtype=np.int64)
            near = near[100 * shared >= percent * (groups.size[near] + len(mine) - shared)]
            met = groups.id[groups.join(k, near)]
            found.append(np.stack([np.full(len(met), groups.id[k]), met]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b})

    return (_in_blocks(members, "neighbourhood", "8 * n_shingles").groupBy("neighbourhood", "i", "j")
            .applyInArrow(linked, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Component of similar documents that each document belongs to.

    Two documents are linked when 100 * shared shingles >= ``percent`` * all
    their shingles. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (true for
    that smallest id), one row per row of ``docs``. Documents without words
    and null texts have no shingles and are linked with nothing; null ids form
    a component of their own. Other columns of ``docs`` are ignored.

    First each member of a bucket is compared with the bucket's smallest
    member, which joins most copies in linear work. Where a bucket still holds
    several components, those with close sketches form neighbourhoods, and the
    members of a neighbourhood are compared on their full sets.
    """
    threshold = percent / 100
    signed = written(signatures(docs, size))
    nodes = written(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
                    .agg(F.min(F.struct("doc_id", "bands", "n_shingles", "n_samples", "sketch")).alias("x"))
                    .selectExpr("set_key", "x.doc_id AS id", "x.* except (doc_id)"))
    banded = nodes.selectExpr("id", "explode(bands) AS bucket")
    shared = banded.groupBy("bucket").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    members = written(banded.join(shared, "bucket").select("bucket", "id", "a"))
    sketches = nodes.select("id", "n_shingles", "n_samples", "sketch")
    stars = written(members.where("id <> a").selectExpr("a", "id AS b").distinct())
    links = written(confirmed(written(_with_close_sketches(stars, sketches, threshold)), docs, size, percent))
    joined = components(links)
    placed = (members.select("bucket", "id").join(joined, "id", "left")
              .selectExpr("bucket", "id", "coalesce(component, id) AS component"))
    apart = placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
    open_buckets = written(placed.join(apart, "bucket", "left_semi").join(sketches, "id"))
    nearby = written(_neighbourhoods(open_buckets, threshold))
    if not nearby.isEmpty():
        groups = components(nearby).selectExpr("id AS component", "component AS neighbourhood")
        members = written(open_buckets.drop("bucket").distinct().join(groups, "component"))
        more = _joining_links(members.join(shingle_bytes(docs, members, size), "id"), threshold, percent)
        joined = components(links.union(more))
    found = nodes.join(joined, "id", "left").selectExpr("set_key", "coalesce(component, id) AS component")
    return (signed.join(found, "set_key", "left")
            .selectExpr("doc_id", "n_shingles",
                        "CASE WHEN n_shingles > 0 THEN coalesce(component, doc_id) ELSE doc_id END AS component_id")
            .selectExpr("*", "doc_id <=> component_id AS kept"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without all but one document of each group of
    similar ones. Rows with equal ids are one document and stay or go
    together; rows without an id stay."""
    gone = near_duplicates(docs, size, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
