"""Shards ordered along a Hilbert curve over document metadata.

Language, source and size are quantised, and documents are sorted by their
cell's place on a Hilbert curve and cut into equal runs. Documents that are
alike in all three dimensions thus share a shard, so a reader that filters on
any of them can skip whole files by their column statistics.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import in_order

BITS = 5


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points given as columns of ``axes``, each
    coordinate below 2**bits. Neighbours on the curve are neighbours in space.

    Works from the highest bit down: each bit plane swaps or mirrors the lower
    bits of the axes, which turns the curve inside the cell the point is in.
    """
    x = axes.astype(np.int64).copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(n):
            set_ = (x[k] >> level) & 1 == 1
            swap = (x[0] ^ x[k]) & low
            x[0] ^= np.where(set_, low, swap)
            x[k] ^= np.where(set_, 0, swap)
    for k in range(1, n):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[n - 1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for k in range(n):
            place = (place << 1) | ((x[k] >> level) & 1)
    return place


def _as_number(column: str) -> str:
    """SQL: the first seven bytes of a text as a number that sorts like it."""
    return f"CAST(conv(rpad(hex(substr(encode(coalesce({column}, ''), 'utf-8'), 1, 7)), 14, '0'), 16, 10) AS bigint)"


def along_curve(docs: DataFrame, shards: int) -> DataFrame:
    """Place every document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    1), ``text_crc32``, ``cell`` (place on the curve), ``shard`` and ``slot``
    (position in the shard, from 0).

    Shards differ by at most one row. Null metadata sorts first, a null text
    has no bytes, and equal rows lie side by side. An empty table stays empty.
    """
    facts = docs.selectExpr(
        "doc_id", "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(encode(coalesce(text, ''), 'utf-8')) AS text_crc32",
        f"{_as_number('lang')} AS d0", f"{_as_number('source')} AS d1",
        "coalesce(octet_length(text), 0) AS d2")
    steps = ", ".join(str(i / (1 << BITS)) for i in range(1, 1 << BITS))
    cuts = facts.selectExpr(*(f"percentile_approx(d{i}, array({steps})) AS c{i}" for i in range(3))).first()
    edges = [np.unique(np.array(c or [], dtype=np.int64)) for c in cuts]

    @F.pandas_udf("long")
    def cell(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack(
            [np.searchsorted(e, v.to_numpy(), side="left") for e, v in zip(edges, (a, b, c))]), BITS))

    placed = in_order(facts.withColumn("cell", cell("d0", "d1", "d2")).drop("d0", "d1", "d2"),
                      "cell", "doc_id", "size", "text_crc32")
    before, starts = 0, []
    for part, n in sorted(placed.groupBy("_part").count().collect()):
        starts.append((part, before))
        before += n
    offsets = docs.sparkSession.createDataFrame(starts, "_part long, _start long")
    return (placed.join(F.broadcast(offsets), "_part")
            .selectExpr("*", "_start + _at AS _rank")
            .selectExpr("*", f"CAST(_rank * {shards} DIV {max(before, 1)} AS int) AS shard")
            .selectExpr("doc_id", "size", "text_crc32", "cell", "shard",
                        f"_rank - (shard * {before}L + {shards - 1}) DIV {shards} AS slot"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot`` (replacing any of that
    name). Rows that repeat an id take the places given to that id in turn."""
    places = along_curve(docs, shards).selectExpr(
        "doc_id AS _id", "shard AS _shard", "slot AS _slot",
        "row_number() OVER (PARTITION BY doc_id ORDER BY shard, slot) AS _turn")
    rows = docs.drop("shard", "slot")
    turned = rows.selectExpr("*", "row_number() OVER (PARTITION BY doc_id ORDER BY text) AS _nth")
    return (turned.join(places, F.expr("doc_id <=> _id AND _nth = _turn"))
            .selectExpr(*(f"`{c}`" for c in rows.columns), "_shard AS shard", "_slot AS slot"))
