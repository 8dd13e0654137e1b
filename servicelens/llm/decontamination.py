"""Documents that contain items of a benchmark.

A short test item shares next to nothing of a long document by plain
similarity, so the search estimates containment: how much of the item lies in
the document. Items are partitioned by size. For each size class the smallest
hashes of an item's shingles are its MinHash sketch, and the class fixes how
many of them a document must hold to become a candidate. Candidates are then
verified on all shingles. Everything runs as built-in Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written

SHINGLE_WORDS = 5
# Sketch size. Items with fewer shingles are sketched whole.
SKETCH = 16
# Chance that a document with exactly the wanted containment is not a candidate.
MISS = 1e-6


def _shingles(text: str) -> str:
    """SQL array of the hashes of all runs of SHINGLE_WORDS lower-cased words."""
    words = (f"filter(split(translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), "
             r"'[\\x20\\x09-\\x0D]+'), w -> w <> '')")
    return (f"transform(array({words}), ws -> CASE WHEN size(ws) >= {SHINGLE_WORDS} THEN "
            f"transform(sequence(1, size(ws) - {SHINGLE_WORDS - 1}), "
            f"i -> xxhash64(slice(ws, i, {SHINGLE_WORDS}))) END)[0]")


def needed_hits(sketch: int, containment: float, miss: float = MISS) -> int:
    """Most hits that can be asked for among ``sketch`` samples so that a true
    match falls short with a chance of at most ``miss``."""
    below = 0.0
    for hits in range(sketch + 1):
        below += math.comb(sketch, hits) * containment ** hits * (1 - containment) ** (sketch - hits)
        if below > miss:
            return max(1, hits)
    return max(1, sketch)


def item_shingles(items: DataFrame) -> DataFrame:
    """Distinct shingles of each item, ranked by hash, with the item's size."""
    sets = items.selectExpr("item_id", f"array_sort(array_distinct({_shingles('text')})) AS hashes")
    return (sets.where("item_id IS NOT NULL AND size(hashes) > 0").dropDuplicates(["item_id", "hashes"])
            .selectExpr("item_id", "xxhash64(hashes) AS version", "size(hashes) AS item_size",
                        "posexplode(hashes) AS (rank, shingle)"))


def leaks(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. A pair is returned once when at least
    the share ``containment`` of the item's distinct five-word shingles lies
    in the document: ``doc_id``, ``item_id``, ``item_shingles``,
    ``found_shingles``, ``containment``. Letters A to Z match in either case.
    Texts that are null or shorter than five words have no shingles and match
    nothing, as do rows without an id. Repeated rows give one pair; where an
    item id has several texts, its best-contained text counts.
    """
    table = written(item_shingles(items))
    # One size class per power of two up to the sketch size, one for the rest.
    classes = []
    low = 1
    while low < SKETCH:
        classes.append(f"WHEN item_size < {2 * low} THEN {needed_hits(low, containment)}")
        low *= 2
    need = f"CASE {' '.join(classes)} ELSE {needed_hits(SKETCH, containment)} END"
    sketches = table.where(f"rank < {SKETCH}").selectExpr("item_id", "version", "shingle", f"{need} AS need")
    named = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    seen = named.selectExpr("doc_id", f"explode({_shingles('text')}) AS shingle")
    candidates = written(
        seen.join(sketches, "shingle").groupBy("doc_id", "item_id", "version")
        .agg(F.countDistinct("shingle").alias("hits"), F.first("need").alias("need"))
        .where("hits >= need").select("doc_id", "item_id", "version"))
    held = (named.join(candidates.select("doc_id").distinct(), "doc_id")
            .selectExpr("doc_id", f"explode(array_distinct({_shingles('text')})) AS shingle"))
    return (held.join(table.select("item_id", "version", "shingle", "item_size"), "shingle")
            .join(candidates, ["doc_id", "item_id", "version"], "left_semi")
            .groupBy("doc_id", "item_id", "version")
            .agg(F.countDistinct("shingle").alias("found"), F.first("item_size").alias("item_size"))
            .where(f"found >= {containment} * item_size")
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.expr("struct(found / item_size AS share, found, item_size)")).alias("x"))
            .selectExpr("doc_id", "item_id", "CAST(x.item_size AS bigint) AS item_shingles",
                        "x.found AS found_shingles", "x.share AS containment"))


def drop_leaking(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item. Rows without an id
    or text stay."""
    gone = leaks(docs, items, containment).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
