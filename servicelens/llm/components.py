"""Connected components of a link table, without gathering any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id in ``links`` (``a``, ``b``).

    Union-find over the cluster: in each round every node links its larger
    neighbours to its smallest one, then its smaller neighbours to the
    smallest of them, which shortens all paths until each component is a star
    around its smallest id. The number of rounds grows with the logarithm of
    the longest path. Returns ``id`` and ``component``; ids without a link to
    another id, and null ids, do not appear.
    """
    edges = written(links.where("a <> b")
                    .selectExpr("greatest(a, b) AS u", "least(a, b) AS v").distinct())
    while True:
        both = edges.union(edges.selectExpr("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) AS m")
        large = (edges.selectExpr("v AS u", "u AS w").union(edges.selectExpr("u", "u AS w"))
                 .join(lowest, "u").where("w <> m").selectExpr("w AS u", "m AS v").distinct())
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u")
        stars = written(small.selectExpr("u", "m AS v")
                        .union(small.where("v <> m").selectExpr("v AS u", "m AS v")).distinct())
        if _same(edges, stars):
            return stars.selectExpr("u AS id", "v AS component").union(
                stars.selectExpr("v", "v").distinct())
        edges = stars


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables of distinct links are equal, by count and checksums."""
    facts = [t.selectExpr("count(*)", "bit_xor(xxhash64(u, v))",
                          "coalesce(sum(CAST(xxhash64(v, u) AS decimal(38, 0))), 0)").first() for t in (a, b)]
    return tuple(facts[0]) == tuple(facts[1])
