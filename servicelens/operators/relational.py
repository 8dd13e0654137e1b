"""Joins and grouped aggregates shared by the report jobs.

All joins are equi-joins on declared keys; conditions on periods are
applied after the join. Aggregates are written so Spark can combine
map-side before the shuffle (sums, counts, min/max), which keeps a hot
organisation or service from landing in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_concat_sorted(df: DataFrame, keys: Sequence[str], value, sep: str,
                        alias: str = "values") -> DataFrame:
    """Per key, the non-null values sorted ascending and joined by ``sep``.

    Duplicates are kept. The list of one key holds that key's values only.
    """
    col = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(
        F.array_join(F.sort_array(F.collect_list(col)), sep).alias(alias))


def flag_exists(df: DataFrame, other: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Keep every row of ``df`` and add ``flag``: whether ``other`` has its key.

    ``other`` is reduced to distinct keys first (a map-side aggregate), so
    the join cannot multiply rows. Null keys never match.
    """
    marks = other.select(*keys).where(
        F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))).distinct() \
        .withColumn(flag, F.lit(True))
    return df.join(marks, list(keys), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
