"""Reshaping operators: wide to long and back, exploding delimited lists,
latest row per key, key-set comparisons and numeric ids.

All are single projections or one shuffle on the declared keys; none
collects data to the driver except ``to_wide``'s check for repeated cells,
which brings back at most a few offending keys.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import q


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "name",
            value: str = "value", ordinal: str | None = None) -> DataFrame:
    """One row per id and column of ``cols``, nulls kept; values as text.

    With ``ordinal`` a 1-based column position is added. The unpivot is an
    ``inline`` of an array of structs: a projection, no shuffle.
    """
    parts = []
    for i, c in enumerate(cols):
        extra = f", {i + 1} AS {q(ordinal)}" if ordinal else ""
        parts.append(f"struct('{c}' AS {q(name)}, CAST({q(c)} AS string) AS {q(value)}{extra})")
    return df.selectExpr(*[q(i) for i in ids], f"inline(array({', '.join(parts)}))")


def to_wide(df: DataFrame, ids: Sequence[str], name: str, value: str,
            values: Sequence[str]) -> DataFrame:
    """Long to wide without aggregation: one column per entry of ``values``.

    A repeated (ids, name) cell is an error, reported with up to five keys.
    """
    keys = [*ids, name]
    repeated = (df.groupBy(*keys).count().where("count > 1").limit(5).collect())
    if repeated:
        raise ValueError(f"repeated cells for {keys}: {[tuple(r)[:-1] for r in repeated]}")
    return df.groupBy(*ids).pivot(name, list(values)).agg(F.expr(f"first({q(value)})"))


def explode_list(df: DataFrame, col: str, sep: str = ",", trim: bool = False,
                 out: str | None = None) -> DataFrame:
    """One row per item of a delimited list (a null list gives none); items
    are trimmed when asked and blank items dropped only then."""
    out = out or col
    item = "trim(_item)" if trim else "_item"
    rows = df.selectExpr("*", f"explode(split({q(col)}, '{sep}')) AS _item")
    rows = rows.selectExpr(*[q(c) for c in df.columns if c != out], f"{item} AS {q(out)}")
    return rows.where(f"{q(out)} <> ''") if trim else rows


def latest_per_key(df: DataFrame, keys: Sequence[str], period: str, ties: bool = False) -> DataFrame:
    """Rows of each key's latest ``period``: exactly one (ties broken on the
    remaining columns, ascending, nulls last) or, with ``ties``, all of them."""
    rest = [] if ties else [c for c in df.columns if c not in (*keys, period)]
    order = ", ".join([f"{q(period)} DESC NULLS LAST"] + [f"{q(c)} ASC NULLS LAST" for c in rest])
    rank = "rank()" if ties else "row_number()"
    part = ", ".join(q(k) for k in keys)
    return (df.selectExpr("*", f"{rank} OVER (PARTITION BY {part} ORDER BY {order}) AS _latest")
            .where("_latest = 1").drop("_latest"))


def common_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys present in both tables."""
    return a.select(*keys).intersect(b.select(*keys))


def exclusive_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Distinct keys only in ``a`` and only in ``b``."""
    ka, kb = a.select(*keys).distinct(), b.select(*keys).distinct()
    return ka.exceptAll(kb), kb.exceptAll(ka)


def numeric_id_sql(x: str, prefixes: Sequence[str] = ("SRV", "STAN")) -> str:
    """Id text without a leading prefix, as bigint (null when not a number)."""
    alternatives = "|".join(prefixes)
    return f"try_cast(regexp_replace(trim({x}), '^({alternatives})', '') AS bigint)"
