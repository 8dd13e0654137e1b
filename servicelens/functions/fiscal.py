"""Fiscal-year labels.

A fiscal year runs 1 April to 31 March and is labelled ``YYYY-YYYY``, the
end year second. Reports also carry short forms such as ``2022-23``,
``FY 2022-23`` or ``2022/23``. As in :mod:`values`, ``*_sql`` helpers return
Spark SQL text and the plain forms the ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .values import _x


def clean_fiscal_year_sql(x: str) -> str:
    """Standard ``YYYY-YYYY`` label.

    Drops ``'FY '`` and turns ``/`` into ``-``. ``YYYY-YY`` becomes the start
    year and start + 1 in full; ``YY-YY`` gets ``20`` before both halves.
    Anything else passes through unchanged; null stays null.
    """
    t = f"replace(replace({x}, 'FY ', ''), '/', '-')"
    return (f"(CASE WHEN {t} RLIKE '^[0-9]{{4}}-[0-9]{{2}}$' "
            f"THEN concat(substr({t}, 1, 4), '-', CAST(CAST(substr({t}, 1, 4) AS int) + 1 AS string)) "
            f"WHEN {t} RLIKE '^[0-9]{{2}}-[0-9]{{2}}$' "
            f"THEN concat('20', substr({t}, 1, 2), '-20', substr({t}, 4, 2)) "
            f"ELSE {t} END)")


def end_year_sql(x: str) -> str:
    """Integer after the last ``-``; null when that text is not an integer."""
    return f"try_cast(substring_index({x}, '-', -1) AS int)"


def end_year_after_first_dash_sql(x: str) -> str:
    """Integer after the first ``-`` (``2020-21`` reads as 21); else null."""
    return f"try_cast(get(split({x}, '-', 2), 1) AS int)"


def fiscal_label_sql(y: str) -> str:
    """``(Y-1)-Y`` label for end year Y; null when Y is 0 or null."""
    return (f"(CASE WHEN {y} IS NOT NULL AND {y} <> 0 "
            f"THEN concat(CAST({y} - 1 AS string), '-', CAST({y} AS string)) END)")


def _date_in_end_year_sql(x: str, month: int, day: int) -> str:
    y = end_year_sql(x)
    return f"(CASE WHEN {y} BETWEEN 1 AND 9999 THEN make_date({y}, {month}, {day}) END)"


def year_start_date_sql(x: str) -> str:
    """1 April of the label's end year (the day the next year opens)."""
    return _date_in_end_year_sql(x, 4, 1)


def year_end_date_sql(x: str) -> str:
    """31 March of the label's end year."""
    return _date_in_end_year_sql(x, 3, 31)


def clean_fiscal_year(c: str) -> Column:
    return F.expr(clean_fiscal_year_sql(_x(c)))


def end_year(c: str) -> Column:
    return F.expr(end_year_sql(_x(c)))


def end_year_after_first_dash(c: str) -> Column:
    return F.expr(end_year_after_first_dash_sql(_x(c)))


def fiscal_label(c: str) -> Column:
    return F.expr(fiscal_label_sql(_x(c)))


def year_start_date(c: str) -> Column:
    return F.expr(year_start_date_sql(_x(c)))


def year_end_date(c: str) -> Column:
    return F.expr(year_end_date_sql(_x(c)))
