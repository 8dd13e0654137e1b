"""Numbers, percentages, flags and code lists in report cells.

Report cells arrive as text. These expressions turn them into typed values
the way the reports are read: a cell is a number only when its trimmed text
parses as one, and whatever does not parse becomes null (or 0 where a
count is expected) instead of failing the job.

Each helper comes in two forms: ``*_sql`` returns Spark SQL text over a
column name or SQL expression, and the plain form returns the ``Column``.
Building expressions as SQL text keeps plan construction cheap (one call
into the JVM per expression, parsed there) and the result is the same
native, code-generated expression.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens a report uses for "not available" and "no data".
MISSING_TOKENS = ("NA", "ND")

_DECIMAL = "decimal(38,6)"
# Counts are kept as bigint.
LARGEST = 2 ** 63 - 1


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def number_sql(x: str) -> str:
    return f"try_cast({x} AS {_DECIMAL})"


def is_number_sql(x: str) -> str:
    return f"({number_sql(x)} IS NOT NULL)"


def to_whole_sql(x: str) -> str:
    """Whole part of a numeric text as bigint; null when it does not parse.

    Parsing goes through decimal so that ``'123.0'`` reads as 123 while
    ``'NaN'`` or ``'12d'`` (which a double cast would accept) stay null. A
    number beyond the range of bigint reads as the nearest bigint, so that a
    mistyped huge volume shows up as huge instead of as missing. Sums of
    counts stop there too, see ``add_counts_sql`` and ``sum_counts_sql``.
    """
    number = f"least(greatest({number_sql(x)}, -{LARGEST}BD), {LARGEST}BD)"
    return (f"(CASE WHEN {number_sql(x)} IS NOT NULL THEN CAST({number} AS bigint) "
            f"WHEN {x} RLIKE '^\\\\s*[-+]?[0-9.]+([eE][+]?[0-9]+)?\\\\s*$' AND try_cast({x} AS double) IS NOT NULL "
            f"THEN CAST(sign(try_cast({x} AS double)) AS bigint) * {LARGEST}L END)")


def to_count_sql(x: str) -> str:
    """Whole part of a numeric text, with anything else counting 0."""
    return f"coalesce({to_whole_sql(x)}, 0L)"


def add_counts_sql(*counts: str) -> str:
    """Sum of counts, none null, that is at most the largest bigint."""
    total = counts[0]
    for count in counts[1:]:
        total = f"coalesce(try_add({total}, {count}), {LARGEST}L)"
    return total


def sum_counts_sql(x: str) -> str:
    """Aggregate: sum of counts, 0 without any, at most the largest bigint."""
    return f"coalesce(try_sum({x}), CASE WHEN count({x}) > 0 THEN {LARGEST}L ELSE 0L END)"


def to_double_sql(x: str) -> str:
    """Numeric text as double, null when it is not a decimal number."""
    return f"(CASE WHEN {is_number_sql(x)} THEN try_cast({x} AS double) END)"


def percent_to_fraction_sql(x: str) -> str:
    """Remove every '%', trim, parse and always divide by 100."""
    return f"({to_double_sql(f'trim(replace({x}, ' + repr('%') + ', ' + repr('') + '))')} / 100.0D)"


def is_reported_sql(x: str) -> str:
    """A cell is reported when not null, not blank and not NA or ND."""
    tokens = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
    return f"({x} IS NOT NULL AND trim({x}) <> '' AND trim({x}) NOT IN ({tokens}))"


def canonical_list_sql(x: str) -> str:
    """Split on ',', delete spaces, upper-case, sort and join with ', '.

    Deleting spaces and upper-casing the whole text equals doing it per
    item. Empty items and duplicates stay; null stays null.
    """
    return f"array_join(sort_array(split(upper(replace({x}, ' ', '')), ',')), ', ')"


def contains_any_sql(x: str, tokens: Sequence[str]) -> str:
    """Substring test for any token; a null cell gives false."""
    tests = " OR ".join(f"contains({x}, '{t}')" for t in tokens)
    return f"coalesce({tests}, false)"


def count_equal_sql(cols: Sequence[str], value: str) -> str:
    """How many of the named columns equal ``value`` exactly (null counts none)."""
    return "(" + " + ".join(f"coalesce(CAST({q(c)} = '{value}' AS int), 0)" for c in cols) + ")"


def match_key_sql(x: str) -> str:
    """Only ASCII letters and digits, upper-cased (accents and spaces drop)."""
    return f"upper(regexp_replace({x}, '[^A-Za-z0-9]', ''))"


def squash_whitespace_sql(x: str) -> str:
    """Trim and collapse runs of any Unicode white space to one space."""
    return f"regexp_replace(regexp_replace({x}, '(?U)\\\\s+', ' '), '^ | $', '')"


def safe_ratio_sql(num: str, den: str, scale: float = 1.0) -> str:
    """``scale * num / den`` as double; null when ``den`` is 0 or null."""
    return f"try_divide(CAST({num} AS double) * {float(scale)}D, CAST({den} AS double))"


# Column forms, over a column name (or SQL expression text).

def _x(c) -> str:
    return q(c) if c.isidentifier() else c


def is_number(c: str) -> Column:
    return F.expr(is_number_sql(_x(c)))


def to_whole(c: str) -> Column:
    return F.expr(to_whole_sql(_x(c)))


def to_count(c: str) -> Column:
    return F.expr(to_count_sql(_x(c)))


def to_double(c: str) -> Column:
    return F.expr(to_double_sql(_x(c)))


def percent_to_fraction(c: str) -> Column:
    return F.expr(percent_to_fraction_sql(_x(c)))


def is_reported(c: str) -> Column:
    return F.expr(is_reported_sql(_x(c)))


def canonical_list(c: str) -> Column:
    return F.expr(canonical_list_sql(_x(c)))


def contains_any(c: str, tokens: Sequence[str]) -> Column:
    return F.expr(contains_any_sql(_x(c), tokens))


def count_equal(cols: Sequence[str], value: str) -> Column:
    return F.expr(count_equal_sql(cols, value))


def match_key(c: str) -> Column:
    return F.expr(match_key_sql(_x(c)))


def squash_whitespace(c: str) -> Column:
    return F.expr(squash_whitespace_sql(_x(c)))


def safe_ratio(num: str, den: str, scale: float = 1.0) -> Column:
    return F.expr(safe_ratio_sql(_x(num), _x(den), scale))
