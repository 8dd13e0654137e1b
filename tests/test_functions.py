"""Hand-computed cases for the cleaning expressions and row rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from servicelens.functions.fiscal import (clean_fiscal_year, end_year,
                                          end_year_after_first_dash, fiscal_label,
                                          year_start_date)
from servicelens.functions.values import (canonical_list, is_reported, match_key,
                                          percent_to_fraction, squash_whitespace, to_count)
from servicelens.plans.checks import standardize_header_expr
from servicelens.plans.quality import malformed_uri_sql


def one_column(spark, values, expr, dtype="string"):
    """Apply ``expr`` (which takes a column name) to one column of values."""
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_percent_always_divides_by_100(spark):
    assert one_column(spark, ["85%", "85", "0.85", "ND", " 80 % ", None],
                      percent_to_fraction) == [0.85, 0.85, 0.0085, None, 0.8, None]


def test_fiscal_year_cleaning(spark):
    raw = ["FY 2022-23", "2022/23", "22-23", "2022-99", "1999-00", "2022", "2022-2023", None]
    assert one_column(spark, raw, clean_fiscal_year) == [
        "2022-2023", "2022-2023", "2022-2023", "2022-2023", "1999-2000", "2022", "2022-2023", None]


def test_end_years(spark):
    assert one_column(spark, ["2022-2023", "2020-21", "NA", None], end_year) == [2023, 21, None, None]
    assert one_column(spark, ["2022-2023", "N", "2020-21"], end_year_after_first_dash) == [2023, None, 21]
    assert one_column(spark, [2024, 0, None], fiscal_label, "int") == ["2023-2024", None, None]
    assert one_column(spark, ["2023-2024", "x"], year_start_date) == [dt.date(2024, 4, 1), None]


def test_canonical_lists_keep_duplicates_and_empty_items(spark):
    assert one_column(spark, ["onl, tel,eml", "b, a,,a", None], canonical_list) == [
        "EML, ONL, TEL", ", A, A, B", None]


def test_header_standardization(spark):
    assert one_column(spark, ["OrgID", "title.en", "LegalTitle", "Organization ID", " fy_ef ",
                              "a - b", "_x_"], standardize_header_expr) == [
        "org_id", "title_en", "legaltitle", "organization_id", "fiscal_yr", "a_b", "x"]


def test_counts_and_reported(spark):
    assert one_column(spark, ["12", "123.0", "NA", "ND", "", None, "12.9", "-3"], to_count) == [
        12, 123, 0, 0, 0, 0, 12, -3]
    assert one_column(spark, ["0", " ", "NA", "ND", None, "5"], is_reported) == [
        True, False, False, False, False, True]


def test_match_key_and_whitespace(spark):
    assert one_column(spark, ["Agence côtier ", "a-b c"], match_key) == ["AGENCECTIER", "ABC"]
    # Non-breaking space, tab and newline are all squashed.
    assert one_column(spark, [" a  b\t\nc  "], squash_whitespace) == ["a b c"]


def test_malformed_uris(spark):
    values = ["https://a.example", "www.a.example", "https://a.example/b c",
              "http://http://a.example", "http://a.example/https://b", "", None, "https://é.example"]
    assert one_column(spark, values, lambda c: F.expr(malformed_uri_sql(f"coalesce({c}, '')"))) == [
        False, True, True, True, False, True, True, True]
