"""Organisation, service and program dimensions.

``dept`` and ``ifoi`` fold the one-row-per-language organisation profiles
into one row per organisation with a single grouped aggregate (no self
join). ``sid_list`` finds each service's first and latest year with a
grouped aggregate joined back on the service id, which adaptive execution
can split when one service id is hot; ``program_list`` keeps each
program's latest inventory year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import contains_any_sql

# Profile attributes published side by side in English and French.
PROFILE_ATTRIBUTES = ("abbreviation", "org_type", "status", "legal_title", "applied_title", "website")

# Scope codes that make a service in scope for reporting.
IN_SCOPE_CODES = ("EXTERN", "ENTERPRISE")


def _lang_value_sql(lang: str, value: str, alias: str) -> str:
    return f"max(CASE WHEN lang = '{lang}' THEN {value} END) AS {alias}"


def department_names(org_profiles: DataFrame) -> DataFrame:
    """``dept``: org_id with its English and French department name.

    The name is the applied title, else the legal title, of the org's row in
    that language; a language without a row gives null.
    """
    name = "coalesce(applied_title, legal_title)"
    return (org_profiles.where("org_id IS NOT NULL").groupBy("org_id")
            .agg(F.expr(_lang_value_sql("en", name, "department_en")),
                 F.expr(_lang_value_sql("fr", name, "department_fr"))))


def org_registry(org_profiles: DataFrame) -> DataFrame:
    """``ifoi``: every profile attribute twice, ``_en`` and ``_fr``, per org."""
    aggs = [F.expr(_lang_value_sql(lang, attr, f"{attr}_{lang}"))
            for attr in PROFILE_ATTRIBUTES for lang in ("en", "fr")]
    return org_profiles.where("org_id IS NOT NULL").groupBy("org_id").agg(*aggs)


def org_variants(org_aliases: DataFrame) -> DataFrame:
    """``org_var``: all name variants and their ids, repeats kept."""
    return org_aliases.select("org_name_variant", "org_id")


def service_directory(si_all: DataFrame) -> DataFrame:
    """``sid_list``: each service id's rows of its latest year, with its
    first and latest reporting year and the recomputed scope flag."""
    bounds = (si_all.groupBy("service_id")
              .agg(F.expr("min(fiscal_yr) AS fiscal_yr_first"),
                   F.expr("max(fiscal_yr) AS fiscal_yr_latest")))
    latest = si_all.join(bounds, "service_id", "inner").where("fiscal_yr = fiscal_yr_latest")
    return latest.selectExpr(
        "service_id", "service_name_en", "service_name_fr", "department_en", "department_fr",
        "org_id", "fiscal_yr_first", "fiscal_yr_latest",
        f"{contains_any_sql('service_scope', IN_SCOPE_CODES)} AS service_scope_ext_or_ent")


def inventory_rows(program_inventory: DataFrame, org_aliases: DataFrame) -> DataFrame:
    """Yearly inventory rows with fiscal year, language, org and program.

    The year comes from the file name ``cp-pc-YYZZ-eng.csv`` (or ``-fra``)
    as ``20YY-20ZZ``; the org from an exact match of the department name to
    a name variant (unmatched rows drop, repeated variants multiply). The
    program falls back to the core responsibility when it has no code or
    name of its own.
    """
    yyzz = F.regexp_extract("source_file", r"cp-pc-(\d{2})(\d{2})-", 0)
    fiscal_yr = F.when(yyzz != "", F.concat(
        F.lit("20"), F.regexp_extract("source_file", r"cp-pc-(\d{2})(\d{2})-", 1), F.lit("-20"),
        F.regexp_extract("source_file", r"cp-pc-(\d{2})(\d{2})-", 2)))
    lang = (F.when(F.col("source_file").rlike(r"-eng\.csv$"), F.lit("en"))
            .when(F.col("source_file").rlike(r"-fra\.csv$"), F.lit("fr")))
    rows = program_inventory.select(
        fiscal_yr.alias("fiscal_yr"), lang.alias("lang"), F.col("entity_dept_name"),
        F.coalesce("program_code", "core_responsibility_code").alias("program_id"),
        F.coalesce("program_name", "core_responsibility_name").alias("program_name"))
    alias = org_aliases.select("org_name_variant", "org_id")
    return rows.join(alias, rows["entity_dept_name"] == alias["org_name_variant"], "inner") \
        .drop("org_name_variant")


def program_directory(program_inventory: DataFrame, org_aliases: DataFrame) -> DataFrame:
    """``program_list``: per (org_id, program_id) the latest valid fiscal
    year and the English and French names on that year's rows, the smallest
    where they differ. Repeated inventory rows are reduced before the shuffle."""
    rows = inventory_rows(program_inventory, org_aliases)
    years = rows.where("lang IS NOT NULL").groupBy("org_id", "program_id", "fiscal_yr").agg(
        F.expr("min(CASE WHEN lang = 'en' THEN program_name END) AS program_en"),
        F.expr("min(CASE WHEN lang = 'fr' THEN program_name END) AS program_fr"))
    latest = "max_by(struct(fiscal_yr, program_en, program_fr), coalesce(fiscal_yr, '')) AS _last"
    return years.groupBy("org_id", "program_id").agg(F.expr(latest)).selectExpr(
        "org_id", "program_id", "_last.fiscal_yr AS latest_valid_fy", "_last.program_en", "_last.program_fr")
