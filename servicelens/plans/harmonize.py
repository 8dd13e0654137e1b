"""Harmonise legacy and current report layouts into one service table
(``si_all``) and one service-standard table (``ss_all``), then keep the
in-scope part (``si``, ``ss``).

Both layouts are renamed onto the current names, stacked, and resolved to
an organisation in a single pass: one join with the name-variant table and
one with the department names, both small reference tables that Spark
broadcasts after checking their size. The legacy program list is
pre-aggregated per (fiscal year, service) before it is joined, so the join
never multiplies report rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

from ..functions.values import (canonical_list_sql, contains_any_sql, percent_to_fraction_sql,
                                q, to_double_sql)
from ..operators.relational import group_concat_sorted
from .dimensions import department_names

# Legacy service columns and the current names they take. The two
# identifier-usage columns are crossed on purpose, as the source files are.
LEGACY_SERVICE_RENAMES = {
    "client_feedback": "client_feedback_channel",
    "e_registration": "os_account_registration",
    "e_authentication": "os_authentication",
    "e_application": "os_application",
    "e_decision": "os_decision",
    "e_issuance": "os_issuance",
    "e_feedback": "os_issue_resolution_feedback",
    "online_comments_en": "os_comments_client_interaction_en",
    "online_comments_fr": "os_comments_client_interaction_fr",
    "last_year_of_service_review": "last_service_review",
    "last_year_of_service_improvement_based_on_client_feedback": "last_service_improvement",
    "use_of_CRA_number": "sin_usage",
    "use_of_SIN_number": "cra_bn_identifier_usage",
    "calls_received": "num_phone_enquiries",
    "web_visits": "num_website_visits",
    "telephone_applications": "num_applications_by_phone",
    "online_applications": "num_applications_online",
    "in_person_applications": "num_applications_in_person",
    "postal_mail_applications": "num_applications_by_mail",
    "email_applications": "num_applications_by_email",
    "fax_applications": "num_applications_by_fax",
    "other_applications": "num_applications_by_other",
    "total_applications": "num_applications_total",
    "service_url_en": "service_uri_en",
    "service_url_fr": "service_uri_fr",
}

# Legacy standard columns and the current names they take.
LEGACY_STANDARD_RENAMES = {
    "service_std_id": "service_standard_id",
    "service_std_en": "service_standard_en",
    "service_std_fr": "service_standard_fr",
    "service_std_type": "type",
    "standard_channel_comment_en": "channel_comments_en",
    "standard_channel_comment_fr": "channel_comments_fr",
    "service_std_target": "target",
    "standard_comment_en": "comments_en",
    "standard_comment_fr": "comments_fr",
    "service_std_url_en": "standards_targets_uri_en",
    "service_std_url_fr": "standards_targets_uri_fr",
    "realtime_result_url_en": "performance_results_uri_en",
    "realtime_result_url_fr": "performance_results_uri_fr",
}

# Legacy standard type names and their codes.
STANDARD_TYPE_CODES = {"Timeliness": "TML", "Accuracy": "ACY", "Access": "ACS", "Other": "OTH"}

# Code-list columns that are canonicalised (split, upper-cased, sorted).
CODE_LIST_COLUMNS = ("service_type", "service_scope", "client_target_groups",
                     "client_feedback_channel")

# Substring recodes applied inside recipient type and target groups.
RECIPIENT_RECODES = (("SOCIETAL", "SOCIETY"), ("PERSONS", "PERSON"))

# Scope codes that make a service in scope for reporting.
IN_SCOPE_CODES = ("EXTERN", "ENTERPRISE")

SERVICE_TEXT_COLUMNS = (
    "fiscal_yr", "service_id", "service_name_en", "service_name_fr", "service_description_en",
    "service_description_fr", "service_type", "service_recipient_type", "service_scope",
    "client_target_groups", "program_id", "program_name_en", "program_name_fr",
    "client_feedback_channel", "service_fee", "automated_decision_system",
    "automated_decision_system_description_en", "automated_decision_system_description_fr",
    "os_account_registration", "os_authentication", "os_application", "os_decision",
    "os_issuance", "os_issue_resolution_feedback", "os_comments_client_interaction_en",
    "os_comments_client_interaction_fr", "last_service_review", "last_service_improvement",
    "sin_usage", "cra_bn_identifier_usage", "num_phone_enquiries", "num_website_visits",
    "num_applications_by_phone", "num_applications_online", "num_applications_in_person",
    "num_applications_by_mail", "num_applications_by_email", "num_applications_by_fax",
    "num_applications_by_other", "num_applications_total", "service_uri_en", "service_uri_fr",
    "special_remarks_en", "special_remarks_fr", "last_GBA", "ident_platform",
    "ident_platform_comments", "how_has_the_service_been_assessed_for_accessibility",
)
SI_ALL_COLUMNS = SERVICE_TEXT_COLUMNS + (
    "org_name_variant", "org_id", "department_en", "department_fr",
    "service_scope_ext_or_ent", "fy_org_id_service_id",
)
SI_COLUMNS = tuple(c for c in SI_ALL_COLUMNS if c != "service_scope_ext_or_ent")

STANDARD_TEXT_COLUMNS = (
    "fiscal_yr", "service_id", "service_name_en", "service_name_fr", "service_standard_id",
    "service_standard_en", "service_standard_fr", "type", "channel", "channel_comments_en",
    "channel_comments_fr", "target", "performance", "volume_meeting_target", "total_volume",
    "target_met", "comments_en", "comments_fr", "standards_targets_uri_en",
    "standards_targets_uri_fr", "performance_results_uri_en", "performance_results_uri_fr",
    "gcss_tool_fiscal_yr", "target_type",
)
SS_ALL_COLUMNS = STANDARD_TEXT_COLUMNS + (
    "org_name_variant", "org_id", "department_en", "department_fr",
    "fy_org_id_service_id", "fy_org_id_service_id_std_id",
)

SERVICE_KEY = ("fiscal_yr", "org_id", "service_id")


def _renamed(df: DataFrame, renames: dict) -> DataFrame:
    return df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})


def _layout_columns(columns, *frames: DataFrame) -> list:
    """``columns`` that at least one layout carries, in canonical order."""
    present = set()
    for frame in frames:
        present.update(frame.columns)
    return [c for c in columns if c in present]


def _conform(df: DataFrame, renames: dict, columns, org_name_col: str, extra: dict) -> DataFrame:
    """Rename onto current names, add missing columns as null text, and keep
    ``columns`` plus the name used to find the organisation. ``extra`` maps
    output names to SQL expressions over the renamed columns."""
    df = _renamed(df, renames)
    exprs = [f"{q(org_name_col)} AS _org_name"]
    for name in columns:
        if name in extra:
            exprs.append(f"{extra[name]} AS {q(name)}")
        elif name in df.columns:
            exprs.append(q(name))
        else:
            exprs.append(f"CAST(NULL AS string) AS {q(name)}")
    return df.selectExpr(*exprs)


def resolve_organisations(df: DataFrame, aliases: DataFrame, dept: DataFrame) -> DataFrame:
    """Exact, case-sensitive name (``_org_name``) to ``org_id`` through the
    variant table.

    Inner join: unknown names drop out and a variant listed k times gives
    k rows, as the published tables do. Department names are then looked
    up on ``org_id``. Both sides are small fixed-size reference tables.
    """
    alias = aliases.selectExpr("org_name_variant AS _org_name", "org_name_variant", "org_id")
    return df.join(alias, "_org_name", "inner").drop("_org_name").join(dept, "org_id", "left")


def _service_key_sql() -> str:
    return "concat(fiscal_yr, '_', CAST(org_id AS string), '_', service_id)"


def _recode_sql(x: str) -> str:
    for old, new in RECIPIENT_RECODES:
        x = f"replace({x}, '{old}', '{new}')"
    return x


def legacy_program_lists(service_programs: DataFrame) -> DataFrame:
    """Sorted ``,`` list of non-null program ids per (fiscal_yr, service_id)."""
    return group_concat_sorted(
        service_programs.where("program_id IS NOT NULL"),
        ["fiscal_yr", "service_id"], "program_id", ",", alias="_legacy_program_id")


def stacked_services(services: DataFrame, services_legacy: DataFrame,
                     service_programs: DataFrame, tag_source: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Both layouts on current names, not yet resolved to an organisation."""
    columns = _layout_columns(SERVICE_TEXT_COLUMNS, services,
                              _renamed(services_legacy, LEGACY_SERVICE_RENAMES))
    legacy = services_legacy.join(legacy_program_lists(service_programs),
                                  ["fiscal_yr", "service_id"], "left")
    legacy_extra = {"program_id": "_legacy_program_id"}
    if tag_source:
        legacy_extra["_source"] = "'services_legacy'"
    cols = [*columns, *keep, *(["_source"] if tag_source else [])]
    current = _conform(services, {}, cols, "owner_org",
                       {"_source": "'services'"} if tag_source else {})
    legacy = _conform(legacy, LEGACY_SERVICE_RENAMES, cols, "department_name_en", legacy_extra)
    return current.unionByName(legacy)


def _clean_service_exprs(present, keep=()) -> list:
    cleaned = {c: canonical_list_sql(q(c)) for c in CODE_LIST_COLUMNS}
    cleaned["client_target_groups"] = _recode_sql(cleaned["client_target_groups"])
    cleaned["service_recipient_type"] = _recode_sql("upper(service_recipient_type)")
    cleaned["service_fee"] = "upper(service_fee)"
    for c in ("last_service_review", "last_service_improvement"):
        cleaned[c] = f"(CASE WHEN {c} <> 'N' THEN {c} END)"
    exprs = [(f"{cleaned[c]} AS {q(c)}" if c in cleaned else q(c))
             for c in SERVICE_TEXT_COLUMNS if c in present]
    exprs += ["org_name_variant", "org_id", "department_en", "department_fr",
              f"{contains_any_sql(cleaned['service_scope'], IN_SCOPE_CODES)} AS service_scope_ext_or_ent",
              f"{_service_key_sql()} AS fy_org_id_service_id"]
    return exprs + [q(c) for c in keep]


def clean_services(resolved: DataFrame, keep=()) -> DataFrame:
    """Cleaning applied to every harmonised service row, in one projection."""
    return resolved.selectExpr(*_clean_service_exprs(set(resolved.columns), keep))


def merge_services(services: DataFrame, services_legacy: DataFrame, service_programs: DataFrame,
                   org_aliases: DataFrame, org_profiles: DataFrame,
                   tag_source: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Harmonised service table ``si_all``.

    With ``tag_source`` a ``_source`` column names the input each row came
    from, for row reconciliation. ``keep`` names further columns of both layouts
    that are carried along, such as the version that a row belongs to.
    """
    stacked = stacked_services(services, services_legacy, service_programs, tag_source, keep)
    resolved = resolve_organisations(stacked, org_aliases, department_names(org_profiles))
    return clean_services(resolved, keep=(*keep, *(("_source",) if tag_source else ())))


def current_services(services: DataFrame, org_aliases: DataFrame, org_profiles: DataFrame,
                     columns=SERVICE_TEXT_COLUMNS) -> DataFrame:
    """Current-layout service rows harmonised on their own.

    Uses only projections and joins with static reference tables, so
    ``services`` may be a stream; the result then appends to ``si_all``.
    """
    conformed = _conform(services, {}, columns, "owner_org", {})
    return clean_services(resolve_organisations(conformed, org_aliases,
                                                department_names(org_profiles)))


def legacy_services(services_legacy: DataFrame, service_programs: DataFrame,
                    org_aliases: DataFrame, org_profiles: DataFrame,
                    columns=SERVICE_TEXT_COLUMNS) -> DataFrame:
    """Legacy-layout service rows harmonised on their own."""
    legacy = services_legacy.join(legacy_program_lists(service_programs),
                                  ["fiscal_yr", "service_id"], "left")
    conformed = _conform(legacy, LEGACY_SERVICE_RENAMES, columns, "department_name_en",
                         {"program_id": "_legacy_program_id"})
    return clean_services(resolve_organisations(conformed, org_aliases,
                                                department_names(org_profiles)))


def stacked_standards(standards: DataFrame, standards_legacy: DataFrame,
                      tag_source: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Both standard layouts on current names, with typed target and performance."""
    columns = _layout_columns(STANDARD_TEXT_COLUMNS, standards,
                              _renamed(standards_legacy, LEGACY_STANDARD_RENAMES))
    cols = [*columns, *keep, *(["_source"] if tag_source else [])]
    current_extra = {"target": to_double_sql("target"), "performance": to_double_sql("performance")}
    # Legacy expressions are evaluated after the renames.
    cases = " ".join(f"WHEN '{name}' THEN '{code}'" for name, code in STANDARD_TYPE_CODES.items())
    legacy_extra = {"target": percent_to_fraction_sql("target"),
                    "performance": percent_to_fraction_sql("performance"),
                    "type": f"(CASE `type` {cases} ELSE `type` END)"}
    if tag_source:
        current_extra["_source"] = "'standards'"
        legacy_extra["_source"] = "'standards_legacy'"
    current = _conform(standards, {}, cols, "owner_org", current_extra)
    legacy = _conform(standards_legacy, LEGACY_STANDARD_RENAMES, cols, "department_name_en",
                      legacy_extra)
    return current.unionByName(legacy)


def merge_standards(standards: DataFrame, standards_legacy: DataFrame, org_aliases: DataFrame,
                    org_profiles: DataFrame, tag_source: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Harmonised service-standard table ``ss_all``; see ``merge_services``."""
    stacked = stacked_standards(standards, standards_legacy, tag_source, keep)
    resolved = resolve_organisations(stacked, org_aliases, department_names(org_profiles))
    key = _service_key_sql()
    exprs = [("upper(channel) AS channel" if c == "channel" else q(c))
             for c in STANDARD_TEXT_COLUMNS if c in resolved.columns]
    exprs += ["org_name_variant", "org_id", "department_en", "department_fr",
              f"{key} AS fy_org_id_service_id",
              f"concat({key}, '_', service_standard_id) AS fy_org_id_service_id_std_id", *map(q, keep)]
    if tag_source:
        exprs.append("_source")
    return resolved.selectExpr(*exprs)


def scope_services(si_all: DataFrame) -> DataFrame:
    """In-scope services (``si``): scope holds EXTERN or ENTERPRISE."""
    return si_all.where("service_scope_ext_or_ent").drop("service_scope_ext_or_ent")


def scope_standards(ss_all: DataFrame, si: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Standards whose parent service key is in scope (``ss``); orphans go.
    With ``by`` the parent must agree in those columns too."""
    kept = ss_all.join(si.select(*by, *SERVICE_KEY), [*by, *SERVICE_KEY], "left_semi")
    return kept.select(*ss_all.columns)
