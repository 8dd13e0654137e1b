"""Indicator tables over the in-scope services (``si``) and standards (``ss``).

Measures that share a grain share one aggregate: the organisation scorecard
(``maf_all``) and the public-site reconciliation (``ib_all``) both come from
one per-service pre-aggregate, reduced again to organisation-years, plus one
aggregate of the standards; the data pack's service measures come from one
per-service and one per-year aggregate. Distinct counts are taken by first
reducing to one row per service key and then counting rows, which avoids
the row-multiplying expansion of several ``count(distinct)`` in one
aggregate. All aggregates combine map-side, so a very large organisation
adds rows to many tasks rather than to one.

Expressions are written as Spark SQL text (parsed once in the JVM); they
compile to the same native, code-generated expressions as the Column API.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fiscal import end_year_after_first_dash_sql
from ..functions.values import (contains_any_sql, count_equal_sql, is_reported_sql, q,
                                add_counts_sql, safe_ratio_sql, sum_counts_sql, to_count_sql, to_whole_sql)
from ..operators.relational import flag_exists
from ..sources.inputs import OS_POINTS

SERVICE_KEY = ["fiscal_yr", "org_id", "service_id"]
ORG_YEAR = ["fiscal_yr", "org_id", "department_en", "department_fr"]

# Application channels: source column and published channel name.
CHANNELS = (
    ("num_applications_by_phone", "phone"),
    ("num_applications_online", "online"),
    ("num_applications_in_person", "in_person"),
    ("num_applications_by_mail", "mail"),
    ("num_applications_by_email", "email"),
    ("num_applications_by_fax", "fax"),
    ("num_applications_by_other", "other"),
)

# Volume of transactions at which a service counts as high volume.
HIGH_VOLUME_THRESHOLD = 45000

# Service ids left out of the top-services ranking by default.
TOP_SERVICES_EXCLUDED = ("1111", "1108", "3728", "669", "1677", "1112", "1242", "3602")

# Service ids left out of the second set of external totals by default.
EXTERNAL_TOTALS_EXCLUDED = ("669", "1677")

EXTERNAL = contains_any_sql("service_scope", ("EXTERN",))
Y, N, NA = (count_equal_sql(OS_POINTS, v) for v in ("Y", "N", "NA"))


def A(sql: str, alias: str) -> Column:
    """Aliased column from SQL text."""
    return F.expr(f"{sql} AS {q(alias)}")


def _sum(sql: str) -> str:
    return sum_counts_sql(f"CAST({sql} AS bigint)")


def _not_null(*cols: str) -> str:
    return " AND ".join(f"{q(c)} IS NOT NULL" for c in cols)


def _in(values: Sequence[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _gap(label: str) -> str:
    return (f"({end_year_after_first_dash_sql('fiscal_yr')} - "
            f"{end_year_after_first_dash_sql(label)})")


# ---------------------------------------------------------------- row tables

def channel_volumes(si: DataFrame) -> DataFrame:
    """``si_vol``: one row per service row and channel with a volume above 0."""
    pairs = ", ".join(f"struct('{name}' AS channel, {to_whole_sql(col)} AS volume)"
                      for col, name in CHANNELS)
    return si.selectExpr(*SERVICE_KEY, f"inline(array({pairs}))").where("volume > 0")


def interaction_points(si: DataFrame) -> DataFrame:
    """``si_oip``: six rows per service row, one per online interaction point."""
    points = ", ".join(
        f"struct('{col[len('os_'):]}' AS online_interaction_point, {col} AS activation, "
        f"{i + 1} AS online_interaction_point_sort)" for i, col in enumerate(OS_POINTS))
    return si.selectExpr(*SERVICE_KEY, f"inline(array({points}))")


def timeliness_volumes(ss: DataFrame) -> DataFrame:
    """``ss_tml_perf_vol``: timeliness volumes met and not met per service,
    year and channel; each cell is converted before it is summed."""
    keys = ["fiscal_yr", "org_id", "service_id", "channel"]
    met, total = _sum(to_count_sql("volume_meeting_target")), _sum(to_count_sql("total_volume"))
    return (ss.where(f"type = 'TML' AND {_not_null(*keys)}")
            .groupBy(*keys)
            .agg(A(met, "volume_meeting_target"), A(total, "total_volume"))
            .selectExpr(*keys, "volume_meeting_target", "total_volume",
                        "total_volume - volume_meeting_target AS volume_not_meeting_target"))


def review_recency(si: DataFrame) -> DataFrame:
    """``si_reviews``: services reviewed or improved in the past five years,
    per organisation and year (no lower bound on the gap)."""
    return (si.where(_not_null("fiscal_yr", "org_id"))
            .groupBy("fiscal_yr", "org_id")
            .agg(A("count(1)", "total_services"),
                 A(f"count_if({_gap('last_service_review')} <= 5)", "services_reviewed_in_past_5_yrs"),
                 A(f"count_if({_gap('last_service_improvement')} <= 5)",
                   "services_improved_in_past_5_yrs")))


def online_rules_by_service(si: DataFrame) -> DataFrame:
    """Per service key: rows, interaction-point state counts and the three
    end-to-end online rules (A: scorecards, B: results, C: data pack)."""
    agg = (si.groupBy(*SERVICE_KEY)
           .agg(A("count(1)", "rows"), A(_sum(Y), "y"), A(_sum(N), "n"), A(_sum(NA), "na")))
    rule_a = "(n = 0 AND na < rows * 6)"
    return agg.selectExpr(
        *SERVICE_KEY, "rows", "y", "n", "na", f"{rule_a} AS rule_a",
        f"(CASE WHEN na <> rows * 6 THEN {rule_a} END) AS rule_b",
        "(y + na = rows * 6 AND y > 0) AS rule_c")


# ------------------------------------------------- organisation-year summary

def org_service_summary(si: DataFrame, ss: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per org-year, every service measure of the scorecard and the
    reconciliation, from one pre-aggregate per service. Without ``ss`` the
    standards-coverage counts are 0. Columns ``by`` group the rows further."""
    keys = [*by, *ORG_YEAR]
    rows = si.where(_not_null(*ORG_YEAR))
    if ss is None:
        flagged = rows.withColumn("_has_std", F.lit(False))
    else:
        flagged = flag_exists(rows, ss, [*by, *SERVICE_KEY], "_has_std")
    improved = f"{_gap('last_service_improvement')} BETWEEN 0 AND 1"
    other = add_counts_sql(*map(to_count_sql, (
        "num_applications_by_other", "num_applications_by_fax", "num_applications_by_email")))
    per_service = flagged.groupBy(*keys, "service_id").agg(
        A("count(1)", "rows"), A("count_if(_has_std)", "std_rows"),
        A(_sum(Y), "y"), A(_sum(N), "n"), A(_sum(NA), "na"),
        A(f"count_if({improved})", "improved_rows"),
        A(_sum(to_count_sql("num_applications_online")), "vol_online"),
        A(_sum(to_count_sql("num_applications_by_phone")), "vol_phone"),
        A(_sum(to_count_sql("num_applications_by_mail")), "vol_mail"),
        A(_sum(to_count_sql("num_applications_in_person")), "vol_in_person"),
        A(_sum(other), "vol_other"))
    return per_service.groupBy(*keys).agg(
        A(_sum("rows"), "service_rows"), A(_sum("std_rows"), "service_with_std_count"),
        A("count(service_id)", "service_count"),
        A("count_if(service_id IS NOT NULL AND n = 0 AND na < 6)", "online_e2e_count"),
        A(_sum("y"), "activated_point_count"), A(_sum("y + n"), "point_count"),
        A(_sum("improved_rows"), "improved_services_count"),
        A(_sum("vol_online"), "num_applications_online"),
        A(_sum("vol_phone"), "num_applications_by_phone"),
        A(_sum("vol_mail"), "num_applications_by_mail"),
        A(_sum("vol_in_person"), "num_applications_in_person"),
        A(_sum("vol_other"), "num_applications_by_other_fax_and_email"))


def org_standard_summary(ss: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per org-year, standards with a met / not-met result and those met."""
    return (ss.where(_not_null(*ORG_YEAR, "service_standard_id", "target_met"))
            .groupBy(*by, *ORG_YEAR)
            .agg(A("count_if(target_met IN ('Y', 'N'))", "service_standard_count"),
                 A("count_if(target_met = 'Y')", "service_standard_met")))


def standards_coverage(si: DataFrame, ss: DataFrame) -> DataFrame:
    """MAF 1: share of service rows that have a service standard."""
    return org_service_summary(si, ss).selectExpr(
        *ORG_YEAR, "service_rows AS service_count_maf1", "service_with_std_count",
        f"{safe_ratio_sql('service_with_std_count', 'service_rows', 100)} AS maf1_score")


def standards_met(ss: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """MAF 2: share of service standards with a result that met it."""
    return org_standard_summary(ss, by).selectExpr(
        *by, *ORG_YEAR, "service_standard_count", "service_standard_met",
        f"{safe_ratio_sql('service_standard_met', 'service_standard_count', 100)} AS maf2_score")


def online_end_to_end(si: DataFrame) -> DataFrame:
    """MAF 5: share of services that can be completed fully online."""
    return org_service_summary(si).selectExpr(
        *ORG_YEAR, "service_count AS service_count_maf5", "online_e2e_count",
        f"{safe_ratio_sql('online_e2e_count', 'service_count', 100)} AS maf5_score")


def online_point_share(si: DataFrame) -> DataFrame:
    """MAF 6: share of applicable online interaction points activated."""
    return org_service_summary(si).where("point_count > 0").selectExpr(
        *ORG_YEAR, "activated_point_count", "point_count",
        f"{safe_ratio_sql('activated_point_count', 'point_count', 100)} AS maf6_score")


def recent_improvement(si: DataFrame) -> DataFrame:
    """MAF 8: share of services improved in the current or previous year."""
    return org_service_summary(si).selectExpr(
        *ORG_YEAR, "service_count AS service_count_maf8", "improved_services_count",
        f"{safe_ratio_sql('improved_services_count', 'service_count', 100)} AS maf8_score")


def org_scorecard(si: DataFrame, ss: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``maf_all``: the five MAF measures on one row per org-year; a measure
    without that org-year is null, never 0. With ``by`` there is a scorecard
    for each value of those columns, all from one pass."""
    has_points = "point_count > 0"
    keys = [*by, *ORG_YEAR]
    services = org_service_summary(si, ss, by).selectExpr(
        *keys,
        "service_rows AS service_count_maf1", "service_with_std_count",
        f"{safe_ratio_sql('service_with_std_count', 'service_rows', 100)} AS maf1_score",
        "service_count AS service_count_maf5", "online_e2e_count",
        f"{safe_ratio_sql('online_e2e_count', 'service_count', 100)} AS maf5_score",
        f"CASE WHEN {has_points} THEN activated_point_count END AS activated_point_count",
        f"CASE WHEN {has_points} THEN point_count END AS point_count",
        f"CASE WHEN {has_points} THEN {safe_ratio_sql('activated_point_count', 'point_count', 100)}"
        " END AS maf6_score",
        "service_count AS service_count_maf8", "improved_services_count",
        f"{safe_ratio_sql('improved_services_count', 'service_count', 100)} AS maf8_score")
    out = services.join(standards_met(ss, by), keys, "full")
    return out.select(
        *keys, "service_count_maf1", "service_with_std_count", "maf1_score",
        "service_standard_count", "service_standard_met", "maf2_score",
        "service_count_maf5", "online_e2e_count", "maf5_score",
        "activated_point_count", "point_count", "maf6_score",
        "service_count_maf8", "improved_services_count", "maf8_score")


def org_reconciliation(si: DataFrame, ss: DataFrame) -> DataFrame:
    """``ib_all``: per org-year online share, standards coverage and met
    shares (0-1) and channel volume sums, as a public results site shows."""
    s = org_service_summary(si, ss).selectExpr(
        *ORG_YEAR, "online_e2e_count", "service_count",
        f"{safe_ratio_sql('online_e2e_count', 'service_count')} AS online_e2e_pc",
        "num_applications_online", "num_applications_by_phone", "num_applications_by_mail",
        "num_applications_in_person", "num_applications_by_other_fax_and_email",
        "service_with_std_count", "service_rows AS service_count_std",
        f"{safe_ratio_sql('service_with_std_count', 'service_rows')} "
        "AS services_with_standards_percentage")
    std = org_standard_summary(ss).selectExpr(
        *ORG_YEAR, "service_standard_count", "service_standard_met",
        f"{safe_ratio_sql('service_standard_met', 'service_standard_count')} "
        "AS standards_met_percentage")
    return s.join(std, ORG_YEAR, "full").select(
        *ORG_YEAR, "online_e2e_count", "service_count", "online_e2e_pc",
        "num_applications_online", "num_applications_by_phone", "num_applications_by_mail",
        "num_applications_in_person", "num_applications_by_other_fax_and_email",
        "service_with_std_count", "service_count_std", "services_with_standards_percentage",
        "service_standard_met", "service_standard_count", "standards_met_percentage")


def channel_availability(si: DataFrame) -> DataFrame:
    """Digital government survey: per org-year, external client services and
    how many accept applications in person, by phone and online."""
    def above_zero(c: str) -> str:
        return f"count_if(try_cast({c} AS decimal(38,6)) > 0)"
    rows = si.where(f"{EXTERNAL} AND service_recipient_type = 'CLIENT' AND {_not_null(*ORG_YEAR)}")
    return rows.groupBy(*ORG_YEAR).agg(
        A("count(DISTINCT org_id, service_id)", "total_services"),
        A(above_zero("num_applications_in_person"), "applications_in_person"),
        A(above_zero("num_applications_by_phone"), "applications_by_phone"),
        A(above_zero("num_applications_online"), "applications_online"))


# ------------------------------------------------------------ yearly results

def _high_volume_rows(si: DataFrame) -> DataFrame:
    return si.where(f"{EXTERNAL} AND {to_count_sql('num_applications_total')} >= "
                    f"{HIGH_VOLUME_THRESHOLD}")


def high_volume_online(si: DataFrame) -> DataFrame:
    """Results indicator 9: share of high-volume external services that are
    fully online; services whose points are all NA are left out."""
    per_key = (_high_volume_rows(si).groupBy(*SERVICE_KEY)
               .agg(A("count(1)", "rows"), A(_sum(N), "n"), A(_sum(NA), "na"))
               .where("na <> rows * 6"))
    return (per_key.groupBy("fiscal_yr")
            .agg(A("count(1)", "hv_service_count"), A("count_if(n = 0)", "hv_online_e2e_count"))
            .selectExpr("fiscal_yr", "hv_service_count", "hv_online_e2e_count",
                        f"{safe_ratio_sql('hv_online_e2e_count', 'hv_service_count', 100)} "
                        "AS dr2467_pip9_score"))


def high_volume_standards(si: DataFrame, ss: DataFrame) -> DataFrame:
    """Results indicator 10: share of high-volume external services
    (applications plus phone enquiries) meeting at least one standard."""
    contacts = add_counts_sql(*map(to_count_sql, ("num_applications_total", "num_phone_enquiries")))
    rows = si.where(f"{EXTERNAL} AND {contacts} >= {HIGH_VOLUME_THRESHOLD}")
    rows = flag_exists(rows.select(*SERVICE_KEY), ss.where("target_met = 'Y'"), SERVICE_KEY, "_met")
    return (rows.groupBy("fiscal_yr")
            .agg(A("count(1)", "hvte_services_count"),
                 A("count_if(_met)", "hvte_services_count_meeting_standard"))
            .selectExpr("fiscal_yr", "hvte_services_count", "hvte_services_count_meeting_standard",
                        f"{safe_ratio_sql('hvte_services_count_meeting_standard', 'hvte_services_count', 100)}"
                        " AS dr2468_pip10_score"))


def high_volume_uptake(si: DataFrame) -> DataFrame:
    """Results indicator 12: online share of applications across high-volume
    external services."""
    return (_high_volume_rows(si).groupBy("fiscal_yr")
            .agg(A(_sum(to_count_sql("num_applications_online")), "hv_online_applications"),
                 A(_sum(to_count_sql("num_applications_total")), "hv_total_applications"))
            .selectExpr("fiscal_yr", "hv_online_applications", "hv_total_applications",
                        f"{safe_ratio_sql('hv_online_applications', 'hv_total_applications', 100)}"
                        " AS dr2469_pip12_score"))


def feedback_coverage(si: DataFrame) -> DataFrame:
    """Results indicator 18: share of in-scope services collecting feedback
    (any channel other than exactly NON; a null channel counts)."""
    return (si.groupBy("fiscal_yr")
            .agg(A("count(DISTINCT org_id, service_id)", "service_count"),
                 A("count_if(NOT coalesce(client_feedback_channel = 'NON', false))",
                   "service_with_feedback_count"))
            .selectExpr("fiscal_yr", "service_count", "service_with_feedback_count",
                        f"{safe_ratio_sql('service_with_feedback_count', 'service_count', 100)}"
                        " AS pip18_score"))


def annual_scorecard(si: DataFrame, ss: DataFrame) -> DataFrame:
    """``drr_all``: the four results indicators on one row per year.

    One aggregate per service and year holds what all four need, so services
    are read once. An indicator is null in a year without services it covers.
    """
    apps = to_count_sql("num_applications_total")
    hv = f"({EXTERNAL} AND {apps} >= {HIGH_VOLUME_THRESHOLD})"
    contacts = f"({EXTERNAL} AND {add_counts_sql(apps, to_count_sql('num_phone_enquiries'))} >= {HIGH_VOLUME_THRESHOLD})"
    among = lambda value: _sum(f"CASE WHEN {hv} THEN {value} ELSE 0 END")
    services = si.groupBy(*SERVICE_KEY).agg(
        A(f"count_if({hv})", "hv"), A(among(N), "n"), A(among(NA), "na"),
        A(among(to_count_sql("num_applications_online")), "online"), A(among(apps), "apps"),
        A(f"count_if({contacts})", "contacts"),
        A("count_if(NOT coalesce(client_feedback_channel = 'NON', false))", "feedback"))
    services = flag_exists(services, ss.where("target_met = 'Y'"), SERVICE_KEY, "met")
    covered = "hv > 0 AND na <> hv * 6"
    counts = {
        "hv_service_count": f"nullif(count_if({covered}), 0)",
        "hv_online_e2e_count": f"CASE WHEN count_if({covered}) > 0 THEN count_if({covered} AND n = 0) END",
        "hvte_services_count": "nullif(sum(contacts), 0)",
        "hvte_services_count_meeting_standard":
            "CASE WHEN sum(contacts) > 0 THEN sum(CASE WHEN met THEN contacts ELSE 0 END) END",
        "hv_online_applications": f"CASE WHEN sum(hv) > 0 THEN {sum_counts_sql('online')} END",
        "hv_total_applications": f"CASE WHEN sum(hv) > 0 THEN {sum_counts_sql('apps')} END",
        "service_count": "count_if(org_id IS NOT NULL AND service_id IS NOT NULL)",
        "service_with_feedback_count": "sum(feedback)",
    }
    years = services.groupBy("fiscal_yr").agg(*(A(f"CAST({sql} AS bigint)", name) for name, sql in counts.items()))
    names = list(counts)
    scores = {"dr2467_pip9_score": (1, 0), "dr2468_pip10_score": (3, 2), "dr2469_pip12_score": (4, 5), "pip18_score": (7, 6)}
    columns = ["fiscal_yr"]
    for k, (score, (part, whole)) in enumerate(scores.items()):
        columns += [*names[2 * k:2 * k + 2], f"{safe_ratio_sql(names[part], names[whole], 100)} AS {score}"]
    return years.selectExpr(*columns)


# ------------------------------------------------------------------ data pack

def service_features(si: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per in-scope service row: omnichannel, transactions, high volume and
    online states. ``omnichannel`` is tested on the raw cells, before they
    are converted to numbers."""
    omni = (f"(({is_reported_sql('num_phone_enquiries')} OR "
            f"{is_reported_sql('num_applications_by_phone')}) AND "
            f"{is_reported_sql('num_applications_online')} AND "
            f"{is_reported_sql('num_applications_in_person')})")
    phone, transactions = (add_counts_sql(to_count_sql(c), to_count_sql("num_phone_enquiries"))
                           for c in ("num_applications_by_phone", "num_applications_total"))
    return si.selectExpr(
        *SERVICE_KEY, f"{EXTERNAL} AS external", f"{omni} AS omnichannel",
        *[f"{to_count_sql(c)} AS {c}" for c in (
            "num_applications_total", "num_applications_online", "num_applications_in_person",
            "num_applications_by_mail")],
        f"{phone} AS num_phone_apps_enquiries", f"{transactions} AS num_transactions_total",
        f"{transactions} >= {HIGH_VOLUME_THRESHOLD} AS highvolume",
        f"{Y} AS online_enabled_Y", f"{N} AS online_enabled_N", f"{NA} AS online_enabled_NA",
        f"({Y} + {NA} = 6 AND {Y} > 0) AS online_e2e", f"{Y} > 0 AS min_one_point_online",
        *[q(c) for c in keep])


_MIX_SUMS = ("num_transactions_total", "num_applications_online",
             "num_phone_apps_enquiries", "num_applications_in_person")

_EXT_TOTALS = ("num_applications_by_mail_ext", "num_applications_online_ext_excl_services",
               "num_applications_in_person_ext_excl_services",
               "num_transactions_total_ext_excl_services")


def data_pack_by_year(features: DataFrame,
                      excluded: Sequence[str] = EXTERNAL_TOTALS_EXCLUDED) -> DataFrame:
    """Every service measure of the data pack per year, from one aggregate
    per service key and one per year (two shuffles for all of them).

    Distinct service counts are counts of keys (org_id and service_id both
    present) carrying a flag; sums run over every row. ``_rows*`` columns
    count the rows of each population, to tell a year without one.
    """
    segments = {"": "true", "_omni": "omnichannel", "_ext": "external"}
    flags = {
        "omni": "omnichannel", "ext": "external", "ext_e2e": "external AND online_e2e",
        "ext_1oip": "external AND min_one_point_online", "ext_hv": "external AND highvolume",
        "ext_hv_e2e": "external AND highvolume AND online_e2e",
        "ext_hv_1oip": "external AND highvolume AND min_one_point_online",
    }
    per_key_aggs = [A(f"bool_or({cond})", f"k_{name}") for name, cond in flags.items()]
    for suffix, cond in segments.items():
        per_key_aggs.append(A(f"count_if({cond})", f"rows{suffix}"))
        per_key_aggs += [A(_sum(f"CASE WHEN {cond} THEN {c} END"), f"{c}{suffix}")
                         for c in _MIX_SUMS]
    per_key_aggs.append(A(_sum("CASE WHEN external THEN num_applications_by_mail END"),
                          "num_applications_by_mail_ext"))
    per_key = features.groupBy(*SERVICE_KEY).agg(*per_key_aggs)

    valid = "(org_id IS NOT NULL AND service_id IS NOT NULL)"
    kept = f"NOT coalesce(service_id IN ({_in(excluded)}), false)"
    year_aggs = [A(f"count_if({valid})", "total_services")]
    year_aggs += [A(f"count_if({valid} AND k_{name})", f"_keys_{name}") for name in flags]
    for suffix in segments:
        year_aggs.append(A(_sum(f"rows{suffix}"), f"_rows{suffix}"))
        year_aggs += [A(_sum(f"{c}{suffix}"), f"{c}{suffix}") for c in _MIX_SUMS]
    year_aggs += [
        A(_sum("num_applications_by_mail_ext"), "num_applications_by_mail_ext"),
        A(f"count(DISTINCT CASE WHEN {valid} AND k_ext THEN org_id END)", "total_orgs_ext"),
        A(_sum(f"CASE WHEN {kept} THEN num_applications_online_ext END"),
          "num_applications_online_ext_excl_services"),
        A(_sum(f"CASE WHEN {kept} THEN num_applications_in_person_ext END"),
          "num_applications_in_person_ext_excl_services"),
        A(_sum(f"CASE WHEN {kept} THEN num_transactions_total_ext END"),
          "num_transactions_total_ext_excl_services"),
    ]
    return per_key.groupBy("fiscal_yr").agg(*year_aggs)


def _mix_columns(in_person_name: str = "in_person_percentage") -> list:
    return ["total_services", *_MIX_SUMS,
            f"{safe_ratio_sql('num_applications_online', 'num_transactions_total')} AS online_percentage",
            f"{safe_ratio_sql('num_phone_apps_enquiries', 'num_transactions_total')} AS phone_percentage",
            f"{safe_ratio_sql('num_applications_in_person', 'num_transactions_total')} "
            f"AS {q(in_person_name)}"]


def _omni_columns() -> list:
    return [("_keys_omni", "total_services_omni"),
            *[(f"{c}_omni", f"{c}_omni") for c in _MIX_SUMS],
            (safe_ratio_sql("_keys_omni", "total_services"), "omni_service_percentage"),
            (safe_ratio_sql("num_applications_online_omni", "num_transactions_total_omni"),
             "omni_online_percentage"),
            (safe_ratio_sql("num_phone_apps_enquiries_omni", "num_transactions_total_omni"),
             "omni_phone_percentage"),
            (safe_ratio_sql("num_applications_in_person_omni", "num_transactions_total_omni"),
             "omni_in_person_percentage")]


def _ext_total_columns() -> list:
    return [("_keys_ext", "total_services_ext"), *[(f"{c}_ext", f"{c}_ext") for c in _MIX_SUMS],
            ("total_orgs_ext", "total_orgs_ext"), *[(c, c) for c in _EXT_TOTALS]]


def _ext_online_columns() -> list:
    return [("_keys_ext_e2e", "total_services_ext_online"),
            ("_keys_ext_1oip", "total_services_ext_1oip"),
            (safe_ratio_sql("_keys_ext_e2e", "_keys_ext"), "ext_online_service_percentage"),
            (safe_ratio_sql("_keys_ext_1oip", "_keys_ext"), "ext_1oip_service_percentage")]


def _ext_hv_columns() -> list:
    return [("_keys_ext_hv", "total_services_ext_hv"),
            ("_keys_ext_hv_e2e", "total_services_ext_hv_online"),
            ("_keys_ext_hv_1oip", "total_services_ext_hv_1oip"),
            (safe_ratio_sql("_keys_ext_hv_e2e", "_keys_ext_hv"), "ext_hv_online_service_percentage"),
            (safe_ratio_sql("_keys_ext_hv_1oip", "_keys_ext_hv"), "ext_hv_1oip_service_percentage")]


def _as(pairs, only_if: str | None = None, rename: dict | None = None) -> list:
    rename = rename or {}
    out = []
    for sql, name in pairs:
        expr = f"CASE WHEN {only_if} THEN {sql} END" if only_if else sql
        out.append(f"{expr} AS {q(rename.get(name, name))}")
    return out


def channel_mix(features: DataFrame) -> DataFrame:
    """Per year: services, transactions and online, phone and in-person shares."""
    return data_pack_by_year(features).selectExpr("fiscal_yr", *_mix_columns())


def omnichannel_mix(features: DataFrame) -> DataFrame:
    """Per year with an omnichannel service: the channel-mix measures over
    omnichannel services, their share of services and channel shares."""
    y = data_pack_by_year(features).where("_rows_omni > 0")
    return y.selectExpr("fiscal_yr", *_as(_omni_columns()))


def external_totals(features: DataFrame,
                    excluded: Sequence[str] = EXTERNAL_TOTALS_EXCLUDED) -> DataFrame:
    """Per year, external transaction totals, with and without ``excluded``."""
    y = data_pack_by_year(features, excluded).where("_rows_ext > 0")
    return y.selectExpr("fiscal_yr", *_as(_ext_total_columns()))


def external_programs(si: DataFrame) -> DataFrame:
    """Per year, distinct trimmed program ids of external services."""
    items = (si.where(EXTERNAL)
             .selectExpr("fiscal_yr", "explode(split(program_id, ',')) AS item")
             .selectExpr("fiscal_yr", "trim(item) AS item").where("item <> ''"))
    return items.groupBy("fiscal_yr").agg(A("count(DISTINCT item)", "total_programs_ext"))


def external_online(features: DataFrame) -> DataFrame:
    """Per year, external services fully online or with one online point."""
    y = data_pack_by_year(features).where("_keys_ext > 0")
    return y.selectExpr("fiscal_yr", *_as(_ext_online_columns()))


def external_high_volume_online(features: DataFrame) -> DataFrame:
    """Per year, high-volume external services and how many are online."""
    y = data_pack_by_year(features).where("_keys_ext_hv > 0")
    return y.selectExpr("fiscal_yr", *_as(_ext_hv_columns()))


def external_standard_counts(features: DataFrame, ss: DataFrame) -> DataFrame:
    """Per year, standards of external services with a result and met, and
    the same for high-volume ones, from one pass over the standards. The
    high-volume measures are null in a year without such standards."""
    services = (features.where(f"external AND {_not_null(*SERVICE_KEY)}").groupBy(*SERVICE_KEY)
                .agg(A("bool_or(highvolume)", "_hv")))
    std_key = ["fiscal_yr", "org_id", "service_id", "service_standard_id"]
    per_std = (ss.where(_not_null(*std_key)).groupBy(*std_key)
               .agg(A("bool_or(target_met IN ('Y', 'N'))", "_result"), A("bool_or(target_met = 'Y')", "_met"))
               .join(services, SERVICE_KEY))
    counts = per_std.groupBy("fiscal_yr").agg(
        A("count_if(_result)", "total_standards_ext"), A("count_if(_met)", "total_standards_met_ext"),
        A("CASE WHEN count_if(_hv) > 0 THEN count_if(_hv AND _result) END", "total_standards_ext_hv"),
        A("CASE WHEN count_if(_hv) > 0 THEN count_if(_hv AND _met) END", "total_standards_met_ext_hv"))
    return counts.selectExpr("*", *(
        f"{safe_ratio_sql(f'total_standards_met_{k}', f'total_standards_{k}')} AS {k}_standard_met_percentage"
        for k in ("ext", "ext_hv")))


def _standard_measures(counts: DataFrame, kind: str) -> DataFrame:
    total = f"total_standards_{kind}"
    return counts.where(f"{total} IS NOT NULL").select(
        "fiscal_yr", total, f"total_standards_met_{kind}", f"{kind}_standard_met_percentage")


def external_standards(features: DataFrame, ss: DataFrame) -> DataFrame:
    """Per year, standards of external services with a result and met."""
    return _standard_measures(external_standard_counts(features, ss), "ext")


def external_high_volume_standards(features: DataFrame, ss: DataFrame) -> DataFrame:
    """Per year, standards of high-volume external services with a result and met."""
    return _standard_measures(external_standard_counts(features, ss), "ext_hv")


# Data-pack metrics in published order, with the names they are published under.
METRIC_PACK_ORDER = (
    "total_services", "num_transactions_total", "num_applications_online",
    "num_phone_apps_enquiries", "num_applications_in_person", "online_percentage",
    "phone_percentage", "in-person_percentage",
    "total_services_omni", "num_transactions_total_omni", "num_applications_online_omni",
    "num_phone_apps_enquiries_omni", "num_applications_in_person_omni",
    "omni_service_percentage", "omni_online_percentage", "omni_phone_percentage",
    "omni_in-person_percentage",
    "total_services_ext", "num_transactions_total_ext", "num_applications_online_ext",
    "num_phone_apps_enquiries_ext", "num_applications_in_person_ext", "total_orgs_ext",
    "num_applications_by_mail_ext", "num_applications_online_ext_excl_services",
    "num_applications_in_person_ext_excl_services", "num_transactions_total_ext_excl_services",
    "total_programs_ext",
    "total_services_ext_online", "total_services_ext_1oip", "ext_online_service_percentage",
    "ext_1oip_service_percentage",
    "total_standards_ext", "total_standards_met_ext", "ext_standard_met_percentage",
    "total_services_ext_hv", "total_services_ext_hv_online", "total_services_ext_hv_1oip",
    "ext_hv_online_service_percentage", "ext_hv_1oip_service_percentage",
    "total_standards_ext_hv", "total_standards_met_ext_hv", "ext_hv_standard_met_percentage",
)


def metric_pack_wide(si: DataFrame, ss: DataFrame) -> DataFrame:
    """All 43 data-pack metrics as columns, one row per year with services.

    Service measures come from one fused aggregate; a population missing in
    a year (no omnichannel or no external service) gives nulls, not zeros.
    Programs and standards add one small aggregate each.
    """
    features = service_features(si)
    services = data_pack_by_year(features).selectExpr(
        "fiscal_yr", *_mix_columns("in-person_percentage"),
        *_as(_omni_columns(), "_rows_omni > 0",
             {"omni_in_person_percentage": "omni_in-person_percentage"}),
        *_as(_ext_total_columns(), "_rows_ext > 0"),
        *_as(_ext_online_columns(), "_keys_ext > 0"),
        *_as(_ext_hv_columns(), "_keys_ext_hv > 0"))
    return (services.join(external_programs(si), "fiscal_yr", "left")
            .join(external_standard_counts(features, ss), "fiscal_yr", "left"))


def metric_pack(si: DataFrame, ss: DataFrame) -> DataFrame:
    """``dp_metrics``: one row per metric (in published order), one double
    column per fiscal year.

    The per-year metrics are a handful of rows. They are computed once and
    turned from there.
    """
    once = metric_pack_wide(si, ss)
    wide = once.sparkSession.createDataFrame(once.collect(), once.schema)
    years = sorted(r.fiscal_yr for r in wide.select("fiscal_yr").collect()
                   if r.fiscal_yr is not None)
    metrics = ", ".join(f"struct({i + 1} AS metric_order, '{name}' AS metric, "
                        f"CAST({q(name)} AS double) AS value)"
                        for i, name in enumerate(METRIC_PACK_ORDER))
    long = wide.selectExpr("fiscal_yr", f"inline(array({metrics}))")
    return (long.groupBy("metric_order", "metric").pivot("fiscal_yr", years)
            .agg(F.expr("first(value)")).orderBy("metric_order").drop("metric_order"))


def top_services(si: DataFrame, k: int = 20,
                 excluded: Sequence[str] = TOP_SERVICES_EXCLUDED) -> DataFrame:
    """``dp_services_rank``: per year, external services ranked by
    applications (dense rank, so ties may give more than ``k`` rows).

    Filtering on the rank lets Spark keep only each task's top ranks per
    year before the shuffle, so a year's partition holds candidates only.
    """
    keep = ["fy_org_id_service_id", "service_name_en", "service_name_fr",
            "num_applications_by_phone", "num_applications_by_email",
            "num_applications_by_fax", "num_applications_by_other"]
    f = service_features(si, keep=keep).where(
        f"external AND num_applications_total > 0 AND "
        f"NOT coalesce(service_id IN ({_in(excluded)}), false)")
    ranked = f.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY fiscal_yr ORDER BY num_applications_total DESC) "
        "AS num_applications_rank").where(f"num_applications_rank <= {int(k)}")
    return ranked.selectExpr(
        "fiscal_yr", "org_id", "service_id", "fy_org_id_service_id", "service_name_en",
        "service_name_fr", "CAST(online_enabled_Y AS int) AS online_enabled_Y",
        "CAST(online_enabled_N AS int) AS online_enabled_N",
        "CAST(online_enabled_NA AS int) AS online_enabled_NA",
        "num_applications_total", "num_applications_online", "num_applications_in_person",
        f"{to_count_sql('num_applications_by_phone')} AS num_applications_by_phone",
        "num_applications_by_mail",
        f"{to_count_sql('num_applications_by_email')} AS num_applications_by_email",
        f"{to_count_sql('num_applications_by_fax')} AS num_applications_by_fax",
        f"{to_count_sql('num_applications_by_other')} AS num_applications_by_other",
        "CAST(num_applications_rank AS int) AS num_applications_rank")
