"""Data-quality rules over the harmonised tables (all scopes).

Each rule is a query of its own, returning the rows it flags, and also a
flag column on ``si_qa`` / ``ss_qa``. Row-level rules are plain predicates.
Rules that look at other rows (the registry, the program directory, the
standards' volumes, a service's yearly history) are first reduced to one
row per key with map-side aggregates and then joined back on that key, so
joins never multiply report rows and a hot organisation or service is
spread over tasks instead of being held by one.
"""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fiscal import end_year_sql, year_end_date_sql, year_start_date_sql
from ..functions.values import q, sum_counts_sql, to_count_sql

SERVICE_ROW = ["fiscal_yr", "org_id", "service_id"]
LIST_KEY = ["fiscal_yr", "service_id", "org_id"]
SERIES_KEY = ["org_id", "service_id"]

# Number of sample deviations beyond which a latest volume is extreme.
EXTREME_DEVIATIONS = 20
# Distinct reporting years a volume series needs before it is tested.
MIN_SERIES_YEARS = 4

# Columns of harmonised services that the rules and the issue report read.
RULE_COLUMNS = (
    "fiscal_yr", "org_id", "service_id", "department_en", "department_fr", "service_name_en", "service_name_fr",
    "client_feedback_channel", "os_issue_resolution_feedback", "client_target_groups", "cra_bn_identifier_usage",
    "program_id", "num_applications_total",
)

SERVICE_FLAGS = (
    "qa_unregistered_sid", "qa_reused_id", "qa_si_fiscal_yr_out_of_scope",
    "qa_client_feedback_contradiction", "qa_ss_vol_without_si_vol", "qa_no_si_app_volume",
    "qa_use_of_cra_bn_applicable", "qa_program_id_wrong_org", "qa_program_id_old",
    "qa_extreme_volume_variation", "qa_no_volume_variation",
)
STANDARD_FLAGS = ("qa_ss_fiscal_yr_out_of_scope", "qa_performance_over_100", "qa_no_ss_volume")

# Rule catalogue: severity in English and French, then a description and an
# action in each language.
RULES = {
    "qa_unregistered_sid": ("0-Error", "0-Erreur",
        "The service id is not in the service id registry.",
        "Check the id for typing errors and use the id assigned to your organisation.",
        "L'identifiant de service ne figure pas au registre des identifiants.",
        "Vérifier l'identifiant et utiliser celui attribué à votre organisation."),
    "qa_reused_id": ("0-Error", "0-Erreur",
        "The service id is registered to another organisation, or was transferred away before the year ended.",
        "Report this service under an id that your organisation holds for the whole year.",
        "L'identifiant de service appartient à une autre organisation ou a été transféré avant la fin de l'exercice.",
        "Déclarer ce service sous un identifiant que votre organisation détient pour tout l'exercice."),
    "qa_si_fiscal_yr_out_of_scope": ("0-Error", "0-Erreur",
        "The fiscal year has not ended yet, so it cannot be reported.",
        "Correct the year if it is mistyped; otherwise report once the year is over.",
        "L'exercice n'est pas encore terminé et ne peut pas être déclaré.",
        "Corriger l'exercice s'il est mal saisi; sinon, déclarer une fois l'exercice terminé."),
    "qa_client_feedback_contradiction": ("2-Suggestion", "2-Suggestion",
        "The feedback channels and the online feedback interaction point disagree.",
        "Make the online feedback point and the list of feedback channels consistent.",
        "Les modes de rétroaction et le point d'interaction en ligne pour la rétroaction se contredisent.",
        "Rendre cohérents le point de rétroaction en ligne et la liste des modes de rétroaction."),
    "qa_ss_vol_without_si_vol": ("2-Suggestion", "2-Suggestion",
        "The service standards report volumes but the service reports no applications.",
        "Report the service's application volume by channel.",
        "Les normes de service déclarent des volumes, mais le service ne déclare aucune demande.",
        "Déclarer le volume de demandes du service par mode de prestation."),
    "qa_no_si_app_volume": ("2-Suggestion", "2-Suggestion",
        "The service reports no application volume.",
        "Choose a measure of demand for the service and report it as applications.",
        "Le service ne déclare aucun volume de demandes.",
        "Choisir une mesure de la demande pour le service et la déclarer comme demandes."),
    "qa_use_of_cra_bn_applicable": ("2-Suggestion", "2-Suggestion",
        "The service targets businesses but reports the business number as not applicable.",
        "State whether the service uses the business number.",
        "Le service vise les entreprises, mais déclare le numéro d'entreprise non applicable.",
        "Indiquer si le service utilise le numéro d'entreprise."),
    "qa_program_id_wrong_org": ("0-Error", "0-Erreur",
        "Some program ids of the service do not belong to the organisation.",
        "Keep only program ids from the organisation's program inventory.",
        "Certains codes de programme du service n'appartiennent pas à l'organisation.",
        "Ne garder que les codes du répertoire des programmes de l'organisation."),
    "qa_program_id_old": ("1-Warning", "1-Avertissement",
        "Some program ids of the service were retired before the reported year.",
        "Replace retired program ids with those valid for the year.",
        "Certains codes de programme du service ont été retirés avant l'exercice déclaré.",
        "Remplacer les codes retirés par ceux valides pour l'exercice."),
    "qa_extreme_volume_variation": ("2-Suggestion", "2-Suggestion",
        "The latest application volume is far outside the service's earlier years.",
        "Review the reported application volumes.",
        "Le dernier volume de demandes s'écarte fortement des exercices précédents.",
        "Revoir les volumes de demandes déclarés."),
    "qa_no_volume_variation": ("2-Suggestion", "2-Suggestion",
        "The service reports the same application volume every year for at least four years.",
        "Review the reported application volumes.",
        "Le service déclare le même volume de demandes chaque année depuis au moins quatre ans.",
        "Revoir les volumes de demandes déclarés."),
    "qa_ss_fiscal_yr_out_of_scope": ("0-Error", "0-Erreur",
        "The fiscal year has not ended yet, so it cannot be reported.",
        "Correct the year if it is mistyped; otherwise report once the year is over.",
        "L'exercice n'est pas encore terminé et ne peut pas être déclaré.",
        "Corriger l'exercice s'il est mal saisi; sinon, déclarer une fois l'exercice terminé."),
    "qa_performance_over_100": ("0-Error", "0-Erreur",
        "The volume meeting the target is larger than the total volume.",
        "Correct the total volume and the volume meeting the target.",
        "Le volume respectant la cible dépasse le volume total.",
        "Corriger le volume total et le volume respectant la cible."),
    "qa_no_ss_volume": ("1-Warning", "1-Avertissement",
        "The service standard reports no volume.",
        "Report the volumes the standard's performance is measured on.",
        "La norme de service ne déclare aucun volume.",
        "Déclarer les volumes sur lesquels le rendement de la norme est mesuré."),
}
_RULE_FIELDS = ("severity_en", "severity_fr", "description_en", "action_en",
                "description_fr", "action_fr")


def _lookup_sql(field: str) -> str:
    i = _RULE_FIELDS.index(field)
    pairs = []
    for name, values in RULES.items():
        text = values[i].replace("'", "\\'")
        pairs.append(f"'{name}', '{text}'")
    return f"element_at(map({', '.join(pairs)}), issue)"


# --------------------------------------------------------- row-level tests

def _volume(c: str) -> str:
    return to_count_sql(c)


def _not_null(*cols: str) -> str:
    return " AND ".join(f"{q(c)} IS NOT NULL" for c in cols)


def A(sql: str, alias: str) -> Column:
    """Aliased column from SQL text."""
    return F.expr(f"{sql} AS {q(alias)}")


FEEDBACK_CONTRADICTION = (
    "coalesce((contains(client_feedback_channel, 'ONL') AND (os_issue_resolution_feedback IS NULL"
    " OR os_issue_resolution_feedback = 'N')) OR (client_feedback_channel IS NOT NULL AND NOT "
    "contains(client_feedback_channel, 'ONL') AND os_issue_resolution_feedback = 'Y'), false)")

BUSINESS_NUMBER_APPLICABLE = (
    "coalesce(contains(client_target_groups, 'ECONOM') AND cra_bn_identifier_usage = 'NA', false)")


def open_period_sql(as_of: _dt.date) -> str:
    return f"coalesce({year_start_date_sql('fiscal_yr')} >= DATE'{as_of.isoformat()}', false)"


# --------------------------------------------------------- key-level tables

def registry_status(si_all: DataFrame, registry: DataFrame) -> DataFrame:
    """Per service row key, whether the id is registered at all and whether
    its use is a reuse (another org's id, or transferred away before the
    year ended)."""
    ids = registry.select("service_id").distinct().withColumn("_registered", F.lit(True))
    own = (registry.groupBy("service_id", "org_id")
           .agg(A("min(date_transferred)", "_first_transfer"))
           .withColumn("_own", F.lit(True)))
    keys = si_all.select(*SERVICE_ROW).distinct()
    out = keys.join(ids, "service_id", "left").join(own, ["service_id", "org_id"], "left")
    registered = "coalesce(_registered, false)"
    reused = (f"({registered} AND (_own IS NULL OR coalesce(_first_transfer <= "
              f"{year_end_date_sql('fiscal_yr')}, false)))")
    return out.selectExpr(*SERVICE_ROW, f"NOT {registered} AS qa_unregistered_sid",
                          f"{reused} AS qa_reused_id")


def standard_volume_by_service(ss_all: DataFrame) -> DataFrame:
    """Standards' total volume per (fiscal_yr, service_id), any organisation."""
    return (ss_all.groupBy("fiscal_yr", "service_id")
            .agg(A(sum_counts_sql(_volume("total_volume")), "total_volume_ss")))


def _program_items(si_all: DataFrame) -> DataFrame:
    return (si_all.where(_not_null(*LIST_KEY))
            .selectExpr(*LIST_KEY, "explode(split(program_id, ',')) AS item"))


def mismatched_programs(si_all: DataFrame, programs: DataFrame) -> DataFrame:
    """Per (fiscal_yr, service_id, org_id), program ids the org does not own,
    sorted and joined by ``<>`` (repeats kept)."""
    owned = programs.selectExpr("program_id AS item", "org_id")
    items = _program_items(si_all).join(owned, ["item", "org_id"], "left_anti")
    return items.groupBy(*LIST_KEY).agg(
        A("array_join(sort_array(collect_list(item)), '<>')", "mismatched_program_ids"))


def expired_programs(si_all: DataFrame, programs: DataFrame) -> DataFrame:
    """Per (fiscal_yr, service_id, org_id), cited programs whose latest valid
    year ended before the reported year, as ``id: FY`` joined by ``<>``."""
    owned = programs.selectExpr("program_id AS item", "org_id", "latest_valid_fy")
    items = (_program_items(si_all).join(owned, ["item", "org_id"], "inner")
             .where(f"{end_year_sql('latest_valid_fy')} < {end_year_sql('fiscal_yr')}"))
    return items.groupBy(*LIST_KEY).agg(A(
        "array_join(sort_array(collect_list(concat(item, ': ', latest_valid_fy))), '<>')",
        "program_id_latest_valid_fy"))


def _variation_sql(x: str) -> str:
    """'extreme', 'flat' or null for the volume ``x`` against the ``_n``
    earlier ones, whose differences from ``_base`` (near their mean) have the sum ``_sum`` and
    the sum of squares ``_squares``.

    ``|x - mean| > k * s`` is the same as ``a^2 (n - 1) > k^2 n v`` with
    ``a = |n x - sum|`` and ``v = n squares - sum^2``. Both sides are divided
    by a and by k^2 n and compared as whole quotients, then by remainders, so
    no product outgrows 38 digits and the test is exact. Only v itself can be
    too large, for volumes that lie 10^18 and more apart. The sum of squares in
    double precision, ``_rough``, then decides.
    """
    big = "CAST({} AS decimal(38,0))".format
    a = big(f"abs(_n * ({big(x)} - _base) - _sum)")
    v = "_spread"
    left, unit = big(f"{a} * (_n - 1)"), big(f"{EXTREME_DEVIATIONS ** 2} * _n")
    whole = lambda p, r: f"try_divide({big(f'{p} - {p} % {r}')}, {r})"
    over = (f"CASE WHEN {whole(left, unit)} = {whole(v, a)} THEN "
            f"({left} % {unit}) * {a} > ({v} % {a}) * {unit} ELSE {whole(left, unit)} > {whole(v, a)} END")
    rough = (f"double({a}) * double({a}) * (_n - 1) > "
             f"{EXTREME_DEVIATIONS ** 2}D * _n * (_n * _rough - double(_sum) * double(_sum))")
    return (f"CASE WHEN {v} IS NULL THEN CASE WHEN {rough} THEN 'extreme' END WHEN {a} = 0 THEN CASE WHEN {v} = 0 THEN 'flat' END "
            f"WHEN {v} = 0 OR {over} THEN 'extreme' END")


def volume_variation(si_all: DataFrame, min_years: int = MIN_SERIES_YEARS) -> DataFrame:
    """Latest-year volumes that are extreme or flat against earlier years.

    One row per latest row tested positive: the service's key, ``fiscal_yr``,
    ``volume``, ``variation`` ('extreme' or 'flat') and ``history``, the
    ``(FY: volume)`` list over every row of the service, sorted as text. The
    latest year is fixed over all rows first; then rows with a volume <= 0
    drop, and services with fewer than ``min_years`` years left are ignored.

    The reports are read twice. The first pass finds each year's smallest and
    largest volume, which rules out nearly all services: k deviations are at
    least k / sqrt(2 (n - 1)) times the range of the n earlier volumes. The
    second pass gathers sums and history of the services that are left.
    """
    rows = si_all.where(_not_null(*SERIES_KEY)).selectExpr(
        *SERIES_KEY, "fiscal_yr", f"{_volume('num_applications_total')} AS _v")
    years = rows.groupBy(*SERIES_KEY, "fiscal_yr").agg(
        A("count_if(_v > 0)", "n"), A("min(CASE WHEN _v > 0 THEN _v END)", "lo"), A("max(_v)", "hi"),
        A("sum(CASE WHEN _v > 0 THEN double(_v) END)", "sum"))
    # A service has few years, so these lists are short.
    series = (years.groupBy(*SERIES_KEY)
              .agg(A("max(fiscal_yr)", "_latest"), A("collect_list(struct(fiscal_yr, n, lo, hi, sum))", "_all"))
              .selectExpr(*SERIES_KEY, "_latest", "filter(_all, y -> y.n > 0) AS _years")
              .where(f"size(_years) >= {int(min_years)}")
              .selectExpr(*SERIES_KEY, "_latest", "filter(_years, y -> y.fiscal_yr < _latest) AS _past",
                          "get(filter(_years, y -> y.fiscal_yr = _latest), 0) AS _now")
              .where("_now IS NOT NULL")
              .selectExpr(*SERIES_KEY, "_latest", "_now", "array_min(transform(_past, y -> y.lo)) AS _base",
                          "array_max(transform(_past, y -> y.hi)) AS _top",
                          "aggregate(_past, 0L, (a, y) -> a + y.n) AS _rows",
                          "aggregate(_past, 0.0D, (a, y) -> a + y.sum) AS _total"))
    distance = ("greatest(abs(double(_now.lo) - _base), abs(double(_now.hi) - _base), "
                "abs(double(_now.lo) - _top), abs(double(_now.hi) - _top))")
    chosen = series.where(
        f"_base = _top OR {distance} * sqrt(2.0D * _rows) > {0.99 * EXTREME_DEVIATIONS}D * (double(_top) - _base)"
    ).selectExpr(*SERIES_KEY, "_latest", "CAST(_total / _rows AS decimal(38,0)) AS _base")
    entry = "concat('(', fiscal_yr, ': ', CAST(_v AS string), ')')"
    earlier, step = "fiscal_yr < _latest AND _v > 0", "CAST(_v - _base AS decimal(19,0))"
    found = (rows.join(chosen, SERIES_KEY).groupBy(*SERIES_KEY, "_latest", "_base")
             .agg(A(f"CAST(count_if({earlier}) AS decimal(19,0))", "_n"),
                  A(f"CAST(sum(CASE WHEN {earlier} THEN {step} END) AS decimal(38,0))", "_sum"),
                  A(f"try_sum(CASE WHEN {earlier} THEN CAST({step} * {step} AS decimal(38,0)) END)", "_squares"),
                  A(f"sum(CASE WHEN {earlier} THEN double({step}) * double({step}) END)", "_rough"),
                  A(f"array_join(sort_array(collect_list({entry})), ', ')", "history"),
                  A("collect_list(CASE WHEN fiscal_yr = _latest AND _v > 0 THEN _v END)", "_volumes"))
             .withColumn("_spread", F.expr("CAST(try_subtract(try_multiply(_n, _squares), "
                                           "try_multiply(_sum, _sum)) AS decimal(38,0))"))
             .selectExpr("*", "explode(_volumes) AS volume"))
    return (found.selectExpr(*SERIES_KEY, "_latest AS fiscal_yr", "volume",
                             f"{_variation_sql('volume')} AS variation", "history")
            .where("variation IS NOT NULL"))


def _variation_rows(si_all: DataFrame, which: str) -> DataFrame:
    return volume_variation(si_all).where(F.col("variation") == which).selectExpr(
        "fiscal_yr", "org_id", "service_id", "volume AS num_applications_total", "history")


# ------------------------------------------------------------ rule queries

def unregistered_service_ids(si_all: DataFrame, registry: DataFrame) -> DataFrame:
    return (si_all.join(registry.select("service_id"), "service_id", "left_anti")
            .select(*SERVICE_ROW))


def reused_service_ids(si_all: DataFrame, registry: DataFrame) -> DataFrame:
    status = registry_status(si_all, registry).where("qa_reused_id")
    return si_all.join(status.select(*SERVICE_ROW), SERVICE_ROW, "left_semi").select(*SERVICE_ROW)


def open_period_rows(si_all: DataFrame, ss_all: DataFrame, as_of: _dt.date) -> DataFrame:
    start = f"{year_start_date_sql('fiscal_yr')} AS fiscal_yr_end_date"
    si = si_all.where(open_period_sql(as_of)).selectExpr(
        *SERVICE_ROW, "'si' AS source", "CAST(NULL AS string) AS service_standard_id", start)
    ss = ss_all.where(open_period_sql(as_of)).selectExpr(
        *SERVICE_ROW, "'ss' AS source", "service_standard_id", start)
    return si.unionByName(ss)


def feedback_contradictions(si_all: DataFrame) -> DataFrame:
    return si_all.where(FEEDBACK_CONTRADICTION).select(
        *SERVICE_ROW, "client_feedback_channel", "os_issue_resolution_feedback")


def standard_volume_without_applications(si_all: DataFrame, ss_all: DataFrame) -> DataFrame:
    apps = _volume("num_applications_total")
    out = (si_all.where(f"{apps} = 0")
           .join(standard_volume_by_service(ss_all), ["fiscal_yr", "service_id"], "inner")
           .where("total_volume_ss > 0"))
    return out.selectExpr(*SERVICE_ROW, f"{apps} AS num_applications_total", "total_volume_ss")


def services_without_applications(si_all: DataFrame) -> DataFrame:
    return (si_all.where(f"{_volume('num_applications_total')} = 0")
            .selectExpr(*SERVICE_ROW, "num_applications_total AS raw_value"))


def standards_without_volume(ss_all: DataFrame) -> DataFrame:
    return (ss_all.where(f"{_volume('total_volume')} = 0")
            .selectExpr(*SERVICE_ROW, "service_standard_id", "total_volume AS raw_value"))


def business_number_rows(si_all: DataFrame) -> DataFrame:
    return si_all.where(BUSINESS_NUMBER_APPLICABLE).select(*SERVICE_ROW, "client_target_groups")


def performance_over_total(ss_all: DataFrame) -> DataFrame:
    met, total = _volume("volume_meeting_target"), _volume("total_volume")
    return (ss_all.where(f"{met} > {total}")
            .selectExpr(*SERVICE_ROW, "service_standard_id", f"{met} AS volume_meeting_target",
                        f"{total} AS total_volume"))


def program_wrong_owner(si_all: DataFrame, programs: DataFrame) -> DataFrame:
    out = si_all.join(mismatched_programs(si_all, programs), LIST_KEY, "inner")
    return out.select(*SERVICE_ROW, "program_id", "mismatched_program_ids")


def program_expired(si_all: DataFrame, programs: DataFrame) -> DataFrame:
    out = si_all.join(expired_programs(si_all, programs), LIST_KEY, "inner")
    return out.select(*SERVICE_ROW, "program_id", "program_id_latest_valid_fy")


def extreme_volume_variation(si_all: DataFrame) -> DataFrame:
    return _variation_rows(si_all, "extreme")


def flat_volume_series(si_all: DataFrame) -> DataFrame:
    return _variation_rows(si_all, "flat")


# ----------------------------------------------------------- flag tables

# Volume columns published zero-filled in ``si_qa``.
SI_VOLUME_COLUMNS = (
    "num_phone_enquiries", "num_website_visits", "num_applications_by_phone",
    "num_applications_online", "num_applications_in_person", "num_applications_by_mail",
    "num_applications_by_email", "num_applications_by_fax", "num_applications_by_other",
    "num_applications_total",
)


def row_facts(si_all: DataFrame, ss_all: DataFrame, registry: DataFrame, programs: DataFrame) -> DataFrame:
    """What the rules find out from other rows, once per fiscal year,
    organisation and service, any of which may be null. ``_variations`` lists the
    volumes of that year that are extreme or flat."""
    known = _not_null(*SERVICE_ROW)
    variations = volume_variation(si_all).groupBy(*SERVICE_ROW).agg(
        A("collect_set(struct(volume, variation, history))", "_variations"))
    return (registry_status(si_all, registry)
            .selectExpr(*SERVICE_ROW, *(f"{known} AND {c} AS {c}" for c in ("qa_unregistered_sid", "qa_reused_id")))
            .join(standard_volume_by_service(ss_all), ["fiscal_yr", "service_id"], "left")
            .join(mismatched_programs(si_all, programs), LIST_KEY, "left")
            .join(expired_programs(si_all, programs), LIST_KEY, "left")
            .join(variations, SERVICE_ROW, "left"))


def service_quality_flags(si_all: DataFrame, ss_all: DataFrame, registry: DataFrame,
                          programs: DataFrame, as_of: _dt.date, full: bool = False) -> DataFrame:
    """``si_qa``: every harmonised service row with one flag per rule.

    Key-level results are joined with one another first and then, as one row
    per key, with the reports. Whole report rows are thus shuffled once,
    repeated rows stay repeated and no row is multiplied. With ``full`` the
    result carries every harmonised column, volumes zero-filled as the
    published table has them, plus the evidence used by the reports.
    """
    apps = _volume("num_applications_total")
    keys = {f"_{c}": c for c in SERVICE_ROW}
    facts = row_facts(si_all, ss_all, registry, programs).withColumnsRenamed({c: k for k, c in keys.items()})
    out = (si_all.join(facts, F.expr(" AND ".join(f"{c} <=> {k}" for k, c in keys.items())), "left")
           .withColumn("_tested", F.expr(f"get(filter(_variations, x -> x.volume = {apps}), 0)"))
           .selectExpr("* except (_tested, _variations)", "_tested.variation", "_tested.history"))
    extreme, flat = "coalesce(variation = 'extreme', false)", "coalesce(variation = 'flat', false)"
    flags = {
        "qa_unregistered_sid": "coalesce(qa_unregistered_sid, false)",
        "qa_reused_id": "coalesce(qa_reused_id, false)",
        "qa_si_fiscal_yr_out_of_scope": open_period_sql(as_of),
        "qa_client_feedback_contradiction": FEEDBACK_CONTRADICTION,
        "qa_ss_vol_without_si_vol": f"({apps} = 0 AND coalesce(total_volume_ss > 0, false))",
        "qa_no_si_app_volume": f"({apps} = 0)",
        "qa_use_of_cra_bn_applicable": BUSINESS_NUMBER_APPLICABLE,
        "qa_program_id_wrong_org": "(mismatched_program_ids IS NOT NULL)",
        "qa_program_id_old": "(program_id_latest_valid_fy IS NOT NULL)",
        "qa_extreme_volume_variation": extreme,
        "qa_no_volume_variation": flat,
    }
    flag_exprs = [f"{sql} AS {name}" for name, sql in flags.items()]
    tail = [f"{year_start_date_sql('fiscal_yr')} AS fiscal_yr_end_date",
            "mismatched_program_ids", "program_id_latest_valid_fy",
            "history AS fy_num_applications_total"]
    if not full:
        return out.selectExpr(*SERVICE_ROW, "fy_org_id_service_id", *flag_exprs, *tail)
    base = [(f"{_volume(c)} AS {c}" if c in SI_VOLUME_COLUMNS else q(c)) for c in si_all.columns]
    return out.selectExpr(*base, *flag_exprs, *tail,
                          "CAST(coalesce(total_volume_ss, 0) AS bigint) AS total_volume_ss")


def standard_quality_flags(ss_all: DataFrame, as_of: _dt.date, full: bool = False) -> DataFrame:
    """``ss_qa``: every harmonised standard row with the three standard rules."""
    flags = [f"{open_period_sql(as_of)} AS qa_ss_fiscal_yr_out_of_scope",
             f"({_volume('volume_meeting_target')} > {_volume('total_volume')}) "
             "AS qa_performance_over_100",
             f"({_volume('total_volume')} = 0) AS qa_no_ss_volume",
             f"{year_start_date_sql('fiscal_yr')} AS fiscal_yr_end_date"]
    if not full:
        return ss_all.selectExpr(*SERVICE_ROW, "service_standard_id",
                                 "fy_org_id_service_id_std_id", *flags)
    base = [(f"{_volume(c)} AS {c}" if c in ("volume_meeting_target", "total_volume") else q(c))
            for c in ss_all.columns]
    return ss_all.selectExpr(*base, *flags)


# ---------------------------------------------------------------- reports

def _issues(flagged: DataFrame, flags: Sequence[str], years: Sequence[str], keep) -> DataFrame:
    pairs = ", ".join(f"struct('{f}' AS issue, {f} AS _on)" for f in flags)
    in_years = ", ".join(f"'{y}'" for y in years) or "NULL"
    rows = (flagged.where(f"fiscal_yr IN ({in_years})")
            .selectExpr(*keep, f"inline(array({pairs}))").where("_on").drop("_on"))
    return rows.selectExpr(*keep, "issue", *[f"{_lookup_sql(f)} AS {f}" for f in (
        "severity_en", "severity_fr", "description_en", "description_fr", "action_en", "action_fr")])


def service_issue_report(si_qa_full: DataFrame, years: Sequence[str]) -> DataFrame:
    """``si_qa_report``: one row per true service flag in the chosen years,
    with severity, description, action and context, in priority order."""
    keep = ["fiscal_yr", "org_id", "service_id", "department_en", "department_fr",
            "service_name_en", "service_name_fr", "mismatched_program_ids",
            "program_id_latest_valid_fy", "fy_num_applications_total",
            "num_applications_total", "total_volume_ss"]
    rows = _issues(si_qa_full, SERVICE_FLAGS, years, keep)
    context = ("CASE issue WHEN 'qa_unregistered_sid' THEN service_id "
               "WHEN 'qa_si_fiscal_yr_out_of_scope' THEN fiscal_yr "
               "WHEN 'qa_ss_vol_without_si_vol' THEN concat('service applications: ', "
               "CAST(num_applications_total AS string), ', standard volumes: ', "
               "CAST(total_volume_ss AS string)) "
               "WHEN 'qa_program_id_wrong_org' THEN mismatched_program_ids "
               "WHEN 'qa_program_id_old' THEN program_id_latest_valid_fy "
               "WHEN 'qa_extreme_volume_variation' THEN fy_num_applications_total "
               "WHEN 'qa_no_volume_variation' THEN fy_num_applications_total END")
    return rows.selectExpr(
        "fiscal_yr", "org_id", "service_id", "department_en", "department_fr",
        "service_name_en", "service_name_fr", "issue", "severity_en", "severity_fr",
        "description_en", "description_fr", "action_en", "action_fr", f"{context} AS context")


def standard_issue_report(ss_qa_full: DataFrame, years: Sequence[str]) -> DataFrame:
    """``ss_qa_report``: one row per true standard flag in the chosen years."""
    keep = ["fiscal_yr", "org_id", "service_id", "department_en", "department_fr",
            "service_standard_id", "volume_meeting_target", "total_volume", "performance"]
    rows = _issues(ss_qa_full, STANDARD_FLAGS, years, keep)
    return rows.selectExpr(
        "fiscal_yr", "org_id", "service_id", "department_en", "department_fr",
        "service_standard_id", "issue", "severity_en", "severity_fr", "description_en",
        "description_fr", "action_en", "action_fr",
        "CAST(volume_meeting_target AS bigint) AS volume_meeting_target",
        "CAST(total_volume AS bigint) AS total_volume", "performance")


# -------------------------------------------------------------- web links

URI_COLUMNS = ("service_uri_en", "service_uri_fr", "standards_targets_uri_en",
               "standards_targets_uri_fr", "performance_results_uri_en",
               "performance_results_uri_fr")

# Characters allowed in a published web address besides ASCII letters and digits.
URI_ALLOWED_PUNCTUATION = "-._~:/?#@!$&'()*+,;=%"


def malformed_uri_sql(x: str) -> str:
    """Blank, a doubled scheme, no http(s) scheme, or a disallowed character."""
    t = f"regexp_replace({x}, '(?U)^\\\\s+|\\\\s+$', '')"
    allowed = "A-Za-z0-9" + "".join("\\\\" + ch for ch in URI_ALLOWED_PUNCTUATION).replace("'", "\\'")
    return (f"({t} = '' OR regexp_count({t}, 'http://') >= 2 OR regexp_count({t}, 'https://') >= 2"
            f" OR NOT (startswith({t}, 'http://') OR startswith({t}, 'https://'))"
            f" OR {t} RLIKE '[^{allowed}]')")


def malformed_uri(c) -> Column:
    """Column form of :func:`malformed_uri_sql` over a column name."""
    return F.expr(malformed_uri_sql(q(c)))


def published_uris(si_all: DataFrame, ss_all: DataFrame) -> DataFrame:
    """Distinct web addresses (a null counts as blank) and which kinds of
    column hold them, reduced before the shuffle."""
    def cells(df: DataFrame, cols) -> DataFrame:
        pairs = ", ".join(f"struct('{c}' AS column, coalesce({c}, '') AS uri)" for c in cols)
        return df.selectExpr(f"inline(array({pairs}))")
    return (cells(si_all, URI_COLUMNS[:2]).unionByName(cells(ss_all, URI_COLUMNS[2:])).groupBy("uri")
            .agg(*[A(f"bool_or(column = '{c}')", f"qa_{c}_is_problem") for c in URI_COLUMNS]))


def uri_audit(si_all: DataFrame, ss_all: DataFrame) -> DataFrame:
    """Distinct malformed web addresses and which kinds of column hold them."""
    return published_uris(si_all, ss_all).where(malformed_uri_sql("uri"))
