"""Runnable jobs: each takes a session and the folder holding the input
tables and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls. Jobs that publish
a table write it to the shared folder (replacing the previous run) and
return the written copy; the rest return lazy plans for the caller to
write, show or join further.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import (checks, dictionary, diff, dimensions, finance, harmonize, indicators, quality,
                    refresh, trends)
from .session import shared_folder
from .sources.documents import DICTIONARY_SCHEMA, read_documents
from .sources.inputs import Inputs
from .sources.published import publish_tables as _publish, read_published
from .sources.tables import save_table, table_path
from .streaming import incremental

# Report years of the issue reports when the caller gives none.
DEFAULT_REPORT_YEARS = ("2023-2024", "2024-2025")


# ------------------------------------------------------------ shared inputs

def harmonised_services(inputs: Inputs, tag_source: bool = False) -> DataFrame:
    return harmonize.merge_services(inputs["services"], inputs["services_legacy"],
                                    inputs["service_programs"], inputs["org_aliases"],
                                    inputs["org_profiles"], tag_source=tag_source)


def harmonised_standards(inputs: Inputs, tag_source: bool = False) -> DataFrame:
    return harmonize.merge_standards(inputs["standards"], inputs["standards_legacy"],
                                     inputs["org_aliases"], inputs["org_profiles"],
                                     tag_source=tag_source)


def in_scope(inputs: Inputs, written: bool = False) -> tuple[DataFrame, DataFrame]:
    """In-scope services and standards (``si``, ``ss``) of ``inputs``.

    With ``written`` both are written once to the shared work folder and
    read back, for jobs that read them several times in one plan.
    """
    si = harmonize.scope_services(harmonised_services(inputs))
    if written:
        si = work_table(inputs, "si", si)
    ss = harmonize.scope_standards(harmonised_standards(inputs), si)
    if written:
        ss = work_table(inputs, "ss", ss)
    return si, ss


def work_table(inputs: Inputs, name: str, df: DataFrame) -> DataFrame:
    """Materialise ``df`` once for a job that reads it several times.

    It is written as Parquet to a folder of its own in the shared folder, so
    concurrent jobs never share files, later reads take only the columns they
    need, and a lost executor recomputes from the stored rows only.
    """
    folder = f"{shared_folder(inputs.spark)}/servicelens/work/{uuid.uuid4().hex}"
    return save_table(df, name, folder)


# ------------------------------------------------------- harmonised tables

def merge_services(spark: SparkSession, root: str) -> DataFrame:
    """Harmonised services of both layouts, published as ``si_all``."""
    return save_table(harmonised_services(Inputs(spark, root)), "si_all")


def merge_standards(spark: SparkSession, root: str) -> DataFrame:
    """Harmonised service standards of both layouts, published as ``ss_all``."""
    return save_table(harmonised_standards(Inputs(spark, root)), "ss_all")


def scope_services(spark: SparkSession, root: str) -> DataFrame:
    """In-scope services, published as ``si``."""
    return save_table(harmonize.scope_services(harmonised_services(Inputs(spark, root))), "si")


def scope_standards(spark: SparkSession, root: str) -> DataFrame:
    """Standards of in-scope services, published as ``ss``."""
    _, ss = in_scope(Inputs(spark, root))
    return save_table(ss, "ss")


# -------------------------------------------------------------- dimensions

def department_list(spark: SparkSession, root: str) -> DataFrame:
    """English and French department name per organisation (``dept``)."""
    return dimensions.department_names(Inputs(spark, root)["org_profiles"])


def org_registry(spark: SparkSession, root: str) -> DataFrame:
    """Bilingual organisation registry (``ifoi``)."""
    return dimensions.org_registry(Inputs(spark, root)["org_profiles"])


def org_variant_list(spark: SparkSession, root: str) -> DataFrame:
    """Organisation name variants and ids (``org_var``)."""
    return dimensions.org_variants(Inputs(spark, root)["org_aliases"])


def service_directory(spark: SparkSession, root: str) -> DataFrame:
    """Each service id as last reported (``sid_list``)."""
    return dimensions.service_directory(harmonised_services(Inputs(spark, root)))


def program_directory(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid year and names of each organisation's program (``program_list``)."""
    inputs = Inputs(spark, root)
    return dimensions.program_directory(inputs["program_inventory"], inputs["org_aliases"])


# -------------------------------------------------------------- indicators

# Indicators that match standards to in-scope services take all harmonised
# standards: restricting these first would only repeat the match.

def channel_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Application volume by service, year and channel (``si_vol``)."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.channel_volumes(si)


def interaction_points(spark: SparkSession, root: str) -> DataFrame:
    """Six online interaction points per in-scope service row (``si_oip``)."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.interaction_points(si)


def timeliness_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Timeliness volumes met and not met (``ss_tml_perf_vol``)."""
    _, ss = in_scope(Inputs(spark, root))
    return indicators.timeliness_volumes(ss)


def review_recency(spark: SparkSession, root: str) -> DataFrame:
    """Services reviewed or improved in the past five years (``si_reviews``)."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.review_recency(si)


def online_rules_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Interaction-point counts and the three online rules per service key."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.online_rules_by_service(si)


def standards_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard measure 1: share of services with a service standard."""
    inputs = Inputs(spark, root)
    si, ss_all = in_scope(inputs)[0], harmonised_standards(inputs)
    return indicators.standards_coverage(si, ss_all)


def standards_met(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard measure 2: share of standards that met their target."""
    _, ss = in_scope(Inputs(spark, root))
    return indicators.standards_met(ss)


def online_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard measure 5: share of services fully online."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.online_end_to_end(si)


def online_point_share(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard measure 6: share of applicable online points activated."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.online_point_share(si)


def recent_improvement(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard measure 8: share of services recently improved."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.recent_improvement(si)


def org_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Organisation scorecard, published as ``maf_all``."""
    si, ss = in_scope(Inputs(spark, root))
    return save_table(indicators.org_scorecard(si, ss), "maf_all")


def high_volume_online(spark: SparkSession, root: str) -> DataFrame:
    """Results indicator 9 per year."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.high_volume_online(si)


def high_volume_standards(spark: SparkSession, root: str) -> DataFrame:
    """Results indicator 10 per year."""
    inputs = Inputs(spark, root)
    si, ss_all = in_scope(inputs)[0], harmonised_standards(inputs)
    return indicators.high_volume_standards(si, ss_all)


def high_volume_uptake(spark: SparkSession, root: str) -> DataFrame:
    """Results indicator 12 per year."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.high_volume_uptake(si)


def feedback_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Results indicator 18 per year."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.feedback_coverage(si)


def annual_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Yearly results scorecard, published as ``drr_all``."""
    inputs = Inputs(spark, root)
    si, ss_all = in_scope(inputs)[0], harmonised_standards(inputs)
    return save_table(indicators.annual_scorecard(si, ss_all), "drr_all")


def service_features(spark: SparkSession, root: str) -> DataFrame:
    """Per in-scope service row, the data-pack channel and online features."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.service_features(si)


def channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Data pack: transactions and channel shares per year."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.channel_mix(indicators.service_features(si))


def omnichannel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Data pack: omnichannel services' transactions and shares per year."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.omnichannel_mix(indicators.service_features(si))


def external_totals(spark: SparkSession, root: str) -> DataFrame:
    """Data pack: external transaction totals per year."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.external_totals(indicators.service_features(si))


def external_programs(spark: SparkSession, root: str) -> DataFrame:
    """Data pack: distinct programs delivering external services per year."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.external_programs(si)


def external_online(spark: SparkSession, root: str) -> DataFrame:
    """Data pack: external services online end to end or at one point."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.external_online(indicators.service_features(si))


def external_standards(spark: SparkSession, root: str) -> DataFrame:
    """Data pack: standards of external services met per year."""
    inputs = Inputs(spark, root)
    si, ss_all = in_scope(inputs)[0], harmonised_standards(inputs)
    return indicators.external_standards(indicators.service_features(si), ss_all)


def external_high_volume_online(spark: SparkSession, root: str) -> DataFrame:
    """Data pack: high-volume external services online per year."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.external_high_volume_online(indicators.service_features(si))


def external_high_volume_standards(spark: SparkSession, root: str) -> DataFrame:
    """Data pack: standards of high-volume external services met per year."""
    inputs = Inputs(spark, root)
    si, ss_all = in_scope(inputs)[0], harmonised_standards(inputs)
    return indicators.external_high_volume_standards(indicators.service_features(si), ss_all)


def metric_pack(spark: SparkSession, root: str) -> DataFrame:
    """Data pack metrics transposed, one column per fiscal year (``dp_metrics``)."""
    inputs = Inputs(spark, root)
    si, ss_all = in_scope(inputs)[0], harmonised_standards(inputs)
    return indicators.metric_pack(si, ss_all)


def top_services(spark: SparkSession, root: str) -> DataFrame:
    """Top external services by applications per year, published as
    ``dp_services_rank``."""
    si, _ = in_scope(Inputs(spark, root))
    return save_table(indicators.top_services(si), "dp_services_rank")


def org_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Public results-site figures per org-year, published as ``ib_all``."""
    si, ss = in_scope(Inputs(spark, root))
    return save_table(indicators.org_reconciliation(si, ss), "ib_all")


def channel_availability(spark: SparkSession, root: str) -> DataFrame:
    """Channels accepting applications per org-year (digital government survey)."""
    si, _ = in_scope(Inputs(spark, root))
    return indicators.channel_availability(si)


# ------------------------------------------------------------------ finance

def plan_actual_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per program, actuals then newest plans, published as ``drf``."""
    inputs = Inputs(spark, root)
    si, _ = in_scope(inputs)
    return save_table(finance.plan_actual_timeline(inputs["program_finance"], si), "drf")


def service_resources(spark: SparkSession, root: str) -> DataFrame:
    """Program spending and staff attached to each in-scope service row."""
    inputs = Inputs(spark, root)
    si, _ = in_scope(inputs)
    drf = finance.plan_actual_timeline(inputs["program_finance"], si)
    return finance.service_resources(si, drf)


# ------------------------------------------------------------------ quality

def _programs(inputs: Inputs) -> DataFrame:
    return dimensions.program_directory(inputs["program_inventory"], inputs["org_aliases"])


def _published(df: DataFrame, name: str, order: tuple = ()) -> DataFrame:
    """Write table ``name`` and publish it as a stamped file in ``order``."""
    written = save_table(df, name)
    folder = f"{shared_folder(df.sparkSession)}/servicelens/published"
    _publish(df.sparkSession, {name: written}, folder, _run_time(), orders={name: order})
    return written


def _service_flags(inputs: Inputs, as_of: _dt.date | None, columns: tuple = ("*",)) -> DataFrame:
    """Harmonised service rows with their flags. The rules read the rows several
    times, so ``columns`` of them are written once."""
    si_all = work_table(inputs, "si_all", harmonised_services(inputs).select(*columns))
    return quality.service_quality_flags(si_all, harmonised_standards(inputs), inputs["service_registry"],
                                         _programs(inputs), as_of or _dt.date.today(), full=True)


def _standard_flags(inputs: Inputs, as_of: _dt.date | None) -> DataFrame:
    """Harmonised standard rows with their flags."""
    return quality.standard_quality_flags(harmonised_standards(inputs), as_of or _dt.date.today(), full=True)


def unregistered_service_ids(spark: SparkSession, root: str) -> DataFrame:
    """Service rows whose id is not in the registry (error)."""
    inputs = Inputs(spark, root)
    return quality.unregistered_service_ids(harmonised_services(inputs), inputs["service_registry"])


def reused_service_ids(spark: SparkSession, root: str) -> DataFrame:
    """Rows using another organisation's or a transferred service id (error)."""
    inputs = Inputs(spark, root)
    return quality.reused_service_ids(harmonised_services(inputs), inputs["service_registry"])


def open_period_rows(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    """Service and standard rows of a fiscal year not yet ended (error)."""
    inputs = Inputs(spark, root)
    return quality.open_period_rows(harmonised_services(inputs), harmonised_standards(inputs),
                                    as_of or _dt.date.today())


def feedback_contradictions(spark: SparkSession, root: str) -> DataFrame:
    """Feedback channels contradicting the online feedback point (suggestion)."""
    return quality.feedback_contradictions(harmonised_services(Inputs(spark, root)))


def standard_volume_without_applications(spark: SparkSession, root: str) -> DataFrame:
    """Services without applications whose standards report volume (suggestion)."""
    inputs = Inputs(spark, root)
    return quality.standard_volume_without_applications(harmonised_services(inputs),
                                                        harmonised_standards(inputs))


def services_without_applications(spark: SparkSession, root: str) -> DataFrame:
    """Service rows reporting no applications (suggestion)."""
    return quality.services_without_applications(harmonised_services(Inputs(spark, root)))


def standards_without_volume(spark: SparkSession, root: str) -> DataFrame:
    """Standard rows reporting no total volume (warning)."""
    return quality.standards_without_volume(harmonised_standards(Inputs(spark, root)))


def business_number_applicable(spark: SparkSession, root: str) -> DataFrame:
    """Services for businesses reporting the business number not applicable."""
    return quality.business_number_rows(harmonised_services(Inputs(spark, root)))


def performance_over_total(spark: SparkSession, root: str) -> DataFrame:
    """Standards whose met volume exceeds the total (error)."""
    return quality.performance_over_total(harmonised_standards(Inputs(spark, root)))


def program_wrong_owner(spark: SparkSession, root: str) -> DataFrame:
    """Service rows citing programs their organisation does not own (error)."""
    inputs = Inputs(spark, root)
    return quality.program_wrong_owner(harmonised_services(inputs), _programs(inputs))


def program_expired(spark: SparkSession, root: str) -> DataFrame:
    """Service rows citing retired programs of their organisation (warning)."""
    inputs = Inputs(spark, root)
    return quality.program_expired(harmonised_services(inputs), _programs(inputs))


def extreme_volume_variation(spark: SparkSession, root: str) -> DataFrame:
    """Latest yearly volumes far outside a service's history (suggestion)."""
    return quality.extreme_volume_variation(harmonised_services(Inputs(spark, root)))


def flat_volume_series(spark: SparkSession, root: str) -> DataFrame:
    """Services whose yearly volume never varies over four years (suggestion)."""
    return quality.flat_volume_series(harmonised_services(Inputs(spark, root)))


def service_quality_flags(spark: SparkSession, root: str,
                          as_of: _dt.date | None = None) -> DataFrame:
    """Every service quality rule on every harmonised service row; the whole
    rows are published as ``si_qa``."""
    return _published(_service_flags(Inputs(spark, root), as_of), "si_qa").select(
        *quality.SERVICE_ROW, "fy_org_id_service_id", *quality.SERVICE_FLAGS, "fiscal_yr_end_date",
        "mismatched_program_ids", "program_id_latest_valid_fy", "fy_num_applications_total")


def standard_quality_flags(spark: SparkSession, root: str,
                           as_of: _dt.date | None = None) -> DataFrame:
    """The three standard rules on every harmonised standard row; the whole
    rows are published as ``ss_qa``."""
    return _published(_standard_flags(Inputs(spark, root), as_of), "ss_qa").select(
        *quality.SERVICE_ROW, "service_standard_id", "fy_org_id_service_id_std_id",
        *quality.STANDARD_FLAGS, "fiscal_yr_end_date")


def service_issue_report(spark: SparkSession, root: str, as_of: _dt.date | None = None,
                         years=DEFAULT_REPORT_YEARS) -> DataFrame:
    """Service issues of the report years, published in order of organisation
    and severity (``si_qa_report``)."""
    report = quality.service_issue_report(_service_flags(Inputs(spark, root), as_of, quality.RULE_COLUMNS), years)
    return _published(report, "si_qa_report", refresh.PUBLISH_ORDERS["si_qa_report"])


def standard_issue_report(spark: SparkSession, root: str, as_of: _dt.date | None = None,
                          years=DEFAULT_REPORT_YEARS) -> DataFrame:
    """Standard issues of the report years, published in order of organisation
    and severity (``ss_qa_report``)."""
    report = quality.standard_issue_report(_standard_flags(Inputs(spark, root), as_of), years)
    return _published(report, "ss_qa_report", refresh.PUBLISH_ORDERS["ss_qa_report"])


def uri_audit(spark: SparkSession, root: str) -> DataFrame:
    """Distinct malformed web addresses and the columns that hold them."""
    inputs = Inputs(spark, root)
    return quality.uri_audit(harmonised_services(inputs), harmonised_standards(inputs))


def uri_status_audit(spark: SparkSession, root: str) -> DataFrame:
    """Published web addresses that are malformed or did not answer."""
    inputs = Inputs(spark, root)
    return trends.uri_status_audit(harmonised_services(inputs), harmonised_standards(inputs), inputs["uri_statuses"])


# ------------------------------------------------------------------- trends

def quality_scorecard(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    """Failed rows per organisation, year and quality rule, and their trend."""
    inputs = Inputs(spark, root)
    return trends.quality_scorecard(_service_flags(inputs, as_of, quality.RULE_COLUMNS), _standard_flags(inputs, as_of))


def service_turnover(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    """New, continued, returned, moved and dropped services per organisation."""
    return trends.service_turnover(harmonised_services(Inputs(spark, root)), as_of or _dt.date.today())


def program_unit_costs(spark: SparkSession, root: str) -> DataFrame:
    """Program spending and staff against the applications received."""
    inputs = Inputs(spark, root)
    si, _ = in_scope(inputs)
    return trends.program_unit_costs(si, finance.plan_actual_timeline(inputs["program_finance"], si))


def funding_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Program figures frozen with a snapshot that changed since."""
    inputs = Inputs(spark, root)
    return trends.funding_revisions(inputs["program_finance"], inputs["program_finance_snapshot"])


# --------------------------------------------------------- data dictionary

def data_dictionary_fields(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the published data dictionary (``dd_field_names``)."""
    return dictionary.fields(Inputs(spark, root)["data_dictionary"])


def data_dictionary_choices(spark: SparkSession, root: str) -> DataFrame:
    """Allowed codes of each coded field (``dd_choices``, ``dd_program``)."""
    return dictionary.choices(Inputs(spark, root)["data_dictionary"])


def code_usage(spark: SparkSession, root: str) -> DataFrame:
    """Codes that reports use or the data dictionary allows."""
    inputs = Inputs(spark, root)
    return dictionary.code_usage(harmonised_services(inputs), harmonised_standards(inputs), inputs["data_dictionary"])


def load_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and codes of the dictionary documents below ``folder``. Broken
    documents are set aside in table ``dd_broken_documents`` with their files."""
    documents = save_table(read_documents(spark, folder, DICTIONARY_SCHEMA), "dd_documents")
    save_table(documents.where("broken IS NOT NULL").select("file", "broken"), "dd_broken_documents")
    return dictionary.from_documents(documents)


# ------------------------------------------------------------------- checks

def fiscal_year_labels(spark: SparkSession, root: str) -> DataFrame:
    """Finance year labels in standard form with their end year."""
    return checks.fiscal_year_labels(Inputs(spark, root)["program_finance"])


def percent_values(spark: SparkSession, root: str) -> DataFrame:
    """Legacy percentage texts as fractions."""
    return checks.percent_values(Inputs(spark, root)["standards_legacy"])


def canonical_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """Raw code lists with their canonical form."""
    inputs = Inputs(spark, root)
    return checks.canonical_code_lists(inputs["services"], inputs["services_legacy"])


def header_standardization(spark: SparkSession, root: str) -> DataFrame:
    """Standard snake-case names of the finance and organisation headers."""
    inputs = Inputs(spark, root)
    return checks.header_standardization(spark, {
        name: inputs.headers(name) for name in ("program_finance", "org_profiles")})


def target_met_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Standards disagreeing with the publisher's performance rule."""
    return checks.target_met_consistency(harmonised_standards(Inputs(spark, root)))


def org_match_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Organisations suggested for names that fail exact resolution."""
    return checks.org_match_candidates(Inputs(spark, root))


def unresolved_org_names(spark: SparkSession, root: str) -> DataFrame:
    """Report names matching no variant, with the rows each loses."""
    return checks.unresolved_org_names(Inputs(spark, root))


def ambiguous_org_variants(spark: SparkSession, root: str) -> DataFrame:
    """Name variants mapped to several organisations."""
    return checks.ambiguous_org_variants(Inputs(spark, root)["org_aliases"])


def merge_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows read per source against rows it contributed to the merge."""
    inputs = Inputs(spark, root)
    return checks.merge_row_reconciliation(inputs, harmonised_services(inputs, tag_source=True),
                                           harmonised_standards(inputs, tag_source=True))


def repeated_service_keys(spark: SparkSession, root: str) -> DataFrame:
    """Service and standard keys occurring more than once."""
    inputs = Inputs(spark, root)
    return checks.repeated_service_keys(harmonised_services(inputs), harmonised_standards(inputs))


def approx_service_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct in-scope services per organisation and year."""
    si, _ = in_scope(Inputs(spark, root))
    return checks.approx_service_counts(si)


def type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest type of each column of the published si and ss tables."""
    si, ss = in_scope(Inputs(spark, root))
    return checks.type_profile({"si.csv": si, "ss.csv": ss})


def contract_check(spark: SparkSession, root: str, contract: dict | None = None,
                   mode: str = "subset") -> DataFrame:
    """Published si and ss columns against a column contract (by default the
    consumer contract, in subset mode)."""
    si, ss = in_scope(Inputs(spark, root))
    profile = checks.type_profile({"si.csv": si, "ss.csv": ss})
    return checks.contract_check(profile, checks.contract_rows(spark, contract), mode)


# ----------------------------------------------------------------- snapshots

def latest_snapshot_date(inputs: Inputs) -> str:
    """Most recent snapshot date of the frozen service reports."""
    row = inputs["services_snapshot"].agg(F.max("snapshot_date").alias("d")).collect()[0]
    return row.d.isoformat() if row.d else None


def _comparison(inputs: Inputs, snapshot_date: str | None, table: int, key: str, name: str) -> DataFrame:
    snapshot_date = snapshot_date or latest_snapshot_date(inputs)
    # A comparison reads both sides several times.
    base, comp = (work_table(inputs, name, in_scope(side)[table])
                  for side in (refresh.frozen_inputs(inputs, snapshot_date), inputs))
    found = diff.compare_versions(base, comp, key, snapshot_date, "live",
                                  stored=lambda rows: work_table(inputs, f"{name}_rows", rows))
    written = save_table(found, name)
    folder = f"{shared_folder(inputs.spark)}/servicelens/published"
    ordered = written.orderBy(diff.section_order(), F.col("key").asc_nulls_last(), "field")
    _publish(inputs.spark, {name: ordered}, folder, _run_time(), snapshot_date)
    return written


def snapshot_service_diff(spark: SparkSession, root: str,
                          snapshot_date: str | None = None) -> DataFrame:
    """Changed cells, records and columns of a snapshot's in-scope services
    against live ones, published as ``si_comparison``."""
    return _comparison(Inputs(spark, root), snapshot_date, 0, "fy_org_id_service_id", "si_comparison")


def snapshot_standard_diff(spark: SparkSession, root: str,
                           snapshot_date: str | None = None) -> DataFrame:
    """Changed cells, records and columns of a snapshot's in-scope standards
    against live ones, published as ``ss_comparison``."""
    return _comparison(Inputs(spark, root), snapshot_date, 1, "fy_org_id_service_id_std_id", "ss_comparison")


# ---------------------------------------------------------------- streaming

def incremental_service_merge(spark: SparkSession, root: str,
                              table: str | None = None) -> DataFrame:
    """Maintain ``si_all`` from current-layout report files read as a stream.

    The stream checkpoint lives beside the table, keyed by the source
    folder, so a rerun resumes where the last one stopped.
    """
    import hashlib
    inputs = Inputs(spark, root)
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    table = table or table_path(spark, "si_all", f"{shared_folder(spark)}/servicelens/stream/{tag}")
    incremental.write_legacy_part(inputs["services_legacy"], inputs["service_programs"],
                                  inputs["org_aliases"], inputs["org_profiles"], table)
    source = f"{root.rstrip('/')}/services.parque[t]"
    query = incremental.start_service_merge(
        incremental.stream_services(spark, source), inputs["org_aliases"],
        inputs["org_profiles"], table, f"{table}/_checkpoint")
    query.awaitTermination()
    return incremental.read_service_table(spark, table)


# ------------------------------------------------------ publishing and runs

def _run_time() -> _dt.datetime:
    """Now in the reporting time zone (America/Montreal)."""
    from zoneinfo import ZoneInfo
    return _dt.datetime.now(ZoneInfo("America/Montreal")).replace(tzinfo=None)


def full_refresh(spark: SparkSession, root: str, as_of: _dt.date | None = None,
                 years=DEFAULT_REPORT_YEARS, run_time: _dt.datetime | None = None) -> DataFrame:
    """The scheduled run: every table written, published and counted."""
    return refresh.full_refresh(Inputs(spark, root), f"{shared_folder(spark)}/servicelens/refresh",
                                as_of or _dt.date.today(), years, run_time or _run_time())


def snapshot_replay(spark: SparkSession, root: str, snapshot_date: str | None = None,
                    run_time: _dt.datetime | None = None) -> DataFrame:
    """Every table rebuilt from a dated snapshot and published under its date."""
    inputs = Inputs(spark, root)
    snapshot_date = snapshot_date or latest_snapshot_date(inputs)
    return refresh.replay_snapshots(inputs, [snapshot_date], f"{shared_folder(spark)}/servicelens/refresh",
                                    run_time or _run_time()).manifests[snapshot_date]


def snapshot_restatements(spark: SparkSession, root: str, run_time: _dt.datetime | None = None) -> DataFrame:
    """Every snapshot rebuilt, compared and published under its date; returns
    the organisation scores that have been restated since."""
    inputs = Inputs(spark, root)
    found = inputs["services_snapshot"].where("snapshot_date IS NOT NULL").select("snapshot_date").distinct().collect()
    replay = refresh.replay_snapshots(inputs, sorted(r[0].isoformat() for r in found),
                                      f"{shared_folder(spark)}/servicelens/refresh", run_time or _run_time())
    return refresh.restated_scores(replay.scorecards, replay.live_scorecard)


def publish_tables(spark: SparkSession, root: str, run_time: _dt.datetime | None = None,
                   snapshot: str | None = None, folder: str | None = None) -> DataFrame:
    """Publish the in-scope service and standard tables and the department
    list as stamped semicolon-separated files (under ``folder``, by default
    the shared folder's ``published``)."""
    inputs = Inputs(spark, root)
    si, ss = in_scope(inputs)
    tables = {"si": si, "ss": ss, "dept": dimensions.department_names(inputs["org_profiles"])}
    folder = folder or f"{shared_folder(spark)}/servicelens/published"
    return _publish(spark, tables, folder, run_time or _run_time(), snapshot)


def published_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Publish the in-scope services, read the file back, drop its footer and
    recover its timestamp and snapshot date."""
    from .sources.published import publish_path
    folder = f"{shared_folder(spark)}/servicelens/round_trip"
    _publish(spark, {"si": in_scope(Inputs(spark, root))[0]}, folder, _run_time())
    return read_published(spark, publish_path(folder, "si"))
