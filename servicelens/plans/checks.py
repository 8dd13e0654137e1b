"""Checks a data team runs on the inputs and on the published tables:
label and header cleaning previews, organisation-name resolution gaps,
row reconciliation of the merge, repeated keys, column type profiles and
column contracts.

Table checks are single aggregates (one pass, map-side combined). Header
and contract checks work on schema metadata, a handful of names per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fiscal import clean_fiscal_year_sql, end_year_sql
from ..functions.values import (canonical_list_sql, is_number_sql, match_key_sql, percent_to_fraction_sql, q,
                                to_double_sql)

# Header aliases applied after lower-casing and trimming.
HEADER_ALIASES = {
    "orgid": "org_id",
    "organizationid": "org_id",
    "organization_id": "org_id",
    "serviceid": "service_id",
    "programid": "program_id",
    "fy_ef": "fiscal_yr",
}

# Columns a downstream consumer of the published si.csv and ss.csv needs.
CONSUMER_CONTRACT = {
    "si.csv": (
        "fiscal_yr", "service_id", "service_name_en", "service_name_fr", "service_description_en",
        "service_description_fr", "service_type", "service_fee", "os_account_registration",
        "os_authentication", "os_application", "os_decision", "os_issuance",
        "os_issue_resolution_feedback", "os_comments_client_interaction_en",
        "os_comments_client_interaction_fr", "sin_usage", "cra_bn_identifier_usage",
        "num_phone_enquiries", "num_applications_by_phone", "num_website_visits",
        "num_applications_online", "num_applications_in_person", "num_applications_by_mail",
        "num_applications_by_email", "num_applications_by_fax", "num_applications_by_other",
        "service_uri_en", "service_uri_fr", "org_id", "program_id",
    ),
    "ss.csv": (
        "fiscal_yr", "service_id", "service_standard_id", "service_standard_en",
        "service_standard_fr", "type", "channel", "target", "volume_meeting_target",
        "total_volume", "performance", "comments_en", "comments_fr", "target_met",
        "standards_targets_uri_en", "standards_targets_uri_fr", "org_id",
    ),
}

# Tolerance when comparing a reported performance with the recomputed one.
PERFORMANCE_TOLERANCE = 0.0001


# ------------------------------------------------------- cleaning previews

def fiscal_year_labels(program_finance: DataFrame) -> DataFrame:
    """Each distinct finance year label, cleaned, with its end year."""
    raw = program_finance.selectExpr("fy_ef AS raw").where("raw IS NOT NULL").distinct()
    return raw.selectExpr("raw", f"{clean_fiscal_year_sql('raw')} AS fiscal_yr") \
        .selectExpr("raw", "fiscal_yr", f"{end_year_sql('fiscal_yr')} AS end_year")


def percent_values(standards_legacy: DataFrame) -> DataFrame:
    """Each distinct legacy target and performance text as a fraction."""
    rows = standards_legacy.selectExpr(
        "inline(array(struct('service_std_target' AS column_name, service_std_target AS raw), "
        "struct('performance' AS column_name, performance AS raw)))"
    ).where("raw IS NOT NULL").distinct()
    return rows.selectExpr("column_name", "raw", f"{percent_to_fraction_sql('raw')} AS value")


def canonical_code_lists(services: DataFrame, services_legacy: DataFrame) -> DataFrame:
    """Each distinct raw code list of both layouts with its canonical form."""
    cols = ("service_type", "service_scope", "client_target_groups", "client_feedback_channel")

    def cells(df: DataFrame, source_names: dict) -> DataFrame:
        pairs = ", ".join(f"struct('{c}' AS column_name, {source_names.get(c, c)} AS raw)"
                          for c in cols)
        return df.selectExpr(f"inline(array({pairs}))")
    rows = cells(services, {}).unionByName(
        cells(services_legacy, {"client_feedback_channel": "client_feedback"}))
    rows = rows.where("raw IS NOT NULL").distinct()
    return rows.selectExpr("column_name", "raw", f"{canonical_list_sql('raw')} AS canonical")


def standardize_header_sql(x: str) -> str:
    """Lower-case, trim, map aliases, turn runs of space, '-', '.' into '_',
    strip leading and trailing '_' (CamelCase is not split)."""
    low = f"trim(lower({x}))"
    cases = " ".join(f"WHEN '{raw}' THEN '{name}'" for raw, name in HEADER_ALIASES.items())
    mapped = f"(CASE {low} {cases} ELSE {low} END)"
    return f"regexp_replace(regexp_replace({mapped}, '[ .-]+', '_'), '^_+|_+$', '')"


def standardize_header_expr(c) -> Column:
    """Column form of :func:`standardize_header_sql` over a column name."""
    return F.expr(standardize_header_sql(q(c)))


def header_standardization(spark: SparkSession, headers: dict) -> DataFrame:
    """One row per table and raw header with its standard name and whether
    two headers of the table collide. ``headers`` maps table names to the
    headers as the files spell them."""
    rows = [(name, col) for name, columns in headers.items() for col in columns]
    found = spark.createDataFrame(rows, "table_name string, raw string")
    return found.selectExpr("table_name", "raw", f"{standardize_header_sql('raw')} AS standardized") \
        .selectExpr("*", "count(1) OVER (PARTITION BY table_name, standardized) > 1 AS collision")


def target_met_consistency(ss_all: DataFrame) -> DataFrame:
    """Standards whose performance or met flag disagrees with the
    publisher's rule applied to their volumes and target. Performances are
    compared where both are known; a missing one shows in the met flag."""
    met, total = to_double_sql("volume_meeting_target"), to_double_sql("total_volume")
    rows = ss_all.selectExpr(
        "fiscal_yr", "org_id", "service_id", "service_standard_id", "performance",
        f"CASE WHEN {total} <> 0 THEN {met} / {total} END AS expected_performance",
        "target_met", "target")
    rows = rows.selectExpr(
        "fiscal_yr", "org_id", "service_id", "service_standard_id", "performance",
        "expected_performance", "target_met",
        "CASE WHEN target IS NULL OR target = 0 OR expected_performance IS NULL THEN 'NA' "
        "WHEN expected_performance >= target THEN 'Y' ELSE 'N' END AS expected_target_met")
    differs = (f"coalesce(abs(performance - expected_performance) > {PERFORMANCE_TOLERANCE}, false) "
               "OR NOT (target_met <=> expected_target_met) OR target_met IS NULL")
    return rows.where(differs)


# ------------------------------------------------- organisation resolution

def _report_names(inputs) -> DataFrame:
    """(source, org_name) of every report row, by the name used to resolve it."""
    parts = [("services", "owner_org"), ("services_legacy", "department_name_en"),
             ("standards", "owner_org"), ("standards_legacy", "department_name_en")]
    out = None
    for table, col in parts:
        part = inputs[table].selectExpr(f"'{table}' AS source", f"{col} AS org_name")
        out = part if out is None else out.unionByName(part)
    return out


def unresolved_org_names(inputs) -> DataFrame:
    """Per report table, names matching no variant exactly, with rows lost."""
    variants = inputs["org_aliases"].selectExpr("org_name_variant AS org_name").distinct()
    counts = _report_names(inputs).groupBy("source", "org_name").agg(F.expr("count(1) AS rows_lost"))
    return counts.join(variants, "org_name", "left_anti").select("source", "org_name", "rows_lost")


def ambiguous_org_variants(org_aliases: DataFrame) -> DataFrame:
    """Variants listed with two or more distinct org ids."""
    return (org_aliases.where("org_name_variant IS NOT NULL AND org_id IS NOT NULL")
            .groupBy("org_name_variant")
            .agg(F.expr("sort_array(collect_set(org_id)) AS _ids"))
            .where("size(_ids) >= 2")
            .selectExpr("org_name_variant", "array_join(CAST(_ids AS array<string>), ',') AS org_ids"))


def org_match_candidates(inputs) -> DataFrame:
    """Unresolved report and inventory names that match a variant once both
    are reduced to upper-case ASCII letters and digits."""
    names = _report_names(inputs).select("org_name").unionByName(
        inputs["program_inventory"].selectExpr("entity_dept_name AS org_name"))
    aliases = inputs["org_aliases"].where("org_name_variant IS NOT NULL AND org_id IS NOT NULL")
    counts = (names.where("org_name IS NOT NULL").groupBy("org_name")
              .agg(F.expr("count(1) AS rows"))
              .join(aliases.selectExpr("org_name_variant AS org_name").distinct(),
                    "org_name", "left_anti")
              .selectExpr("org_name", "rows", f"{match_key_sql('org_name')} AS match_key"))
    keys = (aliases.selectExpr(f"{match_key_sql('org_name_variant')} AS match_key", "org_id")
            .groupBy("match_key").agg(F.expr("sort_array(collect_set(org_id)) AS _ids")))
    return counts.join(keys, "match_key", "inner").selectExpr(
        "org_name", "match_key", "array_join(CAST(_ids AS array<string>), ',') AS org_ids", "rows")


# ----------------------------------------------------- merge reconciliation

def merge_row_reconciliation(inputs, si_tagged: DataFrame, ss_tagged: DataFrame) -> DataFrame:
    """Per source table, rows read against rows it contributed to the merge."""
    read = None
    for name in ("services", "services_legacy", "standards", "standards_legacy"):
        # Without grouping, an empty source still gives its row.
        part = inputs[name].agg(F.expr("count(1) AS source_rows")).selectExpr(
            f"'{name}' AS source", "source_rows")
        read = part if read is None else read.unionByName(part)
    merged = (si_tagged.selectExpr("_source AS source")
              .unionByName(ss_tagged.selectExpr("_source AS source"))
              .groupBy("source").agg(F.expr("count(1) AS merged_rows")))
    return read.join(merged, "source", "left").selectExpr(
        "source", "source_rows", "CAST(coalesce(merged_rows, 0) AS bigint) AS merged_rows",
        "(coalesce(merged_rows, 0) = source_rows AND source_rows > 1) AS passed")


def repeated_service_keys(si_all: DataFrame, ss_all: DataFrame) -> DataFrame:
    """Service and standard keys occurring twice or more, and whether those
    rows are identical in every column."""
    def repeated(df: DataFrame, key: str, source: str) -> DataFrame:
        whole = "struct(" + ", ".join(q(c) for c in df.columns) + ")"
        return (df.where(f"{key} IS NOT NULL").groupBy(key)
                .agg(F.expr("count(1) AS rows"), F.expr(f"min({whole}) <=> max({whole}) AS identical"))
                .where("rows >= 2")
                .selectExpr(f"'{source}' AS source", f"{key} AS key", "rows", "identical"))
    return repeated(si_all, "fy_org_id_service_id", "si").unionByName(
        repeated(ss_all, "fy_org_id_service_id_std_id", "ss"))


def approx_service_counts(si: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct services per (fiscal_yr, org_id) from a mergeable
    HLL sketch; small counts are exact (the sketch stores them as a list)."""
    return (si.where("fiscal_yr IS NOT NULL AND org_id IS NOT NULL")
            .groupBy("fiscal_yr", "org_id")
            .agg(F.expr(f"hll_sketch_agg(service_id, {int(lg_k)}) AS _sketch"),
                 F.expr("count(1) AS rows"))
            .selectExpr("fiscal_yr", "org_id",
                        "CAST(round(hll_sketch_estimate(_sketch)) AS bigint) AS approx_services",
                        "rows"))


# ------------------------------------------------------ type profile, contracts

_INT_PATTERN = "^ *[-+]?[0-9]+ *$"


def type_profile(tables: dict) -> DataFrame:
    """Narrowest type holding every value of each column: int, float, bool or
    string (all-null columns are string). One aggregate per table."""
    out = None
    for file_name, df in tables.items():
        aggs = []
        for i, c in enumerate(df.columns):
            v = f"CAST({q(c)} AS string)"
            aggs += [f"bool_and({v} IS NULL OR {v} RLIKE '{_INT_PATTERN}') AS i{i}",
                     f"bool_and({v} IS NULL OR {is_number_sql(v)}) AS f{i}",
                     f"bool_and({v} IS NULL OR {v} IN ('True', 'False')) AS b{i}",
                     f"count({v}) AS n{i}"]
        one = df.agg(*[F.expr(a) for a in aggs])
        structs = ", ".join(
            f"struct('{file_name}' AS file_name, '{c}' AS fields, CASE WHEN n{i} = 0 THEN 'string' "
            f"WHEN i{i} THEN 'int' WHEN f{i} THEN 'float' WHEN b{i} THEN 'bool' "
            f"ELSE 'string' END AS datatype)" for i, c in enumerate(df.columns))
        rows = one.selectExpr(f"inline(array({structs}))")
        out = rows if out is None else out.unionByName(rows)
    return out


def contract_rows(spark: SparkSession, contract: dict | None = None) -> DataFrame:
    """A contract as rows (file_name, field, datatype); the default is the
    consumer contract, which names columns without types."""
    contract = contract or CONSUMER_CONTRACT
    rows = []
    for file_name, fields in contract.items():
        for f in fields:
            name, dtype = (f if isinstance(f, tuple) else (f, None))
            rows.append((file_name, name, dtype))
    return spark.createDataFrame(rows, "file_name string, field string, datatype string")


def contract_check(profile: DataFrame, contract: DataFrame, mode: str = "subset") -> DataFrame:
    """Missing, extra (exact mode only) and retyped columns against a contract."""
    if mode not in ("exact", "subset"):
        raise ValueError("mode must be 'exact' or 'subset'")
    actual = profile.select("file_name", F.col("fields").alias("field"),
                            F.col("datatype").alias("actual_type"))
    files = contract.select("file_name").distinct()
    actual = actual.join(files, "file_name", "left_semi")
    both = contract.withColumnRenamed("datatype", "expected_type").join(
        actual, ["file_name", "field"], "full")
    problem = (F.when(F.col("actual_type").isNull(), F.lit("missing"))
               .when(F.col("expected_type").isNull() & F.lit(mode == "exact")
                     & ~F.col("_in_contract"), F.lit("extra"))
               .when(F.col("expected_type").isNotNull()
                     & (F.col("expected_type") != F.col("actual_type")), F.lit("retyped")))
    marked = both.join(contract.select("file_name", "field").withColumn("_in_contract", F.lit(True)),
                       ["file_name", "field"], "left") \
        .withColumn("_in_contract", F.coalesce("_in_contract", F.lit(False)))
    return (marked.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("file_name", "field", "problem", "expected_type", "actual_type"))
