"""Declared schemas and readers for the report inputs.

Every input is read with a declared schema, never an inferred one: report
cells stay text exactly as typed (``NA``, ``ND`` and ``.`` survive) and a
column missing from a file reads as null instead of shifting the layout.
Parquet inputs prune to the columns a job uses; CSV inputs are read with
by header name through :func:`read_report_csv`.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _text(*names: str) -> str:
    return ", ".join(f"`{n}` string" for n in names)


_SERVICE_TEXT = (
    "service_name_en", "service_name_fr", "service_description_en", "service_description_fr",
    "service_type", "service_recipient_type", "service_scope", "client_target_groups",
)
_VOLUMES_CURRENT = (
    "num_phone_enquiries", "num_website_visits", "num_applications_by_phone",
    "num_applications_online", "num_applications_in_person", "num_applications_by_mail",
    "num_applications_by_email", "num_applications_by_fax", "num_applications_by_other",
    "num_applications_total",
)
OS_POINTS = (
    "os_account_registration", "os_authentication", "os_application",
    "os_decision", "os_issuance", "os_issue_resolution_feedback",
)

SERVICES_DDL = _text(
    "fiscal_yr", "service_id", "owner_org", "owner_org_title", *_SERVICE_TEXT,
    "program_id", "program_name_en", "program_name_fr", "client_feedback_channel", "service_fee",
    "automated_decision_system", "automated_decision_system_description_en",
    "automated_decision_system_description_fr", *OS_POINTS,
    "os_comments_client_interaction_en", "os_comments_client_interaction_fr",
    "last_service_review", "last_service_improvement", "sin_usage", "cra_bn_identifier_usage",
    *_VOLUMES_CURRENT, "service_uri_en", "service_uri_fr", "special_remarks_en", "special_remarks_fr",
)

SERVICES_LEGACY_DDL = _text(
    "fiscal_yr", "service_id", "department_name_en", "department_name_fr", *_SERVICE_TEXT,
    "program_name_en", "program_name_fr", "client_feedback", "service_fee",
    "e_registration", "e_authentication", "e_application", "e_decision", "e_issuance", "e_feedback",
    "online_comments_en", "online_comments_fr", "last_year_of_service_review",
    "last_year_of_service_improvement_based_on_client_feedback", "use_of_CRA_number",
    "use_of_SIN_number", "calls_received", "web_visits", "telephone_applications",
    "online_applications", "in_person_applications", "postal_mail_applications",
    "email_applications", "fax_applications", "other_applications", "total_applications",
    "service_url_en", "service_url_fr", "special_remarks_en", "special_remarks_fr", "last_GBA",
    "ident_platform", "ident_platform_comments",
    "how_has_the_service_been_assessed_for_accessibility",
)

STANDARDS_DDL = _text(
    "fiscal_yr", "service_id", "service_name_en", "service_name_fr", "owner_org", "owner_org_title",
    "service_standard_id", "service_standard_en", "service_standard_fr", "type", "channel",
    "channel_comments_en", "channel_comments_fr", "target", "performance",
    "volume_meeting_target", "total_volume", "target_met", "comments_en", "comments_fr",
    "standards_targets_uri_en", "standards_targets_uri_fr",
    "performance_results_uri_en", "performance_results_uri_fr",
)

STANDARDS_LEGACY_DDL = _text(
    "fiscal_yr", "service_id", "service_name_en", "service_name_fr", "department_name_en",
    "department_name_fr", "service_std_id", "service_std_en", "service_std_fr", "service_std_type",
    "channel", "standard_channel_comment_en", "standard_channel_comment_fr", "service_std_target",
    "performance", "volume_meeting_target", "total_volume", "target_met", "standard_comment_en",
    "standard_comment_fr", "service_std_url_en", "service_std_url_fr", "realtime_result_url_en",
    "realtime_result_url_fr", "gcss_tool_fiscal_yr", "target_type",
)

INPUT_SCHEMAS: dict[str, str] = {
    "services": SERVICES_DDL,
    "services_legacy": SERVICES_LEGACY_DDL,
    "standards": STANDARDS_DDL,
    "standards_legacy": STANDARDS_LEGACY_DDL,
    # Frozen copies predate the automated-decision columns.
    "services_snapshot": "`snapshot_date` date, " + ", ".join(
        f for f in SERVICES_DDL.split(", ") if "automated_decision_system" not in f),
    "standards_snapshot": "`snapshot_date` date, " + STANDARDS_DDL,
    "service_programs": _text("fiscal_yr", "service_id", "program_id"),
    "service_registry": "`service_id` string, `org_id` bigint, `date_transferred` date",
    "org_aliases": "`org_name_variant` string, `org_id` bigint",
    "org_profiles": "`org_id` bigint, " + _text(
        "abbreviation", "org_type", "status", "legal_title", "applied_title", "website", "lang"),
    "program_inventory": _text(
        "source_file", "entity_dept_name", "program_code", "program_name",
        "core_responsibility_code", "core_responsibility_name"),
    "program_finance": "`fy_ef` string, `organization_id` bigint, " + _text(
        "program_id", "planned_spending_1", "planned_spending_2", "planned_spending_3",
        "actual_spending", "planned_ftes_1", "planned_ftes_2", "planned_ftes_3", "actual_ftes"),
    "uri_statuses": "`uri` string, `status_code` bigint",
    "data_dictionary": _text("resource_name", "id", "label_en", "label_fr", "required")
    + ", `choices` array<struct<code: string, en: string, fr: string>>",
}
INPUT_SCHEMAS["program_finance_snapshot"] = "`snapshot_date` date, " + INPUT_SCHEMAS["program_finance"]


def schema_of(name: str) -> StructType:
    """Declared schema of input table ``name``."""
    return StructType.fromDDL(INPUT_SCHEMAS[name])


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input ``name`` from ``<root>/<name>.parquet`` with its declared schema.

    Selecting by declared name pins the column order and types whatever the
    file's physical layout; columns the file lacks read as null.
    """
    return spark.read.schema(schema_of(name)).parquet(f"{root.rstrip('/')}/{name}.parquet")


CSV_OPTIONS = {
    "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def file_headers(spark: SparkSession, files: list) -> dict[str, list[str]]:
    """Column names in the first line of each comma-separated file, found for
    all files in one job that reads each file's first block as plain lines."""
    if not files:
        return {}
    first = (spark.read.text(files).where("_metadata.file_block_start = 0")
             .selectExpr("input_file_name() AS file", "value", "monotonically_increasing_id() AS line")
             .groupBy("file").agg(F.expr("min_by(value, line) AS header")))
    return {unquote(file): next(csv.reader([header.removeprefix("\ufeff")])) for file, header in sorted(first.collect())}


def read_report_csv(spark: SparkSession, files: list, name: str) -> DataFrame:
    """Read comma-separated report files with header lines as table ``name``.

    Each value goes to the column its file's header names, whatever the order;
    a column that a file lacks is null and one that the table lacks is left
    out. All cells stay text, so ``NA``, ``ND`` and ``.`` survive, as do line
    breaks and surrounding spaces; only an empty cell is null. Files with the
    same header are read together, each file whole by one task. Files without
    a line are passed over.
    """
    reader = spark.read.option("multiLine", True).options(**CSV_OPTIONS)
    by_header: dict = {}
    for file, header in file_headers(spark, files).items():
        by_header.setdefault(tuple(header), []).append(file)
    wanted = schema_of(name).fieldNames()
    out = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in wanted))
    for header, same in sorted(by_header.items(), key=str):
        # Numbered names, since a header may repeat or leave out a name.
        numbered = ", ".join(f"c{i} string" for i in range(len(header)))
        at = {str(c).strip(): i for i, c in reversed(list(enumerate(header)))}
        rows = reader.schema(numbered).option("header", True).option("enforceSchema", True).csv(same)
        out = out.union(rows.selectExpr(*(
            f"nullif(c{at[c]}, '') AS `{c}`" if c in at else f"CAST(NULL AS string) AS `{c}`" for c in wanted)))
    return out


def exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


class Inputs:
    """Lazily opened inputs of one data folder (live or a copy of it).

    ``overrides`` replaces named inputs with given DataFrames, which is how a
    snapshot replay swaps in the frozen service and standard reports. An input
    that the folder lacks is read from ``backup``, a folder with copies; where
    each input was read from is recorded in ``read_from``.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict | None = None,
                 label: str = "live", backup: str | None = None):
        self.spark = spark
        self.root = root
        self.label = label
        self.backup = backup
        self.read_from: dict[str, str] = {}
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            root = self.root
            if self.backup and not exists(self.spark, f"{root.rstrip('/')}/{name}.parquet"):
                root = self.backup
            self._frames[name] = read_input(self.spark, root, name)
            self.read_from[name] = root
        return self._frames[name]

    def headers(self, name: str) -> list:
        """Column names of input ``name`` as its files spell them."""
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet").columns

    def with_overrides(self, label: str, **frames: DataFrame) -> "Inputs":
        """A copy named ``label`` with ``frames`` in place of those inputs."""
        merged = dict(self._frames)
        merged.update(frames)
        return Inputs(self.spark, self.root, merged, label, self.backup)
