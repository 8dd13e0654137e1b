"""The published data dictionary: its fields, its codes, and the codes that
reports really use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.values import q


def fields(dictionary: DataFrame) -> DataFrame:
    """``dd_field_names``: one row per resource and field with its labels."""
    return dictionary.selectExpr("resource_name", "id", "label_en", "label_fr", "required = 'true' AS required",
                                 "choices IS NOT NULL AS coded")


def choices(dictionary: DataFrame) -> DataFrame:
    """``dd_choices`` and ``dd_program``: the allowed codes of each coded field
    with their labels; program codes, far more than all others, go apart."""
    return dictionary.selectExpr(
        "CASE WHEN id = 'program_id' THEN 'dd_program' ELSE 'dd_choices' END AS table_name",
        "resource_name", "id", "inline(choices)")


def from_documents(documents: DataFrame) -> DataFrame:
    """One row per resource, field and code of nested dictionary documents.

    Codes without a label in either language are left out, and a field without
    codes gives one row whose ``code``, ``en`` and ``fr`` are null. Broken
    documents give no rows. Texts come back exactly as written.
    """
    labelled = "filter(map_entries(field.choices), c -> c.value.en IS NOT NULL OR c.value.fr IS NOT NULL)"
    return (documents.where("broken IS NULL").selectExpr("inline(resources)")
            .selectExpr("resource_name", "explode(fields) AS field")
            .selectExpr("resource_name", "field.id", "field.label.en AS label_en", "field.label.fr AS label_fr",
                        "field.required", f"explode_outer({labelled}) AS c")
            .selectExpr("resource_name", "id", "label_en", "label_fr", "required", "c.key AS code",
                        "c.value.en AS en", "c.value.fr AS fr"))


def code_usage(si_all: DataFrame, ss_all: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Codes that reports use or the dictionary allows, with report rows.

    The dictionary is small and fixed in size; only its list of coded fields
    is read before the reports are. Codes are compared trimmed and in upper
    case; a row that lists a code twice counts once.
    """
    clean = r"upper(regexp_replace({}, '(?U)^\\s+|\\s+$', ''))".format
    coded = [(r.resource_name, r.id) for r in dictionary.where(
        "choices IS NOT NULL AND resource_name IN ('service', 'standard')").select("resource_name", "id").collect()]
    allowed = (dictionary.where("choices IS NOT NULL").selectExpr("resource_name", "id AS field", "inline(choices)")
               .selectExpr("resource_name", "field", f"{clean('code')} AS code", "en", "fr").where("code <> ''")
               .groupBy("resource_name", "field", "code")
               .agg(F.expr("min(en) AS label_en"), F.expr("min(fr) AS label_fr")))
    used = None
    known = []
    for resource, table in (("service", si_all), ("standard", ss_all)):
        text = {f.name for f in table.schema.fields if isinstance(f.dataType, StringType)}
        columns = [c for r, c in coded if r == resource and c in text]
        known += [(resource, c) for c in columns]
        if columns:
            cells = ", ".join(f"struct('{c}' AS field, {q(c)} AS codes)" for c in columns)
            part = (table.selectExpr(f"inline(array({cells}))").where("codes IS NOT NULL")
                    .selectExpr(f"'{resource}' AS resource_name", "field",
                                f"explode(array_distinct(transform(split(codes, ','), x -> {clean('x')}))) AS code")
                    .where("code <> ''").groupBy("resource_name", "field", "code")
                    .agg(F.expr("count(1) AS report_rows")))
            used = part if used is None else used.unionByName(part)
    fields_ = dictionary.sparkSession.createDataFrame(known, "resource_name string, field string")
    allowed = allowed.join(fields_, ["resource_name", "field"], "left_semi").withColumn("_listed", F.lit(True))
    keys = ["resource_name", "field", "code"]
    if used is None:
        used = allowed.where("false").selectExpr(*keys, "0L AS report_rows")
    return used.join(allowed, keys, "full").selectExpr(
        *keys, "coalesce(report_rows, 0L) AS report_rows", "coalesce(_listed, false) AS listed", "label_en", "label_fr")
