"""Nested JSON documents, read in parallel with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The published data dictionary: resources with fields; a field's codes are
# the members of one object.
DICTIONARY_SCHEMA = """resources array<struct<
    resource_name: string,
    fields: array<struct<
        id: string,
        label: struct<en: string, fr: string>,
        required: string,
        choices: map<string, struct<en: string, fr: string>>>>>>"""


def read_documents(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """One row per JSON document below ``folder``, each file holding one.

    ``file`` names the document's file. ``broken`` is null for a valid document
    and the whole text of one that isn't valid JSON or doesn't fit ``schema``.
    """
    return (spark.read.schema(f"{schema}, broken string")
            .options(multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord="broken", recursiveFileLookup=True)
            .json(folder).selectExpr("input_file_name() AS file", "*"))
