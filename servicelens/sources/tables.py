"""Named result tables in the shared folder.

A job that publishes a table writes it as Parquet under
``<shared folder>/servicelens/tables/<name>``, replacing the previous run's
copy, and continues from the written copy. Reading the written table back
cuts the lineage, so later jobs start from stored files instead of
re-running the plan that built them, and a lost executor only recomputes
the stage it was running.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_folder


def table_path(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Where table ``name`` is stored (``folder`` overrides the shared folder)."""
    base = (folder or f"{shared_folder(spark)}/servicelens/tables").rstrip("/")
    return f"{base}/{name}"


def save_table(df: DataFrame, name: str, folder: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as table ``name``, in one folder for each value of the
    columns ``by``, replacing the previous copy, and return the written table."""
    spark = df.sparkSession
    path = table_path(spark, name, folder)
    # Report texts take far less room this way than with the default codec.
    df.write.mode("overwrite").partitionBy(*by).parquet(path, compression="zstd")
    # A partitioned table without rows has no file to take a schema from.
    return spark.read.schema(df.schema).parquet(path) if by else spark.read.parquet(path)
