"""Keep ``si_all`` current as new current-layout report files land.

New service report files are read as a file stream; each micro-batch is
harmonised with the same expressions as the batch merge (projections plus
joins with the static name-variant and department tables) and appended to
the current-layout part of ``si_all`` through Spark's file sink. The sink's
commit log and the stream checkpoint make the append exactly-once: a
restart after a stop resumes from the last committed batch, so no row is
lost or written twice, whatever the batch boundaries. The legacy layout no
longer receives files, so its part is rewritten by a batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import harmonize
from ..sources.inputs import schema_of


def stream_services(spark: SparkSession, source: str, bytes_per_batch: str | None = None) -> DataFrame:
    """Current-layout service reports under ``source`` (a folder or glob) as
    a stream with the declared schema. A batch holds all files that wait, or
    about ``bytes_per_batch`` (such as ``'100g'``) of them."""
    reader = spark.readStream.schema(schema_of("services"))
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(source)


def start_service_merge(services_stream: DataFrame, org_aliases: DataFrame,
                        org_profiles: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True):
    """Start appending harmonised current-layout rows to ``<table>/current``.

    Returns the ``StreamingQuery``. With ``available_now`` the query drains
    the files present at start (in several batches) and stops; otherwise it
    keeps running and picks up files as they land.
    """
    merged = harmonize.current_services(services_stream, org_aliases, org_profiles)
    writer = (merged.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(f"{table}/current")


def write_legacy_part(services_legacy: DataFrame, service_programs: DataFrame,
                      org_aliases: DataFrame, org_profiles: DataFrame, table: str) -> None:
    """Rewrite the legacy-layout part of ``si_all`` (a batch job)."""
    part = harmonize.legacy_services(services_legacy, service_programs, org_aliases, org_profiles)
    part.write.mode("overwrite").parquet(f"{table}/legacy")


def read_service_table(spark: SparkSession, table: str) -> DataFrame:
    """``si_all`` as maintained: the streamed current part (committed files
    only, through the sink's log) plus the legacy part."""
    current = spark.read.parquet(f"{table}/current")
    legacy = spark.read.parquet(f"{table}/legacy")
    return legacy.unionByName(current.select(*legacy.columns))
