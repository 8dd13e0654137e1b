"""Report files of a run, each from the run's own folder or the backup folder.

A run needs a fixed set of inputs. Each is a comma-separated file, or a folder
of part files, named ``<input>.csv``. An input that the run's folder lacks is
read from the backup folder, never from another run's, and a run with an
input in neither folder fails before anything is read.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from .inputs import CSV_OPTIONS, exists, read_report_csv


@dataclass(frozen=True)
class Copy:
    """Where one run reads one of its inputs."""
    run: str
    input: str
    copy: str
    path: str


def find_copies(spark: SparkSession, run: str, folder: str, backup: str, inputs: Sequence[str],
                own: str = "live") -> list[Copy]:
    """The copy of each of ``inputs`` that ``run`` reads: the one in its own
    ``folder``, labelled ``own``, else the one in ``backup``."""
    found = []
    for name in inputs:
        places = ((own, f"{folder.rstrip('/')}/{name}.csv"), ("backup", f"{backup.rstrip('/')}/{name}.csv"))
        copy = next((place for place in places if exists(spark, place[1])), None)
        if copy is None:
            raise FileNotFoundError(f"run {run}: input {name} is neither in {folder} nor in {backup}")
        found.append(Copy(run, name, *copy))
    return found


def files_of(spark: SparkSession, path: str) -> list[str]:
    """The files of one input, which may be a folder of part files."""
    return [unquote(file) for file in spark.read.text(path).inputFiles()]


def read_copies(spark: SparkSession, copies: Sequence[Copy], table: str) -> DataFrame:
    """The rows of all ``copies``, by column name, as input table ``table``."""
    return read_report_csv(spark, [file for copy in copies for file in files_of(spark, copy.path)], table)


def input_manifest(spark: SparkSession, copies: Sequence[Copy]) -> DataFrame:
    """Which copy each run read and how many records it holds: ``run``,
    ``input``, ``copy``, ``rows`` and ``path``.

    Line breaks inside a value don't end a record. Files that several runs
    read are counted once, all of them in one job.
    """
    files = {path: files_of(spark, path) for path in {copy.path for copy in copies}}
    listed = spark.createDataFrame(
        [(c.run, c.input, c.copy, c.path, file) for c in copies for file in files[c.path] or [None]],
        "run string, input string, copy string, path string, file string")
    # Only the first column is kept, but quotes are followed to each record's end.
    every = sorted({file for found in files.values() for file in found})
    rows = (spark.read.schema("first string").options(header=True, multiLine=True, enforceSchema=True, **CSV_OPTIONS)
            .csv(every).selectExpr("input_file_name() AS file", "first")
            if every else spark.createDataFrame([], "file string, first string"))
    return (listed.join(rows.groupBy("file").count().selectExpr("url_decode(replace(file, '+', '%2B')) AS file", "count"), "file", "left")
            .groupBy("run", "input", "copy", "path").agg({"count": "sum"})
            .selectExpr("run", "input", "copy", "coalesce(`sum(count)`, 0) AS rows", "path"))
