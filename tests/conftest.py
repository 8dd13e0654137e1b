"""Shared fixtures: a local Spark session, the input folders and a DuckDB
runner for the SQL statements of the jobs.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` input folders
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import sys
import tempfile
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="servicelens-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.servicelens.output.dir", f"{scratch}/shared")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


def duck_rows(sql: str, root: str):
    con = duckdb.connect()
    for p in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def row_bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, root: str):
    cols, drows = duck_rows(sql, root)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    srows = spark_df.collect()
    a, b = row_bag(srows), row_bag(drows)
    assert a == b, (f"spark={len(srows)} duckdb={len(drows)} "
                    f"only_spark={list((a - b).elements())[:3]} only_duckdb={list((b - a).elements())[:3]}")
