"""Intermediate tables in the cluster's shared checkpoint folder.

A table written there survives the loss of any executor and cuts the lineage
of what is built from it. Parquet files are used rather than row checkpoints,
so later steps read only the columns they need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, which every executor sees.

    A session that runs on this machine alone may leave it unset; a temporary
    folder is then chosen once. On a cluster an unset folder is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="servicelens-llm-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of its own and return the stored table."""
    path = f"{shared_folder(df.sparkSession)}/servicelens-llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_order(df: DataFrame, *order: str) -> DataFrame:
    """Sort ``df`` over the whole cluster and store it with two new columns:
    ``_part``, the number of the range a row fell into, and ``_at``, its place
    in that range. Ranges follow one another in the order asked for.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id()))
    return written(placed.selectExpr("* except (_id)", "shiftright(_id, 33) AS _part",
                                     "_id & 8589934591L AS _at"))


def running_totals(df: DataFrame, group: list[str], order: list[str], value: str) -> DataFrame:
    """Add ``_before``: the sum of ``value`` over the rows of the same group
    that come earlier in ``order``.

    Groups of any size are spread over many tasks: sums inside each sorted
    range are computed apart, then shifted by the totals of earlier ranges.
    """
    placed = in_order(df, *group, *order)
    keys = ", ".join(group)
    totals = placed.groupBy("_part", *group).agg(F.sum(value).alias("_sum"))
    shifts = totals.selectExpr(
        "_part", *group,
        f"coalesce(sum(_sum) OVER (PARTITION BY {keys} ORDER BY _part "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _shift")
    inside = placed.selectExpr(
        "*", f"coalesce(sum({value}) OVER (PARTITION BY _part, {keys} ORDER BY _at "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _inside")
    same = F.expr(" AND ".join(f"a.{c} <=> b.{c}" for c in ["_part", *group]))
    return (inside.alias("a").join(shifts.alias("b"), same)
            .selectExpr("a.* except (_part, _at, _inside)", "a._inside + b._shift AS _before"))
