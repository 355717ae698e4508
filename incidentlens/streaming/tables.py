"""Keyed tables kept current by the rows that each micro-batch changed.

A batch adds only its changed rows, in a folder of its own; the newest row of a
key counts when the table is read.  A batch repeated after a failure adds equal
rows again, which changes nothing, so restarts need no clean-up.

Every so many batches the current rows are written as a snapshot.  Readers take the
newest whole one and only the changes after it, so a batch costs the same however
many came before.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from incidentlens.storage import path_exists

#: Batches after which the current rows are written anew.
SNAPSHOT_BATCHES = 20


def add_changes(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Add the rows that batch ``batch_id`` changed."""
    rows.write.mode("append").parquet(posixpath.join(table_dir, f"batch={batch_id}"))


def changes(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """All rows ever added, with the ``batch`` that added each."""
    with_batch = StructType([*schema, StructField("batch", LongType())])
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(table_dir)


def _snapshots(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}_snapshots"


def newest_snapshot(spark: SparkSession, table_dir: str, schema: StructType) -> tuple[DataFrame | None, int]:
    """The newest snapshot that was written to its end, and the last batch it holds."""
    folder = _snapshots(table_dir)
    if path_exists(spark, folder):
        found = spark.read.schema(StructType([*schema, StructField("batch", LongType())])).parquet(folder)
        for batch in sorted((r["batch"] for r in found.select("batch").distinct().collect()), reverse=True):
            if path_exists(spark, posixpath.join(folder, f"batch={batch}", "_SUCCESS")):
                return found.where(F.col("batch") == batch), batch
    return None, -1


def add_snapshot(spark: SparkSession, table_dir: str, schema: StructType, keys: Sequence[str], batch_id: int) -> None:
    """Write the current rows, if a snapshot is due after batch ``batch_id``."""
    if (batch_id + 1) % SNAPSHOT_BATCHES == 0:
        read_current(spark, table_dir, schema, keys).write.mode("append").parquet(posixpath.join(_snapshots(table_dir), f"batch={batch_id}"))


def read_current(spark: SparkSession, table_dir: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key; NULL is a key like any other."""
    values = [c for c in schema.names if c not in keys]
    snapshot, last = newest_snapshot(spark, table_dir, schema)
    rows = changes(spark, table_dir, schema).where(F.col("batch") > last)
    if snapshot is not None:
        rows = rows.unionByName(snapshot)
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_row"))
    return newest.select(*[c if c in keys else F.col(f"_row.{c}").alias(c) for c in schema.names])
