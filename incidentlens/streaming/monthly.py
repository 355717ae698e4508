"""Streaming monthly counts and panel, kept current by merges.

Records are read as a file stream (files in arrival order), many files to a
batch.  A stateful aggregation keeps the count of every (location, month); no
watermark is set, so a record that arrives a year late still counts.  The state
holds one entry per panel cell, bounded by locations × months, not by records.
Each micro-batch merges the changed counts into the counts table and the panel
rows of the locations it touched into the panel (a new month shifts the lags and
trend index of that location's later rows).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from incidentlens.functions.dates import month_start, parse_with_formats
from incidentlens.operators.panel import add_panel_features
from incidentlens.sources.incidents import INCIDENT_SCHEMA
from incidentlens.streaming.tables import add_changes, add_snapshot, changes, read_current


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


COUNT_SCHEMA = _schema(("location", StringType()), ("period", DateType()), ("incident_count", LongType()))
PANEL_SCHEMA = _schema(
    ("location", StringType()), ("period", DateType()), ("year", IntegerType()), ("month", IntegerType()),
    ("incident_count", LongType()), ("lag1", LongType()), ("lag2", LongType()), ("lag3", LongType()),
    ("trend_index", IntegerType()), ("month_sin", DoubleType()), ("month_cos", DoubleType()),
)
KEYS = ("location", "period")


def incident_stream(spark: SparkSession, source_glob: str, base_path: str, files_per_trigger: int = 1000) -> DataFrame:
    """Incident records as a stream of files matching ``source_glob``."""
    return (
        spark.readStream.schema(INCIDENT_SCHEMA)
        .option("basePath", base_path)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_glob)
    )


def running_counts(records: DataFrame) -> DataFrame:
    """Current count per (location, month) of records whose date parses."""
    cells = records.select(F.col("city").alias("location"), month_start(parse_with_formats("date_of_occurrence")).alias("period"))
    return cells.where(F.col("period").isNotNull()).groupBy("location", "period").agg(F.count(F.lit(1)).alias("incident_count"))


def merge_batch(spark: SparkSession, changed: DataFrame, batch_id: int, counts_dir: str, panel_dir: str | None) -> None:
    """Merge one micro-batch of changed counts, then the panel rows of the
    locations they belong to."""
    add_changes(changed.select(*COUNT_SCHEMA.names), counts_dir, batch_id)
    add_snapshot(spark, counts_dir, COUNT_SCHEMA, KEYS, batch_id)
    if panel_dir is None:
        return
    # Read back, so that the batch itself is computed once.
    touched = changes(spark, counts_dir, COUNT_SCHEMA).where(F.col("batch") == batch_id).select(F.col("location").alias("touched")).distinct()
    counts = current_counts(spark, counts_dir)
    refreshed = counts.join(touched, F.col("location").eqNullSafe(F.col("touched")), "left_semi")
    add_changes(add_panel_features(refreshed), panel_dir, batch_id)
    add_snapshot(spark, panel_dir, PANEL_SCHEMA, KEYS, batch_id)


def current_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    return read_current(spark, counts_dir, COUNT_SCHEMA, KEYS)


def current_panel(spark: SparkSession, panel_dir: str) -> DataFrame:
    return read_current(spark, panel_dir, PANEL_SCHEMA, KEYS)


def run_until_caught_up(
    spark: SparkSession, records: DataFrame, out_dir: str, with_panel: bool
) -> tuple[str, str | None]:
    """Process every record not yet seen and return the counts and panel table
    folders.  A later call with the same ``out_dir`` continues where this one,
    finished or stopped, left off."""
    counts_dir = posixpath.join(out_dir, "monthly_counts")
    panel_dir = posixpath.join(out_dir, "panel") if with_panel else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, counts_dir, panel_dir)

    query = (
        running_counts(records).writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", posixpath.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return counts_dir, panel_dir
