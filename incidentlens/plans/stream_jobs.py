"""Streaming jobs over the incident table of a data folder.

Give ``out_dir`` to keep one table across runs: each run then takes only the
records that arrived since the last.  Without it, a run starts from nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentlens.sources.tables import table_path
from incidentlens.storage import new_run_dir
from incidentlens.streaming.monthly import current_counts, current_panel, incident_stream, run_until_caught_up


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    # A glob keeps the file source to the incident files of the folder.
    path = table_path(data_dir, "incident_reports")
    return incident_stream(spark, path[:-1] + "[" + path[-1] + "]", data_dir.rstrip("/"))


def streaming_monthly_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly counts per location, late records included."""
    out_dir = out_dir or new_run_dir(spark, "streaming_monthly_counts")
    counts_dir, _ = run_until_caught_up(spark, _records(spark, data_dir), out_dir, False)
    return current_counts(spark, counts_dir)


def streaming_panel_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly feature panel, late records included."""
    out_dir = out_dir or new_run_dir(spark, "streaming_panel_refresh")
    _, panel_dir = run_until_caught_up(spark, _records(spark, data_dir), out_dir, True)
    return current_panel(spark, panel_dir)
