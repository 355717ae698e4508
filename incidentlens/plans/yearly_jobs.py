"""Jobs over the published yearly totals."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.numbers import parse_number, parse_whole_number
from incidentlens.functions.text import title_case_runs
from incidentlens.operators.yearly import state_year_totals as sum_state_years
from incidentlens.operators.yearly import yearly_panel
from incidentlens.sources.tables import table_path
from incidentlens.sources.yearly import normalize_headers, read_yearly_parquet
from incidentlens.storage import new_run_dir


def yearly_totals_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals as text under the canonical names state, district,
    year and crime_count."""
    return normalize_headers(read_yearly_parquet(spark, data_dir))


def coerce_yearly_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_yearly_parquet(spark, data_dir)
    return raw.select(
        "state_ut", "district",
        parse_whole_number("year").alias("year_num"),
        parse_number("total_ipc_crimes").alias("count_num"),
    )


def fill_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_yearly_parquet(spark, data_dir)
    return raw.select(
        "state_ut", "district", "year",
        F.coalesce(parse_number(F.trim(F.col("total_ipc_crimes"))), F.lit(0.0)).alias("crime_count"),
    )


def state_name_title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_yearly_parquet(spark, data_dir)
    return raw.where(F.col("state_ut").isNotNull()).select("state_ut").distinct().select(
        "state_ut", title_case_runs("state_ut").alias("state_title")
    )


def state_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = sum_state_years(yearly_totals_scan(spark, data_dir))
    return totals.select(F.col("location").alias("state"), F.col("year").cast("int"), F.col("incident_count").alias("total"))


def build_yearly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_panel(yearly_totals_scan(spark, data_dir))


def yearly_state_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly state panel, written as a table and returned from it."""
    path = posixpath.join(new_run_dir(spark, "yearly_state_panel"), "panel")
    build_yearly_panel(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) for the jobs whose result SQL states.
YEARLY_TOTALS_SCAN_SQL = "SELECT state_ut AS state, district, year, total_ipc_crimes AS crime_count FROM yearly_totals"

_NUMBER_SQL = "CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) THEN NULL ELSE TRY_CAST({c} AS DOUBLE) END"

COERCE_YEARLY_NUMBERS_SQL = f"""
SELECT state_ut, district, TRY_CAST(trunc({_NUMBER_SQL.format(c='year')}) AS INTEGER) AS year_num,
  {_NUMBER_SQL.format(c='total_ipc_crimes')} AS count_num
FROM yearly_totals"""

FILL_MISSING_COUNTS_SQL = f"""
SELECT state_ut, district, year, COALESCE({_NUMBER_SQL.format(c='trim(total_ipc_crimes)')}, 0.0) AS crime_count
FROM yearly_totals"""

_TITLE_SQL = r"""array_to_string(list_transform(
  regexp_extract_all(lower(state_ut), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || x[2:]), '')"""

STATE_NAME_TITLE_CASE_SQL = f"SELECT DISTINCT state_ut, {_TITLE_SQL} AS state_title FROM yearly_totals WHERE state_ut IS NOT NULL"

STATE_YEAR_TOTALS_SQL = f"""
SELECT state, year, sum(n) AS total FROM (
  SELECT {_TITLE_SQL} AS state, TRY_CAST(trunc({_NUMBER_SQL.format(c='year')}) AS INTEGER) AS year,
    COALESCE({_NUMBER_SQL.format(c='trim(total_ipc_crimes)')}, 0.0) AS n
  FROM yearly_totals)
WHERE state IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2"""
