"""Profiling and cleaning jobs over the raw incident table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.operators import profile
from incidentlens.operators.dependencies import column_dependencies
from incidentlens.operators.panel import PANEL_COLUMNS
from incidentlens.operators.sketches import month_sketches, range_profiles
from incidentlens.plans.panel_jobs import incidents_panel
from incidentlens.sources.incidents import NUMERIC_COLUMNS, TEXT_COLUMNS, read_incidents
from incidentlens.storage import new_run_dir


def category_value_counts(spark: SparkSession, data_dir: str, column: str = "crime_description") -> DataFrame:
    return profile.value_counts(read_incidents(spark, data_dir), column)


def distinct_category_values(spark: SparkSession, data_dir: str, column: str = "weapon_used") -> DataFrame:
    return profile.distinct_values(read_incidents(spark, data_dir), column)


def state_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = profile.value_counts(read_incidents(spark, data_dir), "state_ut")
    return counts.select(F.col("value").alias("state_ut"), F.col("count").alias("records"), "position")


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_summary(read_incidents(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.drop_duplicates(read_incidents(spark, data_dir))


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(read_incidents(spark, data_dir), NUMERIC_COLUMNS)


def approx_victim_age_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_summary(read_incidents(spark, data_dir), "victim_age")


def numeric_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(read_incidents(spark, data_dir), NUMERIC_COLUMNS)


def incident_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_profile(read_incidents(spark, data_dir))


def mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    imputed = profile.impute_means(read_incidents(spark, data_dir), NUMERIC_COLUMNS)
    return imputed.select(*NUMERIC_COLUMNS, "city", "weapon_used")


def drop_incomplete_rows(
    spark: SparkSession, data_dir: str, columns=("crime_description", "crime_domain", "city")
) -> DataFrame:
    kept = profile.drop_incomplete(read_incidents(spark, data_dir), columns)
    return kept.select("report_id", "city", "crime_description", "crime_domain")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` records by report_id, numbered 1..n."""
    top = read_incidents(spark, data_dir).orderBy("report_id").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("report_id")).cast("int").alias("position"),
        "report_id", "date_of_occurrence", "city", "crime_description", "crime_domain",
    )


def clean_incidents(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return profile.clean_table(read_incidents(spark, data_dir), NUMERIC_COLUMNS, TEXT_COLUMNS)


def incident_dataset_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, impute and encode the incidents; write the cleaned table
    and each column's code dictionary; return the written table."""
    cleaned, dictionary = clean_incidents(spark, data_dir)
    out = new_run_dir(spark, "incident_dataset_cleaning")
    dictionary.write.mode("overwrite").partitionBy("column_name").parquet(posixpath.join(out, "dictionaries"))
    cleaned.write.mode("overwrite").parquet(posixpath.join(out, "cleaned"))
    return spark.read.parquet(posixpath.join(out, "cleaned"))


# Microsecond timestamps, so the text round-trips exactly.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def cleaned_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as comma-separated text with a header and no
    index column, and return the folder read back with its schema."""
    cleaned, _ = clean_incidents(spark, data_dir)
    path = posixpath.join(new_run_dir(spark, "cleaned_table_export"), "csv")
    stamps = {"timestampNTZFormat": CSV_TIMESTAMP_FORMAT, "timestampFormat": CSV_TIMESTAMP_FORMAT}
    cleaned.write.mode("overwrite").options(header=True, **stamps).csv(path)
    return spark.read.options(**stamps).csv(path, header=True, schema=cleaned.schema, enforceSchema=False)


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.fingerprint(incidents_panel(spark, data_dir).select(*PANEL_COLUMNS))


DEPENDENCY_COLUMNS = (
    "city", "state_ut", "crime_code", "crime_description", "victim_gender", "weapon_used", "crime_domain", "police_deployed", "case_closed",
)


def incident_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident columns that determine others, to fill gaps and find contradictions."""
    return column_dependencies(read_incidents(spark, data_dir), DEPENDENCY_COLUMNS, "report_id")


SKETCHED_LABELS = ("report_id", "city", "crime_description", "weapon_used")
SKETCHED_NUMBERS = ("victim_age", "police_deployed")


def trailing_year_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the incidents of each twelve months looked, for every month that has any.

    The incidents are read once, for a table of monthly sketches; every range is
    profiled from that table.
    """
    path = posixpath.join(new_run_dir(spark, "trailing_year_profiles"), "month_sketches")
    month_sketches(read_incidents(spark, data_dir), SKETCHED_LABELS, SKETCHED_NUMBERS).write.parquet(path)
    sketches = spark.read.parquet(path)
    ranges = sketches.select(F.add_months("period", -11).alias("range_start"), F.col("period").alias("range_end"))
    return range_profiles(sketches, ranges)


# Reference SQL (DuckDB dialect) for the jobs whose result SQL states.
CATEGORY_VALUE_COUNTS_SQL = """
SELECT crime_description AS value, count(*) AS count,
  CAST(row_number() OVER (ORDER BY count(*) DESC, crime_description) AS INTEGER) AS position
FROM incident_reports WHERE crime_description IS NOT NULL GROUP BY 1"""

DISTINCT_CATEGORY_VALUES_SQL = """
SELECT value, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position
FROM (SELECT DISTINCT weapon_used AS value FROM incident_reports WHERE weapon_used IS NOT NULL)"""

STATE_RECORD_COUNTS_SQL = """
SELECT state_ut, count(*) AS records, CAST(row_number() OVER (ORDER BY count(*) DESC, state_ut) AS INTEGER) AS position
FROM incident_reports WHERE state_ut IS NOT NULL GROUP BY 1"""

DUPLICATE_ROW_COUNT_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM incident_reports)) AS distinct_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incident_reports)) AS duplicate_rows
FROM incident_reports"""

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM incident_reports"

_NUMERIC = ("report_id", "crime_code", "victim_age", "police_deployed")


def _present_sql(c: str) -> str:
    v = f"CAST({c} AS DOUBLE)"
    return f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END"


NUMERIC_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT {_present_sql(c)} AS v FROM incident_reports)"""
    for c in _NUMERIC
)

NUMERIC_CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr
FROM (SELECT {_present_sql(a)} AS x, {_present_sql(b)} AS y FROM incident_reports) WHERE x IS NOT NULL AND y IS NOT NULL"""
    for a in _NUMERIC
    for b in _NUMERIC
)

_SPARK_TYPES = (
    ("report_id", "bigint"), ("reported_at", "timestamp_ntz"), ("date_of_occurrence", "string"), ("city", "string"),
    ("state_ut", "string"), ("crime_code", "int"), ("crime_description", "string"), ("victim_age", "double"),
    ("victim_gender", "string"), ("weapon_used", "string"), ("crime_domain", "string"), ("police_deployed", "int"),
    ("case_closed", "string"), ("date_case_closed", "timestamp_ntz"),
)

INCIDENT_PROFILE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{t}' AS spark_type, count({_present_sql(c) if t == 'double' else c}) AS non_null,
  count(*) - count({_present_sql(c) if t == 'double' else c}) AS null_count, count(*) AS row_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incident_reports)) AS duplicate_rows
FROM incident_reports"""
    for c, t in _SPARK_TYPES
)

MEAN_IMPUTATION_SQL = f"""
WITH m AS (SELECT {', '.join(f'avg({_present_sql(c)}) AS m_{c}' for c in _NUMERIC)} FROM incident_reports)
SELECT {', '.join(f'COALESCE({_present_sql(c)}, m_{c}) AS {c}' for c in _NUMERIC)}, city, weapon_used
FROM incident_reports, m"""

DROP_INCOMPLETE_ROWS_SQL = """
SELECT report_id, city, crime_description, crime_domain FROM incident_reports
WHERE crime_description IS NOT NULL AND crime_domain IS NOT NULL AND city IS NOT NULL"""

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY report_id) AS INTEGER) AS position, report_id, date_of_occurrence, city,
  crime_description, crime_domain
FROM (SELECT * FROM incident_reports ORDER BY report_id LIMIT 5)"""

_TEXT = ("date_of_occurrence", "city", "state_ut", "crime_description", "victim_gender", "weapon_used", "crime_domain", "case_closed")


def _code_sql(c: str) -> str:
    return f"CAST(dense_rank() OVER (ORDER BY COALESCE({c}, 'nan')) - 1 AS INTEGER) AS {c}"


INCIDENT_DATASET_CLEANING_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM incident_reports),
m AS (SELECT {', '.join(f'avg({_present_sql(c)}) AS m_{c}' for c in _NUMERIC)} FROM d)
SELECT COALESCE({_present_sql('report_id')}, m_report_id) AS report_id, reported_at, {_code_sql('date_of_occurrence')},
  {_code_sql('city')}, {_code_sql('state_ut')}, COALESCE({_present_sql('crime_code')}, m_crime_code) AS crime_code,
  {_code_sql('crime_description')}, COALESCE({_present_sql('victim_age')}, m_victim_age) AS victim_age,
  {_code_sql('victim_gender')}, {_code_sql('weapon_used')}, {_code_sql('crime_domain')},
  COALESCE({_present_sql('police_deployed')}, m_police_deployed) AS police_deployed, {_code_sql('case_closed')}, date_case_closed
FROM d, m"""
