"""Jobs from raw incident records to the monthly panel and its parts."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.dates import OCCURRENCE_FORMATS, month_start, parse_with_formats, period_from_parts
from incidentlens.operators.encoding import build_dictionary
from incidentlens.operators.panel import PANEL_COLUMNS, add_lags, add_trend_index, monthly_counts, monthly_panel
from incidentlens.operators.ordering import positions
from incidentlens.operators.profile import medians
from incidentlens.operators.yearly import yearly_panel
from incidentlens.sources.incidents import clean_null_tokens, read_incidents, resolve_incident_columns
from incidentlens.sources.yearly import normalize_headers, read_yearly_parquet
from incidentlens.sources.tables import read_table, table_path
from incidentlens.storage import cut_lineage, new_run_dir, path_exists


def build_panel(incidents: DataFrame) -> DataFrame:
    """The monthly panel of an incident table, resolving its date and
    location columns by their known header names (an error names a missing
    one)."""
    date_col, location_col = resolve_incident_columns(incidents)
    return monthly_panel(incidents, date_col, location_col)


def incidents_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_panel(read_incidents(spark, data_dir))


def write_panel(panel: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the panel keyed and sorted by (location, period), and the
    location dictionary beside it.  Returns both paths."""
    panel_path = posixpath.join(out_dir, "panel")
    dict_path = posixpath.join(out_dir, "location_dictionary")
    (
        panel.repartition("location")
        .sortWithinPartitions("location", "period")
        .write.mode("overwrite")
        .parquet(panel_path)
    )
    build_dictionary(panel.sparkSession.read.parquet(panel_path), ["location"]).select("value", "code").write.mode("overwrite").parquet(dict_path)
    return panel_path, dict_path


def incident_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly feature panel, write it with its location
    dictionary, and return the written panel."""
    panel_path, _ = write_panel(incidents_panel(spark, data_dir), new_run_dir(spark, "incident_monthly_panel"))
    return spark.read.parquet(panel_path).select(*PANEL_COLUMNS)


def monthly_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = monthly_counts(read_incidents(spark, data_dir))
    return counts.select("location", F.year("period").alias("year"), F.month("period").alias("month"), "incident_count")


def panel_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_lags(monthly_counts(read_incidents(spark, data_dir)))


def panel_trend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_trend_index(monthly_counts(read_incidents(spark, data_dir))).select("location", "period", "trend_index")


def cyclical_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents_panel(spark, data_dir).select("location", "period", "month", "month_sin", "month_cos")


def sorted_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel numbered by (location ascending, NULL last; period)."""
    panel = incidents_panel(spark, data_dir).select("location", "period", "incident_count")
    order = [F.asc_nulls_last("location"), F.asc("period")]
    ranked = positions(panel, order, out="row_order")
    return ranked.select(F.col("row_order").cast("long"), "location", "period", "incident_count").orderBy("row_order")


def parse_occurrence_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    inc = read_incidents(spark, data_dir)
    return inc.select("report_id", "date_of_occurrence", parse_with_formats("date_of_occurrence").alias("occurred_at"))


def incident_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    inc = read_incidents(spark, data_dir).select("report_id", parse_with_formats("date_of_occurrence").alias("ts"))
    return inc.where(F.col("ts").isNotNull()).select(
        "report_id", F.year("ts").alias("year"), F.month("ts").alias("month"), F.dayofmonth("ts").alias("day")
    )


def month_period_start(spark: SparkSession, data_dir: str) -> DataFrame:
    inc = read_incidents(spark, data_dir)
    return inc.select("report_id", month_start(parse_with_formats("date_of_occurrence")).alias("period"))


def incident_scan_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_null_tokens(read_incidents(spark, data_dir))


def resolve_location_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which headers of the incident table serve as date and location, and
    how many of its rows have a value in each."""
    inc = spark.read.parquet(table_path(data_dir, "incident_reports"))
    date_col, location_col = resolve_incident_columns(inc)
    return inc.agg(
        F.lit(date_col).alias("date_column"),
        F.lit(location_col).alias("location_column"),
        F.count(F.col(f"`{date_col}`")).alias("date_values"),
        F.count(F.col(f"`{location_col}`")).alias("location_values"),
    )


VALIDATION_REASONS = ("bad_date", "missing_description", "missing_domain", "missing_city")


def validate_incidents(incidents: DataFrame, formats=OCCURRENCE_FORMATS) -> DataFrame:
    """Per record: whether the panel and the classifier can use it, and why not."""
    # A column of its own, so that each date is parsed once for all that follows from it.
    dated = incidents.withColumn("date_ok", parse_with_formats("date_of_occurrence", formats).isNotNull())
    checks = [
        ~F.col("date_ok"),
        F.col("crime_description").isNull(),
        F.col("crime_domain").isNull(),
        F.col("city").isNull(),
    ]
    failed = F.concat_ws(",", *[F.when(c, F.lit(n)) for c, n in zip(checks, VALIDATION_REASONS)])
    classifier_ok = ~(checks[1] | checks[2] | checks[3])
    return dated.select(
        "*",
        F.col("date_ok").alias("panel_ok"),
        classifier_ok.alias("classifier_ok"),
        F.when(checks[0] | ~classifier_ok, failed).alias("reason"),
    )


def incident_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every record; write the ones neither the panel nor the
    classifier can use, with their reasons, to a quarantine table."""
    checked = validate_incidents(read_incidents(spark, data_dir))
    # Few records lack a field, and only their dates are parsed here.
    quarantine = checked.where(~F.col("classifier_ok") & ~F.col("panel_ok"))
    quarantine.write.mode("overwrite").parquet(posixpath.join(new_run_dir(spark, "incident_validation"), "quarantine"))
    return checked.select("report_id", "date_ok", "panel_ok", "classifier_ok", "reason")


SOURCE_PANEL_SCHEMA = (
    "location string, period date, year int, month int, incident_count double, lag1 double, lag2 double, "
    "lag3 double, trend_index int, month_sin double, month_cos double"
)


def _as_source_panel(panel: DataFrame, source: str) -> DataFrame:
    cols = []
    for part in SOURCE_PANEL_SCHEMA.split(","):
        name, typ = part.split()
        cols.append(F.col(name).cast(typ).alias(name))
    return panel.select(*cols, F.lit(source).alias("source"))


def select_panel_source(
    incidents: DataFrame | None = None, yearly: DataFrame | None = None, prepared: DataFrame | None = None
) -> DataFrame:
    """The analysis panel from incidents when given (errors propagate), else
    from valid yearly totals, else a prepared panel; ``source`` names it."""
    if incidents is not None:
        return _as_source_panel(build_panel(incidents), "incidents")
    if yearly is not None:
        try:
            canonical = normalize_headers(yearly)
        except ValueError:
            canonical = None
        if canonical is not None:
            return _as_source_panel(yearly_panel(canonical), "yearly")
    if prepared is not None:
        return _as_source_panel(prepared, "prepared")
    raise ValueError("no panel source: give incidents, yearly totals or a prepared panel")


def import_prepared_panel(prepared: DataFrame, codes: DataFrame) -> DataFrame:
    """A panel prepared elsewhere, with coded locations, in the panel's columns.

    Each row stays as it is; its code becomes the first name that has it, or the
    code as text, and a month that doesn't exist gives no period.
    """
    names = codes.where("mapping = 'city'").groupBy("code").agg(F.min("value").alias("name"))
    named = prepared.join(names, F.col("city_enc") == F.col("code"), "left")
    return named.select(
        F.coalesce("name", F.col("city_enc").cast("string")).alias("location"), period_from_parts("year", "month").alias("period"),
        F.col("crime_count").alias("incident_count"), *[c for c in PANEL_COLUMNS if c not in ("location", "period", "incident_count")],
    ).select(*PANEL_COLUMNS)


def prepared_panel_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return import_prepared_panel(read_table(spark, data_dir, "prepared_panel"), read_table(spark, data_dir, "code_mappings"))


def panel_source_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel of the folder's incidents, else of its yearly totals, else the
    prepared one; ``source`` names which it was."""
    there = lambda name: path_exists(spark, table_path(data_dir, name))
    return select_panel_source(
        read_incidents(spark, data_dir) if there("incident_reports") else None,
        read_yearly_parquet(spark, data_dir) if there("yearly_totals") else None,
        prepared_panel_import(spark, data_dir) if there("prepared_panel") else None,
    )


def late_record_report(spark: SparkSession, data_dir: str, days: int = 40) -> DataFrame:
    """Share of records per location and month that arrived more than ``days``
    days after the incident."""
    inc = read_incidents(spark, data_dir).select(F.col("city").alias("location"), "reported_at", parse_with_formats("date_of_occurrence").alias("at"))
    late = F.col("reported_at") > F.col("at") + F.expr(f"interval {days} days")
    return inc.where("at is not null").groupBy("location", month_start("at").alias("period")).agg(
        F.count("*").alias("records"), F.count_if(late).alias("late_records")
    ).withColumn("late_share", F.col("late_records") / F.col("records"))


def case_clearance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases closed per city and crime domain, and the median days it took;
    repeated records count once."""
    once = read_incidents(spark, data_dir).select("report_id", "city", "crime_domain", "case_closed", "reported_at", "date_case_closed").dropDuplicates(["report_id"])
    closed = F.coalesce(F.col("case_closed") == "Yes", F.lit(False))
    micros = F.timestamp_diff("MICROSECOND", F.col("reported_at"), F.col("date_case_closed"))
    keys = ["city", "crime_domain"]
    # One row per closing time, used for the totals and for the medians.
    times = cut_lineage(once.groupBy(*keys, F.when(closed, micros).alias("micros")).agg(F.count("*").alias("n"), F.count_if(closed).alias("closed")))
    totals = times.groupBy(*keys).agg(F.sum("n").alias("records"), F.sum("closed").alias("closed_records"))
    middle = medians(times, keys, "micros", "n").select(F.col("city").alias("_city"), F.col("crime_domain").alias("_domain"), "median")
    return totals.join(middle, F.col("city").eqNullSafe(F.col("_city")) & F.col("crime_domain").eqNullSafe(F.col("_domain")), "left").select(
        *keys, "records", "closed_records", (F.col("closed_records") / F.col("records")).alias("closed_share"), (F.col("median") / 86_400_000_000).alias("median_days")
    )


# Reference SQL (DuckDB dialect) stating what the panel jobs return, over
# views named after the tables; tests compare the jobs with it.
OCCURRENCE_SQL = r"""COALESCE(
    CASE WHEN regexp_full_match(date_of_occurrence, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(date_of_occurrence, '%m-%d-%Y %H:%M') END,
    CASE WHEN regexp_full_match(date_of_occurrence, '\d{2}-\d{2}-\d{4}') THEN try_strptime(date_of_occurrence, '%m-%d-%Y') END,
    CASE WHEN regexp_full_match(date_of_occurrence, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_of_occurrence, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(date_of_occurrence, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date_of_occurrence, '%Y-%m-%d') END)"""

MONTHLY_COUNTS_SQL = f"""
SELECT city AS location, CAST(date_trunc('month', {OCCURRENCE_SQL}) AS DATE) AS period, count(*) AS incident_count
FROM incident_reports WHERE {OCCURRENCE_SQL} IS NOT NULL GROUP BY 1, 2"""

MONTHLY_PANEL_SQL = f"""
WITH counts AS ({MONTHLY_COUNTS_SQL})
SELECT location, period, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month, incident_count,
  COALESCE(lag(incident_count, 1) OVER w, 0) AS lag1, COALESCE(lag(incident_count, 2) OVER w, 0) AS lag2,
  COALESCE(lag(incident_count, 3) OVER w, 0) AS lag3, CAST(row_number() OVER w AS INTEGER) AS trend_index,
  sin(month(period) * (2 * pi() / 12)) AS month_sin, cos(month(period) * (2 * pi() / 12)) AS month_cos
FROM counts WINDOW w AS (PARTITION BY location ORDER BY period)"""

MONTHLY_INCIDENT_COUNTS_SQL = f"""
SELECT location, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month, incident_count
FROM ({MONTHLY_COUNTS_SQL})"""

PANEL_LAG_FEATURES_SQL = f"SELECT location, period, incident_count, lag1, lag2, lag3 FROM ({MONTHLY_PANEL_SQL})"
PANEL_TREND_INDEX_SQL = f"SELECT location, period, trend_index FROM ({MONTHLY_PANEL_SQL})"
CYCLICAL_MONTH_FEATURES_SQL = f"SELECT location, period, month, month_sin, month_cos FROM ({MONTHLY_PANEL_SQL})"
SORTED_PANEL_SQL = f"""
SELECT row_number() OVER (ORDER BY location ASC NULLS LAST, period) AS row_order, location, period, incident_count
FROM ({MONTHLY_PANEL_SQL})"""
PARSE_OCCURRENCE_TIMESTAMPS_SQL = f"SELECT report_id, date_of_occurrence, {OCCURRENCE_SQL} AS occurred_at FROM incident_reports"
INCIDENT_DATE_PARTS_SQL = f"""
SELECT report_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day
FROM (SELECT report_id, {OCCURRENCE_SQL} AS ts FROM incident_reports) WHERE ts IS NOT NULL"""
MONTH_PERIOD_START_SQL = f"SELECT report_id, CAST(date_trunc('month', {OCCURRENCE_SQL}) AS DATE) AS period FROM incident_reports"

NULL_TOKENS_SQL = "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"


def _token_null(c: str) -> str:
    return f"CASE WHEN {c} IN {NULL_TOKENS_SQL} THEN NULL ELSE {c} END AS {c}"


INCIDENT_SCAN_NULL_TOKENS_SQL = f"""
SELECT report_id, reported_at, {_token_null('date_of_occurrence')}, {_token_null('city')}, {_token_null('state_ut')}, crime_code,
  {_token_null('crime_description')}, CASE WHEN isnan(victim_age) THEN NULL ELSE victim_age END AS victim_age,
  {_token_null('victim_gender')}, {_token_null('weapon_used')}, {_token_null('crime_domain')}, police_deployed,
  {_token_null('case_closed')}, date_case_closed
FROM incident_reports"""

INCIDENT_VALIDATION_SQL = f"""
WITH c AS (
  SELECT report_id, ({OCCURRENCE_SQL}) IS NOT NULL AS date_ok,
    crime_description IS NULL AS nd, crime_domain IS NULL AS nm, city IS NULL AS nc FROM incident_reports)
SELECT report_id, date_ok, date_ok AS panel_ok, NOT (nd OR nm OR nc) AS classifier_ok,
  NULLIF(concat_ws(',', CASE WHEN NOT date_ok THEN 'bad_date' END, CASE WHEN nd THEN 'missing_description' END,
    CASE WHEN nm THEN 'missing_domain' END, CASE WHEN nc THEN 'missing_city' END), '') AS reason
FROM c"""

PANEL_SOURCE_SELECTION_SQL = f"""
SELECT location, period, year, month, CAST(incident_count AS DOUBLE) AS incident_count, CAST(lag1 AS DOUBLE) AS lag1,
  CAST(lag2 AS DOUBLE) AS lag2, CAST(lag3 AS DOUBLE) AS lag3, trend_index, month_sin, month_cos, 'incidents' AS source
FROM ({MONTHLY_PANEL_SQL})"""

LATE_RECORD_REPORT_SQL = f"""
SELECT city AS location, CAST(date_trunc('month', occurred_at) AS DATE) AS period, count(*) AS records,
  count(*) FILTER (reported_at > occurred_at + INTERVAL 40 DAY) AS late_records, count(*) FILTER (reported_at > occurred_at + INTERVAL 40 DAY) / count(*) AS late_share
FROM (SELECT city, reported_at, {OCCURRENCE_SQL} AS occurred_at FROM incident_reports) WHERE occurred_at IS NOT NULL GROUP BY 1, 2"""

CASE_CLEARANCE_REPORT_SQL = """
SELECT city, crime_domain, count(*) AS records, count(*) FILTER (case_closed = 'Yes') AS closed_records,
  count(*) FILTER (case_closed = 'Yes') / count(*) AS closed_share,
  median(CASE WHEN case_closed = 'Yes' THEN date_diff('microsecond', reported_at, date_case_closed) / 86400000000 END) AS median_days
FROM (SELECT DISTINCT ON (report_id) * FROM incident_reports) GROUP BY 1, 2"""

PREPARED_PANEL_IMPORT_SQL = """
SELECT COALESCE(m.value, CAST(city_enc AS VARCHAR)) AS location,
  CASE WHEN month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS period, year, month, crime_count AS incident_count,
  lag1, lag2, lag3, trend_index, month_sin, month_cos
FROM prepared_panel p LEFT JOIN (SELECT code, min(value) AS value FROM code_mappings WHERE mapping = 'city' GROUP BY 1) m ON p.city_enc = m.code"""
