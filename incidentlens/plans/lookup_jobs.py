"""Encoding, filtering and ranking jobs over the monthly panel."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.functions.text import category_text
from incidentlens.operators.encoding import build_dictionary, decode, encode, mapping_join
from incidentlens.operators.geo import location_means
from incidentlens.plans.panel_jobs import MONTHLY_PANEL_SQL, incidents_panel
from incidentlens.sources.incidents import read_incidents
from incidentlens.sources.reference_tables import code_table, read_code_mappings
from incidentlens.storage import new_run_dir

CATEGORY_COLUMNS = ("crime_description", "weapon_used", "victim_gender", "city", "crime_domain")


def location_dictionary(incidents: DataFrame) -> DataFrame:
    """(value, code) for every distinct city, NULL as ``nan``."""
    return build_dictionary(incidents, ["city"]).select("value", "code")


def encoded_panel(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The monthly panel with location replaced by its city code, and the
    dictionary that encoded it."""
    incidents = read_incidents(spark, data_dir)
    dictionary = build_dictionary(incidents, ["city"])
    panel = incidents_panel(spark, data_dir).withColumnRenamed("location", "city")
    coded = encode(panel, dictionary, ["city"]).withColumnRenamed("city", "code")
    return coded, dictionary.select("value", "code")


def label_encode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code every city; write the encoded panel with the dictionary beside it."""
    coded, dictionary = encoded_panel(spark, data_dir)
    out = new_run_dir(spark, "label_encode_locations")
    dictionary.write.mode("overwrite").parquet(posixpath.join(out, "location_dictionary"))
    coded.write.mode("overwrite").parquet(posixpath.join(out, "encoded_panel"))
    return spark.read.parquet(posixpath.join(out, "location_dictionary"))


def label_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dictionary(read_incidents(spark, data_dir), CATEGORY_COLUMNS)


def label_decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    coded, dictionary = encoded_panel(spark, data_dir)
    return decode(coded, "code", dictionary, "location").select("code", "period", "location", "incident_count")


def code_table_scan(spark: SparkSession, data_dir: str, mapping: str = "city") -> DataFrame:
    return code_table(read_code_mappings(spark, data_dir), mapping)


def code_table_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's city codes beside the names a saved code table gives them."""
    incidents = read_incidents(spark, data_dir)
    dictionary = build_dictionary(incidents, ["city"])
    panel = incidents_panel(spark, data_dir).select("location", "period")
    coded = encode(panel.withColumn("code", F.col("location")), dictionary.withColumn("column_name", F.lit("code")), ["code"])
    saved = code_table(read_code_mappings(spark, data_dir), "city")
    return mapping_join(coded, "code", saved).select("location", "code", "period", "mapped_name")


def filter_single_location(
    spark: SparkSession, data_dir: str, location: str | None = "Harborview", code: int | None = None
) -> DataFrame:
    """One location's panel series, chosen by name or by its saved city code."""
    panel = incidents_panel(spark, data_dir)
    if code is not None:
        names = code_table(read_code_mappings(spark, data_dir), "city").where(F.col("code") == F.lit(code)).select(F.col("value").alias("location"))
        chosen = panel.join(names, "location", "left_semi")
    else:
        chosen = panel.where(F.col("location") == F.lit(location))
    return chosen.select("location", "period", "incident_count", "lag1", "lag2", "lag3", "trend_index")


def first_locations(panel: DataFrame, n: int = 3) -> list[str]:
    """The ``n`` smallest non-NULL location names (a bounded list)."""
    rows = panel.where(F.col("location").isNotNull()).select("location").distinct().orderBy("location").limit(n).collect()
    return [r[0] for r in rows]


def filter_location_set(spark: SparkSession, data_dir: str, locations: Sequence[str] | None = None) -> DataFrame:
    panel = incidents_panel(spark, data_dir)
    chosen = list(locations) if locations is not None else first_locations(panel)
    return panel.where(F.col("location").isin(*chosen)).select("location", "period", "incident_count")


def comparison_pivot(panel: DataFrame, locations: Sequence[str]) -> DataFrame:
    """Long-form period × location matrix of mean counts for the chosen
    locations; NULL where a location has no row in a period."""
    chosen_rows = panel.where(F.col("location").isin(*locations))
    present = [r[0] for r in chosen_rows.select("location").distinct().collect()]
    present = [loc for loc in locations if loc in set(present)]
    if not present:
        return panel.sparkSession.createDataFrame([], "period date, location string, value double")
    # One conditional mean per chosen location (what a pivot does), named by
    # position because names may differ only in case.
    cells = [F.avg(F.when(F.col("location") == F.lit(loc), F.col("incident_count").cast("double"))).alias(f"v{i}") for i, loc in enumerate(present)]
    wide = chosen_rows.groupBy("period").agg(*cells)
    return wide.select(
        "period",
        F.explode(F.array(*[F.struct(F.lit(loc).alias("location"), F.col(f"v{i}").alias("value")) for i, loc in enumerate(present)])).alias("cell"),
    ).select("period", "cell.location", "cell.value")


def location_comparison_pivot(spark: SparkSession, data_dir: str, locations: Sequence[str] | None = None) -> DataFrame:
    panel = incidents_panel(spark, data_dir)
    chosen = list(locations) if locations is not None else first_locations(panel)
    return comparison_pivot(panel, chosen)


def top_locations_ranking(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` locations with the most incidents; ties by name, NULL last."""
    totals = incidents_panel(spark, data_dir).groupBy("location").agg(F.sum("incident_count").alias("total_incidents"))
    order = [F.desc("total_incidents"), F.asc_nulls_last("location")]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "location", "total_incidents")


def recent_location_periods(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    panel = incidents_panel(spark, data_dir)
    w = Window.partitionBy("location").orderBy(F.desc("period"))
    return panel.select("location", "period", "incident_count", F.row_number().over(w).cast("int").alias("recency")).where(F.col("recency") <= n)


def location_mean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_means(incidents_panel(spark, data_dir))


# Reference SQL (DuckDB dialect) for the jobs whose result SQL states.

_CITY_DICT_SQL = """SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT COALESCE(city, 'nan') AS value FROM incident_reports)"""

LABEL_ENCODE_LOCATIONS_SQL = _CITY_DICT_SQL

LABEL_ENCODE_CATEGORIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT COALESCE({c}, 'nan') AS value FROM incident_reports)"""
    for c in ("crime_description", "weapon_used", "victim_gender", "city", "crime_domain")
)

LABEL_DECODE_CODES_SQL = f"""
SELECT d.code, p.period, d.value AS location, p.incident_count
FROM ({MONTHLY_PANEL_SQL}) p JOIN ({_CITY_DICT_SQL}) d ON COALESCE(p.location, 'nan') = d.value"""

CODE_TABLE_SCAN_SQL = "SELECT value, code FROM code_mappings WHERE mapping = 'city' AND value IS NOT NULL AND code IS NOT NULL"

CODE_TABLE_JOIN_SQL = f"""
SELECT p.location, d.code, p.period, m.value AS mapped_name
FROM ({MONTHLY_PANEL_SQL}) p JOIN ({_CITY_DICT_SQL}) d ON COALESCE(p.location, 'nan') = d.value
LEFT JOIN (SELECT value, code FROM code_mappings WHERE mapping = 'city') m ON m.code = d.code"""

FILTER_SINGLE_LOCATION_SQL = f"""
SELECT location, period, incident_count, lag1, lag2, lag3, trend_index FROM ({MONTHLY_PANEL_SQL}) WHERE location = 'Harborview'"""

_FIRST_THREE_SQL = f"SELECT DISTINCT location FROM ({MONTHLY_PANEL_SQL}) WHERE location IS NOT NULL ORDER BY location LIMIT 3"

FILTER_LOCATION_SET_SQL = f"""
SELECT location, period, incident_count FROM ({MONTHLY_PANEL_SQL}) WHERE location IN ({_FIRST_THREE_SQL})"""

LOCATION_COMPARISON_PIVOT_SQL = f"""
WITH p AS (SELECT * FROM ({MONTHLY_PANEL_SQL}) WHERE location IN ({_FIRST_THREE_SQL})),
periods AS (SELECT DISTINCT period FROM p), locs AS (SELECT DISTINCT location FROM p)
SELECT periods.period, locs.location, CAST(p.incident_count AS DOUBLE) AS value
FROM periods CROSS JOIN locs LEFT JOIN p ON p.period = periods.period AND p.location = locs.location"""

TOP_LOCATIONS_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_incidents DESC, location ASC NULLS LAST) AS INTEGER) AS rank, location, total_incidents
FROM (SELECT location, sum(incident_count) AS total_incidents FROM ({MONTHLY_PANEL_SQL}) GROUP BY 1
      ORDER BY total_incidents DESC, location ASC NULLS LAST LIMIT 10)"""

RECENT_LOCATION_PERIODS_SQL = f"""
SELECT location, period, incident_count, recency FROM (
  SELECT location, period, incident_count, CAST(row_number() OVER (PARTITION BY location ORDER BY period DESC) AS INTEGER) AS recency
  FROM ({MONTHLY_PANEL_SQL})) WHERE recency <= 10"""

LOCATION_MEAN_COUNTS_SQL = f"""
SELECT location, avg(incident_count) AS mean_count, count(*) AS periods FROM ({MONTHLY_PANEL_SQL}) GROUP BY 1"""
