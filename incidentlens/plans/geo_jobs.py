"""Map layers: coordinates, hotspot tiers, risk markers and GeoJSON."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.functions.bands import band_color
from incidentlens.functions.dates import iso_date, month_label
from incidentlens.functions.labels import one_decimal
from incidentlens.operators import geo
from incidentlens.operators.clustering import kmeans_tiers
from incidentlens.plans.panel_jobs import MONTHLY_PANEL_SQL, incidents_panel
from incidentlens.sources.reference_tables import read_place_coordinates
from incidentlens.storage import cut_lineage, new_run_dir


def _panel_and_places(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return incidents_panel(spark, data_dir), read_place_coordinates(spark, data_dir)


def geocode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    panel, places = _panel_and_places(spark, data_dir)
    return geo.geocode(panel.select("location").distinct(), places)


def location_geo_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    panel, places = _panel_and_places(spark, data_dir)
    return geo.geo_dimension(panel, places)


def panel_coordinates_join(spark: SparkSession, data_dir: str) -> DataFrame:
    panel, places = _panel_and_places(spark, data_dir)
    rows = geo.attach_coordinates(panel.select("location", "period", "incident_count"), geo.geo_dimension(panel, places))
    return rows.select("location", "period", "incident_count", "lat", "lon")


def heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_geo_dimension(spark, data_dir)


def observed_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.observed_bands(incidents_panel(spark, data_dir))


def risk_marker_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    panel, places = _panel_and_places(spark, data_dir)
    return geo.risk_markers(panel, places)


def hotspot_tiers(panel: DataFrame, places: DataFrame, max_k: int = 5) -> DataFrame:
    # One row per place, used for finding the tiers and for assigning them.
    points = cut_lineage(geo.located_means(panel, places).select("location", "mean_count", "lat", "lon"))
    return kmeans_tiers(points, "mean_count", max_k=max_k)


def hotspot_tiers_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    panel, places = _panel_and_places(spark, data_dir)
    return hotspot_tiers(panel, places).select("location", "mean_count", "cluster", "centroid")


def hotspot_marker_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotspot markers; the unweighted heat points of the same locations are
    written beside the layer."""
    panel, places = _panel_and_places(spark, data_dir)
    layer = geo.hotspot_markers(hotspot_tiers(panel, places))
    out = new_run_dir(spark, "hotspot_marker_layer")
    layer.select("lat", "lon").write.mode("overwrite").parquet(posixpath.join(out, "heat_points"))
    return layer


def risk_gauge_scale(spark: SparkSession, data_dir: str, floor_top: int = 200, scale: float = 1.2) -> DataFrame:
    """Top of the risk gauge and the three band ranges below it."""
    top = incidents_panel(spark, data_dir).agg(
        F.greatest(F.lit(floor_top).cast("long"), F.coalesce(F.floor(F.max("incident_count") * F.lit(scale)).cast("long"), F.lit(floor_top).cast("long"))).alias("top")
    )
    bands = F.array(
        F.struct(F.lit("Low").alias("band"), F.lit(0).cast("long").alias("lo"), F.least(F.lit(50).cast("long"), F.col("top")).alias("hi")),
        F.struct(F.lit("Medium").alias("band"), F.least(F.lit(50).cast("long"), F.col("top")).alias("lo"), F.least(F.lit(120).cast("long"), F.col("top")).alias("hi")),
        F.struct(F.lit("High").alias("band"), F.least(F.lit(120).cast("long"), F.col("top")).alias("lo"), F.col("top").alias("hi")),
    )
    return top.select("top", F.inline(bands)).select(
        "band", F.col("lo").alias("range_start"), F.col("hi").alias("range_end"), band_color("band").alias("color"), "top"
    )


def located_features(spark: SparkSession, data_dir: str) -> DataFrame:
    panel, places = _panel_and_places(spark, data_dir)
    # One row per place and month, used for finding the places and for each use of the features.
    panel = cut_lineage(panel.select("location", "period", "incident_count"))
    return geo.geojson_features(panel, geo.geo_dimension(panel, places))


FEATURE_COLUMNS = ("location", "period", "lon", "lat", "time", "popup", "crime_count")


def timestamped_geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point features of located panel rows, written as JSON lines."""
    features = located_features(spark, data_dir)
    out = posixpath.join(new_run_dir(spark, "timestamped_geojson_features"), "features")
    features.select(F.col("feature_json").alias("value")).write.mode("overwrite").text(out)
    return features.select(*FEATURE_COLUMNS)


def geojson_period_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.period_collections(located_features(spark, data_dir))


def map_label_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = incidents_panel(spark, data_dir)
    # A location's rows number at most its months, so the window is small.
    mean_count = F.avg(F.col("incident_count").cast("double")).over(Window.partitionBy("location"))
    return panel.select(
        "location", "period",
        iso_date("period").alias("iso_date"),
        month_label("period").alias("month_label"),
        one_decimal(mean_count).alias("mean_text"),
    )


# Reference SQL (DuckDB dialect) for the jobs whose result SQL states.

GEOCODED_PLACES_SQL = """
SELECT place_name AS location,
  arg_min(lat, CASE source WHEN 'primary' THEN 0 ELSE 1 END) AS lat,
  arg_min(lon, CASE source WHEN 'primary' THEN 0 ELSE 1 END) AS lon,
  arg_min(source, CASE source WHEN 'primary' THEN 0 ELSE 1 END) AS source
FROM place_coordinates
WHERE lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon) AND source IN ('primary', 'fallback')
GROUP BY 1"""

GEOCODE_LOCATIONS_SQL = f"""
SELECT l.location, g.lat, g.lon, g.source
FROM (SELECT DISTINCT location FROM ({MONTHLY_PANEL_SQL})) l LEFT JOIN ({GEOCODED_PLACES_SQL}) g ON l.location = g.location"""

LOCATION_GEO_DIMENSION_SQL = f"""
SELECT g.location, g.lat, g.lon FROM ({GEOCODED_PLACES_SQL}) g
WHERE g.location IN (SELECT location FROM ({MONTHLY_PANEL_SQL}) WHERE location IS NOT NULL)"""

HEAT_POINTS_SQL = LOCATION_GEO_DIMENSION_SQL

PANEL_COORDINATES_JOIN_SQL = f"""
SELECT p.location, p.period, p.incident_count, g.lat, g.lon
FROM ({MONTHLY_PANEL_SQL}) p LEFT JOIN ({LOCATION_GEO_DIMENSION_SQL}) g ON p.location = g.location"""

_MEANS_SQL = f"SELECT location, avg(incident_count) AS mean_count FROM ({MONTHLY_PANEL_SQL}) GROUP BY 1"
_BAND_SQL = "CASE WHEN mean_count IS NULL THEN NULL WHEN mean_count < 50 THEN 'Low' WHEN mean_count < 150 THEN 'Medium' ELSE 'High' END"

OBSERVED_RISK_BANDS_SQL = f"SELECT location, mean_count, {_BAND_SQL} AS band FROM ({_MEANS_SQL})"

RISK_MARKER_LAYER_SQL = f"""
SELECT m.location, g.lat, g.lon, m.mean_count, {_BAND_SQL} AS band,
  CASE {_BAND_SQL} WHEN 'Low' THEN 'green' WHEN 'Medium' THEN 'orange' ELSE 'red' END AS color, 10.0 AS radius,
  '<b>' || m.location || '</b><br>Risk: ' || {_BAND_SQL} || '<br>Avg Crimes: ' || printf('%.1f', m.mean_count) AS popup
FROM ({_MEANS_SQL}) m JOIN ({LOCATION_GEO_DIMENSION_SQL}) g ON m.location = g.location"""

RISK_GAUGE_SCALE_SQL = f"""
WITH t AS (SELECT CAST(greatest(200, COALESCE(floor(max(incident_count) * 1.2), 200)) AS BIGINT) AS top FROM ({MONTHLY_PANEL_SQL}))
SELECT 'Low' AS band, CAST(0 AS BIGINT) AS range_start, least(50, top) AS range_end, 'green' AS color, top FROM t
UNION ALL SELECT 'Medium', least(50, top), least(120, top), 'orange', top FROM t
UNION ALL SELECT 'High', least(120, top), top, 'red', top FROM t"""

TIMESTAMPED_GEOJSON_FEATURES_SQL = f"""
SELECT p.location, p.period, g.lon, g.lat, strftime(p.period, '%Y-%m-%d') AS time,
  p.location || ' — Crimes: ' || CAST(p.incident_count AS VARCHAR) AS popup, p.incident_count AS crime_count
FROM ({MONTHLY_PANEL_SQL}) p JOIN ({LOCATION_GEO_DIMENSION_SQL}) g ON p.location = g.location"""

MAP_LABEL_FORMATTING_SQL = f"""
SELECT location, period, strftime(period, '%Y-%m-%d') AS iso_date, strftime(period, '%b %Y') AS month_label,
  printf('%.1f', avg(incident_count) OVER (PARTITION BY location)) AS mean_text
FROM ({MONTHLY_PANEL_SQL})"""
