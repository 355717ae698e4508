"""The location-by-period panel: counts with lag, trend and season features.

A panel has one row per *observed* (location, period): months without
incidents get no row, so lags count rows, not calendar months.  The panel is
built from incidents by one partial (map-side) aggregation and one shuffle by
location; a location's rows number at most its months, so the per-location
window never grows with the incident volume, however skewed the locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.functions.dates import OCCURRENCE_FORMATS, month_cos, month_sin, month_start, parse_with_formats

PANEL_COLUMNS = (
    "location", "period", "year", "month", "incident_count",
    "lag1", "lag2", "lag3", "trend_index", "month_sin", "month_cos",
)
LAGS = (1, 2, 3)


def series_window(location: str = "location", period: str = "period") -> Window:
    return Window.partitionBy(location).orderBy(period)


def with_occurrence(
    incidents: DataFrame, date_col: str = "date_of_occurrence", out: str = "occurred_at", formats=OCCURRENCE_FORMATS
) -> DataFrame:
    """Add the parsed occurrence time; unparseable text gives NULL."""
    return incidents.withColumn(out, parse_with_formats(F.col(date_col), formats))


def monthly_counts(
    incidents: DataFrame, date_col: str = "date_of_occurrence", location_col: str = "city", formats=OCCURRENCE_FORMATS
) -> DataFrame:
    """Incidents per (location, month) over rows whose occurrence parses.

    Repeated records count; NULL location is its own group; months without
    incidents have no row.  Output: location, period, incident_count.
    """
    occurred = parse_with_formats(F.col(date_col), formats)
    return (
        incidents.select(F.col(location_col).alias("location"), month_start(occurred).alias("period"))
        .where(F.col("period").isNotNull())
        .groupBy("location", "period")
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )


def add_lags(counts: DataFrame, value: str = "incident_count", lags=LAGS, zero=0) -> DataFrame:
    """Value 1, 2, 3 rows earlier in the location's series, else ``zero``."""
    w = series_window()
    return counts.select("*", *[F.coalesce(F.lag(value, k).over(w), F.lit(zero).cast(counts.schema[value].dataType)).alias(f"lag{k}") for k in lags])


def add_trend_index(df: DataFrame) -> DataFrame:
    """1-based position of each row within its location, in period order."""
    return df.withColumn("trend_index", F.row_number().over(series_window()).cast("int"))


def add_panel_features(counts: DataFrame) -> DataFrame:
    """From (location, period, incident_count) to the full panel schema.

    Lags and trend share one window specification, so Catalyst evaluates
    them in a single Window node over one sort.
    """
    w = series_window()
    zero = F.lit(0).cast(counts.schema["incident_count"].dataType)
    return counts.select(
        "location",
        "period",
        F.year("period").alias("year"),
        F.month("period").alias("month"),
        "incident_count",
        *[F.coalesce(F.lag("incident_count", k).over(w), zero).alias(f"lag{k}") for k in LAGS],
        F.row_number().over(w).cast("int").alias("trend_index"),
        month_sin(F.month("period")).alias("month_sin"),
        month_cos(F.month("period")).alias("month_cos"),
    )


def monthly_panel(
    incidents: DataFrame, date_col: str = "date_of_occurrence", location_col: str = "city", formats=OCCURRENCE_FORMATS
) -> DataFrame:
    """Incidents to the monthly feature panel (see ``PANEL_COLUMNS``)."""
    return add_panel_features(monthly_counts(incidents, date_col, location_col, formats))
