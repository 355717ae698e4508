"""Published yearly totals into the same panel schema as the monthly panel."""

from __future__ import annotations



from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.dates import month_cos, month_sin, period_from_parts
from incidentlens.functions.numbers import parse_number, parse_whole_number
from incidentlens.functions.text import title_case_runs
from incidentlens.operators.panel import LAGS, series_window


def coerce_numbers(canonical: DataFrame) -> DataFrame:
    """Add year_num (int) and count_num (double); unparseable text gives NULL."""
    return canonical.withColumn("year_num", parse_whole_number("year")).withColumn("count_num", parse_number("crime_count"))


def fill_missing_counts(canonical: DataFrame) -> DataFrame:
    """Count text as a double with NULL and unparseable values taken as 0."""
    return canonical.withColumn("count_num", F.coalesce(parse_number(F.trim(F.col("crime_count"))), F.lit(0.0)))


def state_year_totals(canonical: DataFrame) -> DataFrame:
    """Sum counts per title-cased state and year, across all district rows.

    Rows without a state or a parseable year are dropped; unparseable or
    missing counts add 0.  Subtotal rows are summed as published.
    """
    return (
        canonical.select(
            title_case_runs("state").alias("location"),
            parse_whole_number("year").alias("year"),
            F.coalesce(parse_number(F.trim(F.col("crime_count"))), F.lit(0.0)).alias("count"),
        )
        .where(F.col("location").isNotNull() & F.col("year").isNotNull())
        .groupBy("location", "year")
        .agg(F.sum("count").alias("incident_count"))
    )


def yearly_panel(canonical: DataFrame) -> DataFrame:
    """Yearly totals (canonical text columns) to the panel schema, one row per
    (location, year), period January 1st, month 1 and double counts."""
    totals = state_year_totals(canonical).withColumn("period", period_from_parts("year", 1))
    w = series_window()
    return totals.select(
        "location",
        "period",
        F.col("year").cast("int").alias("year"),
        F.lit(1).alias("month"),
        F.col("incident_count").cast("double").alias("incident_count"),
        *[F.coalesce(F.lag("incident_count", k).over(w), F.lit(0.0)).alias(f"lag{k}") for k in LAGS],
        F.row_number().over(w).cast("int").alias("trend_index"),
        month_sin(F.lit(1)).alias("month_sin"),
        month_cos(F.lit(1)).alias("month_cos"),
    )
