"""Forecasts that add up, their ranges, and locations that develop alike."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.operators import coherent, forecast, ranges
from incidentlens.operators.panel import add_panel_features, monthly_counts
from incidentlens.operators.similar import similar_series
from incidentlens.plans.forecast_jobs import HORIZON, WINDOW, fit_models
from incidentlens.plans.panel_jobs import incidents_panel
from incidentlens.sources.incidents import read_incidents
from incidentlens.storage import cut_lineage


def coherent_forecasts(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Forecasts of cities and states that add up.

    Writes the cities left out, and the error of held-out months per level before and
    after the adjustment.
    """
    incidents = read_incidents(spark, data_dir)
    series, dropped = coherent.city_and_state_series(cut_lineage(monthly_counts(incidents)), coherent.home_states(incidents))
    series = cut_lineage(series.withColumn("location", F.concat_ws(":", "level", "name")))
    models, out = fit_models(spark, add_panel_features(series.select("location", "period", "incident_count")), WINDOW, "coherent_forecasts")
    dropped.write.parquet(posixpath.join(out, "dropped"))
    means = series.groupBy("location", "level", "name", "state").agg(F.avg("incident_count").alias("mean"))
    held_out = coherent.add_up(forecast.backtest_rows(models).join(means, "location"), "period", "predicted", "adjusted")
    # Longer series hold out more months; a state is judged where all its cities are.
    whole = means.groupBy(F.col("state").alias("of")).agg(F.count("*").alias("series"))
    complete = held_out.groupBy("state", "period").agg(F.count("*").alias("present")).join(whole, F.col("state") == F.col("of")).where("present = series")
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("actual")) ** 2))
    held_out.join(complete.select("state", "period"), ["state", "period"]).groupBy("level").agg(
        F.count("*").alias("months"), error("predicted").alias("rmse_before"), error("adjusted").alias("rmse_after")
    ).write.parquet(posixpath.join(out, "errors"))
    rolled = forecast.dated_forecasts(forecast.roll_forward(models, horizon), models).withColumnRenamed("forecast", "base").join(means, "location")
    return coherent.add_up(rolled, "step").select("level", "name", "state", "step", "period", "base", "forecast")


def forecast_ranges(spark: SparkSession, data_dir: str, horizon: int = HORIZON, share: float = 0.9) -> DataFrame:
    """Each location's forecasts with a range that holds ``share`` of the later counts.

    Errors of all locations are pooled, each in units of the spread that counts of its
    size have by chance.  Writes the share of held-out months inside their range.
    """
    panel = cut_lineage(incidents_panel(spark, data_dir))
    models, out = fit_models(spark, panel, WINDOW, "forecast_ranges")
    spreads = panel.groupBy(F.col("location").alias("of")).agg(F.sqrt(F.avg("incident_count") + 1).alias("spread"))
    with_spread = lambda df: df.join(spreads, F.col("location").eqNullSafe(F.col("of"))).drop("of")
    errors = cut_lineage(with_spread(ranges.held_out_forecasts(models, forecast.forecast_inputs(panel, WINDOW), horizon)))
    bounds = cut_lineage(ranges.error_bounds(errors, share))
    end = lambda centre, side: F.col(centre) + F.col(side) * F.col("spread")
    inside = F.col("actual").between(end("predicted", "below"), end("predicted", "above"))
    errors.join(bounds, "step").groupBy("step").agg(
        F.count("*").alias("months"), F.avg(inside.cast("double")).alias("share_inside")
    ).write.parquet(posixpath.join(out, "coverage"))
    rolled = with_spread(forecast.dated_forecasts(forecast.roll_forward(models, horizon), models)).join(bounds, "step")
    return rolled.select("location", "step", "period", "forecast", end("forecast", "below").alias("lower"), end("forecast", "above").alias("upper"))


def similar_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three locations whose monthly incidents developed most like each one's."""
    counts = cut_lineage(monthly_counts(read_incidents(spark, data_dir)).where("location is not null"))
    first, last = counts.agg(F.min("period"), F.max("period")).first()
    number = lambda c: F.year(c) * 12 + F.month(c)
    months = F.sequence(number(F.lit(first).cast("date")), number(F.lit(last).cast("date")))
    held = counts.groupBy("location").agg(F.map_from_entries(F.collect_list(F.struct(number("period"), F.col("incident_count").cast("double")))).alias("held"))
    filled = held.select("location", F.transform(months, lambda m: F.coalesce(F.try_element_at("held", m), F.lit(0.0))).alias("counts"))
    mean = F.aggregate("counts", F.lit(0.0), lambda a, b: a + b) / F.size("counts")
    return similar_series(cut_lineage(filled.withColumn("mean", mean).select("location", F.transform("counts", lambda c: c / F.col("mean")).alias("values"))))
