"""Forecasting jobs: series preparation, per-location models, forecasts."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.functions.dates import month_label
from incidentlens.operators import forecast, sequences
from incidentlens.plans.panel_jobs import MONTHLY_PANEL_SQL, incidents_panel
from incidentlens.plans.yearly_jobs import build_yearly_panel
from incidentlens.sources.tables import table_path
from incidentlens.storage import new_run_dir

WINDOW = 3
HORIZON = 3


def series_eligibility(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    return sequences.eligibility(incidents_panel(spark, data_dir), window)


def series_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.with_split(incidents_panel(spark, data_dir)).select("location", "period", "is_test")


def series_minmax_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = sequences.scaled_panel(incidents_panel(spark, data_dir))
    return scaled.select("location", "period", "is_test", *sequences.SCALED_NAMES)


def minmax_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = sequences.scaled_panel(incidents_panel(spark, data_dir)).where(F.col("count_s").isNotNull())
    restored = sequences.restore_counts(F.col("count_s"), F.col("lo_incident_count"), F.col("hi_incident_count"))
    return scaled.select("location", "period", "count_s", restored.alias("restored"))


def forecast_training_sequences(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    return sequences.raw_sequences(incidents_panel(spark, data_dir), window)


def sequence_feature_means(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    return sequences.training_sequence_means(sequences.scaled_panel(incidents_panel(spark, data_dir)), window)


def future_periods(panel: DataFrame, horizon: int = HORIZON, step_months: int = 1) -> DataFrame:
    """location, step, period (last period + step months), label."""
    last = panel.groupBy("location").agg(F.max("period").alias("last_period"))
    steps = last.select("location", "last_period", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    period = F.add_months("last_period", F.col("step") * F.lit(step_months))
    label = F.coalesce(month_label(period), F.concat(F.lit("Month +"), F.col("step").cast("string")))
    return steps.select("location", F.col("step").cast("int"), period.alias("period"), label.alias("label"))


def future_forecast_periods(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    return future_periods(incidents_panel(spark, data_dir), horizon)


def fit_models(spark: SparkSession, panel: DataFrame, windows, job: str) -> tuple[DataFrame, str]:
    """Fit the per-location models, write the model table (one model and
    scaler per location and window) and return it read back."""
    out = new_run_dir(spark, job)
    path = posixpath.join(out, "models")
    forecast.fit_forecasters(forecast.forecast_inputs(panel, windows)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), out


def per_location_forecaster_fit(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    """Fit and store one forecaster per eligible location; returns a summary
    of the stored model table."""
    models, _ = fit_models(spark, incidents_panel(spark, data_dir), window, "per_location_forecaster_fit")
    return models.select(
        "location", "window", "n", "train_sequences", "last_period",
        F.size("tree_start").alias("trees"), F.size("feature").alias("nodes"),
    )


def forecast_backtest(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    models, _ = fit_models(spark, incidents_panel(spark, data_dir), window, "forecast_backtest")
    return forecast.backtest_rows(models).select("location", "period", "actual", "predicted")


def recursive_forecast(spark: SparkSession, data_dir: str, window: int = WINDOW, horizon: int = HORIZON) -> DataFrame:
    models, _ = fit_models(spark, incidents_panel(spark, data_dir), window, "recursive_forecast")
    rolled = forecast.roll_forward(models, horizon)
    return forecast.dated_forecasts(rolled, models).select("location", "step", "period", "forecast")


def forecast_all(spark: SparkSession, panel: DataFrame, job: str, window: int, horizon: int, step_months: int) -> DataFrame:
    """Fit, backtest, score and roll forward every eligible series; write the
    models, backtest rows, metrics and skipped series beside each other."""
    models, out = fit_models(spark, panel, window, job)
    backtest = forecast.backtest_rows(models)
    backtest.write.mode("overwrite").parquet(posixpath.join(out, "backtest"))
    forecast.error_metrics(backtest).write.mode("overwrite").parquet(posixpath.join(out, "metrics"))
    skipped = sequences.eligibility(panel, window).where(~F.col("eligible"))
    skipped.write.mode("overwrite").parquet(posixpath.join(out, "skipped"))
    rolled = forecast.roll_forward(models, horizon)
    dated = forecast.dated_forecasts(rolled, models, step_months).select("location", "step", "period", "forecast")
    dated.write.mode("overwrite").parquet(posixpath.join(out, "forecasts"))
    written = spark.read.parquet(posixpath.join(out, "forecasts"))
    forecast.forecast_summary(written).write.mode("overwrite").parquet(posixpath.join(out, "summary"))
    return written


def location_forecasts(spark: SparkSession, data_dir: str, window: int = WINDOW, horizon: int = HORIZON) -> DataFrame:
    return forecast_all(spark, incidents_panel(spark, data_dir), "location_forecasts", window, horizon, 1)


def yearly_state_forecasts(spark: SparkSession, data_dir: str, window: int = WINDOW, horizon: int = HORIZON) -> DataFrame:
    return forecast_all(spark, build_yearly_panel(spark, data_dir), "yearly_state_forecasts", window, horizon, 12)


def answer_requests(spark: SparkSession, panel: DataFrame, requests: DataFrame, job: str) -> DataFrame:
    """Forecast each request with its own window and horizon.

    Requests sharing a (location, window) share one model, fitted once and
    rolled to the largest horizon asked for; each request then takes its
    first ``horizon`` steps.  Unknown or too short series are rejected.
    """
    pairs = requests.groupBy("location", F.col("window_size").alias("window")).agg(F.max("horizon").alias("max_horizon"))
    models, _ = fit_models(spark, panel, pairs.select("location", "window"), job)
    models = models.join(pairs, ["location", "window"])
    rolled = forecast.dated_forecasts(forecast.roll_forward(models, "max_horizon"), models)
    answers = requests.join(
        rolled,
        (requests["location"] == rolled["location"]) & (requests["window_size"] == rolled["window"]) & (rolled["step"] <= requests["horizon"]),
        "left",
    )
    return answers.select(
        "request_id", requests["location"], rolled["step"], rolled["period"], rolled["forecast"],
        F.when(rolled["step"].isNull(), F.lit("rejected")).otherwise(F.lit("ok")).alias("status"),
    )


def forecast_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = spark.read.parquet(table_path(data_dir, "forecast_requests"))
    return answer_requests(spark, incidents_panel(spark, data_dir), requests, "forecast_request_batch")


# Reference SQL (DuckDB dialect) for the jobs whose result SQL states.

SERIES_ELIGIBILITY_SQL = f"""
SELECT location, count(*) AS n, count(*) >= 10 AS eligible, CASE WHEN count(*) >= 10 THEN 'ok' ELSE 'too_short' END AS status
FROM ({MONTHLY_PANEL_SQL}) GROUP BY 1"""

_SPLIT_SQL = f"""
SELECT *, pos > n - greatest(CAST(floor(n * 0.2) AS BIGINT), 6) AS is_test FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY period) AS pos, count(*) OVER (PARTITION BY location) AS n
  FROM ({MONTHLY_PANEL_SQL}))"""

SERIES_HOLDOUT_SPLIT_SQL = f"SELECT location, period, is_test FROM ({_SPLIT_SQL})"

_FEATURES = (("incident_count", "count_s"), ("lag1", "lag1_s"), ("lag2", "lag2_s"), ("lag3", "lag3_s"),
             ("trend_index", "trend_s"), ("month_sin", "sin_s"), ("month_cos", "cos_s"))


def _scaled_sql(f: str) -> str:
    lo = f"min(CASE WHEN NOT is_test THEN CAST({f} AS DOUBLE) END) OVER (PARTITION BY location)"
    hi = f"max(CASE WHEN NOT is_test THEN CAST({f} AS DOUBLE) END) OVER (PARTITION BY location)"
    return f"(CAST({f} AS DOUBLE) - {lo}) / CASE WHEN {hi} = {lo} THEN 1.0 ELSE {hi} - {lo} END"


_SCALED_SQL = f"""SELECT location, period, is_test, incident_count,
  min(CASE WHEN NOT is_test THEN CAST(incident_count AS DOUBLE) END) OVER (PARTITION BY location) AS lo,
  max(CASE WHEN NOT is_test THEN CAST(incident_count AS DOUBLE) END) OVER (PARTITION BY location) AS hi,
  {', '.join(f'{_scaled_sql(f)} AS {s}' for f, s in _FEATURES)}
FROM ({_SPLIT_SQL})"""

SERIES_MINMAX_SCALING_SQL = f"SELECT location, period, is_test, {', '.join(s for _, s in _FEATURES)} FROM ({_SCALED_SQL})"

MINMAX_INVERSE_SQL = f"""
SELECT location, period, count_s, count_s * CASE WHEN hi = lo THEN 1.0 ELSE hi - lo END + lo AS restored
FROM ({_SCALED_SQL}) WHERE count_s IS NOT NULL"""

FORECAST_TRAINING_SEQUENCES_SQL = f"""
SELECT location, target_period, features, target FROM (
  SELECT location, period AS target_period, CAST(incident_count AS DOUBLE) AS target,
    flatten(list([CAST(incident_count AS DOUBLE), lag1, lag2, lag3, trend_index, month_sin, month_cos])
      OVER (PARTITION BY location ORDER BY period ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)) AS features,
    count(*) OVER (PARTITION BY location ORDER BY period ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS k
  FROM ({MONTHLY_PANEL_SQL})) WHERE k = 3"""

SEQUENCE_FEATURE_MEANS_SQL = f"""
SELECT location, target_period, count_m, lag1_m, lag2_m, lag3_m, trend_m, sin_m, cos_m FROM (
  SELECT location, period AS target_period, is_test,
    count(*) OVER w AS k, {', '.join(f'avg({s}) OVER w AS {s[:-2]}_m' for _, s in _FEATURES)}
  FROM ({_SCALED_SQL}) WINDOW w AS (PARTITION BY location ORDER BY period ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
WHERE k = 3 AND NOT is_test"""

FUTURE_FORECAST_PERIODS_SQL = f"""
SELECT location, CAST(step AS INTEGER) AS step, CAST(last_period + to_months(CAST(step AS INTEGER)) AS DATE) AS period,
  strftime(CAST(last_period + to_months(CAST(step AS INTEGER)) AS DATE), '%b %Y') AS label
FROM (SELECT location, max(period) AS last_period FROM ({MONTHLY_PANEL_SQL}) GROUP BY 1), range(1, 4) r(step)"""


def location_forecast_summary(spark: SparkSession, data_dir: str, window: int = WINDOW, horizon: int = HORIZON) -> DataFrame:
    """Mean forecast, first peak month and trend of every location's
    forecast from its fitted model."""
    return forecast.forecast_summary(location_forecasts(spark, data_dir, window, horizon))
