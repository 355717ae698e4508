"""Per-location boosted-tree forecasters, fitted side by side.

Spark splits, scales and windows every series (``sequences``); one grouped
pandas call per (location, window) then fits a booster on that series'
training sequences, predicts its holdout one step ahead from true history,
and returns one model row.  A group holds one row per period of one
location, so its size is bounded by the length of the series, never by the
number of incidents behind it.  Forecasting rolls each model forward in a
``mapInPandas`` pass over the model table.

Recursion freezes lags, trend and season: each step copies the latest row,
replaces only its count by the prediction and slides the window.  Forecasts
use the model fitted without the holdout and are not clamped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.operators import booster
from incidentlens.shipping import ship_package
from incidentlens.operators.sequences import FEATURES, last_k, model_inputs, scaled_panel

N_FEATURES = len(FEATURES)

MODEL_SCHEMA = (
    "location string, window int, n long, train_sequences int, last_period date, "
    "lo_count double, hi_count double, scaler_lo array<double>, scaler_hi array<double>, seed array<double>, "
    "backtest_period array<date>, backtest_actual array<double>, backtest_pred array<double>, "
    + booster.FOREST_SCHEMA
)

FORECAST_SCHEMA = "location string, window int, step int, forecast double"


def forecast_inputs(panel: DataFrame, windows: DataFrame | int, min_extra_rows: int = 7) -> DataFrame:
    """Rows for the grouped fit: per eligible (location, window) and panel
    row, its scaled input window ``x``, scaled target, actual count, side of
    the split and, at the last row, the forecast ``seed``.

    ``windows`` is one window length for all locations, or a DataFrame of
    (location, window) pairs.
    """
    if isinstance(windows, int):
        max_window = windows
    else:
        wanted = windows.select("location").distinct()
        panel = panel.join(wanted, "location", "left_semi")
        max_window = windows.agg(F.max("window")).first()[0] or 1
    staged = model_inputs(scaled_panel(panel), int(max_window))
    if isinstance(windows, int):
        staged = staged.withColumn("window", F.lit(windows))
    else:
        staged = staged.join(windows.select("location", F.col("window").cast("int")), "location")
    staged = staged.where(F.col("n") >= F.col("window") + F.lit(min_extra_rows))
    k = F.col("window")
    return staged.select(
        "location", "window", "period", "pos", "n", "is_test",
        F.col("count_s").alias("target_s"),
        F.col("incident_count").cast("double").alias("actual"),
        F.when(F.size("hist") >= k, F.flatten(last_k(F.col("hist"), k))).alias("x"),
        F.when(F.col("pos") == F.col("n"), F.flatten(last_k(F.col("tail"), k))).alias("seed"),
        F.array(*[F.col(f"lo_{f}") for f in FEATURES]).alias("scaler_lo"),
        F.array(*[F.col(f"hi_{f}") for f in FEATURES]).alias("scaler_hi"),
    )


def restore(v: np.ndarray, lo: float, hi: float) -> np.ndarray:
    """Scaled counts in count units."""
    return v * ((hi - lo) if hi != lo else 1.0) + lo


def _fit_one(pdf: pd.DataFrame, n_trees: int, max_depth: int, learning_rate: float) -> pd.DataFrame:
    pdf = pdf.sort_values("pos")
    has_x = pdf["x"].notna()
    train = pdf[has_x & ~pdf["is_test"]]
    test = pdf[has_x & pdf["is_test"]]
    lo_s, hi_s = list(pdf["scaler_lo"].iloc[0]), list(pdf["scaler_hi"].iloc[0])
    lo, hi = float(lo_s[0]), float(hi_s[0])
    X = np.stack(train["x"].to_numpy()) if len(train) else np.zeros((0, 1))
    forest = booster.fit(X, train["target_s"].to_numpy(np.float64), n_trees, max_depth, learning_rate)
    if len(test):
        pred = restore(booster.predict(forest, np.stack(test["x"].to_numpy())), lo, hi)
    else:
        pred = np.zeros(0)
    last = pdf.iloc[-1]
    rec = {
        "location": last["location"],
        "window": int(last["window"]),
        "n": int(last["n"]),
        "train_sequences": int(len(train)),
        "last_period": last["period"],
        "lo_count": lo,
        "hi_count": hi,
        "scaler_lo": lo_s,
        "scaler_hi": hi_s,
        "seed": list(last["seed"]),
        "backtest_period": list(test["period"]),
        "backtest_actual": test["actual"].astype(float).tolist(),
        "backtest_pred": pred.astype(float).tolist(),
    }
    rec.update(booster.to_record(forest))
    return pd.DataFrame([rec])


def fit_forecasters(inputs: DataFrame, n_trees: int = 100, max_depth: int = 6, learning_rate: float = 0.1) -> DataFrame:
    """One model row per (location, window) of ``forecast_inputs``."""

    ship_package(inputs.sparkSession)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_one(pdf, n_trees, max_depth, learning_rate)

    # An explicit partition count keeps adaptive execution from folding the
    # small series tables into one task; the grouping reuses this layout.
    parts = int(inputs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = inputs.repartition(parts, "location", "window")
    return spread.groupBy("location", "window").applyInPandas(fit_group, MODEL_SCHEMA)


def future_counts(forest: booster.Forest, recent: np.ndarray, horizon: int) -> np.ndarray:
    """Scaled counts of the next ``horizon`` periods after the rows ``recent``.

    The table of rows is made once, its last row repeated for every period to
    come; only the count column of those rows is then filled in.
    """
    rows = np.concatenate([recent, np.broadcast_to(recent[-1], (horizon, recent.shape[1]))])
    for ahead in range(len(recent), len(rows)):
        rows[ahead, 0] = booster.predict(forest, rows[ahead - len(recent):ahead].reshape(1, -1))[0]
    return rows[len(recent):, 0]


def _future(model: dict) -> pd.DataFrame:
    recent = np.array(model["seed"], dtype=np.float64).reshape(-1, N_FEATURES)
    counts = future_counts(booster.from_record(model), recent, int(model["_h"]))
    return pd.DataFrame({
        "location": model["location"], "window": model["window"], "step": np.arange(1, len(counts) + 1),
        "forecast": restore(counts, model["lo_count"], model["hi_count"]),
    })


def roll_forward(models: DataFrame, horizon: int | str = 3) -> DataFrame:
    """(location, window, step, forecast) for steps 1..horizon per model.

    ``horizon`` is a number or the name of a column of ``models``.
    """
    cols = ["location", "window", "seed", "lo_count", "hi_count", "base", "tree_start", "feature", "threshold", "left", "right", "value"]
    if isinstance(horizon, str):
        src = models.select(*cols, F.col(horizon).cast("int").alias("_h"))
    else:
        src = models.select(*cols, F.lit(int(horizon)).alias("_h"))

    ship_package(models.sparkSession)

    def roll(batches):
        for models_here in batches:
            yield pd.concat([_future(m) for m in models_here.to_dict("records")] or [pd.DataFrame(columns=["location", "window", "step", "forecast"])])

    return src.mapInPandas(roll, FORECAST_SCHEMA)


def backtest_rows(models: DataFrame) -> DataFrame:
    """location, window, period, actual, predicted from the model table."""
    z = F.arrays_zip(F.col("backtest_period").alias("period"), F.col("backtest_actual").alias("actual"), F.col("backtest_pred").alias("predicted"))
    return models.select("location", "window", F.inline(z))


def error_metrics(backtest: DataFrame, keys=("location",)) -> DataFrame:
    """holdout_rows, rmse, mae, mape and accuracy = 100 − mape per key."""
    e = F.col("actual") - F.col("predicted")
    mape = F.lit(100.0) * F.avg(F.abs(e / (F.col("actual") + F.lit(1e-6))))
    return backtest.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        mape.alias("mape"),
    ).withColumn("accuracy", F.lit(100.0) - F.col("mape"))


def dated_forecasts(forecasts: DataFrame, models: DataFrame, step_months: int = 1) -> DataFrame:
    """Add period = last period + step·step_months months."""
    last = models.select("location", "window", "last_period")
    joined = forecasts.join(last, [forecasts["location"].eqNullSafe(last["location"]), forecasts["window"] == last["window"]])
    return joined.select(
        forecasts["location"], forecasts["window"], "step",
        F.add_months("last_period", F.col("step") * F.lit(step_months)).alias("period"),
        "forecast",
    )


def forecast_summary(forecasts: DataFrame, keys=("location",)) -> DataFrame:
    """Per key: mean forecast, the first step holding the largest value and
    its month label, and trend: 'increasing' when the last step exceeds the
    first, else 'decreasing'."""
    from incidentlens.functions.dates import month_label

    peak = F.max_by(F.struct("step", "period"), F.struct(F.col("forecast"), -F.col("step")))
    agg = forecasts.groupBy(*keys).agg(
        F.avg("forecast").alias("mean_forecast"),
        peak.alias("peak"),
        F.min_by("forecast", "step").alias("first"),
        F.max_by("forecast", "step").alias("last"),
    )
    return agg.select(
        *keys, "mean_forecast",
        F.col("peak.step").cast("int").alias("peak_step"),
        month_label(F.col("peak.period")).alias("peak_label"),
        F.when(F.col("last") > F.col("first"), "increasing").otherwise("decreasing").alias("trend"),
    )
