"""Series preparation for the per-location forecaster, all in Spark.

Per location, panel rows ordered by period are split into training rows and
a holdout of the last max(floor(0.2·n), 6) rows, scaled by the training
minimum and maximum, and windowed into sequences of the previous k rows.
Every step is a window over one location's series, so the work spreads over
locations and a location's rows never exceed its number of periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The forecaster's features, in order.
FEATURES = ("incident_count", "lag1", "lag2", "lag3", "trend_index", "month_sin", "month_cos")
SCALED_NAMES = ("count_s", "lag1_s", "lag2_s", "lag3_s", "trend_s", "sin_s", "cos_s")
MEAN_NAMES = ("count_m", "lag1_m", "lag2_m", "lag3_m", "trend_m", "sin_m", "cos_m")
MIN_EXTRA_ROWS = 7
HOLDOUT_SHARE = 0.2
MIN_HOLDOUT = 6


def _series(keys=("location",)) -> Window:
    return Window.partitionBy(*keys).orderBy("period")


def _whole(keys=("location",)) -> Window:
    return Window.partitionBy(*keys)


def eligibility(panel: DataFrame, window: int = 3) -> DataFrame:
    """location, n, eligible (n ≥ window + 7), status ok or too_short."""
    counts = panel.groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    ok = F.col("n") >= F.lit(window + MIN_EXTRA_ROWS)
    return counts.select("location", "n", ok.alias("eligible"), F.when(ok, "ok").otherwise("too_short").alias("status"))


def holdout_size(n: Column) -> Column:
    return F.greatest(F.floor(n * F.lit(HOLDOUT_SHARE)).cast("long"), F.lit(MIN_HOLDOUT).cast("long"))


def with_split(panel: DataFrame, keys=("location",)) -> DataFrame:
    """Add pos (1..n), n and is_test: the last max(floor(0.2n), 6) rows."""
    n = F.count(F.lit(1)).over(_whole(keys))
    pos = F.row_number().over(_series(keys))
    out = panel.select("*", pos.alias("pos"), n.alias("n"))
    return out.withColumn("is_test", F.col("pos") > F.col("n") - holdout_size(F.col("n")))


def with_scaling(split: DataFrame, keys=("location",)) -> DataFrame:
    """Add lo_f, hi_f per feature (training rows only) and the scaled
    features; a zero range divides by 1.  No training rows gives NULL."""
    w = _whole(keys)
    cols = []
    for f, s in zip(FEATURES, SCALED_NAMES):
        train_v = F.when(~F.col("is_test"), F.col(f).cast("double"))
        lo = F.min(train_v).over(w)
        hi = F.max(train_v).over(w)
        cols += [lo.alias(f"lo_{f}"), hi.alias(f"hi_{f}")]
    staged = split.select("*", *cols)
    scaled = []
    for f, s in zip(FEATURES, SCALED_NAMES):
        lo, hi, v = F.col(f"lo_{f}"), F.col(f"hi_{f}"), F.col(f).cast("double")
        rng = F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)
        scaled.append(((v - lo) / rng).alias(s))
    return staged.select("*", *scaled)


def scaled_panel(panel: DataFrame, keys=("location",)) -> DataFrame:
    return with_scaling(with_split(panel, keys), keys)


def restore_counts(scaled: Column, lo: Column, hi: Column) -> Column:
    """Scaled counts back to count units: s·(hi − lo) + lo, range 1 if hi = lo."""
    rng = F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)
    return scaled * rng + lo


def _feature_row(names) -> Column:
    return F.array(*[F.col(c).cast("double") for c in names])


def raw_sequences(panel: DataFrame, window: int = 3) -> DataFrame:
    """location, target_period, features (7·k unscaled values of the k
    previous rows, oldest first), target; n − k rows per location."""
    frame = _series().rowsBetween(-window, -1)
    hist = F.collect_list(_feature_row(FEATURES)).over(frame)
    rows = panel.select("location", F.col("period").alias("target_period"), hist.alias("h"), F.col("incident_count").cast("double").alias("target"))
    return rows.where(F.size("h") == window).select("location", "target_period", F.flatten("h").alias("features"), "target")


def model_inputs(scaled: DataFrame, max_window: int, keys=("location",)) -> DataFrame:
    """Per scaled panel row: hist (up to ``max_window`` previous scaled rows,
    oldest first) and tail (the row itself and the rows before it, for the
    forecast seed at the last row)."""
    row = _feature_row(SCALED_NAMES)
    hist = F.collect_list(row).over(_series(keys).rowsBetween(-max_window, -1))
    tail = F.collect_list(row).over(_series(keys).rowsBetween(-(max_window - 1), 0))
    return scaled.select("*", hist.alias("hist"), tail.alias("tail"))


def last_k(arr: Column, k: Column | int) -> Column:
    """The last k elements of an array (all of them if shorter)."""
    k = F.lit(k) if isinstance(k, int) else k
    return F.slice(arr, F.greatest(F.size(arr) - k + 1, F.lit(1)), k)


def training_sequence_means(scaled: DataFrame, window: int = 3) -> DataFrame:
    """Mean of each scaled feature over the k input rows of every training
    sequence (target on the training side)."""
    frame = _series().rowsBetween(-window, -1)
    means = [F.avg(F.col(s)).over(frame).alias(m) for s, m in zip(SCALED_NAMES, MEAN_NAMES)]
    size = F.count(F.lit(1)).over(frame)
    rows = scaled.select("location", F.col("period").alias("target_period"), "is_test", size.alias("k"), *means)
    return rows.where((F.col("k") == window) & ~F.col("is_test")).select("location", "target_period", *MEAN_NAMES)
