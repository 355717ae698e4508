"""Attribution jobs for the per-location forecasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.operators import explain, sequences
from incidentlens.plans.forecast_jobs import WINDOW, fit_models
from incidentlens.plans.panel_jobs import incidents_panel
from incidentlens.storage import cut_lineage


def training_summaries(panel: DataFrame, window: int = WINDOW) -> DataFrame:
    """Feature means of every training sequence of each eligible location, the
    NULL location included."""
    eligible = sequences.eligibility(panel, window).where("eligible").select(F.col("location").alias("eligible_location"))
    means = sequences.training_sequence_means(sequences.scaled_panel(panel), window)
    return means.join(eligible, F.col("location").eqNullSafe(F.col("eligible_location")), "left_semi")


def sequence_attributions(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    """Shapley value of each feature for every training sequence."""
    panel = cut_lineage(incidents_panel(spark, data_dir))
    models, _ = fit_models(spark, panel, window, "feature_attribution")
    return explain.attribute(training_summaries(panel, window), models, explain.booster_scorer(window))


def feature_attribution(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    """Mean absolute Shapley value of each feature of each location's fitted
    forecaster over its explained sequences, ranked."""
    return explain.importance_ranking(sequence_attributions(spark, data_dir, window))
