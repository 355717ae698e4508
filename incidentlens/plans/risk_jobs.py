"""Risk regressor jobs: fit once per panel fingerprint, score scenarios."""

from __future__ import annotations

import posixpath

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.operators import risk
from incidentlens.operators.panel import PANEL_COLUMNS
from incidentlens.operators.profile import fingerprint
from incidentlens.plans.panel_jobs import incidents_panel
from incidentlens.sources.tables import table_path
from incidentlens.storage import cut_lineage, new_model_dir, saved_model_dir

#: Written last into the folder of a saved model.
COMPLETE = "_COMPLETE"


def fitted_risk_model(spark: SparkSession, panel: DataFrame) -> tuple[RandomForestRegressionModel, DataFrame, str, bool]:
    """The risk model for this panel: loaded when a model was saved for the
    same panel fingerprint, else fitted and saved with its location
    dictionary and fingerprint.  Returns (model, dictionary, folder, reused)."""
    key = fingerprint(panel.select(*PANEL_COLUMNS)).first()["fingerprint"]
    folder = saved_model_dir(spark, "risk_regressor", key, COMPLETE)
    if folder:
        model = RandomForestRegressionModel.load(posixpath.join(folder, "model"))
        return model, spark.read.parquet(posixpath.join(folder, "dictionary")), folder, True
    train, dictionary = risk.training_rows(panel)
    model = risk.fit(train)
    folder = new_model_dir(spark, "risk_regressor", key)
    model.write().save(posixpath.join(folder, "model"))
    dictionary.write.parquet(posixpath.join(folder, "dictionary"))
    spark.createDataFrame([(key,)], "fingerprint string").write.parquet(posixpath.join(folder, COMPLETE))
    return model, spark.read.parquet(posixpath.join(folder, "dictionary")), folder, False


def risk_regressor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or reuse) the risk regressor; one row describing the model."""
    panel = cut_lineage(incidents_panel(spark, data_dir))
    model, dictionary, folder, reused = fitted_risk_model(spark, panel)
    importances = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(folder, reused, model.getNumTrees, model.totalNumNodes, *importances)],
        "model_path string, reused boolean, trees int, nodes int, importance_location double, importance_month double, importance_year double",
    )


def risk_regressor_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = cut_lineage(incidents_panel(spark, data_dir))
    model, dictionary, _, _ = fitted_risk_model(spark, panel)
    scenarios = spark.read.parquet(table_path(data_dir, "risk_scenarios"))
    return risk.score_scenarios(model, dictionary, scenarios)


def risk_scenario_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each what-if scenario gets its predicted count."""
    panel = cut_lineage(incidents_panel(spark, data_dir))
    model, dictionary, _, _ = fitted_risk_model(spark, panel)
    train, _ = risk.training_rows(panel)
    return risk.attribute_scenarios(model, dictionary, train, spark.read.parquet(table_path(data_dir, "risk_scenarios")))
