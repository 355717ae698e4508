"""Save every fitted model with its encoders and scalers, load it back, and
check that the loaded model predicts what the saved one did."""

from __future__ import annotations

import posixpath

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.operators import classify, forecast, forest, risk
from incidentlens.plans.classify_jobs import split_rows
from incidentlens.plans.forecast_jobs import WINDOW, fit_models
from incidentlens.plans.panel_jobs import incidents_panel
from incidentlens.storage import cut_lineage, new_run_dir


def _max_abs_diff(a: DataFrame, b: DataFrame, keys, col: str) -> float:
    joined = a.select(*keys, F.col(col).alias("_a")).join(b.select(*keys, F.col(col).alias("_b")), list(keys))
    v = joined.agg(F.max(F.abs(F.col("_a") - F.col("_b")))).first()[0]
    return 0.0 if v is None else float(v)


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored model: where it lives, what it holds, and the
    largest prediction difference after reloading (0 when faithful)."""
    out = new_run_dir(spark, "model_store")
    panel = cut_lineage(incidents_panel(spark, data_dir))
    rows = []

    models, _ = fit_models(spark, panel, WINDOW, "model_store")
    fpath = posixpath.join(out, "forecasters")
    models.write.mode("overwrite").parquet(fpath)
    reloaded = spark.read.parquet(fpath)
    before = forecast.roll_forward(models, 1)
    after = forecast.roll_forward(reloaded, 1)
    rows.append(("forecasters", fpath, reloaded.count(), _max_abs_diff(before, after, ["location", "window", "step"], "forecast")))

    train, dictionary = risk.training_rows(panel)
    rmodel = risk.fit(train)
    rpath = posixpath.join(out, "risk_regressor")
    rmodel.write().overwrite().save(posixpath.join(rpath, "model"))
    dictionary.write.mode("overwrite").parquet(posixpath.join(rpath, "dictionary"))
    rloaded = RandomForestRegressionModel.load(posixpath.join(rpath, "model"))
    feats = train.withColumn("row", F.monotonically_increasing_id())
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=list(risk.RISK_FEATURES), outputCol="features").transform(feats).cache()
    rows.append(("risk_regressor", rpath, rloaded.getNumTrees, _max_abs_diff(rmodel.transform(assembled), rloaded.transform(assembled), ["row"], "prediction")))
    assembled.unpersist()

    split, cdict = split_rows(spark, data_dir)
    cpath = posixpath.join(out, "classifier")
    for name, table in (("split", split), ("dictionaries", cdict)):
        table.write.parquet(posixpath.join(cpath, name))
    split = spark.read.parquet(posixpath.join(cpath, "split"))
    cmodel = classify.fit_forest(split.where("not is_test"))
    forest.save(cmodel, spark, posixpath.join(cpath, "model"))
    cloaded = forest.load(spark, posixpath.join(cpath, "model"))
    # Equal rows get equal predictions.
    test = cut_lineage(split.where("is_test").select(*classify.FEATURE_COLUMNS).distinct())
    rows.append(("classifier", cpath, len(cloaded.shares), _max_abs_diff(classify.predict(cmodel, test), classify.predict(cloaded, test), classify.FEATURE_COLUMNS, "prediction")))
    return spark.createDataFrame(rows, "model string, path string, size bigint, reload_max_abs_diff double")
