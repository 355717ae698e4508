"""Incident-domain classifier jobs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.operators import boosting, classify, forest
from incidentlens.sources.incidents import read_incidents
from incidentlens.storage import cut_lineage, new_run_dir, write_once

SPLIT_CONTENT = ("report_id", "description_code", "weapon_code", "age", "gender_code", "city_code")


def classifier_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = classify.feature_matrix(read_incidents(spark, data_dir))
    return rows


def split_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    rows, dictionary = classify.feature_matrix(read_incidents(spark, data_dir))
    # The split counts, orders and marks them.
    rows = write_once(rows, "classifier_features")
    return classify.stratified_split(rows, SPLIT_CONTENT, seed=seed), dictionary


def stratified_holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    split, _ = split_rows(spark, data_dir, seed)
    return split.select("report_id", "label", "is_test")


def incident_domain_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fit the forest on the training four fifths, save it with its
    dictionaries, and report on the held-out fifth."""
    split, dictionary = split_rows(spark, data_dir, seed)
    out = new_run_dir(spark, "incident_domain_classifier")
    split.write.mode("overwrite").parquet(posixpath.join(out, "split"))
    split = spark.read.parquet(posixpath.join(out, "split"))
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    model = classify.fit_forest(train, seed=seed)
    forest.save(model, spark, posixpath.join(out, "model"))
    dictionary.write.mode("overwrite").parquet(posixpath.join(out, "dictionaries"))
    scored = cut_lineage(classify.predict(model, test).select("label", "prediction"))
    names = dictionary.where(F.col("column_name") == "crime_domain").select(F.col("code"), F.col("value"))
    named = (
        scored.join(names.withColumnRenamed("code", "label").withColumnRenamed("value", "label_name"), "label", "left")
        .join(names.withColumnRenamed("code", "prediction").withColumnRenamed("value", "prediction_name"), "prediction", "left")
    )
    report = classify.classification_report(named, "label_name", "prediction_name")
    acc = classify.accuracy(scored).first()["accuracy"]
    return report.withColumn("accuracy", F.lit(acc).cast("double"))


def _most_probable(scored: DataFrame) -> DataFrame:
    """Add the ``prediction`` with the highest probability, the first one of equals."""
    return scored.withColumn("prediction", (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast("int"))


def boosted_domain_classifier(spark: SparkSession, data_dir: str, seed: int = 42, rounds: int = boosting.ROUNDS) -> DataFrame:
    """Fit boosted trees on the training four fifths, save them with their
    dictionaries, and report on the held-out fifth."""
    split, dictionary = split_rows(spark, data_dir, seed)
    out = new_run_dir(spark, "boosted_domain_classifier")
    for name, table in (("split", split), ("dictionaries", dictionary)):
        table.write.parquet(posixpath.join(out, name))
    split, dictionary = (spark.read.parquet(posixpath.join(out, name)) for name in ("split", "dictionaries"))
    domains = dictionary.where("column_name = 'crime_domain'").select("code", "value")
    classes = max(domains.count(), 1)
    model = boosting.fit_boosted(split.where("not is_test"), classify.UNORDERED, classify.ORDERED, classes, rounds=rounds)
    boosting.save_boosted(model, spark, posixpath.join(out, "model"))
    scored = cut_lineage(_most_probable(boosting.predict_boosted(model, split.where("is_test"), ["label"])))
    quality = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")), F.avg(-F.log(F.get("probabilities", F.col("label"))))).first()
    named = (
        scored.join(domains.toDF("label", "label_name"), "label").join(domains.toDF("prediction", "prediction_name"), "prediction")
    )
    report = classify.classification_report(named, "label_name", "prediction_name")
    return report.select("*", F.lit(quality[0]).cast("double").alias("accuracy"), F.lit(quality[1]).cast("double").alias("log_loss"))


def suspect_domain_labels(spark: SparkSession, data_dir: str, folds: int = 3, rounds: int = 40) -> DataFrame:
    """Records whose domain contradicts what the others teach.

    Each record is judged by a model fitted without its fold, so that a wrong domain
    can't confirm itself.  The models of all folds are fitted in the same passes.
    """
    rows, dictionary = classify.labelled_once(read_incidents(spark, data_dir))
    rows = cut_lineage(rows.withColumn("fold", F.pmod(F.xxhash64("report_id"), F.lit(folds)).cast("int")))
    domains = cut_lineage(dictionary.where("column_name = 'crime_domain'").select("code", "value"))
    model = boosting.fit_boosted(rows, classify.UNORDERED, classify.ORDERED, max(domains.count(), 1), fold="fold", folds=folds, rounds=rounds)
    scored = _most_probable(boosting.predict_boosted(model, rows, ["report_id", "label"], "fold"))
    return (
        scored.join(domains.toDF("label", "crime_domain"), "label").join(domains.toDF("prediction", "predicted_domain"), "prediction")
        .select("report_id", "crime_domain", "predicted_domain", F.get("probabilities", F.col("label")).alias("own_probability"), (F.col("label") != F.col("prediction")).alias("suspect"))
    )


def missing_domain_prediction(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Predict the domain of records that lack one, from all that have one.  The
    model and its dictionaries are saved."""
    incidents = read_incidents(spark, data_dir)
    rows, dictionary = classify.feature_matrix(incidents)
    out = new_run_dir(spark, "missing_domain_prediction")
    rows.write.parquet(posixpath.join(out, "training"))
    dictionary.write.parquet(posixpath.join(out, "dictionaries"))
    rows, dictionary = (spark.read.parquet(posixpath.join(out, name)) for name in ("training", "dictionaries"))
    wanted = classify.unlabelled_matrix(incidents, dictionary)
    if rows.isEmpty():
        return wanted.select("report_id", F.lit(None).cast("string").alias("predicted_domain"))
    model = classify.fit_forest(rows, seed=seed)
    forest.save(model, spark, posixpath.join(out, "model"))
    domains = dictionary.where("column_name = 'crime_domain'").select(F.col("code").alias("prediction"), F.col("value").alias("predicted_domain"))
    return classify.predict(model, wanted).join(domains, "prediction").select("report_id", "predicted_domain")
