"""The panel-wide risk regressor: (location code, month, year) → count."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.bands import clamp_prediction, predicted_band
from incidentlens.operators.classify import bins_for, spread_for_fitting
from incidentlens.operators.encoding import build_dictionary, encode
from incidentlens.storage import cut_lineage

RISK_FEATURES = ("location_code", "month", "year")
EFFECTS = ("base", "location_effect", "month_effect", "year_effect", "predicted")


def training_rows(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Panel rows with a location, coded by sorted distinct name; and the
    (value, code) dictionary."""
    located = panel.where(F.col("location").isNotNull())
    dictionary = build_dictionary(located, ["location"])
    coded = encode(located.withColumn("location_code", F.col("location")), dictionary.withColumn("column_name", F.lit("location_code")), ["location_code"])
    return coded.select("location", "location_code", "month", "year", F.col("incident_count").cast("double").alias("label")), dictionary.select("value", "code")


def fit(train: DataFrame, num_trees: int = 200, max_depth: int = 14, seed: int = 42) -> RandomForestRegressionModel:
    """Random forest over all features at each split (bagging only).

    Held-out months were predicted no better with trees of 20 levels.
    """
    assembled = VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="features").transform(spread_for_fitting(train))
    rf = RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, seed=seed, featureSubsetStrategy="all", maxBins=bins_for(train, ["location_code", "month"]),
        maxMemoryInMB=1024, cacheNodeIds=True,
    )
    return rf.fit(assembled)


def score_scenarios(model, dictionary: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Predicted count and band per scenario; unknown locations and months
    outside 1..12 are 'invalid' with NULL predictions."""
    d = dictionary.select(F.col("value").alias("_loc"), F.col("code").alias("location_code"))
    coded = scenarios.join(d, scenarios["location"] == d["_loc"], "left").drop("_loc")
    valid = F.col("location_code").isNotNull() & F.col("month").between(1, 12) & F.col("year").isNotNull()
    ok = coded.where(valid)
    bad = coded.where(~valid)
    assembled = VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="features").transform(ok)
    scored = model.transform(assembled).select(
        "scenario_id", "location", "month", "year",
        clamp_prediction("prediction").alias("predicted"),
    )
    scored = scored.select(
        "*", F.bround("predicted", 0).cast("long").alias("predicted_rounded"), predicted_band("predicted").alias("band"), F.lit("ok").alias("status")
    )
    invalid = bad.select(
        "scenario_id", "location", "month", "year",
        F.lit(None).cast("double").alias("predicted"), F.lit(None).cast("long").alias("predicted_rounded"),
        F.lit(None).cast("string").alias("band"), F.lit("invalid").alias("status"),
    )
    return scored.unionByName(invalid)


def attribute_scenarios(model, dictionary: DataFrame, train: DataFrame, scenarios: DataFrame) -> DataFrame:
    """How far a scenario's location, month and year push its prediction from the average.

    The effects are exact Shapley values.  The payoff of some features is the mean output
    over all training rows, with the scenario's values in these features.  A forest only
    tells apart values between which training rows lie, so one table of its outputs over
    all locations, months and training years answers every payoff.
    """
    first, last, rows = train.agg(F.min("year"), F.max("year"), F.count("*")).first()
    year = F.greatest(F.least(F.col("year"), F.lit(last)), F.lit(first))
    valid = scenarios.join(dictionary.select(F.col("value").alias("location"), F.col("code").alias("location_code")), "location")
    valid = valid.where(F.col("month").between(1, 12) & F.col("year").isNotNull()).withColumn("seen_year", year)
    if not rows:
        return valid.select("scenario_id", "location", "month", "year", *[F.lit(None).cast("double").alias(c) for c in EFFECTS])
    grid = dictionary.select(F.col("code").alias("location_code"), F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    grid = grid.select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
    scored = model.transform(VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="features").transform(grid))
    outputs = cut_lineage(scored.select(*RISK_FEATURES, "prediction"))

    def payoff(*fixed: str) -> DataFrame:
        free = [f for f in RISK_FEATURES if f not in fixed]
        joined = outputs.join(train.groupBy(*free).agg(F.count("*").alias("n")), free) if free else outputs.withColumn("n", F.lit(rows))
        name = "_".join(f[0] for f in fixed) or "none"
        return joined.groupBy(*fixed).agg((F.sum(F.col("prediction") * F.col("n")) / rows).alias(name))

    place, month, when = RISK_FEATURES
    base = payoff().first()[0]
    out = valid.withColumnRenamed("year", "asked_year").withColumnRenamed("seen_year", "year")
    for fixed in ((place,), (month,), (when,), (place, month), (place, when), (month, when), RISK_FEATURES):
        out = out.join(payoff(*fixed), list(fixed))

    def effect(one: str, second: str, third: str) -> Column:
        pair = lambda a, b: F.col("_".join(sorted((a, b), key="lmy".index)))
        alone, whole = F.col(one) - F.lit(base), F.col("l_m_y") - pair(second, third)
        return (2 * alone + 2 * whole + pair(one, second) - F.col(second) + pair(one, third) - F.col(third)) / 6

    return out.select(
        "scenario_id", "location", "month", F.col("asked_year").alias("year"), F.lit(base).alias("base"), effect("l", "m", "y").alias("location_effect"),
        effect("m", "l", "y").alias("month_effect"), effect("y", "l", "m").alias("year_effect"), F.col("l_m_y").alias("predicted"),
    )
