"""Forecasts of places and of the states they lie in that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Months that a forecaster needs.
LEAST_MONTHS = 10


def home_states(incidents: DataFrame) -> DataFrame:
    """``(location, state)``: the state most often recorded with each city; of equals the
    first by name."""
    counts = incidents.where("city is not null and state_ut is not null").groupBy("city", "state_ut").agg(F.count("*").alias("n"))
    best = counts.groupBy("city").agg(F.min(F.struct(-F.col("n"), F.col("state_ut").alias("state"))).alias("best"))
    return best.select(F.col("city").alias("location"), F.col("best.state").alias("state"))


def filled_months(counts: DataFrame) -> DataFrame:
    """Every month from a location's first to the table's last; those without a row count 0."""
    last = counts.agg(F.max("period")).first()[0]
    months = F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("interval 1 month")))
    spans = counts.where("location is not null").groupBy("location").agg(F.min("period").alias("first")).select("location", months.alias("period"))
    return spans.join(counts, ["location", "period"], "left").fillna(0, ["incident_count"])


def city_and_state_series(counts: DataFrame, states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Monthly series of all cities and states, ``(level, name, state, period,
    incident_count)``, and the cities left out with the reason.

    A state's series is the sum of its cities' series.
    """
    months = filled_months(counts).join(states, "location", "left").withColumn("months", F.count("*").over(Window.partitionBy("location")))
    reason = F.when(F.col("state").isNull(), "no state").when(F.col("months") < LEAST_MONTHS, "too few months")
    judged = months.withColumn("reason", reason)
    cities = judged.where("reason is null").select(F.lit("city").alias("level"), F.col("location").alias("name"), "state", "period", "incident_count")
    whole = cities.groupBy("state", "period").agg(F.sum("incident_count").alias("incident_count"))
    both = cities.unionByName(whole.select(F.lit("state").alias("level"), F.col("state").alias("name"), "state", "period", "incident_count"))
    return both, judged.where("reason is not null").select("location", "months", "reason").distinct()


def add_up(bases: DataFrame, at: str, base: str = "base", out: str = "forecast") -> DataFrame:
    """Change the bases of one state and one ``at`` so that its cities sum to the state.

    The sum of squared changes, each divided by the series' ``mean``, is least when the
    gap is shared out in proportion to the means, the state moving towards its cities.
    """
    together = Window.partitionBy("state", at)
    is_state = F.col("level") == "state"
    gap = F.sum(F.when(is_state, F.col(base)).otherwise(-F.col(base))).over(together)
    change = gap * F.col("mean") / F.sum("mean").over(together)
    return bases.withColumn(out, F.col(base) + F.when(is_state, -change).otherwise(change))
