"""Forecasts that add up, their ranges, similar series and scenario effects."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from incidentlens.operators import coherent, risk, similar
from incidentlens.plans import outlook_jobs, panel_jobs
from incidentlens.sources.incidents import read_incidents


def test_forecasts_of_cities_add_up_to_their_state(spark, medium_dir):
    rows = outlook_jobs.coherent_forecasts(spark, medium_dir).toPandas()
    counts = panel_jobs.incidents_panel(spark, medium_dir).toPandas()
    last = counts["period"].max()
    means = {}
    for name, series in counts[counts["location"].notna()].groupby("location"):
        first = series["period"].min()
        means[name] = series["incident_count"].sum() / ((last.year - first.year) * 12 + last.month - first.month + 1)
    assert rows["step"].nunique() == 3 and rows["level"].nunique() == 2
    for _, group in rows.groupby(["state", "step"]):
        cities, state = group[group["level"] == "city"], group[group["level"] == "state"].iloc[0]
        assert cities["forecast"].sum() == pytest.approx(state["forecast"])
        shares = (cities["forecast"] - cities["base"]) / cities["name"].map(means)
        assert np.allclose(shares, shares.iloc[0], atol=1e-9)


def test_series_start_with_their_first_month_and_need_a_state(spark):
    month = lambda n: dt.date(2023 + (n - 1) // 12, (n - 1) % 12 + 1, 1)
    counts = [("a", month(1), 5), ("a", month(4), 2), ("b", month(3), 1), ("b", month(12), 1), ("late", month(5), 9), ("lost", month(1), 1), (None, month(12), 4)]
    table = spark.createDataFrame(counts, "location string, period date, incident_count long")
    records = [("a", "S"), ("a", "S"), ("a", "R"), ("b", "T"), ("b", "S"), ("late", "S"), ("lost", None)]
    states = coherent.home_states(spark.createDataFrame(records, "city string, state_ut string"))
    series, dropped = coherent.city_and_state_series(table, states)
    assert {(r["location"], r["reason"]) for r in dropped.collect()} == {("late", "too few months"), ("lost", "no state")}
    totals = {(r["level"], r["name"]): (r["n"], r["total"]) for r in series.groupBy("level", "name").agg(F.count("*").alias("n"), F.sum("incident_count").alias("total")).collect()}
    assert totals == {("city", "a"): (12, 7), ("city", "b"): (10, 2), ("state", "S"): (12, 9)}


def test_ranges_hold_later_counts(spark, medium_dir, tmp_path):
    """Forecast from a table that ends three months earlier, then look at what came."""
    incidents = read_incidents(spark, medium_dir)
    occurred = panel_jobs.parse_with_formats("date_of_occurrence")
    incidents.where(occurred < "2024-10-01").write.parquet(f"{tmp_path}/incident_reports.parquet")
    found = outlook_jobs.forecast_ranges(spark, str(tmp_path)).cache()
    assert found.where("lower > forecast or forecast > upper").count() == 0
    later = panel_jobs.monthly_counts(incidents).join(found, ["location", "period"])
    held, share = later.agg(F.count("*"), F.avg(F.col("incident_count").between(F.col("lower"), F.col("upper")).cast("double"))).first()
    assert held >= 100 and 0.7 <= share <= 0.99


def plain_distance(a, b, shift):
    best = {}
    for i, j in itertools.product(range(len(a)), repeat=2):
        if abs(i - j) <= shift:
            before = [best[p] for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if p in best]
            best[i, j] = abs(a[i] - b[j]) + (min(before) if before else 0)
    return best[len(a) - 1, len(a) - 1]


@pytest.mark.parametrize("block", [1000, 7])
def test_similar_series_equal_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_SERIES", block)
    rng = random.Random(9)
    rows = [(f"s{i:02}", [float(rng.randrange(6)) for _ in range(12)]) for i in range(30)]
    rows += [("t1", rows[3][1]), ("t0", rows[3][1]), ("far", [100.0] * 12)]
    found = {}
    for r in similar.similar_series(spark.createDataFrame(rows, "location string, `values` array<double>")).collect():
        found.setdefault(r["location"], {})[r["rank"]] = (r["distance"], r["similar_location"])
    for name, one in rows:
        want = sorted((plain_distance(one, other, similar.SHIFT), n) for n, other in rows if n != name)[:3]
        assert [found[name][k] for k in (1, 2, 3)] == want
    two = similar.similar_series(spark.createDataFrame(rows[:2], "location string, `values` array<double>")).collect()
    assert sorted((r["location"], r["rank"], r["similar_location"]) for r in two) == [("s00", 1, "s01"), ("s01", 1, "s00")]


def test_scenario_effects_equal_the_definition(spark):
    rng = random.Random(3)
    rows = [(place, y, m, 10 * i + m + rng.randrange(5)) for i, place in enumerate("abc") for y in (2022, 2023) for m in range(1, 13) if rng.random() < 0.8]
    panel = spark.createDataFrame(rows, "location string, year int, month int, incident_count long")
    train, dictionary = risk.training_rows(panel)
    model = risk.fit(train, num_trees=5, max_depth=6)
    asked = [(1, "a", 3, 2022), (2, "c", 12, 2040), (3, "b", 1, 1990), (4, "b", 13, 2022), (5, "none", 1, 2022), (6, None, 1, 2022)]
    found = risk.attribute_scenarios(model, dictionary, train, spark.createDataFrame(asked, "scenario_id long, location string, month int, year int")).collect()
    assert {r["scenario_id"] for r in found} == {1, 2, 3}
    codes = {r["value"]: r["code"] for r in dictionary.collect()}
    seen = [(codes[p], m, y) for p, y, m, _ in rows]
    from pyspark.ml.linalg import Vectors

    known = {}

    def output(x):
        if x not in known:
            known[x] = model.predict(Vectors.dense(x))
        return known[x]

    for r in found:
        own = (codes[r["location"]], r["month"], r["year"])
        payoff = lambda s: np.mean([output(tuple(own[i] if i in s else row[i] for i in range(3))) for row in seen])
        for i, effect in enumerate(("location_effect", "month_effect", "year_effect")):
            a, b = (k for k in range(3) if k != i)
            gain = lambda s: payoff({*s, i}) - payoff(s)
            assert r[effect] == pytest.approx((2 * gain(set()) + gain({a}) + gain({b}) + 2 * gain({a, b})) / 6)
        assert r["base"] == pytest.approx(payoff(set())) and r["predicted"] == pytest.approx(output(own))
