"""Whole model jobs: what they return and the tables they write beside it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from incidentlens.operators.panel import PANEL_COLUMNS
from incidentlens.plans import forecast_jobs, geo_jobs, panel_jobs, profile_jobs, risk_jobs
from incidentlens.sources.tables import read_table
from tests.conftest import duck


def test_risk_scenarios_are_scored_by_a_model_that_is_kept(spark, small_dir):
    scored = risk_jobs.risk_regressor_scoring(spark, small_dir).cache()
    asked = read_table(spark, small_dir, "risk_scenarios")
    assert scored.count() == asked.count() == scored.join(asked, "scenario_id").count()
    known = {r[0] for r in duck(small_dir).execute(f"SELECT DISTINCT location FROM ({panel_jobs.MONTHLY_PANEL_SQL}) WHERE location IS NOT NULL").fetchall()}
    valid = F.coalesce(F.col("location").isin(*known) & F.col("month").between(1, 12) & F.col("year").isNotNull(), F.lit(False))
    assert scored.where((F.col("status") == "ok") != valid).count() == 0
    assert scored.where(F.col("predicted").isNull() == valid).count() == 0
    assert risk_jobs.risk_regressor_fit(spark, small_dir).first()["reused"]


def test_runs_that_fit_the_same_risk_model_keep_apart(spark, monkeypatch):
    """A model that another run saves meanwhile is neither in the way nor replaced."""
    rows = [("a" if n % 2 else "b", dt.date(2020 + n // 12, n % 12 + 1, 1), 2020 + n // 12, n % 12 + 1, n) for n in range(24)]
    panel = spark.createDataFrame(rows, "location string, period date, year int, month int, incident_count long")
    panel = panel.select("*", *[F.lit(0.5).alias(c) for c in PANEL_COLUMNS if c not in panel.columns])
    fit, others = risk_jobs.risk.fit, []

    def meanwhile(train):
        if not others:
            others.append(None)
            others[0] = risk_jobs.fitted_risk_model(spark, panel)
        return fit(train, num_trees=2)

    monkeypatch.setattr(risk_jobs.risk, "fit", meanwhile)
    _, _, folder, reused = risk_jobs.fitted_risk_model(spark, panel)
    assert not reused and not others[0][3] and folder != others[0][2]
    assert risk_jobs.fitted_risk_model(spark, panel)[3]


def test_fingerprint_ignores_order_and_sees_a_change(spark):
    from incidentlens.operators.profile import fingerprint

    rows = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "n int, s string")
    digest = lambda df: tuple(fingerprint(df).first())
    assert digest(rows) == digest(rows.orderBy(F.desc("n")).repartition(3))
    assert digest(rows) != digest(rows.distinct()) and digest(rows)[1] == 3


def test_period_collections_hold_every_feature(spark, small_dir):
    import json

    features = geo_jobs.timestamped_geojson_features(spark, small_dir).count()
    documents = geo_jobs.geojson_period_collections(spark, small_dir).collect()
    parsed = [json.loads(r.document) for r in documents]
    assert [len(p["features"]) for p in parsed] == [r.feature_count for r in documents]
    assert sum(r.feature_count for r in documents) == features
    assert all(f["properties"]["time"][:10] == str(r.period) for r, p in zip(documents, parsed) for f in p["features"])


def test_approximate_quartiles_lie_near_the_exact_ones(spark, small_dir):
    got = {r.statistic: r.value for r in profile_jobs.approx_victim_age_quartiles(spark, small_dir).collect()}
    n, mean, q = duck(small_dir).execute(
        "SELECT count(*), avg(victim_age), quantile_cont(victim_age, [0.25, 0.5, 0.75]) FROM incident_reports WHERE NOT isnan(victim_age)").fetchone()
    assert got["count"] == n and abs(got["mean"] - mean) < 1e-9
    assert all(abs(got[k] - v) <= 1 for k, v in zip(("25%", "50%", "75%"), q))


def test_forecast_requests_get_their_own_horizon(spark, small_dir):
    got = forecast_jobs.forecast_request_batch(spark, small_dir).cache()
    asked = read_table(spark, small_dir, "forecast_requests")
    assert got.select("request_id").distinct().count() == asked.count()
    steps = got.where("forecast is not null").groupBy("request_id").agg(F.count("*").alias("n"), F.max("step").alias("last"))
    assert steps.join(asked, "request_id").where("n != horizon or last != horizon").count() == 0 < steps.count()
