"""Whole jobs with models: results, and the tables they write, against the panel and
against each other."""

from __future__ import annotations

import glob
import os

import numpy as np
import pandas as pd
import pytest

from incidentlens.plans import classify_jobs, explain_jobs, forecast_jobs, panel_jobs, store_jobs, yearly_jobs
from tests.conftest import duck

KEYS = ["location", "period"]


def frame(df) -> pd.DataFrame:
    """The rows, with an empty name for the incidents without a location."""
    found = df.toPandas()
    return found.fillna({"location": ""}) if "location" in found else found


def newest(spark, job: str, table: str) -> pd.DataFrame:
    """What the latest run of a job wrote."""
    runs = glob.glob(os.path.join(spark.conf.get("spark.incidentlens.output.dir"), job, "run-*"))
    return frame(spark.read.parquet(os.path.join(max(runs, key=os.path.getmtime), table)))


def same(a: pd.DataFrame, b: pd.DataFrame, keys: list[str]) -> None:
    a, b = (x[sorted(a.columns)].sort_values(keys).reset_index(drop=True) for x in (a, b))
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


@pytest.fixture(scope="module")
def panel(spark, small_dir):
    return frame(panel_jobs.incidents_panel(spark, small_dir))


@pytest.fixture(scope="module")
def forecasts(spark, small_dir):
    return frame(forecast_jobs.location_forecasts(spark, small_dir))


def test_forecast_pipeline_writes_what_it_rests_on(spark, small_dir, panel, forecasts):
    backtest, metrics, skipped, summary = (newest(spark, "location_forecasts", t) for t in ("backtest", "metrics", "skipped", "summary"))
    sizes = panel.groupby("location").size()
    long_enough = sizes[sizes >= 10]
    held = panel.sort_values("period").groupby("location", group_keys=False).apply(lambda s: s.tail(max(len(s) // 5, 6)) if len(s) >= 10 else s.head(0))
    same(backtest[[*KEYS, "actual"]], held[[*KEYS, "incident_count"]].rename(columns={"incident_count": "actual"}), KEYS)
    assert set(skipped["location"]) == set(sizes.index) - set(long_enough.index)
    for row in metrics.itertuples():
        errors = backtest[backtest["location"] == row.location].eval("actual - predicted")
        assert row.rmse == pytest.approx(np.sqrt((errors**2).mean())) and row.holdout_rows == len(errors)
    assert len(forecasts) == 3 * len(long_enough)
    means = forecasts.groupby("location")["forecast"].mean()
    assert summary.set_index("location")["mean_forecast"].sort_index().to_numpy() == pytest.approx(means.sort_index().to_numpy())
    same(frame(forecast_jobs.location_forecast_summary(spark, small_dir)), summary, ["location"])
    last = panel.groupby("location")["period"].max()
    for row in forecasts.itertuples():
        assert pd.Timestamp(row.period) == pd.Timestamp(last[row.location]) + pd.DateOffset(months=row.step)


def test_parts_of_the_forecast_agree_with_the_pipeline(spark, small_dir, panel, forecasts):
    same(frame(forecast_jobs.recursive_forecast(spark, small_dir)), forecasts, ["location", "step"])
    same(frame(forecast_jobs.forecast_backtest(spark, small_dir)), newest(spark, "location_forecasts", "backtest")[[*KEYS, "actual", "predicted"]], KEYS)
    fitted = frame(forecast_jobs.per_location_forecaster_fit(spark, small_dir))
    sizes = panel.groupby("location").size()
    for row in fitted.itertuples():
        assert row.n == sizes[row.location] and row.trees == 100 and row.nodes >= 100
        assert row.train_sequences == row.n - max(row.n // 5, 6) - 3


def test_yearly_panel_and_forecasts(spark, small_dir):
    panel = frame(yearly_jobs.yearly_state_panel(spark, small_dir)).sort_values(KEYS)
    totals = duck(small_dir).execute(yearly_jobs.STATE_YEAR_TOTALS_SQL).df()
    assert len(panel) == len(totals) and panel["incident_count"].sum() == pytest.approx(totals.select_dtypes("number").iloc[:, -1].sum())
    by_state = panel.groupby("location")["incident_count"]
    for lag in (1, 2, 3):
        assert (panel[f"lag{lag}"] == by_state.shift(lag).fillna(0)).all()
    assert (panel["trend_index"] == by_state.cumcount() + 1).all()
    found = frame(forecast_jobs.yearly_state_forecasts(spark, small_dir))
    last = panel.groupby("location")["period"].max()
    assert len(found) == 3 * (panel.groupby("location").size() >= 10).sum() > 0
    assert all(pd.Timestamp(r.period) == pd.Timestamp(last[r.location]) + pd.DateOffset(years=r.step) for r in found.itertuples())


def test_classifier_features_and_report(spark, small_dir):
    features = classify_jobs.classifier_feature_matrix(spark, small_dir).toPandas()
    raw = duck(small_dir).execute("SELECT * FROM incident_reports").df().drop_duplicates("report_id").set_index("report_id")
    joined = features.drop_duplicates("report_id").set_index("report_id").join(raw)
    for code, column in (("description_code", "crime_description"), ("city_code", "city"), ("label", "crime_domain")):
        values = sorted(joined[column].unique())
        assert (joined[code] == joined[column].map(values.index)).all()
    assert (joined["age"] == joined["victim_age"].fillna(0)).all()
    report = classify_jobs.incident_domain_classifier(spark, small_dir).toPandas().set_index("label")
    tested = newest(spark, "incident_domain_classifier", "split").query("is_test")
    assert report.loc["weighted avg", "support"] == len(tested) and report["accuracy"].nunique() == 1
    assert report.loc["weighted avg", "recall"] == pytest.approx(report["accuracy"].iloc[0]) and report["accuracy"].iloc[0] > 0.85


def test_columns_are_resolved(spark, small_dir):
    want = duck(small_dir).execute("SELECT 'date_of_occurrence', 'city', count(date_of_occurrence), count(city) FROM incident_reports").fetchone()
    found = panel_jobs.resolve_location_column(spark, small_dir).first()
    assert tuple(str(v).lower() for v in found) == tuple(map(str, want))


def test_attributions_share_out_the_difference_from_the_mean(spark, small_dir):
    found = frame(explain_jobs.sequence_attributions(spark, small_dir))
    # Every sequence is explained against all of its location, so the sums cancel out.
    totals = found.groupby("location")["phi"].sum()
    assert np.allclose(totals, 0, atol=1e-6) and found["phi"].abs().max() > 0.01
    ranking = frame(explain_jobs.feature_attribution(spark, small_dir))
    means = found.assign(mean_abs=found["phi"].abs()).groupby(["location", "feature"])["mean_abs"].mean().reset_index()
    same(ranking[["location", "feature", "mean_abs"]], means, ["location", "feature"])
    first = ranking.sort_values("mean_abs", ascending=False).groupby("location").head(1)
    assert (first["rank"] == 1).all()


def test_stored_models_predict_as_before(spark, small_dir, forecasts):
    found = store_jobs.model_store(spark, small_dir).toPandas().set_index("model")
    assert set(found.index) == {"forecasters", "risk_regressor", "classifier"}
    assert (found["reload_max_abs_diff"] == 0).all()
    assert found["size"].to_dict() == {"forecasters": forecasts["location"].nunique(), "risk_regressor": 200, "classifier": 100}
    assert all(os.path.isdir(path) for path in found["path"])
