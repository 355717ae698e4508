"""Edge cases and laws of the operators, on small rows built here (odd rows
included: NULL locations, junk dates, repeats, constant columns)."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from incidentlens.functions.bands import observed_band, predicted_band
from incidentlens.functions.text import title_case_runs
from incidentlens.operators import classify, clustering, forecast, geo, profile, sequences
from incidentlens.operators.ordering import positions
from incidentlens.operators.panel import monthly_panel

D = dt.date


def _incidents(spark, rows):
    return spark.createDataFrame(rows, "date_of_occurrence string, city string")


def test_medians_from_counts_of_values(spark):
    rng = np.random.default_rng(3)
    groups = {("A", None): rng.integers(-50, 50, 301), (None, "x"): rng.integers(0, 3, 40), ("A", "x"): np.array([1, 4]), ("B", "x"): np.array([7])}
    rows = [(*key, int(v), int(n)) for key, values in groups.items() for v, n in zip(*np.unique(values, return_counts=True))]
    counts = spark.createDataFrame([*rows, ("A", "x", None, 9), ("C", "x", None, 2)], "a string, b string, v long, n long")
    got = {(r["a"], r["b"]): r["median"] for r in profile.medians(counts, ["a", "b"], "v", "n").collect()}
    assert got == {key: float(np.median(values)) for key, values in groups.items()}


def test_tiers_tell_nearly_equal_means_apart(spark):
    points = spark.createDataFrame([("a", 1000.1), ("b", 1000.2), ("c", 1000.4), ("d", 1000.4)], "location string, mean_count double")
    got = {r["location"]: r["cluster"] for r in clustering.kmeans_tiers(points).collect()}
    assert got == {"a": 2, "b": 1, "c": 0, "d": 0}


def test_tiers_have_the_least_spread():
    rng = np.random.default_rng(7)
    for n in (1, 2, 3, 5, 8, 11, 12):
        values, weights = np.sort(rng.lognormal(size=n)), rng.integers(1, 5, n)
        for k in range(1, min(n, 5) + 1):
            spread = lambda cuts: sum((weights[a:b] * (values[a:b] - np.average(values[a:b], weights=weights[a:b])) ** 2).sum() for a, b in zip(cuts, [*cuts[1:], n]))
            best = min(spread([0, *cuts]) for cuts in itertools.combinations(range(1, n), k - 1))
            assert spread(clustering.best_tiers(values, weights, k)) == pytest.approx(best, abs=1e-9)


def test_panel_skips_empty_months(spark):
    rows = [("01-05-2024 10:00", "A"), ("01-09-2024", "A"), ("02-01-2024", "A"),
            ("04-01-2024 23:59", "A"), ("2024-04-02", "A"), ("2024-04-03 01:02:03", "A"), ("13/04/2024", "A"), ("junk", "A"), (None, None)]
    panel = monthly_panel(_incidents(spark, rows)).orderBy("period").collect()
    assert [r.period for r in panel] == [D(2024, 1, 1), D(2024, 2, 1), D(2024, 4, 1)]
    april = panel[-1]
    assert (april.incident_count, april.lag1, april.lag2, april.lag3, april.trend_index) == (3, 1, 2, 0, 3)


def test_title_case_keeps_runs_and_spaces(spark):
    df = spark.createDataFrame([("A&N ISLANDS",), ("TOTAL (ALL-INDIA)",), ("  goa",)], "s string")
    got = [r[0] for r in df.select(title_case_runs("s")).collect()]
    assert got == ["A&N Islands", "Total (All-India)", "  Goa"]


def test_bands(spark):
    df = spark.createDataFrame([(49.9,), (50.0,), (149.9,), (150.0,), (None,)], "v double")
    assert [r[0] for r in df.select(observed_band("v")).collect()] == ["Low", "Medium", "Medium", "High", None]
    df = spark.createDataFrame([(-3.0,), (2.5,), (49.6,), (120.0,)], "v double")
    got = df.select(F.bround(F.greatest("v", F.lit(0.0)), 0).cast("long"), predicted_band("v")).collect()
    assert [tuple(r) for r in got] == [(0, "Low"), (2, "Low"), (50, "Low"), (120, "High")]


def test_holdout_sizes(spark):
    rows = [("L%d" % n, D(2000, 1, 1) + dt.timedelta(days=31 * i), 1) for n in (10, 34, 35, 80) for i in range(n)]
    panel = spark.createDataFrame(rows, "location string, period date, incident_count long")
    split = sequences.with_split(panel).groupBy("location").agg(F.sum(F.col("is_test").cast("int")).alias("t"))
    assert {r.location: r.t for r in split.collect()} == {"L10": 6, "L34": 6, "L35": 7, "L80": 16}


def _series(spark, counts, location="A"):
    rows = []
    for i, c in enumerate(counts):
        period = D(2020 + i // 12, i % 12 + 1, 1)
        rows.append((location, period, int(c)))
    return spark.createDataFrame(rows, "location string, period date, incident_count long")


def test_minmax_uses_training_rows_only(spark):
    from incidentlens.operators.panel import add_panel_features

    panel = add_panel_features(_series(spark, [10, 20, 30, 30, 30, 30, 30, 30]))
    scaled = sequences.scaled_panel(panel).orderBy("period").select("count_s").collect()
    assert [r[0] for r in scaled][:3] == [0.0, 1.0, 2.0]
    panel = add_panel_features(_series(spark, [5, 5, 7, 7, 7, 7, 7, 7]))
    scaled = sequences.scaled_panel(panel).orderBy("period").select("count_s").collect()
    assert [r[0] for r in scaled][:3] == [0.0, 0.0, 2.0]


def test_sequences_exclude_target(spark):
    from incidentlens.operators.panel import add_panel_features

    seq = sequences.raw_sequences(add_panel_features(_series(spark, [1, 2, 3, 4, 5])), 3).orderBy("target_period").collect()
    assert [([r.features[i * 7] for i in range(3)], r.target) for r in seq] == [([1.0, 2.0, 3.0], 4.0), ([2.0, 3.0, 4.0], 5.0)]


def test_error_metrics(spark):
    bt = spark.createDataFrame([("A", 10.0, 12.0), ("A", 20.0, 16.0)], "location string, actual double, predicted double")
    r = forecast.error_metrics(bt).first()
    assert math.isclose(r.rmse, math.sqrt(10)) and r.mae == 3.0
    assert math.isclose(r.mape, 20.0, rel_tol=1e-6) and math.isclose(r.accuracy, 80.0, rel_tol=1e-6)


def test_forecast_summary(spark):
    f = spark.createDataFrame([("A", i + 1, D(2025, i + 1, 1), v) for i, v in enumerate([5.0, 9.0, 9.0, 5.0])], "location string, step int, period date, forecast double")
    r = forecast.forecast_summary(f).first()
    assert (r.mean_forecast, r.peak_step, r.peak_label, r.trend) == (7.0, 2, "Feb 2025", "decreasing")


def test_classification_report(spark):
    scored = spark.createDataFrame([("a", "a"), ("a", "a"), ("b", "a")], "label string, prediction string")
    rep = {r.label: r for r in classify.classification_report(scored).collect()}
    assert math.isclose(rep["a"].precision, 2 / 3) and rep["a"].recall == 1.0 and math.isclose(rep["a"].f1, 0.8)
    assert (rep["b"].precision, rep["b"].recall, rep["b"].f1) == (0.0, 0.0, 0.0)
    assert math.isclose(rep["macro avg"].f1, 0.4) and rep["macro avg"].support == 3


def test_duplicates_and_describe_and_constant_corr(spark):
    dup = spark.createDataFrame([(1, None)] * 3 + [(2, "x")], "a int, b string")
    assert profile.duplicate_summary(dup).first().duplicate_rows == 2
    nums = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0), (4.0, 7.0), (float("nan"), None)], "x double, c double")
    d = {r.column_name: r for r in profile.describe(nums, ["x"]).collect()}["x"]
    assert (d["count"], d.p25, d.p50, d.p75) == (4, 1.75, 2.5, 3.25)
    corr = {(r.col_a, r.col_b): r.corr for r in profile.correlation_matrix(nums, ["x", "c"]).collect()}
    assert corr[("x", "c")] is None and corr[("c", "c")] is None and math.isclose(corr[("x", "x")], 1.0)


def test_positions_equal_row_number(spark):
    rng = np.random.default_rng(1)
    df = spark.createDataFrame([(int(k), float(v)) for k, v in zip(rng.integers(0, 3, 500), rng.random(500))], "k int, v double")
    got = positions(df.repartition(7), ["v"], keys=["k"]).collect()
    from pyspark.sql import Window

    want = df.select("k", "v", F.row_number().over(Window.partitionBy("k").orderBy("v")).alias("position")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def _fit_and_roll(spark, panel, horizon=3):
    models = forecast.fit_forecasters(forecast.forecast_inputs(panel, 3), n_trees=20)
    return {(r.location, r.step): r.forecast for r in forecast.roll_forward(models, horizon).collect()}


def test_constant_series_forecasts_constant(spark):
    from incidentlens.operators.panel import add_panel_features

    got = _fit_and_roll(spark, add_panel_features(_series(spark, [7] * 20)))
    assert all(math.isclose(v, 7.0) for v in got.values()) and len(got) == 3


def test_locations_do_not_affect_each_other(spark):
    from incidentlens.operators.panel import add_panel_features

    a = _series(spark, [3, 5, 4, 6, 8, 7, 9, 6, 5, 7, 8, 9, 10, 6, 7, 8], "A")
    b = _series(spark, [30, 10, 20, 50, 40, 30, 20, 10, 60, 50, 40, 30, 20, 10, 5, 1], "B")
    alone = _fit_and_roll(spark, add_panel_features(a))
    together = _fit_and_roll(spark, add_panel_features(a.unionByName(b)))
    assert all(math.isclose(alone[k], together[k]) for k in alone)


def test_holdout_values_do_not_change_model(spark):
    from incidentlens.operators.panel import add_panel_features

    base = [3, 5, 4, 6, 8, 7, 9, 6, 5, 7, 8, 9, 10, 6, 7, 8]
    changed = base[:-6] + [99, 1, 50, 2, 77, 3]
    cols = ["base", "feature", "threshold", "value"]

    def model(counts):
        m = forecast.fit_forecasters(forecast.forecast_inputs(add_panel_features(_series(spark, counts)), 3), n_trees=10).first()
        return [m[c] for c in cols]

    assert model(base) == model(changed)


def test_kmeans_tiers_near_optimal_and_contiguous(spark, medium_dir):
    from incidentlens.plans.geo_jobs import hotspot_tiers
    from incidentlens.plans.panel_jobs import incidents_panel
    from incidentlens.sources.reference_tables import read_place_coordinates

    tiers = hotspot_tiers(incidents_panel(spark, medium_dir), read_place_coordinates(spark, medium_dir)).collect()
    values = sorted(r.mean_count for r in tiers)
    k = len({r.cluster for r in tiers})
    assert k == min(5, len(set(values)))
    by_cluster = {}
    for r in tiers:
        by_cluster.setdefault(r.cluster, []).append(r.mean_count)
    ranges = sorted((min(v), max(v), c) for c, v in by_cluster.items())
    assert [c for _, _, c in ranges] == sorted([c for _, _, c in ranges], reverse=True)
    assert all(ranges[i][1] < ranges[i + 1][0] for i in range(len(ranges) - 1))
    sse = sum(sum((x - np.mean(v)) ** 2 for x in v) for v in by_cluster.values())
    # Best k-way split of sorted values by dynamic programming.
    n = len(values)
    pre = np.concatenate([[0], np.cumsum(values)])
    pre2 = np.concatenate([[0], np.cumsum(np.square(values))])

    def cost(i, j):
        s, s2, m = pre[j] - pre[i], pre2[j] - pre2[i], j - i
        return s2 - s * s / m

    best = np.full((k + 1, n + 1), np.inf)
    best[0, 0] = 0.0
    for c in range(1, k + 1):
        for j in range(1, n + 1):
            best[c, j] = min((best[c - 1, i] + cost(i, j) for i in range(c - 1, j)), default=np.inf)
    assert sse <= best[k, n] * 1.05 + 1e-9


def test_stratified_split_quotas_and_partition_independence(spark, medium_dir):
    from incidentlens.plans.classify_jobs import SPLIT_CONTENT
    from incidentlens.sources.incidents import read_incidents

    rows, _ = classify.feature_matrix(read_incidents(spark, medium_dir))
    split = classify.stratified_split(rows, SPLIT_CONTENT)
    counts = {r.label: (r.n, r.t) for r in split.groupBy("label").agg(F.count("*").alias("n"), F.sum(F.col("is_test").cast("int")).alias("t")).collect()}
    total = sum(n for n, _ in counts.values())
    assert sum(t for _, t in counts.values()) == math.ceil(0.2 * total)
    assert all(math.floor(0.2 * n) <= t <= math.floor(0.2 * n) + 1 for n, t in counts.values())
    again = classify.stratified_split(rows.repartition(3), SPLIT_CONTENT)
    key = ["report_id", "label", "is_test"]
    assert sorted(map(tuple, split.select(key).collect())) == sorted(map(tuple, again.select(key).collect()))


def test_tree_shapley_equals_subset_enumeration():
    from incidentlens.operators import booster
    from incidentlens.operators.explain import BoosterScorer, exact_shapley

    rng = np.random.default_rng(3)
    X = rng.random((40, 21))
    y = X[:, 0] * 3 + np.sin(X[:, 10] * 6) + rng.normal(0, 0.05, 40)
    scorer = BoosterScorer(booster.to_record(booster.fit(X, y, n_trees=30)), 3)
    ex, bg = rng.random((8, 7)), rng.random((15, 7))
    fast = scorer.shapley(ex, bg)
    assert np.abs(fast - exact_shapley(ex, bg, scorer)).max() < 1e-12
    assert np.abs(fast.sum(axis=1) - (scorer(ex) - scorer(bg).mean())).max() < 1e-12


def test_future_counts_by_hand(monkeypatch):
    """With a model that adds a hundredth of the newest count to the oldest one."""
    monkeypatch.setattr(forecast.booster, "predict", lambda _, x: x[:, 0] + x[:, 14] / 100)
    recent = np.arange(21.0).reshape(3, 7)  # counts 0, 7 and 14
    assert np.allclose(forecast.future_counts(None, recent, 4), [0.14, 7.0014, 14.070014, 0.14 + 0.14070014])
    assert recent[-1, 0] == 14.0


def test_first_step_is_the_models_own_prediction(spark):
    from incidentlens.operators import booster
    from incidentlens.operators.panel import add_panel_features

    models = forecast.fit_forecasters(forecast.forecast_inputs(add_panel_features(_series(spark, [3, 5, 4, 6, 8, 7, 9, 6, 5, 7, 8, 9, 10, 6])), 3), n_trees=10)
    model = models.first().asDict()
    own = booster.predict(booster.from_record(model), np.array([model["seed"]]))[0] * (model["hi_count"] - model["lo_count"]) + model["lo_count"]
    assert math.isclose(forecast.roll_forward(models, 1).first()["forecast"], own)


def test_request_with_a_window_of_thirteen_months(spark):
    from incidentlens.operators.panel import add_panel_features
    from incidentlens.plans.forecast_jobs import answer_requests

    panel = add_panel_features(_series(spark, [3, 5, 4, 6, 8, 7, 9] * 4, "A"))
    requests = spark.createDataFrame([(1, "A", 13, 2), (2, "A", 3, 1), (3, "B", 13, 2)], "request_id long, location string, window_size int, horizon int")
    got = sorted((r.request_id, r.step, r.status) for r in answer_requests(spark, panel, requests, "requests").collect() if r.step)
    assert got == [(1, 1, "ok"), (1, 2, "ok"), (2, 1, "ok")]


def test_incident_headers_of_the_file(spark, tmp_path):
    from incidentlens.plans.panel_jobs import incidents_panel
    from incidentlens.sources.incidents import read_incident_csv

    rows = spark.createDataFrame([("01-02-2024", "A"), ("01-03-2024", "A"), ("01-03-2024\n", "A")], "Date string, City string")
    rows.write.parquet(str(tmp_path / "good/incident_reports.parquet"))
    assert [(r.location, r.incident_count) for r in incidents_panel(spark, str(tmp_path / "good")).collect()] == [("A", 2)]
    for missing, role in (("Date", "date"), ("City", "location")):
        rows.drop(missing).write.parquet(str(tmp_path / role / "incident_reports.parquet"))
        with pytest.raises(ValueError, match=f"no {role} column"):
            incidents_panel(spark, str(tmp_path / role))
    rows.limit(2).write.csv(str(tmp_path / "csv"), header=True)
    assert {(r.date_of_occurrence, r.city, r.victim_age) for r in read_incident_csv(spark, str(tmp_path / "csv")).collect()} == {("01-02-2024", "A", None), ("01-03-2024", "A", None)}


def test_panel_falls_back_to_the_next_source(spark, small_dir, tmp_path):
    from incidentlens.plans.panel_jobs import panel_source_selection

    tables = ["incident_reports", "yearly_totals", "prepared_panel"]
    for n, source in enumerate(("incidents", "yearly", "prepared")):
        folder = tmp_path / source
        folder.mkdir()
        for name in [*tables[n:], "code_mappings"]:
            (folder / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")
        assert {r.source for r in panel_source_selection(spark, str(folder)).select("source").distinct().collect()} == {source}
    with pytest.raises(ValueError, match="no panel source"):
        panel_source_selection(spark, str(tmp_path))


def test_number_text_with_a_type_suffix_is_no_number(spark):
    from incidentlens.functions.numbers import parse_number

    rows = spark.createDataFrame([("12d",), ("1.f ",), ("12",), (" 1e3 ",), ("-",), (None,)], "t string")
    assert [r[0] for r in rows.select(parse_number("t")).collect()] == [None, None, 12.0, 1000.0, None, None]


def test_equal_remainders_go_to_the_smaller_label(spark):
    rows = spark.createDataFrame([(0,)] + [(1,)] * 6, "label int")
    assert {r.label: r.quota for r in classify.class_quotas(rows).collect()} == {0: 1, 1: 1}


def test_tiers_are_the_best_on_random_values():
    from itertools import combinations

    from incidentlens.operators.clustering import best_tiers

    rng = np.random.default_rng(0)
    for _ in range(60):
        v = np.sort(rng.choice([rng.random(12), rng.exponential(9, 12)], axis=0))
        cost = lambda cuts: sum(((p - p.mean()) ** 2).sum() for p in np.split(v, cuts))
        assert math.isclose(cost(best_tiers(v, np.ones(12), 4)[1:]), min(cost(c) for c in combinations(range(1, 12), 3)), abs_tol=1e-9)


def test_sequences_of_the_null_location_are_explained(spark):
    from incidentlens.operators.panel import add_panel_features
    from incidentlens.plans.explain_jobs import training_summaries

    panel = add_panel_features(_series(spark, [3, 5, 4, 6, 8, 7, 9, 6, 5, 7, 8, 9, 10, 6], None))
    assert training_summaries(panel).count() == 5


def test_classifier_keeps_up_with_the_description_rule(spark, medium_dir):
    """Against predicting each description's most frequent domain."""
    from incidentlens.plans.classify_jobs import SPLIT_CONTENT, split_rows

    split = split_rows(spark, medium_dir)[0].select(*SPLIT_CONTENT, "label", "is_test").cache()
    train, test = split.where("not is_test"), split.where("is_test")
    forest = classify.accuracy(classify.predict(classify.fit_forest(train, num_trees=30), test)).first()["accuracy"]
    rule = train.groupBy("description_code").agg(F.mode("label").alias("prediction"))
    plain = classify.accuracy(test.join(rule, "description_code")).first()["accuracy"]
    split.unpersist()
    assert forest >= plain - 0.01


def test_hotspot_markers_scale_with_the_largest_mean(spark):
    rows = [("A", 9.0, 1.0, 2.0, 0), ("B", 5.0, 3.0, 4.0, 1)]
    markers = geo.hotspot_markers(spark.createDataFrame(rows, "location string, mean_count double, lat double, lon double, cluster int"))
    got = {r["location"]: r for r in markers.collect()}
    assert (got["A"]["radius"], got["B"]["radius"]) == (pytest.approx(11.4), pytest.approx(9.0))
    assert got["A"]["color"] != got["B"]["color"] and got["B"]["popup"] == "<b>B</b><br>Avg Crimes: 5.0"


def test_hotspot_layer_has_one_marker_per_tiered_place(spark, medium_dir):
    from incidentlens.plans.geo_jobs import hotspot_marker_layer, risk_marker_layer

    layer = [(r["location"], r["lat"], r["lon"], r["mean_count"]) for r in hotspot_marker_layer(spark, medium_dir).collect()]
    risk = [(r["location"], r["lat"], r["lon"], r["mean_count"]) for r in risk_marker_layer(spark, medium_dir).collect()]
    assert layer and sorted(layer) == sorted(risk)


def test_yearly_panel_sums_districts_and_lags_years(spark):
    from incidentlens.operators.yearly import yearly_panel

    rows = [("Goa", "x", "2001", "3"), ("Goa", "y", "2001", "4"), ("Goa", "x", "2003", "5")]
    got = yearly_panel(spark.createDataFrame(rows, "state string, district string, year string, crime_count string")).orderBy("period").collect()
    assert [(r["period"], r["incident_count"], r["lag1"], r["trend_index"]) for r in got] == [(D(2001, 1, 1), 7.0, 0.0, 1), (D(2003, 1, 1), 5.0, 7.0, 2)]
