"""Boosted trees against plain formulas, and the jobs that use them."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from incidentlens.operators import boosting
from incidentlens.plans import classify_jobs


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(2)
    out = []
    for i in range(3000):
        kind, place, age = rng.randrange(300), rng.randrange(4), rng.choice([None, rng.uniform(0, 90)])
        label = (kind * 7 % 3) if rng.random() < 0.9 else 2 if (age or 0) > 50 else 0
        out.append((i, kind, place, age, label, i % 2))
    return spark.createDataFrame(out, "id long, kind int, place int, age double, label int, fold int")


def test_best_split_equals_a_plain_search():
    rng = np.random.default_rng(4)
    first, second = np.zeros((2, 2, boosting.BINS)), np.zeros((2, 2, boosting.BINS))
    first[:, :, :6], second[:, :, :6] = rng.normal(size=(2, 2, 6)) * 9, rng.uniform(2, 9, size=(2, 2, 6))
    # Both features see the same rows, so their sums agree.
    first[:, 1, 5] += first[:, 0].sum(1) - first[:, 1].sum(1)
    second[:, 1, 5] += 60
    second[:, 0, 5] += second[:, 1].sum(1) - second[:, 0].sum(1)
    feature, left = boosting.best_splits(first, second, np.array([True, False]))

    def gain(n, f, side):
        score = lambda s: first[n, f, s].sum() ** 2 / (second[n, f, s].sum() + boosting.LEAF_WEIGHT)
        return score(side) + score(~side)

    for n in range(2):
        ratio = first[n, 1] / (second[n, 1] + boosting.VALUE_WEIGHT)
        sides = [(0, np.arange(boosting.BINS) <= cut) for cut in range(6)] + [(1, ratio <= ratio[cut]) for cut in range(6)]
        assert gain(n, feature[n], left[n]) == pytest.approx(max(gain(n, f, s) for f, s in sides if (~s).any()))


def test_boosting_lowers_the_loss_and_is_read_back(spark, rows, tmp_path):
    model = boosting.fit_boosted(rows, ["kind", "place"], ["age"], 3, rounds=12, rate=0.3)
    boosting.save_boosted(model, spark, str(tmp_path / "model"))
    again = boosting.load_boosted(spark, str(tmp_path / "model"))
    losses = []
    for n in (0, 4, 12):
        part = boosting.Booster(again.binning, again.base, again.rounds[:n])
        found = boosting.predict_boosted(part, rows, ["id", "label"]).collect()
        assert len(found) == 3000 and all(math.isclose(sum(r["probabilities"]), 1) for r in found)
        losses.append(sum(-math.log(r["probabilities"][r["label"]]) for r in found))
    assert losses[0] > losses[1] > losses[2]
    direct = {r["id"]: r["probabilities"] for r in boosting.predict_boosted(model, rows, ["id"]).collect()}
    assert all(r["probabilities"] == pytest.approx(direct[r["id"]]) for r in found)
    right = sum(r["probabilities"].index(max(r["probabilities"])) == r["label"] for r in found)
    assert right > 0.9 * 3000


def test_rows_in_the_same_bins_are_fitted_once(rows, monkeypatch):
    """Whatever their classes: the passes of each round cost as much as there are bins."""
    states = []
    monkeypatch.setattr(boosting, "_grow", lambda state, *rest: states.append(state))
    boosting.fit_boosted(rows, ["place"], [], 3, rounds=1)
    found = states[0].collect()
    assert sum(len(r["bins"]) for r in found) == 4
    assert sum(np.frombuffer(r["weights"]).sum() for r in found) == 3000


def test_trees_applied_at_once_score_as_one_by_one():
    rng = np.random.default_rng(6)
    trees = [(rng.integers(0, 3, (2, 3, 7)), rng.random((2, 3, 7, boosting.BINS)) < 0.5, rng.random((2, 3, 8))) for _ in range(5)]
    booster = boosting.Booster(boosting.Binning(["a", "b", "c"]), rng.random((2, 3)), trees)
    bins = rng.integers(0, 256, (60, 3)).astype(np.uint8)
    want = np.broadcast_to(booster.base, (60, 2, 3)).copy()
    for feature, left, value in trees[1:]:
        for i, m, k in np.ndindex(want.shape):
            node = 0
            while node < 7:
                node = 2 * node + 2 - left[m, k, node, bins[i, feature[m, k, node]]]
            want[i, m, k] += value[m, k, node - 7]
    assert np.array_equal(booster.scores(bins, np.broadcast_to(booster.base, want.shape), 1), want)


def test_a_fold_has_no_say_in_its_own_model(rows):
    """Swapping the labels of fold 0 leaves the predictions for fold 0 as they were."""
    swapped = rows.withColumn("label", F.when(F.col("fold") == 0, 2 - F.col("label")).otherwise(F.col("label")))
    shares = []
    for table in (rows, swapped):
        model = boosting.fit_boosted(table, ["kind"], ["age"], 3, fold="fold", folds=2, rounds=3)
        found = boosting.predict_boosted(model, table, ["id", "fold"], "fold")
        shares.append({(r["id"], r["fold"]): r["probabilities"] for r in found.collect()})
    same = {f: [np.allclose(p, shares[1][k]) for k, p in shares[0].items() if k[1] == f] for f in (0, 1)}
    assert all(same[0]) and not all(same[1])


def test_boosted_classifier_job(spark, small_dir):
    found = {r["label"]: r for r in classify_jobs.boosted_domain_classifier(spark, small_dir, rounds=10).collect()}
    split = classify_jobs.stratified_holdout_split(spark, small_dir).where("is_test")
    shares = [r["count"] / split.count() for r in split.groupBy("label").count().collect()]
    assert found["macro avg"]["support"] == split.count() and len(found) == len(shares) + 2
    assert found["macro avg"]["accuracy"] > 0.85
    assert found["macro avg"]["log_loss"] < -sum(s * math.log(s) for s in shares)


def test_suspect_labels_job(spark, small_dir):
    found = classify_jobs.suspect_domain_labels(spark, small_dir, rounds=10).toPandas()
    assert found["report_id"].is_unique
    assert (found["suspect"] == (found["crime_domain"] != found["predicted_domain"])).all()
    assert 0.05 < found["suspect"].mean() < 0.2
    assert found["own_probability"][found["suspect"]].max() <= 0.5
