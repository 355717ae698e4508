"""The forest against plain searches and across layouts of its rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from incidentlens.operators import classify, forest


def test_best_split_equals_a_plain_search():
    sums = np.zeros((3, 2, forest.BINS, 3))
    sums[:, 0, :9] = np.random.default_rng(5).integers(0, 20, (3, 9, 3))
    # Both features see the same rows, so their sums agree.
    sums[:, 1, 3], sums[:, 1, 7] = sums[:, 0, :5].sum(1), sums[:, 0, 5:].sum(1)
    feature, cut, gain, left, right = forest.best_splits(sums)

    def impurity(x):
        return x.sum() - (x**2).sum() / x.sum() if x.sum() else 0.0

    for n in range(3):
        whole = sums[n, 0].sum(0)
        gains = {(f, c): (impurity(whole) - impurity(sums[n, f, :c + 1].sum(0)) - impurity(sums[n, f, c + 1:].sum(0))) / whole.sum() for f in (0, 1) for c in range(9)}
        assert np.isclose(gain[n], max(gains.values())) and np.isclose(gains[feature[n], cut[n]], gain[n])
        assert np.array_equal(left[n] + right[n], whole)


def test_a_forest_does_not_depend_on_how_rows_are_spread(spark, tmp_path):
    number = F.xxhash64("id")
    rows = spark.range(4000).select(*[F.pmod(F.shiftright(number, 8 * i), F.lit(40)).cast("double").alias(n) for i, n in enumerate("ab")])
    rows = rows.withColumn("label", ((F.col("a") > 17) != (F.col("b") > 30)).cast("int"))
    one, other = (classify.fit_forest(rows.repartition(n), ["a", "b"], num_trees=12, max_depth=4) for n in (1, 7))
    assert all(np.array_equal(getattr(one, name), getattr(other, name)) for name in ("feature", "cut", "shares"))
    forest.save(one, spark, str(tmp_path / "forest"))
    scored = classify.predict(forest.load(spark, str(tmp_path / "forest")), rows)
    assert scored.count() == 4000 and scored.where("label = prediction").count() > 3900


def test_a_single_class_is_predicted_everywhere(spark):
    rows = spark.range(20).select(F.col("id").cast("double").alias("a"), F.lit(1).alias("label"))
    assert {r["prediction"] for r in classify.predict(classify.fit_forest(rows, ["a"], num_trees=3), rows).collect()} == {1}
