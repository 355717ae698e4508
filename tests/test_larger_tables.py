"""What a task holds and what is shuffled must not grow faster than the tables."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
from pyspark.sql import functions as F

from incidentlens.operators import boosting, classify, encoding, ordering, profile


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_duplicates_are_compared_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_ROWS", 50)
    rows = spark.range(1000).select((F.col("id") % 600).alias("id"), (F.col("id") * float("nan")).alias("age"), F.when(F.col("id") < 0, "a").alias("city")).coalesce(1)
    single = profile.drop_duplicates(rows)
    assert plan(single).count("Exchange") == 1
    assert single.rdd.getNumPartitions() == 20 and single.count() == 600


def test_duplicate_counts_compare_rows_after_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_ROWS", 50)
    rows = spark.range(1000).select((F.col("id") % 600).alias("id"), F.lit("a").alias("city")).coalesce(1)
    found = profile.duplicate_summary(rows)
    assert "REPARTITION_BY_NUM" in plan(found) and tuple(found.first()) == (1000, 600, 400)


def test_profile_counts_duplicates_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_ROWS", 50)
    rows = spark.range(1000).select((F.col("id") % 600).alias("id"), F.lit("a").alias("city")).coalesce(1)
    found = profile.table_profile(rows)
    assert "REPARTITION_BY_NUM" in plan(found) and {r["duplicate_rows"] for r in found.collect()} == {400}


def test_duplicates_are_counted_without_moving_whole_rows(spark):
    rows = spark.range(1000).select((F.col("id") % 600).alias("id"), F.repeat(F.lit("long text "), 30).alias("text"))
    for found in (profile.duplicate_summary(rows), profile.table_profile(rows)):
        keys = re.findall(r"hashpartitioning\((.*?), \d+\), REPARTITION_BY_NUM", plan(found))
        assert keys and not any(re.search(r"\b(id|text)#", k) for k in keys)
        assert {r["duplicate_rows"] for r in found.collect()} == {400}


def test_only_equal_rows_count_as_duplicates(spark):
    at = dt.datetime(2024, 1, 1)
    alike = [
        ("a,b", "c", 0.0, 1, at, [1]), ("a", "b,c", 0.0, 1, at, [1]), ("", None, 0.0, 1, at, [1]), (None, "", 0.0, 1, at, [1]), ("-", None, 0.0, 1, at, [1]),
        (None, None, None, 1, at, [1]), (None, None, 1.0, None, at, [1]), (None, None, float("nan"), 1, at, [1]), (None, None, None, None, None, None),
        ("a", "b", 0.0, 1, at, [1]), ("a", "b", 0.0, 1, at.replace(microsecond=1), [1]), ("a", "b", 0.0, 1, at, [None, 1]), ("a", "b", 0.0, 1, at, [1, None]), ("a ", "b", 0.0, 1, at, [1]),
    ]
    schema = "a string, b string, x double, n int, at timestamp_ntz, items array<int>"
    rows = spark.createDataFrame([*alike, *alike, ("a", "b", -0.0, 1, at, [1])], schema)
    assert tuple(profile.duplicate_summary(rows).first()) == (29, 14, 15)
    assert tuple(profile.duplicate_summary(rows.select("items")).first()) == (29, 4, 25)
    assert tuple(profile.duplicate_summary(rows.limit(0)).first()) == (0, 0, 0)


def test_long_texts_are_encoded_without_a_shuffle_of_the_rows(spark, monkeypatch):
    rows = spark.range(400).select("id", F.concat(F.repeat(F.lit("long text "), 30), (F.col("id") % 7).cast("string")).alias("text"), F.lit(None).cast("string").alias("none"))
    dictionary = encoding.build_dictionary(rows, ["text", "none"])
    monkeypatch.setattr(encoding, "BROADCAST_BYTES", 1000)
    coded = encoding.encode(rows, dictionary, ["text", "none"], suffix="_code")
    assert coded.columns == ["id", "text", "none", "text_code", "none_code"]
    assert "Exchange hashpartitioning" not in plan(coded)
    assert all(r["text_code"] == r["id"] % 7 and r["none_code"] == 0 for r in coded.collect())


def test_cleaning_finds_the_codes_without_the_means(spark, monkeypatch):
    read = []
    monkeypatch.setattr(profile, "build_dictionary", lambda df, columns: read.append(plan(df)) or encoding.build_dictionary(df, columns))
    rows = [("b", None, 1.0), ("b", None, 1.0), (None, "x", None), ("", "x", float("nan")), ("nan", "y", 4.0)]
    cleaned, dictionary = profile.clean_table(spark.createDataFrame(rows, "city string, weapon string, age double"), ["age"], ["city", "weapon"])
    assert len(read) == 1 and "Join" not in read[0] and "Aggregate" not in read[0]
    assert sorted(map(tuple, cleaned.collect())) == [(0, 1, 2.5), (1, 0, 1.0), (2, 1, 2.5), (2, 2, 4.0)]
    assert sorted(map(tuple, dictionary.collect())) == [("city", "", 0), ("city", "b", 1), ("city", "nan", 2), ("weapon", "nan", 0), ("weapon", "x", 1), ("weapon", "y", 2)]


def test_equal_rows_are_fitted_together(spark, monkeypatch):
    monkeypatch.setattr(classify, "DRAWS", 100)
    rows = spark.range(5000).select((F.col("id") % 10).cast("double").alias("a"), (F.col("id") % 2).cast("int").alias("label"))
    found = classify.weighted_rows(rows)
    assert found.count() == 100 and found.agg(F.sum("weight"), F.max("weight")).first()[:] == (5000.0, 50.0)
    monkeypatch.setattr(classify, "DRAWS", 5000)
    assert classify.weighted_rows(rows).count() == 5000


def test_one_of_several_models_scores_as_among_them():
    rng = np.random.default_rng(3)
    trees = [(rng.integers(0, 2, (3, 2, 7)), rng.random((3, 2, 7, boosting.BINS)) < 0.5, rng.random((3, 2, 8))) for _ in range(4)]
    booster = boosting.Booster(boosting.Binning(["a", "b"]), rng.random((3, 2)), trees)
    bins = rng.integers(0, 256, (50, 2)).astype(np.uint8)
    together = booster.scores(bins, np.broadcast_to(booster.base, (50, 3, 2)))
    for m in range(3):
        assert np.array_equal(booster.only(m).scores(bins, np.broadcast_to(booster.base[m:m + 1], (50, 1, 2)))[:, 0], together[:, m])
