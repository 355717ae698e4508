"""Surges, tier changes, place spellings, published totals and office files."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from incidentlens.operators.clustering import _hottest_first
from incidentlens.plans import geo_jobs, panel_jobs, trend_jobs
from tests.conftest import duck, normalized


def test_any_rise_over_a_constant_year_is_a_surge(spark):
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(14)]
    counts = spark.createDataFrame([(None, m, 7) for m in months[:12]] + [(None, months[12], 8), (None, months[13], 7), ("B", months[13], 9)],
                                   "location string, period date, incident_count long")
    got = trend_jobs.surges(counts).orderBy("period").collect()
    assert [(r.period, r.surge) for r in got] == [(months[12], True), (months[13], False)]
    assert (got[0].baseline_mean, got[0].baseline_dev) == (7.0, 0.0)


def best_tiers_by_trial(values, max_k):
    """Every split into runs; the least cost, then the smallest upper tiers."""
    distinct = sorted(set(values), reverse=True)
    k = min(max_k, len(distinct))
    found = []
    for cuts in combinations(range(1, len(distinct)), k - 1):
        tier = {v: sum(c <= i for c in cuts) for i, v in enumerate(distinct)}
        groups = [[v for v in values if tier[v] == t] for t in range(k)]
        found.append((sum(np.var(g) * len(g) for g in groups), [len(g) for g in groups], [tier[v] for v in values]))
    least = min(f[0] for f in found)
    return min((f[1:] for f in found if f[0] <= least * (1 + 1e-9) + 1e-12), key=lambda f: f[0])[1]


def test_tiers_equal_every_split_tried():
    rng = np.random.default_rng(5)
    for n in (1, 3, 5, 6, 9, 12):
        for _ in range(15):
            values = rng.integers(0, 15, n).astype(float)
            assert list(_hottest_first(values, 4)) == best_tiers_by_trial(list(values), 4), values


def test_tier_changes_cover_consecutive_years(spark, small_dir):
    got = trend_jobs.hotspot_tier_stability(spark, small_dir)
    pairs = duck(small_dir).execute(f"""
        WITH y AS (SELECT location, year, avg(incident_count) AS m FROM ({panel_jobs.MONTHLY_PANEL_SQL}) JOIN ({geo_jobs.LOCATION_GEO_DIMENSION_SQL}) USING (location) GROUP BY 1, 2)
        SELECT a.location, a.year, b.m, a.m FROM y a JOIN y b ON a.location = b.location AND a.year = b.year + 1""").fetchall()
    assert normalized(got.select("location", "year", "previous_mean", "mean_count").collect()) == normalized(pairs)
    assert got.where("change != previous_tier - tier or tier not between 0 and 4").count() == 0
