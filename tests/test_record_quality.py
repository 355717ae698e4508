"""Misspelt names, double records, steady levels and column dependencies against
plain, slow versions on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from incidentlens.operators import geo, segments
from incidentlens.operators.dependencies import column_dependencies


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i, *row[1:]] if not b else row
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelt_names_equal_brute_force(spark):
    rng = random.Random(8)
    letters = "abcdeé"
    places = sorted({"".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(60)} | {"Stonebridge", "stonebridgf", "Long Name  Here"})

    def typo(name):
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", *letters]) + name[at + rng.randint(0, 1):]
        return name

    cities = {typo(rng.choice(places)) for _ in range(400)} | {"STONEBRIDGE", "stonebridge", " long name here", "", *places[:5]}
    gazetteer = spark.createDataFrame([(p, float(i), 1.0, "primary") for i, p in enumerate(places)], "place_name string, lat double, lon double, source string")
    found = {r["city"]: r for r in geo.locate_misspelt(spark.createDataFrame([(c,) for c in [*cities, None, "stonebridge"]], "city string"), gazetteer).collect()}
    plain = lambda name: " ".join(name.lower().split())
    assert set(found) == cities
    for city in cities:
        near = sorted((edits(plain(city), plain(p)), p) for p in places)
        least = near[0][0]
        fits = least <= min(2, len(plain(city)) / 4) and [d for d, _ in near].count(least) == 1
        want = (city, 0) if city in places else (near[0][1], least) if fits else (None, None)
        assert (found[city]["place_name"], found[city]["distance"]) == want
        assert found[city]["lat"] == (float(places.index(want[0])) if want[0] else None)


@pytest.mark.parametrize("seed", range(6))
def test_best_cuts_equal_brute_force(seed):
    rng = np.random.default_rng(seed)
    levels = rng.integers(0, 9, size=4)
    values = np.concatenate([np.full(rng.integers(2, 7), v) for v in levels]) + (rng.integers(0, 3, size=1) if seed < 2 else 0)
    values = values if seed < 2 else values + rng.integers(0, 4, size=len(values))
    n, choices = len(values), []
    for k in range(1, n // 3 + 1):
        for cuts in combinations(range(1, n), k - 1):
            ends = [0, *cuts, n]
            if k == 1 or min(np.diff(ends)) >= 3:
                sse = sum(((part - part.mean()) ** 2).sum() for part in np.split(values, cuts))
                choices.append((-math.inf if sse < 1e-9 else round(n * math.log(sse / n) + 2 * k * math.log(n), 7), k, [0, *cuts]))
    assert segments.best_cuts(values, 3) == min(choices)[2]
    assert segments.best_cuts(2 * values, 3) == segments.best_cuts(values, 3)


def test_steady_stretches_of_short_series(spark):
    rows = [("a", dt.date(2024, m, 1), 5) for m in range(1, 4)] + [(None, dt.date(2020 + y, m, 1), 9 * y + m % 2) for y in range(2) for m in range(1, 13)]
    found = segments.steady_stretches(spark.createDataFrame(rows, "location string, period date, incident_count long")).collect()
    assert sorted((str(r["location"]), r["stretch"], r["months"], r["mean_count"], r["change"]) for r in found) == [
        ("None", 1, 12, 0.5, None), ("None", 2, 12, 9.5, 9.0), ("a", 1, 3, 5.0, None)
    ]


def test_dependencies_equal_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        a, b = rng.randrange(8), rng.randrange(6)
        rows.append((i, str(a), b, None if rng.random() < 0.1 else (a + b) % 5, str(a % 3) if rng.random() < 0.97 else "odd"))
    columns = ("a", "b", "both", "group")
    found = column_dependencies(spark.createDataFrame(rows + rows[:50], "id long, a string, b int, both int, `group` string"), columns, "id")
    want = {}
    for by in [*combinations(range(4), 1), *combinations(range(4), 2)]:
        for of in set(range(4)) - set(by):
            full = [r[1:] for r in rows if None not in [r[1 + c] for c in (*by, of)]]
            groups = {}
            for r in full:
                groups.setdefault(tuple(r[c] for c in by), Counter())[r[of]] += 1
            wrong = len(full) - sum(max(g.values()) for g in groups.values())
            if wrong <= 0.1 * len(full) and not any(((c,), of) in want for c in by):
                want[by, of] = (len(full), wrong)
    names = {(",".join(columns[c] for c in by), columns[of]): v for (by, of), v in want.items()}
    assert {(r["determinant"], r["dependent"]): (r["records"], r["exceptions"]) for r in found.collect()} == names
    assert ("a,b", "both") in names and ("a", "group") in names
