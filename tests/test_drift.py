"""Shifts in the shares of categories, on made-up records."""

from __future__ import annotations

import datetime as dt
import random

from incidentlens.operators.drift import value_shifts

KINDS = "reported_at timestamp_ntz, weapon string, same string"


def month(number: int) -> dt.datetime:
    return dt.datetime(2020 + number // 12, number % 12 + 1, 15)


def test_a_planted_shift_is_found_and_chance_is_not(spark):
    rng = random.Random(1)
    rows = []
    for number in range(30):
        # From month 20 on, a tenth of the knives are recorded under a new name.
        for weapon in rng.choices(["knife", "gun", None, "NA"], [6, 3, 0.5, 0.5], k=1500):
            renamed = number >= 20 and weapon == "knife" and rng.random() < 0.1
            rows.append((month(number), "blade" if renamed else weapon, "x"))
        # Texts that occur once are no shift.
        rows += [(month(number), f"text {number} {i}", "x") for i in range(20)]
    got = {(r["column_name"], r["period"]): r for r in value_shifts(spark.createDataFrame(rows, KINDS), ["weapon", "same"]).collect()}
    assert len(got) == 2 * 18
    first = got["weapon", month(20).date().replace(day=1)]
    assert first["drifted"] and first["records"] == 1520 and 0.04 < first["shifted_share"] < 0.12
    assert not any(got["weapon", month(n).date().replace(day=1)]["drifted"] for n in range(12, 20))
    same = [r for (name, _), r in got.items() if name == "same"]
    assert all(r["shifted_share"] == 0 and r["deviation"] is None and not r["drifted"] for r in same)


def test_no_records_and_no_full_year(spark):
    short = spark.createDataFrame([(month(n), "gun", None) for n in range(12)], KINDS)
    assert value_shifts(short, ["weapon", "same"]).count() == value_shifts(short.where("false"), ["weapon"]).count() == 0
