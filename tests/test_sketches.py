"""Profiles from monthly sketches, held against exact ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from incidentlens.functions.dates import month_start
from incidentlens.operators.panel import with_occurrence
from incidentlens.operators.sketches import month_sketches, range_profiles
from incidentlens.plans import profile_jobs
from incidentlens.sources.incidents import INCIDENT_SCHEMA, read_incidents


def test_trailing_years_are_near_the_exact_profiles(spark, medium_dir):
    got = profile_jobs.trailing_year_profiles(spark, medium_dir).toPandas().set_index(["range_end", "column_name"])
    columns = [*profile_jobs.SKETCHED_LABELS, *profile_jobs.SKETCHED_NUMBERS]
    rows = with_occurrence(read_incidents(spark, medium_dir)).select(month_start("occurred_at").alias("period"), *columns).toPandas()
    months = sorted(rows["period"].dropna().unique())
    assert len(got) == len(months) * len(columns)
    for end in months[::6]:
        start = dt.date(end.year - (end.month < 12), end.month % 12 + 1, 1)
        inside = rows[rows["period"].notna()]
        inside = inside[(inside["period"] >= start) & (inside["period"] <= end)]
        for c in columns:
            row, values = got.loc[(end, c)], inside[c].dropna()
            assert (row["range_start"], row["records"], row["present"]) == (start, len(inside), len(values))
            assert row["distinct_values"] == pytest.approx(values.nunique(), rel=0.08)
            if c in profile_jobs.SKETCHED_NUMBERS:
                assert (row["min"], row["max"]) == (values.min(), values.max())
                assert row["mean"] == pytest.approx(values.mean())
                for q in (25, 50, 75):
                    below, upto = (values < row[f"p{q}"]).mean(), (values <= row[f"p{q}"]).mean()
                    assert below - 0.02 <= q / 100 <= upto + 0.02


def test_deliveries_merge_and_odd_rows_have_a_place(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "date_of_occurrence string, city string, victim_age double").select(
            *[F.col(f.name) if f.name in ("date_of_occurrence", "city", "victim_age") else F.lit(None).cast(f.dataType).alias(f.name) for f in INCIDENT_SCHEMA]
        )

    first = table(("02-01-2024 10:00", "a", 10.0), ("2024-13-45", "lost", 1.0), (None, "lost", 1.0), ("03-05-2024 10:00", None, float("nan")))
    second = table(("02-09-2024 10:00", "b", 30.0), ("02-09-2024 10:00", "b", 30.0))
    sketches = month_sketches(first, ["city"], ["victim_age"]).unionByName(month_sketches(second, ["city"], ["victim_age"]))
    month = lambda m: dt.date(2024, m, 1)
    ranges = spark.createDataFrame([(month(1), month(3)), (month(1), month(3)), (month(3), month(3)), (month(5), month(9)), (month(3), month(1))], "range_start date, range_end date")
    got = {(r["range_start"].month, r["range_end"].month, r["column_name"]): tuple(r)[3:] for r in range_profiles(sketches, ranges).collect()}
    nothing = (None,) * 6
    assert got == {
        (1, 3, "city"): (4, 3, 2, *nothing),
        (1, 3, "victim_age"): (4, 3, 2, pytest.approx(70 / 3), 10.0, 10.0, 30.0, 30.0, 30.0),
        (3, 3, "city"): (1, 0, 0, *nothing),
        (3, 3, "victim_age"): (1, 0, 0, *nothing),
    }
    assert range_profiles(month_sketches(first.limit(0), ["city"], ["victim_age"]), ranges).count() == 0
