"""The animated map's features over made-up rows with gaps and repeats."""

from __future__ import annotations

import datetime as dt
import json

from incidentlens.plans import geo_jobs
from incidentlens.sources.incidents import INCIDENT_SCHEMA

PLACES = [
    ("Agra", None, 78.0, "primary"), ("Agra", 27.2, 78.1, "fallback"), ("Pune", 18.5, 73.9, "primary"), ("Pune", 1.0, 2.0, "fallback"),
    ("Delhi", 28.6, float("nan"), "primary"), ("Surat", 21.2, 72.8, "primary"), ("", 5.0, 6.0, "primary"),
]


def tables(spark, folder, rows) -> str:
    at = dt.datetime(2024, 6, 1)
    incidents = [(i, at, date, city, *[None] * 10) for i, date, city in rows]
    spark.createDataFrame(incidents, INCIDENT_SCHEMA).write.parquet(f"{folder}/incident_reports.parquet")
    spark.createDataFrame(PLACES, "place_name string, lat double, lon double, source string").write.parquet(f"{folder}/place_coordinates.parquet")
    return str(folder)


def test_features_of_odd_rows(spark, tmp_path):
    rows = [
        (1, "01-31-2024 10:00", "Pune"), (1, "01-31-2024 10:00", "Pune"), (2, "2024-01-02", "Pune"), (3, "2024-02-30", "Pune"), (4, None, "Surat"),
        (5, "03-01-2024", "Agra"), (6, "03-01-2024", None), (7, "03-01-2024", "Delhi"), (8, "03-01-2024", "Nowhere"), (9, "03-01-2024", ""), (10, "", "Agra"),
    ]
    found = geo_jobs.timestamped_geojson_features(spark, tables(spark, tmp_path, rows))
    jan, mar = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert sorted(map(tuple, found.collect())) == [
        ("", mar, 6.0, 5.0, "2024-03-01", " — Crimes: 1", 1),
        ("Agra", mar, 78.1, 27.2, "2024-03-01", "Agra — Crimes: 1", 1),
        ("Pune", jan, 73.9, 18.5, "2024-01-01", "Pune — Crimes: 3", 3),
    ]
    months = {r["period"]: json.loads(r["document"]) for r in geo_jobs.geojson_period_collections(spark, str(tmp_path)).collect()}
    assert {p: [f["properties"]["crime_count"] for f in d["features"]] for p, d in months.items()} == {jan: [3], mar: [1, 1]}


def test_no_incidents_give_no_features(spark, tmp_path):
    assert geo_jobs.timestamped_geojson_features(spark, tables(spark, tmp_path, [])).count() == 0


def test_incidents_are_read_once_for_all_uses_of_the_features(spark, tmp_path):
    features = geo_jobs.located_features(spark, tables(spark, tmp_path, [(1, "2024-01-02", "Pune")]))
    assert {f.rsplit("/", 2)[-2] for f in features.inputFiles()} == {"place_coordinates.parquet"}
