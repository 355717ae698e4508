"""Validation of made-up incident records with gaps, repeats and unreadable dates."""

from __future__ import annotations

import datetime as dt

from incidentlens.plans import panel_jobs
from incidentlens.sources.incidents import INCIDENT_SCHEMA

AT = dt.datetime(2024, 6, 1)
CASES = [
    (1, "01-02-2024", "Pune", "THEFT", "Other", True, True, None),
    (2, "01-02-2024", "", "", "", True, True, None),
    (3, "02-30-2024", "Pune", "THEFT", "Other", False, True, "bad_date"),
    (4, None, None, None, None, False, False, "bad_date,missing_description,missing_domain,missing_city"),
    (5, "2024-01-02", None, "THEFT", "Other", True, False, "missing_city"),
    (6, "", "Pune", None, "Other", False, False, "bad_date,missing_description"),
    (6, "", "Pune", None, "Other", False, False, "bad_date,missing_description"),
    (7, "01-02-2024 10:00", "Pune", "THEFT", None, True, False, "missing_domain"),
]


def incidents(spark, cases):
    rows = [(i, AT, date, city, None, None, what, None, None, None, domain, None, None, None) for i, date, city, what, domain, *_ in cases]
    return spark.createDataFrame(rows, INCIDENT_SCHEMA)


def test_records_are_checked_and_unusable_ones_set_aside(spark, tmp_path, monkeypatch):
    incidents(spark, CASES).write.parquet(f"{tmp_path}/incident_reports.parquet")
    monkeypatch.setattr(panel_jobs, "new_run_dir", lambda spark, job: f"{tmp_path}/{job}")
    found = panel_jobs.incident_validation(spark, str(tmp_path))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((i, ok, ok, usable, why)) for i, *_, ok, usable, why in CASES)
    aside = spark.read.parquet(f"{tmp_path}/incident_validation/quarantine")
    assert aside.columns == [*INCIDENT_SCHEMA.names, "date_ok", "panel_ok", "classifier_ok", "reason"]
    assert sorted((r["report_id"], r["reason"]) for r in aside.collect()) == sorted((i, why) for i, *_, ok, usable, why in CASES if not ok and not usable)


def test_each_date_is_parsed_once(spark):
    checked = panel_jobs.validate_incidents(incidents(spark, []), ["yyyy-MM-dd"]).select("date_ok", "panel_ok", "classifier_ok", "reason")
    assert checked._jdf.queryExecution().optimizedPlan().toString().lower().count("try_make_timestamp") == 1
