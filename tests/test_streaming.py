"""Streaming tables equal the batch results, across stops and late records."""

from __future__ import annotations

import datetime as dt

import pytest

from incidentlens.operators.panel import monthly_panel
from incidentlens.plans import panel_jobs, stream_jobs
from incidentlens.sources.incidents import INCIDENT_SCHEMA, as_incidents
from incidentlens.streaming import monthly, tables
from tests.conftest import assert_same_rows, normalized


def land(spark, folder, name, rows):
    """One arriving file of made-up incidents."""
    df = as_incidents(spark.createDataFrame(rows, "date_of_occurrence string, city string"))
    df.coalesce(1).write.parquet(str(folder / name))


def refresh(spark, landed, out):
    records = monthly.incident_stream(spark, str(landed / "*"), str(landed), files_per_trigger=1)
    return monthly.current_panel(spark, monthly.run_until_caught_up(spark, records, str(out), True)[1])


def same_as_batch(spark, panel, landed):
    batch = monthly_panel(spark.read.schema(INCIDENT_SCHEMA).parquet(*[str(p) for p in landed.iterdir()]))
    assert normalized(panel.collect()) == normalized(batch.select(*panel.columns).collect())


def test_panel_after_a_stop_between_files_and_a_late_record(spark, tmp_path, monkeypatch):
    landed, out = tmp_path / "landed", tmp_path / "out"
    land(spark, landed, "a", [("03-01-2024", "A"), ("03-02-2024", "A"), ("05-01-2024", None), ("junk", "B")])
    land(spark, landed, "b", [("04-01-2024", "A"), ("04-01-2024", "B")])

    write = monthly.add_changes

    def stop_in_second_panel_write(rows, table_dir, batch_id):
        if batch_id == 1 and table_dir.endswith("panel"):
            raise RuntimeError("stopped")
        write(rows, table_dir, batch_id)

    monkeypatch.setattr(monthly, "add_changes", stop_in_second_panel_write)
    with pytest.raises(Exception, match="stopped"):
        refresh(spark, landed, out)
    monkeypatch.setattr(monthly, "add_changes", write)
    same_as_batch(spark, refresh(spark, landed, out), landed)

    land(spark, landed, "c", [("01-15-2023", "A"), ("03-09-2024", "A"), ("05-02-2024", None)])
    panel = refresh(spark, landed, out)
    same_as_batch(spark, panel, landed)
    assert panel.where("location = 'A'").count() == 3


def test_changes_before_a_snapshot_are_not_read_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOT_BATCHES", 2)
    landed, out = tmp_path / "landed", tmp_path / "out"
    for n in range(3):
        land(spark, landed, f"f{n}", [(f"0{n + 1}-01-2024", "A"), ("01-05-2024", "B"), ("01-05-2024", None)])
    same_as_batch(spark, refresh(spark, landed, out), landed)
    # Wrong rows in an old batch show whether anything still looks at it.
    wrong = spark.createDataFrame([("A", dt.date(2030, 1, 1), 99)], monthly.COUNT_SCHEMA)
    tables.add_changes(wrong, str(out / "monthly_counts"), 0)
    # A snapshot that was stopped half-way has no mark of success.
    (out / "monthly_counts_snapshots" / "batch=3").mkdir()
    for n in range(3, 6):
        land(spark, landed, f"f{n}", [("02-07-2024", "A"), ("01-05-2023", "B")])
    same_as_batch(spark, refresh(spark, landed, out), landed)


def test_streaming_jobs_match_reference_sql(spark, small_dir):
    assert_same_rows(stream_jobs.streaming_monthly_counts(spark, small_dir), panel_jobs.MONTHLY_COUNTS_SQL, small_dir)
    assert_same_rows(stream_jobs.streaming_panel_refresh(spark, small_dir), panel_jobs.MONTHLY_PANEL_SQL, small_dir)
