"""Occurrence times as text, in each accepted spelling and in ones that only look alike,
all made up for the tests."""

from __future__ import annotations

import datetime as dt

from incidentlens.functions.dates import parse_with_formats

TIMES = {
    "12-31-2023 23:59": dt.datetime(2023, 12, 31, 23, 59), "02-29-2024": dt.datetime(2024, 2, 29), "2024-01-02": dt.datetime(2024, 1, 2),
    "2024-01-02 03:04:05": dt.datetime(2024, 1, 2, 3, 4, 5), "2024-01-02 03:04:60": dt.datetime(2024, 1, 2, 3, 5), "0001-01-01": dt.datetime(1, 1, 1),
    **dict.fromkeys([
        None, "", "N/A", "02-29-2023", "31-12-2023", "13-01-2024 10:00", "00-10-2024", "12-31-2023 24:00", "12-31-2023 10:60", "2024-01-02 03:04:61", "2024-01-02 03:04", "01/02/2024",
        " 01-02-2024", "01-02-2024 ", "01-02-2024\n", "01-02-2024 10:00\n", "x 01-02-2024", "1-2-2024", "01-02-24", "+1-02-2024", "01- 2-2024", "٠١-02-2024", "2024-01-02T03:04:05", "01-02-2024 10:00:00",
    ]),
}


def test_texts_are_read_by_the_format_that_fits_them_whole(spark):
    rows = spark.createDataFrame([(t,) for t in TIMES], "t string").select("t", parse_with_formats("t").alias("at"))
    assert {r["t"]: r["at"] for r in rows.collect()} == TIMES


def test_fields_are_found_wherever_a_format_has_them(spark):
    row = spark.createDataFrame([("at 04h05 on 02.01.2024",)], "t string").select(parse_with_formats("t", ["dd.MM.yyyy", "at HHhmm on dd.MM.yyyy"]))
    assert row.first()[0] == dt.datetime(2024, 1, 2, 4, 5)


def test_a_text_is_matched_once_for_each_format(spark):
    parsed = spark.createDataFrame([], "t string").select(parse_with_formats("t", ["yyyy-MM-dd HH:mm:ss"]).alias("at"))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("rlike") + plan.count("regexp_extract") <= 1
