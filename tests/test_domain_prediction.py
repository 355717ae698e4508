"""Domains predicted for records that lack one."""

from __future__ import annotations

from pyspark.sql import functions as F

from incidentlens.plans import classify_jobs
from incidentlens.sources.incidents import as_incidents, clean_null_tokens, read_incidents


def test_clear_descriptions_get_their_main_domain(spark, medium_dir):
    got = classify_jobs.missing_domain_prediction(spark, medium_dir).cache()
    rows = clean_null_tokens(read_incidents(spark, medium_dir)).where("crime_description is not null and city is not null")
    wanted = rows.where("crime_domain is null").select("report_id", "crime_description").distinct()
    assert got.count() == wanted.count() == got.join(wanted, "report_id").count() > 0
    main = rows.where("crime_domain is not null").groupBy("crime_description").agg(F.mode("crime_domain").alias("main"), F.count("*").alias("n"))
    hits = got.join(wanted, "report_id").join(main.where("n >= 100"), "crime_description").agg(F.avg((F.col("predicted_domain") == F.col("main")).cast("int"))).first()[0]
    assert hits >= 0.8


def test_no_record_to_learn_from(spark, tmp_path):
    rows = spark.createDataFrame([(1, "ARSON", "A", None), (1, "ARSON", "A", None), (2, None, "A", None)],
                                 "report_id long, crime_description string, city string, crime_domain string")
    as_incidents(rows.withColumn("Date", F.lit("01-01-2024"))).write.parquet(str(tmp_path / "incident_reports.parquet"))
    assert [tuple(r) for r in classify_jobs.missing_domain_prediction(spark, str(tmp_path)).collect()] == [(1, None)]
