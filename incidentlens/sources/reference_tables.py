"""Small reference tables: saved code tables and the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.sources.tables import table_path


def read_code_mappings(spark: SparkSession, data_dir: str, name: str = "code_mappings") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def code_table(mappings: DataFrame, mapping: str = "city") -> DataFrame:
    """(value, code) pairs of one saved code table; incomplete rows skipped."""
    return (
        mappings.where(F.col("mapping") == F.lit(mapping))
        .where(F.col("value").isNotNull() & F.col("code").isNotNull())
        .select(F.col("value").cast("string").alias("value"), F.col("code").cast("int").alias("code"))
    )


def read_code_csv(spark: SparkSession, path: str) -> DataFrame:
    """A code table saved as text: first two columns by position are value, code."""
    raw = spark.read.csv(path, header=True, inferSchema=False)
    first, second = raw.columns[:2]
    return (
        raw.select(F.col(f"`{first}`").alias("value"), F.col(f"`{second}`").try_cast("int").alias("code"))
        .where(F.col("value").isNotNull() & F.col("code").isNotNull())
    )


def read_place_coordinates(spark: SparkSession, data_dir: str, name: str = "place_coordinates") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
