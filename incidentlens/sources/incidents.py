"""Incident records: fixed schema, column resolution and missing-value tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from incidentlens.functions.numbers import nan_to_null
from incidentlens.functions.text import null_if_token
from incidentlens.sources.tables import table_path

INCIDENT_SCHEMA = StructType(
    [
        StructField("report_id", LongType()),
        StructField("reported_at", TimestampNTZType()),
        StructField("date_of_occurrence", StringType()),
        StructField("city", StringType()),
        StructField("state_ut", StringType()),
        StructField("crime_code", IntegerType()),
        StructField("crime_description", StringType()),
        StructField("victim_age", DoubleType()),
        StructField("victim_gender", StringType()),
        StructField("weapon_used", StringType()),
        StructField("crime_domain", StringType()),
        StructField("police_deployed", IntegerType()),
        StructField("case_closed", StringType()),
        StructField("date_case_closed", TimestampNTZType()),
    ]
)

NUMERIC_COLUMNS = ("report_id", "crime_code", "victim_age", "police_deployed")
TEXT_COLUMNS = tuple(f.name for f in INCIDENT_SCHEMA.fields if isinstance(f.dataType, StringType))

# Header spellings an incident export may use, in order of preference.
DATE_CANDIDATES = ("date_of_occurrence", "Date of Occurrence", "Date")
LOCATION_CANDIDATES = ("city", "City", "City_enc", "Location", "location")


def as_incidents(raw: DataFrame) -> DataFrame:
    """``raw`` with the names and types of the incident schema.

    Its date and location columns are found by their known headers; an error
    names the one that is missing.  Other columns it lacks are NULL.
    """
    date_col, location_col = resolve_incident_columns(raw)
    source = {"date_of_occurrence": date_col, "city": location_col}
    out = []
    for field in INCIDENT_SCHEMA.fields:
        name = source.get(field.name, field.name)
        column = F.lit(None) if name not in raw.columns else F.col(f"`{name}`")
        same = name in raw.columns and raw.schema[name].dataType == field.dataType
        out.append((column if same else column.try_cast(field.dataType)).alias(field.name))
    return raw.select(*out)


def read_incidents(spark: SparkSession, data_dir: str, name: str = "incident_reports") -> DataFrame:
    """Raw incident rows in the incident schema, whatever the file calls its date
    and location columns."""
    return as_incidents(spark.read.parquet(table_path(data_dir, name)))


def read_incident_csv(spark: SparkSession, path: str) -> DataFrame:
    """Incident rows from delimited text with a header."""
    return as_incidents(spark.read.csv(path, header=True))


def clean_null_tokens(df: DataFrame) -> DataFrame:
    """Missing-value tokens in text columns and NaN in doubles become NULL."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = null_if_token(c)
        elif isinstance(field.dataType, DoubleType):
            c = nan_to_null(c)
        out.append(c.alias(field.name))
    return df.select(*out)


def resolve_column(df: DataFrame, candidates: Sequence[str], role: str) -> str:
    """The first candidate header present in ``df``; an error names the role."""
    for name in candidates:
        if name in df.columns:
            return name
    raise ValueError(f"no {role} column: expected one of {', '.join(candidates)}; found {', '.join(df.columns)}")


def resolve_incident_columns(
    df: DataFrame,
    date_candidates: Sequence[str] = DATE_CANDIDATES,
    location_candidates: Sequence[str] = LOCATION_CANDIDATES,
) -> tuple[str, str]:
    """Names of the date and location columns of an incident table."""
    return resolve_column(df, date_candidates, "date"), resolve_column(df, location_candidates, "location")
