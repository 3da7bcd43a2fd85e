"""Shared pieces of the stroke-study jobs: table names, column sets and the cleaned input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebal.operators.cleaning import CATEGORICAL, INTAKE_TYPES, NUMERIC, drop_marker_rows, label_as_int
from rarebal.sources.tables import ROW_KEY, read_table, with_row_key, with_row_key_where

INTAKE = "stroke_intake"
FACILITIES = "facilities"
REQUESTS = "screening_requests"
EMBEDDINGS = "embeddings"

# Column order and text-level types of landed intake rows.
INTAKE_TEXT_TYPES: dict[str, str] = {
    "id": "bigint", "gender": "string", "age": "string", "hypertension": "string",
    "heart_disease": "string", "ever_married": "string", "work_type": "string",
    "residence_type": "string", "avg_glucose_level": "string", "bmi": "string",
    "smoking_status": "string", "stroke": "string", "facility": "string", "source_file": "string",
    "line_no": "int", "recorded_at": "timestamp", "ingested_at": "timestamp",
}

# The same columns after the clinical cells are converted to numbers.
INTAKE_TYPED_TYPES: dict[str, str] = {c: INTAKE_TYPES.get(c, t) for c, t in INTAKE_TEXT_TYPES.items()}

# Columns profiled for missing cells.
PROFILED: tuple[str, ...] = ("gender", "age", "hypertension", "heart_disease", "ever_married", "work_type",
                             "residence_type", "avg_glucose_level", "bmi", "smoking_status", "stroke")

# Landing order of intake rows, and the order that decides the current version of a record.
LANDING_ORDER: tuple[str, ...] = ("ingested_at", "source_file", "line_no")

LABEL = "_label"

# Names the job modules take from here, including the column sets and row-key helpers re-exported
# from the operators and sources.
__all__ = [
    "CATEGORICAL", "NUMERIC", "INTAKE_TYPES", "ROW_KEY", "INTAKE", "FACILITIES", "REQUESTS",
    "EMBEDDINGS", "INTAKE_TEXT_TYPES", "INTAKE_TYPED_TYPES", "PROFILED", "LANDING_ORDER", "LABEL",
    "SEED_OVER", "SEED_UNDER", "SEED_SPLIT", "SEED_FOREST", "intake", "clean", "cleaned", "stroke_label",
    "labelled", "intake_columns", "keyed_class", "with_row_key",
]

# Seeds of the random steps; each step has its own so that draws are independent.
SEED_OVER = "over"
SEED_UNDER = "under"
SEED_SPLIT = "split"
SEED_FOREST = 11


def intake(spark: SparkSession, data_dir: str, *, row_key: bool = False) -> DataFrame:
    return read_table(spark, data_dir, INTAKE, row_key=row_key)


def clean(df: DataFrame) -> DataFrame:
    """Rows whose smoking status is neither exactly 'Unknown' nor NULL; nothing else is looked at."""
    return drop_marker_rows(df, "smoking_status", "Unknown")


def cleaned(spark: SparkSession, data_dir: str, *, row_key: bool = True) -> DataFrame:
    rows = clean(intake(spark, data_dir))
    return with_row_key(rows) if row_key else rows


def stroke_label() -> Column:
    return label_as_int("stroke")


def labelled(df: DataFrame) -> DataFrame:
    """Add the int label ``_label`` and keep rows whose label is 0 or 1."""
    return df.withColumn(LABEL, stroke_label()).where(F.col(LABEL).isin(0, 1))


def keyed_class(spark: SparkSession, data_dir: str, drawn: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Cleaned, labelled rows (some columns and the label) with a row key for those of the class that is drawn from."""
    rows = labelled(cleaned(spark, data_dir, row_key=False))
    return with_row_key_where(rows, F.col(LABEL) == drawn, [*columns, LABEL] if columns else None)


def intake_columns(df: DataFrame) -> DataFrame:
    """Only the landed intake columns, in their stored order."""
    return df.select(*INTAKE_TEXT_TYPES.keys())
