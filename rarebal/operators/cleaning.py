"""Row filters, projections and type conversion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarebal.functions.numbers import convert, text_to_int

# Target types of the clinical columns of the landed intake and screening tables.
INTAKE_TYPES: dict[str, str] = {
    "age": "int",
    "hypertension": "int",
    "heart_disease": "int",
    "avg_glucose_level": "double",
    "bmi": "double",
    "stroke": "int",
}

# The five categorical columns the classifiers and PCA encode, in feature order.
CATEGORICAL: tuple[str, ...] = ("gender", "ever_married", "work_type", "residence_type", "smoking_status")

# The five numeric columns PCA places before the category blocks, in feature order.
NUMERIC: tuple[str, ...] = ("age", "hypertension", "heart_disease", "avg_glucose_level", "bmi")


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert text columns in place (positions kept) by the landed-cell rules; others pass through."""
    present = {c: t for c, t in types.items() if c in df.columns}
    return df.withColumns({c: convert(F.col(c), t) for c, t in present.items()})


def drop_marker_rows(df: DataFrame, column: str, marker: str = "Unknown") -> DataFrame:
    """Keep rows whose ``column`` is not exactly ``marker``; like SQL ``<>``, NULLs are dropped too."""
    return df.where(F.col(column) != F.lit(marker))


def label_as_int(column: str | Column) -> Column:
    """The label converted from text as an int (non-numbers NULL)."""
    c = F.col(column) if isinstance(column, str) else column
    return text_to_int(c)
