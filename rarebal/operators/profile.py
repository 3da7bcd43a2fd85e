"""Profiling: missing cells, schema, shape and previews. Each is one distributed aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarebal.functions.missing import DEFAULT_MARKERS, is_missing


def _missing(df: DataFrame, c: str, markers: Sequence[str]) -> Column:
    return is_missing(F.col(c), markers, df.schema[c].dataType)


def flag_missing(df: DataFrame, columns: Sequence[str], markers: Sequence[str] = DEFAULT_MARKERS,
                 suffix: str = "_missing") -> DataFrame:
    """Add one never-NULL boolean ``<column><suffix>`` per profiled column."""
    return df.withColumns({f"{c}{suffix}": _missing(df, c, markers) for c in columns})


def missing_counts(df: DataFrame, columns: Sequence[str],
                   markers: Sequence[str] = DEFAULT_MARKERS) -> DataFrame:
    """One row: per profiled column, how many cells are missing (a column named as the profiled one)."""
    return df.agg(*[F.count_if(_missing(df, c, markers)).alias(c) for c in columns])


def missing_counts_long(df: DataFrame, columns: Sequence[str],
                        markers: Sequence[str] = DEFAULT_MARKERS) -> DataFrame:
    """One row per profiled column: column_name, missing_count, row_count (one pass over the table)."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(_missing(df, c, markers)).alias(f"_m{i}") for i, c in enumerate(columns)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count"),
                 F.col("_rows").alias("row_count"))
        for i, c in enumerate(columns)
    ])
    return wide.select(F.inline(rows))


def missing_counts_by(df: DataFrame, key: str | Sequence[str], columns: Sequence[str],
                      markers: Sequence[str] = DEFAULT_MARKERS) -> DataFrame:
    """Per key value: row_count and ``<column>_missing`` counts. Partial aggregation runs before the
    shuffle, so a key holding a large share of the rows costs one small record per task."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(_missing(df, c, markers)).alias(f"{c}_missing") for c in columns],
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: position (from 1), column_name, data_type (Spark's simple type name) and
    non_null, the count of non-NULL values (NaN counts as a value)."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f.name)).alias(f"_n{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_n{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row_count (repeats counted) and column_count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a per-partition top-n, then a merge)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
