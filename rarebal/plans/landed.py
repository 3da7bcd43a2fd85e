"""Jobs over landed export files (CSV folders), given the folder's path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebal.operators import profile
from rarebal.operators.cleaning import INTAKE_TYPES, cast_columns
from rarebal.plans.common import INTAKE_TEXT_TYPES, INTAKE_TYPED_TYPES
from rarebal.sources import csv as csv_io
from rarebal.sources.parquet import read_parquet, write_parquet
from rarebal.sources.replace import replace_table, version


def read_exports_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Export files read with names from the header and types inferred from the cells."""
    return csv_io.read_csv_inferred(spark, folder)


def read_exports_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Export files read with every column as text, exactly as written."""
    return csv_io.read_csv_strings(spark, folder)


def read_exports_declared(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Export files read against the typed intake schema, without inference; cells that do not fit
    become NULL and their line is kept. When ``report`` is given, the number of lines holding at
    least one such cell is written there."""
    rows = csv_io.read_csv_declared(spark, folder, INTAKE_TYPED_TYPES)
    if report is not None:
        write_parquet(rows.agg(F.count_if(F.col("_bad_cells") > 0).alias("lines_with_bad_cells")), report)
    return rows.drop("_bad_cells")


def landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Export files with their text cells as written and id, line_no and timestamps typed."""
    return csv_io.read_csv_declared(spark, folder, INTAKE_TEXT_TYPES).drop("_bad_cells")


def type_exports_in_place(spark: SparkSession, folder: str, report: str) -> DataFrame:
    """Read the export files, convert the clinical columns, report the schema and make the typed rows
    the folder's content (Parquet, so the types survive). Until then it holds the old files; a table that is
    typed already is typed again."""

    def typed() -> DataFrame:
        rows = read_parquet(spark, folder) if version(spark, folder) else landed_rows(spark, folder)
        return cast_columns(rows, INTAKE_TYPES)

    write_parquet(profile.schema_profile(typed()), report)
    return read_parquet(spark, replace_table(spark, folder, typed, write_parquet))


def normalize_types(spark: SparkSession, source: str, target: str, types: dict[str, str],
                    report: str | None = None) -> DataFrame:
    """Read a CSV folder as text, convert the named columns by the landed-cell rules, optionally
    report the resulting schema, and store the typed table as Parquet at ``target``. When
    ``target`` is ``source`` the typed table takes the place of the CSV files."""

    def typed() -> DataFrame:
        return cast_columns(csv_io.read_csv_strings(spark, source), types)

    if report is not None:
        write_parquet(profile.schema_profile(typed()), report)
    if target.rstrip("/") == source.rstrip("/"):
        return read_parquet(spark, replace_table(spark, target, typed, write_parquet))
    write_parquet(typed(), target)
    return read_parquet(spark, target)
