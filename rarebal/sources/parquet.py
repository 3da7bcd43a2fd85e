"""Parquet sink: keeps column types, NULLs and NaNs exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet. An existing folder is an error unless ``mode="overwrite"``, which
    jobs use only for folders they own."""
    df.write.mode(mode).option("compression", "zstd").parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
