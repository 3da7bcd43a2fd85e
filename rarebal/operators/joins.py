"""Joins against dimension tables.

Spark broadcasts a side whose size in bytes is known and below ``spark.sql.autoBroadcastJoinThreshold``,
and otherwise shuffles both sides and splits skewed keys. A stored table has a known size, so a derived
dimension is stored before it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebal.workspace import scratch_dir


def stored(dim: DataFrame) -> DataFrame:
    """The table written to the shared folder and read back, with its size known to the planner."""
    folder = scratch_dir(dim.sparkSession, "dimensions")
    dim.write.option("compression", "zstd").parquet(folder)
    return dim.sparkSession.read.schema(dim.schema).parquet(folder)


def with_lookup_flag(df: DataFrame, dim: DataFrame, df_key: str, dim_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df_key`` equals some ``dim_key`` exactly (NULL never matches)."""
    keys = dim.select(F.col(dim_key).alias("_dim_key")).where(F.col("_dim_key").isNotNull()).distinct()
    keys = keys.withColumn("_hit", F.lit(True))
    joined = df.join(keys, df[df_key] == keys["_dim_key"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_dim_key", "_hit")


def lookup(df: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Left join ``columns`` of a dimension keyed by ``key`` (unique in ``dim``) onto ``df``."""
    small = dim.select(F.col(key).alias("_dim_key"), *columns)
    return df.join(small, df[key] == small["_dim_key"], "left").drop("_dim_key")
