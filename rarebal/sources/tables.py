"""Loading the study's stored Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebal.operators.repeats import split_by_repeats

# Name of the hidden column that identifies a stored row for keyed randomness.
ROW_KEY = "_row_key"
#: Copies of a frequent row that one task emits together.
COPIES_TOGETHER = 10_000
#: A row is frequent if it holds more than one in so many rows.
FREQUENT = 64


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _has_frequent_rows(df: DataFrame) -> bool:
    """Whether one row may fill a large part of the table. Then its first cells do so too, and two neighbouring
    quantiles of their hashes are equal. Takes one pass over these cells."""
    quantiles = [n / FREQUENT for n in range(1, FREQUENT)]
    found = df.agg(F.percentile_approx(F.xxhash64(*df.columns[:2]), quantiles, 1000)).first()[0] or []
    return len(set(found)) < len(found)


def with_row_key(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The rows (or some of their ``columns``) with ``_row_key``, which identifies each for keyed sampling and splitting.

    It is a hash of the whole row and a number that tells equal rows apart. So it depends neither on
    how the rows are stored nor on partitioning, and exact repeats are still drawn independently.
    Rows without an equal one pass as they are. Equal rows are counted by a hash aggregate, combined before the
    shuffle, and emitted again. Only ``columns`` and the hash are shuffled. The copies of a frequent row are emitted
    by many tasks.
    """
    kept = list(columns or df.columns)
    hashed = df.select(*kept, F.xxhash64(*df.columns).alias("_row"))
    once, again = split_by_repeats(hashed, ["_row"])
    counted = again.groupBy(*kept, "_row").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    last = F.col("_n") - 1
    few, ranges = counted, None
    if _has_frequent_rows(df):
        few = counted.where(F.col("_n") <= COPIES_TOGETHER)
        starts = F.explode(F.sequence(F.lit(0), last, F.lit(COPIES_TOGETHER))).alias("_from")
        # With a set number, adaptive execution does not merge these small partitions again.
        many = (
            counted.where(F.col("_n") > COPIES_TOGETHER)
            .select(*kept, "_row", starts, last.alias("_last"))
            .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        )
        ranges = many.select(*kept, "_row", "_from", F.least("_last", F.col("_from") + (COPIES_TOGETHER - 1)).alias("_to"))
    copies = few.select(*kept, "_row", F.lit(0).alias("_from"), last.alias("_to"))
    copies = copies if ranges is None else copies.union(ranges)
    copies = copies.select(*kept, "_row", F.explode(F.sequence("_from", "_to")).alias("_copy_no"))
    copies = once.withColumn("_copy_no", F.lit(0)).union(copies)
    return copies.select(*kept, F.struct(F.col("_row").alias("row"), F.col("_copy_no").alias("copy")).alias(ROW_KEY))


def with_row_key_where(df: DataFrame, drawn: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """:func:`with_row_key` for the rows of which some are to be drawn. The others pass without a shuffle, and their
    key is NULL."""
    keyed = with_row_key(df.where(drawn), columns)
    others = df.where(~F.coalesce(drawn, F.lit(False))).select(
        *(columns or df.columns), F.lit(None).cast(keyed.schema[ROW_KEY].dataType).alias(ROW_KEY))
    return keyed.union(others)


def read_table(spark: SparkSession, data_dir: str, name: str, *, row_key: bool = False) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with a row key if asked (see :func:`with_row_key`)."""
    df = spark.read.parquet(table_path(data_dir, name))
    return with_row_key(df) if row_key else df
