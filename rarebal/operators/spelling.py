"""One spelling per category level.

Values are spellings of one level if they are equal without regard to case, to white space, and to whether words
are joined by blanks, underscores or hyphens. The most frequent spelling stands for all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarebal.operators.encoding import unpivot_pairs
from rarebal.operators.joins import stored

_GAP = r"[ \t\n\r\x0B\f_-]+"


def normal_form(value: str | Column) -> Column:
    """What all spellings of a level have in common."""
    return F.trim(F.regexp_replace(F.lower(value), _GAP, " "))


def replaced_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name``, ``value``, ``replacement`` and ``row_count`` of every spelling that isn't its level's most
    frequent one (ties: the first in code-point order). One aggregate over the table."""
    counts = unpivot_pairs(df, columns).where("value IS NOT NULL").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count"))
    level = Window.partitionBy("column_name", normal_form("value"))
    best = F.first("value").over(level.orderBy(F.desc("row_count"), "value"))
    return counts.withColumn("replacement", best).where("value != replacement").select(
        "column_name", "value", "replacement", "row_count")


def harmonise_spelling(df: DataFrame, columns: Sequence[str], rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows with one spelling per level in each of ``columns``, and the stored report of what was replaced.

    If only some ``rows`` of the table are wanted, they get the spellings that are most frequent in all of it.
    NULL stays NULL. Only replaced spellings are looked up; they are few, so the lookups are broadcast.
    """
    report = stored(replaced_spellings(df, columns))
    out = df if rows is None else rows
    for c in columns:
        new = report.where(F.col("column_name") == c).select(F.col("value").alias("_old"), F.col("replacement").alias("_new"))
        out = out.join(new, F.col(c) == F.col("_old"), "left").withColumn(c, F.coalesce("_new", c)).drop("_old", "_new")
    return out, report


def spelled_like(df: DataFrame, spelled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows with categories in the spelling of ``spelled``, which has one per level. Levels that it lacks stay."""
    levels = stored(unpivot_pairs(spelled, columns).where("value IS NOT NULL").distinct())
    out = df
    for c in columns:
        own = levels.where(F.col("column_name") == c).select(normal_form("value").alias("_form"), F.col("value").alias("_new"))
        out = out.join(own, normal_form(c) == F.col("_form"), "left").withColumn(c, F.coalesce("_new", c)).drop("_form", "_new")
    return out
