"""How well a score ranks rows of a binary label, from counts per score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def area_under_curve(scored: DataFrame, group: Sequence[str], score: str, ones: str | Column, zeros: str | Column,
                     *others: Column) -> DataFrame:
    """Per group: ``auc``, and further aggregates of ``scored`` if given.

    ``ones`` and ``zeros`` count the rows of each label that a row of ``scored`` stands for. The area is the share
    of pairs of a one and a zero in which the one scores higher, equal scores counting half. It is exact: rows
    are summed per distinct score, and each score then needs only the number of zeros below it. NULL without
    pairs.
    """
    sums = scored.groupBy(*group, score).agg(F.sum(ones).alias("_ones"), F.sum(zeros).alias("_zeros"))
    below = F.sum("_zeros").over(Window.partitionBy(*group).orderBy(score).rowsBetween(Window.unboundedPreceding, -1))
    ranked = sums.withColumn("_won", F.col("_ones") * (F.coalesce(below, F.lit(0)) + F.col("_zeros") / 2.0))
    pairs = F.sum("_ones").cast("double") * F.sum("_zeros").cast("double")
    areas = ranked.groupBy(*group).agg(F.when(pairs > 0, F.sum("_won") / pairs).alias("auc"))
    if not others:
        return areas
    totals = scored.groupBy(*group).agg(*others)
    return totals.join(areas, list(group))
