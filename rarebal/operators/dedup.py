"""Deduplication of landed rows.

Rows that have no other to compare with pass without a shuffle (see :mod:`rarebal.operators.repeats`). For the
others both operators aggregate rather than window: a window sends every row of a key to one task, while an
aggregate combines rows inside each map task first, so a key that holds a large share of the table
(a patient sent many times, a file loaded twice) still becomes one small record per task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebal.operators.repeats import split_by_repeats


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (compared left to right).

    Rows that tie on every ``order`` column are resolved by the remaining columns, so the result is
    deterministic. Output columns keep the input's order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    once, again = split_by_repeats(df, keys)
    best = again.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return once.union(best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns]))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) collapse to one."""
    once, again = split_by_repeats(df, df.columns)
    return once.union(again.dropDuplicates())
