"""Class counts and rebalancing of a binary label.

Rebalancing is a single narrow pass: every row gets a copy count (1 for the class left alone, a
fixed or random number for the resampled class) and a generator emits that many copies. There is
no union of two scans and no shuffle; random copy counts are keyed on row identity, so the result
does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarebal.functions.keyed_random import keyed_uniform, poisson_copies

COPY = "_copy"


def _c(label: str | Column) -> Column:
    return F.col(label) if isinstance(label, str) else label


def class_counts(df: DataFrame, label: str | Column, name: str = "stroke") -> DataFrame:
    """Rows per label value (NULL is its own group)."""
    return df.groupBy(_c(label).alias(name)).agg(F.count(F.lit(1)).alias("count"))


@dataclass(frozen=True)
class ClassSizes:
    majority: int
    minority: int

    @property
    def ratio(self) -> float | None:
        return self.majority / self.minority if self.minority else None

    @property
    def ratio_floor(self) -> int | None:
        return self.majority // self.minority if self.minority else None


def class_sizes(df: DataFrame, label: str | Column, majority: int = 0, minority: int = 1) -> ClassSizes:
    """Both class counts from one aggregate (two numbers reach the driver)."""
    row = df.agg(F.count_if(_c(label) == F.lit(majority)).alias("n0"),
                 F.count_if(_c(label) == F.lit(minority)).alias("n1")).first()
    return ClassSizes(int(row["n0"]), int(row["n1"]))


def imbalance_ratio(df: DataFrame, label: str | Column, majority: int = 0, minority: int = 1) -> DataFrame:
    """One row: majority_count, minority_count, ratio (n0/n1) and ratio_floor (n0 div n1); both ratios
    NULL when the minority class is empty. Computed entirely in Spark."""
    counts = df.agg(F.count_if(_c(label) == F.lit(majority)).alias("majority_count"),
                    F.count_if(_c(label) == F.lit(minority)).alias("minority_count"))
    n0, n1 = F.col("majority_count"), F.col("minority_count")
    return counts.select(
        "majority_count", "minority_count",
        F.when(n1 != 0, n0.cast("double") / n1.cast("double")).alias("ratio"),
        F.when(n1 != 0, F.expr("majority_count div minority_count")).cast("bigint").alias("ratio_floor"),
    )


def _check(sizes: ClassSizes, need_ratio: bool) -> None:
    if sizes.minority == 0:
        raise ValueError("cannot rebalance: the minority class has no rows")
    if need_ratio and sizes.majority // sizes.minority == 0:
        raise ValueError(
            f"cannot rebalance: the minority class ({sizes.minority} rows) is larger than the "
            f"majority class ({sizes.majority} rows), so the truncated ratio is 0")


def _with_copies(df: DataFrame, label: Column, copies_minority: Column, copies_majority: Column,
                 majority: int, minority: int, keep_copy_index: bool) -> DataFrame:
    """Emit each row of the two classes as many times as its copy count says."""
    copies = (F.when(label == F.lit(minority), copies_minority)
              .when(label == F.lit(majority), copies_majority))
    exploded = df.where(label.isin(majority, minority)).select(
        *[F.col(c) for c in df.columns],
        F.posexplode(F.array_repeat(F.lit(0), F.coalesce(copies, F.lit(0)))).alias(COPY, "_unused"))
    exploded = exploded.drop("_unused")
    return exploded if keep_copy_index else exploded.drop(COPY)


def replication_factor(sizes: ClassSizes) -> int:
    """How often replication repeats each minority row: floor(n0 / n1)."""
    _check(sizes, need_ratio=True)
    return sizes.majority // sizes.minority


def oversample_replicate(df: DataFrame, label: str | Column, *, majority: int = 0, minority: int = 1,
                         sizes: ClassSizes | None = None, keep_copy_index: bool = False) -> DataFrame:
    """Every majority row once and every minority row exactly floor(n0 / n1) times."""
    sizes = sizes or class_sizes(df, label, majority, minority)
    return _with_copies(df, _c(label), F.lit(replication_factor(sizes)), F.lit(1), majority, minority, keep_copy_index)


def oversample_random(df: DataFrame, label: str | Column, key: Sequence[str | Column], seed: str, *,
                      majority: int = 0, minority: int = 1, sizes: ClassSizes | None = None,
                      keep_copy_index: bool = False) -> DataFrame:
    """Every majority row once; each minority row a Poisson(n0 / n1) number of times (possibly zero),
    the distribution of ``sample(withReplacement=True, fraction=n0/n1)``, drawn from the row key."""
    sizes = sizes or class_sizes(df, label, majority, minority)
    _check(sizes, need_ratio=False)
    draw = poisson_copies(seed, key, sizes.majority / sizes.minority)
    return _with_copies(df, _c(label), draw, F.lit(1), majority, minority, keep_copy_index)


def undersample_random(df: DataFrame, label: str | Column, key: Sequence[str | Column], seed: str, *,
                       majority: int = 0, minority: int = 1, sizes: ClassSizes | None = None,
                       replace: bool = True, keep_copy_index: bool = False) -> DataFrame:
    """Every minority row once; majority rows at rate 1 / floor(n0 / n1).

    With ``replace`` (the default) each majority row appears a Poisson(1/r) number of times, so a row
    can repeat; without it each majority row is kept at most once, with probability 1/r.
    """
    sizes = sizes or class_sizes(df, label, majority, minority)
    _check(sizes, need_ratio=True)
    rate = 1.0 / (sizes.majority // sizes.minority)
    draw = poisson_copies(seed, key, rate) if replace else (keyed_uniform(seed, *key) < F.lit(rate)).cast("int")
    return _with_copies(df, _c(label), F.lit(1), draw, majority, minority, keep_copy_index)


STRATEGIES = ("oversample", "replicate", "undersample", "undersample_without_replacement")


def rebalance(df: DataFrame, label: str | Column, key: Sequence[str | Column], seed: str,
              strategy: str = "oversample", *, majority: int = 0, minority: int = 1,
              keep_copy_index: bool = False) -> DataFrame:
    """Rebalance a binary label by one of :data:`STRATEGIES`, after one aggregate for the class
    sizes. Rows whose label is neither class are left out."""
    sizes = class_sizes(df, label, majority, minority)
    common = dict(majority=majority, minority=minority, sizes=sizes, keep_copy_index=keep_copy_index)
    if strategy == "oversample":
        return oversample_random(df, label, key, seed, **common)
    if strategy == "replicate":
        return oversample_replicate(df, label, **common)
    if strategy == "undersample":
        return undersample_random(df, label, key, seed, **common)
    if strategy == "undersample_without_replacement":
        return undersample_random(df, label, key, seed, replace=False, **common)
    raise ValueError(f"unknown strategy {strategy!r}; choose one of {STRATEGIES}")
