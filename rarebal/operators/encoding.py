"""Category encoding: level index, one-hot blocks and assembled feature arrays.

Levels of a column are its distinct exact values in the fitting rows (case and blanks matter and
NULL is a level too), ordered by row count descending, ties by value in code-point order with NULL
last; the first level has index 0. A column with ``m`` levels gets ``m - 1`` one-hot slots: the last
level, and any value absent from the fitting rows, is all zeros. MLlib's ``StringIndexer`` cannot
treat NULL as an ordinary level, so the fit is expressed directly:

* **fit** is one pass: the categorical columns are unpivoted to ``(column_name, value)`` pairs and
  counted with partial aggregation, so the shuffle carries one record per level per task. The level
  list is the only thing collected; a row's one-hot block is as long as that list.
* **apply** is a projection with one constant lookup table per column, so it never joins or shuffles
  the table it encodes. A value maps to its index, and the one-hot block is built around the index.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarebal.functions.arrays import one_hot
from rarebal.operators.joins import stored


def unpivot_pairs(df: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """``(column_name, value)`` rows, one per input row and column, values as text, after ``keep``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(*keep, F.inline(pairs))


def fit_category_levels(df: DataFrame, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """column_name, value, row_count and level_index (double) for every level of every column. A row of
    an aggregated table counts ``weight`` times."""
    pairs = unpivot_pairs(df, columns, *([weight] if weight else []))
    counts = pairs.groupBy("column_name", "value").agg(
        (F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))).alias("row_count"))
    order = Window.partitionBy("column_name").orderBy(
        F.col("row_count").desc(), F.col("value").asc_nulls_last())
    return counts.withColumn("level_index", (F.row_number().over(order) - 1).cast("double"))


def _constant_map(pairs: Sequence[tuple[str, int]]) -> Column:
    """A map from text to int, written as two constant texts so that the plan stays small."""
    used = set().union(*(value for value, _ in pairs))
    mark = next(chr(i) for i in range(1, 0x110000) if chr(i) not in used and not chr(i).isprintable())
    keys = F.split(F.lit(mark.join(value for value, _ in pairs)), mark, -1)
    values = F.split(F.lit(",".join(str(i) for _, i in pairs)), ",").cast("array<int>")
    return F.map_from_arrays(keys, values)


@dataclass(frozen=True)
class CategoryEncoding:
    """Fitted levels per column, in index order (``None`` stands for the NULL level)."""

    columns: tuple[str, ...]
    levels: dict[str, tuple[str | None, ...]]

    def slots(self, column: str) -> int:
        return max(len(self.levels[column]) - 1, 0)

    def index(self, column: str, source: Column | None = None) -> Column:
        """Level index as a double; NULL for a value the fit never saw."""
        c = F.col(column) if source is None else source
        levels = self.levels[column]
        known = [(v, i) for i, v in enumerate(levels) if v is not None]
        lookup = F.try_element_at(_constant_map(known), c) if known else F.lit(None).cast("double")
        null_index = levels.index(None) if None in levels else None
        on_null = F.lit(float(null_index)) if null_index is not None else F.lit(None).cast("double")
        return F.when(c.isNull(), on_null).otherwise(lookup).cast("double")

    def block(self, column: str, source: Column | None = None) -> Column:
        """One-hot block of ``m - 1`` doubles; the last level and unseen values are all zeros."""
        levels = self.levels[column]
        if len(levels) < 2:
            raise ValueError(f"column {column!r} has a single level in the fitting rows; "
                             "it cannot be one-hot encoded")
        return one_hot(self.index(column, source), self.slots(column))

    def features(self, order: Sequence[str] | None = None) -> Column:
        """The blocks concatenated in ``order`` (default: the fitted column order)."""
        return F.concat(*[self.block(c) for c in (order or self.columns)])

    def known_features(self) -> Column:
        """The blocks of all columns with more than one level; a single 0.0 if there is none."""
        blocks = [self.block(c) for c in self.columns if self.slots(c)]
        return F.concat(*blocks) if blocks else F.array(F.lit(0.0))


def fit_encoding(df: DataFrame, columns: Sequence[str], weight: str | None = None) -> CategoryEncoding:
    """Fit the level order of each column (one aggregate; only the level list reaches the driver)."""
    by_col: dict[str, list[tuple[float, str | None]]] = {c: [] for c in columns}
    for r in fit_category_levels(df, columns, weight).select("column_name", "value", "level_index").collect():
        by_col[r["column_name"]].append((r["level_index"], r["value"]))
    return CategoryEncoding(tuple(columns), {
        c: tuple(v for _, v in sorted(by_col[c], key=lambda level: level[0])) for c in columns})


def unseen_levels(fitting: DataFrame, applied: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, value, request_count: values of ``applied`` that no fitting row holds in the same
    column (exact comparison; NULL is a value)."""
    seen = unpivot_pairs(fitting, columns).distinct()
    seen = stored(seen.select(F.col("column_name").alias("_c"), F.col("value").alias("_v")))
    counted = unpivot_pairs(applied, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("request_count"))
    cond = (counted["column_name"] == seen["_c"]) & counted["value"].eqNullSafe(seen["_v"])
    return counted.join(seen, cond, "left_anti")


def save_encoding(spark, enc: CategoryEncoding, path: str) -> None:
    """Store fitted levels as a small Parquet table (column_name, position, value, level_index)."""
    rows = []
    for pos, c in enumerate(enc.columns):
        for i, v in enumerate(enc.levels[c]):
            rows.append((c, pos, v, float(i)))
    schema = "column_name string, position int, value string, level_index double"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(path)


def load_encoding(spark, path: str) -> CategoryEncoding:
    rows = spark.read.parquet(path).collect()
    columns = [c for _, c in sorted({(r["position"], r["column_name"]) for r in rows})]
    levels = {c: tuple(v for _, v in sorted((r["level_index"], r["value"]) for r in rows
                                            if r["column_name"] == c)) for c in columns}
    return CategoryEncoding(tuple(columns), levels)


def assemble_features(df: DataFrame, enc: CategoryEncoding, categorical: Sequence[str],
                      numeric: Sequence[Column] = (), output: str = "features") -> DataFrame:
    """Add ``output``: the ``numeric`` values (as doubles) followed by the one-hot blocks of
    ``categorical``, in order; NULL when a number is NULL or NaN. Blocks and numbers are computed
    once in a first projection that the concatenation reads."""
    blocks = [f"_block_{i}" for i in range(len(categorical))]
    nums = [f"_num_{i}" for i in range(len(numeric))]
    staged = df.withColumns({**{b: enc.block(c) for b, c in zip(blocks, categorical)},
                             **{n: v.cast("double") for n, v in zip(nums, numeric)}})
    parts = ([F.array(*[F.col(n) for n in nums])] if nums else []) + [F.col(b) for b in blocks]
    complete = F.lit(True)
    for n in nums:
        complete = complete & F.col(n).isNotNull() & ~F.isnan(F.col(n))
    return staged.withColumn(output, F.when(complete, F.concat(*parts))).drop(*blocks, *nums)
