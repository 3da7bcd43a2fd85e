"""How far the categories of new rows have moved from those of the training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarebal.operators.encoding import unpivot_pairs


def category_drift(training: DataFrame, rows: DataFrame, period: Column, columns: Sequence[str]) -> DataFrame:
    """Per period of ``rows`` and column: ``period``, ``column_name``, ``row_count`` and ``drift``.

    Drift is half the sum, over all values on either side, of the difference between a value's shares of the
    period's rows and of the training rows: 0 for equal shares, 1 if no value is shared. NULL is a value.
    Without training rows drift is NULL.

    Both tables are counted per value first. Values that a period lacks are those training rows that its own
    values leave over, so they need no rows of their own.
    """
    known = unpivot_pairs(training, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_trained"))
    totals = known.groupBy(F.col("column_name").alias("_of")).agg(F.sum("_trained").alias("_total"))
    counts = unpivot_pairs(rows.withColumn("period", period), columns, "period").groupBy(
        "period", "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    known = known.withColumnsRenamed({"column_name": "_column", "value": "_value"})
    same = (F.col("column_name") == F.col("_column")) & F.col("value").eqNullSafe(F.col("_value"))
    sizes = rows.groupBy(period.alias("_period")).agg(F.count(F.lit(1)).alias("row_count"))
    joined = counts.join(known, same, "left").join(totals, F.col("column_name") == F.col("_of"), "left").join(
        sizes, F.col("period").eqNullSafe(F.col("_period")))

    def exact(c: str) -> Column:
        return F.coalesce(c, F.lit(0)).cast("decimal(19,0)")

    # Over the common denominator row_count * total all terms are whole numbers.
    differs = F.sum(F.abs(exact("_n") * exact("_total") - exact("_trained") * exact("row_count")))
    left_over = exact("row_count") * (exact("_total") - F.sum(exact("_trained")))
    whole = 2.0 * F.col("row_count").cast("double") * F.col("_total").cast("double")
    return joined.groupBy("period", "column_name", "row_count", "_total").agg(
        (differs + left_over).cast("double").alias("_sum")
    ).select("period", "column_name", "row_count", (F.col("_sum") / whole).alias("drift"))
