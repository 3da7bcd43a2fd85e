"""Array helpers for feature vectors kept as ``array<double>`` at table edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_hot(index: Column, slots: int) -> Column:
    """``slots`` doubles, 1.0 at position ``index`` and 0.0 elsewhere; a NULL or out-of-range index
    gives all zeros (the dropped last level and unseen values). The expression has the same size
    for any number of slots, and evaluates ``index`` once."""

    def block(i: Column) -> Column:
        hot = F.concat(F.array_repeat(F.lit(0.0), i), F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), F.lit(slots - 1) - i))
        return F.when((i >= 0) & (i < slots), hot).otherwise(F.array_repeat(F.lit(0.0), F.lit(slots)))

    return F.get(F.transform(F.array(index.cast("int")), block), F.lit(0))


def dot(values: Column, weights: Sequence[float]) -> Column:
    """Dot product of an array column with a literal weight vector, as one arithmetic expression."""
    if not weights:
        return F.lit(0.0)
    expr = None
    for j, w in enumerate(weights):
        term = values.getItem(j) * F.lit(float(w))
        expr = term if expr is None else expr + term
    return expr


def vector_text(values: Column) -> Column:
    """Bracketed, comma-separated text of an array of doubles, e.g. ``[0.0,1.0]``."""
    return F.concat(F.lit("["), F.array_join(values.cast("array<string>"), ","), F.lit("]"))


def parse_vector_text(text: Column) -> Column:
    """Inverse of :func:`vector_text`; ``[]`` gives an empty array, NULL stays NULL."""
    inner = F.regexp_replace(F.trim(text), r"^\[|\]$", "")
    return F.when(text.isNull(), F.lit(None).cast("array<double>")).when(
        inner == F.lit(""), F.array().cast("array<double>")
    ).otherwise(F.split(inner, ",").cast("array<double>"))
