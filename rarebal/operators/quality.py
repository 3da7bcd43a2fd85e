"""Row validation before typing: quarantine rows that fail a check, with the first reason."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarebal.functions.missing import is_missing
from rarebal.functions.numbers import convert
from rarebal.operators.joins import with_lookup_flag

#: Cells that convert to every numeric type. Most do, and one look spares them the full rules.
PLAIN_NUMBER = r"^[0-9]{1,9}(\.[0-9]{1,9})?\z"


def bad_number(df: DataFrame, types: Mapping[str, str]) -> Column:
    """True where some numeric cell is present (not missing) yet fails conversion."""
    cond = F.lit(False)
    for c, t in types.items():
        plain = F.coalesce(F.col(c).rlike(PLAIN_NUMBER), F.lit(False))
        cond = cond | (~plain & ~is_missing(F.col(c)) & convert(F.col(c), t).isNull())
    return cond


def with_reason(df: DataFrame, facilities: DataFrame, *, facility_col: str = "facility",
                label_col: str = "stroke", label_values: Sequence[str] = ("0", "1"),
                numeric_types: Mapping[str, str]) -> DataFrame:
    """Add ``reason``: the first failed check, or NULL when the row passes.

    Checks, in order: 'unknown_facility' (code not listed), 'bad_label' (label text not one of
    ``label_values`` exactly), 'bad_number' (a present numeric cell that does not convert).
    """
    flagged = with_lookup_flag(df, facilities, facility_col, facility_col, "_listed")
    reason = (F.when(~F.col("_listed"), F.lit("unknown_facility"))
              .when(~F.coalesce(F.col(label_col).isin(*label_values), F.lit(False)), F.lit("bad_label"))
              .when(bad_number(flagged, numeric_types), F.lit("bad_number")))
    return flagged.withColumn("reason", reason).drop("_listed")
