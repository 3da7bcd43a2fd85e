"""Calendar dates that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def utc_date(at: str | Column) -> Column:
    """The date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(DAY_MICROS)).cast("int"))
