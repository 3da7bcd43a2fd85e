"""Values that a key had at a given time: as-of lookups and periods of validity.

Both ask for the last value before a row. A window per key would put a key that holds much of the table into
one task. So the search has two levels: within a key's day by a window, and over its earlier days by the last
value of each, of which there are few.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarebal.functions.times import DAY_MICROS
from rarebal.operators.joins import stored
from rarebal.operators.repeats import split_by_hashes, split_by_repeats

def last_known(df: DataFrame, key: str, at: Column, order: Sequence[str], cells: Mapping[str, str],
               *, with_own: bool = False) -> DataFrame:
    """Add the key's last value of some columns before each row (with ``with_own``, up to the row itself).

    ``at`` is a time in microseconds and the first thing that rows are ordered by; rows with equal times go by
    ``order``. ``cells`` maps each new column to the one whose last value other than NULL it takes. Without
    such a value it is NULL.
    """
    rows = df.withColumns({"_at": at, "_day": F.floor(at / F.lit(DAY_MICROS))})
    place = ["_at", *order]
    in_day = Window.partitionBy(key, "_day").orderBy(*place).rowsBetween(Window.unboundedPreceding, 0 if with_own else -1)
    days = rows.groupBy(key, "_day").agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct(*place, F.col(c).alias("_value"))))["_value"].alias(f"_last_{new}")
        for new, c in cells.items()])
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col(key).alias("_key"), F.col("_day").alias("_on"), *[
        F.last(f"_last_{new}", ignorenulls=True).over(earlier).alias(f"_before_{new}") for new in cells])
    found = rows.withColumns({f"_in_{new}": F.last(c, ignorenulls=True).over(in_day) for new, c in cells.items()})
    found = found.join(days, (F.col(key) == F.col("_key")) & F.col("_day").eqNullSafe(F.col("_on")), "left")
    return found.select(*df.columns, *[F.coalesce(f"_in_{new}", f"_before_{new}").alias(new) for new in cells])


def fill_from_history(rows: DataFrame, history: DataFrame, key: str, rows_at: str, history_at: str,
                      order: Sequence[str], missing: Mapping[str, Column], placeholders: Sequence = ()) -> DataFrame:
    """Fill missing cells with what ``history`` last held for the same key at the time of each row.

    ``missing`` maps each column to fill to whether its cell is missing, an expression over columns that both
    tables have. A cell takes the value of the key's latest history row that isn't missing and isn't later
    than ``rows_at``; equal times go by ``order``. Columns ``<column>_filled`` tell where that happened. Keys
    that are NULL or one of ``placeholders`` match nothing, and so do rows without a time.

    History of keys that no row asks about is left out before the search.
    """
    gap = F.lit(False)
    for is_missing in missing.values():
        gap = gap | is_missing
    open_ = F.coalesce(F.col(key).isNotNull() & ~F.col(key).isin(*placeholders) & gap, F.lit(False))
    known = {c: F.when(~is_missing, F.col(c)) for c, is_missing in missing.items()}

    facts = history.where(F.col(key).isNotNull() & F.col(history_at).isNotNull() & F.greatest(*[v.isNotNull() for v in known.values()], F.lit(False)))
    facts = facts.select(F.col(key).alias("_id"), F.col(history_at).alias("_time"), F.lit(0).alias("_asks"), *order,
                         *[v.alias(f"_fact_{c}") for c, v in known.items()],
                         F.lit(None).cast(rows.select(F.struct("*")).schema[0].dataType).alias("_row"))
    asking = rows.where(open_).select(
        F.col(key).alias("_id"), F.col(rows_at).alias("_time"), F.lit(1).alias("_asks"),
        *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in order],
        *[F.lit(None).cast(facts.schema[f"_fact_{c}"].dataType).alias(f"_fact_{c}") for c in missing],
        F.struct(*rows.columns).alias("_row"))
    cells = {f"_known_{c}": f"_fact_{c}" for c in missing}
    # Equal keys have equal hashes only if their types are equal.
    common = facts.select("_id").union(asking.select("_id")).schema["_id"].dataType
    facts, asking = [part.withColumn("_id", F.col("_id").cast(common)) for part in (facts, asking)]
    _, facts = split_by_hashes(facts, ["_id"], asking.select(F.xxhash64("_id").alias("_hash")))
    answered = last_known(facts.union(asking), "_id", F.unix_micros("_time"), ["_asks", *order], cells)
    answered = answered.where("_asks = 1").select("_row.*", *cells)
    untouched = rows.where(~open_).withColumns({new: F.lit(None).cast(answered.schema[new].dataType) for new in cells})
    both = answered.union(untouched)
    taken = {c: missing[c] & F.col(f"_known_{c}").isNotNull() for c in missing}
    return both.select(*[F.when(taken[c], F.col(f"_known_{c}")).otherwise(F.col(c)).alias(c) if c in missing else F.col(c)
                         for c in rows.columns],
                       *[t.alias(f"{c}_filled") for c, t in taken.items()])


def validity_periods(df: DataFrame, key: str, at: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``key``, ``values``, ``valid_from`` and ``valid_to``: when each key's values held.

    Rows of a key are its versions by ``at``; of several at one time the last by ``order`` counts. A version opens
    a period if it differs from the one before it (NULL equals NULL). ``valid_to`` is the start of the next
    period, and NULL for the current one. Rows without key or time are left out.

    A key with a single row has a single period, so only the others are compared.
    """
    newest = F.max(F.struct(*order, F.struct(*values).alias("state")))["state"]
    rows = df.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, at, *order, *[c for c in values if c not in order])
    once, again = split_by_repeats(rows, [key])
    # Stored, since each search reads its input twice.
    versions = stored(again.groupBy(key, at).agg(newest.alias("_state")))
    changes = last_known(versions, key, F.unix_micros(at), [], {"_old": "_state"})
    changes = stored(changes.where(~F.col("_state").eqNullSafe(F.col("_old"))).drop("_old"))
    # The next period's start is the last one on a clock that runs backward.
    periods = last_known(changes, key, -F.unix_micros(at), [], {"valid_to": at})
    single = once.select(key, *values, F.col(at).alias("valid_from"), F.lit(None).cast(df.schema[at].dataType).alias("valid_to"))
    return single.union(periods.select(key, "_state.*", F.col(at).alias("valid_from"), "valid_to"))
