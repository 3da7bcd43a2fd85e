"""Telling rows whose key occurs once from rows whose key may occur again.

Deduplication and histories compare the rows of a key. A key with a single row needs no comparison, so its row
need not be shuffled. To find out, only a hash of each key is shuffled and counted. The hashes that repeat are
noted as bits of a table of bounded size, which every task gets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebal.operators.joins import stored

#: Highest bits of a hash that choose one of the table's words, each of 64 bits.
WORD_BITS = 20


def split_by_repeats(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``keys`` no other row has, and the rest. NULL equals NULL.

    All rows of a repeated key are in the second part. It also gets a few rows of single keys, whose hash shares
    a bit with a repeated one, and more of them the more keys repeat. ``df`` is read three times.
    """
    counts = df.select(F.xxhash64(*keys).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    return split_by_hashes(df, keys, counts.where("_n > 1"))


def split_by_hashes(df: DataFrame, keys: Sequence[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``keys`` have none of the hashes in column ``_hash``, and the rest with a few others."""
    places = {"_word": F.shiftrightunsigned("_hash", 64 - WORD_BITS),
              "_bit": F.shiftrightunsigned("_hash", 58 - WORD_BITS).bitwiseAND(F.lit(63)).cast("int")}
    noted = hashes.select(*[c.alias(name) for name, c in places.items()])
    words = stored(noted.groupBy(F.col("_word").alias("_of")).agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")))
    placed = df.withColumn("_hash", F.xxhash64(*keys)).withColumns(places)
    found = placed.join(F.broadcast(words), F.col("_word") == F.col("_of"), "left")
    hit = F.coalesce(F.getbit("_bits", "_bit") == 1, F.lit(False))
    return found.where(~hit).select(*df.columns), found.where(hit).select(*df.columns)
