"""Near-duplicate documents by SimHash fingerprints, found by meeting in the middle.

Two fingerprints that differ in at most d bits have a common value within d/2 bits of each. So every
fingerprint emits all values within half the radius, and those that meet at one value are linked:
by the triangle inequality they differ in at most d bits. A meeting of n fingerprints gives n - 1
links to its smallest member, never all pairs.

A ball of radius 2 has 2081 values, so a first pass leaves out fingerprints without any neighbour. It
applies the same idea to parts of the fingerprint: of three blocks, one holds at least a third of the
differing bits, and the other two then differ in few enough bits to meet within one bit each.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarebal.llm.components import connected_components
from rarebal.workspace import checkpoint

BITS = 64
BLOCKS = 3
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Shingles whose bits are counted in one go.
COUNTED_TOGETHER = 1 << 16


def _fingerprint(text: str, words: int) -> int:
    from xxhash import xxh64_intdigest

    found = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words)), strict=False) if len(found) > words else [found]
    hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], ">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), COUNTED_TOGETHER):
        part = hashes[at : at + COUNTED_TOGETHER].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text's word shingles as a 64-bit integer, read as signed.

    Words are lower-cased (A-Z) and separated by ASCII white space. Repeated shingles count each
    time. A text with fewer words is one shingle; one without words, or NULL, has fingerprint 0. A
    bit is set if more than half of the XXH64 hashes (seed 42) have it set.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t or "", words) for t in texts], dtype="int64")

    return hashed(text)


def _flips(bits: list[int], most: int) -> Column:
    """Every way to flip up to `most` of the given bits, as masks in a constant array."""
    masks = [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(bits, n)]
    signed = (m - (1 << BITS) if m >> (BITS - 1) else m for m in masks)
    return F.split(F.lit(",".join(map(str, signed))), ",").cast("array<long>")


def _with_neighbours(distinct: DataFrame, max_distance: int) -> DataFrame:
    """The fingerprints that may have another one within the distance; loses none that has."""
    blocks = [list(map(int, b)) for b in np.array_split(np.arange(BITS), BLOCKS)]
    rest = max_distance - -(-max_distance // BLOCKS)
    keys = None
    for block in blocks:
        others = sorted(set(range(BITS)) - set(block))
        without_block = F.lit(~sum(1 << b for b in block) if BITS - 1 not in block else sum(1 << b for b in others))
        flipped = F.col("fingerprint").bitwiseXOR(F.col("flip"))
        met = distinct.select("fingerprint", F.explode(_flips(others, -(-rest // 2))).alias("flip")).select(
            "fingerprint", flipped.bitwiseAND(without_block).alias("key")
        )
        keys = met if keys is None else keys.union(met)
    company = F.count("*").over(Window.partitionBy("key"))
    return keys.withColumn("n", company).where("n > 1").select("fingerprint").distinct()


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (`u`, `v`) that connect all fingerprints within `max_distance` bits, directly or over others.

    Every link is between two fingerprints within the distance. Copies of a fingerprint are one.
    `max_distance` must be even, so that two fingerprints have a middle.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    near = _with_neighbours(fingerprints.select("fingerprint").distinct(), max_distance)
    ball = near.select("fingerprint", F.explode(_flips(list(range(BITS)), max_distance // 2)).alias("flip"))
    middle = F.col("fingerprint").bitwiseXOR(F.col("flip"))
    first = F.min("fingerprint").over(Window.partitionBy("middle"))
    links = ball.select("fingerprint", middle.alias("middle")).select(F.col("fingerprint").alias("u"), first.alias("v"))
    return links.where("u != v").distinct().where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_distance)


def group_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(`fingerprint`, `component_id`, `root`) from stored rows of (`doc_id`, `fingerprint`), one per fingerprint.

    `component_id` is the smallest doc_id that links reach, or NULL where all ids are NULL. `root` is the
    smallest fingerprint that they reach; it tells groups apart even if they share an id.
    """
    smallest = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    parts = checkpoint(connected_components(fingerprint_links(fingerprints, max_distance)))
    named = (
        parts.join(smallest.withColumnRenamed("fingerprint", "node"), "node")
        .groupBy("component")
        .agg(F.min("doc_id").alias("component_id"))
    )
    linked = parts.join(named, "component").select(F.col("node").alias("fingerprint"), "component_id", "component")
    return smallest.join(linked, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component", "fingerprint").alias("root"),
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per input row: `doc_id`, `fingerprint` (signed 64-bit) and `component_id`.

    Texts without words share fingerprint 0 and are linked like any others. Repeated rows are
    returned once each. Other columns are ignored, whatever their names.
    """
    hashed = checkpoint(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), words).alias("fingerprint")))
    return hashed.join(group_fingerprints(hashed, max_distance), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents, one of each group of near-duplicates: that with the smallest doc_id.

    Of rows that repeat this doc_id and text, one stays. An id that stands on different texts is the
    smallest of each of their groups by itself. Rows without an id count as copies of their group's other
    documents; if the whole group has none, one of them stays.
    """
    hashed = checkpoint(docs.select("doc_id", fingerprint("text", words).alias("fingerprint")))
    kept = (
        hashed.join(group_fingerprints(hashed, max_distance), "fingerprint")
        .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("root", "doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"))
        .select(F.struct("doc_id", "fingerprint").alias("key"))
    )
    key = F.struct("doc_id", fingerprint("text", words).alias("fingerprint"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(kept, "key").dropDuplicates(["key"]).select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest id of its group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
