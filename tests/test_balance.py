"""Class counts, ratios and resampling on small tables built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from rarebal.operators import balance
from rarebal.sources.tables import with_row_key


@pytest.fixture
def seven_two(spark):
    rows = [(i, 0) for i in range(7)] + [(7, 1), (8, 1), (9, None)]
    return spark.createDataFrame(rows, "id bigint, y int")


def test_ratios(seven_two):
    r = balance.imbalance_ratio(seven_two, "y").first()
    assert (r["majority_count"], r["minority_count"], r["ratio"], r["ratio_floor"]) == (7, 2, 3.5, 3)


def test_ratios_null_without_minority(spark):
    df = spark.createDataFrame([(1, 0), (2, 0)], "id bigint, y int")
    r = balance.imbalance_ratio(df, "y").first()
    assert r["minority_count"] == 0 and r["ratio"] is None and r["ratio_floor"] is None


def test_replicate_repeats_minority_floor_ratio_times(seven_two):
    out = balance.oversample_replicate(seven_two, "y")
    counts = {r["y"]: r["count"] for r in out.groupBy("y").count().collect()}
    assert counts == {0: 7, 1: 6}


@pytest.mark.parametrize("op", ["replicate", "over", "under"])
def test_resampling_rejects_empty_minority(spark, op):
    df = spark.createDataFrame([(1, 0), (2, 0)], "id bigint, y int")
    with pytest.raises(ValueError):
        _resample(df, op)


@pytest.mark.parametrize("op", ["replicate", "under"])
def test_resampling_rejects_larger_minority(spark, op):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "id bigint, y int")
    with pytest.raises(ValueError):
        _resample(df, op)


def _resample(df, op):
    if op == "replicate":
        return balance.oversample_replicate(df, "y")
    if op == "over":
        return balance.oversample_random(df, "y", ["id"], "s")
    return balance.undersample_random(df, "y", ["id"], "s")


def test_oversampling_is_keyed_and_within_tolerance(spark):
    rows = [(i, 1 if i % 20 == 0 else 0) for i in range(20000)]
    df = spark.createDataFrame(rows, "id bigint, y int")
    out = balance.oversample_random(df, "y", ["id"], "over")
    again = balance.oversample_random(df.repartition(7), "y", ["id"], "over")
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in again.collect())
    n0 = 19000
    counts = {r["y"]: r["count"] for r in out.groupBy("y").count().collect()}
    assert counts[0] == n0
    assert abs(counts[1] - n0) <= 5 * math.sqrt(n0) + 5
    assert out.where("y = 1").select("id").subtract(df.where("y = 1").select("id")).count() == 0


def test_undersampling_without_replacement_keeps_rows_at_most_once(spark):
    rows = [(i, 1 if i % 10 == 0 else 0) for i in range(10000)]
    df = spark.createDataFrame(rows, "id bigint, y int")
    out = balance.undersample_random(df, "y", ["id"], "under", replace=False)
    maj = out.where("y = 0")
    assert maj.count() == maj.select("id").distinct().count()
    expected = 9000 / 9
    assert abs(maj.count() - expected) <= 5 * math.sqrt(expected) + 5
    assert out.where("y = 1").count() == 1000


def test_many_copies_of_a_row_get_their_keys_in_many_tasks(spark):
    rows = spark.range(95_000).select(F.when(F.col("id") < 90_001, 0).otherwise(F.col("id")).alias("x"), F.lit(None).alias("y"))
    keyed = with_row_key(rows).withColumn("task", F.spark_partition_id()).cache()
    copies = keyed.where("x = 0").groupBy("task").count().collect()
    assert sum(r["count"] for r in copies) == 90_001 and max(r["count"] for r in copies) < 45_000
    numbers = keyed.where("x = 0").agg(F.countDistinct("_row_key.copy"), F.min("_row_key.copy"), F.max("_row_key.copy"))
    assert tuple(numbers.first()) == (90_001, 0, 90_000)
    assert keyed.count() == 95_000 and keyed.select("_row_key").distinct().count() == 95_000
