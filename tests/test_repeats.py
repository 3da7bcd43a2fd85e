"""Rows without another of their key pass through the jobs that compare rows, in the task that read them."""

import pytest
from pyspark.sql import functions as F

from rarebal.operators.dedup import distinct_rows, latest_per_key
from rarebal.operators.history import validity_periods
from rarebal.operators.repeats import split_by_repeats
from rarebal.sources.tables import with_row_key


@pytest.fixture
def single(spark):
    """4,000 ids in four tasks, whose numbers the rows carry."""
    return spark.range(0, 4000, 1, 4).select("id", F.spark_partition_id().alias("task"), F.timestamp_seconds("id").alias("at"))


@pytest.mark.parametrize("job", [
    distinct_rows, with_row_key, lambda df: latest_per_key(df, "id", ["at"]),
    lambda df: validity_periods(df, "id", "at", [], ["task"])])
def test_single_rows_are_not_shuffled(single, job):
    moved = job(single).select("task", F.spark_partition_id().alias("now")).groupBy("task", "now").count().collect()
    assert sorted(r["count"] for r in moved) == [1000] * 4
    assert len({r.task for r in moved}) == len({r.now for r in moved}) == 4


def test_repeated_keys_are_found_wherever_they_are(spark):
    rows = [(n, "x") for n in range(500)] + [(7, "x"), (8, "y"), (None, "x"), (None, "y")]
    once, again = split_by_repeats(spark.createDataFrame(rows, "id long, v string").repartition(5), ["id"])
    kept, compared = [(r.id, r.v) for r in once.collect()], [(r.id, r.v) for r in again.collect()]
    assert sorted(kept + compared, key=str) == sorted(rows, key=str)
    assert not {7, 8, None} & {n for n, _ in kept} and len(compared) < 50
