"""Streaming jobs on small files written here: late, old, repeated and replayed input."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

import pytest

from rarebal.plans.common import INTAKE_TEXT_TYPES
from rarebal.streaming import jobs

SCHEMA = ", ".join(f"{name} {kind}" for name, kind in INTAKE_TEXT_TYPES.items())


@pytest.fixture
def land(spark, tmp_path):
    """Adds a file of (id, source_file, line_no, day) rows to the landing folder."""

    def write(rows, days_old=0):
        folder = str(tmp_path / "landing")
        before = set(glob.glob(f"{folder}/*.parquet"))
        full = []
        for record, file, line, day in rows:
            row = dict.fromkeys(INTAKE_TEXT_TYPES, "x") | {"id": record, "source_file": file, "line_no": line}
            at = dt.datetime(2024, 1, 1) + dt.timedelta(days=day) if day is not None else None
            full.append(tuple((row | {"recorded_at": at, "ingested_at": at}).values()))
        spark.createDataFrame(full, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        then = time.time() - days_old * 86400
        for path in set(glob.glob(f"{folder}/*.parquet")) - before:
            os.utime(path, (then, then))
        return jobs.read_landed(spark, folder, spark.createDataFrame([], SCHEMA).schema)

    return write


def test_late_and_old_files_are_forwarded_once(spark, land, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    first = [(1, "a.csv", 2, 40), (1, "a.csv", 2, 40), (2, "a.csv", 3, 40), (3, "b.csv", 2, None)]
    jobs.start_remove_repeats(land(first), out, checkpoint).awaitTermination()
    late = [(4, "c.csv", 2, 22), (4, "c.csv", 2, 22), (1, "a.csv", 2, 40), (3, "b.csv", 2, None)]
    jobs.start_remove_repeats(land(late, days_old=10), out, checkpoint).awaitTermination()
    # A run without its checkpoint reads everything again, as a replayed batch would.
    jobs.start_remove_repeats(land([(5, "d.csv", 2, 50)]), out, str(tmp_path / "new")).awaitTermination()
    lines = sorted((r.source_file, r.line_no) for r in spark.read.parquet(out).collect())
    assert lines == [("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("c.csv", 2), ("d.csv", 2)]


def test_the_stored_table_has_one_row_per_id_after_each_batch(spark, land, tmp_path):
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def stored():
        return sorted((r.id, r.source_file) for r in spark.read.parquet(table).collect())

    jobs.start_latest_per_id(land([(1, "a", 2, 5), (2, "a", 3, 5), (1, "b", 2, 6)]), table, checkpoint).awaitTermination()
    assert stored() == [(1, "b"), (2, "a")]
    landed = land([(2, "c", 2, 1), (1, "d", 2, 9), (3, "d", 3, 9)])
    jobs.start_latest_per_id(landed, table, checkpoint).awaitTermination()
    assert stored() == [(1, "d"), (2, "a"), (3, "d")]
    jobs.start_latest_per_id(landed, table, str(tmp_path / "again")).awaitTermination()
    assert stored() == [(1, "d"), (2, "a"), (3, "d")]


def test_the_ledger_lists_each_loaded_file_once(spark, land, tmp_path):
    out, checkpoint, ledger = (str(tmp_path / name) for name in ("out", "checkpoint", "ledger"))
    for rows in ([(1, "a", 2, 5), (1, "a", 2, 5)], [(2, "b", 2, 1)], [(3, "c", 2, 7)]):
        landed = land(rows, days_old=10)
        jobs.ingest_new_files(spark, landed, out, checkpoint, ledger)
        jobs.ingest_new_files(spark, landed, out, checkpoint, ledger)
    assert sorted(map(tuple, spark.read.parquet(ledger).collect())) == [("a", 2), ("b", 1), ("c", 1)]
    assert spark.read.parquet(out).count() == 4
