"""Intermediate tables and how long they stay."""

from __future__ import annotations

import os

import pytest

from rarebal.operators.joins import stored
from rarebal.workspace import scratch


def _folder(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_scratch_removes_what_it_stored_and_nothing_else(spark):
    before = stored(spark.range(5))
    with scratch(spark):
        outer = _folder(stored(spark.range(5)))
        with scratch(spark):
            inner = _folder(stored(spark.range(5)))
        assert not os.path.exists(inner) and os.path.exists(outer)
    assert not os.path.exists(outer)
    assert before.count() == 5 and stored(spark.range(3)).count() == 3


def test_scratch_removes_tables_of_a_failed_step(spark):
    with pytest.raises(ValueError), scratch(spark):
        folder = _folder(stored(spark.range(5)))
        raise ValueError("stopped")
    assert not os.path.exists(folder)
