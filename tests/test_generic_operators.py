"""Generic operators on small tables built here."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rarebal.operators import balance, encoding


def test_assemble_features_numbers_then_blocks(spark):
    df = spark.createDataFrame([("a", "1.5"), ("b", "2"), ("a", None), ("c", "NaN")], "c string, x string")
    enc = encoding.fit_encoding(df, ["c"])
    out = encoding.assemble_features(df, enc, ["c"], [F.col("x").try_cast("double")])
    got = {(r["c"], r["x"]): r["features"] for r in out.collect()}
    assert got[("a", "1.5")] == [1.5, 1.0, 0.0]
    assert got[("b", "2")] == [2.0, 0.0, 1.0]
    assert got[("a", None)] is None and got[("c", "NaN")] is None


@pytest.mark.parametrize("strategy", balance.STRATEGIES)
def test_rebalance_strategies(spark, strategy):
    df = spark.createDataFrame([(i, 1 if i % 5 == 0 else 0) for i in range(2000)], "id bigint, y int")
    out = balance.rebalance(df, "y", ["id"], "seed", strategy)
    counts = {r["y"]: r["count"] for r in out.groupBy("y").count().collect()}
    if strategy in ("oversample", "replicate"):
        assert counts[0] == 1600 and abs(counts[1] - 1600) <= 5 * 40 + 5
    else:
        assert counts[1] == 400 and abs(counts[0] - 400) <= 5 * 20 + 5
    with pytest.raises(ValueError):
        balance.rebalance(df, "y", ["id"], "seed", "bogus")
