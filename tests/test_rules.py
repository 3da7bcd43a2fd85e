"""Column rules on small tables built here: missing cells, text-to-number conversion, marker filter."""

from __future__ import annotations

import math
from rarebal.functions.numbers import text_to_double, text_to_int
from rarebal.operators.cleaning import drop_marker_rows

CELLS = ["Unknown", "Unknown type", "N/A", "", None, "NaN", " nan ", "unknown", " ", "ok", "never smoked"]


def test_marker_filter_drops_exact_marker_and_null_only(spark):
    df = spark.createDataFrame([(v,) for v in CELLS], "v string")
    kept = sorted((r["v"] for r in drop_marker_rows(df, "v").collect()), key=str)
    assert kept == sorted([v for v in CELLS if v not in ("Unknown", None)], key=str)


def test_text_to_int_truncates_and_rejects(spark):
    cases = {"1.75": 1, "-1.75": -1, "7": 7, " 45": 45, "67.0": 67, "1.84": 1, "N/A": None, "NaN": None,
             "1e12": None, "": None, "unknown": None, "yes": None, "-1": -1, "2147483647": 2147483647,
             "2147483648": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["i"] for r in df.select("v", text_to_int("v").alias("i")).collect()}
    assert got == cases
    assert dict(df.select(text_to_int("v").alias("i")).dtypes)["i"] == "int"


def test_text_to_double_keeps_nan(spark):
    df = spark.createDataFrame([(" 1.5 ",), ("NaN",), ("N/A",), ("",), (None,), ("85.61",)], "v string")
    got = [r["d"] for r in df.select(text_to_double("v").alias("d")).collect()]
    assert got[0] == 1.5 and math.isnan(got[1]) and got[2:5] == [None, None, None] and got[5] == 85.61


def test_rules_work_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("1e12",), ("abc",), ("3.9",)], "v string")
        assert [r[0] for r in df.select(text_to_int("v")).collect()] == [None, None, 3]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_a_conversion_examines_its_cell_once(spark):
    plan = spark.createDataFrame([("1",)], "v string").select(text_to_int("v").alias("i"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("RLIKE") == 1
