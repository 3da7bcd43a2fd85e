"""Category encoding, classifiers and accuracy on small tables built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarebal.operators import classify, encoding


def test_level_order_and_blocks(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",)], "c string")
    enc = encoding.fit_encoding(df, ["c"])
    assert enc.levels["c"] == ("a", "b", "c")
    got = {r["c"]: (r["i"], r["v"]) for r in df.distinct().select(
        "c", enc.index("c").alias("i"), enc.block("c").alias("v")).collect()}
    assert got == {"a": (0.0, [1.0, 0.0]), "b": (1.0, [0.0, 1.0]), "c": (2.0, [0.0, 0.0])}


def test_null_is_a_level_last_among_ties(spark):
    df = spark.createDataFrame([("x",), (None,), ("Y",), ("Y",)], "c string")
    levels = encoding.fit_category_levels(df, ["c"]).orderBy("level_index").collect()
    assert [(r["value"], r["row_count"], r["level_index"]) for r in levels] == [
        ("Y", 2, 0.0), ("x", 1, 1.0), (None, 1, 2.0)]


def test_unseen_values_encode_as_zeros(spark):
    fit = spark.createDataFrame([("a",), ("a",), ("b",)], "c string")
    enc = encoding.fit_encoding(fit, ["c"])
    apply = spark.createDataFrame([("z",), (None,), ("a",)], "c string")
    got = [r["v"] for r in apply.select(enc.block("c").alias("v")).collect()]
    assert got == [[0.0], [0.0], [1.0]]


def test_wide_columns_build_blocks_from_the_index(spark):
    values = [(f"v{i:03d}",) for i in range(100) for _ in range(100 - i)]
    df = spark.createDataFrame(values, "c string")
    enc = encoding.fit_encoding(df, ["c"])
    row = df.where("c = 'v005'").select(enc.block("c").alias("v")).first()
    assert len(row["v"]) == 99 and row["v"][5] == 1.0 and sum(row["v"]) == 1.0


def test_single_level_cannot_be_one_hot_encoded(spark):
    df = spark.createDataFrame([("a",), ("a",)], "c string")
    enc = encoding.fit_encoding(df, ["c"])
    with pytest.raises(ValueError):
        enc.block("c")


def test_unseen_levels(spark):
    fit = spark.createDataFrame([("a", "x"), ("b", None)], "c string, d string")
    req = spark.createDataFrame([("a", "x"), ("z", "x"), ("z", None), (None, "q")], "c string, d string")
    got = {(r["column_name"], r["value"]): r["request_count"]
           for r in encoding.unseen_levels(fit, req, ["c", "d"]).collect()}
    assert got == {("c", "z"): 2, ("c", None): 1, ("d", "q"): 1}


def test_accuracy_report(spark):
    df = spark.createDataFrame([(1, 1.0), (0, 0.0), (0, 0.0), (1, 0.0), (2, 1.0), (1, None)], "y int, p double")
    r = classify.accuracy_report(df, "y", "p").first()
    assert (r["rows"], r["accuracy"], r["test_error"]) == (4, 0.75, 0.25)
    empty = classify.accuracy_report(df.where("y > 5"), "y", "p").first()
    assert empty["rows"] == 0 and empty["accuracy"] is None and empty["test_error"] is None


def _categorical_rows(n=4000, seed=3):
    # Made-up categorical data with a planted signal.
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 3, n)
    b = rng.integers(0, 2, n)
    logit = -1.0 + 0.8 * (a == 1) + 1.6 * (a == 2) - 0.7 * b
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    return [(f"a{x}", f"b{z}", int(t), i) for i, (x, z, t) in enumerate(zip(a, b, y))]


def _weighted(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, y int, k bigint")
    enc = encoding.fit_encoding(df, ["a", "b"])
    agg = classify.aggregate_training_rows(df, ["a", "b", "y"])
    return df, enc, agg.select(enc.features(["a", "b"]).alias("features"),
                               F.col("y").cast("double").alias("label"), "weight")


def _newton(x, y, w):
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x, x.T @ (w * (y - p)))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_logistic_on_aggregated_rows_matches_newton(spark):
    rows = _categorical_rows()
    _, enc, weighted = _weighted(spark, rows)
    model = classify.fit_logistic(weighted)
    data = weighted.collect()
    x = np.array([[1.0, *r["features"]] for r in data])
    beta = _newton(x, np.array([r["label"] for r in data]), np.array([r["weight"] for r in data]))
    scored = classify.score(model, weighted, "features").collect()
    for r in scored:
        expected = 1 / (1 + np.exp(-(beta[0] + np.dot(beta[1:], r["features"]))))
        assert abs(r["probability"] - expected) <= 1e-4 * expected
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def test_tree_and_forest_learn_the_planted_signal(spark):
    rows = [(f"a{i % 3}", f"b{i % 2}", 1 if i % 3 == 2 else 0, i) for i in range(600)]
    df, enc, weighted = _weighted(spark, rows)
    tree = classify.fit_decision_tree(weighted)
    forest = classify.fit_random_forest(weighted, num_trees=10, seed=5)
    combos = df.select("a", "b").distinct().withColumn("features", enc.features(["a", "b"]))
    for model in (tree, forest):
        got = {(r["a"], r["b"]): r["prediction"] for r in classify.score(model, combos, "features").collect()}
        assert got == {(a, b): (1.0 if a == "a2" else 0.0) for a in ("a0", "a1", "a2") for b in ("b0", "b1")}


def test_bootstrap_weights_sum_poisson_draws(spark):
    rows = _categorical_rows(n=20000)
    _, _, weighted = _weighted(spark, rows)
    weighted = classify.with_bootstrap_weights(weighted, 3, seed=1)
    totals = weighted.agg(*[F.sum(c).alias(c) for c in ["weight", "_boot0", "_boot1", "_boot2"]]).first()
    for t in range(3):
        assert abs(totals[f"_boot{t}"] - totals["weight"]) <= 5 * np.sqrt(totals["weight"])
