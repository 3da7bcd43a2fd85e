"""Binary classifiers on assembled feature arrays, scoring and accuracy.

Logistic regression and the decision tree train on **pre-aggregated** rows: training rows that share
a feature vector and label are collapsed into one row whose weight is their count. The weighted
likelihood (and the weighted Gini statistics of the tree) equal those of the full table, so the fit
is the same, but MLlib's optimiser then iterates over a table whose size is bounded by the number of
distinct feature combinations rather than by the data: one aggregation pass instead of one pass per
L-BFGS iteration or tree level.

The random forest is bagged the same way. A bootstrap gives each training row a Poisson(1) number of copies
per tree, so n equal rows get a Poisson(n) number together, which is drawn for each aggregated row. Each tree is
grown on the aggregated table with its own weights and square-root feature subsets; the forest's probability is
the mean of the trees' leaf class shares, as in MLlib.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = "features"
LABEL = "label"
WEIGHT = "weight"


def bootstrap_weight(t: int) -> str:
    return f"_boot{t}"


def aggregate_training_rows(df: DataFrame, group: Sequence[str | Column]) -> DataFrame:
    """Collapse rows with equal ``group`` values into one row carrying ``weight``, their count."""
    return df.groupBy(*group).agg(F.count(F.lit(1)).cast("double").alias(WEIGHT))


def with_bootstrap_weights(weighted: DataFrame, num_trees: int, seed: int) -> DataFrame:
    """Add ``_boot<t>`` for each tree: how often a bootstrap of all training rows takes those of an aggregated row.

    Draws depend on the row's features and label only, so a refit on the same data gives the same forest.
    """

    @F.pandas_udf("array<double>")
    def drawn(keys: pd.Series, weights: pd.Series) -> pd.Series:
        return pd.Series([np.random.default_rng(k % 2**64).poisson(w, num_trees).astype(float) for k, w in zip(keys, weights)])

    key = F.xxhash64(F.lit(seed), FEATURES, LABEL)
    rows = weighted.withColumn("_draws", drawn(key, F.col(WEIGHT)))
    return rows.withColumns({bootstrap_weight(t): F.col("_draws")[t] for t in range(num_trees)}).drop("_draws")


@dataclass(frozen=True)
class BaggedForest:
    """Trees grown on bootstrap weights; probability is the mean of the trees' probabilities."""

    trees: tuple

    def copy(self):
        return self


def _as_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn(FEATURES, array_to_vector(F.col(FEATURES)))


def fit_logistic(weighted: DataFrame, *, max_iter: int = 1000, tol: float = 1e-12, **params):
    """Unregularised logistic regression with intercept on an aggregated table (features, label,
    weight). Threshold 0.5."""
    lr = LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT, regParam=0.0,
                            elasticNetParam=0.0, fitIntercept=True, maxIter=max_iter, tol=tol,
                            threshold=0.5, **params)
    return lr.fit(_as_vectors(weighted))


def fit_decision_tree(weighted: DataFrame, *, max_depth: int = 5, max_bins: int = 32, seed: int = 7,
                      **params):
    """Gini classification tree of depth at most ``max_depth`` on an aggregated table."""
    dt = DecisionTreeClassifier(featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT,
                                impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed,
                                **params)
    return dt.fit(_as_vectors(weighted))


def fit_random_forest(weighted: DataFrame, *, num_trees: int = 10, max_depth: int = 5,
                      max_bins: int = 32, seed: int = 11, parallelism: int = 10, **params) -> BaggedForest:
    """Random forest of ``num_trees`` Gini trees of depth at most ``max_depth`` on an aggregated table, each
    grown on a bootstrap of the rows and considering about sqrt(slot count) candidate slots at each split.

    The trees are independent, so up to ``parallelism`` of them are fitted at once (concurrent Spark
    jobs from a thread pool, as MLlib's own model selection does).
    """
    data = _as_vectors(with_bootstrap_weights(weighted, num_trees, seed)).persist()

    def grow(t: int):
        tree = RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL, weightCol=bootstrap_weight(t),
                                      numTrees=1, bootstrap=False, featureSubsetStrategy="sqrt",
                                      maxDepth=max_depth, maxBins=max_bins, impurity="gini",
                                      seed=seed + t, **params)
        return tree.fit(data.where(F.col(bootstrap_weight(t)) > 0))

    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, num_trees))) as pool:
            trees = tuple(pool.map(grow, range(num_trees)))
    finally:
        data.unpersist()
    return BaggedForest(trees)


def score(model, df: DataFrame, features: str, *, probability: str = "probability",
          prediction: str = "prediction", keep_vectors: bool = False) -> DataFrame:
    """Append the model's P(label = 1) as ``probability`` and its class as ``prediction`` (double).

    With ``keep_vectors`` both classes' probabilities and raw scores are added as arrays,
    ``<probability>_vector`` and ``<prediction>_raw``. A forest's raw scores are the sums of its trees'
    probabilities.
    """
    tmp = "_score"
    base = df.withColumn(f"{tmp}_features", array_to_vector(F.col(features)))
    if isinstance(model, BaggedForest):
        scored = _score_forest(model, base, tmp, probability, prediction)
        if keep_vectors:
            p, trees = F.col(probability), float(len(model.trees))
            scored = scored.withColumns({f"{probability}_vector": F.array(1 - p, p),
                                         f"{prediction}_raw": F.array((1 - p) * trees, p * trees)})
        return scored
    model = model.copy()
    model.setFeaturesCol(f"{tmp}_features")
    model.setPredictionCol(f"{tmp}_prediction")
    model.setProbabilityCol(f"{tmp}_probability")
    model.setRawPredictionCol(f"{tmp}_raw")
    out = model.transform(base)
    out = out.withColumn(probability, vector_to_array(F.col(f"{tmp}_probability")).getItem(1)).withColumn(
        prediction, F.col(f"{tmp}_prediction"))
    if keep_vectors:
        out = out.withColumns({f"{probability}_vector": vector_to_array(F.col(f"{tmp}_probability")),
                               f"{prediction}_raw": vector_to_array(F.col(f"{tmp}_raw"))})
    return out.drop(f"{tmp}_features", f"{tmp}_prediction", f"{tmp}_probability", f"{tmp}_raw")


def _score_forest(forest: BaggedForest, base: DataFrame, tmp: str, probability: str,
                  prediction: str) -> DataFrame:
    out = base
    names = []
    for t, tree in enumerate(forest.trees):
        tree = tree.copy()
        tree.setFeaturesCol(f"{tmp}_features")
        tree.setPredictionCol(f"{tmp}_p{t}")
        tree.setProbabilityCol(f"{tmp}_v{t}")
        tree.setRawPredictionCol(f"{tmp}_r{t}")
        out = tree.transform(out).drop(f"{tmp}_p{t}", f"{tmp}_r{t}")
        out = out.withColumn(f"{tmp}_q{t}", vector_to_array(F.col(f"{tmp}_v{t}")).getItem(1)).drop(f"{tmp}_v{t}")
        names.append(f"{tmp}_q{t}")
    mean = sum((F.col(n) for n in names[1:]), F.col(names[0])) / F.lit(float(len(names)))
    out = out.withColumn(probability, mean).withColumn(
        prediction, F.when(F.col(probability) > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0)))
    return out.drop(f"{tmp}_features", *names)


def accuracy_report(df: DataFrame, label: str | Column, prediction: str | Column,
                    classes: Sequence[int] = (0, 1)) -> DataFrame:
    """One row: rows counted, accuracy (share predicted correctly) and test_error (1 - accuracy).

    Rows whose label is not one of ``classes`` or whose prediction is NULL are left out; both
    measures are NULL when no row is left.
    """
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    kept = y.isin(*classes) & p.isNotNull()
    agg = df.agg(F.count_if(kept).alias("rows"),
                 F.count_if(kept & (y.cast("double") == p.cast("double"))).alias("_hits"))
    acc = F.when(F.col("rows") > 0, F.col("_hits").cast("double") / F.col("rows").cast("double"))
    return agg.select(F.col("rows").cast("bigint").alias("rows"), acc.alias("accuracy"),
                      (F.lit(1.0) - acc).alias("test_error"))
