"""Fitted classifiers stored with their category encoding, ready to score new rows."""

from __future__ import annotations

import json

from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession

from rarebal.operators import classify
from rarebal.operators.encoding import CategoryEncoding, load_encoding, save_encoding


def save_classifier(spark: SparkSession, model, enc: CategoryEncoding, folder: str) -> None:
    """Store a model of :mod:`rarebal.operators.classify` and its encoding in a new folder."""
    trees = model.trees if isinstance(model, classify.BaggedForest) else [model]
    for n, tree in enumerate(trees):
        tree.write().save(f"{folder}/model-{n}")
    kind = [(json.dumps({"forest": isinstance(model, classify.BaggedForest), "parts": len(trees)}),)]
    spark.createDataFrame(kind, "value string").coalesce(1).write.text(f"{folder}/kind")
    save_encoding(spark, enc, f"{folder}/levels")


def load_classifier(spark: SparkSession, folder: str) -> tuple[object, CategoryEncoding]:
    kind = json.loads(spark.read.text(f"{folder}/kind").first()[0])
    parts = tuple(DefaultParamsReader.loadParamsInstance(f"{folder}/model-{n}", spark) for n in range(kind["parts"]))
    return classify.BaggedForest(parts) if kind["forest"] else parts[0], load_encoding(spark, f"{folder}/levels")


def score_with(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Rows with the ``probability`` and ``prediction`` of the classifier stored in ``folder``."""
    model, enc = load_classifier(spark, folder)
    return classify.score(model, rows.withColumn("_features", enc.known_features()), "_features").drop("_features")
