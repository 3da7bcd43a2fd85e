"""Held-out accuracy of the chain, and what its later links learn. All insults are made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from rarebal.llm.toxicity import category_probabilities, fit_links, fit_toxicity, recognition, toxicity_report


def test_held_out_accuracy(spark, sf_odd):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf_odd}/labels.parquet").collect()}
    rows = toxicity_report(spark, sf_odd).collect()
    assert len(rows) == spark.read.parquet(f"{sf_odd}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    tested = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean([p == t for p, t in tested]) > 0.9


def test_later_links_use_earlier_probabilities():
    rng = random.Random(3)
    documents, labels = [], []
    for i in range(600):
        first = i % 2
        words = set(rng.choices("abcdefghij", k=4)) | ({f"insult{rng.randint(0, 3)}"} if first else set())
        documents.append(words)
        labels.append((first, first))  # the second category follows the first
    first, second = fit_links(documents, np.array(labels, float))
    assert len(second.weights) == len(second.terms) + 2 and second.weights[-2] > 0.5
    without_words = [set(), set()]
    high, low = second.predict(without_words, np.array([[0.99], [0.01]]))
    assert high > low


def test_beginnings_catch_new_forms_and_odd_rows(spark, documents):
    rng = random.Random(5)
    plain = [" ".join(rng.choices(["we", "walk", "home", "slowly", "today"], k=12)) for _ in range(120)]
    texts = [t + (f" you grobnik{i}" if i % 3 == 0 else "") for i, t in enumerate(plain)]
    docs = documents([*texts, "Such a GROBNIKER!", "we walk home", None, ""]).withColumn("p", F.lit("taken"))
    labels = spark.createDataFrame([(i + 1, int(i % 3 == 0)) for i in range(120)] + [(None, 1), (121, None)], "doc_id long, t int")
    links = fit_toxicity(docs, labels, {"t": 1})
    rows = docs.union(docs).select("doc_id", category_probabilities(spark, links, "text")[0].alias("s")).collect()
    assert len(rows) == 248
    scores = {r.doc_id: r.s for r in rows}
    assert scores[121] > 0.5 and max(scores[122], scores[123], scores[124]) < 0.5
    unlabelled = fit_toxicity(docs, labels.limit(0), {"t": 1})
    assert docs.select(category_probabilities(spark, unlabelled, "text")[0]).first()[0] == 0.5
    assert docs.limit(0).select(category_probabilities(spark, links, "text")).collect() == []


def test_recognition_of_held_out_texts(spark, documents):
    """The words are made up for the test; one of them stands in every toxic text and in no other."""
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["lam", "tor", "ben", "kip", "sol"], k=12)) + (" grumf" if i % 3 == 0 else "") for i in range(900)]
    docs = documents([*texts, None])
    labels = [(i + 1, [1, 0, None][i % 7 % 3], int(i % 3 == 0)) for i in range(901)] + [(5000, 1, 1)]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = {r.label: r for r in recognition(docs, table, F.pmod("doc_id", F.lit(5)) == 0).collect()}
    held = [r for r in labels if r[0] % 5 == 0 and r[0] <= 901]
    assert (rows["toxic"].held_out_rows, rows["toxic"].positive_rows) == (len(held), sum(r[2] for r in held))
    assert (rows["poor"].held_out_rows, rows["poor"].positive_rows) == (sum(r[1] is not None for r in held), sum(r[1] == 0 for r in held))
    assert rows["toxic"].auc >= 0.95 and rows["toxic"].recall > 0.9 and rows["toxic"].precision > 0.9
    assert 0 <= rows["poor"].auc <= 1
    none = recognition(docs, table.limit(0), F.lit(True)).collect()
    assert {tuple(r[1:]) for r in none} == {(0, 0, 0, 0, None, None, None)}
