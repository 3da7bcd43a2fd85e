"""Quality scores on labels that the model has not seen, and on odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from rarebal.llm.quality import drop_poor_documents, fit_quality, quality_report, quality_score, term_shares


def test_held_out_accuracy(spark, sf_odd):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_odd}/labels.parquet").collect()}
    n_docs = spark.read.parquet(f"{sf_odd}/documents.parquet").count()
    rows = quality_report(spark, sf_odd).collect()
    assert len(rows) == n_docs
    for r in rows:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
    tested = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean([p == q for p, q in tested]) > 0.95


def made_up(rng, good):
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 80))]
    return " ".join(words) if good else "!! ".join(w.upper() for w in words)


def test_filter_keeps_good_rows_with_their_columns(spark, documents):
    rng = random.Random(4)
    docs = documents([made_up(rng, i % 2) for i in range(80)]).withColumn("score", F.lit("taken")).withColumn("row", F.lit(1))
    labels = spark.createDataFrame([(i, (i - 1) % 2) for i in range(1, 41)] + [(None, 1), (41, None)], "doc_id long, quality int")
    kept = drop_poor_documents(docs.union(docs), labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(1, 81) if (i - 1) % 2 for _ in range(2)]
    assert drop_poor_documents(docs, labels.limit(0)).count() == 80
    assert drop_poor_documents(docs.limit(0), labels).collect() == []


def test_texts_that_differ_in_their_wording_alone(spark, documents):
    """The words are made up for the test."""
    rng = random.Random(5)
    words = [[a + b for a in starts for b in "nrtlmspdk"] for starts in (("zu", "xe", "qi"), ("ba", "ko", "li"))]
    docs = documents([" ".join(rng.choices(words[i % 2], k=rng.randint(30, 90))) for i in range(300)])
    labels = spark.createDataFrame([(i, (i - 1) % 2) for i in range(1, 201)], "doc_id long, quality int")
    kept = {r.doc_id for r in drop_poor_documents(docs, labels).collect()}
    assert kept == {i for i in range(1, 301) if (i - 1) % 2}


def test_long_null_and_one_sided_input(spark, documents):
    docs = documents([None, "", "x " * 3_000_000, "fine words"])
    labels = spark.createDataFrame([(4, 1)], "doc_id long, quality int")
    scores = docs.select(quality_score(spark, fit_quality(docs, labels), "text").alias("s")).collect()
    assert [r.s for r in scores] == [1.0] * 4
    assert np.allclose(term_shares("to to to be")[-2:], [2 / 3, 1 / 3])
