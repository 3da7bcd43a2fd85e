"""Toxicity of documents by a chain of linear classifiers.

Each link of the chain predicts one category from telling words and from the probabilities that the links
before it gave. For training, these earlier probabilities come from models that did not see the document
(out-of-fold predictions), so a later link learns how far it can trust them.

A link uses words, marks and word beginnings whose share differs clearly between the labelled documents
with and without its category. Beginnings catch inflected and compound forms.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebal.operators.evaluate import area_under_curve

#: Labelled documents from which the chain is fitted, about this many at most.
MAX_LABELLED = 5_000
#: Lengths of word beginnings that count as terms of their own.
BEGINNINGS = (4, 5, 6)
#: A term is telling if its share differs by so many standard errors and it occurs so often.
MIN_DIFFERENCE = 6.0
MIN_DOCUMENTS = 4
MAX_TERMS = 400
FOLDS = 5
PENALTY = 1.0
THRESHOLD = 0.5
#: Words whose terms a task remembers.
REMEMBERED_WORDS = 200_000
#: Categories of the labels table in chain order, each with the label value that means it.
CATEGORIES = {"quality": 0, "toxic": 1}

_TOKEN = re.compile(r"[^\W_]+|[^\w\s]+")


def words_of(text: str | None) -> set[str]:
    """Distinct words and marks of a whole text, in lower case."""
    return set(_TOKEN.findall((text or "").lower()))


def terms_of(word: str) -> list[str]:
    """The word and its beginnings, which end in a hyphen."""
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]


class TellingTerms(dict):
    """The terms of a word that a chain knows, for each word that has come up."""

    def __init__(self, terms: set[str]):
        self.terms = terms

    def __missing__(self, word: str) -> list[str]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = [t for t in terms_of(word) if t in self.terms]
        return found


def _telling_terms(documents: list[set[str]], label: np.ndarray) -> list[str]:
    """The terms whose share of documents differs most between the two values of a label."""
    n = np.array([(label == 0).sum(), (label == 1).sum()], float)
    if not n.all():
        return []
    counts = [Counter(), Counter()]
    for terms, value in zip(documents, label, strict=True):
        counts[int(value)].update(terms)
    found = []
    for term in counts[0].keys() | counts[1].keys():
        without, having = counts[0][term], counts[1][term]
        if without + having >= MIN_DOCUMENTS:
            share = (without + having) / n.sum()
            error = np.sqrt(max(share * (1 - share), 1e-9) * (1 / n).sum())
            found.append((abs(having / n[1] - without / n[0]) / error, term))
    return [term for difference, term in sorted(found, reverse=True)[:MAX_TERMS] if difference >= MIN_DIFFERENCE]


def _fit_linear(inputs: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, the constant last, by Newton's method."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    penalty = np.full(inputs.shape[1], PENALTY)
    penalty[-1] = 1e-6
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        p = _probability(inputs @ weights)
        gradient = inputs.T @ (p - label) + penalty * weights
        curvature = (inputs * (p * (1 - p) + 1e-9)[:, None]).T @ inputs + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@dataclass
class Link:
    """One classifier: its terms, then a weight for each, for each earlier probability, and a constant."""

    terms: dict[str, int]
    weights: np.ndarray

    def inputs(self, documents: list[set[str]], earlier: np.ndarray) -> np.ndarray:
        present = np.zeros((len(documents), len(self.terms)))
        for row, terms in enumerate(documents):
            present[row, [self.terms[t] for t in terms & self.terms.keys()]] = 1
        return np.column_stack([present, earlier])

    def predict(self, documents: list[set[str]], earlier: np.ndarray) -> np.ndarray:
        inputs = self.inputs(documents, earlier)
        return _probability(inputs @ self.weights[:-1] + self.weights[-1])

    @classmethod
    def fit(cls, documents: list[set[str]], earlier: np.ndarray, label: np.ndarray) -> Link:
        link = cls({t: i for i, t in enumerate(_telling_terms(documents, label))}, np.zeros(0))
        link.weights = _fit_linear(link.inputs(documents, earlier), label)
        return link


def fit_links(documents: list[set[str]], labels: np.ndarray) -> list[Link]:
    """A link for each column of `labels`, in order."""
    earlier, links = np.zeros((len(documents), 0)), []
    fold = np.arange(len(documents)) % FOLDS
    for label in labels.T:
        links.append(Link.fit(documents, earlier, label))
        unseen = np.zeros(len(documents))
        for held in range(FOLDS if len(links) < labels.shape[1] else 0):
            inside, outside = np.flatnonzero(fold != held), np.flatnonzero(fold == held)
            if len(inside) and len(outside):
                model = Link.fit([documents[i] for i in inside], earlier[inside], label[inside])
                unseen[outside] = model.predict([documents[i] for i in outside], earlier[outside])
        earlier = np.column_stack([earlier, unseen])
    return links


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, categories: dict[str, int] | None = None, max_labelled: int = MAX_LABELLED
) -> list[Link]:
    """Fit a chain on documents (doc_id, text) with labels (doc_id and a column for each category).

    Of more labels than `max_labelled`, about that many are drawn by a hash of their id. Rows without id or
    with a missing label are left out. Without labelled documents every link predicts one half.
    """
    categories = categories or CATEGORIES
    values = [(F.col(name) == value).cast("int").alias(f"label_{i}") for i, (name, value) in enumerate(categories.items())]
    labels = labels.select("doc_id", *values).dropna()
    share = min(1.0, max_labelled / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({t for w in words_of(text) for t in terms_of(w)}) for text in texts], dtype=object)

    # The drawn labels are few for any input, so the documents need no shuffle.
    joined = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = joined.select(F.xxhash64("doc_id").alias("order"), *[v for v in drawn.columns[1:]], terms("text").alias("terms"))
    found = sorted(rows.toLocalIterator(), key=lambda r: r["order"])
    known: dict[str, str] = {}
    documents = [{known.setdefault(t, t) for t in r["terms"]} for r in found]
    return fit_links(documents, np.array([r[1:-1] for r in found], float).reshape(len(found), len(categories)))


def category_probabilities(spark: SparkSession, links: list[Link], text: Column | str) -> Column:
    """Array with each category's probability for a text column, in chain order; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(links)

    @F.pandas_udf("array<double>")
    def predict(texts: pd.Series) -> pd.Series:
        links = shared.value
        telling = TellingTerms(set().union(*(link.terms for link in links)))
        documents = [set(chain.from_iterable(map(telling.__getitem__, words_of(text)))) for text in texts]
        earlier = np.zeros((len(documents), 0))
        for link in links:
            earlier = np.column_stack([earlier, link.predict(documents, earlier)])
        return pd.Series(list(earlier), dtype=object)

    return predict(text)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, from a chain that never saw a fifth of the labels.

    The labels name two categories, poor text and toxic text, so the chain has two links.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    links = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), category_probabilities(spark, links, "text").alias("p"))
    return scored.select(
        "doc_id",
        "held_out",
        F.col("p")[1].alias("score"),
        (F.col("p")[1] >= THRESHOLD).cast("int").alias("predicted"),
        F.col("p")[0].alias("poor_text"),
    )


def recognition(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """How well a chain recognises poor and toxic texts among labelled documents that it never saw.

    `held_out` tells by `doc_id` which labels are kept from the fit and counted. Returns a row for `poor` (quality
    0) and one for `toxic` (toxic 1): `held_out_rows`, `positive_rows`, `flagged_rows` (probability above a half),
    `caught_rows`, `precision`, `recall` and `auc`, NULL where undefined. A row counts for a label whose column is 0
    or 1. Labels without a document are left out; a NULL text counts as empty.
    """
    spark = docs.sparkSession
    links = fit_toxicity(docs, labels.where(~held_out))
    texts = labels.where(held_out).join(docs.select("doc_id", "text"), "doc_id")
    scored = texts.select("quality", "toxic", category_probabilities(spark, links, "text").alias("p"))
    each = F.array(*[
        F.struct(F.lit(label).alias("label"), F.col(column).isin(0, 1).alias("counts"), (F.col(column) == positive).alias("positive"),
                 F.col("p")[place].alias("p"))
        for place, (label, column, positive) in enumerate((("poor", "quality", 0), ("toxic", "toxic", 1)))
    ])
    rows = scored.select(F.inline(each)).where("counts").withColumns(
        {"ones": F.col("positive").cast("long"), "zeros": (~F.col("positive")).cast("long")}
    )
    flagged = F.col("p") > 0.5
    found = area_under_curve(
        rows, ["label"], "p", "ones", "zeros", F.count("*").alias("held_out_rows"), F.sum("ones").alias("positive_rows"),
        F.count_if(flagged).alias("flagged_rows"), F.count_if(flagged & F.col("positive")).alias("caught_rows"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("held_out_rows", "positive_rows", "flagged_rows", "caught_rows")]
    return spark.createDataFrame([("poor",), ("toxic",)], "label string").join(found, "label", "left").select(
        "label", *counts, F.try_divide("caught_rows", "flagged_rows").alias("precision"),
        F.try_divide("caught_rows", "positive_rows").alias("recall"), "auc",
    )


def recognition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`recognition` on the stored labels, of which every fifth document's are held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return recognition(docs, labels, F.pmod("doc_id", F.lit(5)) == 0)
