"""Text quality by a vote of the most similar labelled documents.

A document's terms are its words and the shapes of its text: every three neighbouring kinds of
character, runs of letters counting as one, and how often a word repeats the one before it. Their tf-idf
weights are projected onto the main axes of the labelled documents (latent semantic analysis). The labelled
vectors are few and go to every executor, where each document is compared with all of them.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents that vote, and from which the axes are fitted, about this many at most.
MAX_LABELLED = 4000
SHAPES = 512
WORDS = 1024
AXES = 32
NEIGHBOURS = 15
#: Votes weigh the cosine to this power, so close neighbours outvote distant ones.
SHARPNESS = 8
#: From this score on a document counts as good.
THRESHOLD = 0.3
#: Documents that are compared with the labelled ones in one matrix product.
BLOCK_ROWS = 512
SLICE_BYTES = 1 << 22

# Kinds of character by UTF-8 byte: lower-case and other letters, capitals, digits, control
# characters, blank, line break, and each punctuation mark by itself.
_MARKS = [ord(c) for c in string.punctuation]
_KINDS = 6 + len(_MARKS)
_KIND = np.zeros(256, np.uint8)
_KIND[[ord(c) for c in string.ascii_uppercase]] = 1
_KIND[[ord(c) for c in string.digits]] = 2
_KIND[[*range(32), 127]] = 3
_KIND[ord(" ")] = 4
_KIND[ord("\n")] = 5
_KIND[_MARKS] = np.arange(6, _KINDS)


def term_shares(text: str | None) -> np.ndarray:
    """Shares of hashed shapes and of hashed words in a whole text, then those of repeated and of new words."""
    text = text or ""
    shares = np.zeros(SHAPES + WORDS + 2)
    data = np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8)
    for at in range(0, len(data), SLICE_BYTES):
        kinds = _KIND[data[at : at + SLICE_BYTES]]
        run_goes_on = np.zeros(len(kinds), bool)
        run_goes_on[1:] = (kinds[1:] == kinds[:-1]) & (kinds[1:] < 5)
        kinds = kinds[~run_goes_on].astype(np.int64)
        shapes = (kinds[:-2] * _KINDS + kinds[1:-1]) * _KINDS + kinds[2:]
        shares[:SHAPES] += np.bincount((shapes * 2654435761 >> 7) % SHAPES, minlength=SHAPES)
    shares /= max(1.0, shares.sum())
    words = text.split()
    for word, n in Counter(words).items():
        bare = word.strip(string.punctuation).lower().encode("utf-8", "surrogatepass")
        shares[SHAPES + zlib.crc32(bare) % WORDS] += n / len(words)
    repeated = sum(map(eq, words, words[1:])) / max(1, len(words) - 1)
    shares[-2:] = repeated, 1 - repeated
    return shares


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """Axes of the latent space, with the tf-idf weights in them, and the labelled vectors."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, shares: np.ndarray, labels: np.ndarray) -> QualityModel:
        """From one row of term shares per labelled document. Rows are weighed a block at a time, so that little more
        memory than for the shares themselves is in use."""
        blocks = [shares[at : at + BLOCK_ROWS] for at in range(0, len(shares), BLOCK_ROWS)]
        rarity = np.log(1 + 1 / (np.mean(shares > 0, axis=0) + 1e-3))
        together = np.zeros((shares.shape[1], shares.shape[1]), np.float32)
        for block in blocks:
            weighted = _unit(np.sqrt(block) * rarity).astype(np.float32)
            together += weighted.T @ weighted
        _, axes = np.linalg.eigh(together)
        axes = rarity[:, None] * axes[:, ::-1][:, :AXES]
        return cls(axes, np.concatenate([_unit(np.sqrt(block) @ axes) for block in blocks]), labels)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Similarity-weighted mean label of each text's nearest labelled vectors."""
        scores = []
        for at in range(0, len(texts), BLOCK_ROWS):
            shares = np.array([term_shares(t) for t in texts[at : at + BLOCK_ROWS]])
            cosines = _unit(np.sqrt(shares) @ self.axes) @ self.vectors.T
            k = min(NEIGHBOURS, len(self.labels))
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weights = np.clip(np.take_along_axis(cosines, nearest, 1), 1e-6, 1) ** SHARPNESS
            scores.append((weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1))
        return np.concatenate(scores) if scores else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel | None:
    """Fit on documents (doc_id, text) with a label (doc_id, quality 0 or 1).

    Of more than `max_labelled` labels, about that many are drawn by a hash of their id, so the model
    has the same size for any corpus. Rows without id or label are left out. None if no labelled
    document is left.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", F.col("quality").alias("label"))
    share = min(1.0, max_labelled / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    @F.pandas_udf("array<float>")
    def shares(texts: pd.Series) -> pd.Series:
        return pd.Series([term_shares(t).astype(np.float32) for t in texts])

    # The drawn labels are few for any input, so the documents need no shuffle.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .select(F.xxhash64("doc_id").alias("order"), "label", shares("text").alias("shares"))
        .toArrow()
    )
    if not rows.num_rows:
        return None
    order = np.argsort(rows["order"].to_numpy(), kind="stable")
    terms = rows["shares"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    return QualityModel.fit(terms[order], rows["label"].to_numpy()[order].astype(float))


def quality_score(spark: SparkSession, model: QualityModel | None, text: Column | str) -> Column:
    """Score from 0 to 1 of a text column; higher is better. Without a model every text scores 1."""
    if model is None:
        return F.lit(1.0)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    return score(text)


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least `THRESHOLD`, with their columns."""
    model = fit_quality(docs, labels)
    rows = docs.select(F.struct("*").alias("row"), quality_score(docs.sparkSession, model, "text").alias("score"))
    return rows.where(F.col("score") >= THRESHOLD).select("row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document from a model that never saw a fifth of the labels, for testing it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality(docs, labels.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), quality_score(spark, model, "text").alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
