"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept. The order saves work and protects the later stages:
poor texts go first, copies are dropped before passages are searched, and only what remains is
masked, encoded and packed.

NULL texts count as empty ones. Rows that repeat another are copies of it, so one of them stays. An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebal.llm.decontamination import drop_contaminated
from rarebal.llm.packing import pack_documents
from rarebal.llm.quality import drop_poor_documents
from rarebal.llm.secret_scan import find_secrets, mask_secrets
from rarebal.llm.simhash import drop_near_duplicates
from rarebal.llm.tokens import tokenizer_path
from rarebal.workspace import fresh_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that look like those labelled as poor."""
    return drop_poor_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_benchmarks_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by placeholders; no document goes."""
    masked = mask_secrets(find_secrets(docs, "source", F.struct("source", "lang")))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and give each piece, with its token ids, its place in a training sequence."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_benchmarks_unseen),
    ("secrets", hide_secrets),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, each result stored in the checkpoint folder and read again."""
    folder = fresh_dir(spark, "corpus_pipeline")
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, rows, sf_dir).write.parquet(f"{folder}/{name}")
        rows = spark.read.parquet(f"{folder}/{name}")
    return rows
