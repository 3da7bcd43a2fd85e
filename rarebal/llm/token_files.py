"""Token ids of a corpus as Parquet files that can be read in part.

Each row is a document with its ids in one list column. Ids are dictionary-encoded, so they take about
two bytes before compression; counts and positions are delta-encoded. Row groups and pages have set
sizes, and page indexes are written, so a reader can fetch the metadata columns alone, or the tokens
of a range of documents, without reading the rest of a file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarebal.llm.tokens import encode_batches, tokenizer_path
from rarebal.workspace import fresh_dir

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def _token_lists(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Each document's ids as a list, with their number and the number of ids before them in the partition."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for doc_ids, blobs in encode_batches(batches, tokenizer_file, end_id):
            # The encoded texts lie one after another in memory, so their bytes are the list items.
            ends = np.frombuffer(blobs.buffers()[1], np.int32)[: len(blobs) + 1] // 4
            items = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, blobs.buffers()[2]])
            counts = np.diff(ends).astype(np.int64)
            first = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(first), pa.array(counts), pa.ListArray.from_arrays(pa.array(ends), items)],
                ["doc_id", "start_in_file", "n_tokens", "ids"],
            )

    return docs.mapInArrow(convert, "doc_id long, start_in_file long, n_tokens long, ids array<int>")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Write `docs` (doc_id, text) in ascending doc_id order, one row with its ids per document.

    Rows that repeat an id stay, ordered by text; NULL ids come first; NULL texts hold `end_id` alone.
    Other columns are ignored. The folder must not exist.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    writer = _token_lists(ordered, tokenizer_file, end_id).write.mode("error")
    writer.options(
        **{
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.page.size": PAGE_BYTES,
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": "true",
        }
    ).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """`doc_id`, `start` (ids of all documents before it), `n_tokens` and `ids` of stored documents.

    Files store positions from their own beginning; a small table of tokens per file adds the rest.
    Columns that a query does not use are not read.
    """
    rows = spark.read.parquet(folder).withColumn("file", F.col("_metadata.file_name"))
    files = rows.groupBy("file").agg(F.max(F.col("start_in_file") + F.col("n_tokens")).alias("tokens"))
    # One row per file, so one task can sum them up in file order.
    earlier = Window.orderBy(F.regexp_extract("file", r"^part-(\d+)", 1).cast("int")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("file_start"))
    # The driver holds the list of files anyway, so one small row for each fits every executor.
    return rows.join(F.broadcast(starts), "file").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids"
    )


@F.pandas_udf(T.LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """Unsigned CRC-32 of a list of ids, each as a little-endian unsigned 32-bit integer."""
    return pd.Series([zlib.crc32(np.asarray(i).astype("<u4").tobytes()) for i in ids], dtype="int64")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back: position, length and checksum of each."""
    folder = fresh_dir(spark, "token_files")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(docs, folder, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
