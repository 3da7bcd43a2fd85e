"""Benchmark passages in documents, by a prefix-filtered containment join.

An item is found where a whole window of its consecutive words occurs. A document that holds the
window holds each of its shingles, so one shingle per window is enough to look up: the one that is
rarest in the documents. The shingle's place in the window says where the window would start and
end; positions outside the document are skipped, and the others are compared word by word.

Benchmark items are taken in blocks of bounded size, each small enough for every executor. Every
block is matched against every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebal.workspace import checkpoint

WINDOW_WORDS = 10
#: Words in a shingle; a shorter window is one shingle.
SHINGLE_WORDS = 3
#: Characters of benchmark text in a block; matching needs about 50 times as many bytes of memory.
BLOCK_CHARS = 1_000_000

Shingle = tuple[bytes, ...]

# Words in UTF-8: ASCII digits and letters and everything outside ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z lower-cased; NULL has none."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def shingles(words: list[bytes], length: int) -> Iterator[Shingle]:
    return zip(*(words[i:] for i in range(length)), strict=False)


class Block:
    """Some benchmark items, and the shingle by which each of their windows is looked up."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.names = [name for name, _ in items]
        self.words = [split_words(text) for _, text in items]
        self.prefixes: dict[int, dict[Shingle, list[tuple[list[bytes], int, set[int]]]]] = {}

    def shingles(self) -> dict[int, set[Shingle]]:
        """All shingles of the items, by length."""
        found: dict[int, set[Shingle]] = {}
        for words in filter(None, self.words):
            length = min(SHINGLE_WORDS, len(words))
            found.setdefault(length, set()).update(shingles(words, length))
        return found

    def look_up_by_rarest(self, counts: dict[Shingle, int]) -> None:
        """Choose each window's shingle by its count in the documents, ties by the words.

        Equal windows, of one item or several, are looked up once.
        """
        known: dict[Shingle, set[int]] = {}
        for item, words in enumerate(self.words):
            length = min(SHINGLE_WORDS, len(words))
            own = list(shingles(words, length)) if length else []
            size = min(WINDOW_WORDS, len(words))
            for start in range(len(words) - size + 1 if own else 0):
                window = tuple(words[start : start + size])
                if window in known:
                    known[window].add(item)
                    continue
                known[window] = {item}
                places = range(start, start + size - length + 1)
                rarest = min(places, key=lambda at: (counts.get(own[at], 0), own[at]))
                by_shingle = self.prefixes.setdefault(length, {})
                by_shingle.setdefault(own[rarest], []).append((list(window), rarest - start, known[window]))

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Ranges of a document's words that windows cover, in order, and the items they are from."""
        covered, items = set(), set()
        for length, by_shingle in self.prefixes.items():
            for at, shingle in enumerate(shingles(words, length)):
                for window, place, owners in by_shingle.get(shingle, ()):
                    first = at - place
                    if first >= 0 and words[first : first + len(window)] == window:
                        covered.add((first, first + len(window)))
                        items |= owners
        return sorted(covered), items


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[Block]:
    items, chars = [], 0
    for name, text in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        if items and chars + len(text or "") > BLOCK_CHARS:
            yield Block(items)
            items, chars = [], 0
        items.append((name, text))
        chars += len(text or "")
    yield Block(items)


def _count_in_documents(texts: DataFrame, block: Block) -> dict[Shingle, int]:
    """How often each of a block's shingles occurs in all documents."""
    by_length = block.shingles()
    order = {s: i for i, s in enumerate(sorted(set().union(*by_length.values())))}
    shared = texts.sparkSession.sparkContext.broadcast((by_length, order))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_length, order = shared.value
        counts: Counter[Shingle] = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = split_words(text.as_py())
                for length, wanted in by_length.items():
                    counts.update(filter(wanted.__contains__, shingles(words, length)))
        numbers = [order[s] for s in counts]
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(list(counts.values()), pa.int64())], ["s", "n"])

    names = list(order)
    totals = texts.mapInArrow(count, "s int, n long").groupBy("s").agg(F.sum("n")).collect()
    return {names[s]: n for s, n in totals}


def _matcher(spark: SparkSession, block: Block):
    shared = spark.sparkContext.broadcast(block)

    @F.pandas_udf("n_words long, first array<int>, end array<int>, items array<string>")
    def match(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = split_words(text)
            covered, items = shared.value.matches(words)
            names = [shared.value.names[i] for i in sorted(items)]
            rows.append((len(words), [c[0] for c in covered], [c[1] for c in covered], names))
        return pd.DataFrame(rows, columns=["n_words", "first", "end", "items"])

    return match


def _covered_words(ranges: Column) -> Column:
    """Number of words in at least one (first, end) range."""
    return F.aggregate(
        F.array_sort(ranges),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, r: F.struct(
            F.greatest(s["end"], r["end"]).alias("end"),
            (s["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(s["end"], r["first"]))).alias("n"),
        ),
        lambda s: s["n"],
    )


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Each input row as struct `row`, with `n_words`, `n_hit` (words inside an occurring window),
    `ranges` (first and end word of each occurrence) and `items` (ids of the items found, as text).

    Items without words match nothing, and so do NULL and empty documents. Repeated documents are
    returned once each; an item that repeats an id counts under that id. The input's own columns stay
    inside `row`, so their names cannot clash with the new ones.
    """
    spark = docs.sparkSession
    found = docs.select(
        F.struct("*").alias("row"),
        F.col(text_col).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first:int,end:int>>").alias("ranges"),
        F.array().cast("array<string>").alias("items"),
    )
    for number, block in enumerate(_blocks(benchmark, item_col, item_text_col)):
        block.look_up_by_rarest(_count_in_documents(docs.select(text_col), block))
        if number:  # so that one block at a time is in the executors' memory
            found = checkpoint(found)
        found = found.withColumn("m", _matcher(spark, block)("text")).select(
            "row",
            "text",
            F.col("m.n_words").alias("n_words"),
            F.concat("ranges", F.arrays_zip("m.first", "m.end")).alias("ranges"),
            F.array_distinct(F.concat("items", "m.items")).alias("items"),
        )
    return found.select("row", "n_words", _covered_words(F.col("ranges")).alias("n_hit"), "ranges", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no window of a benchmark item occurs."""
    return find_benchmark_passages(docs, benchmark).where("n_hit = 0").select("row.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it lies in benchmark passages and which items they are from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
