"""Packing documents into as few fixed-length training sequences as possible.

Only the lengths matter to the packing, and there are at most as many distinct lengths as a sequence
has tokens. So the plan is made on counts per length, whatever the number of documents:

1. Dominance reduction (Martello and Toth): where one set of documents is provably at least as good
   as every other set with the same longest document, it is fixed and leaves the problem.
2. Best fit, longest first, for the rest.

The plan lists which positions in the order of each length go to which sequences; a join-free lookup
applies it to the documents.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarebal.llm.tokens import encode_texts, tokenizer_path
from rarebal.workspace import checkpoint

#: Documents of one length that are numbered together; longer lists are numbered in parallel parts.
NUMBERED_TOGETHER = 400


class Run(NamedTuple):
    """Documents of one length, from position `first` on, fill `copies` places in successive sequences."""

    length: int
    first: int
    copies: int
    sequence_id: int
    offset: int


def _dominating_pair(left: np.ndarray, longest: int, space: int) -> tuple[int, int] | None:
    """Two documents that are at least as good beside the longest one as any others that fit into the space.

    The first is the longest that fits, the second the longest that fits besides. They dominate if no three others
    fit, and of any two others, x and y, either y is no longer than the second or both fit into the first's place.
    """
    left = left.copy()
    left[longest] -= 1
    lengths = np.flatnonzero(left[: space + 1])
    least = np.repeat(lengths[:3], np.minimum(left[lengths[:3]], 3))[:3]
    first = int(lengths[-1])
    left[first] -= 1
    besides = np.flatnonzero(left[: space - first + 1])
    if not len(besides) or (len(least) == 3 and least.sum() <= space):
        return None
    second = int(besides[-1])
    at = np.searchsorted(lengths, np.minimum(lengths, space - lengths), "right") - 1
    other = np.where(at >= 0, lengths[at], 0)
    return (first, second) if np.all((other <= second) | (lengths + other <= first)) else None


def _reduce(left: np.ndarray, capacity: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Fix dominating sets until none is found; lowers `left` and returns (sequences, contents).

    With a longest document L and space s beside it, the longest other document k that fits makes
    {L, k} dominate every set with L if k fills s exactly, or if no two others fit into s together.
    Otherwise two documents may dominate all others (see :func:`_dominating_pair`). If nothing fits, L stands
    alone.
    """
    fixed = []
    found = True
    while found:
        found = False
        for longest in np.flatnonzero(left)[::-1].tolist():
            while left[longest]:
                space = capacity - longest
                left[longest] -= 1
                fitting = np.flatnonzero(left[: space + 1])
                left[longest] += 1
                if not len(fitting):
                    n, contents = int(left[longest]), ((longest, 1),)
                    left[longest] = 0
                else:
                    other, least = int(fitting[-1]), int(fitting[0])
                    alone = left[least] - (least == longest) < 2
                    second = int(fitting[1]) if alone and len(fitting) > 1 else least
                    two_fit = (not alone or len(fitting) > 1) and least + second <= space
                    if other < space and two_fit:
                        pair = _dominating_pair(left, longest, space)
                        if pair is None:
                            break
                        members = Counter((longest, *pair))
                        n, contents = min(int(left[m]) // k for m, k in members.items()), tuple(members.items())
                        for m, k in members.items():
                            left[m] -= n * k
                    elif other == longest:
                        n, contents = int(left[longest]) // 2, ((longest, 2),)
                        left[longest] -= 2 * n
                    else:
                        n, contents = int(min(left[longest], left[other])), ((longest, 1), (other, 1))
                        left[longest] -= n
                        left[other] -= n
                fixed.append((n, contents))
                found = True
    return fixed


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Best fit, longest first, for counts per length; sequences with equal contents move as one."""
    open_by_space: list[list[tuple[int, tuple[tuple[int, int], ...]]]] = [[] for _ in range(capacity + 1)]
    groups = np.zeros(capacity + 1, np.int64)

    def put(space: int, sequences: int, contents: tuple[tuple[int, int], ...]) -> None:
        open_by_space[space].append((sequences, contents))
        groups[space] += 1

    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            tight = np.flatnonzero(groups[length:])
            if len(tight):
                space = length + int(tight[0])
                sequences, contents = open_by_space[space].pop()
                groups[space] -= 1
            else:
                space, sequences, contents = capacity, -(-n // (capacity // length)), ()
            copies = space // length
            filled = min(sequences, n // copies)
            if filled:
                put(space - copies * length, filled, (*contents, (length, copies)))
                n -= filled * copies
            if filled < sequences and n:
                put(space - n * length, 1, (*contents, (length, n)))
                filled, n = filled + 1, 0
            if filled < sequences:
                put(space, sequences - filled, contents)
    return [group for groups_there in open_by_space for group in groups_there]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where documents go, from the number of documents per length (1 to `capacity`).

    The size of the plan depends on the distinct lengths only, not on the number of documents.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    contents = _reduce(left, capacity)
    contents += _best_fit(left, capacity)
    position = dict.fromkeys(counts, 0)
    runs, next_id = [], 0
    for sequences, content in contents:
        offset = 0
        for length, copies in content:
            runs.append(Run(length, position[length], copies, next_id, offset))
            position[length] += sequences * copies
            offset += length * copies
        next_id += sequences
    return runs


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add `sequence_id` and `offset` to rows that each hold `length_col` tokens.

    Sequences are filled without gaps from offset 0 and hold at most `capacity` tokens. Rows of
    length 0 or NULL take no place and get NULLs; longer rows than `capacity` are an error.
    `pieces` is read twice, so store it first if it is costly. Existing columns of the two names
    are replaced.
    """
    spark = pieces.sparkSession
    length = F.col(length_col).cast("int")
    counts = {r[0]: r[1] for r in pieces.groupBy(length.alias("length")).count().collect() if r[0]}
    if counts and max(counts) > capacity:
        raise ValueError(f"a piece of {max(counts)} tokens is longer than {capacity}")
    runs = sorted(plan_sequences(counts, capacity))
    # At most a few runs per distinct length and sequence content, so this fits every executor.
    plan = spark.sparkContext.broadcast(np.array(runs or [(0, 0, 1, 0, 0)], np.int64))

    # Number the rows of each length. A length with many rows is dealt to several parts by hash, and
    # the rows in earlier parts are counted first, so no task gets all rows of a common length.
    n_parts = ",".join(str(-(-counts.get(n, 1) // NUMBERED_TOGETHER)) for n in range(capacity + 1))
    parts = F.get(F.split(F.lit(n_parts), ",").cast("array<int>"), F.col("length"))
    row = F.struct(*[c for c in pieces.columns if c not in ("sequence_id", "offset")])
    dealt = pieces.select(row.alias("row"), F.coalesce(length, F.lit(0)).alias("length")).withColumn(
        "part", F.pmod(F.xxhash64("row"), parts).cast("int")
    )
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    numbered = dealt.withColumn(
        "nth", F.row_number().over(Window.partitionBy("length", "part").orderBy(F.xxhash64("row")))
    ).join(starts, ["length", "part"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, positions: pd.Series) -> pd.DataFrame:
        table = plan.value
        keys = (table[:, 0] << 48) + table[:, 1]
        length, position = lengths.to_numpy(np.int64), positions.to_numpy(np.int64)
        run = table[np.maximum(np.searchsorted(keys, (length << 48) + position, "right") - 1, 0)]
        sequence, copy = np.divmod(position - run[:, 1], run[:, 2])
        return pd.DataFrame({"sequence_id": run[:, 3] + sequence, "offset": run[:, 4] + copy * length})

    placed = numbered.select("row", "length", place("length", F.col("start") + F.col("nth") - 1).alias("place"))
    taken = F.col("length") > 0
    return placed.select(
        "row.*",
        F.when(taken, F.col("place.sequence_id")).alias("sequence_id"),
        F.when(taken, F.col("place.offset")).alias("offset"),
    )


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's ids and `end_id`, cut into pieces of at most `capacity` tokens.

    Columns: the id, `piece` (from 0), `start` (ids of the document before it), `length`, and `ids`
    as little-endian unsigned 32-bit integers. NULL and empty texts are one piece with `end_id`.
    """
    encoded = encode_texts(docs, tokenizer_file, end_id, id_col, text_col)
    size = 4 * capacity

    def piece(at: Column) -> Column:
        ids = F.substr("ids", at * size + 1, F.lit(size))
        return F.struct(
            at.alias("piece"),
            (at.cast("long") * capacity).alias("start"),
            (F.octet_length(ids) / 4).cast("long").alias("length"),
            ids.alias("ids"),
        )

    last = F.floor((F.octet_length("ids") - 1) / size).cast("int")
    return encoded.select(id_col, F.inline(F.transform(F.sequence(F.lit(0), last), piece)))


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: `sequence_id`, `length` and the joined `ids` of its pieces.

    Takes packed pieces with their `ids`. A sequence gathers at most its capacity in tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return (
        packed.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), joined.alias("ids"))
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096, with_ids: bool = False
) -> DataFrame:
    """One row per piece of a document, with its checksum and its place in the packed sequences.

    With `with_ids` the pieces keep their token ids, from which :func:`sequences` joins the training sequences.
    NULL and empty texts are pieces with `end_id` alone; repeated rows are packed once each.
    """
    pieces = token_pieces(docs, tokenizer_file, end_id, capacity)
    ids = ["ids"] if with_ids else []
    return pack(checkpoint(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *ids)), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens of the lower-casing vocabulary."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))
