"""Nearest vectors by largest inner product, from a hierarchical k-means tree.

Vectors get one more component that gives them all the same length; the nearest vector by distance is
then the one with the largest inner product, whatever the lengths were. The tree is fitted on a
bounded sample, and every vector is filed under the leaf that it reaches.

A search walks the tree best bin first: a priority queue holds the branches seen so far and always
opens the nearest. How many leaves to visit is calibrated. For some sampled vectors the true nearest
are found by comparing with everything, and visits widen until enough of them would have been seen.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarebal.workspace import checkpoint

#: Vectors from which the tree is fitted, about this many at most.
SAMPLE = 20_000
#: Branches of a node. The tree has as many levels as leaves of about LEAF_ROWS vectors need, at least
#: two. Each leaf that a query opens sends back as many candidates as the query wants neighbours, so
#: leaves of some thousand vectors keep these few beside the comparisons.
BRANCHES = 4
LEAF_ROWS = 3000
#: A node needs this many vectors of the sample to be split.
SMALLEST_SPLIT = 4 * BRANCHES
#: Sampled vectors that calibrate the number of visits, and the share of true neighbours to be seen.
CALIBRATING = 200
RECALL = 0.96
#: Vectors of a leaf that are compared together; larger leaves are dealt to several tasks.
BLOCK_ROWS = 4096


def best_of(
    queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, positions and scores of its `k` best vectors; ties go to smaller ids.

    `own` holds the queries' ids, which are never found. An id that repeats counts once, with its best
    vector. A matrix product rounds differently from place to place, so all candidates near the k-th
    score are scored again in one fixed order.
    """
    rough = queries @ vectors.T
    rough[own[:, None] == ids[None, :]] = -np.inf
    last = len(ids) - min(k, len(ids)) if len(np.unique(ids)) == len(ids) else 0
    limits = np.partition(rough, last, axis=1)[:, last]
    slack = 1e-14 * vectors.shape[1] * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    for at, query in enumerate(queries):
        near = np.flatnonzero((rough[at] >= limits[at] - slack[at]) & (rough[at] > -np.inf))
        scores = (vectors[near] * query).sum(axis=1)
        order = np.lexsort((ids[near], -scores))
        order = order[np.sort(np.unique(ids[near][order], return_index=True)[1])][:k]
        yield near[order], scores[order]


@dataclass
class Node:
    """A branch of the tree: its children and their centres, or a leaf's number."""

    leaf: int = -1
    centres: np.ndarray | None = None
    children: list[Node] | None = None


def _k_means(rows: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = rows[rng.choice(len(rows), k, replace=False)]
    for _ in range(12):
        nearest = _nearest(rows, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=k)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres, _nearest(rows, centres)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


class Tree:
    """A hierarchical k-means tree over vectors that are levelled to one length."""

    def __init__(self, sample: np.ndarray, longest: float, levels: int):
        self.longest, self.levels, self.n_leaves = longest, levels, 0
        self.root = self._grow(self.levelled(sample), 0, np.random.default_rng(0))

    def levelled(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def _grow(self, rows: np.ndarray, depth: int, rng: np.random.Generator) -> Node:
        if depth < self.levels and len(rows) >= SMALLEST_SPLIT:
            centres, nearest = _k_means(rows, BRANCHES, rng)
            if len(np.unique(nearest)) > 1:
                return Node(-1, centres, [self._grow(rows[nearest == c], depth + 1, rng) for c in range(BRANCHES)])
        self.n_leaves += 1
        return Node(self.n_leaves - 1)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf under which each vector is filed."""
        leaves = np.zeros(len(vectors), np.int32)

        def descend(node: Node, at: np.ndarray, rows: np.ndarray) -> None:
            if node.children is None:
                leaves[at] = node.leaf
            elif len(at):
                nearest = _nearest(rows, node.centres)
                for number, child in enumerate(node.children):
                    descend(child, at[nearest == number], rows[nearest == number])

        descend(self.root, np.arange(len(vectors)), self.levelled(vectors))
        return leaves

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a search for the query opens them."""
        # A query's own length does not change its order of neighbours, so it is levelled as well.
        length = np.linalg.norm(query)
        point = np.append(query * (self.longest / length if length else 0), 0.0)
        queue, number = [(0.0, 0, self.root)], 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if node.children is None:
                yield node.leaf
                continue
            for distance, child in zip(((node.centres - point) ** 2).sum(axis=1).tolist(), node.children, strict=True):
                number += 1
                heapq.heappush(queue, (distance, number, child))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors).astype(np.float64)


def _per_leaf(values: np.ndarray) -> Column:
    """Looks up a value by the column `leaf`."""
    return F.get(F.split(F.lit(",".join(map(str, values.tolist()))), ",").cast("array<int>"), F.col("leaf"))


class VectorIndex:
    """All rows of a table (`vec_id` long, `vector` array) by leaf, ready to be searched.

    Vectors that are NULL or zero, hold NULLs or non-finite numbers, or differ in length from most
    others take no part, neither as candidates nor as queries.
    """

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        self.usable = F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
        rows = rows.select("vec_id", "vector").where(self.usable)
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
        n, longest, self.width = rows.agg(F.count("*"), F.max(square), F.mode(F.size("vector"))).first()
        self.rows = rows.where(F.size("vector") == self.width) if n else rows
        self.n = n
        if not n:
            return
        drawn = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(1_000_000)) < min(1.0, SAMPLE / n) * 1_000_000
        sample = self.rows.where(drawn).toPandas().sort_values("vec_id")
        levels = max(2, round(np.log(n / LEAF_ROWS) / np.log(BRANCHES)))
        vectors = _matrix(sample["vector"]) if len(sample) else np.zeros((0, self.width))
        self.tree = self.spark.sparkContext.broadcast(Tree(vectors, float(np.sqrt(longest)) * (1 + 1e-9), levels))
        tree = self.tree

        @F.pandas_udf("int")
        def leaf(vectors: pd.Series) -> pd.Series:
            return pd.Series(tree.value.leaf_of(_matrix(vectors))) if len(vectors) else pd.Series([], dtype="int32")

        self.filed = self.rows.withColumn("leaf", leaf("vector"))
        self.sizes = np.zeros(tree.value.n_leaves, np.int64)
        for number, size in self.filed.groupBy("leaf").count().collect():
            self.sizes[number] = size
        picked = sample.iloc[:: max(1, len(sample) // CALIBRATING)][:CALIBRATING]
        self.calibrating = picked["vec_id"].to_numpy(np.int64), vectors[:: max(1, len(sample) // CALIBRATING)][:CALIBRATING]

    def _true_leaves(self, k: int) -> pd.DataFrame:
        """Leaves of the true `k` nearest vectors of each calibrating query, from all rows."""
        shared = self.spark.sparkContext.broadcast(self.calibrating)

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, queries = shared.value
            best = None
            for batch in batches:
                if not len(batch):
                    continue
                ids, vectors = batch["vec_id"].to_numpy(np.int64), _matrix(batch["vector"])
                found = [
                    pd.DataFrame({"query": q, "leaf": batch["leaf"].to_numpy()[at], "vec_id": ids[at], "score": scores})
                    for q, (at, scores) in enumerate(best_of(queries, own, ids, vectors, k))
                ]
                best = pd.concat([*found, *([] if best is None else [best])])
                best = best.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query").head(k)
            if best is not None:
                yield best

        nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        found = self.filed.mapInPandas(scan, "query int, leaf int, vec_id long, score double")
        return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).toPandas()

    def visits_for(self, k: int, recall: float = RECALL) -> int:
        """Leaves to open so that calibrating queries would see this share of their `k` nearest."""
        true, tree = self._true_leaves(k), self.tree.value
        if true.empty:
            return tree.n_leaves
        turns = []
        for query, leaves in true.groupby("query")["leaf"]:
            turn = {leaf: n for n, leaf in enumerate(tree.visits(self.calibrating[1][query]), 1)}
            turns += [turn[leaf] for leaf in leaves]
        return int(np.quantile(turns, recall, method="higher"))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """The `k` nearest found for each query (`query_id` long, `vector`), never its own id.

        Returns query_id, rank (from 1), vec_id and score, ties by the smaller vec_id. A query gets fewer
        rows only if the table has fewer. Of queries that repeat an id, the smallest vector counts.
        """
        schema = "query_id long, vec_id long, score double"
        if not self.n:
            return self.spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
        opened, tree, sizes = self.visits_for(k), self.tree, self.sizes

        @F.pandas_udf("array<int>")
        def leaves(vectors: pd.Series) -> pd.Series:
            def visited(query: np.ndarray) -> list[int]:
                taken, rows = [], 0
                for leaf in tree.value.visits(query):
                    if len(taken) >= opened and rows > k:
                        break
                    taken.append(leaf)
                    rows += sizes[leaf]
                return taken

            return pd.Series([visited(q) for q in _matrix(vectors)], dtype=object)

        queries = queries.withColumnRenamed("query_id", "vec_id").where(self.usable).where(F.size("vector") == self.width)
        queries = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("query"))
        visits = checkpoint(queries.select("query_id", "query", F.explode(leaves("query")).alias("leaf")))
        asking = np.zeros(len(sizes), np.int64)
        for number, n in visits.groupBy("leaf").count().collect():
            asking[number] = n

        # A leaf's vectors and its queries are both dealt to blocks, and each pair of blocks meets once,
        # so neither a popular nor a large leaf comes to one task.
        vector_blocks, query_blocks = (_per_leaf(-(-np.maximum(x, 1) // BLOCK_ROWS)) for x in (sizes, asking))
        left = self.filed.withColumn("v", F.pmod(F.xxhash64("vec_id"), vector_blocks).cast("int")).withColumn(
            "q", F.explode(F.sequence(F.lit(0), query_blocks - 1))
        )
        right = visits.withColumn("q", F.pmod(F.xxhash64("query_id"), query_blocks).cast("int")).withColumn(
            "v", F.explode(F.sequence(F.lit(0), vector_blocks - 1))
        )

        def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            if not len(rows) or not len(asked):
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
            own, ids = asked["query_id"].to_numpy(np.int64), rows["vec_id"].to_numpy(np.int64)
            found = list(best_of(_matrix(asked["query"]), own, ids, _matrix(rows["vector"]), k))
            return pd.DataFrame(
                {
                    "query_id": np.repeat(own, [len(at) for at, _ in found]),
                    "vec_id": ids[np.concatenate([at for at, _ in found])],
                    "score": np.concatenate([scores for _, scores in found]),
                }
            )

        met = left.groupBy("leaf", "v", "q").cogroup(right.groupBy("leaf", "v", "q")).applyInPandas(compare, schema)
        nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = met.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    queries = rows.where(F.col("vec_id") % 20 == 0).withColumnRenamed("vec_id", "query_id")
    return VectorIndex(rows).search(queries, 20)
