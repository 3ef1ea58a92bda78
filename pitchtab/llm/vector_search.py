"""Nearest neighbours of many vectors among very many, by a hierarchical k-means tree.

A tree of cluster centres is fitted on a bounded sample. Every vector belongs to a leaf. A query walks the tree
best bin first: a priority queue holds the open branches, and the most promising is followed next. How
many leaves a query visits is found by widening the search until enough of the true neighbours of some
queries, found by comparing these with all vectors, lie in the leaves visited.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchtab.session import cut_lineage

NEIGHBOURS = 20
BRANCHES = 8
#: Vectors that the tree is fitted on at most, and those at which a branch isn't split further.
SAMPLE, LEAF_SAMPLE = 20_000, 128
#: Queries whose true neighbours set the number of leaves to visit, and the share to be found.
CALIBRATION_QUERIES, RECALL = 200, 0.95
#: Vectors and queries that one task compares at a time, about.
BLOCK = 512


@dataclass(frozen=True)
class VectorTree:
    """Centre and spread of each node, its children, and the leaf number of those without."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list[list[int]]
    leaf: np.ndarray

    @property
    def leaves(self) -> int:
        return int(self.leaf.max()) + 1

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector, going to the nearest centre from level to level."""
        node = np.zeros(len(vectors), np.int64)
        level = {0}
        while level:
            below = set()
            for parent in level:
                own = np.flatnonzero(node == parent)
                kids = self.children[parent]
                if kids and len(own):
                    centres = self.centres[kids]
                    node[own] = np.array(kids)[((centres**2).sum(axis=1) - 2 * vectors[own] @ centres.T).argmin(axis=1)]
                    below.update(kids)
            level = below
        return self.leaf[node]

    def visit(self, queries: np.ndarray, visits: int) -> list[list[int]]:
        """The first ``visits`` leaves of each query, most promising first."""
        promise = queries @ self.centres.T + np.linalg.norm(queries, axis=1)[:, None] * self.spreads
        out = []
        for row in promise:
            queue, found = [(-row[0], 0)], []
            while queue and len(found) < visits:
                _, node = heapq.heappop(queue)
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(queue, (-row[child], child))
                else:
                    found.append(int(self.leaf[node]))
            out.append(found)
        return out


def _cluster(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Cluster number of each vector; far points start the clusters."""
    centres = vectors[[rng.integers(len(vectors))]]
    far = ((vectors - centres[0]) ** 2).sum(axis=1)
    while len(centres) < k and far.sum() > 0:
        centres = np.vstack([centres, vectors[rng.choice(len(vectors), p=far / far.sum())]])
        far = np.minimum(far, ((vectors - centres[-1]) ** 2).sum(axis=1))
    for _ in range(rounds):
        nearest = ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)
        centres = np.array([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return nearest


def fit_tree(sample: np.ndarray, branches: int = BRANCHES, leaf_sample: int = LEAF_SAMPLE, seed: int = 3) -> VectorTree:
    """Split the sample again and again; copies of one vector are never split."""
    rng = np.random.default_rng(seed)
    centres, spreads, children, leaf = [], [], [], []
    leaves = 0

    def add(vectors: np.ndarray) -> int:
        nonlocal leaves
        node, centre = len(centres), vectors.mean(axis=0)
        centres.append(centre)
        spreads.append(float(np.sqrt(((vectors - centre) ** 2).sum(axis=1).mean())) * 0.5)
        children.append([])
        leaf.append(-1)
        if len(vectors) > leaf_sample:
            cluster = _cluster(vectors, branches, rng)
            parts = [vectors[cluster == i] for i in np.unique(cluster)]
            if len(parts) > 1:
                children[node] = [add(part) for part in parts]
        if not children[node]:
            leaf[node] = leaves
            leaves += 1
        return node

    add(sample)
    return VectorTree(np.array(centres), np.array(spreads), children, np.array(leaf))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """``query_id``, ids and scores of each query's ``k`` nearest in a block, by inner product, then id.

    A matrix product picks the candidates, with room for its rounding; each of these is then
    scored by itself, so equal vectors score exactly alike wherever they are compared.
    """
    rough = queries @ vectors.T
    slack = 1e-10 * (1 + np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0))
    for query, query_id, scores, room in zip(queries, query_ids, rough, slack, strict=True):
        scores = np.where(ids == query_id, -np.inf, scores)
        least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        kept = np.flatnonzero((scores >= least - room) & (ids != query_id))
        exact = (vectors[kept] * query).sum(axis=1)
        order = np.lexsort((ids[kept], -exact))[:k]
        yield query_id, ids[kept][order], exact[order]


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _as_table(found: Iterator[tuple]) -> pa.Table:
    parts = [(np.full(len(ids), query_id), ids, scores) for query_id, ids, scores in found]
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [[], [], []]
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, _FOUND.types, strict=True)], schema=_FOUND)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, no null or non-finite component, not all zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _top(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _one_block(key: str, blocks: str) -> Column:
    return F.pmod(F.xxhash64(key), F.col(blocks)).cast("int")


def _all_blocks(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def search(
    df: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = NEIGHBOURS,
    recall: float = RECALL,
) -> DataFrame:
    """The ``k`` nearest rows found for each query row: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Nearest means the largest inner product in double precision; ties go to the smaller id. A row is
    never its own neighbour, nor is one with the same id. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do those of another length than most. Rows without an id
    take no part. A table without usable vectors gives no rows; other columns are ignored.
    """
    spark = df.sparkSession
    vectors = df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("is_query")
    )
    lengths = vectors.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("vector") == lengths["length"])
    chance = F.pmod(F.xxhash64(F.lit("tree"), "vec_id"), F.lit(1 << 30)) / float(1 << 30)
    some = vectors.where(chance <= SAMPLE / lengths["n"]).select("vector").limit(2 * SAMPLE).toArrow()
    sample = _matrix(some["vector"]) if len(some) else _matrix(vectors.select("vector").limit(SAMPLE).toArrow()["vector"])
    tree = fit_tree(sample)

    @F.arrow_udf("int")
    def leaf_of(batch: pa.Array) -> pa.Array:
        return pa.array(tree.assign(_matrix(batch)), pa.int32())

    placed = cut_lineage(vectors.withColumn("leaf", leaf_of("vector")))
    visits = _calibrated_visits(placed, tree, k, recall)

    @F.arrow_udf("array<int>")
    def leaves_of(batch: pa.Array) -> pa.Array:
        return pa.array(tree.visit(_matrix(batch), visits), pa.list_(pa.int32()))

    # A leaf with many vectors is compared in blocks, and so are many queries that visit one leaf.
    queries = placed.where("is_query").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.explode(leaves_of("vector")).alias("leaf")
    )
    in_leaf = placed.groupBy("leaf").agg(F.count("*").alias("n")).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n")
    asked = queries.groupBy("leaf").agg(F.count("*").alias("n")).withColumn("query_blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n")
    # One row per leaf of a tree fitted on a bounded sample.
    sizes = F.broadcast(cut_lineage(in_leaf.join(asked, "leaf")))
    left = placed.join(sizes, "leaf").select(
        "leaf", _one_block("vec_id", "blocks").alias("block"), F.explode(_all_blocks("query_blocks")).alias("query_block"), "vec_id", "vector"
    )
    right = queries.join(sizes, "leaf").select(
        "leaf", F.explode(_all_blocks("blocks")).alias("block"), _one_block("query_id", "query_blocks").alias("query_block"), "query_id", "query"
    )

    def compare(own: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(own) or not len(asking):
            return _FOUND.empty_table()
        return _as_table(
            nearest_in_block(_matrix(asking["query"]), asking["query_id"].to_numpy(), _matrix(own["vector"]), own["vec_id"].to_numpy(), k)
        )

    keys = ("leaf", "block", "query_block")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(placed: DataFrame, tree: VectorTree, k: int, recall: float) -> int:
    """Leaves to visit so that some queries find ``recall`` of their true neighbours."""
    n = placed.where("is_query").count()
    if not n:
        return 1
    chance = F.pmod(F.xxhash64(F.lit("calibrate"), "vec_id"), F.lit(1 << 30)) / float(1 << 30)
    some = placed.where("is_query").where(chance <= CALIBRATION_QUERIES / n).select("vec_id", "vector").limit(2 * CALIBRATION_QUERIES).toArrow()
    if not len(some):
        return tree.leaves
    queries, query_ids = _matrix(some["vector"]), some["vec_id"].to_numpy()

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield from _as_table(nearest_in_block(queries, query_ids, _matrix(batch["vector"]), batch["vec_id"].to_numpy(), k)).to_batches()

    found = placed.select("vec_id", "vector").mapInArrow(nearest, "query_id long, vec_id long, score double")
    truth = _top(found, k).select("query_id", "vec_id").join(placed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").collect()
    order = {int(q): {leaf: i for i, leaf in enumerate(leaves)} for q, leaves in zip(query_ids, tree.visit(queries, tree.leaves), strict=True)}
    places = sorted(order[row["query_id"]][row["leaf"]] for row in truth)
    return places[min(math.ceil(recall * len(places)), len(places)) - 1] + 1 if places else tree.leaves
