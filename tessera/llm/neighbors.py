"""Approximate nearest neighbors by a forest of random-projection trees.

The trees are grown on a bounded sample; every vector of the table is then
sent down each tree to its leaf.  A query opens leaves of all trees in the order
of one shared priority queue, nearest side of a split first, until they hold
enough vectors.  Those are compared exactly, leaf by leaf, in Spark tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch

#: Vectors of a leaf compared in one task; larger leaves are dealt out further.
BLOCK_ROWS = 20_000


class Forest(NamedTuple):
    """Splits of all trees; a child below 0 is the leaf -1 - child."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: np.ndarray


def grow(sample: np.ndarray, trees: int, leaf_rows: int, seed: int = 3) -> Forest:
    """Split each tree's part of the sample between two of its vectors until few are left."""
    rng = np.random.default_rng(seed)
    normals, offsets, children, roots, leaves = [], [], [], [], 0

    def split(rows: np.ndarray) -> int:
        nonlocal leaves
        for _ in range(5 if len(rows) > leaf_rows else 0):
            a, b = sample[rng.choice(rows, 2, replace=False)]
            normal = a - b
            length = np.linalg.norm(normal)
            if length == 0:
                continue
            sides = sample[rows] @ (normal / length)
            offset = float(np.median(sides))
            right = sides > offset
            if right.any() and not right.all():
                node = len(normals)
                normals.append(normal / length)
                offsets.append(offset)
                children.append([0, 0])
                children[node] = [split(rows[~right]), split(rows[right])]
                return node
        leaves += 1
        return -leaves

    for _ in range(trees):
        roots.append(split(np.arange(len(sample))))
    return Forest(np.array(normals).reshape(-1, sample.shape[1]), np.array(offsets), np.array(children).reshape(-1, 2),
                  np.array(roots))


def leaves_of(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """Leaf of each vector in each tree, of shape (vectors, trees)."""
    at = np.repeat(forest.roots[None], len(vectors), 0)
    while (inner := at >= 0).any():
        rows, _ = np.nonzero(inner)
        node = at[inner]
        right = np.einsum("ij,ij->i", vectors[rows], forest.normals[node]) > forest.offsets[node]
        at[inner] = forest.children[node, right.astype(int)]
    return -1 - at


def search(forest: Forest, vector: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Leaves for one query, best first, that hold ``enough`` vectors counted in all trees."""
    if len(forest.normals):
        margins = forest.normals @ vector - forest.offsets
    queue = [(-np.inf, int(r)) for r in forest.roots]
    heapq.heapify(queue)
    found, held = [], 0
    while queue and held < enough:
        far, node = heapq.heappop(queue)
        if node < 0:
            found.append(-1 - node)
            held += sizes[-1 - node]
            continue
        left, right = forest.children[node]
        heapq.heappush(queue, (max(far, margins[node]), int(left)))
        heapq.heappush(queue, (max(far, -margins[node]), int(right)))
    return found


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _best_of_leaf(k: int):
    def best(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["query"].to_numpy(bool)
        ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
        own, others, out = ids[~asks], vectors[~asks], []
        if not len(own):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        for a in range(0, int(asks.sum()), 256):
            queries, names = vectors[asks][a: a + 256], ids[asks][a: a + 256]
            for query, name, near in zip(queries, names, queries @ others.T):
                near[own == name] = -np.inf
                # The last place with all its ties, give or take rounding; the sum below has one order for all.
                last = np.partition(near, len(near) - k)[len(near) - k] if len(near) > k else -np.inf
                some = np.flatnonzero((near >= last - 1e-9 * max(1.0, abs(last))) & (near > -np.inf))
                score = (others[some] * query).sum(1)
                top = np.lexsort((own[some], -score))[:k]
                out.append((np.full(len(top), name), own[some][top], score[top]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))) if out else
                            {"query_id": [], "vec_id": [], "score": []})
    return best


def nearest_neighbors(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 12, leaf_rows: int = 400,
                      enough: float = 0.08, sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query.

    Both tables have ``vec_id`` and ``embedding``; other columns don't matter.
    Result: ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` in double
    precision; ties go to the smaller id, and a query never finds its own id.
    Vectors that are null or zero, hold null or non-finite values or differ
    in length from most take no part.  Rows that repeat an id count once.  The forest is
    grown on at most ``sample_rows`` vectors, and a query opens leaves that
    hold the share ``enough`` of all vectors, counted in every tree; a larger
    share finds more of the true neighbors.
    """
    scratch = Scratch(vectors.sparkSession, "neighbors")

    def usable(table: DataFrame) -> DataFrame:
        return (table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
                .where("vec_id is not null and exists(vector, x -> x <> 0) and "
                       "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
                .dropDuplicates(["vec_id"]))

    every, asked = usable(vectors), usable(queries)
    length = every.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    every, asked = (t.where(F.size("vector") == (length.length if length else 0)) for t in (every, asked))
    sample = every.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    none = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], none)
    forest = grow(_matrix(sample["vector"]), trees, leaf_rows)

    def place(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            if len(table):
                yield table.assign(leaf=list(leaves_of(forest, _matrix(table["vector"]))))

    placed = scratch.save(every.mapInPandas(place, "vec_id long, vector array<double>, leaf array<int>")
                          .select("vec_id", "vector", F.explode("leaf").alias("leaf")))
    counts = placed.groupBy("leaf").count().toPandas()
    sizes = np.zeros(int((forest.children < 0).sum() + (forest.roots < 0).sum()), np.int64)
    sizes[counts["leaf"]] = counts["count"]
    wanted = max(enough * sizes.sum(), trees * (k + 1))

    def look(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            if len(table):
                yield table.assign(leaf=[search(forest, v, sizes, wanted) for v in _matrix(table["vector"])])

    blocks = F.create_map(*[F.lit(int(x)) for leaf in np.flatnonzero(sizes > BLOCK_ROWS)
                            for x in (leaf, -(-sizes[leaf] // BLOCK_ROWS))]) if (sizes > BLOCK_ROWS).any() else None
    number = F.lit(1) if blocks is None else F.coalesce(F.try_element_at(blocks, F.col("leaf")), F.lit(1))
    asks = (asked.mapInPandas(look, "vec_id long, vector array<double>, leaf array<int>")
            .select("vec_id", "vector", F.explode("leaf").alias("leaf"), F.lit(True).alias("query"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), number - 1))))
    rows = placed.withColumns({"query": F.lit(False), "block": F.pmod(F.hash("vec_id"), number)})
    best = asks.unionByName(rows).groupBy("leaf", "block").applyInPandas(
        _best_of_leaf(k), "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
