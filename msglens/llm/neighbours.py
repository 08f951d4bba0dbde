"""Nearest vectors by inner product through a forest of random-projection trees.

Each tree halves the space again and again, by planes between two random vectors of a sample.
Every vector is filed under one leaf of each tree. A search walks all trees through one shared
priority queue: the branch whose planes the query clears by most, or misses by least, comes
first, until the leaves reached hold enough candidates. These are then ranked exactly, leaf by
leaf in blocks, and the best of all leaves are kept.

Inner products are searched as angles: vectors get one more component that makes them equally
long, queries a zero. Vectors that are null, zero, of another dimension than most, or that hold
null or non-finite components take no part, nor do rows without an id. Rows that repeat an id
count once, with their best score. An empty table has no neighbours.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msglens.llm.tables import stored

#: Vectors in a block; two blocks are compared at a time.
BLOCK_ROWS = 4096


class Forest(NamedTuple):
    """Planes of all trees in heap order (node n leads to 2n+1 and 2n+2), and the longest norm."""

    normals: np.ndarray
    offsets: np.ndarray
    longest: float


def _level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with the component that makes them ``longest`` long."""
    rest = longest**2 - (vectors**2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(0, rest))])


def grow(sample: np.ndarray, longest: float, trees: int, depth: int, seed: int = 7) -> Forest:
    """Grow trees with ``2**depth`` leaves each."""
    rng, points = np.random.default_rng(seed), _level(sample, longest)
    nodes = 2**depth - 1
    normals, offsets = np.zeros((trees, nodes, points.shape[1])), np.zeros((trees, nodes))
    for tree in range(trees):
        members = {0: np.arange(len(points))}
        for node in range(nodes):
            here = members.pop(node)
            if len(here) > 1:
                one, other = points[rng.choice(here, 2, replace=False)]
                normal = one - other
                if not normal.any():
                    normal = rng.standard_normal(len(one))
                normals[tree, node] = normal / np.linalg.norm(normal)
            side = points[here] @ normals[tree, node]
            offsets[tree, node] = np.median(side) if len(here) else 0
            right = side > offsets[tree, node]
            members[2 * node + 1], members[2 * node + 2] = here[~right], here[right]
    return Forest(normals, offsets, longest)


def leaves_of(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector in each tree, numbered over all trees."""
    points, (trees, nodes) = _level(vectors, forest.longest), forest.offsets.shape
    leaves = np.zeros((len(points), trees), dtype=np.int64)
    for tree in range(trees):
        right = points @ forest.normals[tree].T > forest.offsets[tree]
        at = np.zeros(len(points), dtype=np.int64)
        while len(at) and at[0] < nodes:  # all trees are complete
            at = 2 * at + 1 + right[np.arange(len(at)), at]
        leaves[:, tree] = at - nodes + tree * (nodes + 1)
    return leaves


def search(forest: Forest, query: np.ndarray, held: np.ndarray, candidates: float) -> list[int]:
    """The best leaves that together hold ``candidates`` entries, by the shared queue."""
    trees, nodes = forest.offsets.shape
    margins = forest.normals[:, :, :-1] @ query - forest.offsets
    queue = [(-math.inf, tree, 0) for tree in range(trees)]
    reached, found = [], 0
    while queue and found < candidates:
        worst, tree, node = heapq.heappop(queue)
        if node >= nodes:
            leaf = node - nodes + tree * (nodes + 1)
            reached.append(leaf)
            found += held[leaf]
            continue
        margin = margins[tree, node]
        heapq.heappush(queue, (max(worst, margin), tree, 2 * node + 1))
        heapq.heappush(queue, (max(worst, -margin), tree, 2 * node + 2))
    return reached


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.float64)


def _best(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest of a block whose equal ids lie together; an id counts once, by its best row.

    ``rough`` products choose whom to rank exactly.
    """
    rough = np.where(ids == own, -np.inf, rough)
    once = np.maximum.reduceat(rough, np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]))
    limit = np.partition(once, -k)[-k] if len(once) > k else -np.inf
    near = np.flatnonzero((rough >= limit - 1e-9 * (1 + abs(limit))) & (rough > -np.inf)) if limit > -np.inf else np.flatnonzero(rough > -np.inf)
    scores = (vectors[near] * query).sum(axis=1)  # the same sum for equal vectors, whatever the block
    order = np.lexsort((ids[near], -scores))
    first = np.sort(np.unique(ids[near][order], return_index=True)[1])[:k]
    return ids[near][order][first], scores[order][first]


def nearest(
    table: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding",
    trees: int = 4, depth: int = 5, searched: float = 0.3, most_sampled: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest other vectors of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The trees are grown on ``most_sampled`` vectors at most; every vector is indexed. A search
    ends when its leaves hold the share ``searched`` of all index entries, and 50 ``k`` per tree
    at least.
    """
    spark = table.sparkSession
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = table.where(F.col(key).isNotNull() & good).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), is_query.alias("asks"))
    sizes = usable.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("v") == sizes["d"])
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    longest = usable.agg(F.max(norm)).first()[0]
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(most_sampled).select("v").collect()
    forest = spark.sparkContext.broadcast(grow(np.array([r[0] for r in sample], dtype=np.float64), longest, trees, depth))

    def file_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = leaves_of(forest.value, _matrix(batch.column("v")))
                for tree in range(trees):
                    yield pa.RecordBatch.from_arrays([pa.array(leaves[:, tree]), batch.column("id"), batch.column("v")], names=["leaf", "id", "v"])

    kind = usable.schema["v"].dataType.simpleString()
    filed = stored(usable.select("id", "v").mapInArrow(file_vectors, f"leaf long, id long, v {kind}"), "vector-leaves")
    counts = {r[0]: r[1] for r in filed.groupBy("leaf").count().collect()}  # a number per leaf
    held = np.array([counts.get(leaf, 0) for leaf in range(trees * 2**depth)])
    enough = max(searched * held.sum(), 50 * k * trees)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                reached = [search(forest.value, q, held, enough) for q in _matrix(batch.column("v"))]
                rows = pa.array(np.repeat(np.arange(len(reached)), [len(r) for r in reached]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(reached), pa.int64()), batch.column("id").take(rows), batch.column("v").take(rows)],
                    names=["leaf", "id", "v"],
                )

    asked = usable.where("asks").select("id", "v").mapInArrow(ask, f"leaf long, id long, v {kind}")
    queries = usable.where("asks").count()

    def blocks(rows: DataFrame, most: float, prefix: str) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(max(1, math.ceil(most / BLOCK_ROWS))))
        return rows.groupBy("leaf", part.alias("part")).agg(
            F.collect_list(F.struct("id", "v")).alias(prefix)
        ).select("leaf", prefix)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asking, filed_here in zip(batch.column("queries"), batch.column("vectors"), strict=True):
                query_ids, ids = (x.values.field("id").to_numpy() for x in (asking, filed_here))
                query_vectors, vectors = (_matrix(x.values.field("v")) for x in (asking, filed_here))
                by_id = np.argsort(ids, kind="stable")
                ids, vectors = ids[by_id], vectors[by_id]
                rough = query_vectors @ vectors.T
                found = [_best(q, own, ids, vectors, row, k) for q, own, row in zip(query_vectors, query_ids, rough, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(query_ids, [len(f[0]) for f in found])),
                        pa.array(np.concatenate([f[0] for f in found])),
                        pa.array(np.concatenate([f[1] for f in found])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    pairs = blocks(asked, queries, "queries").join(blocks(filed, float(held.max()), "vectors"), "leaf")
    ranked = pairs.select("queries", "vectors").mapInArrow(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        ranked.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
