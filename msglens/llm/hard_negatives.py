"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of whole numbers, the floors of the scaled components, so they are exact
and ties are true ties. The search is exact too; what it skips is proven to hold no result.

Vectors get one more component that makes them equally long, so an inner product depends on the
angle alone. They are first dealt to cells around far-apart vectors of a sample. Within a cell,
blocks of bounded size each grow a cover tree: the children of a node stand for ever smaller caps,
whose covering radius (an angle) bounds every inner product below the node. A search descends the
node with the highest bound first, leaves out nodes that cannot reach the window asked for, and
scores the vectors of the leaves. The same bounds spare an anchor whole cells.

Rows without id or label, and vectors that are null, of another length than most, or hold null or
non-finite components take no part. Equal rows count once; ids are unique otherwise. Scores must
fit into 64 bits.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msglens.llm.tables import stored

#: Children of a node, and vectors that need no further nodes.
CHILDREN, LEAF_ROWS = 8, 128
#: Vectors of a tree, and anchors that search it together.
BLOCK_ROWS, BLOCK_ANCHORS = 4096, 1000
MOST_CELLS, MOST_SAMPLED = 1024, 20_000
#: Scores that are looked through at a time.
SCORES = 1 << 20
MOST_TASKS = 10_000
#: Angles from an arc cosine are exact to about the root of the machine precision.
SLACK = 1e-7
LOWEST, HIGHEST = -(2**63), 2**63 - 1
WINDOWS = "array<struct<key:bigint,low:bigint,high:bigint>>"


def equally_long(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors: each vector with the component that makes it ``longest`` long, divided by that."""
    rest = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
    return np.column_stack([vectors, rest]) / longest


def spread(points: np.ndarray, most: int) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Centres, each the point farthest from those before; every point's nearest one, and its cosine."""
    centres, nearest, cosine = [0], np.zeros(len(points), dtype=np.int64), points @ points[0]
    while len(centres) < most and cosine.min() < 1 - 1e-12:
        far = int(cosine.argmin())
        new = points @ points[far]
        nearest[new > cosine] = len(centres)
        cosine = np.maximum(cosine, new)
        centres.append(far)
    return centres, nearest, cosine


class Caps(NamedTuple):
    """Centres on the unit sphere and the angle that covers all below each."""

    centres: np.ndarray
    radius: np.ndarray

    def bounds(self, queries: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray]:
        """For each query, the least and the highest inner product below each centre."""
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        away = np.arccos(np.clip(queries @ self.centres[:, :-1].T / np.where(lengths, lengths, 1), -1, 1))
        low, high = np.minimum(np.pi, away + self.radius + SLACK), np.maximum(0, away - self.radius - SLACK)
        return lengths * longest * np.cos(low) - SLACK, lengths * longest * np.cos(high) + SLACK


class CoverTree:
    """A cover tree over a block; ``order`` lists the vectors so that each leaf holds a run of them."""

    def __init__(self, points: np.ndarray) -> None:
        self.children: list[range] = [range(0)]
        self.rows: list[slice] = [slice(0)]
        centres, radius, order = [points[0]], [_angle(points @ points[0])], []
        members, node = [np.arange(len(points))], 0
        while node < len(members):
            here = members[node]
            if len(here) > LEAF_ROWS and radius[node] > SLACK:
                picked, nearest, cosine = spread(points[here], CHILDREN)
                self.children[node] = range(len(members), len(members) + len(picked))
                for child, centre in enumerate(picked):
                    below = nearest == child
                    members.append(here[below])
                    centres.append(points[here[centre]])
                    radius.append(_angle(cosine[below]))
                    self.children.append(range(0))
                    self.rows.append(slice(0))
            else:
                self.rows[node] = slice(len(order), len(order) + len(here))
                order.extend(here.tolist())
            node += 1
        self.caps, self.order = Caps(np.array(centres), np.array(radius)), np.array(order)

    def descend(self, queue: list[tuple[float, int]], bounds: tuple[list[float], list[float]], low: float, high: float, most: int) -> list[int]:
        """Take the next ``most`` leaves off a queue of nodes, the highest bounds first.

        Nodes without scores from ``low`` to ``high`` below them are left out.
        """
        (least, highest), leaves = bounds, []
        while queue and len(leaves) < most:
            bound, node = heapq.heappop(queue)
            if -bound < low:
                queue.clear()
            elif self.children[node]:
                for child in self.children[node]:
                    if highest[child] >= low and least[child] <= high:
                        heapq.heappush(queue, (-highest[child], child))
            else:
                leaves.append(node)
        return leaves


class Found(NamedTuple):
    """Rows by the number of the window they are in."""

    window: np.ndarray
    score: np.ndarray
    id: np.ndarray

    def best(self, k: int) -> Found:
        """The ``k`` highest scores of each window, the smallest ids of equal ones, in order."""
        order = np.lexsort((self.id, -self.score, self.window))
        window = self.window[order]
        starts = np.flatnonzero(np.diff(window, prepend=-1))
        place = np.arange(len(window)) - np.repeat(starts, np.diff(starts, append=len(window)))
        return Found(*(column[order[place < k]] for column in self))


class Asked(NamedTuple):
    """Anchors and their windows; ``of`` is the anchor of each window, in ascending order."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    of: np.ndarray
    low: np.ndarray
    high: np.ndarray


def search_block(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, asked: Asked, longest: float, k: int, same: bool) -> Found:
    """The ``k`` best vectors of a block for each window, of the anchor's label or of all others.

    Each anchor descends the tree on its own. Anchors that reach a leaf in one round score its
    vectors together.
    """
    tree = CoverTree(equally_long(vectors.astype(np.float64), longest))
    kind = _exact(vectors, asked.vectors)
    ids, labels, vectors, queries = ids[tree.order], labels[tree.order], vectors[tree.order].astype(kind), asked.vectors.astype(kind)
    least, highest = (bound.tolist() for bound in tree.caps.bounds(asked.vectors.astype(np.float64), longest))
    needed, high = asked.low.astype(kind), asked.high.astype(kind)
    first = np.searchsorted(asked.of, np.arange(len(asked.ids) + 1))
    queues = [[(-bound[0], 0)] for bound in highest]
    found, most = Found(*(np.empty(0, np.int64) for _ in range(3))), 4
    while any(queues):
        visits: dict[int, list[int]] = {}
        for anchor, queue in enumerate(queues):
            if queue:
                mine = slice(first[anchor], first[anchor + 1])
                for leaf in tree.descend(queue, (least[anchor], highest[anchor]), needed[mine].min(), high[mine].max(), most):
                    visits.setdefault(leaf, []).append(anchor)
        parts = [found]
        for leaf, anchors in visits.items():
            run = tree.rows[leaf]
            step = max(1, SCORES // (run.stop - run.start))
            here = np.zeros(len(queries), dtype=bool)
            here[anchors] = True
            windows = np.flatnonzero(here[asked.of])
            for at in range(0, len(windows), step):
                some = windows[at : at + step]
                whose, place = np.unique(asked.of[some], return_inverse=True)
                scores = queries[whose] @ vectors[run].T
                fits = ((labels[run] == asked.labels[whose, None]) == same) & (ids[run] != asked.ids[whose, None])
                scores, fits = scores[place], fits[place]
                fits &= (scores >= needed[some, None]) & (scores <= high[some, None])
                window, row = np.nonzero(fits)
                parts.append(Found(some[window], scores[window, row].astype(np.int64), ids[run][row]).best(k))
        found = Found(*map(np.concatenate, zip(*parts, strict=True))).best(k)
        last = np.flatnonzero(np.diff(found.window, append=-1))
        full = np.bincount(found.window, minlength=len(needed))[found.window[last]] == k
        needed[found.window[last[full]]] = found.score[last[full]]
        most *= 8
    return found


def _angle(cosines: np.ndarray) -> float:
    return math.acos(min(1.0, max(-1.0, float(cosines.min()))))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _exact(vectors: np.ndarray, queries: np.ndarray) -> type:
    """The kind of numbers in which inner products are exact and fastest."""
    most = float(np.abs(vectors).max()) * float(np.abs(queries).max()) * vectors.shape[1]
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def _answer(longest: float, k: int, same: bool) -> Callable:
    """Search blocks (``vectors``) for the windows of the anchors (``asked``) that came with them."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, filed in zip(batch.column("asked"), batch.column("vectors"), strict=True):
                anchors, filed = anchors.values, filed.values
                lists = anchors.field("windows")
                windows = lists.flatten()
                keys, low, high = (windows.field(name).to_numpy() for name in ("key", "low", "high"))
                of = np.repeat(np.arange(len(anchors)), pc.list_value_length(lists).to_numpy())
                own = anchors.field("id").to_numpy()
                asked = Asked(own, anchors.field("label").to_numpy(), _matrix(anchors.field("v")), of, low, high)
                found = search_block(
                    filed.field("id").to_numpy(), filed.field("label").to_numpy(), _matrix(filed.field("v")), asked, longest, k, same
                )
                columns = own[of[found.window]], keys[found.window], high[found.window], found.id, found.score
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "key", "high", "id", "score"])

    return answer


def mine(
    table: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 5, percent: int = 80,
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best ``negatives``.

    Negatives have another label and score at least ``percent`` of the positive's score and at most
    as much. Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``. Higher scores come first, then smaller ids.
    """
    spark = table.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = table.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("v"), is_anchor.alias("asks")
    )
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    sizes = usable.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("rows"), F.max(norm).alias("longest"))
    size = sizes.where("d > 0").orderBy(F.desc("rows"), "d").first()
    if size is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    usable = usable.where(F.size("v") == size["d"])
    longest = size["longest"] * (1 + 1e-9) or 1.0
    sample = np.array([r[0] for r in usable.orderBy(F.xxhash64("id"), "id").limit(MOST_SAMPLED).select("v").collect()], dtype=np.float64)
    points = equally_long(sample, longest)
    pivots = points[spread(points, min(MOST_CELLS, 1 + size["rows"] // BLOCK_ROWS))[0]]
    centres = spark.sparkContext.broadcast(pivots)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosines = equally_long(_matrix(batch.column("v")).astype(np.float64), longest) @ centres.value.T
                cell = pa.array(cosines.argmax(axis=1))
                yield pa.RecordBatch.from_arrays([*batch.columns, cell, pa.array(cosines.max(axis=1))], names=["id", "label", "v", "asks", "cell", "cosine"])

    dealt = stored(usable.mapInArrow(deal, "id long, label long, v array<long>, asks boolean, cell long, cosine double"), "vector-cells")
    cells = {r["cell"]: r for r in dealt.groupBy("cell").agg(F.count("*").alias("rows"), F.min("cosine").alias("cosine")).collect()}
    blocks = np.array([math.ceil(cells[c]["rows"] / BLOCK_ROWS) if c in cells else 0 for c in range(len(pivots))])
    first = np.cumsum(blocks) - blocks
    radius = np.array([_angle(np.array([cells[c]["cosine"]])) if c in cells else 0.0 for c in range(len(pivots))])
    areas = spark.sparkContext.broadcast((Caps(pivots, radius), blocks, first))
    numbers = spark.createDataFrame([(c, int(first[c]), int(blocks[c])) for c in cells], "cell long, first long, blocks long")
    filed = stored(
        dealt.join(F.broadcast(numbers), "cell")
        .groupBy((F.col("first") + F.pmod(F.xxhash64("id"), "blocks")).alias("block"))
        .agg(F.collect_set(F.struct("id", "label", "v")).alias("vectors")),
        "vector-blocks",
    )
    anchors = dealt.where("asks").select("id", "label", "v").distinct()
    parts = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))

    def search(asks: DataFrame, same: bool, k: int, at_home: bool = False) -> DataFrame:
        """The ``k`` best of each block that an ask's windows can reach, or of one near block."""

        @F.arrow_udf("array<bigint>")
        def reached(vectors: pa.Array, windows: pa.Array) -> pa.Array:
            caps, many, starts = areas.value
            found = []
            for query, wanted in zip(_matrix(vectors).astype(np.float64), windows.to_pylist(), strict=True):
                least, highest = (bound[0] for bound in caps.bounds(query[None], longest))
                if at_home:
                    found.append(starts[[np.where(many > 0, highest, -np.inf).argmax()]])
                    continue
                open_to = np.any([(highest >= w["low"]) & (least <= w["high"]) for w in wanted], axis=0)
                found.append(np.concatenate([[0][:0], *(np.arange(s, s + n) for s, n in zip(starts[open_to], many[open_to], strict=True))]))
            return pa.array([f.astype(np.int64) for f in found], pa.list_(pa.int64()))

        sent = (
            asks.withColumn("block", F.explode(reached("v", "windows")))
            .groupBy("block", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
            .agg(F.collect_list(F.struct("id", "label", "v", "windows")).alias("asked"))
        )
        # Searches take far longer than their data's size suggests, so the blocks are dealt to many tasks.
        tasks = int(min(2 * blocks.sum(), MOST_TASKS))
        met = filed.repartition(tasks, "block").join(sent.repartition(tasks, "block"), "block").select("asked", "vectors")
        return met.mapInArrow(_answer(longest, k, same), "anchor_id long, key long, high long, id long, score long")

    def ranked(found: DataFrame, k: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def window(low: Column, high: Column, of: Column) -> Column:
        return F.struct(of.alias("key"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    # A near block shows how high a positive must score at least; then few other cells matter.
    everything = F.array(window(F.lit(LOWEST), F.lit(HIGHEST), F.col("id"))).cast(WINDOWS)
    near = search(anchors.withColumn("windows", everything), True, positives, at_home=True)
    floor = near.groupBy(F.col("anchor_id").alias("id")).agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") >= positives)
    above = F.array(window(F.coalesce("least", F.lit(LOWEST)), F.lit(HIGHEST), F.col("id"))).cast(WINDOWS)
    asks = anchors.join(floor, "id", "left").withColumn("windows", above).select("id", "label", "v", "windows")
    best = stored(ranked(search(asks, True, positives), positives).select("anchor_id", "id", "score"), "positives")

    low = F.expr(f"({percent} * score + 99) div 100")
    wanted = best.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window(low, F.col("score"), F.col("id"))).alias("windows"))
    return ranked(search(anchors.join(wanted, "id"), False, negatives), negatives).select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"),
    )
