"""Hard-negative search against a ranking of all pairs. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from msglens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, key string, windows int"


def _rows(n: int = 700, size: int = 6) -> list[tuple]:
    """Clusters, with many copies of one vector, ties, and rows that take no part."""
    rng = np.random.default_rng(11)
    middles = rng.standard_normal((9, size))
    points = middles[rng.integers(0, 9, n)] + 0.2 * rng.standard_normal((n, size))
    points[::3] = points[0]
    points = np.round(points * 8) / 8
    rows = [(k, points[k].tolist(), int(rng.integers(0, 4)), "a", 1) for k in range(n)]
    odd = [(None, [1.0] * size, 1), (2000, None, 1), (2010, [1.0] * size, None), (2020, [float("nan")] + [0.0] * (size - 1), 1),
           (2030, [None] + [0.0] * (size - 1), 1), (2040, [float("inf")] * size, 2), (2050, [1.0], 1), (2060, [], 1), (2070, [0.0] * size, 2)]
    return [*rows, rows[10], rows[11], *[(*r, "b", 2) for r in odd]]


def _expected(rows: list[tuple]) -> list[tuple]:
    size = 6
    used = {r[0]: r for r in rows if r[0] is not None and r[2] is not None and r[1] and len(r[1]) == size and all(x is not None and np.isfinite(x) for x in r[1])}
    vectors = {k: [int(np.floor(256 * x)) for x in r[1]] for k, r in used.items()}
    out = []
    for anchor in (k for k in used if k % 10 == 0):
        scores = {k: sum(a * b for a, b in zip(v, vectors[anchor], strict=True)) for k, v in vectors.items() if k != anchor}
        order = sorted(scores, key=lambda k: (-scores[k], k))
        alike = [k for k in order if used[k][2] == used[anchor][2]][:5]
        for positive in alike:
            top = scores[positive]
            fits = [k for k in order if used[k][2] != used[anchor][2] and 80 * top <= 100 * scores[k] <= 100 * top][:5]
            out += [(anchor, positive, rank, k, top, scores[k]) for rank, k in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize(("block", "leaf", "anchors"), [(4096, 64, 1000), (50, 4, 7)])
def test_negatives_equal_a_full_ranking(spark, monkeypatch, block, leaf, anchors):
    for name, value in (("BLOCK_ROWS", block), ("LEAF_ROWS", leaf), ("BLOCK_ANCHORS", anchors)):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = _rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows)


def test_tables_without_results(spark):
    table = spark.createDataFrame(_rows(30), SCHEMA)
    for few in (table.where("false"), table.where("vec_id >= 2000"), table.where("vec_id = 0")):
        assert hard_negatives.mine(few, F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_hold_below_every_node():
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((900, 5)) * rng.uniform(0.1, 3, (900, 1))
    longest = float(np.linalg.norm(vectors, axis=1).max())
    tree = hard_negatives.CoverTree(hard_negatives.equally_long(vectors, longest))
    assert sorted(tree.order.tolist()) == list(range(900))
    queries = rng.standard_normal((20, 5))
    for query, least, highest in zip(queries, *tree.caps.bounds(queries, longest), strict=True):
        scores = vectors[tree.order] @ query
        for node, rows in enumerate(tree.rows):
            if not tree.children[node]:
                assert least[node] <= scores[rows].min() and scores[rows].max() <= highest[node]
