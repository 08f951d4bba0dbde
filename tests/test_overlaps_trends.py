"""Overlapping runs and rising words against plain searches."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction

import model
from conftest import plain_rows
from msglens.operators.overlaps import group_overlap
from msglens.plans import log_queries as q
from msglens.sources.tables import CONSUMER_RUNS

HOUR = 3_600_000_000


def _overlaps(runs: list[dict]) -> list[tuple]:
    boxes = []
    for r in runs:
        start = model.micros(r["started_at"])
        boxes.append((r["run_id"], r["group_id"], r["topic"], start, start + 60_000_000 if r["ended_at"] is None else model.micros(r["ended_at"])))
    out = []
    for run, group, topic, start, end in boxes:
        met = [b for b in boxes if b[0] != run and b[2] == topic and max(start, b[3]) < min(end, b[4])]
        if met:
            others = [b[1] for b in met if b[1] != group]
            out.append((run, group, topic, tuple(sorted(set(others))), len(others), len(met) - len(others)))
    return sorted(out)


def test_many_runs_at_once(spark):
    rng, start = random.Random(8), dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = []
    for k in range(900):
        at = start + dt.timedelta(seconds=rng.randrange(0, 900, 15))
        rows.append((k, rng.choice("aaab") + rng.choice("xyz"), rng.choice("tu"), at, rng.choice([None, at, at + dt.timedelta(seconds=rng.randrange(-20, 400, 15))]), None))
    found = group_overlap(spark.createDataFrame(rows, CONSUMER_RUNS))
    assert sorted(plain_rows(found)) == _overlaps([dict(zip(CONSUMER_RUNS.fieldNames(), r, strict=True)) for r in rows])


def test_trending_words(spark, data_dir):
    counts, first = defaultdict(Counter), {}
    rows = [r for r in model.classified(model.load(data_dir, "records")) if r["status"] == "ok" and r["timestamp"] is not None]
    for r in sorted(rows, key=model.arrival_key):
        hour = (r["topic"], model.hour_start(model.micros(r["timestamp"])))
        for pos, w in enumerate(model.clean_tokens(r["message"])):
            counts[hour][w] += 1
            first.setdefault((hour, w), (r["offset"], r["partition"], pos))
    expected = []
    for (topic, start), now in list(counts.items()):
        before = counts.get((topic, start - HOUR), Counter())
        if not sum(before.values()) or not sum(now.values()):
            continue
        share = {w: (Fraction(n, sum(now.values())), Fraction(before[w], sum(before.values()))) for w, n in now.items()}
        risen = sorted((w for w, (n, p) in share.items() if n > p), key=lambda w: (share[w][1] - share[w][0], first[(topic, start), w]))
        expected += [(topic, start, rank, w, round(float(share[w][0]), 9), round(float(share[w][1]), 9)) for rank, w in enumerate(risen[:10], 1)]
    assert sorted(plain_rows(q.trending_words(spark, data_dir))) == sorted(expected)
