"""More streaming jobs, each checked against its batch counterpart on whole small tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict


import model
from conftest import plain_rows
from msglens.plans import log_queries as q
from msglens.plans import stream_queries as sq
from msglens.sources.tables import read_table


def test_inspect_job(spark, data_dir):
    got = sorted(plain_rows(sq.inspect_job(spark, data_dir)), key=str)
    assert got == sorted(plain_rows(q.inspect_records(spark, data_dir)), key=str)


def test_stream_timed_summary_of_the_whole_log(spark, data_dir):
    got = sorted(plain_rows(sq.stream_timed_summary(spark, data_dir, 25)))
    assert got == sorted(plain_rows(q.run_summary(spark, data_dir)))


def _decoded(rows):
    return sorted((r, t, k, json.loads(v.decode())["message"]) for r, t, k, v in rows)


def test_stream_top_words_complete(spark, data_dir):
    assert sorted(plain_rows(sq.stream_top_words_complete(spark, data_dir))) == sorted(plain_rows(q.top_words(spark, data_dir)))


def test_stream_approx_top_words(spark, data_dir):
    rows = [r for r in model.classified(model.load(data_dir, "records")) if r["status"] == "ok" and r["timestamp"] is not None]
    last = max(model.micros(r["timestamp"]) for r in model.distinct_records(model.load(data_dir, "records")) if r["timestamp"] is not None)
    counts = defaultdict(Counter)
    for r in rows:
        start = model.minute_start(model.micros(r["timestamp"]))
        for w in model.clean_tokens(r["message"]):
            counts[(r["topic"], start)][w] += 1
    got = {(t, s, w): c for t, s, e, w, c in plain_rows(sq.stream_approx_top_words(spark, data_dir))}
    for (topic, start), words in counts.items():
        if start + 60_000_000 > last - 5_000_000:
            continue
        n = sum(words.values())
        for w, c in words.items():
            if c >= 0.01 * n:
                assert got.get((topic, start, w)) is not None and abs(got[(topic, start, w)] - c) <= 0.005 * n
    for (topic, start, w), c in got.items():
        n = sum(counts[(topic, start)].values())
        assert counts[(topic, start)][w] >= 0.005 * n
