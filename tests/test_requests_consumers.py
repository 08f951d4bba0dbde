"""Ingest, delivery and consumer-group queries checked against the brute-force model."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

import model
from conftest import plain_rows
from msglens.operators import consumers
from msglens.plans import event_queries as eq


@pytest.fixture(scope="module")
def validated(data_dir):
    return model.validate(model.load(data_dir, "requests"))


@pytest.mark.parametrize("bucket", [3, 1 << 16])
def test_consumer_lag(spark, data_dir, bucket):
    from msglens.sources.tables import read_table

    latest = model.latest_commits(model.load(data_dir, "consumer_commits"))
    records = model.distinct_records(model.load(data_dir, "records"))
    by_part = defaultdict(list)
    for r in records:
        by_part[(r["topic"], r["partition"])].append(r)
    expected = []
    for (g, t, p), (off, _, _) in latest.items():
        rs = by_part.get((t, p), [])
        end = max(r["offset"] for r in rs) + 1 if rs else None
        unread = [r for r in rs if r["offset"] >= off]
        times = [model.micros(r["timestamp"]) for r in unread if r["timestamp"] is not None]
        expected.append((g, t, p, off, end, len(unread), min(times) if times else None))
    got = consumers.consumer_lag(
        read_table(spark, data_dir, "consumer_commits"), read_table(spark, data_dir, "records"), bucket
    )
    assert sorted(plain_rows(got), key=str) == sorted(expected, key=str)


def test_event_props_entries(spark, data_dir):
    expected = []
    for e in model.load(data_dir, "events"):
        if e["props"] is None:
            continue
        try:
            doc = model.parse_strict(e["props"])
        except (ValueError, RecursionError):
            continue
        if not isinstance(doc, model.Doc):
            continue
        for k in dict.fromkeys(doc.keys_in_order):
            v = doc.values[k]
            text = v if isinstance(v, str) and not isinstance(v, model.Raw) else model.compact(v)
            expected.append((e["event_id"], doc.keys_in_order.index(k), k, text))
    got = plain_rows(eq.event_props_entries(spark, data_dir))
    assert _norm(got) == _norm(expected)


def _norm(rows):
    return sorted((a, b, c, _num(d)) for a, b, c, d in rows)


def _num(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return v
