"""Batch queries over the log checked against the brute-force model on whole small tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import model
from conftest import plain_rows
from msglens.plans import log_queries as q


@pytest.fixture(scope="module")
def log(data_dir):
    records = model.load(data_dir, "records")
    return records, model.classified(records)


def _r(x):
    return None if x is None else round(x, 9)


def test_classify_records(spark, data_dir, log):
    _, rows = log
    expected = sorted(
        (r["topic"], r["partition"], r["offset"], r["status"], r["message"], r["status"] in ("ok", "non_string"))
        for r in rows
    )
    assert sorted(plain_rows(q.classify_records(spark, data_dir))) == expected


def test_typed_scan_and_echo(spark, data_dir, log):
    records, _ = log
    typed = model.typed(records)
    expected = sorted(
        (r["topic"], r["partition"], r["offset"], model.micros(r["timestamp"]), r["typed_message"]) for r in typed
    )
    assert sorted(plain_rows(q.typed_message_scan(spark, data_dir))) == expected
    echo = sorted((t, p, o, m) for t, p, o, _, m in expected)
    assert sorted(plain_rows(q.echo_messages(spark, data_dir))) == echo


def test_extract_and_quarantine(spark, data_dir, log):
    _, rows = log
    usable = sorted(
        (r["topic"], r["partition"], r["offset"], model.micros(r["timestamp"]), r["message"])
        for r in rows
        if r["status"] in ("ok", "non_string")
    )
    assert sorted(plain_rows(q.extract_messages(spark, data_dir))) == usable
    bad = sorted(
        (r["topic"], r["partition"], r["offset"], model.micros(r["timestamp"]), r["status"],
         None if r["value"] is None else bytes(r["value"]))
        for r in rows
        if r["status"] in ("null_value", "bad_utf8", "invalid_json", "not_object")
    )
    assert sorted(plain_rows(q.quarantine_records(spark, data_dir)), key=str) == sorted(bad, key=str)


def test_inspect_records(spark, data_dir, log):
    records, _ = log
    expected = []
    for r in records:
        try:
            text = None if r["value"] is None else bytes(r["value"]).decode("utf-8")
            err = False
        except UnicodeDecodeError:
            text, err = None, True
        expected.append((r["topic"], r["partition"], r["offset"], model.micros(r["timestamp"]), text, err))
    assert sorted(plain_rows(q.inspect_records(spark, data_dir)), key=str) == sorted(expected, key=str)


def test_message_tokens_and_metrics(spark, data_dir, log):
    _, rows = log
    ok = [r for r in rows if r["status"] == "ok"]
    tokens = sorted(
        (r["topic"], r["partition"], r["offset"], tuple(model.space_tokens(r["message"])), tuple(model.clean_tokens(r["message"])))
        for r in ok
    )
    assert sorted(plain_rows(q.message_tokens(spark, data_dir))) == tokens
    metrics = sorted(
        (r["topic"], r["partition"], r["offset"], len(r["message"]), model.words_in_message(r["message"])) for r in ok
    )
    assert sorted(plain_rows(q.message_metrics(spark, data_dir))) == metrics


def test_word_counts(spark, data_dir, log):
    records, rows = log
    space = Counter()
    for r in model.typed(records):
        if r["typed_message"] is not None:
            for w in model.space_tokens(r["typed_message"]):
                space[(r["topic"], w)] += 1
    assert sorted(plain_rows(q.word_count(spark, data_dir))) == sorted((t, w, c) for (t, w), c in space.items())
    clean = Counter()
    for r in rows:
        if r["status"] == "ok":
            for w in model.clean_tokens(r["message"]):
                clean[(r["topic"], w)] += 1
    assert sorted(plain_rows(q.clean_word_count(spark, data_dir))) == sorted((t, w, c) for (t, w), c in clean.items())


def test_windowed_word_count(spark, data_dir, log):
    records, _ = log
    counts = Counter()
    for r in model.typed(records):
        if r["typed_message"] is not None and r["timestamp"] is not None:
            start = model.minute_start(model.micros(r["timestamp"]))
            for w in model.space_tokens(r["typed_message"]):
                counts[(r["topic"], start, start + 60_000_000, w)] += 1
    expected = sorted((*k, c) for k, c in counts.items())
    assert sorted(plain_rows(q.windowed_word_count(spark, data_dir))) == expected


def test_top_words(spark, data_dir, log):
    records, _ = log
    expected = sorted((t, rank, w, c) for t, ranked in model.top_words(records, 10).items() for rank, w, c in ranked)
    assert sorted(plain_rows(q.top_words(spark, data_dir))) == expected


def test_windowed_top_words(spark, data_dir, log):
    _, rows = log
    groups = defaultdict(list)
    for r in rows:
        if r["status"] == "ok" and r["timestamp"] is not None:
            groups[(r["topic"], model.minute_start(model.micros(r["timestamp"])))].append(r)
    expected = []
    for (topic, start), rs in groups.items():
        counts, first = Counter(), {}
        for r in sorted(rs, key=model.arrival_key):
            for pos, w in enumerate(model.clean_tokens(r["message"])):
                counts[w] += 1
                first.setdefault(w, (r["offset"], r["partition"], pos))
        for rank, w, c in model.top_k(counts, first, 5):
            expected.append((topic, start, start + 60_000_000, rank, w, c))
    assert sorted(plain_rows(q.windowed_top_words(spark, data_dir))) == sorted(expected)


def _stats(lengths, int_avg=False):
    if not lengths:
        return None, None, None
    avg = float(sum(lengths) // len(lengths)) if int_avg else sum(lengths) / len(lengths)
    return round(avg, 9), min(lengths), max(lengths)


@pytest.mark.parametrize("int_avg", [False, True])
def test_message_stats(spark, data_dir, log, int_avg):
    records, _ = log
    groups = defaultdict(list)
    for r in model.typed(records):
        groups[r["topic"]].append(r["typed_message"])
    expected = sorted(
        (t, *_stats([len(m) for m in ms if m is not None], int_avg), len(ms)) for t, ms in groups.items()
    )
    fn = q.message_stats_int_avg if int_avg else q.message_stats
    assert sorted(plain_rows(fn(spark, data_dir))) == expected


@pytest.mark.parametrize("int_avg", [False, True])
def test_windowed_message_stats(spark, data_dir, log, int_avg):
    records, _ = log
    groups = defaultdict(list)
    for r in model.typed(records):
        if r["timestamp"] is not None:
            groups[(r["topic"], model.minute_start(model.micros(r["timestamp"])))].append(r["typed_message"])
    expected = sorted(
        (t, s, s + 60_000_000, len(ms), *_stats([len(m) for m in ms if m is not None], int_avg))
        for (t, s), ms in groups.items()
    )
    fn = q.windowed_message_stats_int_avg if int_avg else q.windowed_message_stats
    assert sorted(plain_rows(fn(spark, data_dir))) == expected


def test_run_summary(spark, data_dir, log):
    _, rows = log
    groups = defaultdict(list)
    for r in rows:
        if r["status"] in ("ok", "non_string"):
            groups[r["topic"]].append(r)
    expected = []
    for topic, rs in groups.items():
        total, top, avg, lo, hi = model.summary(rs, 10)
        expected.append((topic, total, tuple(top), avg, lo, hi))
    assert sorted(plain_rows(q.run_summary(spark, data_dir))) == sorted(expected)


def test_payload_entries_and_key_counts(spark, data_dir, log):
    _, rows = log
    entries = []
    key_records = Counter()
    objects = Counter()
    for r in rows:
        if r["status"] not in ("ok", "non_string", "no_message"):
            continue
        doc = r["doc"]
        objects[r["topic"]] += 1
        for k in dict.fromkeys(doc.keys_in_order):
            v = doc.values[k]
            text = v if isinstance(v, str) and not isinstance(v, model.Raw) else model.compact(v)
            entries.append((r["topic"], r["partition"], r["offset"], doc.keys_in_order.index(k), k, text))
            key_records[(r["topic"], k)] += 1
    got = plain_rows(q.payload_entries(spark, data_dir))
    # Numbers are compared by value: the compact text of a number is normalised.
    assert _norm_entries(got) == _norm_entries(entries)
    counts = sorted((t, k, n, round(n / objects[t], 9)) for (t, k), n in key_records.items())
    assert sorted(plain_rows(q.payload_key_counts(spark, data_dir))) == counts


def _norm_entries(rows):
    return sorted((t, p, o, pos, k, _num(v)) for t, p, o, pos, k, v in rows)


def _num(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return v


def test_topic_partition_summary(spark, data_dir, log):
    records, _ = log
    topics = {t["topic"]: t["partitions"] for t in model.load(data_dir, "topics")}
    groups = defaultdict(list)
    for r in model.distinct_records(records):
        groups[(r["topic"], r["partition"])].append(r)
    expected = []
    for (t, p), rs in groups.items():
        offs = [r["offset"] for r in rs]
        times = [model.micros(r["timestamp"]) for r in rs if r["timestamp"] is not None]
        expected.append(
            (t, p, len(rs), min(offs), max(offs), max(offs) + 1, min(times) if times else None,
             max(times) if times else None, sum(r["value"] is None for r in rs), t in topics and p < topics[t])
        )
    assert sorted(plain_rows(q.topic_partition_summary(spark, data_dir)), key=str) == sorted(expected, key=str)
