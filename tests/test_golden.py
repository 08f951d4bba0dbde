"""Golden cases on small rows built here: payload statuses, ingest rules, tokenizers, rounding,
window edges, running results and the watermark's treatment of late rows.

All messages, bodies and payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import plain_rows
from msglens.functions.text import clean_tokens, message_length, one_decimal, space_tokens, words_in_message
from msglens.operators import  stats, words
from msglens.operators import records as rec
from msglens.operators.records import classify_records, typed_messages
from msglens.sources.tables import RECORDS, stream_table
from msglens.streaming import log_jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)

# (value, status, counted); NULL and byte 0xFF included.
PAYLOADS = [
    (b'{"message":"hi"}', "ok", True),
    (b'{"message":"hi","k":1}', "ok", True),
    (b'{"message":""}', "ok", True),
    (b'{"message":"a","message":"b"}', "ok", True),
    (b'{"message":null}', "non_string", True),
    (b'{"message":42}', "non_string", True),
    (b'{"message":["a"]}', "non_string", True),
    (b'{"k":69}', "no_message", False),
    (b'{"Message":"hi"}', "no_message", False),
    (b"{}", "no_message", False),
    (b'[{"message":"hi"}]', "not_object", False),
    (b'"hi"', "not_object", False),
    (b"null", "not_object", False),
    (b"not json", "invalid_json", False),
    (b"{'message':'hi'}", "invalid_json", False),
    (b'{"message":"hi"} x', "invalid_json", False),
    (b'{"message":"hi"}]', "invalid_json", False),
    (b"1,2", "invalid_json", False),
    (b"", "invalid_json", False),
    (b"   ", "invalid_json", False),
    (b'{"message":NaN}', "invalid_json", False),
    (b'{"message":"\\ud800"}', "invalid_json", False),
    (b'{"message":"hi",}', "invalid_json", False),
    ("﻿".encode() + b'{"message":"hi"}', "invalid_json", False),
    (b'{"message":"\\ud83d\\ude00"}', "ok", True),
    (b"\xff", "bad_utf8", False),
    (None, "null_value", False),
]


def _records(spark, values, times=None):
    rows = [
        ("t", 0, i, times[i] if times else T0 + dt.timedelta(seconds=i), None, v)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, RECORDS)


def test_payload_statuses(spark):
    df = classify_records(_records(spark, [p[0] for p in PAYLOADS]))
    got = {r["offset"]: (r["status"], r["counted"]) for r in df.collect()}
    for i, (value, status, counted) in enumerate(PAYLOADS):
        assert got[i] == (status, counted), value


def test_repeated_key_last_wins_and_numbers_keep_their_text(spark):
    df = typed_messages(_records(spark, [b'{"message":"a","message":"b"}', b'{"message": -0}', b'{"message": {"t": "x"}}']))
    got = {r["offset"]: r["message"] for r in df.collect()}
    assert got == {0: "b", 1: "-0", 2: '{"t":"x"}'}


NUMBERS = [
    ('{"message": 1.50, "x": {"message": 1.5}}', "1.50"),
    ('{"message": 0.1, "y": {"message": 0.10}}', "0.1"),
    ('{"y": [{"message": 1.0}, {"z": [[]]}], "message": 1E+2}', "1E+2"),
    ('{"message": 7.0, "note": "\\"message\\": 7.00, {[", "deep": [[[{"message": 7}]]]}', "7.0"),
    ('{"message": 3, "message": 3.0 }', "3.0"),
]


BODIES = [
    ('{"message":"a"}', True, None, "a"),
    ('{"message":" "}', True, None, " "),
    ('{"message":"a","extra":1}', True, None, "a"),
    ('{"message":42}', True, None, "42"),
    ('{"message":"' + "x" * 250 + '"}', True, None, "x" * 250),
    ('{"message":"' + "\U0001F600" * 250 + '"}', True, None, "\U0001F600" * 250),
    ('{"message":"' + "x" * 251 + '"}', False, "too_long", None),
    ('{"message":""}', False, "too_short", None),
    ("{}", False, "missing", None),
    ('{"message":null}', False, "missing", None),
    ('{"message":["a"]}', False, "wrong_type", None),
    ("not json", False, "invalid_json", None),
]


MESSAGES = [
    "Hello from Oslo!!",
    "Sunny weather on Tuesday now",
    "hello,  HELLO oslo!",
    "don't\tstop ... (now)",
    "?! ",
]


def test_tokenizers_and_lengths(spark):
    df = spark.createDataFrame([(m,) for m in MESSAGES], "m string")
    got = df.select(space_tokens(F.col("m")), clean_tokens(F.col("m")), message_length(F.col("m")), words_in_message(F.col("m"))).collect()
    assert [list(r[0]) for r in got] == [
        ["hello", "from", "oslo!!"],
        ["sunny", "weather", "on", "tuesday", "now"],
        ["hello,", "", "hello", "oslo!"],
        ["don't\tstop", "...", "(now)"],
        ["?!", ""],
    ]
    assert [list(r[1]) for r in got] == [
        ["hello", "from", "oslo"],
        ["sunny", "weather", "on", "tuesday", "now"],
        ["hello", "hello", "oslo"],
        ["don't", "stop", "(now)"],
        [],
    ]
    assert [r[2] for r in got] == [17, 28, 19, 20, 3]
    assert [r[3] for r in got] == [3, 5, 3, 4, 1]


def test_unicode_lower_and_spaces(spark):
    df = spark.createDataFrame([("ΟΔΟΣ İ X　y",)], "m string")
    got = df.select(clean_tokens(F.col("m"))).collect()[0][0]
    assert got == "ΟΔΟΣ İ X　y".lower().split()


def test_one_decimal(spark):
    df = spark.createDataFrame([(1.05,), (1.15,), (1.25,), (64 / 3,), (None,)], "x double")
    assert [r[0] for r in df.select(one_decimal(F.col("x"))).collect()] == [1.1, 1.1, 1.2, 21.3, None]


def _timed(spark, offsets_times_messages):
    rows = [
        ("t", 0, o, t, None, None if m is None else ('{"message": "%s"}' % m).encode())
        for o, t, m in offsets_times_messages
    ]
    return spark.createDataFrame(rows, RECORDS)


SAMPLE = [
    (0, T0 + dt.timedelta(seconds=1), "Hello from Oslo!!"),
    (1, T0 + dt.timedelta(seconds=30), "Sunny weather on Tuesday now"),
    (2, T0 + dt.timedelta(seconds=59, milliseconds=999), "hello,  HELLO oslo!"),
    (3, T0 + dt.timedelta(minutes=1), "don't\\tstop ... (now)"),
    (4, T0 + dt.timedelta(minutes=1, seconds=10), "?! "),
]


def test_window_edges_and_stats(spark):
    got = plain_rows(stats.windowed_message_stats(_timed(spark, SAMPLE)).drop("topic"))
    us = 1_704_067_200_000_000
    assert sorted(got) == [
        (us, us + 60_000_000, 3, round(64 / 3, 9), 17, 28),
        (us + 60_000_000, us + 120_000_000, 2, 11.5, 3, 20),
    ]
    got = plain_rows(stats.windowed_message_stats(_timed(spark, SAMPLE), int_avg=True).select("avg_length"))
    assert sorted(got) == [(11.0,), (21.0,)]
    all_time = stats.message_stats(_timed(spark, SAMPLE)).collect()[0]
    assert (round(all_time["avg_length"], 9), all_time["min_length"], all_time["max_length"], all_time["total_messages"]) == (17.4, 3, 28, 5)


def test_top_words_ties_go_to_first_seen(spark):
    got = words.top_words(_timed(spark, SAMPLE), 10).orderBy("rank").collect()
    assert [(r["word"], r["word_count"]) for r in got] == [
        ("hello", 3), ("oslo", 2), ("from", 1), ("sunny", 1), ("weather", 1),
        ("on", 1), ("tuesday", 1), ("now", 1), ("don't", 1), ("stop", 1),
    ]


STEPS = [
    (dt.timedelta(seconds=10), "a", None),
    (dt.timedelta(minutes=1, seconds=4), "bb", None),
    (dt.timedelta(seconds=20), "ccc", None),
    (dt.timedelta(minutes=1, seconds=4, milliseconds=999), "dddd", None),
    (dt.timedelta(minutes=1, seconds=5), "eeeee", (0, 2, 2.0, 1, 3)),
    (dt.timedelta(seconds=30), "late", None),
    (dt.timedelta(minutes=2, seconds=10), "z", (60, 3, 11 / 3, 2, 5)),
]


def test_watermark_drops_rows_of_closed_windows(spark):
    work = tempfile.mkdtemp(prefix="run-")
    log = f"{work}/log"
    seen = set()
    for i, (offset, message, emitted) in enumerate(STEPS):
        row = [("t", 0, i, T0 + offset, None, ('{"message": "%s"}' % message).encode())]
        spark.createDataFrame(row, RECORDS).coalesce(1).write.parquet(f"{log}/records.parquet/step={i}")
        out = log_jobs.windowed_stats_job(spark, stream_table(spark, log, "records"), f"{work}/job")
        rows = {(int(r["window_start"].timestamp()) - int(T0.timestamp())): r for r in out.collect()}
        new = set(rows) - seen
        if emitted is None:
            assert not new, (i, new)
        else:
            start, count, avg, lo, hi = emitted
            assert new == {start}
            r = rows[start]
            assert (r["message_count"], round(r["avg_length"], 9), r["min_length"], r["max_length"]) == (count, round(avg, 9), lo, hi)
        seen |= new


@pytest.mark.parametrize(
    ("payload", "status", "text"),
    [
        (r'{"message":"\\ud83d\ude00"}', "invalid_json", None),  # escaped backslash, lone low half
        (r'{"message":"\ud83d\ude00"}', "ok", "😀"),
        (r'{"message":"\\ud83d"}', "ok", "\\ud83d"),
        ('{"message": 1, "message": {"b": 1, "a": 2}}', "non_string", '{"b":1,"a":2}'),
    ],
)
def test_surrogate_escapes_and_repeated_keys(spark, payload, status, text):
    records = spark.createDataFrame([("t", 0, 0, T0, None, payload.encode())], RECORDS)
    assert [r["status"] for r in rec.classified(records).collect()] == [status]
    assert [r["message"] for r in rec.typed_messages(records).collect()] == ([text] if status != "invalid_json" else [])


def test_messages_dropped_as_late_are_reported(spark):
    def at(minute, second, first, n=1):
        return [("t", 0, first + i, T0 + dt.timedelta(minutes=minute, seconds=second), None, b'{"message":"m"}') for i in range(n)]

    # Made up: the first minute's window closes in the third part, so ten rows of the fourth miss it.
    parts = [at(0, 10, 0), at(10, 0, 1), at(11, 0, 2), at(0, 20, 10, 10) + at(11, 5, 30), at(20, 0, 40), at(30, 0, 41)]
    with tempfile.TemporaryDirectory() as work:
        for i, rows in enumerate(parts):
            spark.createDataFrame(rows, RECORDS).coalesce(1).write.parquet(f"{work}/log/records.parquet/part={i}")
        stream = stream_table(spark, f"{work}/log", "records", files_per_trigger=1)
        arrivals = spark.read.parquet(f"{work}/log/records.parquet").withColumnRenamed("part", "batch")
        out = log_jobs.late_data_job(spark, stream, arrivals, f"{work}/job")
        late = log_jobs.late_messages(out["late"], out["stats"]).select("offset", "watermark", "message_count").collect()
        published = {r["window_start"].minute: r["message_count"] for r in out["stats"].collect()}
    assert sorted(r["offset"] for r in late) == list(range(10, 20))
    assert {r["message_count"] for r in late} == {1}
    assert published[0] == 1 and published[11] == 2
