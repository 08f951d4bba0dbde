"""Streaming jobs: the final outputs equal the batch queries when the table arrives as one batch."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from conftest import plain_rows
from msglens.plans import log_queries as q
from msglens.plans import stream_queries as sq
from msglens.sources.tables import RECORDS, read_table, stream_table
from msglens.streaming import log_jobs


def _closed(spark, data_dir, df):
    """Rows of windows ending at or before the greatest timestamp minus 5 seconds."""
    last = read_table(spark, data_dir, "records").agg(F.max("timestamp")).collect()[0][0]
    return df.where(F.col("window_end") <= F.lit(last) - F.expr("INTERVAL 5 SECONDS"))


def test_stream_windowed_word_count(spark, data_dir):
    want = _closed(spark, data_dir, q.windowed_word_count(spark, data_dir))
    assert sorted(plain_rows(sq.stream_windowed_word_count(spark, data_dir))) == sorted(plain_rows(want))


def test_windowed_job_and_stats(spark, data_dir):
    want = sorted(plain_rows(_closed(spark, data_dir, q.windowed_message_stats(spark, data_dir))))
    assert sorted(plain_rows(sq.stream_windowed_message_stats(spark, data_dir))) == want
    assert sorted(plain_rows(sq.windowed_job(spark, data_dir))) == want


def test_all_time_outputs(spark, data_dir):
    assert sorted(plain_rows(sq.stream_all_time_word_count(spark, data_dir))) == sorted(plain_rows(q.word_count(spark, data_dir)))
    assert sorted(plain_rows(sq.stream_all_time_stats(spark, data_dir))) == sorted(plain_rows(q.message_stats(spark, data_dir)))
    assert sorted(plain_rows(sq.all_time_job(spark, data_dir))) == sorted(plain_rows(q.word_count(spark, data_dir)))


def test_echo_and_quarantine(spark, data_dir):
    assert sorted(plain_rows(sq.echo_job(spark, data_dir)), key=str) == sorted(plain_rows(q.echo_messages(spark, data_dir)), key=str)
    got = sorted(plain_rows(sq.stream_quarantine(spark, data_dir)), key=str)
    assert got == sorted(plain_rows(q.quarantine_records(spark, data_dir)), key=str)


def test_an_open_window_keeps_one_row_of_state_whatever_its_words(spark, tmp_path):
    def record(offset, second, message):
        return ("t", 0, offset, dt.datetime(2024, 3, 1, 0, second // 60, second % 60), None, json.dumps({"message": message}).encode())

    # Made up: the first minute closes, the second stays open with forty different words; one record comes twice.
    rows = [record(0, 10, "a b a"), record(0, 10, "a b a"), record(1, 20, "b"), record(2, 70, " ".join(f"w{i}" for i in range(40)))]
    spark.createDataFrame(rows, RECORDS).write.parquet(f"{tmp_path}/log/records.parquet")
    out = log_jobs.windowed_words_job(spark, stream_table(spark, f"{tmp_path}/log", "records"), f"{tmp_path}/job")
    assert sorted((r["word"], r["word_count"]) for r in out.collect()) == [("a", 2), ("b", 2)]
    state = f"{tmp_path}/job/checkpoints/words"
    operators = [r["operatorId"] for r in spark.read.format("state-metadata").load(state).select("operatorId").distinct().collect()]
    assert sum(spark.read.format("statestore").option("operatorId", o).load(state).count() for o in operators) == 1


def test_a_trigger_saves_what_it_changed_not_the_whole_state(spark, tmp_path):
    # Made up: one record a minute, each in a file and so a trigger of its own.
    for i in range(3):
        row = [("t", 0, i, dt.datetime(2024, 3, 1, 0, i), None, b'{"message": "a"}')]
        spark.createDataFrame(row, RECORDS).coalesce(1).write.parquet(f"{tmp_path}/log/records.parquet/part={i}")
    arrivals = spark.read.parquet(f"{tmp_path}/log/records.parquet").withColumnRenamed("part", "batch")
    stream = stream_table(spark, f"{tmp_path}/log", "records", files_per_trigger=1)
    stats = log_jobs.late_data_job(spark, stream, arrivals, f"{tmp_path}/job")["stats"]
    assert sorted(r["window_start"].minute for r in stats.collect()) == [0]
    saved = [p.suffix for p in tmp_path.glob("job/checkpoints/*/state/0/*/[0-9]*")]
    assert ".changelog" in saved and ".zip" not in saved
