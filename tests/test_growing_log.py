"""Publishing to a log that grows, and groups that read on from where they stopped."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import model
from msglens.plans import stream_queries as sq
from msglens.session import job_dir
from msglens.sources.log import start_console
from msglens.sources.tables import  REQUESTS, read_table
from msglens.streaming.ingest_jobs import produce_job


def test_message_flow_reads_each_accepted_message_once(spark, data_dir):
    accepted = {rid: v["message"] for rid, v in model.validate(model.load(data_dir, "requests")).items() if v["accepted"]}
    partitions = {r["topic"]: r["partitions"] for r in model.load(data_dir, "topics")}.get("chat-inbound", 1)
    last = defaultdict(lambda: -1)
    for r in model.load(data_dir, "records"):
        if r["topic"] == "chat-inbound":
            last[r["partition"]] = max(last[r["partition"]], r["offset"])
    rows = sq.message_flow_job(spark, data_dir).collect()
    assert {r.request_id: r.message for r in rows} == accepted and len(rows) == len(accepted)
    offsets = defaultdict(list)
    for r in rows:
        assert r.topic == "chat-inbound" and 0 <= r.partition < partitions
        offsets[r.partition].append(r.offset)
    for partition, found in offsets.items():
        assert sorted(found) == list(range(last[partition] + 1, last[partition] + 1 + len(found)))


def _request(number: int, minute: int = 0) -> tuple:
    """A made-up request."""
    at = dt.datetime(2024, 3, 4, 0, minute, number % 60, tzinfo=dt.timezone.utc)
    return number, at, None, "application/json", f'{{"message": "note {number}"}}'


def _requests(spark, folder: str):
    return spark.readStream.schema(REQUESTS).parquet(folder)


def test_console_takes_all_rows(spark):
    folder = job_dir(spark, "test-console")
    spark.createDataFrame([_request(5), _request(6)], REQUESTS).write.parquet(f"{folder}/posted")
    query = start_console(_requests(spark, f"{folder}/posted").select("body"), checkpoint=f"{folder}/checkpoint")
    try:
        query.processAllAvailable()
        progress = query.recentProgress[0]
    finally:
        query.stop()
    assert progress["numInputRows"] == 2 and "Console" in progress["sink"]["description"]
