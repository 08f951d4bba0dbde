"""Streaming jobs over the log, run to the end of the available input.

Each function of ``(spark, data_dir)`` reads ``<data_dir>/records.parquet`` as a stream with
an available-now trigger, writes its outputs and checkpoints to a fresh folder under
``spark.checkpoint.dir``, waits for the input to drain and returns the job's main output
read back as a table. Started with ``available_now=False`` the same jobs keep running on a
live log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msglens.functions.payload import with_payload_status
from msglens.session import job_dir
from msglens.sources.log import FileLog
from msglens.sources.tables import read_table, stream_table
from msglens.streaming import consumer_jobs, ingest_jobs, log_jobs, running_jobs


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "records")


def echo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passthrough job from the earliest offset; non-object records go to a quarantine."""
    return log_jobs.echo_job(spark, _stream(spark, data_dir), job_dir(spark, "echo_job"))


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records classified as they stream in; returns the quarantine output."""
    return log_jobs.quarantine_job(spark, _stream(spark, data_dir), job_dir(spark, "stream_quarantine"))


def stream_windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute space-token counts, each window emitted once after the watermark passes it."""
    return log_jobs.windowed_words_job(spark, _stream(spark, data_dir), job_dir(spark, "stream_windowed_word_count"))


def stream_windowed_message_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute message statistics, each closed window emitted once."""
    return log_jobs.windowed_stats_job(spark, _stream(spark, data_dir), job_dir(spark, "stream_windowed_message_stats"))


def windowed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event echo, per-minute word counts and statistics from one stream; returns the statistics."""
    return log_jobs.windowed_job(spark, _stream(spark, data_dir), job_dir(spark, "windowed_job"))


def stream_all_time_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously updated all-time word counts; returns the current count per word."""
    out = log_jobs.all_time_job(spark, _stream(spark, data_dir), job_dir(spark, "stream_all_time_word_count"), outputs=("words",))
    return out["words"]


def stream_all_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously updated all-time length statistics per topic."""
    out = log_jobs.all_time_job(spark, _stream(spark, data_dir), job_dir(spark, "stream_all_time_stats"), outputs=("stats",))
    return out["stats"]


def all_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamped echo, all-time word counts and statistics from one stream; returns the counts."""
    return log_jobs.all_time_job(spark, _stream(spark, data_dir), job_dir(spark, "all_time_job"))["words"]


def stream_top_words_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 clean words per topic, re-ranked on every trigger; returns the last ranking."""
    return log_jobs.top_words_complete_job(spark, _stream(spark, data_dir), job_dir(spark, "stream_top_words_complete"))


def stream_approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter clean words per topic and closed one-minute window."""
    return log_jobs.approx_top_words_job(spark, _stream(spark, data_dir), job_dir(spark, "stream_approx_top_words"))


def stream_commit_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current committed position per group and partition, merged from the commit stream."""
    commits = stream_table(spark, data_dir, "consumer_commits")
    return consumer_jobs.commit_positions_job(spark, commits, job_dir(spark, "stream_commit_positions"))


def inspect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspector over the whole log: records as read, payload entries, committed position."""
    return consumer_jobs.inspect_job(spark, _stream(spark, data_dir), job_dir(spark, "inspect_job"))


def stream_timed_summary(spark: SparkSession, data_dir: str, seconds: float = 60.0) -> DataFrame:
    """Follow the log for ``seconds``, stop, and summarise what was read per topic."""
    return consumer_jobs.timed_summary_job(spark, _stream(spark, data_dir), job_dir(spark, "stream_timed_summary"), seconds)


def _log(spark: SparkSession, data_dir: str, job: str) -> FileLog:
    """The inbound log, to be continued in a fresh folder."""
    given = [read_table(spark, data_dir, name) for name in ("records", "consumer_commits", "topics")]
    return FileLog(spark, job_dir(spark, job), *given)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate request files as they arrive; returns the published log records."""
    requests = stream_table(spark, data_dir, "requests")
    published = ingest_jobs.produce_job(spark, requests, _log(spark, data_dir, "stream_ingest"))["published"]
    return published.select("request_id", "topic", "key", "value")


def produce_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's whole job: validation rows, with accepted messages appended to the log and rejections kept."""
    requests = stream_table(spark, data_dir, "requests")
    return ingest_jobs.produce_job(spark, requests, _log(spark, data_dir, "produce_messages"))["validated"]


def message_flow_job(spark: SparkSession, data_dir: str, group_id: str = "message-readers") -> DataFrame:
    """From posted bodies to a consumer: validate, publish, and read each new message back once.

    The group joins at the end of the log as it stands, so it reads the new records only.
    """
    log = _log(spark, data_dir, "message_flow_job")
    log.subscribe(group_id)
    ingest_jobs.produce_job(spark, stream_table(spark, data_dir, "requests"), log)
    read = with_payload_status(log.read_new(group_id))
    return read.select("request_id", "topic", "partition", "offset", "message")


def stream_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running length statistics after every string message of the live log."""
    return running_jobs.running_job(spark, _stream(spark, data_dir), job_dir(spark, "stream_running_stats"),
        catalog=read_table(spark, data_dir, "topics"), outputs=("stats",))["stats"]


def stream_running_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running top five words after every string message of the live log."""
    return running_jobs.running_job(spark, _stream(spark, data_dir), job_dir(spark, "stream_running_top_words"),
        catalog=read_table(spark, data_dir, "topics"), outputs=("top",))["top"]


def analytics_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytics consumer: running top five and running statistics; returns the statistics."""
    return running_jobs.running_job(spark, _stream(spark, data_dir), job_dir(spark, "analytics_consumer_job"),
        catalog=read_table(spark, data_dir, "topics"))["stats"]


def stream_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries tracked as send attempts stream in; returns the current audit table."""
    from msglens.operators.ingest import validate_requests
    from msglens.streaming.delivery_jobs import delivery_audit_job

    validated = validate_requests(read_table(spark, data_dir, "requests"))
    sends = stream_table(spark, data_dir, "send_log")
    records = read_table(spark, data_dir, "records")
    return delivery_audit_job(spark, validated, sends, records, job_dir(spark, "stream_delivery_audit"))
