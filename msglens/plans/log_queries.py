"""Batch jobs over the log (``records``), each a function of ``(spark, data_dir)``.

``data_dir`` is the folder holding the tables as ``<name>.parquet``. Every job reads the whole
table and returns a DataFrame. The running results and ``late_records`` first read one number, the
width of their blocks, and the running results write the parsed log once for all their steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msglens.operators import records as rec
from msglens.operators import corrections, lateness, running, stats, words
from msglens.session import job_dir, written
from msglens.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "records")


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload status and decoded message of every distinct record."""
    return rec.classify_records(_records(spark, data_dir))


def typed_message_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log as a typed ``message`` table; non-object payloads are set aside."""
    return rec.typed_messages(_records(spark, data_dir))


def echo_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passthrough job's echo of every typed record's message."""
    return rec.echo_messages(_records(spark, data_dir))


def extract_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a ``message`` key; non-string messages pass on as NULL."""
    return rec.extract_messages(_records(spark, data_dir))


def stamp_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event echo: message, event time and processing-time stamp."""
    return rec.stamp_messages(_records(spark, data_dir))


def inspect_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row's coordinates and strictly decoded value."""
    return rec.inspect_records(_records(spark, data_dir))


def payload_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level key/value pairs of every JSON-object payload."""
    return rec.payload_entries(_records(spark, data_dir))


def payload_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, how often each top-level payload key occurs."""
    return rec.payload_key_counts(_records(spark, data_dir))


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable and non-JSON-object records with their raw bytes."""
    return rec.quarantine_records(_records(spark, data_dir))


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: counts, offset and time ranges, and whether the catalog lists it."""
    return rec.topic_partition_summary(_records(spark, data_dir), read_table(spark, data_dir, "topics"))


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space and clean tokens of every string message."""
    return words.message_tokens(_records(spark, data_dir))


def message_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and white-space word count of every string message."""
    return words.message_metrics(_records(spark, data_dir))


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space token of each typed message."""
    return words.explode_words(_records(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time space-token counts per topic."""
    return words.word_count(_records(spark, data_dir))


def clean_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time clean-token counts per topic."""
    return words.clean_word_count(_records(spark, data_dir))


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-token counts per topic and one-minute window."""
    return words.windowed_word_count(_records(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 clean words per topic, ties to the word seen first."""
    return words.top_words(_records(spark, data_dir), 10)


def windowed_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 clean words per topic and one-minute window."""
    return words.windowed_top_words(_records(spark, data_dir), 5)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and hour, the ten words whose share rose most since the hour before."""
    return words.trending_words(_records(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words holding at least 0.1% of a topic's clean tokens."""
    return words.heavy_hitters(_records(spark, data_dir), 0.001)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct clean words per topic and hour."""
    return words.vocabulary_size(_records(spark, data_dir))


def message_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time length statistics per topic, true mean."""
    return stats.message_stats(_records(spark, data_dir))


def message_stats_int_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time length statistics per topic, truncating integer mean."""
    return stats.message_stats(_records(spark, data_dir), int_avg=True)


def windowed_message_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and length statistics per topic and one-minute window, true mean."""
    return stats.windowed_message_stats(_records(spark, data_dir))


def windowed_message_stats_int_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and length statistics per topic and one-minute window, truncating mean."""
    return stats.windowed_message_stats(_records(spark, data_dir), int_avg=True)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timed consumer's final summary per topic over the whole log."""
    return stats.run_summary(_records(spark, data_dir), 10)


def running_message_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running length statistics after every string message, per topic in arrival order."""
    return running.running_message_stats(_records(spark, data_dir))


def running_message_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per string message: words, length, running one-decimal mean and running total."""
    return running.running_message_metrics(_records(spark, data_dir))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's cumulative clean count as of every message containing it."""
    return running.running_word_count(_records(spark, data_dir))


def running_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top five words of the whole vocabulary after every string message."""
    return running.running_top_words(_records(spark, data_dir), 5)


def late_correction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-minute results as a watermarked job does, then put right those that lost late messages.

    Returns the corrected windows with their published and complete statistics.
    """
    folder = job_dir(spark, "late_correction_job")
    messages = written(corrections.timed_messages(read_table(spark, data_dir, "records")), "timed-messages")
    tables = f"{folder}/stats", f"{folder}/words"
    corrections.publish(messages, *tables)
    return corrections.correct(messages, *tables)


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records a one-minute windowed job with a 5-second watermark drops as late."""
    return lateness.late_records(_records(spark, data_dir))


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

TOPIC_PARTITION_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value IS NULL AS null_value FROM records)
SELECT d.topic, d."partition", count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, max("offset") + 1 AS log_end_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       sum(CASE WHEN null_value THEN 1 ELSE 0 END) AS null_values,
       coalesce(bool_or(d."partition" < t.partitions), false) AS listed
FROM d LEFT JOIN topics t ON d.topic = t.topic
GROUP BY d.topic, d."partition"
"""


def quarantine_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per topic and payload status: the report that goes with the quarantine."""
    return rec.status_counts(_records(spark, data_dir))
