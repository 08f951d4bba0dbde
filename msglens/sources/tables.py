"""Declared schemas of the platform's tables and readers for them.

Tables are Parquet, one dataset per name under a data folder
(``<data_dir>/<name>.parquet``). Reading with a declared schema keeps column types fixed
whatever the files were written with, and lets Catalyst prune columns and push filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from msglens.session import configure

TOPICS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partitions", T.IntegerType()),
        T.StructField("replication", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("retention_ms", T.LongType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SEND_LOG = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)

RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

CONSUMER_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

CONSUMER_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("stop_reason", T.StringType()),
    ]
)

CONVERSATIONS = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS = {
    "topics": TOPICS,
    "requests": REQUESTS,
    "send_log": SEND_LOG,
    "records": RECORDS,
    "consumer_commits": CONSUMER_COMMITS,
    "consumer_runs": CONSUMER_RUNS,
    "conversations": CONVERSATIONS,
    "events": EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    configure(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of Parquet files, with its declared schema.

    ``<data_dir>/<name>.parquet`` may be one file or a folder of files; files added to the
    folder later are read by later triggers. The consuming query's checkpoint records which
    files were read, so a restart resumes after them and never reads a file twice.
    """
    configure(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", data_dir.rstrip("/"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A one-character class makes the path a glob, which the file source accepts for a single
    # file as well as for a folder.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")
