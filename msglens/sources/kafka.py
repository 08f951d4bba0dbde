"""The log on Kafka: readers and writers with the record columns the operators expect.

Spark's Kafka source yields ``key, value, topic, partition, offset, timestamp, ...``, the
same record columns as the Parquet file log, so every operator and job accepts either. The
Kafka connector package must be on the cluster's classpath (``spark-sql-kafka-0-10``); this
module only wires its options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglens.operators.ingest import encode_message
from msglens.session import configure

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def _records(df: DataFrame) -> DataFrame:
    return df.select(*RECORD_COLUMNS)


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """The topic's records as a batch, from ``starting`` (``earliest`` or a JSON offset map)."""
    configure(spark)
    df = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", "latest")
        .load()
    )
    return _records(df)


def stream_topic(
    spark: SparkSession, servers: str, topic: str, starting: str = "earliest", max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """The topic as a stream of records. A query's checkpoint keeps its read positions, one
    checkpoint per consuming group and query, so a restart resumes after the last batch."""
    configure(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return _records(reader.load())


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``message`` rows as keyless JSON records (a batch write)."""
    messages.select(encode_message(F.col("message")).alias("value")).write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).option("topic", topic).save()


def publish_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish a stream of ``message`` rows as keyless JSON records."""
    return (
        messages.select(encode_message(F.col("message")).alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
