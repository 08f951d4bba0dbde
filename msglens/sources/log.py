"""A file log that grows: given records, what producers append, and how far groups have read.

Appended records and commits have the columns of the tables they continue, so
:func:`msglens.sources.tables.read_table` and :func:`msglens.sources.tables.stream_table` read the
log's folder like any other. The given tables are never written to. One producer job appends at a
time; it numbers its batches, and a batch that is repeated replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from msglens.operators import consumers, ingest
from msglens.sources.tables import CONSUMER_COMMITS, RECORDS, table_path
from msglens.streaming.runner import read_output

#: Appended records also name the request that they came from.
APPENDED = T.StructType([*RECORDS.fields, T.StructField("request_id", T.LongType())])
ENDS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("end", T.LongType()), T.StructField("batch", T.LongType())])
READS = T.StructType([*CONSUMER_COMMITS.fields, T.StructField("read", T.LongType())])


class FileLog:
    """The inbound topic of a log under ``folder``, continuing ``records`` and ``commits``."""

    def __init__(
        self, spark: SparkSession, folder: str, records: DataFrame, commits: DataFrame, topics: DataFrame,
        topic: str = ingest.INBOUND_TOPIC,
    ) -> None:
        self.spark, self.folder, self.topic = spark, folder, topic
        self._given, self._commits = records, commits
        listed = topics.where(F.col("topic") == topic).agg(F.max("partitions")).first()[0]
        self.partitions = listed or 1

    def records(self) -> DataFrame:
        """All records, the given ones without a ``request_id``."""
        appended = read_output(self.spark, table_path(self.folder, "records"), APPENDED)
        return self._given.select(*RECORDS.fieldNames(), F.lit(None).cast("long").alias("request_id")).union(appended)

    def _ends(self, before: int | None = None) -> DataFrame:
        """Per partition, the offset after its last one, from a few rows that each batch leaves."""
        if read_output(self.spark, f"{self.folder}/ends", ENDS).isEmpty():
            given = self._given.where(F.col("topic") == self.topic).groupBy("partition").agg((F.max("offset") + 1).alias("end"))
            given.write.mode("overwrite").parquet(f"{self.folder}/ends/batch=-1")
        known = read_output(self.spark, f"{self.folder}/ends", ENDS)
        return (known if before is None else known.where(F.col("batch") < before)).groupBy("partition").agg(F.max("end").alias("end"))

    def append(self, validated: DataFrame, batch_id: int) -> None:
        """Append the accepted requests of a batch; repeating the batch changes nothing."""
        placed = ingest.place_records(validated, self.partitions, self._ends(before=batch_id), self.topic)
        placed.select(*APPENDED.fieldNames()).write.mode("overwrite").parquet(f"{table_path(self.folder, 'records')}/batch={batch_id}")
        new = self.appended(batch_id).groupBy("partition").agg((F.max("offset") + 1).alias("end"))
        new.write.mode("overwrite").parquet(f"{self.folder}/ends/batch={batch_id}")

    def appended(self, batch_id: int) -> DataFrame:
        """The records that a batch appended."""
        return self.spark.read.schema(APPENDED).parquet(f"{table_path(self.folder, 'records')}/batch={batch_id}")

    def commits(self) -> DataFrame:
        """All commits, in the columns of the commit log."""
        own = read_output(self.spark, table_path(self.folder, "consumer_commits"), CONSUMER_COMMITS)
        return self._commits.select(*CONSUMER_COMMITS.fieldNames()).union(own)

    def _commit(self, rows: DataFrame, read: int) -> None:
        rows.write.mode("overwrite").parquet(f"{table_path(self.folder, 'consumer_commits')}/read={read}")

    def _next_read(self) -> int:
        made = read_output(self.spark, table_path(self.folder, "consumer_commits"), READS).agg(F.max("read")).first()[0]
        return 0 if made is None else made + 1

    def subscribe(self, group_id: str) -> None:
        """Place a group at the end of the log, so that it reads what is appended from now on."""
        partitions = self.spark.range(self.partitions).select(F.col("id").cast("int").alias("partition"))
        at = partitions.join(self._ends(), "partition", "left").select(
            F.lit(self.topic).alias("topic"), "partition", F.coalesce("end", F.lit(0)).alias("committed_offset")
        )
        self._commit(consumers.commit_rows(at, group_id), self._next_read())

    def read_new(self, group_id: str) -> DataFrame:
        """What a group has not read yet; its position is committed once that is safely written.

        A read that fails on the way is repeated in full by the next one.
        """
        read = self._next_read()
        path = f"{self.folder}/reads/read={read}"
        unread = consumers.resume_group_read(self.commits(), self.records(), group_id, ("timestamp", "value", "request_id"))
        unread.write.mode("overwrite").parquet(path)
        rows = self.spark.read.schema(unread.schema).parquet(path)
        self._commit(consumers.next_positions(rows, group_id), read)
        return rows


def start_console(df: DataFrame, mode: str = "append", checkpoint: str | None = None) -> StreamingQuery:
    """Print a stream to the console without truncating values, as the print sinks did."""
    writer = df.writeStream.outputMode(mode).format("console").option("truncate", False)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
