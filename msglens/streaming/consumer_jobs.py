"""Streaming jobs of the consumer side: inspectors, committed positions and timed runs.

* :func:`commit_positions_job` keeps the current position of every group from the commit
  stream as a table that each micro-batch merges into (an upsert), whatever order commits
  arrive in. Version ``n`` of the table is built from version ``n - 1`` and batch ``n`` only,
  so a retried batch rewrites the same version.
* :func:`inspect_job` lists every record as read with its decoded value and the payload's
  entries, and commits the group's position after each batch.
* :func:`timed_summary_job` reads for a fixed wall-clock time, stops, and summarises what its
  committed output holds, also when it is stopped early.
* :func:`resume_job` reads the log in runs that restart from one checkpoint, delivering every
  record once across the runs.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msglens.operators import consumers
from msglens.operators import records as rec
from msglens.operators.stats import TOP_WORDS_TYPE, summaries
from msglens.streaming.log_jobs import Outputs
from msglens.streaming.runner import drain, read_output, start_append, use_rocksdb

POSITION_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("commits", T.LongType()),
    ]
)
INSPECT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("decode_error", T.BooleanType()),
    ]
)
READ_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)
COUNTED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("total_messages", T.LongType()),
        T.StructField("top_words", TOP_WORDS_TYPE),
        T.StructField("avg_length", T.DoubleType()),
        T.StructField("min_length", T.IntegerType()),
        T.StructField("max_length", T.IntegerType()),
    ]
)
KEY = ["group_id", "topic", "partition"]


def _versions(spark: SparkSession, table: str) -> DataFrame:
    return read_output(spark, table, T.StructType([*POSITION_SCHEMA.fields, T.StructField("version", T.LongType())]))


def current_positions(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of a position table written by :func:`commit_positions_job`."""
    versions = _versions(spark, table)
    last = versions.agg(F.max("version")).collect()[0][0]
    if last is None:
        return spark.createDataFrame([], POSITION_SCHEMA)
    return versions.where(F.col("version") == last).drop("version")


def commit_positions_job(
    spark: SparkSession, commits: DataFrame, work_dir: str, available_now: bool = True
) -> DataFrame:
    """Merge the commit stream into one current position per group and partition."""
    use_rocksdb(spark)
    o = Outputs(work_dir)
    table = o.out("positions")
    latest = consumers.latest_commits(commits)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        versions = _versions(session, table)
        previous = versions.where(F.col("version") == batch_id - 1).drop("version")
        changed = batch.select(*POSITION_SCHEMA.fieldNames())
        merged = previous.join(changed.select(*KEY), KEY, "left_anti").unionByName(changed)
        merged.withColumn("version", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{table}/version={batch_id}"
        )

    q = (
        latest.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", o.checkpoint("positions"))
    )
    q = (q.trigger(availableNow=True) if available_now else q).start()
    if available_now:
        drain(q)
    return current_positions(spark, table)


def inspect_job(
    spark: SparkSession, records: DataFrame, work_dir: str, group_id: str = "inspector", available_now: bool = True
) -> DataFrame:
    """Every record as read, its payload entries, and the group's committed position."""
    o = Outputs(work_dir)
    inspected = rec.inspect_records(records)
    c = rec.classified(records)
    entries = rec.entries_of(c.where(F.col("status").isin(*rec.OBJECT_STATUSES)), "_text", rec.RECORD_KEY)

    def commit(batch: DataFrame, batch_id: int) -> None:
        positions = batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
        positions.select(
            F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset",
            F.current_timestamp().alias("committed_at"), F.lit(None).cast("string").alias("metadata"),
        ).write.mode("overwrite").parquet(f"{o.out('commits')}/batch={batch_id}")

    commits = records.select("topic", "partition", "offset").writeStream.foreachBatch(commit).option(
        "checkpointLocation", o.checkpoint("commits")
    )
    queries = [
        start_append(inspected, o.out("records"), o.checkpoint("records"), available_now),
        start_append(entries, o.out("entries"), o.checkpoint("entries"), available_now),
        (commits.trigger(availableNow=True) if available_now else commits).start(),
    ]
    if available_now:
        drain(*queries)
    return read_output(spark, o.out("records"), INSPECT_SCHEMA)


def summarise(counted: DataFrame, k: int = 10) -> DataFrame:
    """The timed consumer's summary per topic over distinct counted records."""
    return summaries(counted.dropDuplicates(rec.RECORD_KEY), ["topic"], k)


def timed_summary_job(spark: SparkSession, records: DataFrame, work_dir: str, seconds: float = 60.0) -> DataFrame:
    """Follow the live log for ``seconds`` of wall-clock time, stop, and summarise what was read.

    Records that arrive meanwhile are read as well. An interrupt (Ctrl+C) ends the run early. The
    summary then covers exactly the batches that the sink committed, as it does at the deadline.
    """
    use_rocksdb(spark)
    o = Outputs(work_dir)
    counted = rec.classified(records).where(F.col("counted")).select(*rec.RECORD_KEY, "status", "message")
    deadline = time.monotonic() + seconds
    q = start_append(counted, o.out("read"), o.checkpoint("read"), available_now=False)
    try:
        # Sleeping here, not in the JVM, leaves the session usable after an interrupt.
        while q.isActive and (left := deadline - time.monotonic()) > 0:
            time.sleep(min(left, 0.5))
        if not q.isActive and q.exception() is not None:
            raise q.exception()
    except KeyboardInterrupt:
        pass  # the run ends here, and its summary follows
    finally:
        q.stop()
    return summarise(read_output(spark, o.out("read"), COUNTED_SCHEMA))


def resume_job(
    spark: SparkSession, records: DataFrame, work_dir: str, run_no: int, max_batches: int | None = None
) -> DataFrame:
    """One run of a restartable reader: deliver distinct records not delivered by earlier runs.

    Runs share ``work_dir``: the checkpoint holds the read positions and the de-duplication
    state, so a restart neither loses nor repeats a record. ``max_batches`` stops the run
    after that many micro-batches, as an interruption would.
    """
    use_rocksdb(spark)
    o = Outputs(work_dir)
    delivered = rec.distinct_records(records).withColumn("run_no", F.lit(run_no))
    q = start_append(delivered, o.out("delivered"), o.checkpoint("delivered"), available_now=True)
    first = None
    try:
        while q.isActive:
            if max_batches is not None and (progress := q.recentProgress):
                first = progress[0]["batchId"] if first is None else first
                if progress[-1]["batchId"] - first + 1 >= max_batches:
                    break
            q.awaitTermination(0.1)
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    schema = T.StructType([*READ_SCHEMA.fields, T.StructField("run_no", T.IntegerType())])
    return read_output(spark, o.out("delivered"), schema)
