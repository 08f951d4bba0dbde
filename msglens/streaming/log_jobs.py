"""The platform's log jobs as Structured Streaming queries.

Each job reads the log (a folder of Parquet record files, or a Kafka topic through
:mod:`msglens.sources.kafka`) as a stream, applies the same operators as the batch queries,
and writes its outputs under ``work_dir``, one checkpoint per output:

* :func:`echo_job` - the passthrough job: typed messages echoed, non-object records
  quarantined instead of failing the job;
* :func:`windowed_job` - event echo with a processing-time stamp, per-minute word counts and
  per-minute statistics under a 5-second watermark, each window emitted once;
* :func:`all_time_job` - stamped echo and continuously updated all-time word counts and
  statistics, with state in RocksDB that survives restarts;
* :func:`quarantine_job` - classify records as they arrive and route them to a quarantine or
  a usable-message output.

Copies of a record (same address) are dropped by a streaming de-duplication whose state lives
in the checkpoint, so repeated rows and re-reads after a restart count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from msglens.functions.payload import with_payload_status
from msglens.functions.text import clean_tokens, message_length
from msglens.operators import records as rec
from msglens.operators.stats import windowed_stats_of
from msglens.operators.words import WINDOW_SIZE, arrival_position, explode_space_words, frequent_words, window_words, with_window
from msglens.session import written
from msglens.streaming.runner import (
    drain,
    latest_per_key,
    read_output,
    start_append,
    start_batches,
    use_rocksdb,
)

WATERMARK_DELAY = "5 seconds"

ECHO_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)
USABLE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("message", T.StringType()),
    ]
)
STATUS_COUNT_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("status", T.StringType()), T.StructField("records", T.LongType())]
)
WINDOWED_WORDS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("word", T.StringType()),
        T.StructField("word_count", T.LongType()),
    ]
)
WINDOWED_STATS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("message_count", T.LongType()),
        T.StructField("avg_length", T.DoubleType()),
        T.StructField("min_length", T.LongType()),
        T.StructField("max_length", T.LongType()),
    ]
)
STAMPED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("processing_time", T.TimestampType()),
    ]
)
STAMPED_ECHO_SCHEMA = T.StructType(
    [*STAMPED_SCHEMA.fields[:-1], T.StructField("process_time", T.TimestampType())]
)
WORD_COUNT_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("word", T.StringType()), T.StructField("word_count", T.LongType())]
)
STATS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("avg_length", T.DoubleType()),
        T.StructField("min_length", T.IntegerType()),
        T.StructField("max_length", T.IntegerType()),
        T.StructField("total_messages", T.LongType()),
    ]
)


@dataclass
class Outputs:
    """Where a job's outputs and checkpoints live."""

    work_dir: str

    def out(self, name: str) -> str:
        return f"{self.work_dir}/out/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.work_dir}/checkpoints/{name}"


# --- stream transformations ---------------------------------------------------------------


def windowed_records(records: DataFrame, delay: str = WATERMARK_DELAY, size: str = WINDOW_SIZE) -> DataFrame:
    """Each timed record once, with its ``window``; copies are told by address and window.

    The watermark is set on the records as read, so bad ones advance it too, and the window in the
    key lets Spark drop an address from the state when its window closes.
    """
    timed = records.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    rows = timed.select(*rec.RECORD_COLUMNS, F.window("timestamp", size).alias("window"))
    return rows.dropDuplicates([*rec.RECORD_KEY, "window"])


def closed_windows_stream(records: DataFrame, content: Column, delay: str = WATERMARK_DELAY, size: str = WINDOW_SIZE) -> DataFrame:
    """Per partition and window, the offset and ``content`` of every typed message, emitted once when the window closes.

    An open window is one row of state for each partition, however many words its messages hold.
    """
    timed = records.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    rows = timed.select(*rec.RECORD_COLUMNS, F.window("timestamp", size).alias("window"))
    typed = rec.typed_of(with_payload_status(rows), ["window"])
    return typed.groupBy("topic", "partition", "window").agg(F.collect_list(F.struct("offset", content.alias("content"))).alias("messages"))


def closed_messages(closed: DataFrame, name: str) -> DataFrame:
    """The distinct messages of :func:`closed_windows_stream`, a window's side by side, with their content as ``name``."""
    placed = closed.select("topic", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "partition", "messages")
    whole = placed.repartition("topic", "window_start", "window_end")
    return whole.select("topic", "window_start", "window_end", "partition", F.inline("messages").alias("offset", name)).distinct()


def all_time_words_stream(records: DataFrame) -> DataFrame:
    """All-time space-token counts per topic; in update mode each trigger emits changed rows."""
    words = explode_space_words(rec.typed_messages(records), ["topic"])
    return words.groupBy("topic", "word").agg(F.count("*").alias("word_count"))


def all_time_stats_stream(records: DataFrame) -> DataFrame:
    """All-time length statistics per topic over typed messages."""
    n = message_length(F.col("message"))
    return (
        rec.typed_messages(records)
        .groupBy("topic")
        .agg(
            F.avg(n).alias("avg_length"),
            F.min(n).cast("int").alias("min_length"),
            F.max(n).cast("int").alias("max_length"),
            F.count("*").alias("total_messages"),
        )
    )


def stamped_echo_stream(records: DataFrame) -> DataFrame:
    """Typed messages with event time and the micro-batch's processing time."""
    return rec.stamp_messages(records)


# --- jobs ------------------------------------------------------------------------------------


def echo_job(spark: SparkSession, records: DataFrame, work_dir: str, available_now: bool = True) -> DataFrame:
    """Passthrough job: echo typed messages; quarantine non-object records without stopping."""
    use_rocksdb(spark)
    o = Outputs(work_dir)
    c = rec.classified(records)
    echo = c.where(F.col("status").isin(*rec.OBJECT_STATUSES)).select(
        *rec.RECORD_KEY,
        F.when(F.col("status") == "ok", F.col("message"))
        .when(F.col("status") == "non_string", rec.scalar_text(F.col("_text"), F.col("_msg"), F.col("_msg_type")))
        .alias("message"),
    )
    bad = c.where(F.col("status").isin(*rec.QUARANTINE_STATUSES)).select(
        *rec.RECORD_KEY, "timestamp", "status", "value"
    )
    queries = [
        start_append(echo, o.out("echo"), o.checkpoint("echo"), available_now),
        start_append(bad, o.out("quarantine"), o.checkpoint("quarantine"), available_now),
    ]
    if available_now:
        drain(*queries)
    return read_output(spark, o.out("echo"), ECHO_SCHEMA)


def quarantine_job(spark: SparkSession, records: DataFrame, work_dir: str, available_now: bool = True) -> DataFrame:
    """Route records to a quarantine (bad payloads) or a usable output, and count statuses."""
    use_rocksdb(spark)
    o = Outputs(work_dir)
    c = rec.classified(records)
    bad = c.where(F.col("status").isin(*rec.QUARANTINE_STATUSES)).select(
        *rec.RECORD_KEY, "timestamp", "status", "value"
    )
    usable = c.where(F.col("counted")).select(*rec.RECORD_KEY, "timestamp", "message")
    counts = c.groupBy("topic", "status").agg(F.count("*").alias("records"))
    queries = [
        start_append(bad, o.out("quarantine"), o.checkpoint("quarantine"), available_now),
        start_append(usable, o.out("usable"), o.checkpoint("usable"), available_now),
        start_batches(counts, o.out("status_counts"), o.checkpoint("status_counts"), "update", available_now),
    ]
    if available_now:
        drain(*queries)
    return read_output(spark, o.out("quarantine"), QUARANTINE_SCHEMA)


def _start_windows(records: DataFrame, o: Outputs, outputs: tuple[str, ...], available_now: bool = True) -> StreamingQuery:
    """Write the word counts (``words``) and/or the length statistics (``stats``) of each window once it closes."""
    words = "words" in outputs
    content, name = (F.col("message"), "message") if words else (message_length(F.col("message")), "message_length")

    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch is computed anew for each table that reads it, so two tables read a copy.
        messages = closed_messages(written(batch, "closed-windows") if len(outputs) > 1 else batch, name)
        if words:
            window_words(messages).write.mode("overwrite").parquet(f"{o.out('words')}/batch={batch_id}")
        if "stats" in outputs:
            length = message_length(F.col("message")) if words else F.col("message_length")
            windowed_stats_of(messages, ["topic"], length=length).write.mode("overwrite").parquet(f"{o.out('stats')}/batch={batch_id}")

    stream = closed_windows_stream(records, content)
    writer = stream.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", o.checkpoint("-".join(outputs)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def windowed_job(spark: SparkSession, records: DataFrame, work_dir: str, available_now: bool = True) -> DataFrame:
    """Event echo, per-minute word counts and per-minute statistics; returns the statistics."""
    use_rocksdb(spark)
    o = Outputs(work_dir)
    queries = [
        start_append(stamped_echo_stream(records), o.out("echo"), o.checkpoint("echo"), available_now),
        _start_windows(records, o, ("words", "stats"), available_now),
    ]
    if available_now:
        drain(*queries)
    return read_output(spark, o.out("stats"), WINDOWED_STATS_SCHEMA)


def windowed_words_job(spark: SparkSession, records: DataFrame, work_dir: str, available_now: bool = True) -> DataFrame:
    use_rocksdb(spark)
    o = Outputs(work_dir)
    q = _start_windows(records, o, ("words",), available_now)
    if available_now:
        drain(q)
    return read_output(spark, o.out("words"), WINDOWED_WORDS_SCHEMA)


def windowed_stats_job(spark: SparkSession, records: DataFrame, work_dir: str, available_now: bool = True) -> DataFrame:
    use_rocksdb(spark)
    o = Outputs(work_dir)
    q = _start_windows(records, o, ("stats",), available_now)
    if available_now:
        drain(q)
    return read_output(spark, o.out("stats"), WINDOWED_STATS_SCHEMA)


def all_time_job(
    spark: SparkSession, records: DataFrame, work_dir: str, available_now: bool = True, outputs: tuple[str, ...] = ("echo", "words", "stats")
) -> dict[str, DataFrame]:
    """Stamped echo plus continuously updated all-time word counts and statistics."""
    use_rocksdb(spark)
    o = Outputs(work_dir)
    queries = []
    if "echo" in outputs:
        echo = stamped_echo_stream(records).withColumnRenamed("processing_time", "process_time")
        queries.append(start_append(echo, o.out("echo"), o.checkpoint("echo"), available_now))
    if "words" in outputs:
        queries.append(start_batches(all_time_words_stream(records), o.out("words"), o.checkpoint("words"), "update", available_now))
    if "stats" in outputs:
        queries.append(start_batches(all_time_stats_stream(records), o.out("stats"), o.checkpoint("stats"), "update", available_now))
    if available_now:
        drain(*queries)
    return {
        "echo": read_output(spark, o.out("echo"), STAMPED_ECHO_SCHEMA),
        "words": latest_per_key(spark, o.out("words"), WORD_COUNT_SCHEMA, ["topic", "word"]),
        "stats": latest_per_key(spark, o.out("stats"), STATS_SCHEMA, ["topic"]),
    }


TOP_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("word", T.StringType()),
        T.StructField("word_count", T.LongType()),
    ]
)
APPROX_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("word", T.StringType()),
        T.StructField("est_count", T.LongType()),
    ]
)


def top_words_complete_job(
    spark: SparkSession, records: DataFrame, work_dir: str, k: int = 10, available_now: bool = True
) -> DataFrame:
    """The full current top-k ranking per topic, recomputed on every trigger.

    Clean-token counts with each word's first appearance are kept as streaming state
    (complete mode re-emits all of it on each trigger); each trigger ranks that table and
    writes the whole ranking as the batch's output. The current ranking is the latest batch.
    """
    use_rocksdb(spark)
    o = Outputs(work_dir)
    ok = rec.classified(records).where(F.col("status") == "ok")
    words = ok.select("topic", "partition", "offset", F.posexplode(clean_tokens(F.col("message"))).alias("pos", "word"))
    counts = words.groupBy("topic", "word").agg(
        F.count("*").alias("word_count"),
        F.min(arrival_position(F.col("offset"), F.col("partition"), F.col("pos"))).alias("first_seen"),
    )
    out = o.out("ranking")

    def rank(batch: DataFrame, batch_id: int) -> None:
        order = Window.partitionBy("topic").orderBy(F.col("word_count").desc(), F.col("first_seen").asc())
        ranked = batch.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
        ranked.select(*TOP_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    q = counts.writeStream.outputMode("complete").foreachBatch(rank).option("checkpointLocation", o.checkpoint("ranking"))
    q = (q.trigger(availableNow=True) if available_now else q).start()
    if available_now:
        drain(q)
    batches = read_output(spark, out, T.StructType([*TOP_SCHEMA.fields, T.StructField("batch", T.LongType())]))
    last = batches.agg(F.max("batch")).collect()[0][0]
    return batches.where(F.col("batch") == last).select(*TOP_SCHEMA.fieldNames())


def approx_top_words_job(
    spark: SparkSession, records: DataFrame, work_dir: str, support: float = 0.01,
    delay: str = WATERMARK_DELAY, size: str = WINDOW_SIZE, available_now: bool = True,
) -> DataFrame:
    """Heavy-hitter clean words per topic and closed window, emitted once.

    The state holds one sketch of fixed size per topic and open window, whatever the vocabulary.
    """
    use_rocksdb(spark)
    o = Outputs(work_dir)
    ok = with_payload_status(windowed_records(records, delay, size)).where(F.col("status") == "ok")
    words = ok.select("topic", "window", F.explode(clean_tokens(F.col("message"))).alias("word"))
    heavy = frequent_words(words, ["topic", "window"], support).select(
        "topic", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "word", "est_count"
    )
    q = start_append(heavy, o.out("heavy"), o.checkpoint("heavy"), available_now)
    if available_now:
        drain(q)
    return read_output(spark, o.out("heavy"), APPROX_SCHEMA)


def late_data_job(
    spark: SparkSession, records: DataFrame, arrivals: DataFrame, work_dir: str, delay: str = WATERMARK_DELAY, size: str = WINDOW_SIZE
) -> dict[str, DataFrame]:
    """Windowed statistics over an arrival schedule, and the messages dropped from them as late.

    ``records`` is a stream that delivers the schedule one file per trigger, in one run;
    ``arrivals`` is the same log as a table, with the number of the micro-batch that brings each
    record in ``batch``. A micro-batch's late rows are those whose window ended by the watermark
    that the batch before it worked under, which rests on the newest timestamp up to two batches back.

    Triggers only append the windows that they close. Those are summarised together at the end, as a
    schedule has many small triggers and a job of their own would cost each more than its rows do.
    """
    use_rocksdb(spark)
    o = Outputs(work_dir)
    closed = closed_windows_stream(records, message_length(F.col("message")), delay, size)
    drain(start_append(closed, o.out("closed"), o.checkpoint("closed")))
    messages = closed_messages(read_output(spark, o.out("closed"), closed.schema), "message_length")
    windowed_stats_of(messages, ["topic"], length=F.col("message_length")).write.parquet(o.out("stats"))
    timed = arrivals.where(F.col("timestamp").isNotNull())
    # One row per micro-batch.
    earlier = Window.orderBy("batch").rangeBetween(Window.unboundedPreceding, -2)
    watermarks = timed.groupBy("batch").agg(F.max("timestamp").alias("_newest")).select(
        "batch", (F.max("_newest").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("watermark")
    )
    # A copy that comes late of a record that came in time is no loss.
    typed = with_payload_status(timed.select(*rec.RECORD_COLUMNS, "batch")).where(F.col("status").isin(*rec.OBJECT_STATUSES))
    first = typed.groupBy(*rec.RECORD_KEY, "timestamp").agg(F.min("batch").alias("batch"))
    late = with_window(first, "timestamp", size).join(watermarks, "batch").where(F.col("window_end") <= F.col("watermark"))
    return {"stats": read_output(spark, o.out("stats"), WINDOWED_STATS_SCHEMA), "late": late}


def late_messages(late: DataFrame, stats: DataFrame) -> DataFrame:
    """Each late message with the watermark that dropped it and the values its window was given."""
    return late.join(stats, ["topic", "window_start", "window_end"], "left").select(
        *rec.RECORD_KEY, "timestamp", "window_start", "window_end", "watermark",
        "message_count", "avg_length", "min_length", "max_length",
    )
