"""Starting, draining and reading back the library's streaming queries.

Every streaming job writes to a folder it is given (normally under ``spark.checkpoint.dir``)
and keeps one checkpoint per output there. Append outputs use the Parquet file sink, which is
exactly-once with its checkpoint. Outputs that revise earlier rows (update mode) go through
``foreachBatch``: each micro-batch is written to its own ``batch=<id>`` folder, overwritten
when a failed batch is retried, so a retry never adds rows twice; the current table is the
row of the latest batch per key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which spills to disk instead of holding it on the heap.

    A micro-batch saves the changes it made to the state; whole copies follow in the background.
    """
    for key, value in STATE_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_append(
    df: DataFrame, out: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder."""
    writer = df.writeStream.outputMode("append").format("parquet").option("path", out).option(
        "checkpointLocation", checkpoint
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


def start_batches(
    df: DataFrame, out: str, checkpoint: str, mode: str = "update", available_now: bool = True,
    processing_time: str | None = None, name: str | None = None,
) -> StreamingQuery:
    """Write each micro-batch's rows to ``out/batch=<id>``, idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


def drain(*queries: StreamingQuery) -> None:
    """Wait for queries started with an available-now trigger to finish; raise on failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_output(spark: SparkSession, out: str, schema) -> DataFrame:
    """Everything an append output holds; empty with ``schema`` when nothing was written."""
    try:
        return spark.read.schema(schema).parquet(out).select(*schema.fieldNames())
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def latest_per_key(spark: SparkSession, out: str, schema, key: list[str]) -> DataFrame:
    """The current table of an update output: per key, the row from the latest batch."""
    from pyspark.sql import types as T

    with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    rows = read_output(spark, out, with_batch)
    latest = Window.partitionBy(*key).orderBy(F.col("batch").desc())
    return (
        rows.withColumn("_r", F.row_number().over(latest))
        .where(F.col("_r") == 1)
        .select(*[f.name for f in schema.fields])
    )
