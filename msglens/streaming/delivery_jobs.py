"""Delivery audit as sends arrive: which accepted requests reached the log, which were lost.

The send log is read as a stream. A streaming aggregate keeps, per request, its attempts,
successes and the landing place of the latest successful attempt (state in RocksDB). Each
micro-batch merges the requests it changed into an audit table: the accepted message (from
the validated requests) is compared with the log record at the landing place. Requests that
were delivered but whose record was not in the log yet are checked again on later batches,
so a record that arrives after its send is still matched. Version ``n`` of the audit table is
built from version ``n - 1`` and batch ``n`` only, so a retried batch rewrites the same
version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msglens.operators import delivery
from msglens.operators.records import classified
from msglens.streaming.log_jobs import Outputs
from msglens.streaming.runner import drain, read_output, use_rocksdb

SUMMARY = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("_successes", T.LongType()),
        T.StructField("_landing", T.DecimalType(38, 0)),
        T.StructField("_topic", T.StringType()),
    ]
)
AUDIT = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("record_matches", T.BooleanType()),
    ]
)
KEPT = T.StructType([*AUDIT.fields, *[f for f in SUMMARY.fields if f.name.startswith("_")]])


def delivery_audit_job(
    spark: SparkSession, validated: DataFrame, sends: DataFrame, records: DataFrame, work_dir: str,
    available_now: bool = True,
) -> DataFrame:
    """Track deliveries as send attempts stream in; returns the current audit table.

    ``validated`` is the output of :func:`msglens.operators.ingest.validate_requests`;
    ``records`` is the log as a table, read again on every batch so new records are seen.
    Accepted requests with no attempt yet appear as ``unsent``.
    """
    use_rocksdb(spark)
    o = Outputs(work_dir)
    table = o.out("audit")
    accepted = validated.where(F.col("accepted")).select("request_id", F.col("message").alias("_sent"))
    summaries = delivery.attempt_summary(sends)

    def versions(session):
        return read_output(session, table, T.StructType([*KEPT.fields, T.StructField("version", T.LongType())]))

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        previous = versions(session).where(F.col("version") == batch_id - 1).drop("version")
        recheck = previous.where((F.col("status") == "delivered") & ~F.coalesce(F.col("record_matches"), F.lit(False)))
        changed = batch.select(*SUMMARY.fieldNames()).unionByName(
            recheck.join(batch.select("request_id"), "request_id", "left_anti").select(*SUMMARY.fieldNames())
        )
        log = classified(records).where(F.col("status") == "ok").select(
            F.col("topic").alias("_topic"), "partition", "offset", F.col("message").alias("_logged")
        )
        audited = delivery.audit_rows(accepted, changed, log).select(*KEPT.fieldNames())
        merged = previous.join(audited.select("request_id"), "request_id", "left_anti").unionByName(audited)
        merged.withColumn("version", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{table}/version={batch_id}"
        )

    q = summaries.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", o.checkpoint("audit"))
    q = (q.trigger(availableNow=True) if available_now else q).start()
    if available_now:
        drain(q)
    all_versions = versions(spark)
    last = all_versions.agg(F.max("version")).collect()[0][0]
    current = all_versions.where(F.col("version") == last).select(*AUDIT.fieldNames())
    unsent = accepted.join(current.select("request_id"), "request_id", "left_anti").select(
        "request_id", F.lit(0).alias("attempts"), F.lit("unsent").alias("status"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("boolean").alias("record_matches"),
    )
    return current.unionByName(unsent)
