"""Send again what never reached the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msglens.operators.delivery import lost_requests
from msglens.sources.log import FileLog
from msglens.sources.tables import SEND_LOG, table_path
from msglens.streaming.runner import read_output

LOST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("message", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)


def redeliver_lost(log: FileLog, validated: DataFrame, send_log: DataFrame) -> DataFrame:
    """Append each lost request's message to ``log`` and note the new attempt in the send log.

    Returns ``request_id, attempt, partition, offset, message`` of what this run sent. The lost
    requests are written down before anything is sent, and the new attempts last: a run that is
    broken off in between is completed by the next one, with the same records.
    """
    spark, sent_path = log.spark, table_path(log.folder, "send_log")
    own = read_output(spark, sent_path, T.StructType([*SEND_LOG.fields, T.StructField("batch", T.LongType())]))
    done = own.agg(F.max("batch")).first()[0]
    batch = 0 if done is None else done + 1
    path = f"{log.folder}/lost/batch={batch}"
    if read_output(spark, path, LOST).isEmpty():
        sends = send_log.select(*SEND_LOG.fieldNames()).union(own.select(*SEND_LOG.fieldNames()))
        lost = lost_requests(validated, sends, log.records())
        lost.select(*LOST.fieldNames()).write.mode("overwrite").parquet(path)
    lost = read_output(spark, path, LOST)
    log.append(lost, batch)
    sent = log.appended(batch).join(lost.select("request_id", "attempt", "message"), "request_id")
    attempts = sent.select("request_id", "attempt", F.col("timestamp").alias("sent_at"), "topic", "partition", "offset", F.lit(None).cast("string").alias("error"))
    attempts.write.mode("overwrite").parquet(f"{sent_path}/batch={batch}")
    return sent.select("request_id", "attempt", "partition", "offset", "message")
