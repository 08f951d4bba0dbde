"""The producer as a streaming job: validate request bodies as files arrive and publish.

Request files are read with the declared ``requests`` schema. Each micro-batch writes the
validation rows and the rejections with their raw body, and appends the accepted messages to the
log, each to a ``batch=<id>`` folder that a retry overwrites. A streaming de-duplication on
``request_id`` (state in the checkpoint) publishes each request once, also when it is repeated in
the input or the job restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from msglens.operators import ingest
from msglens.sources.log import FileLog
from msglens.streaming.log_jobs import Outputs
from msglens.streaming.runner import drain, read_output, use_rocksdb

VALIDATED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ]
)
REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def produce_job(spark: SparkSession, requests: DataFrame, log: FileLog, available_now: bool = True) -> dict[str, DataFrame]:
    """Validate every request once, append accepted messages to ``log``, keep rejections with reasons.

    The job's outputs and checkpoint lie in the log's folder.
    """
    use_rocksdb(spark)
    o = Outputs(log.folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.select(*VALIDATED_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
                f"{o.out('validated')}/batch={batch_id}"
            )
            ingest.rejections(batch).write.mode("overwrite").parquet(f"{o.out('rejected')}/batch={batch_id}")
            log.append(batch, batch_id)
        finally:
            batch.unpersist()

    q = ingest.validate_requests(requests).writeStream.foreachBatch(write).option("checkpointLocation", o.checkpoint("produce"))
    q = (q.trigger(availableNow=True) if available_now else q).start()
    if available_now:
        drain(q)
    return {
        "validated": read_output(spark, o.out("validated"), VALIDATED_SCHEMA),
        "published": log.records().where("request_id IS NOT NULL"),
        "rejected": read_output(spark, o.out("rejected"), REJECTED_SCHEMA),
    }
