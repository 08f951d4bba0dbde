"""Consumer-group positions over the commit log, lag and incremental reads.

Offsets of one partition are cut into fixed-width offset buckets, which turns "records at or
after a group's position" into an equi-join on ``(topic, partition, bucket)`` for the
position's own bucket plus a range-frame sum over the small per-bucket totals for the later
buckets, so that no task ever holds a whole partition of the log and no record is paired
with every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msglens.functions.ordering import pack_pair, unpack_major, unpack_minor
from msglens.operators.records import distinct_records
from msglens.session import written

PARTITION_KEY = ["group_id", "topic", "partition"]
OFFSET_BUCKET = 1 << 16


def latest_commits(commits: DataFrame) -> DataFrame:
    """The current position of every group on every partition: the last commit wins.

    Last means greatest ``committed_at``, ties to the greater offset; a rewind that is the
    last commit stands. Identical repeated commit rows count once.
    """
    c = commits.dropDuplicates() if commits.isStreaming else commits.distinct()
    last = F.max(pack_pair(F.unix_micros(F.col("committed_at")), F.col("committed_offset")))
    agg = c.groupBy(*PARTITION_KEY).agg(F.count("*").alias("commits"), last.alias("_last"))
    return agg.select(
        *PARTITION_KEY,
        unpack_minor(F.col("_last")).alias("committed_offset"),
        F.timestamp_micros(unpack_major(F.col("_last"))).alias("committed_at"),
        "commits",
    )


def consumer_lag(commits: DataFrame, records: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Per group and partition: log end, records at or after the position, oldest unread time."""
    latest = latest_commits(commits)
    log = distinct_records(records, ["timestamp"]).withColumn(
        "_bucket", F.floor(F.col("offset") / F.lit(bucket)).cast("long")
    )
    buckets = log.groupBy("topic", "partition", "_bucket").agg(
        F.count("*").alias("_n"), F.min("timestamp").alias("_oldest"), F.max("offset").alias("_last")
    )
    ends = buckets.groupBy("topic", "partition").agg((F.max("_last") + 1).alias("log_end_offset"))
    pos = latest.withColumn("_bucket", F.floor(F.col("committed_offset") / F.lit(bucket)).cast("long"))

    # Records in the position's own bucket, compared one by one.
    same = (
        pos.select(*PARTITION_KEY, "committed_offset", "_bucket")
        .join(log, ["topic", "partition", "_bucket"])
        .where(F.col("offset") >= F.col("committed_offset"))
        .groupBy(*PARTITION_KEY)
        .agg(F.count("*").alias("_n_same"), F.min("timestamp").alias("_old_same"))
    )
    # Whole buckets above the position's bucket: the positions ride along as marker rows in
    # the per-partition bucket table, and a range frame sums every later bucket. The window
    # holds one partition's buckets (its offset span over the bucket width), never its records.
    markers = pos.select(
        *PARTITION_KEY, "_bucket", F.lit(0).cast("long").alias("_n"),
        F.lit(None).cast("timestamp").alias("_oldest"), F.lit(True).alias("_marker"),
    )
    totals = buckets.select(
        F.lit(None).cast("string").alias("group_id"), "topic", "partition", "_bucket", "_n", "_oldest",
        F.lit(False).alias("_marker"),
    )
    later = Window.partitionBy("topic", "partition").orderBy("_bucket").rangeBetween(1, Window.unboundedFollowing)
    above = (
        markers.unionByName(totals)
        .select(
            *PARTITION_KEY, "_marker",
            F.sum("_n").over(later).alias("_n_above"), F.min("_oldest").over(later).alias("_old_above"),
        )
        .where(F.col("_marker"))
        .drop("_marker")
    )
    return (
        latest.join(ends, ["topic", "partition"], "left")
        .join(same, PARTITION_KEY, "left")
        .join(above, PARTITION_KEY, "left")
        .select(
            *PARTITION_KEY,
            "committed_offset",
            "log_end_offset",
            (F.coalesce(F.col("_n_same"), F.lit(0)) + F.coalesce(F.col("_n_above"), F.lit(0)))
            .cast("long")
            .alias("lag_records"),
            F.least(F.col("_old_same"), F.col("_old_above")).alias("oldest_unread"),
        )
    )


def resume_group_read(commits: DataFrame, records: DataFrame, group_id: str, columns: tuple[str, ...] = ("timestamp", "value")) -> DataFrame:
    """The records ``group_id`` has not read yet, in the topics it has committed to.

    Each partition resumes at the group's committed position, or at its earliest record when
    the group never committed it. ``columns`` of the records come with their addresses.
    """
    # Written first, so that Spark knows how small it is and need not shuffle the log by topic.
    positions = written(latest_commits(commits).where(F.col("group_id") == group_id).select("topic", "partition", "committed_offset"), "group-positions")
    log = distinct_records(records, columns).join(positions.select("topic").distinct(), "topic", "left_semi")
    return (
        log.join(positions, ["topic", "partition"], "left")
        .where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
        .select("topic", "partition", "offset", *columns)
    )


def next_positions(read: DataFrame, group_id: str) -> DataFrame:
    """Commit rows that move ``group_id`` past everything in ``read``."""
    return commit_rows(read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")), group_id)


def commit_rows(positions: DataFrame, group_id: str) -> DataFrame:
    """``positions`` (``topic``, ``partition``, ``committed_offset``) in the columns of the commit log."""
    return positions.select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "partition",
        "committed_offset",
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"),
    )
