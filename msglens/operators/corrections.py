"""Correct published per-minute results that lost their late messages.

A watermarked job emits each window once; what arrives for it later is lost. The log still has
those messages, so their windows can be counted again in full and put in place of the published
ones. Published tables are split by day, and only days with a corrected window are written anew,
so other days, and other windows of the same day, stay as they are. Correcting twice changes
nothing, and neither does a run that was broken off and started again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglens.functions.payload import with_payload_status
from msglens.functions.text import message_length
from msglens.operators.lateness import late_records
from msglens.operators.placing import placed_for_words
from msglens.operators.records import RECORD_COLUMNS, RECORD_KEY, distinct_records, typed_of
from msglens.operators.stats import windowed_stats_of
from msglens.operators.words import WINDOW, window_words, with_window
from msglens.session import written


def timed_messages(records: DataFrame) -> DataFrame:
    """Every typed message with a time, its window, and whether it came too ``late`` for it."""
    late = late_records(records).select(*RECORD_KEY, F.lit(True).alias("late"))
    typed = typed_of(with_payload_status(records.select(*RECORD_COLUMNS))).where("event_time IS NOT NULL")
    timed = distinct_records(typed, ["event_time", "message"]).join(late, RECORD_KEY, "left")
    return with_window(timed, "event_time").select(*WINDOW, "message", F.coalesce("late", F.lit(False)).alias("late"))


def publish(messages: DataFrame, stats_path: str, words_path: str) -> None:
    """Write both tables as a watermarked job emits them: without the late messages."""
    on_time = messages.where("NOT late")
    for table, path in ((windowed_stats_of(on_time, ["topic"]), stats_path), (words_by_window(on_time), words_path)):
        table.withColumn("day", _day()).write.partitionBy("day").parquet(path)


def words_by_window(messages: DataFrame) -> DataFrame:
    """Word counts of each window, whose messages are brought together whole: far less than their words."""
    return window_words(placed_for_words(messages, messages, *WINDOW))


def corrections(messages: DataFrame) -> DataFrame:
    """Published and complete statistics of each window that lost late messages."""
    length, on_time = message_length(F.col("message")), ~F.col("late")
    return messages.groupBy(*WINDOW).agg(
        F.count_if("late").alias("late_count"),
        F.count_if(on_time).alias("published_count"),
        F.avg(F.when(on_time, length)).alias("published_avg_length"),
        F.count("*").alias("message_count"),
        F.avg(length).alias("avg_length"),
        F.min(length).cast("long").alias("min_length"),
        F.max(length).cast("long").alias("max_length"),
    ).where("late_count > 0")


def correct(messages: DataFrame, stats_path: str, words_path: str) -> DataFrame:
    """Put the complete results of all windows with late messages into both published tables.

    Returns :func:`corrections`.
    """
    report = written(corrections(messages), "corrections")
    stats = report.drop("late_count", "published_count", "published_avg_length")
    wrong = report.select(*WINDOW)
    _replace(stats_path, stats, wrong)
    _replace(words_path, words_by_window(messages.join(wrong, WINDOW, "left_semi")), wrong)
    return report


def _day() -> Column:
    return F.to_date("window_start")


def _replace(path: str, rows: DataFrame, windows: DataFrame) -> None:
    """Replace all rows of ``windows`` in the table at ``path`` by ``rows``."""
    published = rows.sparkSession.read.parquet(path)
    days = windows.select(_day().alias("day")).distinct()
    kept = published.join(days, "day", "left_semi").join(windows, WINDOW, "left_anti")
    # In dynamic mode Spark writes the new days beside the table, and puts them in place of the old ones
    # when all are written. So the table can be read meanwhile.
    new = kept.unionByName(rows.withColumn("day", _day()))
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
