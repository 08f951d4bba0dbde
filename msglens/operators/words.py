"""Tokens, word counts and top-k words.

Word counts are a ``groupBy(...).count()``: Spark aggregates partially before the shuffle, so a
very frequent word (``the``) is pre-summed on every task and never lands on one task whole.
Top-k per group uses ``row_number() <= k``, which Spark plans with a window group limit that
keeps only k rows per group on each task before the shuffle.

Ties in a ranking go to the word seen first in arrival order: ascending offset, then
partition, then token position. That position is packed into one decimal so the aggregate
stays a hash aggregate (a ``min`` over a struct would force a sort aggregate).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msglens.functions.payload import with_payload_status
from msglens.functions.text import clean_tokens, message_length, space_tokens, words_in_message
from msglens.operators.records import RECORD_COLUMNS, RECORD_KEY, classified, distinct_records, typed_messages
from msglens.session import written

WINDOW_SIZE = "1 minute"
WINDOW = ["topic", "window_start", "window_end"]


def arrival_position(offset: Column, partition: Column, pos: Column) -> Column:
    """Pack (offset, partition, token position) into one decimal that sorts in that order.

    Exact for partitions below 10**6 and positions below 10**9.
    """
    return (
        offset.cast("decimal(38,0)") * F.lit(10**15).cast("decimal(38,0)")
        + partition.cast("decimal(38,0)") * F.lit(10**9).cast("decimal(38,0)")
        + pos.cast("decimal(38,0)")
    ).cast("decimal(38,0)")


def ok_messages(records: DataFrame) -> DataFrame:
    """Distinct records whose payload carries a string message."""
    return classified(records).where(F.col("status") == "ok")


def message_tokens(records: DataFrame) -> DataFrame:
    """Both tokenizations of every string message."""
    return ok_messages(records).select(
        *RECORD_KEY,
        space_tokens(F.col("message")).alias("space_tokens"),
        clean_tokens(F.col("message")).alias("clean_tokens"),
    )


def message_metrics(records: DataFrame) -> DataFrame:
    """Per string message: code-point length and white-space word count.

    Copies collapse after the parse, so only the two numbers are shuffled.
    """
    ok = with_payload_status(records.select(*RECORD_COLUMNS)).where(F.col("status") == "ok")
    return distinct_records(ok, [
        message_length(F.col("message")).cast("int").alias("message_length"),
        words_in_message(F.col("message")).alias("words_in_message"),
    ])


def explode_space_words(typed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per space token of each non-null message, with its 0-based position."""
    return typed.where(F.col("message").isNotNull()).select(
        *keep, F.posexplode(space_tokens(F.col("message"))).alias("pos", "word")
    )


def explode_words(records: DataFrame) -> DataFrame:
    return explode_space_words(typed_messages(records), RECORD_KEY).select(
        *RECORD_KEY, F.col("pos").cast("int").alias("pos"), "word"
    )


def word_count(records: DataFrame) -> DataFrame:
    """All-time space-token counts per topic over the typed message table."""
    words = explode_space_words(typed_messages(records), ["topic"])
    return words.groupBy("topic", "word").agg(F.count("*").alias("word_count"))


def clean_words(records: DataFrame, keep: list[str]) -> DataFrame:
    """One row per clean token of each string message, with its position."""
    return ok_messages(records).select(
        *keep, F.posexplode(clean_tokens(F.col("message"))).alias("pos", "word")
    )


def clean_word_count(records: DataFrame) -> DataFrame:
    words = clean_words(records, ["topic"])
    return words.groupBy("topic", "word").agg(F.count("*").alias("word_count"))


def with_window(df: DataFrame, time_col: str, size: str = WINDOW_SIZE) -> DataFrame:
    """Assign each row to its epoch-aligned tumbling window ``[start, start + size)``."""
    w = F.window(F.col(time_col), size)
    return df.withColumn("window_start", w.start).withColumn("window_end", w.end)


def windowed_word_count(records: DataFrame, size: str = WINDOW_SIZE) -> DataFrame:
    """Space-token counts per topic and tumbling event-time window; late rows count in their own window."""
    return space_counts_by_window(typed_messages(records), ["topic"], size)


def space_counts_by_window(messages: DataFrame, group: list[str], size: str = WINDOW_SIZE) -> DataFrame:
    """Space-token counts per group and tumbling window over ``(event_time, message)`` rows."""
    timed = messages.where(F.col("event_time").isNotNull())
    words = explode_space_words(timed, [*group, "event_time"])
    return (
        with_window(words, "event_time", size)
        .groupBy(*group, "window_start", "window_end", "word")
        .agg(F.count("*").alias("word_count"))
    )


def window_words(messages: DataFrame) -> DataFrame:
    """Space-token counts per topic and window of ``messages`` that carry their window."""
    return explode_space_words(messages, WINDOW).groupBy(*WINDOW, "word").agg(F.count("*").alias("word_count"))


def clean_counts(messages: DataFrame, group: list[str]) -> DataFrame:
    """Clean-token counts per group over ``message`` rows; NULL messages give no words."""
    words = messages.where(F.col("message").isNotNull()).select(
        *group, F.explode(clean_tokens(F.col("message"))).alias("word")
    )
    return words.groupBy(*group, "word").agg(F.count("*").alias("word_count"))


def rank_words(counts: DataFrame, group: list[str], k: int) -> DataFrame:
    """Keep the k most frequent words per group, ties to the word seen first."""
    order = Window.partitionBy(*group).orderBy(F.col("word_count").desc(), F.col("first_seen").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .drop("first_seen")
    )


def counted_with_first_seen(words: DataFrame, group: list[str]) -> DataFrame:
    first = arrival_position(F.col("offset"), F.col("partition"), F.col("pos"))
    return words.groupBy(*group, "word").agg(
        F.count("*").alias("word_count"), F.min(first).alias("first_seen")
    )


def top_words(records: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent clean words per topic, ties to the word seen first."""
    words = clean_words(records, ["topic", "partition", "offset"])
    ranked = rank_words(counted_with_first_seen(words, ["topic"]), ["topic"], k)
    return ranked.select("topic", "rank", "word", "word_count")


def windowed_top_words(records: DataFrame, k: int = 5, size: str = WINDOW_SIZE) -> DataFrame:
    """The k most frequent clean words of each topic and tumbling window.

    A window's messages are brought together whole, which is far less than their words, and all
    further steps find its rows in one place. Copies of a record lie in the same window.
    """
    parsed = with_payload_status(records.select(*RECORD_COLUMNS)).where((F.col("status") == "ok") & F.col("timestamp").isNotNull())
    group = ["topic", "window_start", "window_end"]
    ok = with_window(parsed, "timestamp", size).select(*group, "partition", "offset", "message").repartition(*group).distinct()
    words = ok.select(*group, "partition", "offset", F.posexplode(clean_tokens(F.col("message"))).alias("pos", "word"))
    counts = counted_with_first_seen(words, group)
    ranked = rank_words(counts, ["topic", "window_start", "window_end"], k)
    return ranked.select("topic", "window_start", "window_end", "rank", "word", "word_count")


def frequent_words(words: DataFrame, group: list[str], support: float) -> DataFrame:
    """Words that hold at least ``support`` of their group's ``word`` rows, from one sketch per group.

    Tasks count in sketches of a fixed size, which are then merged, so neither memory nor shuffle
    grows with the vocabulary. ``est_count`` is never too low, and too high by less than half of
    ``support`` of the group's rows. Hence no frequent word is missed, and every word returned
    holds more than half of ``support``.
    """
    # A sketch with n places is off by at most 3.5 / n of its rows, and tracks three quarters of n words.
    places = 1 << math.ceil(math.log2(7 / support))
    most = min(math.ceil(2 / support), places * 3 // 4)
    sketched = words.groupBy(*group).agg(
        F.expr(f"approx_top_k(word, {most}, {places * 3 // 4})").alias("_found"), F.count("*").alias("_n")
    )
    return sketched.select(*group, "_n", F.inline("_found").alias("word", "est_count")).where(
        F.col("est_count") >= F.lit(support) * F.col("_n")
    ).drop("_n")


def heavy_hitters(records: DataFrame, support: float = 0.001) -> DataFrame:
    """Clean words that hold at least ``support`` of a topic's tokens; see :func:`frequent_words`."""
    return frequent_words(clean_words(records, ["topic"]), ["topic"], support)


def vocabulary_size(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct clean words per topic and UTC hour (HyperLogLog++)."""
    ok = ok_messages(records).where(F.col("timestamp").isNotNull())
    words = ok.select(
        "topic",
        F.window(F.col("timestamp"), "1 hour").start.alias("hour_start"),
        F.explode(clean_tokens(F.col("message"))).alias("word"),
    )
    return words.groupBy("topic", "hour_start").agg(
        F.approx_count_distinct("word", rsd).alias("distinct_words")
    )


def trending_words(records: DataFrame, k: int = 10) -> DataFrame:
    """Per topic and hour, the words whose share of all words rose most since the hour before.

    Each count is also handed to the next hour, so one aggregation brings both hours together.
    Within an hour all shares have the same two totals, so rises are compared as whole numbers.
    """
    ok = ok_messages(records).where("timestamp IS NOT NULL").select(
        "topic", "partition", "offset", F.date_trunc("hour", "timestamp").alias("hour_start"), F.posexplode(clean_tokens(F.col("message"))).alias("pos", "word")
    )
    # Read four times below; the log is parsed and split into words for it once.
    now = written(counted_with_first_seen(ok, ["topic", "hour_start"]), "hourly-words").withColumn("previous", F.lit(0).cast("long"))
    then = now.select(
        "topic", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), "word", F.lit(0).cast("long").alias("word_count"),
        F.lit(None).alias("first_seen"), F.col("word_count").alias("previous"),
    )
    both = now.select(*then.columns).union(then).groupBy("topic", "hour_start", "word").agg(
        F.sum("word_count").alias("n"), F.min("first_seen").alias("first_seen"), F.sum("previous").alias("p")
    )
    totals = both.groupBy("topic", "hour_start").agg(F.sum("n").alias("all_n"), F.sum("p").alias("all_p")).where("all_n > 0 AND all_p > 0")

    def whole(column: str) -> Column:
        return F.col(column).cast("decimal(19,0)")

    rise = whole("n") * whole("all_p") - whole("p") * whole("all_n")
    risen = both.join(totals, ["topic", "hour_start"]).withColumn("rise", rise).where("rise > 0")
    order = Window.partitionBy("topic", "hour_start").orderBy(F.desc("rise"), "first_seen")
    return risen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "topic", "hour_start", "rank", "word", (F.col("n") / F.col("all_n")).alias("share"), (F.col("p") / F.col("all_p")).alias("previous_share")
    )
