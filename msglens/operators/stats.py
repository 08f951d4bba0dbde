"""Message length statistics: all-time, per window and the timed consumer's summary.

All statistics are constant-size aggregate buffers (sum, count, min, max), aggregated partially
on every task before one shuffle on the group key, so a topic holding a third of the log
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msglens.functions.text import clean_tokens, message_length, one_decimal, truncating_mean
from msglens.operators.records import classified, typed_lengths
from msglens.operators.words import WINDOW_SIZE, arrival_position, with_window

TOP_WORDS_TYPE = T.ArrayType(
    T.StructType(
        [T.StructField("word", T.StringType()), T.StructField("word_count", T.LongType())]
    )
)


def _length_aggregates(n: Column, int_avg: bool, min_max_type: str):
    avg = (
        truncating_mean(F.sum(n), F.count(n)) if int_avg else F.avg(n).cast("double")
    ).alias("avg_length")
    return [
        avg,
        F.min(n).cast(min_max_type).alias("min_length"),
        F.max(n).cast(min_max_type).alias("max_length"),
    ]


def message_stats(records: DataFrame, int_avg: bool = False) -> DataFrame:
    """All-time length statistics per topic over the typed message table.

    ``total_messages`` counts every typed record, NULL messages included; the length figures
    are over non-null messages. ``int_avg`` gives the truncating integer mean.
    """
    return typed_lengths(records).groupBy("topic").agg(
        *_length_aggregates(F.col("message_length"), int_avg, "int"), F.count("*").alias("total_messages")
    ).select("topic", "avg_length", "min_length", "max_length", "total_messages")


def windowed_message_stats(
    records: DataFrame, int_avg: bool = False, size: str = WINDOW_SIZE
) -> DataFrame:
    """Count and length statistics per topic and tumbling event-time window."""
    typed = with_window(typed_lengths(records).where(F.col("event_time").isNotNull()), "event_time", size)
    return _windowed_stats(typed, ["topic"], F.col("message_length"), int_avg)


def windowed_stats_of(windowed: DataFrame, group: list[str], int_avg: bool = False, length: Column | None = None) -> DataFrame:
    """Aggregate rows already carrying ``window_start``/``window_end`` and ``message``, or the ``length`` given for it."""
    return _windowed_stats(windowed, group, message_length(F.col("message")) if length is None else length, int_avg)


def _windowed_stats(windowed: DataFrame, group: list[str], length: Column, int_avg: bool) -> DataFrame:
    aggs = _length_aggregates(length, int_avg, "long")
    return windowed.groupBy(*group, "window_start", "window_end").agg(
        F.count("*").alias("message_count"), *aggs
    ).select(*group, "window_start", "window_end", "message_count", "avg_length", "min_length", "max_length")


def word_totals(counted: DataFrame, group: list[str]) -> DataFrame:
    """Word counts and length figures of ``counted`` rows (status ok or non_string) by ``group``.

    ``counted`` holds ``(*group, partition, offset, message)``, ``message`` NULL where it is not a
    string. Every row gives its tokens and a NULL before them that stands for the message, so one
    pass and one aggregate yield both the word counts and the length statistics.
    """
    tokens = F.coalesce(clean_tokens(F.col("message")), F.array().cast("array<string>"))
    # Length and place are worked out once per message here, not once per word behind the explode.
    messages = counted.select(
        *group, message_length(F.col("message")).alias("_length"), arrival_position(F.col("offset"), F.col("partition"), F.lit(0)).alias("_start"),
        F.concat(F.array(F.lit(None).cast("string")), tokens).alias("_tokens"),
    )
    rows = messages.select(*group, "_length", "_start", F.posexplode("_tokens").alias("pos", "word"))
    length = F.when(F.col("word").isNull(), F.col("_length"))
    return rows.groupBy(*group, "word").agg(
        F.count("*").alias("word_count"),
        F.min((F.col("_start") + F.col("pos")).cast("decimal(38,0)")).alias("first_seen"),
        F.sum(length).alias("_sum"),
        F.count(length).alias("_lengths"),
        F.min(length).alias("_min"),
        F.max(length).alias("_max"),
    )


def merged_totals(totals: DataFrame, group: list[str]) -> DataFrame:
    """:func:`word_totals` of parts put together by ``group``."""
    return totals.groupBy(*group, "word").agg(
        *[F.sum(c).alias(c) for c in ("word_count", "_sum", "_lengths")], *[F.min(c).alias(c) for c in ("first_seen", "_min")], F.max("_max").alias("_max")
    )


def summaries_of(totals: DataFrame, group: list[str], k: int = 10) -> DataFrame:
    """The timed consumer's summary by ``group`` from its :func:`word_totals`."""
    is_word = F.col("word").isNotNull()
    order = Window.partitionBy(*group).orderBy(is_word, F.col("word_count").desc(), F.col("first_seen"))
    best = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    ranked = F.sort_array(F.collect_list(F.when(is_word, F.struct("rank", "word", "word_count"))))
    return best.groupBy(*group).agg(
        F.max(F.when(~is_word, F.col("word_count"))).alias("total_messages"),
        F.transform(
            ranked, lambda e: F.struct(e["word"].alias("word"), e["word_count"].alias("word_count"))
        ).cast(TOP_WORDS_TYPE).alias("top_words"),
        one_decimal(F.max(F.when(~is_word & (F.col("_lengths") > 0), F.col("_sum") / F.col("_lengths")))).alias("avg_length"),
        F.max("_min").cast("int").alias("min_length"),
        F.max("_max").cast("int").alias("max_length"),
    )


def summaries(counted: DataFrame, group: list[str], k: int = 10) -> DataFrame:
    """The timed consumer's summary over ``counted`` rows, as :func:`word_totals` takes them."""
    return summaries_of(word_totals(counted, group), group, k)


def run_summary(records: DataFrame, k: int = 10) -> DataFrame:
    """Per topic over the whole log: total, top k words and one-decimal length statistics."""
    return summaries(classified(records).where(F.col("counted")), ["topic"], k)
