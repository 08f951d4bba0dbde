"""Operators over the log's records: de-duplication, payload classification and inspection.

A record is identified by ``(topic, partition, offset)``; rows equal in those columns are
copies of one record, so most operators first reduce the log to distinct records. That is one
hash shuffle on the record address, a key with no hot values, so it spreads evenly whatever
the topic mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglens.functions.payload import (
    PAYLOAD_HELPER_COLUMNS,
    scalar_text,
    utf8_text,
    with_payload_status,
)

RECORD_KEY = ["topic", "partition", "offset"]
QUARANTINE_STATUSES = ("null_value", "bad_utf8", "invalid_json", "not_object")
OBJECT_STATUSES = ("no_message", "non_string", "ok")


RECORD_COLUMNS = [*RECORD_KEY, "timestamp", "value"]


def distinct_records(records: DataFrame, columns=None) -> DataFrame:
    """One row per record address; copies collapse to one.

    Rows equal in ``(topic, partition, offset)`` are identical copies, so a ``distinct`` over
    the record columns is the same as a de-duplication on the address, and it plans as a hash
    aggregate (a first-value de-duplication of binary payloads would need a sort). Hashing
    the rows on the address first keeps the result partitioned by the address, so later
    per-record aggregations (per message and word, say) need no further shuffle; copies are
    rare, so a partial aggregate before that shuffle would not shrink it.
    ``columns`` (names or columns, derived from one row) replaces the payload columns, so a
    job that needs less than the payload shuffles less.
    """
    extra = ["timestamp", "value"] if columns is None else list(columns)
    rows = records.select(*RECORD_KEY, *extra)
    if rows.isStreaming:
        # A stream keeps the addresses it has seen in its state store, so copies that arrive
        # in later micro-batches, or are re-read, are dropped too.
        return rows.dropDuplicates(RECORD_KEY)
    return rows.repartition(*RECORD_KEY).distinct()


def classified(records: DataFrame) -> DataFrame:
    """Distinct records with ``status``, ``message``, ``counted`` and the parse helpers."""
    return with_payload_status(distinct_records(records), "value")


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*PAYLOAD_HELPER_COLUMNS)


def classify_records(records: DataFrame) -> DataFrame:
    """Every distinct record with its payload status and, when ``ok``, its message."""
    return classified(records).select(*RECORD_KEY, "status", "message", "counted")


def typed_messages(records: DataFrame) -> DataFrame:
    """The log as a typed ``message`` table, the source of the windowed and all-time jobs.

    Keeps records whose payload is a JSON object. ``message`` is the string value, the JSON
    text of a number, boolean, list or object, or NULL for a missing key or a JSON null.
    """
    return typed_of(classified(records))


def typed_of(classified_rows: DataFrame, keep=()) -> DataFrame:
    """The typed message rows among classified ones, with the columns ``keep`` passed on."""
    c = classified_rows.where(F.col("status").isin(*OBJECT_STATUSES))
    message = (
        F.when(F.col("status") == "ok", F.col("message"))
        .when(F.col("status") == "non_string", scalar_text(F.col("_text"), F.col("_msg"), F.col("_msg_type")))
    )
    return c.select(
        *RECORD_KEY,
        F.col("timestamp").alias("event_time"),
        message.alias("message"),
        *keep,
    )


def typed_lengths(records: DataFrame) -> DataFrame:
    """``event_time`` and ``message_length`` of every typed message.

    Copies of a record give equal rows, so they collapse after the parse and the shuffle carries
    a length instead of a payload.
    """
    typed = typed_of(with_payload_status(records.select(*RECORD_COLUMNS)))
    return distinct_records(typed, ["event_time", F.length("message").alias("message_length")])


def extract_messages(records: DataFrame) -> DataFrame:
    """Records with a ``message`` key, as the analytics consumers keep them.

    Non-string messages (a JSON null included) pass on with a NULL message.
    """
    return (
        classified(records)
        .where(F.col("counted"))
        .select(*RECORD_KEY, "timestamp", "message")
    )


def echo_messages(records: DataFrame) -> DataFrame:
    """The passthrough job's output: the message of every typed record."""
    return typed_messages(records).select(*RECORD_KEY, "message")


def stamp_messages(records: DataFrame, clock=None) -> DataFrame:
    """Event echo: message, event time truncated to milliseconds, processing-time stamp.

    ``clock`` is an optional column for the processing time; by default the query's
    ``current_timestamp()``, which is fixed for all rows processed together.
    """
    processing = clock if clock is not None else F.current_timestamp()
    return typed_messages(records).select(
        *RECORD_KEY,
        "message",
        F.date_trunc("millisecond", F.col("event_time")).alias("event_time"),
        processing.alias("processing_time"),
    )


def inspect_records(records: DataFrame) -> DataFrame:
    """Each row of the log as read: coordinates and the value decoded as strict UTF-8."""
    text = utf8_text(F.col("value"))
    return records.select(
        *RECORD_KEY,
        "timestamp",
        text.alias("value_text"),
        (F.col("value").isNotNull() & text.isNull()).alias("decode_error"),
    )


def payload_entries(records: DataFrame) -> DataFrame:
    """Top-level key/value pairs of every JSON-object payload, in document order.

    ``pos`` is the position of the key's first occurrence among the document's keys; a
    repeated key gives one row holding its last value. Values are a string's text or any
    other value's compact JSON text (``null`` for a JSON null).
    """
    objects = classified(records).where(F.col("status").isin(*OBJECT_STATUSES))
    return entries_of(objects, "_text", RECORD_KEY)


def entries_of(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Explode a column of valid JSON-object text into ``(pos, entry_key, entry_value)`` rows.

    Repeated keys are resolved inside each document with array functions (first position,
    last value), so no shuffle is needed.
    """
    t = F.col(text)
    pairs = F.map_entries(F.from_json(t, "map<string,string>"))
    keys = F.json_object_keys(t)

    def last_value(k):
        return F.element_at(F.filter(pairs, lambda e: e["key"] == k), -1)["value"]

    resolved = F.transform(
        F.array_distinct(F.transform(pairs, lambda e: e["key"])),
        lambda k: F.struct(
            (F.array_position(keys, k) - 1).cast("int").alias("pos"),
            k.alias("entry_key"),
            F.coalesce(last_value(k), F.lit("null")).alias("entry_value"),
        ),
    )
    return df.select(*keep, F.inline(resolved))


def payload_key_counts(records: DataFrame) -> DataFrame:
    """How many distinct JSON-object records of each topic carry each top-level key."""
    objects = classified(records).where(F.col("status").isin(*OBJECT_STATUSES))
    keys = F.array_distinct(F.json_object_keys(F.col("_text")))
    # A NULL before each object's keys stands for the object. The flag is an aggregate, so that no
    # filter on it moves below the shuffle and both sides of the join read the same one.
    counts = (
        objects.select("topic", F.explode(F.concat(F.array(F.lit(None).cast("string")), keys)).alias("entry_key"))
        .groupBy("topic", "entry_key")
        .agg(F.count("*").alias("records"), F.max(F.col("entry_key").isNotNull()).alias("_is_key"))
    )
    per_topic = counts.groupBy("topic").agg(F.max(F.when(~F.col("_is_key"), F.col("records"))).alias("_objects"))
    return counts.where("_is_key").join(per_topic, "topic").select(
        "topic",
        "entry_key",
        "records",
        (F.col("records") / F.col("_objects")).alias("share"),
    )


def split_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct records into (quarantine, usable).

    The quarantine holds undecodable and non-JSON-object records with their raw bytes; the
    usable side holds every JSON-object record with its status and message.
    """
    c = classified(records)
    bad = c.where(F.col("status").isin(*QUARANTINE_STATUSES)).select(
        *RECORD_KEY, "timestamp", "status", "value"
    )
    usable = c.where(F.col("status").isin(*OBJECT_STATUSES)).select(
        *RECORD_KEY, "timestamp", "status", "message"
    )
    return bad, usable


def quarantine_records(records: DataFrame) -> DataFrame:
    return split_quarantine(records)[0]


def status_counts(records: DataFrame) -> DataFrame:
    """Distinct records per topic and status: the report that goes with a quarantine."""
    return classify_records(records).groupBy("topic", "status").agg(F.count("*").alias("records"))


def topic_partition_summary(records: DataFrame, topics: DataFrame) -> DataFrame:
    """Per topic partition: record count, offset and time ranges, NULL values, catalog match."""
    slim = distinct_records(records, ["timestamp", F.col("value").isNull().alias("_null")])
    summary = slim.groupBy("topic", "partition").agg(
        F.count("*").alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.sum(F.col("_null").cast("long")).alias("null_values"),
    )
    catalog = topics.select("topic", F.col("partitions").alias("_partitions"))
    return summary.join(catalog, "topic", "left").select(
        "topic",
        "partition",
        "records",
        "first_offset",
        "last_offset",
        (F.col("last_offset") + 1).alias("log_end_offset"),
        "first_time",
        "last_time",
        "null_values",
        F.coalesce(F.col("partition") < F.col("_partitions"), F.lit(False)).alias("listed"),
    )
