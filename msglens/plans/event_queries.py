"""Inspection of a foreign JSON payload column: the ``props`` of the ``events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglens.functions.payload import is_object, with_json_document
from msglens.operators.records import entries_of
from msglens.sources.tables import read_table


def props_entries(events: DataFrame) -> DataFrame:
    """Top-level entries of every event whose ``props`` is exactly one JSON object."""
    docs = with_json_document(events.select("event_id", "props"), "props", "_p")
    objects = docs.where(F.col("_p_valid") & is_object(F.col("_p_doc")))
    return entries_of(objects, "props", ["event_id"]).select("event_id", "pos", "entry_key", "entry_value")


def event_props_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level key/value pairs of each event's ``props``, in document order."""
    return props_entries(read_table(spark, data_dir, "events"))
