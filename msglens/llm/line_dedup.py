"""Corpus-wide removal of repeated lines.

Menus, licences and notices stand in many documents. Each line's key is the line without white
space at both ends and with A to Z in lower case. The keys of every document are exploded, hashed
to 128 bits and counted by document; keys that enough documents hold lose their lines everywhere
but in the document with the smallest id. What is left is put together again by position.

A null or empty text is one empty line and stays as it is. Rows without an id take no part: they
keep all lines and count for none. Rows that repeat an id are one document, which keeps the lines
that it is the first to hold, though each row counts towards ``least_docs``. Other columns pass
through, unless named like the new ones.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglens.llm.tables import stored

SPACES = " \t\n\x0b\f\r"
#: Keys that alone have this part of all repeated lines go to every task; so many exist at most.
FREQUENT_KEYS = 1000


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keys(text: Column) -> Column:
    """The key of each line. Folding the text before the split is the same and cheaper."""
    plain = F.octet_length(text) == F.length(text)
    folded = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.transform(_lines(folded), lambda line: F.btrim(line, F.lit(SPACES)))


def _hashes(line: str) -> dict[str, Column]:
    return {"h1": F.xxhash64(line), "h2": F.xxhash64(F.lit(1), line)}


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 10, least_docs: int = 2
) -> DataFrame:
    """``docs`` with the lines left in ``text``, and ``n_lines`` (before) and ``n_dropped``.

    Keys with fewer than ``least_chars`` characters never lose their lines.
    """
    named = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    once = F.array_distinct(F.filter(_keys(F.col("text")), lambda line: F.length(line) >= least_chars))
    held = (
        named.select("id", F.explode(once).alias("line"))
        .select("id", *[h.alias(name) for name, h in _hashes("line").items()])
        .groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.min("id").alias("first"))
    )
    repeated = stored(held.where(F.col("docs") >= least_docs), "repeated-lines")
    total = repeated.agg(F.sum("docs")).first()[0] or 0
    often = F.col("docs") * FREQUENT_KEYS >= total
    frequent = repeated.where(often).select(F.col("h1").alias("f1"), F.col("h2").alias("f2"), F.col("first").alias("known"))
    rare = repeated.where(~often).select(F.col("h1").alias("r1"), F.col("h2").alias("r2"), "first")

    placed = (
        named.select("id", F.xxhash64("text").alias("digest"), F.posexplode(_keys(F.col("text"))).alias("at", "line"))
        .where(F.length("line") >= least_chars)
        .select("id", "digest", "at", *[h.alias(name) for name, h in _hashes("line").items()])
    )
    # Lines whose answer is known already need none from the join; they are dealt out evenly.
    answered = placed.join(F.broadcast(frequent), (F.col("h1") == F.col("f1")) & (F.col("h2") == F.col("f2")), "left").withColumn(
        "h1", F.when(F.col("known").isNull(), F.col("h1")).otherwise(F.xxhash64("id", "at"))
    )
    dropped = (
        answered.join(rare, (F.col("h1") == F.col("r1")) & (F.col("h2") == F.col("r2")), "left")
        .where(F.col("id") > F.coalesce("known", "first"))
        .groupBy("id", "digest").agg(F.collect_set("at").alias("gone"))
    )

    row = docs.select(F.struct("*").alias("row"), F.col(key).alias("own"), F.xxhash64(text).alias("own_digest"), F.col(text).alias("whole"))
    met = row.join(dropped, (F.col("own") == F.col("id")) & (F.col("own_digest") == F.col("digest")), "left")
    n_lines = F.size(_lines(F.col("whole")))
    places = F.array_except(F.sequence(F.lit(0), n_lines - 1), "gone")
    # The outer transform gives the lines a name, so that the text is split once.
    left = F.transform(F.array(_lines(F.col("whole"))), lambda lines: F.transform(places, lambda at: F.get(lines, at)))[0]
    new = {
        text: F.when(F.col("gone").isNull(), F.col("whole")).otherwise(F.array_join(left, "\n")),
        "n_lines": n_lines.cast("long"),
        "n_dropped": F.coalesce(F.size("gone"), F.lit(0)).cast("long"),
    }
    return met.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new], *[c.alias(name) for name, c in new.items()])
