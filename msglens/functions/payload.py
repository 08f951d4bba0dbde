"""Strict reading of JSON payloads with Spark's built-in JSON and variant functions.

A payload is valid only when its text is exactly one standard JSON document, white space
around it allowed. Spark's parsers are more lenient than that in two ways, which the checks
below close:

* ``try_parse_json`` ignores trailing text. Wrapping the text as ``[t]`` turns trailing text
  into a parse error, and requiring ``[t,0]`` to hold exactly two elements rejects a text
  that closes the wrapper early (``{"a":1}]``).
* An escape giving an unpaired surrogate (``"\\ud800"``) is replaced, not rejected; a regex
  over the text finds those.

Single quotes, unquoted keys, trailing commas, ``NaN``, a byte-order mark and blank text are
already rejected by ``try_parse_json``. With ``spark.sql.variant.allowDuplicateKeys`` set (see
:mod:`msglens.session`) a repeated key parses and its last occurrence wins.

All of this runs JVM-side inside whole-stage code generation; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglens.session import configure

_HIGH = r"\\u[dD][89abAB][0-9a-fA-F]{2}"
_LOW = r"\\u[dD][c-fC-F][0-9a-fA-F]{2}"
# A high surrogate escape not followed by a low one, or a low one not preceded by a high one, in
# text whose escaped backslashes are blanked out, so that every \u left starts an escape.
LONE_SURROGATE_ESCAPE = "(?:" + _HIGH + "(?!" + _LOW + ")|(?<!" + _HIGH + ")" + _LOW + ")"

# The last "message": <number> among the members of an object without nested values.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
MESSAGE_NUMBER_TEXT = r'(?s)^.*"message"\s*:\s*(' + _NUMBER + r")\s*(?:,|$)"
# JSON readers accept no deeper nesting than this.
MAX_NESTING = 1000

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

PAYLOAD_STATUSES = (
    "null_value",
    "bad_utf8",
    "invalid_json",
    "not_object",
    "no_message",
    "non_string",
    "ok",
)


def utf8_text(value: Column) -> Column:
    """Binary value decoded as strict UTF-8; NULL when NULL or not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def _is_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def materialize(df: DataFrame, **exprs: Column) -> DataFrame:
    """Evaluate expensive expressions once per row, behind a ``Generate``.

    Catalyst pushes a filter through a projection by substituting the projected expressions
    into the condition, which would repeat a JSON parse in every filter and projection that
    uses its result. A generator is a barrier for that substitution: columns produced by
    ``inline`` are computed exactly once and later filters refer to them.
    """
    fields = [e.alias(name) for name, e in exprs.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def with_json_document(df: DataFrame, text: str, prefix: str = "_j") -> DataFrame:
    """Add ``{prefix}_valid`` (strict validity) and ``{prefix}_doc`` (the parsed variant)."""
    # The duplicate-key setting is read when the parse expression is analysed.
    configure(df.sparkSession)
    t = F.col(text)
    df = materialize(
        df,
        **{
            f"{prefix}_wrapped": F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))),
            f"{prefix}_closes_once": F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2,
            f"{prefix}_lone": (F.instr(t, "\\u") > 0)
            & F.replace(t, F.lit("\\\\"), F.lit("__")).rlike(LONE_SURROGATE_ESCAPE),
        },
    )
    w = F.col(f"{prefix}_wrapped")
    one_value = (
        w.isNotNull()
        & F.try_variant_get(w, "$[0]", "variant").isNotNull()
        & F.try_variant_get(w, "$[1]", "variant").isNull()
    )
    valid = _is_true(one_value & F.col(f"{prefix}_closes_once") & ~_is_true(F.col(f"{prefix}_lone")))
    return (
        df.withColumn(f"{prefix}_valid", valid)
        .withColumn(
            f"{prefix}_doc",
            F.when(F.col(f"{prefix}_valid"), F.try_variant_get(w, "$[0]", "variant")),
        )
        .drop(f"{prefix}_wrapped", f"{prefix}_closes_once", f"{prefix}_lone")
    )


def is_object(doc: Column) -> Column:
    return _is_true(F.schema_of_variant(doc).startswith("OBJECT"))


def message_value(doc: Column) -> Column:
    """The variant under the exact key ``message``; SQL NULL when the key is missing."""
    return F.try_variant_get(doc, "$.message", "variant")


def variant_type(v: Column) -> Column:
    """Type name of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, ARRAY<..>, OBJECT<..>."""
    return F.schema_of_variant(v)


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def top_level_members(text: Column) -> Column:
    """The members of a JSON object with nested values and all strings but ``"message":`` removed.

    Lists and objects are removed from the inside out, one level per step, so that a nested
    ``message`` key cannot be taken for the object's own.
    """
    def without_innermost(t):
        return F.regexp_replace(t, r"[\[{][^\[\]{}]*+[\]}]", "")

    plain = F.regexp_replace(text, r"(?s)\\.", "_")
    plain = F.regexp_replace(plain, r'("message"(?=\s*:))|"[^"]*+"', "$1")
    members = without_innermost(F.regexp_replace(plain, r"^\s*\{|\}\s*$", ""))
    left = F.least(F.length(F.regexp_replace(members, r"[^\[{]++", "")), F.lit(MAX_NESTING))
    steps = F.when(left > 0, F.sequence(F.lit(1), left)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, members, lambda t, _: without_innermost(t))


def scalar_text(text: Column, msg: Column, msg_type: Column) -> Column:
    """JSON text of a non-string ``message`` value.

    A number keeps its text as written (``-0`` stays ``-0``), a boolean is ``true`` or
    ``false``, a list or object is compact JSON in document order, a JSON null is NULL.
    """
    is_number = msg_type.isin(*_NUMERIC_TYPES) | msg_type.startswith("DECIMAL")
    written = F.regexp_extract(top_level_members(text), MESSAGE_NUMBER_TEXT, 1)
    written_matches = (written != F.lit("")) & (
        written.cast("double") == F.try_variant_get(msg, "$", "double")
    )
    # Reading the key as a string keeps the last occurrence, with its own keys in document order.
    compact = F.get_json_object(F.from_json(text, "message string")["message"], "$")
    return (
        F.when(msg_type == F.lit("VOID"), F.lit(None).cast("string"))
        .when(msg_type == F.lit("STRING"), as_string(msg))
        .when(msg_type == F.lit("BOOLEAN"), as_string(msg))
        .when(is_number, F.when(written_matches, written).otherwise(as_string(msg)))
        .otherwise(F.coalesce(compact, F.to_json(msg)))
    )


def with_payload_status(df: DataFrame, value: str = "value") -> DataFrame:
    """Classify a binary JSON payload column.

    Adds ``status`` (first that applies of :data:`PAYLOAD_STATUSES`), ``message`` (the string
    value when ``ok``), ``counted`` (``ok`` or ``non_string``) and the helper columns
    ``_text`` (decoded text), ``_doc`` (parsed document), ``_msg`` and ``_msg_type``.
    """
    df = materialize(df, _text=utf8_text(F.col(value)))
    df = with_json_document(df, "_text", "_j")
    df = df.withColumn(
        "_obj", F.col("_j_valid") & is_object(F.col("_j_doc"))
    ).withColumn("_msg", F.when(F.col("_obj"), message_value(F.col("_j_doc"))))
    df = df.withColumn("_msg_type", variant_type(F.col("_msg")))
    status = (
        F.when(F.col(value).isNull(), "null_value")
        .when(F.col("_text").isNull(), "bad_utf8")
        .when(~F.col("_j_valid"), "invalid_json")
        .when(~F.col("_obj"), "not_object")
        .when(F.col("_msg").isNull(), "no_message")
        .when(F.col("_msg_type") != F.lit("STRING"), "non_string")
        .otherwise("ok")
    )
    df = materialize(df, status=status).drop("_j_valid", "_obj").withColumnRenamed("_j_doc", "_doc")
    df = df.withColumn("message", F.when(F.col("status") == "ok", as_string(F.col("_msg"))))
    return df.withColumn("counted", F.col("status").isin("ok", "non_string"))


PAYLOAD_HELPER_COLUMNS = ("_text", "_doc", "_msg", "_msg_type")
