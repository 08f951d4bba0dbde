"""Text functions of the message analytics, as JVM column expressions.

Two tokenizers are in use and they give different answers on purpose:

* the *space* tokenizer of the windowed and all-time jobs lower-cases and splits at every single U+0020, keeping
  empty tokens, so punctuation, tabs and newlines stay inside tokens;
* the *clean* tokenizer of the consumer summaries and rankings lower-cases, splits on runs of white space, strips
  edge punctuation from each piece and drops what is left empty.

Lower-casing is Spark's ``lower``: the Unicode default full mapping with the context-sensitive
final sigma. Lengths are in Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for the clean tokenizer, as a Java regex character class body: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    "\\x09-\\x0D\\x1C-\\x20\\x85\\xA0\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

# A run of white space: the separator of the clean tokenizer.
WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"

# Characters stripped from both ends of each piece by the clean tokenizer.
EDGE_PUNCTUATION = ".,!?;:\"'"


def lower(message: Column) -> Column:
    return F.lower(message)


def space_tokens(message: Column) -> Column:
    """Lower-case and split at each single space; empty tokens are kept."""
    return F.split(F.lower(message), " ", -1)


def _split_on_whitespace(message: Column) -> Column:
    # Splitting keeps an empty piece before leading and after trailing white space; callers
    # drop empty pieces. ``split`` is several times faster than extracting the pieces with a
    # regex over this large character class.
    return F.split(F.lower(message), WHITESPACE_RUN, -1)


def whitespace_pieces(message: Column) -> Column:
    """Lower-case and split on runs of white space; no empty pieces."""
    return F.filter(_split_on_whitespace(message), lambda w: w != F.lit(""))


def strip_edge_punctuation(word: Column) -> Column:
    return F.btrim(word, F.lit(EDGE_PUNCTUATION))


def clean_tokens(message: Column) -> Column:
    """The consumers' tokens: white-space pieces with edge punctuation stripped, empties dropped."""
    stripped = F.transform(_split_on_whitespace(message), strip_edge_punctuation)
    return F.filter(stripped, lambda w: w != F.lit(""))


def message_length(message: Column) -> Column:
    """Length in Unicode code points, untrimmed."""
    return F.length(message)


def words_in_message(message: Column) -> Column:
    """Number of white-space pieces before punctuation is stripped, so '...' is a word."""
    return F.size(whitespace_pieces(message)).cast("int")


def one_decimal(x: Column) -> Column:
    """A double rendered with one decimal and read back as the nearest double.

    The exact binary value is rounded half to even, as ``'%.1f'`` formatting does: 1.05 gives
    1.1 (its binary value lies above 1.05), 1.15 gives 1.1 and 1.25 gives 1.2.
    """
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.call_function("format_number", x, F.lit("0.0")).cast("double")
    )


def truncating_mean(total: Column, count: Column) -> Column:
    """Integer mean with the fraction discarded, as a SQL engine's integer AVG prints it."""
    total = total.cast("long")
    return F.when(count > 0, ((total - total % count) / count).cast("long").cast("double"))
