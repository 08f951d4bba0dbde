"""Fill-in-the-middle rearrangement of texts, for models that learn to complete a gap.

A text is cut at two line boundaries into prefix, middle and suffix, and the middle moves to the
end behind a mark. Where the cuts fall depends only on the document's id and a seed.

Each text's lines form an indexable skip list. Every link of an express lane knows how many lines
and how many characters it passes, so a descent from the widest lane finds the character offset of
a line in a few steps.

Null texts are empty. Empty texts and texts that hold one of the marks stay as they are, with form
``plain``. Rows without an id are all cut by the same draw; repeated rows give equal results.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Links of one lane that a link of the next wider lane passes.
SPAN = 8


class Lane(NamedTuple):
    units: np.ndarray
    chars: np.ndarray


class UnitList:
    """An indexable skip list over the character widths of a text's units."""

    def __init__(self, widths: list[int]) -> None:
        lane = Lane(np.ones(len(widths), dtype=np.int64), np.array(widths, dtype=np.int64))
        self.lanes = [lane]
        while len(lane.units) > SPAN:
            starts = np.arange(0, len(lane.units), SPAN)
            lane = Lane(*(np.add.reduceat(width, starts) for width in lane))
            self.lanes.append(lane)

    def offset(self, rank: int) -> int:
        """The characters in the first ``rank`` units."""
        at = units = chars = 0
        for lane in reversed(self.lanes):
            at *= SPAN
            while at < len(lane.units) and units + lane.units[at] <= rank:
                units += int(lane.units[at])
                chars += int(lane.chars[at])
                at += 1
        return chars


def line_widths(text: str) -> list[int]:
    """The characters of each line with its line end; a last line without one counts if not empty."""
    widths = [len(line) + 1 for line in text.split("\n")]
    widths[-1] -= 1
    return widths if widths[-1] else widths[:-1]


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")]))
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """The number of lines, and the offsets of two lines drawn from them and the text's end."""
    found = []
    for text, a, b in zip(texts, one.to_pylist(), other.to_pylist(), strict=True):
        units = line_widths(text.as_py())
        ranks = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        lanes = UnitList(units)
        found.append((len(units), *map(lanes.offset, ranks)))
    columns = zip(*found, strict=True) if found else [()] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["n", "first", "second"])


def rearrange(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7, percent: int = 100, suffix_first: int = 50
) -> DataFrame:
    """Add ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every row.

    ``percent`` of the texts are rearranged, and of these ``suffix_first`` in a hundred with the
    suffix before the prefix (form ``spm``, else ``psm``). Columns named like the new ones go.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    whole = F.coalesce(text, F.lit(""))
    row = docs.select(F.struct("*").alias("row"), whole.alias("whole"), *[d.alias(f"draw{k}") for k, d in enumerate(draws)])
    cut = row.withColumn("cuts", _cuts("whole", "draw0", "draw1"))
    marked = [F.contains("whole", F.lit(mark)) for mark in (PREFIX, SUFFIX, MIDDLE)]
    plain = (F.length("whole") == 0) | marked[0] | marked[1] | marked[2] | (F.col("draw2") % 100 >= percent)
    formed = cut.withColumn("form", F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm"))

    first, second = F.col("cuts.first").cast("int"), F.col("cuts.second").cast("int")
    prefix = F.substring("whole", F.lit(1), first)
    middle = F.substring("whole", first + 1, second - first)
    suffix = F.substring("whole", second + 1, F.length("whole"))
    turned = F.col("form") != "plain"
    new = {
        "n": F.col("cuts.n"),
        "form": F.col("form"),
        "prefix_chars": F.when(turned, F.col("cuts.first")),
        "middle_chars": F.when(turned, F.col("cuts.second") - F.col("cuts.first")),
        "output": F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("whole")),
    }
    return formed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new], *[c.alias(name) for name, c in new.items()])


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(F.substr(output, F.lit(len(PREFIX) + 1)), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[0], parts[2], parts[1]))
        .when(form == "spm", F.concat(parts[1], parts[2], parts[0]))
        .otherwise(output)
    )
