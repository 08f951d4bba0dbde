"""Which records a watermarked one-minute windowed job drops as late.

Per topic partition in offset order, a record's watermark is the greatest timestamp of the
earlier records minus the delay; the record is late when its window ends at or before that
watermark. The running maximum is computed per offset block with a carry from earlier blocks
(see :mod:`msglens.operators.running`), so a large partition does not land on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msglens.operators.running import BLOCK_ROWS, block_width, with_blocks

DELAY_SECONDS = 5
WINDOW_SIZE = "1 minute"


def late_records(
    records: DataFrame,
    delay_seconds: int = DELAY_SECONDS,
    size: str = WINDOW_SIZE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    keys = ("topic", "partition")
    timed = records.select(*keys, "offset", "timestamp").where(F.col("timestamp").isNotNull())
    placed = with_blocks(timed, block_width(records, block_rows, keys))
    # Copies don't change a maximum, so the block maxima need no shuffled rows.
    block_max = placed.groupBy(*keys, "block").agg(F.max("timestamp").alias("_b_max"))
    # Copies of a record lie in the same block: one shuffle serves to drop them and for the window.
    rows = placed.repartition(*keys, "block").distinct()
    before_blocks = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select(*keys, "block", F.max("_b_max").over(before_blocks).alias("_c_max"))
    before = Window.partitionBy(*keys, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    w = F.window(F.col("timestamp"), size)
    seen = rows.join(carry, [*keys, "block"]).select(
        *keys,
        "offset",
        "timestamp",
        w.start.alias("window_start"),
        w.end.alias("_window_end"),
        F.greatest(F.col("_c_max"), F.max("timestamp").over(before)).alias("_max_before"),
    )
    watermark = F.col("_max_before") - F.make_interval(secs=F.lit(delay_seconds))
    late = seen.withColumn("watermark", watermark).where(F.col("_window_end") <= F.col("watermark"))
    lateness = (F.unix_micros(F.col("watermark")) - F.unix_micros(F.col("_window_end"))) / 1000
    return late.select(
        *keys, "offset", "timestamp", "window_start", "watermark", F.floor(lateness).cast("long").alias("lateness_ms")
    )
