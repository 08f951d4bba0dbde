"""Running totals over groups of any size: totals per band first, then rows within their band."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    rows: DataFrame, groups: list[str], band: str, order: list[str], values: dict[str, Column]
) -> DataFrame:
    """Add to each row, for each of ``values``, its total over all rows before it in its group.

    Rows are ordered by ``band`` and then by ``order``. No task sees more than one band of a
    group, or the totals of a group's bands, so bands should be many and even.
    """
    keys = [*groups, band]
    sums = rows.groupBy(*keys).agg(*[F.sum(v).alias(name) for name, v in values.items()])
    before = Window.partitionBy(*groups).orderBy(band).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_{name}") for name in values],
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counted = rows.withColumns({name: F.coalesce(F.sum(v).over(inside), F.lit(0)) for name, v in values.items()})
    same = reduce(Column.__and__, [counted[k].eqNullSafe(starts[f"_{k}"]) for k in keys])
    return counted.join(starts, same).select(
        *rows.columns, *[(counted[name] + starts[f"_{name}"]).alias(name) for name in values]
    )
