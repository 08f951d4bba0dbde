"""Balanced shards from global prefix sums of byte sizes.

Documents are put in order of their text's hash, so that copies lie together, and the order is
dealt over range partitions. Totals per partition give every partition, and then every row, the
number of bytes before it. Cuts at equal distances make contiguous shards of nearly equal size.
A cut that falls among copies of one text moves to their nearer edge where they are few enough;
larger groups are split, since they would unbalance the shards.

A null text counts as empty. Null keys come first among equal texts, and repeated rows are
separate documents. With fewer documents than shards some shards stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglens.llm.prefix import running_totals
from msglens.llm.tables import stored


def balance(
    docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", row_bytes: int = 8, whole_share: float = 0.05
) -> DataFrame:
    """Each row's ``key``, ``size``, ``text_crc32``, ``shard``, ``slot`` within the shard, and ``split``.

    A document weighs its text's UTF-8 bytes and ``row_bytes``. Copies stay together where they
    hold at most ``whole_share`` of a shard. ``split`` marks rows whose text lies in several shards.
    """
    data = F.coalesce(text, F.lit("")).cast("binary")
    sized = stored(
        docs.select(
            F.col(key), (F.octet_length(data) + row_bytes).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
            F.xxhash64(data).alias("_text"), F.monotonically_increasing_id().alias("_row"),
        ),
        "shard-sizes",
    )
    order = ["_text", key, "_row"]
    dealt = stored(sized.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "shard-order")
    placed = stored(
        running_totals(dealt, [], "_part", order, {"_start": F.col("size"), "_index": F.lit(1)}), "shard-places"
    )
    cuts, split = _cuts(placed, shards, whole_share)
    middle = F.col("_start") + F.col("size") / 2  # a document goes where most of it lies
    shard = sum((middle >= cut).cast("int") for cut in cuts) if cuts else F.lit(0)
    assigned = placed.withColumn("shard", shard)
    first = assigned.groupBy("shard").agg(F.min("_index").alias("_first"))  # a row per shard
    return assigned.join(F.broadcast(first), "shard").select(
        key, "size", "text_crc32", "shard", (F.col("_index") - F.col("_first")).alias("slot"), F.col("_text").isin(split).alias("split")
    )


def _cuts(placed: DataFrame, shards: int, whole_share: float) -> tuple[list[int], list[int]]:
    """The first byte of every shard but the first, and the hashes of the texts that are cut."""
    total = placed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ideal = [total * k // shards for k in range(1, shards)]
    if not ideal:
        return [], []
    end, middle = F.col("_start") + F.col("size"), F.col("_start") + F.col("size") / 2
    met = F.filter(F.array(*map(F.lit, ideal)), lambda cut: (cut > F.col("_start")) & (cut <= end))
    texts = placed.where(F.size(met) > 0).select("_text").distinct()  # a row per cut at most
    groups = placed.join(F.broadcast(texts), "_text").groupBy("_text").agg(
        F.min("_start"), F.max(end), F.min(middle), F.max(middle)
    ).collect()
    edges = [(low, high) for _, low, high, _, _ in groups if high - low <= whole_share * total / shards]
    moved = []
    for cut in ideal:
        low, high = next(((a, b) for a, b in edges if a < cut < b), (cut, cut))
        moved.append(low if cut - low < high - cut else high)
    split = [text for text, _, _, first, last in groups if any(first < cut <= last for cut in moved)]
    return moved, split
