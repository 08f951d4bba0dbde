"""Mixing sources to target weights with a low-discrepancy schedule.

Every source gets a target number of words by its weight, limited to a multiple of what it has;
what a limited source leaves goes to the others. Each source's documents are shuffled by a hash
and laid end to end, cut into blocks of equal word counts. The mix is a row of slots: the
multiples of the golden ratio, taken modulo 1, fall evenly over the sources' shares, so every
stretch of the mix holds each source in proportion. A source's slots take its blocks in turn,
starting over when all are used, and its last slot is cut so that the target is met exactly.

Documents that are null or empty have no words and are never taken. A null source is a source
like any other and comes last. Repeated rows are separate documents. Nothing is random: equal
inputs give equal mixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msglens.llm.prefix import running_totals
from msglens.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (5**0.5 - 1) / 2
#: Bands of a source's shuffled documents, and of the interval from 0 to 1 that sources share.
BANDS, STRIPS = 4096, 1024
SLOT_BAND = 1 << 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def set_targets(sources: DataFrame, weights: tuple[float, ...], most_repeats: float) -> DataFrame:
    """Add ``number``, ``weight`` and ``target`` to a table of ``source`` and ``source_size``.

    Sources take ``weights`` in turn by name. In order of how soon they reach their limit, the
    level is what each unit of weight gets if all sources before are at their limits; the first
    source that stays within its own limit has the level that holds.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sources.withColumn("number", number).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    )
    limit = most_repeats * F.col("source_size")
    soonest = Window.orderBy("_reach", "number").rowsBetween(Window.unboundedPreceding, -1)
    levelled = weighed.withColumn("_reach", limit / F.col("weight")).withColumn(
        "_level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(soonest), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(soonest), F.lit(0.0))),
    )
    holds = F.when(F.col("_level") <= F.col("_reach"), F.struct("_reach", "number", "_level"))
    level = F.coalesce(F.min(holds).over(everything)["_level"], F.lit(0.0))
    return levelled.withColumn("target", F.least(limit, level * F.col("weight"))).drop("_reach", "_level")


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: ``slot``, ``number`` (the source), ``block`` and ``words`` taken.

    ``sources`` has ``number``, ``source_size`` and ``target``.
    """
    spark = sources.sparkSession
    words, size = F.floor("target"), F.col("source_size")
    blocks = F.ceil(size / block_words)
    needed = F.floor(words / size) * blocks + F.ceil((words % size) / block_words)
    share = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = (
        sources.where((size > 0) & (words > 0))
        .select("number", "source_size", words.alias("_target"), blocks.alias("_blocks"), needed.alias("_needed"))
        .withColumn("_to", F.sum("_needed").over(share) / F.sum("_needed").over(Window.partitionBy()))
        .withColumn("_from", F.coalesce(F.lag("_to").over(Window.orderBy("number")), F.lit(0.0)))
    )
    # Both this table and the drawn slots are read several times below. Written once, they keep their
    # windows out of the plans that follow, which the driver would otherwise hold several times over.
    wanted = stored(wanted, "mix-shares")
    total = wanted.agg(F.coalesce(F.sum("_needed"), F.lit(0))).first()[0]

    points = spark.range(total).select(F.col("id").alias("slot"), ((F.col("id") * GOLDEN) % 1).alias("_at"))
    strips = wanted.select(
        "number", "_from", "_to", F.explode(F.sequence(F.floor(F.col("_from") * STRIPS), F.floor(F.col("_to") * STRIPS))).alias("_strip")
    )
    drawn = (
        points.withColumn("_strip", F.floor(F.col("_at") * STRIPS))
        .join(strips, "_strip")
        .where((F.col("_at") >= F.col("_from")) & (F.col("_at") < F.col("_to")))
        .select("slot", "number", F.floor(F.col("slot") / SLOT_BAND).alias("_band"))
    )
    ranked = stored(running_totals(drawn, ["number"], "_band", ["slot"], {"rank": F.lit(1)}).select("slot", "number", "rank"), "mix-slots")

    # The points miss a source's share by a few slots at most; those are added at the end.
    got = ranked.groupBy("number").agg(F.count("*").alias("_got"))
    short = (
        wanted.join(got, "number", "left")
        .withColumn("_got", F.coalesce("_got", F.lit(0)))
        .where("_got < _needed")
        .select("number", F.explode(F.sequence(F.col("_got"), F.col("_needed") - 1)).alias("rank"))
    )
    added = short.select((total + F.row_number().over(Window.orderBy("rank", "number")) - 1).alias("slot"), "number", "rank")

    place = (F.col("rank") % F.col("_blocks")) * block_words
    before = F.floor(F.col("rank") / F.col("_blocks")) * size + place
    return (
        ranked.unionByName(added)
        .join(wanted, "number")
        .where("rank < _needed")
        .select(
            "slot",
            "number",
            F.floor(place / block_words).alias("block"),
            F.least(F.lit(block_words), size - place, F.col("_target") - before).alias("words"),
        )
    )


def mix(
    docs: DataFrame, keep: list[str], source: str = "source", text: str = "text",
    weights: tuple[float, ...] = (5, 2, 1), most_repeats: float = 3, block_words: int = 2048,
) -> DataFrame:
    """The columns ``keep`` of every row with ``size``, ``source_size``, ``target`` and ``taken``,
    the words that the mix takes from the document, repeats counted."""
    mixed = F.xxhash64(*keep)
    sized = stored(
        docs.select(
            F.struct(*keep).alias("_keep"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), mixed.alias("_hash"),
            F.pmod(F.shiftrightunsigned(mixed, 20), F.lit(BANDS)).alias("_band"), F.monotonically_increasing_id().alias("_row"),
        ),
        "mix-sizes",
    )
    sources = stored(
        set_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats), "mix-sources"
    )
    numbers = sized.select("source", "_band").distinct().join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    placed = running_totals(sized, ["source"], "_band", ["_hash", "_row"], {"_start": F.col("size")})
    numbers = numbers.select(F.col("source").alias("_source"), F.col("_band").alias("_in"), "number", "source_size", "target")
    placed = placed.join(numbers, placed["source"].eqNullSafe(numbers["_source"]) & (placed["_band"] == numbers["_in"]))

    last = F.col("_start") + F.col("size") - 1
    pieces = placed.where("size > 0").select(
        "_row", "number", "_start", "size",
        F.explode(F.sequence(F.floor(F.col("_start") / block_words), F.floor(last / block_words))).alias("block"),
    )
    first = F.col("block") * block_words
    overlap = F.least(F.col("_start") + F.col("size"), first + F.col("words")) - F.greatest("_start", first)
    taken = (
        pieces.join(schedule(sources, block_words), ["number", "block"])
        .groupBy("_row")
        .agg(F.sum(F.greatest(overlap, F.lit(0))).alias("taken"))
    )
    return placed.join(taken, "_row", "left").select(
        "_keep.*", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
