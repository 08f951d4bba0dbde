"""Groups of texts with nearly equal sets of shingles (runs of words), found exactly.

Texts with equal sets are one class from the start. Two sets with a Jaccard similarity of 0.9
must share one of the rarest tenth of their shingles, so those are listed in an inverted index;
other limits follow in the same way from the similarity asked for.
Two relations between sets keep this cheap, also where thousands of near copies share all lists:

* An index list is cut into blocks by set size. How far down a set's order a shingle stands
  limits how large the other set can be, so an entry visits only the blocks it can reach, and
  late entries visit none.
* Sets that agree in a minimum hash are first compared with one leader each. A near copy then
  takes over its leader's answers: with the distance between leader and another set known, the
  triangle inequality settles most pairs, and only the rest is compared.

Texts with random changes to one original are all near to each other, yet few may be linked. So sets
that are merely close to a set of the same minimum hash join its camp, and the index is not asked
for pairs within a camp. These are compared by what sets each member apart from the camp's head, in
blocks of members and without a row for each pair.

Shingles are ordered by how common they are in the whole corpus, counted in a fixed number of
buckets; the order decides only the cost, never the result. Shingles are compared by 64-bit
hashes.

Null, empty and blank texts have empty sets and stay alone. Texts shorter than a shingle are one
shingle. Rows with a null key are returned without a component; keys should be unique, and
repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglens.llm.components import components
from msglens.llm.tables import stored, text_slices
from msglens.llm.words import hashes, mixed, scan, windows

#: Buckets for counting shingles, and for noting which sets are still needed.
BUCKET_BITS = 20
#: Counts travel in so many equal parts.
PARTS = 1024
LEADER_HASHES = 4
#: How much of their union two sets must share to be in one camp, in hundredths.
CAMP_SHARE = 70
#: About so many members of one camp are compared with so many others at a time.
BLOCK_MEMBERS = 1000
#: Shingles that one step of such a comparison covers.
BLOCK_SHINGLES = 4096


class Likeness(NamedTuple):
    """Sets of ``words``-word shingles are similar with ``part`` / ``whole`` of their union in common."""

    words: int
    part: int
    whole: int

    def linked(self, apart: Column, sizes: Column) -> Column:
        """Whether sets with ``sizes`` shingles in total, ``apart`` of them not shared, are similar."""
        return (self.whole + self.part) * apart <= (self.whole - self.part) * sizes

    def near_size(self, one: Column, other: Column) -> Column:
        """Whether sets of these sizes can be similar."""
        return self.whole * F.least(one, other) >= self.part * F.greatest(one, other)

    def band(self, size: Column) -> Column:
        """Sets of sizes that can be similar are in the same band or in neighbouring ones."""
        return F.floor(F.log(size) / F.log(F.lit(self.whole / self.part)) + 1e-9).cast("int")


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``size`` words."""
    words = scan(texts)
    single = hashes(words, words.starts, words.ends, fold_case=True)
    runs = windows(single, size)
    for first, last in zip(words.first[:-1], words.first[1:], strict=True):
        if last - first >= size:
            yield np.unique(runs[first : last - size + 1])
        else:
            yield windows(single[first:last], last - first) if last > first else single[:0]


def bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def count_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each bucket occur in all of ``docs`` (``text``).

    The result has a fixed size. Each task sends one array of it, in parts that are summed apart.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for rows in text_slices(batch, "text"):
                words = scan(rows.column("text"))
                runs = windows(hashes(words, words.starts, words.ends, fold_case=True), size)
                total += np.bincount(bucket(runs), minlength=len(total))
        parts = [p.tobytes() for p in np.split(total, PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts)], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums.keys(), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["part", "counts"]
        )

    kinds = "part int, counts binary"
    summed = docs.select("text").mapInArrow(count, kinds).repartition("part").mapInArrow(add, kinds).collect()
    parts = {r["part"]: np.frombuffer(r["counts"], dtype=np.int64) for r in summed}
    return np.concatenate([parts[p] for p in range(PARTS)]) if parts else np.zeros(1 << BUCKET_BITS, np.int64)


def may_be_in(key: str, ids: DataFrame) -> Column:
    """Whether ``key`` falls into the same bucket as one of ``ids`` (``id``).

    True for every one of them and few others, from a table of fixed size: rows that fail need
    no join with ``ids``.
    """

    def place(column: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(column), 64 - BUCKET_BITS).cast("int")

    wanted = np.zeros(1 << BUCKET_BITS, dtype=bool)
    wanted[[r[0] for r in ids.select(place("id")).distinct().collect()]] = True
    known = ids.sparkSession.sparkContext.broadcast(wanted)

    @F.arrow_udf("boolean")
    def found(places: pa.Array) -> pa.Array:
        return pa.array(known.value[places.to_numpy()])

    return found(place(key))


def _describe(common: Callable[[], np.ndarray], like: Likeness) -> Callable:
    """Each set's size, a 128-bit signature, its rarest shingles in order and its minimum hashes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                sizes, one, other, prefixes, leaders = [], [], [], [], []
                for shingles in shingle_sets(rows.column("text"), like.words):
                    n = len(shingles)
                    spread = mixed(shingles + np.uint64(1))
                    sizes.append(n)
                    one.append(shingles.sum(dtype=np.uint64))
                    other.append(spread.sum(dtype=np.uint64))
                    order = np.lexsort((spread, common()[bucket(shingles)]))
                    prefixes.append(shingles[order[: n + like.part * -n // like.whole + 1]].view(np.int64))
                    leaders.append([mixed(shingles ^ np.uint64(k)).min().astype(np.int64) for k in range(1, LEADER_HASHES + 1)] if n else [])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id"), pa.array(sizes, pa.int32()), pa.array(np.array(one, np.uint64).view(np.int64)),
                        pa.array(np.array(other, np.uint64).view(np.int64)), pa.array(prefixes, pa.list_(pa.int64())),
                        pa.array(leaders, pa.list_(pa.int64())),
                    ],
                    names=["id", "n", "s1", "s2", "prefix", "hashes"],
                )

    return describe


def distances(docs: DataFrame, pairs: DataFrame, size: int, close: Likeness | None = None, share: int = 1) -> DataFrame:
    """``pairs`` (``a``, ``b``) with ``apart``, the number of shingles that only one of them has.

    With ``close``, only pairs that are so much alike are returned, and ``differs`` lists these
    shingles. With ``share``, only shingles of one in so many hashes are compared: ``apart`` is then a
    lower bound for a fraction of the data.

    Only the texts that occur in pairs are read into sets, but for a few whose ids fall into the
    same bucket as one that does.
    """
    pairs = stored(pairs.select("a", "b").distinct(), "pairs")

    def sets(side: str) -> DataFrame:
        """The sets of the texts on one side of the pairs."""
        place = F.shiftrightunsigned(F.xxhash64("id"), 64 - BUCKET_BITS).cast("int")
        wanted = np.zeros(1 << BUCKET_BITS, dtype=bool)
        wanted[[r[0] for r in pairs.select(F.col(side).alias("id")).select(place).distinct().collect()]] = True
        needed = docs.sparkSession.sparkContext.broadcast(wanted)

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.filter(pa.array(needed.value[batch.column("place").to_numpy()]))
                for part in text_slices(rows, "text"):
                    found = [s[s <= np.uint64((2**64 - 1) // share)].view(np.int64) for s in shingle_sets(part.column("text"), size)]
                    yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.list_(pa.int64()))], names=["id", "shingles"])

        return docs.select("id", "text", place.alias("place")).mapInArrow(read, "id long, shingles array<long>")

    left, right = sets("a").toDF("a", "x"), sets("b").toDF("b", "y")
    shared, total = F.array_intersect("x", "y"), F.size("x") + F.size("y")
    met = pairs.join(left, "a").join(right, "b").withColumn("apart", total - 2 * F.size(shared))
    columns = ["a", "b", "apart"]
    if close is not None:
        met = met.where(close.linked(F.col("apart"), total))
        columns.append(F.array_except(F.array_union("x", "y"), shared).alias("differs"))
    return stored(met.select(*columns).dropDuplicates(["a", "b"]), "distances")


def _reachable(entries: DataFrame, like: Likeness) -> DataFrame:
    """Pairs of entries of one list, of different camps, that can still be similar.

    ``entries`` has ``token``, ``at`` (its place in the set's order), ``id``, ``n`` and ``camp``.
    """
    several = entries.groupBy("token").agg(F.min("camp").alias("_low"), F.max("camp").alias("_high")).where("_low != _high")
    live = stored(entries.join(several.select("token"), "token", "left_semi"), "index-entries")
    # In lists that one camp's members fill, those need no look at each other.
    main = live.groupBy("token").agg(F.mode("camp").alias("main"))
    live = live.join(main, "token").withColumn("main", F.col("camp") == F.col("main"))

    # What stands before a set's first common shingle is not shared, which limits the other's size.
    both = like.part + like.whole
    most = F.floor(F.least(like.whole * F.col("n") / like.part, both * (F.col("n") - F.col("at")) / like.part - F.col("n")))
    small = live.where(most >= F.col("n")).withColumn("band", F.explode(F.sequence(like.band(F.col("n")), like.band(most))))
    large = live.withColumn("band", like.band(F.col("n")))

    def meet(one: DataFrame, other: DataFrame) -> DataFrame:
        a, b = one.alias("a"), other.alias("b")
        total = F.col("a.n") + F.col("b.n")
        left = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
        return a.join(
            b,
            (F.col("a.token") == F.col("b.token"))
            & (F.col("a.band") == F.col("b.band"))
            & (F.col("a.camp") != F.col("b.camp"))
            & (F.struct("a.n", "a.id") < F.struct("b.n", "b.id"))
            & like.near_size(F.col("a.n"), F.col("b.n"))
            & (both * left >= like.part * total),
        ).select(F.col("a.id").alias("x"), F.col("a.n").alias("nx"), F.col("b.id").alias("y"), F.col("b.n").alias("ny"))

    return meet(small.where("!main"), large).union(meet(small.where("main"), large.where("!main"))).distinct()


def similar_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, similarity: float = 0.9, count_links: bool = True
) -> DataFrame:
    """For every row ``key``, ``n_shingles``, ``n_links`` and ``component_id``.

    Links join texts whose sets of ``words``-word shingles have at least ``similarity`` (between 0
    and 1, in hundredths) of their union in common;
    ``component_id`` is the smallest key reachable by links, and ``n_links`` the number of
    different sets that the row's set is linked to. It is left out unless ``count_links``.
    """
    like = Likeness(words, *Fraction(similarity).limit_denominator(100).as_integer_ratio())
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(count_shingles(docs, words))
    sets = stored(
        docs.mapInArrow(
            _describe(lambda: common.value, like), "id long, n int, s1 long, s2 long, prefix array<long>, hashes array<long>"
        ),
        "shingle-sets",
    )
    known = sets.where("id IS NOT NULL AND n > 0")
    classes = stored(known.groupBy("n", "s1", "s2").agg(F.min("id").alias("class")), "set-classes")
    distinct = known.join(classes.select(F.col("class").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    hashed = distinct.select("id", "n", F.posexplode("hashes").alias("k", "hash"))
    first = hashed.groupBy("k", "hash").agg(F.min(F.struct("id", "n")).alias("first"))
    loose = Likeness(words, min(CAMP_SHARE * like.whole, 100 * like.part), 100 * like.whole)
    near = hashed.join(first, ["k", "hash"]).where(
        (F.col("id") != F.col("first.id")) & loose.near_size(F.col("n"), F.col("first.n"))
    )
    sizes = distinct.select("id", "n")
    close = distances(docs, near.select(F.col("id").alias("a"), F.col("first.id").alias("b")), words, close=loose)
    led = _linked(close, sizes, like)

    def nearest(pairs: DataFrame, name: str, *more: str) -> DataFrame:
        first = pairs.groupBy(F.col("a").alias("id")).agg(F.min(F.struct(F.col("b").alias(name), "apart", *more)).alias("m"))
        return stored(first.select("id", "m.*"), name)

    leaders, camps = nearest(led, "leader"), nearest(close, "camp", "differs")

    entries = (
        distinct.join(camps, "id", "left")
        .select("id", "n", F.coalesce("camp", "id").alias("camp"), F.posexplode("prefix").alias("at", "token"))
    )
    found = stored(_reachable(entries, like), "candidates")
    derived = stored(_derive(docs, found, leaders, like), "derived")
    exact = distances(docs, derived.where("NOT sure").select(F.col("x").alias("a"), F.col("y").alias("b")), words)
    across = stored(derived.where("sure").select(F.col("x").alias("a"), F.col("y").alias("b")).union(_linked(exact, sizes, like).select("a", "b")), "links-across")
    within = stored(_links_within(camps, sizes, like), "links-within")
    links = led.select("a", "b").union(across).union(within.where("joined IS NOT NULL").select("class", "joined"))
    groups = components(links)
    resolved = classes.join(groups.withColumnRenamed("id", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    counted = []
    if count_links:
        # Two sets have either one camp or two, so each link is in one of the counts.
        ends = across.select(F.col("a").alias("class")).union(across.select("b")).withColumn("n_links", F.lit(1))
        degrees = ends.union(within.select("class", "n_links")).groupBy("class").agg(F.sum("n_links").alias("n_links"))
        resolved = resolved.join(degrees, "class", "left")
        counted = [F.coalesce("n_links", F.lit(0)).alias("n_links")]
    return sets.select("id", "n", "s1", "s2").join(resolved, ["n", "s1", "s2"], "left").select(
        F.col("id").alias(key),
        F.col("n").cast("long").alias("n_shingles"),
        *counted,
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )


def _links_within(camps: DataFrame, sizes: DataFrame, like: Likeness) -> DataFrame:
    """Links between sets (``class``) of one camp: counts ``n_links``, to be summed, and ``joined``.

    ``joined`` is NULL or a set in the same group of linked sets; these pairs connect all such groups.

    A set's weight is chosen so that two sets are similar if their weights, less a fixed amount for
    each shingle by which both differ from the camp's head, sum up to 0 at most. Where the weights
    alone do, counting sets by weight is enough, and the lightest set is linked to all that have
    such a link. Other pairs are compared in blocks.
    """
    more, less = like.whole + like.part, like.whole - like.part
    alone = camps.select(F.col("camp").alias("id")).distinct().join(camps, "id", "left_anti")
    members = stored(
        camps.select("id", "camp", "apart", "differs")
        .union(alone.select("id", "id", F.lit(0), F.array().cast("array<long>"))).join(sizes, "id")
        .select("id", "camp", (more * F.col("apart") - less * F.col("n")).cast("long").alias("weight"), "differs"),
        "members",
    )
    tally = members.groupBy("camp", "weight").agg(F.count("*").alias("sets"))
    light = (
        tally.select("camp", "weight").join(tally.toDF("camp", "other", "sets"), "camp").where("weight + other <= 0")
        .groupBy("camp", "weight").agg(F.sum("sets").alias("sets"))
    )
    lightest = members.groupBy("camp").agg(F.min(F.struct("weight", "id")).alias("lightest"), F.max("weight").alias("most"))
    itself = F.when(F.col("weight") <= 0, 1).otherwise(0)
    settled = members.join(light, ["camp", "weight"]).join(lightest, "camp").select(
        F.col("id").alias("class"), (F.col("sets") - itself).alias("n_links"), F.col("lightest.id").alias("joined")
    )

    heavy = members.join(lightest, "camp").where("weight + most > 0").select("id", "camp", "weight", "differs")
    blocks = heavy.groupBy("camp").agg(F.count("*").alias("sets")).where("sets > 1").select(
        "camp", F.ceil(F.col("sets") / BLOCK_MEMBERS).alias("blocks")
    )
    met = (
        heavy.join(blocks, "camp").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("id", "weight", "differs", "block", "camp", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def compare(rows: pa.Table) -> pa.Table:
        block, weight, ids = (rows[name].to_numpy() for name in ("block", "weight", "id"))
        differs = pa.concat_arrays(rows["differs"].chunks)
        row = np.repeat(np.arange(len(rows)), pc.list_value_length(differs).to_numpy())
        _, column, held = np.unique(differs.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # Shingles of a single set are in no pair.
        row, column = row[held[column] > 1], (np.cumsum(held > 1) - 1)[column[held[column] > 1]]
        one, other = (np.flatnonzero(block == rows[side][0].as_py()) for side in ("low", "high"))
        shared = np.zeros((len(one), len(other)), dtype=np.float32)
        for start in range(0, int((held > 1).sum()), BLOCK_SHINGLES):
            here = (column >= start) & (column < start + BLOCK_SHINGLES)
            has = np.zeros((len(rows), BLOCK_SHINGLES), dtype=np.float32)
            has[row[here], column[here] - start] = 1
            shared += has[one] @ has[other].T
        total = weight[one][:, None] + weight[other]
        linked = (total > 0) & (total <= 2 * more * shared.astype(np.int64)) & (one[:, None] != other)
        found = np.zeros(len(rows), dtype=np.int64)
        found[other] = linked.sum(axis=0)
        found[one] = linked.sum(axis=1)
        edges = [(ids[one[a]], ids[b]) for a, b in spanning(linked, other)]
        counts = pa.table({"class": ids, "n_links": found, "joined": pa.nulls(len(rows), pa.int64())})
        ends = [pa.array([e[side] for e in edges], pa.int64()) for side in (0, 1)]
        return pa.concat_tables([counts, pa.table({"class": ends[0], "n_links": np.zeros(len(edges), dtype=np.int64), "joined": ends[1]})])

    return settled.union(met.groupBy("camp", "low", "high").applyInArrow(compare, "class long, n_links long, joined long"))


def spanning(linked: np.ndarray, columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Few of the links between rows and ``columns`` that connect whatever all of them connect."""
    rows_left, columns_left = linked.any(axis=1), np.ones(linked.shape[1], dtype=bool)
    while rows_left.any():
        reached = [int(rows_left.argmax())]
        rows_left[reached] = False
        while reached:
            row = reached.pop()
            new = np.flatnonzero(linked[row] & columns_left)
            columns_left[new] = False
            for column in new:
                yield row, columns[column]
                more = np.flatnonzero(linked[:, column] & rows_left)
                rows_left[more] = False
                for other in more:
                    yield int(other), columns[column]
                reached.extend(more.tolist())


def _linked(measured: DataFrame, sizes: DataFrame, like: Likeness) -> DataFrame:
    """The pairs of ``distances`` that are similar."""
    one, other = sizes.toDF("a", "na"), sizes.toDF("b", "nb")
    return measured.join(one, "a").join(other, "b").where(like.linked(F.col("apart"), F.col("na") + F.col("nb"))).select("a", "b", "apart")


def _derive(docs: DataFrame, found: DataFrame, leaders: DataFrame, like: Likeness) -> DataFrame:
    """Candidates that may be links by their leaders' distance, and whether that makes them ``sure``."""
    one = leaders.toDF("x", "a", "dx")
    other = leaders.toDF("y", "b", "dy")
    placed = (
        found.join(one, "x", "left").join(other, "y", "left")
        .withColumns({"a": F.coalesce("a", "x"), "b": F.coalesce("b", "y")})
        .withColumn("slack", F.coalesce("dx", F.lit(0)) + F.coalesce("dy", F.lit(0)))
    )
    pairs = placed.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})
    sizes = F.col("nx") + F.col("ny")

    def possible(pairs: DataFrame, measured: DataFrame) -> DataFrame:
        """The pairs whose leaders' ``apart`` leaves room for a link."""
        met = pairs.join(measured, ["a", "b"], "left").withColumn("near", F.coalesce("apart", F.lit(0))).drop("apart")
        return met.where(like.linked(F.col("near") - F.col("slack"), sizes))

    # Most pairs only share a passage, which an eighth of their shingles shows.
    rough = distances(docs, pairs.where("a != b"), like.words, share=8)
    left = stored(possible(pairs, rough).drop("near"), "possible-links")
    exact = distances(docs, left.where("a != b"), like.words)
    return possible(left, exact).select("x", "y", like.linked(F.col("near") + F.col("slack"), sizes).alias("sure"))
