"""Connected components of a distributed graph by hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglens.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``edges`` (``a``, ``b``).

    In each round every vertex hooks onto its smallest neighbour, if that is smaller, and follows
    the hook of that one too; edges then join the vertices hooked onto. The graph shrinks until
    no edge is left. The smallest vertex of a component never hooks, so it is the last one.
    """
    edges = stored(edges.where("a != b").select("a", "b").distinct(), "edges")
    labels = stored(edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct().withColumn("component", F.col("id")), "labels")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        hooks = both.groupBy(F.col("a").alias("from")).agg(F.least("from", F.min("b")).alias("to"))
        further = hooks.select(F.col("from").alias("to"), F.col("to").alias("next"))
        hooks = stored(hooks.join(further, "to").select("from", F.col("next").alias("to")), "hooks")

        def follow(rows: DataFrame, column: str, hooks: DataFrame = hooks) -> DataFrame:
            joined = rows.join(hooks, rows[column] == hooks["from"], "left")
            return joined.withColumn(column, F.coalesce("to", column)).select(*rows.columns)

        labels = stored(follow(labels, "component"), "labels")
        edges = stored(follow(follow(edges, "a"), "b").where("a != b").distinct(), "edges")
    return labels
