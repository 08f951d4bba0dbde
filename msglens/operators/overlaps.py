"""Which consumer runs read a topic at the same time.

Of the other runs of a topic, those overlap a run that start before its end, less those that end by
its start. Both numbers come from one sorted sequence of starts and ends, so thousands of runs at
once cost no more than as many apart. Names of other groups come from the groups' busy times, in
which runs that touch or overlap are one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglens.operators.prefix import minute, running_before
from msglens.operators.runs import TIME_BOX_SECONDS


def _overlapping(runs: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per ``run_id``, how many other runs with the same ``keys`` share some of its time."""
    starts = runs.select("run_id", *keys, F.col("started_at").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"))
    ends = runs.select("run_id", *keys, F.col("until").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    # At one instant ends come first: touching runs don't overlap.
    events = running_before(
        starts.union(ends), keys, minute(F.col("at")), ["at", "starts"], sums={"started": F.col("starts"), "ended": F.col("ends")}
    )
    shared = F.sum(F.when(F.col("ends") == 1, F.col("started")).otherwise(-F.col("ended"))) - 1
    return events.groupBy("run_id").agg(shared.alias(name))


def _busy(runs: DataFrame) -> DataFrame:
    """The times in which a group has at least one run on a topic: ``since`` to ``until``."""
    keys = ["group_id", "topic"]
    seen = running_before(runs, keys, minute(F.col("started_at")), ["started_at", "run_id"], maxima={"before": F.col("until")})
    opens = F.when(F.col("before").isNull() | (F.col("before") < F.col("started_at")), 1).otherwise(0)
    opened = running_before(
        seen.withColumn("opens", opens), keys, minute(F.col("started_at")), ["started_at", "run_id"], sums={"spans": F.col("opens")}
    )
    span = (F.col("spans") + F.col("opens")).alias("span")
    return opened.groupBy(*keys, span).agg(F.min("started_at").alias("since"), F.max("until").alias("busy_until"))


def group_overlap(runs: DataFrame, time_box_seconds: int = TIME_BOX_SECONDS) -> DataFrame:
    """Per run that overlaps another: the other groups, their runs, and competing runs of its own group."""
    end = F.coalesce(F.col("ended_at"), F.col("started_at") + F.make_interval(secs=F.lit(time_box_seconds)))
    timed = runs.select("run_id", "group_id", "topic", "started_at", end.alias("until")).where("until > started_at")
    counts = _overlapping(timed, ["topic"], "all_runs").join(_overlapping(timed, ["group_id", "topic"], "competing_runs"), "run_id")

    def covered(since: str, until: str):
        return F.explode(F.sequence(minute(F.col(since)), minute(F.col(until)))).alias("minute")

    busy = _busy(timed).select(F.col("group_id").alias("other"), "topic", "since", "busy_until", covered("since", "busy_until"))
    met = timed.select("run_id", "group_id", "topic", "started_at", "until", covered("started_at", "until")).join(busy, ["topic", "minute"])
    others = met.where("other <> group_id AND since < until AND started_at < busy_until").groupBy("run_id").agg(
        F.sort_array(F.collect_set("other")).alias("other_groups")
    )
    return (
        timed.join(counts.where("all_runs > 0"), "run_id").join(others, "run_id", "left")
        .select(
            "run_id", "group_id", "topic", F.coalesce("other_groups", F.array().cast("array<string>")).alias("other_groups"),
            (F.col("all_runs") - F.col("competing_runs")).alias("other_group_runs"), "competing_runs",
        )
    )
