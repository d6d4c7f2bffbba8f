"""A register of incidents that later alert polls extend.

An incident is a longest run of consecutive readable polls of one cluster that hold the same alert key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.alerts import decode_polls, parse_alerts
from ..sources.buckets import same_key
from .triage import actionable

REGISTER_SCHEMA = ("cluster string, cache_key string, opened_at timestamp, last_seen_at timestamp, closed_at timestamp, "
                   "polls long, severity string")
REGISTER_KEY = ["cluster", "cache_key", "opened_at"]


def is_mark() -> Column:
    """The row of each cluster that holds its last readable poll in place of an incident. It is stored
    with the incidents, so that one write brings both up to date."""
    return F.col("opened_at").isNull()


def readable_polls(polls: DataFrame, marks: DataFrame) -> DataFrame:
    """Readable polls newer than the mark of their cluster, one row per poll time, with the times of the
    polls before and after."""
    times = decode_polls(polls).filter("alerts IS NOT NULL AND poll_ts IS NOT NULL").select("cluster", "poll_ts").distinct()
    known = times.alias("poll").join(marks.alias("mark"), same_key(["cluster"], "poll", "mark"), "left")
    new = (known.filter("mark.last_seen_at IS NULL OR poll_ts > mark.last_seen_at")
                .select("poll.cluster", "poll_ts", F.col("mark.last_seen_at").alias("mark")))
    in_order = Window.partitionBy("cluster").orderBy("poll_ts")
    return new.select("cluster", "poll_ts", F.coalesce(F.lag("poll_ts").over(in_order), "mark").alias("before"),
                      F.lead("poll_ts").over(in_order).alias("after"))


def register_changes(register: DataFrame, polls: DataFrame) -> DataFrame:
    """Rows of the register that ``polls`` add or change: incidents that open, go on or close, and the
    marks of their clusters. Polls that are not newer than the mark of their cluster change nothing."""
    new = readable_polls(polls, register.filter(is_mark()))
    sightings = (actionable(parse_alerts(polls)).groupBy("cluster", "cache_key", "poll_ts")
                 .agg(F.max(F.col("severity") == "critical").alias("critical")))
    seen = sightings.alias("seen").join(new.alias("poll"), same_key(["cluster", "poll_ts"], "seen", "poll")).select(
        "seen.cluster", "cache_key", F.col("seen.poll_ts").alias("opened_at"), F.col("seen.poll_ts").alias("last_seen_at"),
        "before", "after", F.lit(1).cast("long").alias("polls"), "critical")

    # An open incident is one more sighting, at the last poll before the new ones.
    clusters = new.groupBy("cluster").agg(F.min("poll_ts").alias("after"), F.max("poll_ts").alias("last"))
    pending = register.filter(~is_mark() & F.col("closed_at").isNull())
    pending = pending.alias("open").join(clusters.alias("new"), same_key(["cluster"], "open", "new")).select(
        "open.cluster", "cache_key", "opened_at", "last_seen_at", F.lit(None).cast("timestamp").alias("before"), "after",
        "polls", (F.col("severity") == "critical").alias("critical"))

    by_key = Window.partitionBy("cluster", "cache_key").orderBy("last_seen_at")
    goes_on = F.coalesce(F.lag("last_seen_at").over(by_key) == F.col("before"), F.lit(False))
    runs = (seen.unionByName(pending).withColumn("opens", (~goes_on).cast("int"))
                .withColumn("run", F.sum("opens").over(by_key)))
    incidents = runs.groupBy("cluster", "cache_key", "run").agg(
        F.min("opened_at").alias("opened_at"), F.max("last_seen_at").alias("last_seen_at"),
        F.max(F.struct("last_seen_at", "after"))["after"].alias("closed_at"), F.sum("polls").alias("polls"),
        F.when(F.max("critical"), "critical").otherwise("warning").alias("severity")).drop("run")
    marks = clusters.select("cluster", F.col("last").alias("last_seen_at"))
    return incidents.unionByName(marks, allowMissingColumns=True)
