"""Decoding of alert-manager answers: one row per alert element of each polled JSON array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALERT_SCHEMA = ("array<struct<labels: map<string,string>, annotations: map<string,string>, "
                "fingerprint: string, startsAt: string, status: struct<state: string>>>")


def readable(body: F.Column) -> F.Column:
    """A body that is a JSON array (cut-off text, HTML pages and objects are not)."""
    return body.isNotNull() & body.rlike(r"^\s*\[")


def decode_polls(polls: DataFrame) -> DataFrame:
    """Polls with their parsed alert array (NULL when unreadable)."""
    # Inside an object, text after the array breaks the JSON; on its own it would be ignored.
    whole = F.from_json(F.concat(F.lit('{"alerts":'), "body", F.lit("}")), f"alerts {ALERT_SCHEMA}")
    parsed = F.when(readable(F.col("body")), whole["alerts"])
    return polls.withColumn("alerts", parsed)


def parse_alerts(polls: DataFrame) -> DataFrame:
    """One row per poll and alert element, ``pos`` its 0-based position. Unreadable bodies
    give no rows. Labels and fields are kept as written."""
    decoded = decode_polls(polls).filter(F.col("alerts").isNotNull())
    rows = decoded.select("poll_id", "cluster", "poll_ts", F.posexplode("alerts").alias("pos", "a"))
    labels = F.coalesce(F.col("a.labels"), F.create_map().cast("map<string,string>"))
    return rows.select(
        "poll_id", "cluster", "poll_ts", F.col("pos").cast("int").alias("pos"),
        F.try_element_at(labels, F.lit("alertname")).alias("alertname"),
        F.try_element_at(labels, F.lit("severity")).alias("severity"),
        labels.alias("labels"),
        F.col("a.fingerprint").alias("fingerprint"),
        F.col("a.startsAt").alias("starts_at"),
        F.col("a.status.state").alias("state"),
        F.try_element_at(F.col("a.annotations"), F.lit("summary")).alias("summary"))


def unreadable_count(polls: DataFrame) -> int:
    """Number of polls whose body could not be read as an alert array."""
    decoded = decode_polls(polls)
    return decoded.filter(F.col("alerts").isNull()).count()
