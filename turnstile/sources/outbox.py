"""Replay-safe outbox: notification payloads are appended to a table instead of being sent.

Rows are keyed by ``(cache_key, poll_ts, kind)``; a row already in the outbox is never written
again, so rerunning a job over the same or overlapping input, or after a stop, adds nothing
twice. A row without a poll time has no key and is left out. Each append is one Spark write job,
which commits atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stored import read_stored

OUTBOX_KEY = ["cache_key", "poll_ts", "kind"]
OUTBOX_COLUMNS = ["cache_key", "poll_ts", "kind", "payload"]
OUTBOX_SCHEMA = "cache_key string, poll_ts timestamp, kind string, payload string, poll_date date"


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the outbox at ``path``; none before the first append."""
    return read_stored(spark, path, OUTBOX_SCHEMA).select(*OUTBOX_COLUMNS)


def write_outbox(rows: DataFrame, path: str) -> int:
    """Append rows not yet in the outbox at ``path`` (partitioned by poll date). Returns the
    number of rows appended. Only the poll dates that ``rows`` span are read to find repeats."""
    rows = (rows.select(*OUTBOX_COLUMNS).filter("poll_ts IS NOT NULL").dropDuplicates(OUTBOX_KEY)
                .withColumn("poll_date", F.to_date("poll_ts")).cache())
    first, last = rows.agg(F.min("poll_date"), F.max("poll_date")).first()
    n = 0
    if first is not None:
        known = read_stored(rows.sparkSession, path, OUTBOX_SCHEMA).filter(F.col("poll_date").between(first, last))
        new = rows.join(known.select(*OUTBOX_KEY), OUTBOX_KEY, "left_anti").select(*OUTBOX_COLUMNS, "poll_date").cache()
        n = new.count()
        if n:
            new.write.mode("append").partitionBy("poll_date").parquet(path)
        new.unpersist()
    rows.unpersist()
    return n
