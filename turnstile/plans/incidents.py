"""Job: the register of incidents, brought up to date as alert polls arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.incidents import REGISTER_KEY, REGISTER_SCHEMA, is_mark, register_changes
from ..session import scratch_path
from ..sources.buckets import BucketedTable
from ..sources.outbox import write_outbox
from .common import table


def register_at(spark: SparkSession, store: str) -> BucketedTable:
    """The register below ``store``, in buckets by the day on which incidents opened. Later polls mostly
    extend young incidents, so older days stay as they are."""
    day = F.coalesce(F.unix_date(F.to_date("opened_at")), F.lit(-1))
    return BucketedTable(spark, f"{store}/register", T.StructType.fromDDL(REGISTER_SCHEMA), REGISTER_KEY, day)


def opening_tickets(incidents: DataFrame) -> DataFrame:
    """An outbox row for each incident, under its cluster, key and the poll that opened it."""
    return incidents.select(
        F.concat_ws("/", "cluster", "cache_key").alias("cache_key"), F.col("opened_at").alias("poll_ts"),
        F.lit("incident").alias("kind"), F.to_json(F.struct("cluster", "cache_key", "opened_at", "severity")).alias("payload"))


def update_register(polls: DataFrame, store: str) -> DataFrame:
    """Bring the register below ``store`` up to date with ``polls`` and return all its incidents.

    Polls are handed over in calls, each newer than the last; older ones change nothing, so a call can be
    repeated. Tickets of new incidents go to the outbox first. After a stop the repeated call finds them
    there and goes on from the register, which changes in one write."""
    spark = polls.sparkSession
    register = register_at(spark, store)
    path = scratch_path(spark, "register-changes")
    register_changes(register.read(), polls).write.parquet(path)
    changes = spark.read.schema(register.schema).parquet(path)
    write_outbox(opening_tickets(changes.filter(~is_mark())), f"{store}/outbox")
    register.merge(changes)
    return register.read().filter(~is_mark())


def incident_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """All incidents with their times, after one call for the backlog and one for the latest hour."""
    polls = table(spark, data_dir, "alert_polls")
    latest = F.date_trunc("hour", F.lit(polls.agg(F.max("poll_ts")).first()[0]).cast("timestamp"))
    store = scratch_path(spark, "incidents")
    update_register(polls.filter(F.col("poll_ts") < latest), store)
    return update_register(polls.filter(F.col("poll_ts") >= latest), store)
