"""Jobs: the Structured Streaming forms, each run over a table replayed as a stream.

Every job keeps its checkpoint and sink in a fresh folder under the checkpoint root, drains
the input, closes the remaining windows with a heartbeat (restarting from the checkpoint) and
returns the sink's content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..grid import MICROS
from ..session import scratch_path
from ..sources.outbox import write_outbox
from ..sources.stored import read_stored
from ..sources.tables import SPECS, table_path
from ..streaming.alerts import TransitionSink
from ..streaming.common import Heartbeat, drain_and_close, file_stream
from ..streaming.triage import triage_stream
from ..streaming.windows import rate_stream, rollup_stream, sliding_sum_stream
from . import rules as R
from . import triage as TP
from .common import table

DAY_US = 86_400 * MICROS


def _stream(spark: SparkSession, data_dir: str, name: str, root: str, ts_col: str):
    schema = SPECS[name].schema
    hb = Heartbeat(spark, root, schema, ts_col)
    data = file_stream(spark, table_path(data_dir, name), schema)
    end = table(spark, data_dir, name).agg(F.max(F.unix_micros(ts_col))).first()[0] or 0
    return hb.with_data(data), hb, end + DAY_US


def _to_table(df: DataFrame, root: str):
    def build():
        return (df.writeStream.format("parquet").option("path", f"{root}/out")
                  .option("checkpointLocation", f"{root}/checkpoint").outputMode("append"))
    return build


def stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud readings streamed in arrival order into 60-second statistics (300 s lateness)."""
    root = scratch_path(spark, "stream-rollup")
    points, hb, end = _stream(spark, data_dir, "cloud_points", root, "ts")
    drain_and_close(_to_table(rollup_stream(points), root), hb, end)
    return spark.read.parquet(f"{root}/out")


def stream_waf_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocked firewall requests per rule over sliding five-minute windows, from a stream."""
    root = scratch_path(spark, "stream-waf")
    s, hb, end = _stream(spark, data_dir, "samples", root, "ts")
    out = sliding_sum_stream(s, "aws_wafv2_blocked_requests_sum", "dimension_Rule", 300, 60)
    drain_and_close(_to_table(out.select(F.col("_key").alias("rule"), "eval_ts",
                                         F.col("total").alias("blocked")), root), hb, end)
    return spark.read.parquet(f"{root}/out")


def stream_booking_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second booking rate by status over one-minute windows, from a stream."""
    root = scratch_path(spark, "stream-booking")
    s, hb, end = _stream(spark, data_dir, "samples", root, "ts")
    out = rate_stream(s, "ticket_booking_total", "status", 60)
    drain_and_close(_to_table(out.select(F.col("_key").alias("status"), "eval_ts", "rate"), root), hb, end)
    return spark.read.parquet(f"{root}/out")


def stream_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending, firing and resolved transitions of the sixteen rules over a sample stream."""
    root = scratch_path(spark, "stream-alerts")
    s, hb, end = _stream(spark, data_dir, "samples", root, "ts")
    hold_max = max(r.hold_s for r in R.RULES) * MICROS
    sink = TransitionSink(root, 300 * MICROS, R.all_states, hold_max)

    def build():
        return s.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")

    drain_and_close(build, hb, end)
    return spark.read.parquet(sink.out).select("alertname", "labels", "eval_ts", "state")


ACCEPTED_SCHEMA = ("cache_key string, poll_ts timestamp, alertname string, severity string, service string, "
                   "priority string")


def stream_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert triage over a stream of polls with per-key cooldown state; payloads go to the
    outbox at most once and accepted alerts to a table."""
    root = scratch_path(spark, "stream-triage")
    polls, hb, end = _stream(spark, data_dir, "alert_polls", root, "poll_ts")
    analyses = table(spark, data_dir, "analyses")
    accepted_path, outbox_path = f"{root}/accepted", f"{root}/outbox"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_outbox(TP.outbox_rows(TP.incidents(batch, analyses)), outbox_path)
        rows = batch.select("cache_key", "poll_ts", F.col("name").alias("alertname"), "severity",
                            "service", "priority")
        # A batch replayed after a stop replaces what it wrote before.
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(accepted_path))
        batch.unpersist()

    out = triage_stream(polls)

    def build():
        return out.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")

    drain_and_close(build, hb, end)
    return read_stored(spark, accepted_path, f"{ACCEPTED_SCHEMA}, batch_id long").drop("batch_id")
