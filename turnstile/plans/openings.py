"""Job: how the platform behaved around every ticket sale opening."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..grid import MINUTE
from ..operators.capacity import LEAD_US, TRAIL_US, wall_micros
from . import capacity, reports
from .common import table

SEOUL_OFFSET_US = 9 * 60 * MINUTE
PEAKS = ["peak_rps", "peak_error_pct", "peak_p95", "peak_waiting", "peak_gap"]


def platform_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, errors, latency, waiting users and missing replicas at each minute: ``eval_ts`` and the
    columns of ``PEAKS``. All share one evaluator, so panels over one metric share its pass over the samples."""
    ev = reports.evaluator(spark, data_dir)
    application = reports.request_rate.view(ev).filter("family = 'application'")
    parts = [
        application.groupBy("eval_ts").agg(F.sum("rps").alias("peak_rps")),
        reports.http_error_pct.view(ev).select("eval_ts", F.col("pct_5xx").alias("peak_error_pct")),
        reports.latency_quantiles.view(ev).select("eval_ts", F.col("server_p95").alias("peak_p95")),
        reports.waiting_users.view(ev).select("eval_ts", F.col("max_users").alias("peak_waiting")),
        capacity.forecast_vs_replicas(spark, data_dir, ev).select("eval_ts", F.col("gap").alias("peak_gap")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy("eval_ts").agg(*[F.max(F.col(c).cast("double")).alias(c) for c in PEAKS])


def opening_report(schedule: DataFrame, orders: DataFrame, minutes: DataFrame) -> DataFrame:
    """One row per opening time of a scheduled sale, from 15 minutes before it to 60 minutes after,
    both included: games opening then, their orders, and the largest values of ``minutes``
    (``eval_ts`` on whole minutes and the columns of ``PEAKS``).

    Each opening is spread over the minutes of its window and meets the telemetry by equal minute.
    An opening without orders or telemetry keeps its row."""
    sales = schedule.filter("status = 'scheduled' AND open_at IS NOT NULL").select("open_at", "game_id").distinct()
    openings = sales.groupBy("open_at").agg(F.count("game_id").alias("games"))

    since = wall_micros(F.col("created_at")) - wall_micros(F.col("open_at"))
    ordered = (orders.select("game_id", "created_at").join(sales, "game_id")
                     .filter(since.between(-LEAD_US, TRAIL_US)).groupBy("open_at").agg(F.count("*").alias("orders")))

    opened = wall_micros(F.col("open_at")) - SEOUL_OFFSET_US
    minute = F.explode(F.sequence(F.ceil((opened - LEAD_US) / MINUTE), F.floor((opened + TRAIL_US) / MINUTE)))
    peaks = (openings.select("open_at", minute.alias("minute"))
                     .join(minutes.withColumn("minute", F.floor(F.unix_micros("eval_ts") / MINUTE)), "minute")
                     .groupBy("open_at").agg(*[F.max(c).alias(c) for c in PEAKS]))
    return (openings.join(ordered, "open_at", "left").join(peaks, "open_at", "left")
                    .select("open_at", "games", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), *PEAKS))


def sale_opening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand, errors, latency, waiting users and missing replicas around every sale opening."""
    return opening_report(table(spark, data_dir, "ticket_open_schedule"), table(spark, data_dir, "ticket_orders"),
                          platform_peaks(spark, data_dir))
