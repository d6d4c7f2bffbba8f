"""Jobs: sale-driven demand forecast and the replica plan of the scaling policy."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import label, safe_div
from ..operators import capacity as cap
from ..operators.panels import Evaluator, Measure, by_labels, panel
from .common import table
from .reports import evaluator, service_cpu

# The forecast season: 15-minute Seoul wall-clock ticks from its first day up to, not
# including, the day after its last.
SEASON_START = dt.datetime(2026, 3, 21)
SEASON_END = dt.datetime(2026, 10, 11)


def season_ticks() -> cap.Ticks:
    return cap.Ticks(SEASON_START, SEASON_END)


def active_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 15-minute tick paired with the scheduled sales open around it."""
    schedule = table(spark, data_dir, "ticket_open_schedule")
    return cap.active_sales(schedule, season_ticks()).select("tick", "game_id", "open_at")


def game_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica demand per game and weighted service."""
    return cap.game_demand(table(spark, data_dir, "games"), table(spark, data_dir, "stadiums"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required replicas per weighted service at every tick of the season."""
    out = cap.demand_forecast(table(spark, data_dir, "ticket_open_schedule"),
                              table(spark, data_dir, "games"),
                              table(spark, data_dir, "stadiums"), season_ticks())
    return out.select("service", "tick", "forecast")


def _evaluator(spark: SparkSession, data_dir: str):
    return evaluator(spark, data_dir)


def queue_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workers needed per queue and minute from the latest usable visible-message backlog."""
    ev = replace(_evaluator(spark, data_dir), skip_unusable=True)
    p = panel(ev, [Measure("visible", QUEUE_METRIC)], {"queue": by_labels("dimension_QueueName")["dimension_QueueName"]})
    return p.select("queue", "eval_ts", cap.queue_replicas(F.col("visible")).alias("replicas"))


def cpu_signal(ev) -> DataFrame:
    """Per service and instant, the replicas the CPU rule asks for (``service, k, eval_ts, replicas``)."""
    util = service_cpu(ev).filter(F.col("used").isNotNull() & F.col("req").isNotNull())
    util = util.select("service", "k", "eval_ts",
                       (F.lit(100.0) * safe_div(F.col("used"), F.col("req"))).alias("pct"))
    current = panel(ev, [Measure("current", "kube_deployment_status_replicas_available")],
                    {"service": by_labels("deployment")["deployment"]})
    j = util.join(current.select("service", "k", "current"), ["service", "k"])
    return j.select("service", "k", "eval_ts", cap.cpu_replicas(F.col("current"), F.col("pct")).alias("replicas"))


def cpu_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicas the CPU rule asks for per service and minute."""
    return cpu_signal(_evaluator(spark, data_dir)).filter(F.col("replicas").isNotNull()) \
        .select("service", "eval_ts", "replicas")


def forecast_at_instants(ev, schedule: DataFrame, games: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Demand forecast of the weighted services at the latest 15-minute Seoul tick at or
    before each grid instant: ``service, k, forecast``."""
    grid = ev.grid
    offset = 9 * 3600 * 1_000_000  # Seoul wall clock is UTC + 9 h all year
    first = (grid.start_us + offset) // cap.QUARTER_US * cap.QUARTER_US
    last = (grid.start_us + grid.last_index * grid.step_us + offset) // cap.QUARTER_US * cap.QUARTER_US
    ticks = cap.Ticks.from_micros(first, last + cap.QUARTER_US)
    fc = cap.demand_forecast(schedule, games, stadiums, ticks).select("service", F.col("k").alias("tk"), "forecast")
    instants = grid.indices(schedule.sparkSession).select(
        "k", ((F.lit(grid.start_us) + F.col("k") * F.lit(grid.step_us) + F.lit(offset) - F.lit(first))
              / F.lit(cap.QUARTER_US)).cast("long").alias("tk"))
    return instants.join(fc, "tk").select("service", "k", "forecast")


QUEUE_METRIC = "aws_sqs_approximate_number_of_messages_visible_average"
CPU_GAUGES = ("kube_deployment_status_replicas_available", "kube_pod_container_resource_requests")
CPU_USED = "container_cpu_usage_seconds_total"


def capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and minute, the replicas the scaling policy chooses from its signals, all of which
    are cut from one stored pass over the samples."""
    ev = replace(_evaluator(spark, data_dir), instant_set=(QUEUE_METRIC, *CPU_GAUGES), range_set=(CPU_USED,)).materialize()
    fc = forecast_at_instants(ev, table(spark, data_dir, "ticket_open_schedule"),
                              table(spark, data_dir, "games"), table(spark, data_dir, "stadiums"))
    queue = panel(ev, [Measure("visible", QUEUE_METRIC)], {})
    signals = (fc.select("service", "k", F.lit("forecast").alias("signal"), F.col("forecast").alias("replicas"))
               .unionByName(queue.select(F.lit("ticket-worker-service").alias("service"), "k",
                                         F.lit("queue").alias("signal"),
                                         cap.queue_replicas(F.col("visible")).alias("replicas")))
               .unionByName(cpu_signal(ev).select("service", "k", F.lit("cpu").alias("signal"), "replicas")))
    services = F.explode(F.array(*[F.lit(s) for s in cap.POLICY_BOUNDS]))
    base = ev.grid.indices(spark).select("k", ev.grid.instant(F.col("k")).alias("eval_ts"),
                                         services.alias("service"))
    return cap.capacity_plan(signals, base)


def autoscaler_service(labels: Column) -> Column:
    """Service of an autoscaler: its name without the leading ``autoscale-`` and a trailing
    ``-p<digits>``, plus ``-service``."""
    name = label(labels, "horizontalpodautoscaler")
    core = F.regexp_replace(F.regexp_replace(name, "^autoscale-", ""), "-p[0-9]+$", "")
    return F.concat(core, F.lit("-service"))


def forecast_vs_replicas(spark: SparkSession, data_dir: str, ev: Evaluator | None = None) -> DataFrame:
    """Demand forecast against the replicas each service's autoscalers report, per minute. ``ev`` is an
    evaluator over the samples of the folder, where the caller has one."""
    ev = replace(ev or _evaluator(spark, data_dir), skip_unusable=True, _cache={})
    fc = forecast_at_instants(ev, table(spark, data_dir, "ticket_open_schedule"),
                              table(spark, data_dir, "games"), table(spark, data_dir, "stadiums"))
    cur = panel(ev, [Measure("current", "kube_horizontalpodautoscaler_status_current_replicas")],
                {"service": autoscaler_service})
    out = cur.filter(F.col("current").isNotNull()).join(fc, ["service", "k"], "left")
    return out.select("service", "eval_ts", F.col("forecast").cast("long").alias("forecast"), "current",
                      (F.col("forecast") - F.col("current")).alias("gap"))


def scaling_summary(plan: DataFrame, current: DataFrame, bounds: dict[str, tuple[int, int]] = cap.POLICY_BOUNDS) -> DataFrame:
    """One row per service over the instants where ``plan`` has a desired count and ``current`` (``service,
    eval_ts, current``) a reported one: replica-minutes that were missing and that stood idle, minutes above
    the upper limit, and the highest need with the signal that first asked for it."""
    policy = cap.policy_frame(plan.sparkSession, bounds)
    rows = (plan.filter("desired IS NOT NULL").join(current.filter("current IS NOT NULL"), ["service", "eval_ts"])
                .join(F.broadcast(policy), "service"))
    desired, reported = F.col("desired"), F.col("current")
    earliest = F.struct("desired", -F.unix_micros("eval_ts"))
    return rows.groupBy("service").agg(
        F.count("*").alias("minutes"), F.sum(F.greatest(desired - reported, F.lit(0.0))).alias("missing"),
        F.sum(F.greatest(reported - F.greatest(desired, "lo"), F.lit(0.0))).alias("idle"),
        F.count(F.when(F.col("shortfall") > 0, 1)).alias("capped_minutes"), F.max("desired").alias("peak_desired"),
        F.max_by("signal", earliest).alias("peak_signal"))


def scaling_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and idle capacity of each service against the plan of the scaling policy."""
    current = panel(_evaluator(spark, data_dir), [Measure("current", "kube_horizontalpodautoscaler_status_current_replicas")],
                    {"service": autoscaler_service})
    return scaling_summary(capacity_plan(spark, data_dir), current)
