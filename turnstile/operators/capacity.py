"""Demand forecast around ticket sales and the replica counts a scaling policy derives from it.

Sale times are Seoul wall clock (``timestamp_ntz``). Wall-clock values are turned into
microseconds through the UTC session zone, which keeps their digits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_US = 60_000_000
QUARTER_US = 15 * MIN_US

# Forecast weight per service: replicas wanted for a full 24,000-seat venue.
FORECAST_WEIGHTS = {
    "ticket-service": 4,
    "seat-lock-service": 4,
    "waiting-room-service": 6,
    "auth-service": 4,
    "order-service": 3,
}
DEFAULT_CAPACITY = 24000
# Sales count as active from 15 minutes before opening to 60 minutes after, both included.
LEAD_US = 15 * MIN_US
TRAIL_US = 60 * MIN_US

# Replica bounds (min, max) per service.
POLICY_BOUNDS = {
    "ticket-worker-service": (2, 4),
    "ticket-service": (2, 5),
    "seat-lock-service": (2, 4),
    "waiting-room-service": (2, 4),
    "auth-service": (2, 2),
    "game-service": (2, 10),
    "order-service": (2, 4),
    "ai-chatbot-service": (2, 2),
    "admin-service": (2, 2),
}
QUEUE_MESSAGES_PER_REPLICA = 5
CPU_TARGET_PCT = 70
CPU_TOLERANCE = 0.1


def wall_micros(col: Column) -> Column:
    """Microseconds of a wall-clock (ntz) value, read as if it were UTC."""
    return F.unix_micros(col.cast("timestamp"))


def micros_to_wall(col: Column) -> Column:
    return F.timestamp_micros(col).cast("timestamp_ntz")


def to_micros(value: dt.datetime) -> int:
    return int(value.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


class Ticks:
    """Wall-clock instants ``start + k * step`` for ``start <= t < end``."""

    def __init__(self, start: dt.datetime, end: dt.datetime, step_us: int = QUARTER_US):
        self.start_us = to_micros(start)
        self.end_us = to_micros(end)
        self.step_us = step_us
        self.count = max(0, -(-(self.end_us - self.start_us) // step_us))

    @classmethod
    def from_micros(cls, start_us: int, end_us: int, step_us: int = QUARTER_US) -> "Ticks":
        t = cls.__new__(cls)
        t.start_us, t.end_us, t.step_us = start_us, end_us, step_us
        t.count = max(0, -(-(end_us - start_us) // step_us))
        return t

    def tick(self, k: Column) -> Column:
        return micros_to_wall(F.lit(self.start_us) + k * F.lit(self.step_us))

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.range(0, self.count).select(F.col("id").alias("k"))


def _weights_column(weights: dict[str, int]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(s).alias("service"), F.lit(w).alias("weight"))
                               for s, w in weights.items()]))


def active_sales(schedule: DataFrame, ticks: Ticks, lead_us: int = LEAD_US,
                 trail_us: int = TRAIL_US) -> DataFrame:
    """Pair each tick with the schedule rows whose sale is open around it.

    A row is active at tick ``t`` when its status is exactly ``scheduled``, ``open_at`` is set and
    ``open_at - lead <= t <= open_at + trail``. The ticks covering a row are computed from its
    own ``open_at`` (an interval join without a join), so every row is expanded on its own.
    Repeated schedule rows give repeated output rows. Adds ``k`` and ``tick``."""
    live = schedule.filter((F.col("status") == "scheduled") & F.col("open_at").isNotNull())
    off = wall_micros(F.col("open_at")) - F.lit(ticks.start_us)
    lo = F.greatest(F.lit(0).cast("long"), F.ceil((off - F.lit(lead_us)) / F.lit(ticks.step_us)).cast("long"))
    hi = F.least(F.lit(ticks.count - 1).cast("long"),
                 F.floor((off + F.lit(trail_us)) / F.lit(ticks.step_us)).cast("long"))
    return (live.withColumn("_lo", lo).withColumn("_hi", hi)
                .filter(F.col("_lo") <= F.col("_hi"))
                .withColumn("k", F.explode(F.sequence("_lo", "_hi")))
                .withColumn("tick", ticks.tick(F.col("k")))
                .drop("_lo", "_hi"))


def is_weekend(col: Column) -> Column:
    """Saturday or Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(col).isin(1, 7)


def game_demand(games: DataFrame, stadiums: DataFrame,
                weights: dict[str, int] = FORECAST_WEIGHTS) -> DataFrame:
    """Replicas each weighted service needs for a game:
    ``ceil(weight * coalesce(capacity, 24000) * f / 24000)`` with ``f`` 1.3 on weekend games,
    computed exactly on integers as ``(weight * capacity * m + 239999) div 240000``."""
    venue = stadiums.select("stadium_id", "capacity")
    joined = games.select("game_id", "stadium_id", "game_start_time").join(venue, "stadium_id")
    m = F.when(is_weekend(F.col("game_start_time")), F.lit(13)).otherwise(F.lit(10)).cast("long")
    cap = F.coalesce(F.col("capacity"), F.lit(DEFAULT_CAPACITY)).cast("long")
    out = joined.select("game_id", _weights_column(weights).alias("w"), cap.alias("cap"), m.alias("m"))
    num = F.col("w.weight").cast("long") * F.col("cap") * F.col("m") + F.lit(239999)
    return out.select("game_id", F.col("w.service").alias("service"),
                      F.floor(num / F.lit(240000)).cast("long").alias("demand"))


def demand_forecast(schedule: DataFrame, games: DataFrame, stadiums: DataFrame, ticks: Ticks,
                    weights: dict[str, int] = FORECAST_WEIGHTS) -> DataFrame:
    """Per weighted service and tick, the largest demand over active sales; 0 when none."""
    spark = schedule.sparkSession
    active = active_sales(schedule.select("game_id", "open_at", "status"), ticks).select("game_id", "k")
    demand = game_demand(games, stadiums, weights)
    peak = (active.join(demand, "game_id")
                  .groupBy("service", "k").agg(F.max("demand").alias("forecast")))
    grid = ticks.frame(spark).select("k", _weights_column(weights).alias("w")) \
        .select("k", F.col("w.service").alias("service"))
    return (grid.join(peak, ["service", "k"], "left")
                .select("service", ticks.tick(F.col("k")).alias("tick"),
                        F.coalesce(F.col("forecast"), F.lit(0)).cast("long").alias("forecast"),
                        "k"))


def queue_replicas(depth: Column) -> Column:
    """Workers needed for a queue depth: ``ceil(depth / 5)``."""
    return F.ceil(depth / F.lit(QUEUE_MESSAGES_PER_REPLICA)).cast("long")


def cpu_replicas(current: Column, utilization_pct: Column) -> Column:
    """Replicas the CPU rule asks for: unchanged within 10% of the 70% target, else
    ``ceil(current * utilization / 70)``."""
    ratio = utilization_pct / F.lit(float(CPU_TARGET_PCT))
    return F.when(F.abs(ratio - 1) <= CPU_TOLERANCE, F.ceil(current).cast("long")) \
        .otherwise(F.ceil(current * ratio).cast("long"))


SIGNAL_ORDER = ("forecast", "queue", "cpu")


def policy_frame(spark: SparkSession, bounds: dict[str, tuple[int, int]] = POLICY_BOUNDS) -> DataFrame:
    rows = F.explode(F.array(*[F.struct(F.lit(s).alias("service"), F.lit(lo).alias("lo"),
                                        F.lit(hi).alias("hi")) for s, (lo, hi) in bounds.items()]))
    return spark.range(1).select(rows.alias("p")).select("p.*")


def capacity_plan(signals: DataFrame, base: DataFrame,
                  bounds: dict[str, tuple[int, int]] = POLICY_BOUNDS) -> DataFrame:
    """The scaling policy's choice per row of ``base`` (``service, k, eval_ts``) from signal rows
    ``service, k, signal, replicas``: the largest signal (ties in the order forecast, queue,
    cpu), clamped to the service's bounds, with the shortfall above the maximum. With no
    signal ``desired`` is NULL and the service stays at its minimum."""
    rank = F.when(F.col("signal") == "forecast", 0).when(F.col("signal") == "queue", 1).otherwise(2)
    order = F.struct(F.col("replicas"), (-rank).alias("r"))
    best = (signals.filter(F.col("replicas").isNotNull())
                   .groupBy("service", "k")
                   .agg(F.max("replicas").cast("long").alias("desired"),
                        F.max_by("signal", order).alias("signal")))
    policy = policy_frame(base.sparkSession, bounds)
    out = base.join(F.broadcast(policy), "service").join(best, ["service", "k"], "left")
    desired = F.col("desired")
    return out.select("service", "eval_ts", desired.alias("desired"),
                      F.least(F.greatest(desired, F.col("lo")), F.col("hi")).cast("long").alias("replicas"),
                      "signal",
                      F.greatest(desired - F.col("hi"), F.lit(0)).cast("long").alias("shortfall"))
