"""Demand forecast and scaling policy on hand-built sales and telemetry, values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from turnstile.operators import capacity as cap
from turnstile.plans import capacity

from .metric_rows import START, flat, growing
from .test_ticketing_rows import save

OPEN = dt.datetime(2026, 5, 27, 9)  # Seoul wall clock of START
CPU = {"namespace": "ticketing", "container": "app"}


def minutes(n):
    return dt.timedelta(minutes=n)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("capacity")
    save(spark, folder, "stadiums", {"stadium_id": 1, "capacity": 24_001}, {"stadium_id": 2}, {"stadium_id": 3, "capacity": 12_000})
    save(spark, folder, "games", {"game_id": 1, "stadium_id": 1, "game_start_time": dt.datetime(2026, 6, 5)},  # a Friday
         {"game_id": 2, "stadium_id": 2, "game_start_time": dt.datetime(2026, 6, 6)},  # a Saturday
         {"game_id": 3, "stadium_id": 3, "game_start_time": dt.datetime(2026, 6, 5)}, {"game_id": 4, "stadium_id": 9, "game_start_time": OPEN})
    save(spark, folder, "ticket_open_schedule", {"game_id": 3, "open_at": OPEN - minutes(60), "status": "scheduled"},
         {"game_id": 1, "open_at": OPEN + minutes(16), "status": "scheduled"}, {"game_id": 2, "open_at": OPEN + minutes(30), "status": "scheduled"},
         {"game_id": 2, "open_at": OPEN, "status": "Scheduled"}, {"game_id": 4, "open_at": OPEN, "status": "scheduled"}, {"game_id": 1, "status": "scheduled"})
    rows = [*flat("aws_sqs_approximate_number_of_messages_visible_average", 16, dimension_QueueName="tickets")]
    for service, used, replicas in (("game-service", 1.5, 3), ("auth-service", 0.72, 2), ("order-service", 0.2, 4)):
        pod = {**CPU, "pod": f"{service}-7d9f8-x2k4p"}
        rows += [*growing("container_cpu_usage_seconds_total", used, **pod), *flat("kube_pod_container_resource_requests", 1, resource="cpu", **pod),
                 *flat("kube_deployment_status_replicas_available", replicas, namespace="ticketing", deployment=service)]
    save(spark, folder, "samples", *(dict(zip(("metric", "labels", "ts", "value"), r, strict=True)) for r in rows))
    return str(folder)


def test_demand_of_games(spark, folder):
    got = {(r["game_id"], r["service"]): r["demand"] for r in capacity.game_demand(spark, folder).collect()}
    of = lambda game: [got[game, s] for s in ("waiting-room-service", "ticket-service", "order-service")]
    # 6, 4 and 3 replicas for 24,000 seats, 1.3 times as many on weekends, rounded up.
    assert (of(1), of(2), of(3)) == ([7, 5, 4], [8, 6, 4], [3, 2, 2]) and len(got) == 15


def test_sales_are_active_around_their_opening(spark, folder):
    ticks = [(r["game_id"], (r["tick"] - OPEN) // minutes(1)) for r in capacity.active_sales(spark, folder).collect()]
    assert sorted(t for g, t in ticks if g == 3) == [-75, -60, -45, -30, -15, 0]
    assert sorted(t for g, t in ticks if g == 1) == [15, 30, 45, 60, 75]
    assert sorted(t for g, t in ticks if g == 2) == [15, 30, 45, 60, 75, 90]


def test_forecast_is_the_largest_demand(spark, folder):
    out = capacity.demand_forecast(spark, folder).filter("service = 'waiting-room-service'")
    near = out.filter(F.col("tick").between(OPEN - minutes(90), OPEN + minutes(105)))
    got = {(r["tick"] - OPEN) // minutes(1): r["forecast"] for r in near.collect()}
    assert got == {-90: 0, **{t: 3 for t in range(-75, 15, 15)}, **{t: 8 for t in range(15, 105, 15)}, 105: 0}


def test_replicas_by_queue_and_cpu(spark, folder):
    assert {tuple(r)[::2] for r in capacity.queue_replicas(spark, folder).collect()} == {("tickets", 4)}
    # 150% of the request is 2.14 times the target; 72% is within its tolerance; 20% asks for fewer.
    assert {tuple(r)[::2] for r in capacity.cpu_replicas(spark, folder).collect()} == {("game-service", 7), ("auth-service", 2), ("order-service", 2)}


def test_plan_takes_the_largest_signal_within_its_bounds(spark, folder):
    rows = {r["service"]: tuple(r)[2:] for r in capacity.capacity_plan(spark, folder).filter(F.col("eval_ts") == START + minutes(15)).collect()}
    assert rows == {
        "game-service": (7, 7, "cpu", 0), "ticket-worker-service": (4, 4, "queue", 0), "waiting-room-service": (8, 4, "forecast", 4),
        "ticket-service": (6, 5, "forecast", 1), "seat-lock-service": (6, 4, "forecast", 2), "auth-service": (6, 2, "forecast", 4),
        "order-service": (4, 4, "forecast", 0), "ai-chatbot-service": (None, 2, None, 0), "admin-service": (None, 2, None, 0)}


def test_equal_signals_count_in_order(spark):
    signals = spark.createDataFrame([("game-service", 0, "cpu", 5), ("game-service", 0, "queue", 5), ("order-service", 0, "cpu", 1)],
                                    "service string, k long, signal string, replicas long")
    base = spark.createDataFrame([("game-service", 0, START), ("order-service", 0, START)], "service string, k long, eval_ts timestamp")
    assert {tuple(r)[:1] + tuple(r)[2:] for r in cap.capacity_plan(signals, base).collect()} == {("game-service", 5, 5, "queue", 0), ("order-service", 1, 2, "cpu", 0)}
