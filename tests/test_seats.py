"""Seat upkeep and late readings on a few rows made up for the test."""

import datetime as dt
from decimal import Decimal

from turnstile.operators.rollup import period_rollup
from turnstile.plans import ingest, seats
from turnstile.session import scratch_path
from turnstile.sources.tables import SPECS

T0 = dt.datetime(2026, 5, 1, 12)


def later(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def make(spark, name, rows):
    return spark.createDataFrame(rows, SPECS[name].schema)


def test_locks_run_out(spark):
    inventory = make(spark, "game_seats", [
        (1, 1, 1, "LOCKED", None, T0), (2, 1, 2, "LOCKED", None, T0), (3, 1, 3, "LOCKED", None, T0), (4, 1, 3, "SOLD", None, T0),
        (5, 1, 4, "LOCKED", None, later(1)), (6, 1, 5, "locked", None, T0), (7, 1, 6, None, None, later(301)), (8, 1, None, "LOCKED", None, T0)])
    orders = make(spark, "ticket_orders", [(1, 1, 1, 1, "CANCELED", 0, T0), (2, 1, 1, 2, None, 0, T0), (3, 1, 1, 2, None, 0, T0)])
    released = seats.stale_locks(inventory, orders)
    assert {r.game_seat_id: r.new_status for r in released.collect()} == {1: "AVAILABLE", 2: "SOLD", 3: "SOLD", 8: "AVAILABLE"}
    after = seats.release_locks(inventory, released)
    assert {r.game_seat_id: r.status for r in after.collect()} == {
        1: "AVAILABLE", 2: "SOLD", 3: "SOLD", 4: "SOLD", 5: "LOCKED", 6: "locked", 7: None, 8: "AVAILABLE"}


def test_seats_entered_twice_become_one(spark):
    places = make(spark, "seats", [(1, 1, 1, "A", "1", T0), (2, 1, 1, " a", "1 ", T0), (3, 1, None, "A", "1", T0),
                                   (4, 1, None, "A", "1", T0), (5, 1, 1, None, "1", T0), (6, 1, 1, None, "1", T0)])
    inventory = make(spark, "game_seats", [
        (1, 1, 1, "SOLD", Decimal(5), T0), (2, 1, 2, "AVAILABLE", None, later(9)), (3, 1, 3, None, None, T0), (4, 1, 4, None, None, T0),
        (5, 2, 99, "HELD", None, T0), (6, 2, 99, "HELD", None, T0)])
    replaced = seats.seat_replacements(places)
    assert sorted(map(tuple, replaced.collect())) == [(2, 1), (6, 5)]
    got = seats.merge_inventory(inventory, replaced)
    assert sorted((r.game_seat_id, r.seat_id, r.merged) for r in got.collect()) == [(1, 1, 2), (3, 3, 1), (4, 4, 1), (6, 99, 2)]


def test_late_readings_correct_what_was_published(spark):
    def reading(metric, second, value, received):
        return "rds", "r", metric, '{"db":"x"}', later(second), value, later(received)

    points = make(spark, "cloud_points", [
        reading("Load", 0, 1.0, 360), reading("Load", 1, 3.0, 361), reading("Load", 1, 3.0, 361), reading("Load", 2, None, 999),
        reading("Load", 60, 5.0, 999), reading("RequestCount", 0, 2.0, 1)])
    path = scratch_path(spark, "statistics")
    late = ingest.correct_statistics(points, path)
    assert sorted((r.window_start, r.published, r.corrected, r.late_readings) for r in late.collect()) == [
        (T0, 1.0, 2.0, 1), (later(60), None, 5.0, 1)]
    stored = ingest.statistics_at(spark, path).read()
    assert sorted(r.value for r in stored.collect()) == sorted(r.value for r in period_rollup(points).collect()) == [2.0, 2.0, 5.0]
