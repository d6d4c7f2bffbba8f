"""Hourly archive, alert episodes and sale openings on hand-built rows."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from turnstile.grid import MINUTE, Grid
from turnstile.operators.rollup import hourly_summary
from turnstile.operators.series import parse_samples
from turnstile.operators.vectors import hold_states
from turnstile.plans import reports
from turnstile.plans.openings import PEAKS, opening_report, platform_peaks
from turnstile.plans.rules import episodes

T0 = dt.datetime(2026, 5, 27)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_hourly_summary_matches_a_sequential_model(spark):
    rnd = random.Random(3)
    rows, series = [], defaultdict(dict)
    for metric in ("requests_total", "queue_depth"):
        for pod in ("a", "b"):
            value = 0.0
            for minute in sorted(rnd.sample(range(300), 60)) + [300]:
                value = rnd.randint(0, 5) if rnd.random() < 0.1 else value + rnd.randint(0, 9)
                row = (metric, json.dumps({"pod": pod, "zone": ""}), at(minute), float(value))
                rows += [row] * rnd.choice([1, 1, 2])
                series[metric, pod][minute] = float(value)
            rows.append((metric, json.dumps({"pod": pod}), at(301), float("nan")))
            rows.append((metric, json.dumps({"pod": pod}), at(302), None))
    rnd.shuffle(rows)
    want = {}
    for (metric, pod), values in series.items():
        before = None
        for minute, v in sorted(values.items()):
            hour = want.setdefault((metric, pod, at(minute // 60 * 60)), {"values": [], "growth": 0.0})
            hour["values"].append(v)
            hour["growth"] += 0 if before is None else v if v < before else v - before
            before = v
    df = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")
    got = hourly_summary(parse_samples(df)).collect()
    assert len(got) == len(want)
    for r in got:
        assert r["labels"].keys() == {"pod"}
        hour = want[r["metric"], r["labels"]["pod"], r["hour_start"]]
        values = hour["values"]
        assert (r["n_samples"], r["min_value"], r["max_value"], r["last_value"]) == (len(values), min(values), max(values), values[-1])
        assert r["mean_value"] == pytest.approx(sum(values) / len(values))
        assert r["growth"] == (hour["growth"] if r["metric"] == "requests_total" else None)


def test_hourly_summary_gathers_no_texts(spark):
    df = spark.createDataFrame([("up", "{}", at(0), 1.0)], "metric string, labels string, ts timestamp, value double")
    nodes, windows = [hourly_summary(parse_samples(df))._jdf.queryExecution().optimizedPlan()], 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Window":
            windows += 1
            assert "string" not in [node.output().apply(i).dataType().typeName() for i in range(node.output().size())]
    assert windows == 2


def test_hourly_summary_keeps_series_without_name_or_labels(spark):
    rows = [(None, '{"a":"1"}', at(0), 1.0), (None, None, at(0), 2.0), ("x_total", None, at(0), 3.0), ("x_total", None, at(61), 5.0),
            ("x_total", "{}", at(1), 4.0), ("", "{}", at(1), 6.0)]
    df = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")
    got = [(r["metric"], r["labels"], r["last_value"], r["growth"]) for r in hourly_summary(parse_samples(df)).collect()]
    assert sorted(got, key=lambda r: r[2]) == [(None, {"a": "1"}, 1.0, None), (None, None, 2.0, None), ("x_total", None, 3.0, 0.0),
                                               ("x_total", {}, 4.0, 0.0), ("x_total", None, 5.0, 2.0), ("", {}, 6.0, None)]


def test_episodes_keep_stretches_that_fire(spark):
    grid = Grid(int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000,
                int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 20 * MINUTE)
    holds = [*range(2, 7), 8, 9, *range(15, 21)]  # fires, stays pending, lasts to the end
    rows = [("HighCpu", "warning", "x", {"db": "x", "team": "other"}, k, at(k), float(k)) for k in holds]
    cond = spark.createDataFrame(rows, "alertname string, severity string, skey string, labels map<string,string>, "
                                       "k long, eval_ts timestamp, value double")
    got = sorted(episodes(hold_states(cond, grid, 3 * MINUTE), grid).collect(), key=lambda r: r["starts_at"])
    assert [(r["starts_at"], r["fired_at"], r["ends_at"], r["peak"]) for r in got] == [
        (at(2), at(5), at(7), 6.0), (at(15), at(18), None, 20.0)]
    assert got[0]["labels"] == {"db": "x", "alertname": "HighCpu", "severity": "warning", "source": "ai-analysis", "team": "infra"}


def test_opening_report_covers_the_window_of_each_opening(spark):
    seoul = lambda minutes: at(minutes) + dt.timedelta(hours=9)
    schedule = spark.createDataFrame(
        [(1, seoul(60), "scheduled"), (1, seoul(60), "scheduled"), (2, seoul(60), "scheduled"), (3, seoul(60), "SCHEDULED"),
         (4, None, "scheduled"), (1, seoul(900), "scheduled")], "game_id long, open_at timestamp_ntz, status string")
    orders = spark.createDataFrame(
        [(1, seoul(45)), (1, seoul(44.9)), (2, seoul(120)), (2, seoul(120.1)), (3, seoul(60)), (1, None), (None, seoul(60))],
        "game_id long, created_at timestamp_ntz")
    minutes = spark.createDataFrame([(at(m), float(v), None, None, None, float(-v)) for m, v in
                                     [(44, 99), (45, 3), (60, 2), (120, 5), (121, 98)]],
                                    "eval_ts timestamp, " + ", ".join(f"{c} double" for c in PEAKS))
    got = {r["open_at"]: tuple(r)[1:] for r in opening_report(schedule, orders, minutes).collect()}
    assert got == {seoul(60): (2, 2, 5.0, None, None, None, -2.0), seoul(900): (1, 0, None, None, None, None, None)}


def test_platform_peaks_read_the_span_of_the_samples_once(spark, sf0001, monkeypatch):
    read, sample_grid = [], reports.sample_grid
    monkeypatch.setattr(reports, "sample_grid", lambda *a: read.append(a) or sample_grid(*a))
    assert platform_peaks(spark, sf0001).columns == ["eval_ts", *PEAKS]
    assert len(read) == 1
