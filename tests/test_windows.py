"""Trailing windows of one series and several against brute force, with gaps, resets and repeated rows."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from turnstile.grid import MICROS, Grid, grid_of
from turnstile.operators import rollup, series
from turnstile.operators.panels import Evaluator
from turnstile.plans import capacity, reports

START = dt.datetime(2026, 5, 27, tzinfo=dt.timezone.utc)
START_US = int(START.timestamp()) * MICROS
SAMPLE = "metric string, labels string, ts timestamp, value double"


def random_samples(seed):
    rng, rows = random.Random(seed), []
    for pod in "abc":
        second, value = -900, 100.0
        while second < 5400:
            second += rng.choice([15, 15, 30, 60, 61, 900 if pod == "c" else 45])
            value = rng.choice([value + rng.randint(0, 9)] * 9 + [float(rng.randint(0, 5))])
            rows += [("requests_total", json.dumps({"pod": pod}), START + dt.timedelta(seconds=second), value)] * rng.choice([1, 1, 2])
        rows.append(("requests_total", json.dumps({"pod": pod}), START + dt.timedelta(seconds=77), float("nan")))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("minutes", [1, 5, 60])
def test_windows_equal_brute_force(spark, minutes):
    rows, grid = random_samples(minutes), Grid(START_US, START_US + 80 * 60 * MICROS)
    own = defaultdict(set)
    for _, labels, ts, value in rows:
        if value == value:
            own[labels].add((int(ts.timestamp()) * MICROS, value))
    want = {}
    for labels, samples in own.items():
        for k in range(grid.count):
            t = grid.start_us + k * grid.step_us
            inside = sorted(s for s in samples if t - minutes * 60 * MICROS < s[0] <= t)
            if inside:
                values = [v for _, v in inside]
                resets = sum(a for a, b in zip(values, values[1:], strict=False) if b < a)
                want[json.loads(labels)["pod"], k] = (len(values), sum(values), max(values), values[0], values[-1], resets)
    parsed = series.parse_samples(spark.createDataFrame(rows, SAMPLE))
    stats = series.range_stats(parsed, grid, minutes * 60 * MICROS).collect()
    got = {(r["labels"]["pod"], r["k"]): (r["n"], r["total"], r["peak"], r["first_v"], r["last_v"], r["resets"]) for r in stats}
    assert len(stats) == len(got) and got == want


@pytest.mark.parametrize("view", [
    lambda df, grid: series.instant_values(series.parse_samples(df), grid),
    lambda df, grid: series.range_stats(series.parse_samples(df), grid, 300 * MICROS).drop("total"),
    lambda df, grid: series.window_peaks(series.bucket_stats(series.parse_samples(df), grid), grid, {"a": 120 * MICROS, "b": 600 * MICROS}),
], ids=["instant", "windows", "peaks"])
def test_long_histories_are_computed_in_stretches(spark, monkeypatch, view):
    df, grid = spark.createDataFrame(random_samples(7), SAMPLE), Grid(START_US, START_US + 80 * 60 * MICROS)
    plain = lambda out: sorted(map(repr, out.drop("labels", "slice").collect()))
    whole = view(df, grid)
    want, tasks = plain(whole), whole.filter("skey LIKE '%a%'").select(F.spark_partition_id()).distinct().count()
    monkeypatch.setattr(series, "STRETCH", 7)
    parts = view(df, grid)
    assert want and plain(parts) == want
    assert tasks == 1 < parts.filter("skey LIKE '%a%'").select(F.spark_partition_id()).distinct().count()


def test_series_of_a_metric_go_to_more_tasks_in_larger_tables(spark):
    df = spark.createDataFrame([("up", json.dumps({"pod": str(pod)}), START, 1.0) for pod in range(400)], SAMPLE)
    grid = Grid(START_US, START_US, samples=256 * series.TASK_SAMPLES)
    out = series.latest_values(series.parse_samples(df), grid)
    assert out.select(F.spark_partition_id()).distinct().count() > series.SLICES


def test_different_values_at_one_time_all_count(spark):
    sample = ("aws_wafv2_blocked_requests_sum", "{}", START)
    parsed = series.parse_samples(spark.createDataFrame([(*sample, 1.0), (*sample, 3.0), (*sample, 3.0)], SAMPLE))
    row = series.over_time(parsed, Grid(START_US, START_US), 300 * MICROS).first()
    assert (row["total"], row["n"], row["peak"]) == (4.0, 2, 3.0)
    reading = ("applicationelb", "seoul", "TargetResponseTime", "{}", START)
    readings = spark.createDataFrame([(*reading, 1.0), (*reading, 3.0), (*reading, 3.0)],
                                     "service string, region string, metric string, dimensions string, ts timestamp, value double")
    assert [r["value"] for r in rollup.period_rollup(readings).collect()] == [2.0]


def gathering_steps(plan):
    """The steps of a plan that hold many rows at once."""
    children = plan.children()
    for i in range(children.size()):
        yield from gathering_steps(children.apply(i))
    if plan.nodeName() in ("Window", "Aggregate", "Sort", "RepartitionByExpression"):
        yield plan


def reads_directly(step):
    """Whether the rows of a step come from the table with no other such step between."""
    children = step.children()
    return not any(list(gathering_steps(children.apply(i))) for i in range(children.size()))


@pytest.mark.parametrize("view", [
    lambda df, grid: series.instant_values(series.parse_samples(df), grid),
    lambda df, grid: series.increase(series.parse_samples(df), grid, 300 * MICROS),
    lambda df, grid: series.window_peaks(series.bucket_stats(series.parse_samples(df), grid), grid, {"peak": 300 * MICROS}),
    lambda df, grid: series.series_catalog(df),
], ids=["instant", "increase", "peaks", "catalog"])
def test_no_label_maps_are_gathered(spark, tmp_path, view):
    spark.createDataFrame(random_samples(1), SAMPLE).write.parquet(f"{tmp_path}/samples")
    out = view(spark.read.parquet(f"{tmp_path}/samples"), Grid(START_US, START_US + 3600 * MICROS))
    steps = list(gathering_steps(out._jdf.queryExecution().optimizedPlan()))
    assert steps and "labels" in out.columns
    for step in steps:
        rows = step.children().apply(0).output()
        assert "map" not in [rows.apply(i).dataType().typeName() for i in range(rows.size())], step.nodeName()


@pytest.mark.parametrize("view", [
    lambda df, grid: series.latest_values(series.parse_samples(df), grid),
    lambda df, grid: series.bucket_stats(series.parse_samples(df), grid),
    lambda df, grid: series.range_stats(series.parse_samples(df), grid, 300 * MICROS),
    lambda df, grid: reports.top_blocked.view(Evaluator(df.withColumn("metric", F.lit("aws_wafv2_blocked_requests_sum")), grid)),
], ids=["latest", "buckets", "windows", "top"])
def test_number_of_tasks_follows_the_table(spark, view):
    df = spark.createDataFrame(random_samples(1), SAMPLE)
    assert grid_of(df).samples == df.count()
    grid = Grid(START_US, START_US + 600 * MICROS, samples=19 * series.TASK_SAMPLES + 1)
    assert view(df, grid).rdd.getNumPartitions() == 20


@pytest.mark.parametrize("view", [reports.cpu_utilization.view, capacity.cpu_signal, reports.service_cpu_utilization.view],
                         ids=["cpu_utilization", "cpu_replicas", "service_cpu_utilization"])
def test_tasks_that_read_samples_do_not_hold_them(spark, tmp_path, view):
    spark.createDataFrame(random_samples(1), SAMPLE).write.parquet(f"{tmp_path}/samples")
    dealt = lambda tasks: {step.numPartitions() for step in gathering_steps(view(Evaluator(
        spark.read.parquet(f"{tmp_path}/samples"), Grid(START_US, START_US + 600 * MICROS, samples=tasks * series.TASK_SAMPLES),
    ))._jdf.queryExecution().optimizedPlan()) if step.nodeName() == "RepartitionByExpression" and reads_directly(step)}
    assert [dealt(tasks) for tasks in (150, 1000, 5000)] == [{150}, {200}, {500}]


def test_peaks_of_two_windows(spark):
    at = lambda minute: START + dt.timedelta(minutes=minute)
    df = spark.createDataFrame([("flag", "{}", at(m), v) for m, v in ((0, 3.0), (2, 1.0), (7, 2.0), (7, float("nan")))], SAMPLE)
    grid = Grid(START_US, START_US + 12 * 60 * MICROS)
    out = series.window_peaks(series.bucket_stats(series.parse_samples(df), grid), grid, {"short": 180 * MICROS, "long": 300 * MICROS})
    assert {r.k: (r.short, r.long) for r in out.collect()} == {
        0: (3, 3), 1: (3, 3), 2: (3, 3), 3: (1, 3), 4: (1, 3), 5: (None, 1), 6: (None, 1),
        7: (2, 2), 8: (2, 2), 9: (2, 2), 10: (None, 2), 11: (None, 2)}


def test_catalog_joins_label_texts_of_one_series(spark):
    at = lambda second: START + dt.timedelta(seconds=second)
    rows = [("up", '{"a":"1","b":"2"}', at(0), 5.0), ("up", '{"b":"2","a":"1","c":""}', at(0), 5.0),
            ("up", '{"b":"2","a":"1"}', at(9), 4.0), ("up", '{"a":"1","b":"2"}', at(12), None), ("up", "{}", at(3), float("nan"))]
    got = {tuple(r.labels.items()): r[1:] for r in series.series_catalog(spark.createDataFrame(rows, SAMPLE)).select(
        "labels", "n_samples", F.unix_seconds("last_ts") - int(START.timestamp()), "last_value", "max_value").collect()}
    assert got == {(("a", "1"), ("b", "2")): (3, 12, 4.0, 5.0), (): (1, 3, None, None)}
