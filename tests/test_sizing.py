"""Requests against use, and capacity against the plan, on values made up for the test."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from turnstile.plans import capacity, sizing

from .metric_rows import START, evaluator_of, flat, growing


def test_percentile_is_a_value_that_occurred(spark):
    uses = [("n", f"web-7f-{'ab'[i % 2]}", "cpu", float(i), 40.0 + i % 2) for i in range(1, 41)]
    odd = [("n", "single", "cpu", 3.0, None), ("n", "idle-a-b", "cpu", None, 9.0), ("n", "free-a-b", "memory", 1.0, 0.0)]
    pods = spark.createDataFrame(uses + odd, "namespace string, pod string, resource string, use double, request double")
    got = {r.workload: tuple(r)[3:] for r in sizing.compare_requests(pods).collect()}
    assert got == {"web": (2, 41.0, 38.0, 40.0, 100 * 38.0 / 41.0), "single": (1, None, 3.0, 3.0, None), "free": (1, 0.0, 1.0, 1.0, None)}


def test_percentile_of_many_uses_is_exact_and_sorts_few(spark):
    rng = random.Random(5)
    uses = {"web": [rng.gauss(5, 3) for _ in range(30_000)], "steady": [2.0] * 5000, "full": [float("inf")] * 60 + [1.0] * 940,
            "odd": [float("nan")] * 60 + [1.0] * 940}
    rows = [("n", f"{name}-7f-a", "cpu", use, 4.0) for name, own in uses.items() for use in own]
    pods = spark.createDataFrame(rows, "namespace string, pod string, resource string, use double, request double").repartition(6)
    got = {r.workload: r.p95_use for r in sizing.compare_requests(pods).collect()}
    assert math.isnan(got.pop("odd"))
    assert got == {"web": sorted(uses["web"])[28_499], "steady": 2.0, "full": float("inf")}
    named = pods.withColumn("workload", sizing.workload(F.col("pod")))
    assert sizing.counts_near_p95(named).count() < 200


def test_requests_from_samples(spark):
    pod = {"namespace": "n", "pod": "web-7f-a"}
    ev = evaluator_of(
        spark, growing("container_cpu_usage_seconds_total", 0.5, container="x", **pod),
        growing("container_cpu_usage_seconds_total", 0.25, container="y", **pod),
        growing("container_cpu_usage_seconds_total", 9.0, container="", **pod),
        flat(sizing.REQUESTS, 1.5, container="x", resource="cpu", **pod), flat(sizing.REQUESTS, 7, container="x", resource="memory", **pod))
    row, = sizing.request_sizing.view(ev).collect()
    assert tuple(row)[:5] == ("n", "web", "cpu", 1, 1.5)
    assert abs(row.p95_use - 0.75) < 1e-9 and abs(row.p95_pct - 50) < 1e-6


def test_scaling_summary(spark):
    def at(minute):
        return START + dt.timedelta(minutes=minute)

    plan = spark.createDataFrame(
        [("s", at(0), 5, 5, "cpu", 0), ("s", at(1), 12, 10, "queue", 2), ("s", at(2), 12, 10, "cpu", 2), ("s", at(3), 1, 2, "cpu", 0),
         ("s", at(4), None, 2, None, None), ("s", at(5), 50, 10, "cpu", 40)],
        "service string, eval_ts timestamp, desired long, replicas long, signal string, shortfall long")
    current = spark.createDataFrame([("s", at(m), c) for m, c in enumerate([4.0, 10.0, 13.0, 6.0, 6.0])],
                                    "service string, eval_ts timestamp, current double")
    got = capacity.scaling_summary(plan, current, {"s": (2, 10)}).collect()
    assert [tuple(r) for r in got] == [("s", 4, 3.0, 5.0, 2, 12, "queue")]
