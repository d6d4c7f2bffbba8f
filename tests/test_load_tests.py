"""The load test report: values and colours by hand, and updates from newer minutes alone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from turnstile.plans import load_tests

from .metric_rows import START, flat, growing

SEATS = {"application": "game-service", "uri": "/games/{id}/seats"}
POD = {"namespace": "ticketing", "container": "app", "pod": "game-service-7d9f8-x2k4p"}


@pytest.fixture(scope="module")
def history(spark):
    http = "http_server_requests_seconds"
    rows = [*growing(f"{http}_count", 2, **SEATS), *growing(f"{http}_sum", 3, **SEATS),
            *flat("aws_wafv2_blocked_requests_sum", 4, dimension_WebACL="web", dimension_Rule="bots"),
            *flat("aws_wafv2_blocked_requests_sum", 6, dimension_Rule="ALL"),
            *flat("kube_node_status_condition", 1, node="n1", condition="Ready", status="true")]
    rows[-3] = (*rows[-3][:3], float("nan"))
    peak = ("aws_wafv2_blocked_requests_sum", '{"dimension_Rule":"ALL"}', START + dt.timedelta(seconds=30), 50.0)
    return spark.createDataFrame([*rows, peak], "metric string, labels string, ts timestamp, value double")


def report(df):
    return {(r["panel"], r["series"]): (r["last_value"], r["max_value"], r["level"]) for r in df.collect()}


def test_values_and_colours(history, tmp_path):
    got = report(load_tests.update_load_test(history, str(tmp_path / "report")))
    assert got.pop(("seat_latency", "avg")) == (pytest.approx(1500), pytest.approx(1500), "yellow")
    assert got == {("firewall", "web / bots blocked"): (4, 4, None), ("firewall", " blocked"): (6, 50, None),
                   ("ready_nodes", "Ready Nodes"): (1, 1, "green")}


def test_updates_from_newer_minutes_equal_one_run(spark, sf0001, tmp_path):
    history = spark.read.parquet(f"{sf0001}/samples.parquet")
    first, last = history.agg(F.min("ts"), F.max("ts")).first()
    whole = report(load_tests.update_load_test(history, str(tmp_path / "one")))
    for share in (0.4, 0.7, 1, 1):
        got = report(load_tests.update_load_test(history.filter(F.col("ts") <= first + share * (last - first)), str(tmp_path / "two")))
    assert len(whole) > 10 and got == whole


def test_no_samples(history, tmp_path):
    assert load_tests.update_load_test(history.limit(0), str(tmp_path / "none")).count() == 0
