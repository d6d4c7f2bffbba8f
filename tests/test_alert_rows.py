"""Routes, digests and texts of firing alerts, and triage of streamed polls, on records made up for the tests."""

import datetime as dt
import json

import pytest

from turnstile.plans import rules, streams, triage

from .metric_rows import START, flat
from .test_ticketing_rows import save


@pytest.fixture(scope="module")
def telemetry(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("alerts")
    rows = [*flat("aws_rds_cpuutilization_average", 90, dimension_DBInstanceIdentifier="db", namespace="data"),
            *flat("aws_applicationelb_un_healthy_host_count_average", 2, dimension_TargetGroup="tg", namespace="data"),
            *flat("kube_pod_status_phase", 1, phase="Pending", pod="p", namespace="shop")]
    save(spark, folder, "samples", *(dict(zip(("metric", "labels", "ts", "value"), r, strict=True)) for r in rows))
    return str(folder)


def test_each_alert_has_one_route(spark, telemetry):
    rows = rules.alert_routes(spark, telemetry).groupBy("alertname", "route").count().collect()
    # They fire from minute 5, 3 and 10 to minute 15.
    assert {tuple(r) for r in rows} == {("RDSHighCPU", "null", 11), ("ALBUnhealthyHost", "pager", 13), ("PodPendingTooLong", "runtime", 6)}


def test_digest_groups_alerts_by_namespace(spark, telemetry):
    got = {(r["namespace"], (r["interval_start"] - START).seconds // 60): (r["n_rows"], r["alertnames"]) for r in rules.alert_digest(spark, telemetry).collect()}
    both = ["ALBUnhealthyHost", "RDSHighCPU"]
    assert got == {("data", 0): (2, both[:1]), ("data", 5): (10, both), ("data", 10): (10, both), ("data", 15): (2, both),
                   ("shop", 10): (5, ["PodPendingTooLong"]), ("shop", 15): (1, ["PodPendingTooLong"])}


def test_annotations_are_filled_in(spark, telemetry):
    got = {r["alertname"]: r["description"] for r in rules.alert_annotations(spark, telemetry).collect()}
    assert got["ALBUnhealthyHost"] == "2 hosts of tg are unhealthy."
    assert got["PodPendingTooLong"] == "Pod shop/p has been pending for ten minutes." and len(got) == 3


@pytest.fixture(scope="module")
def polls(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("polls")
    alert = lambda name: {"labels": {"alertname": name, "severity": "critical", "service": "order-service", "namespace": "shop"},
                          "annotations": {"summary": f"{name} fires"}, "fingerprint": name.lower(), "status": {"state": "active"}}
    rows = [{"poll_id": i, "cluster": "main", "poll_ts": START + dt.timedelta(minutes=m), "body": json.dumps([alert(n) for n in names])}
            for i, (m, names) in enumerate([(0, ["DiskFull"]), (5, ["DiskFull", "PodDown"]), (25, ["DiskFull", "DiskFull"]), (30, ["DiskFull"]), (200, ["PodDown"])])]
    save(spark, folder, "alert_polls", *rows)
    save(spark, folder, "analyses")
    return str(folder)


def test_streamed_triage_equals_batch_triage(spark, polls):
    streamed = {(r["cache_key"], (r["poll_ts"] - START).seconds // 60) for r in streams.stream_triage(spark, polls).collect()}
    assert streamed == {("DiskFull:diskfull", 0), ("PodDown:poddown", 5), ("DiskFull:diskfull", 30), ("PodDown:poddown", 200)}
    assert streamed == {(r["cache_key"], (r["poll_ts"] - START).seconds // 60) for r in triage.alert_triage(spark, polls).collect()}


def test_analysis_requests_hold_what_is_known(spark, polls):
    row = triage.analysis_requests(spark, polls).filter("cache_key LIKE 'Pod%'").first()
    assert (row["name"], row["summary"], row["namespace"]) == ("PodDown", "PodDown fires", "shop")
    assert json.loads(row["labels_json"])["service"] == "order-service" and "PodDown fires" in row["question"]
