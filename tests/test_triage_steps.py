"""Each step of alert triage on hand-built alerts and analyses, all made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from turnstile.operators import triage as T
from turnstile.plans import triage as plans

NOW = dt.datetime(2026, 6, 1, 12)
ALERT = ("poll_id long, pos int, poll_ts timestamp, alertname string, severity string, labels map<string,string>, "
         "fingerprint string, starts_at string, state string, summary string")


def alerts(spark, *rows):
    defaults = {"poll_id": 1, "poll_ts": NOW, "alertname": "DiskFull", "severity": "warning", "labels": {}, "state": "active"}
    names = [c.split()[0] for c in ALERT.split(", ")]
    return spark.createDataFrame([tuple({"pos": i, **defaults, **row}.get(c) for c in names) for i, row in enumerate(rows)], ALERT)


def test_actionable_alerts_and_their_keys(spark):
    df = alerts(spark, {"fingerprint": "f1"}, {"fingerprint": "", "starts_at": "s"}, {}, {"alertname": None, "severity": "critical"},
                {"alertname": ""}, {"severity": "Warning"}, {"severity": None}, {"state": "suppressed"}, {"state": None},
                {"alertname": "Watchdog"}, {"alertname": "KubeJobFailed", "labels": {"job_name": "holmes-alert-analyzer-7"}},
                {"alertname": "KubeJobFailed", "labels": {"job_name": "", "job": "holmes-alert-analyzer-7"}})
    got = {r["pos"]: r["cache_key"] for r in T.actionable(df).collect()}
    assert got == {0: "DiskFull:f1", 1: "DiskFull:s", 2: "DiskFull", 3: "Unknown", 4: "", 11: "KubeJobFailed"}


def test_first_alert_of_a_key_in_each_poll(spark):
    df = T.actionable(alerts(spark, {}, {}, {"poll_id": 2, "pos": 5}, {"poll_id": 2, "pos": 4}, {"fingerprint": "x"}))
    assert {(r["poll_id"], r["pos"]) for r in T.first_per_poll(df).collect()} == {(1, 0), (2, 4), (1, 4)}


@pytest.mark.parametrize("labels, service", [
    ({"horizontalpodautoscaler": "keda-hpa-order-service-scaler", "service": "x"}, "order-service"),
    ({"horizontalpodautoscaler": "KEDA-hpa-a-scaler", "service": "x"}, "x"),
    ({"dimension_TargetGroup": "k8s-ns-TicketWorker/auth"}, "ticket-worker-service"),
    ({"dimension_TargetGroup": "k8s-ns-gameserver/1"}, "game-service"),
    ({"dimension_TargetGroup": "k8s-ns-mail/auth", "app": "Mailer"}, "Mailer"),
    ({"service": "node-Exporter", "app": "", "deployment": "api", "namespace": "n"}, "api"),
    ({"service": "yace", "namespace": "prometheus"}, "prometheus"),
    ({"namespace": ""}, ""),
    ({}, "unknown"),
])
def test_owning_service(spark, labels, service):
    df = alerts(spark, {"labels": labels})
    assert df.select(T.attribute_service(F.col("labels"))).first()[0] == service


@pytest.mark.parametrize("labels, want", [
    ({"severity": "critical"}, ("P1", "High", "🔴")),
    ({"severity": "Critical"}, ("P2", "Medium", "🟡")),
    ({"severity": "critical", "status": "resolved"}, ("P1", "High", "🟢")),
])
def test_priorities(spark, labels, want):
    assert tuple(alerts(spark, {"labels": labels}).select(*T.prioritize(F.col("labels")).values()).first()) == want


@pytest.mark.parametrize("text, want", [
    ("lost\n1. 현상: slow\r\n\tmore \n2. 원인 = a:b\n3.\nrestart\n1. again: yes", ("slow\nmore\nyes", "a:b", "restart")),
    ("<result>현상: x</result>\n\n원인\n조치: y", ("x", "", "y")),
    ("1.5 s lost", ("", "", "")),
    ("no header at all", ("", "", "")),
    ("", ("", "", "")),
])
def test_sections_of_an_analysis(spark, text, want):
    df = spark.createDataFrame([(text,)], "analysis string")
    assert tuple(T.split_analysis(df).select("symptom", "cause", "action").first()) == want


def test_payloads_choose_the_longest_analysis_and_keep_their_limits(spark):
    accepted = T.actionable(alerts(spark, {"alertname": "A" * 300, "labels": {"service": "api", "severity": "critical"}},
                                   {"alertname": "B", "summary": "s" * 1000}))
    texts = [("A" * 300, NOW, "short"), ("A" * 300, NOW, "현상: " + "가" * 40_000), ("B", NOW + dt.timedelta(1), "not for this poll")]
    inc = plans.incidents(accepted, spark.createDataFrame(texts, "cache_key string, poll_ts timestamp, analysis string"))
    a, b = (r.asDict() for r in plans.ticket_columns(inc, " OPS ", type_id=" 7 ").orderBy("cache_key").collect())
    assert len(a["title"]) == 255 and "api" in a["title"] and len(a["body"]) == 30_000 and "가가" in a["body"]
    assert (a["project_key"], a["issue_type_id"], a["issue_type_name"], a["parent"]) == ("OPS", "7", None, None)
    assert T.NO_ANALYSIS in b["body"]
    a, b = (r.asDict() for r in plans.chat_columns(inc).orderBy("cache_key").collect())
    assert a["symptom"] == "가" * 900 and (a["cause"], a["action"]) == (T.NO_CAUSE, T.NO_ACTION)
    assert b["symptom"] == "s" * 900 and (b["priority"], b["ticket_key"]) == ("P2", None)
    assert "🔴" in a["headline"] and "P1" in a["headline"] and "api" in a["headline"]
    payload = {r["kind"]: json.loads(r["payload"]) for r in plans.outbox_rows(inc).filter("cache_key = 'B'").collect()}
    assert payload.keys() == {"ticket", "chat"} and payload["ticket"]["issue_type_name"] == "Task"
