"""Every alert rule on hand-built series, just inside and outside its bound."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from turnstile.plans.rules import RULES_BY_NAME, render, rule_states

from .metric_rows import END, SECONDS, START, evaluator_of, flat, growing

A, B, C = ({"namespace": "ticketing", "pod": p, "container": "app"} for p in "abc")
SYSTEM = {"namespace": "kube-system", "pod": "a", "container": "app"}
RESTARTS, TERMINATED = "kube_pod_container_status_restarts_total", "kube_pod_container_status_last_terminated_reason"
WAITING, PHASE = "kube_pod_container_status_waiting_reason", "kube_pod_status_phase"
DESIRED, AVAILABLE = "kube_deployment_spec_replicas", "kube_deployment_status_replicas_available"


def restarted(**labels):
    """A container that restarts once, 500 s into the history."""
    return [(RESTARTS, json.dumps(labels), START + dt.timedelta(seconds=s), float(s > 500)) for s in range(0, SECONDS + 1, 15)]


def bound(metric, limit):
    """One series at the limit, which is no alert, and one above it."""
    return [flat(metric, limit, x="at"), flat(metric, limit + 1, x="above")], [({"x": "above"}, limit + 1)]


# Rule: series, and the labels and values that fire at the last minute (None: any value).
CASES = {
    "rds_high_cpu": bound("aws_rds_cpuutilization_average", 80),
    "rds_high_connections": bound("aws_rds_database_connections_average", 80),
    "rds_high_latency": ([flat("aws_rds_read_latency_average", 0.06, db="a"), flat("aws_rds_write_latency_average", 0.08, db="a"),
                          flat("aws_rds_write_latency_average", 0.07, db="b")], [({"db": "a"}, 0.06), ({"db": "b"}, 0.07)]),
    "waf_high_block_rate": ([growing("aws_wafv2_blocked_requests_sum", 1), growing("aws_wafv2_allowed_requests_sum", 1.5)], [({}, 0.4)]),
    "elasticache_high_cpu": bound("aws_elasticache_engine_cpuutilization_average", 80),
    "elasticache_high_connections": bound("aws_elasticache_curr_connections_average", 1000),
    "sqs_queue_backlog": bound("aws_sqs_approximate_number_of_messages_visible_average", 1000),
    "alb_high_5xx_rate": ([growing("aws_applicationelb_httpcode_target_5_xx_count_sum", 3, x=x) for x in "ab"], [({}, 6)]),
    "alb_high_latency": bound("aws_applicationelb_target_response_time_average", 1),
    "alb_unhealthy_host": bound("aws_applicationelb_un_healthy_host_count_average", 0),
    "cloudfront_high_5xx_rate": bound("aws_cloudfront_5xx_error_rate_average", 1),
    "pod_oom_killed": ([restarted(**A), restarted(**B), growing(RESTARTS, 0, **C), restarted(**SYSTEM),
                        flat(TERMINATED, 1, reason="OOMKilled", **A), flat(TERMINATED, 1, reason="Error", **B),
                        flat(TERMINATED, 1, reason="OOMKilled", **C), flat(TERMINATED, 1, reason="OOMKilled", **SYSTEM)], [(A, None)]),
    "pod_crash_loop": ([flat(WAITING, 1, reason="CrashLoopBackOff", **A), flat(WAITING, 0, reason="CrashLoopBackOff", **B),
                        flat(WAITING, 1, reason="CrashLoopBackOff", **SYSTEM)], [({"reason": "CrashLoopBackOff", **A}, 1)]),
    "pod_image_pull_failure": ([flat(WAITING, 1, reason=r, **labels) for r, labels in
                                (("ErrImagePull", A), ("ImagePullBackOff", B), ("ContainerCreating", C))],
                               [({"reason": "ErrImagePull", **A}, 1), ({"reason": "ImagePullBackOff", **B}, 1)]),
    "deployment_replicas_unavailable": ([flat(DESIRED, 3, namespace="t", deployment="a"), flat(AVAILABLE, 2, namespace="t", deployment="a"),
                                         flat(DESIRED, 3, namespace="t", deployment="b"), flat(AVAILABLE, 3, namespace="t", deployment="b")],
                                        [({"namespace": "t", "deployment": "a"}, 3)]),
    "pod_pending_too_long": ([flat(PHASE, 1, phase="Pending", **A), flat(PHASE, 1, phase="Running", **B)], [({"phase": "Pending", **A}, 1)]),
}


@pytest.mark.parametrize("name", RULES_BY_NAME)
def test_rule_fires(spark, name):
    series, want = CASES[name]
    rule = RULES_BY_NAME[name]
    states = rule_states(evaluator_of(spark, *series), rule)
    got = sorted(states.filter(F.col("eval_ts") == F.lit(END)).collect(), key=lambda r: str(sorted(r["labels"].items())))
    assert [(r["labels"], r["state"]) for r in got] == [(labels, "firing") for labels, _ in want]
    for row, (_, value) in zip(got, want, strict=True):
        assert value is None or row["value"] == pytest.approx(value)
    first = states.groupBy("skey").agg(F.min("eval_ts").alias("start"), F.min(F.when(F.col("state") == "firing", F.col("eval_ts"))).alias("fired"))
    assert all((r["fired"] - r["start"]).total_seconds() == rule.hold_s for r in first.collect())


def test_render_prints_plain_numbers(spark):
    df = spark.createDataFrame([({"db": "x"}, 12345.0), ({}, 1200.5)], "labels map<string,string>, value double")
    assert [r[0] for r in df.select(render("{{ $labels.db }} holds {{ $value }}.")).collect()] == ["x holds 12345.", " holds 1200.5."]
