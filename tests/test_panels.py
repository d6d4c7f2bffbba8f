"""Every dashboard panel on hand-built series: its rows at the last minute, computed by hand."""

import pytest
from pyspark.sql import functions as F

from turnstile.operators.panels import Measure
from turnstile.plans.reports import PANELS

from .metric_rows import END, evaluator_of, flat, growing

HTTP = "http_server_requests_seconds"
SEATS = {"application": "game-service", "uri": "/games/1/seats"}
POD = {"namespace": "ticketing", "pod": "game-service-7d9f-x2k", "container": "app"}
WAITING = {"application": "waiting-room-service"}
BLOCKED, COUNTED, ALLOWED = (f"aws_wafv2_{x}_requests_sum" for x in ("blocked", "counted", "allowed"))
R1, ALL = ({"dimension_WebACL": "edge", "dimension_Rule": rule} for rule in ("bots", "ALL"))

REQUESTS = [growing(f"{HTTP}_count", 3, status="200", **SEATS), growing(f"{HTTP}_count", 1, status="500", **SEATS),
            growing(f"{HTTP}_count", 1, status="404", application="auth-service"),
            growing(f"{HTTP}_sum", 0.8, **SEATS), growing(f"{HTTP}_sum", 0.2, application="auth-service"),
            growing(f"{HTTP}_bucket", 2, le="0.1", **SEATS), growing(f"{HTTP}_bucket", 4, le="0.5", **SEATS),
            growing(f"{HTTP}_bucket", 4, le="+Inf", **SEATS)]
USAGE = [growing("container_cpu_usage_seconds_total", 0.5, **POD),
         growing("container_cpu_usage_seconds_total", 9, **{**POD, "container": ""}),
         flat("container_memory_working_set_bytes", 100, **POD),
         flat("kube_pod_container_resource_requests", 2, resource="cpu", **POD),
         flat("kube_pod_container_resource_limits", 4, resource="cpu", **POD),
         flat("kube_pod_container_resource_requests", 200, resource="memory", **POD)]
FIREWALL = [flat(BLOCKED, 4, **R1), flat(BLOCKED, 10, **ALL), flat(COUNTED, 1, **R1)]

# Panel: series, and rows without eval_ts.
CASES = {
    "request_rate": ([*REQUESTS, growing("http_requests_total", 2, service="chatbot")],
                     [("application", "auth-service", 1), ("application", "game-service", 4), ("service", "chatbot", 2)]),
    "mean_latency": (REQUESTS, [(0.2,)]),
    "latency_quantiles": ([*REQUESTS, growing("http_request_duration_seconds_bucket", 1, le="1"),
                           growing("http_request_duration_seconds_bucket", 1, le="+Inf")], [(0.46, 0.492, 0.95)]),
    "http_error_pct": (REQUESTS, [(20, 20)]),
    "endpoint_latency": (REQUESTS, [(4, 200, 460, 492)]),
    "service_scorecard": ([*REQUESTS, flat("jvm_memory_used_bytes", 512, area="heap", application="game-service")],
                          [("auth-service", 1, None, 0.2, None), ("game-service", 4, 25, 0.2, 512)]),
    "gc_activity": ([growing("jvm_gc_pause_seconds_count", 0.5, application="a"),
                     growing("jvm_gc_pause_seconds_sum", 0.1, application="a")], [("a", 0.5, 0.1)]),
    "pod_usage": (USAGE, [(POD["pod"], 0.5, 100)]),
    "cpu_utilization": (USAGE, [(POD["pod"], 25, 12.5)]),
    "memory_utilization": (USAGE, [(POD["pod"], 50, None)]),
    "service_cpu_utilization": (USAGE, [("game-service", 25)]),
    "ready_pods": ([flat("kube_deployment_status_replicas_available", 3, namespace="ticketing", deployment="game-service"),
                    flat("kube_deployment_status_replicas_available", 1, namespace="ticketing", deployment="mailer")],
                   [("game-service", 3)]),
    "replica_status": ([flat(f"kube_horizontalpodautoscaler_{m}_replicas", v, namespace=ns, horizontalpodautoscaler="h")
                        for m, v in (("status_current", 2), ("status_desired", 3), ("spec_max", 5)) for ns in ("ticketing", "other")],
                       [("h", 2, 3, 5)]),
    "node_capacity": ([flat("karpenter_nodes_allocatable", 8, node_pool="a", node="1"),
                       flat("karpenter_nodes_allocatable", 4, node_pool="a", node="2"),
                       flat("kube_node_status_condition", 1, condition="Ready", status="true", node="1"),
                       flat("kube_node_status_condition", 0, condition="Ready", status="true", node="2")],
                      [("allocatable", "a", 12), ("ready_series", "", 2), ("ready_true", "", 1)]),
    "database_health": ([flat("aws_rds_cpuutilization_average", 10, dimension_DBInstanceIdentifier="db"),
                         flat("aws_rds_database_connections_average", 52, dimension_DBInstanceIdentifier="db"),
                         flat("aws_rds_write_latency_average", 0.01, dimension_DBInstanceIdentifier="db")],
                        [("db", 10, 52, "orange", None, 0.01)]),
    "cache_health": ([flat("aws_elasticache_engine_cpuutilization_average", 5, dimension_CacheClusterId="c"),
                      growing("aws_elasticache_network_bytes_in_sum", 2, dimension_CacheClusterId="c")], [("c", 5, None, 2)]),
    "queue_health": ([flat(f"aws_sqs_{m}", v, dimension_QueueName=q) for q in ("mail", "ticket-orders") for m, v in
                      (("approximate_number_of_messages_visible_average", 5), ("number_of_messages_deleted_sum", 2))],
                     [("mail", 5, None, None), ("ticket-orders", 5, 2, None)]),
    "waiting_room_pressure": ([flat("waiting_room_db_throttle_percent", 75, pod="a", **WAITING),
                               flat("waiting_room_db_throttle_percent", 50, pod="b", **WAITING),
                               flat("waiting_room_db_connections", 7, pod="a", **WAITING),
                               flat("waiting_room_db_connections", 9, pod="b", **WAITING)], [(50, "WARNING", 9)]),
    "admission_rate": ([growing("waiting_queue_passed_total", 2, **WAITING),
                        growing("waiting_queue_passed_total", 1, application="other")], [(3, 120)]),
    "pool_utilization": ([flat("python_db_pool_in_use", 3, exported_service="s"),
                          flat("python_db_pool_max", 12, exported_service="s")], [("s", 3, 12, 25)]),
    "pool_contention": ([growing("python_db_pool_acquire_wait_seconds_bucket", 1, exported_service="s", le="0.1"),
                         growing("python_db_pool_acquire_wait_seconds_bucket", 1, exported_service="s", le="+Inf"),
                         growing("python_db_pool_acquire_timeout_total", 0.1, exported_service="s")], [("s", 0.095, 30)]),
    "edge_health": ([flat("aws_cloudfront_4xx_error_rate_average", 1, dimension_DistributionId="d"),
                     flat("aws_applicationelb_target_response_time_average", 0.5, dimension_TargetGroup="t")],
                    [("cdn", "d", 1, None, None, None), ("lb", "t", None, None, None, 0.5)]),
    "seat_lock_outcomes": ([growing("seat_lock_attempts_total", 3, result="success"),
                            growing("seat_lock_attempts_total", 1, result="fail")], [(4, 3, 1, 75, 25)]),
    # The hour reaches back before the first sample, where half a scrape interval is added.
    "booking_flow": ([growing("ticket_booking_total", 3, status="requested"),
                      growing("ticket_booking_total", 2, status="confirmed")], [(3, 2, None, 2 * 907.5)]),
    "firewall_totals": (FIREWALL, [("acl", "edge", "ALL", 50, None), ("rule", "edge", "bots", 20, 5)]),
    "firewall_peaks": (FIREWALL, [("acl", "edge", "ALL", 10, None), ("rule", "edge", "bots", 4, 1)]),
    "firewall_rates": ([growing(ALLOWED, 5, **ALL), growing(BLOCKED, 1, **R1)],
                       [("acl", "edge", 5, 1, None), ("rule", "bots", None, 1, None)]),
    "top_blocked": (FIREWALL, [(1, "edge", "ALL", 10), (2, "edge", "bots", 4)]),
}


@pytest.mark.parametrize("name", CASES)
def test_panel_values(spark, name):
    series, want = CASES[name]
    df = PANELS[name].view(evaluator_of(spark, *series)).filter(F.col("eval_ts") == F.lit(END))
    got = sorted((tuple(r) for r in df.drop("eval_ts").collect()), key=str)
    assert len(got) == len(want)
    for row, expected in zip(got, want, strict=True):
        assert row == tuple(pytest.approx(x) if isinstance(x, (int, float)) else x for x in expected)


@pytest.mark.parametrize("name, passes", [("http_error_pct", 1), ("database_health", 1), ("firewall_totals", 1),
                                          ("booking_flow", 2), ("pod_usage", 2)])
def test_measures_of_one_kind_and_window_share_a_pass(spark, name, passes):
    plan = PANELS[name].view(evaluator_of(spark, flat("up", 1)))._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == passes


def test_stored_stages_stand_in_only_for_metrics_without_series(spark):
    ev = evaluator_of(spark, flat("up", 1), growing("requests_total", 1))
    ev.instant_set, ev.known = ("up",), frozenset(["up", "requests_total"])
    ev.materialize()
    last = lambda metric: [r.value for r in ev.vector(Measure("v", metric), []).filter(F.col("eval_ts") == F.lit(END)).collect()]
    assert (last("up"), last("requests_total"), last("gone")) == ([1.0], [10_900.0], [])
    assert "shared-instant" in "".join(ev.vector(Measure("v", "gone"), []).inputFiles())
