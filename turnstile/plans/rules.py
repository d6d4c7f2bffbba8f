"""Jobs: the infrastructure and runtime alert rules evaluated over the whole sample history.

A rule is a condition vector (one row per series and instant where it holds, with its value)
followed by the hold: a series is pending from the first instant of an unbroken run and firing
once the run has lasted the rule's hold time.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import full_match, label, plain_number, safe_div
from ..grid import MICROS, Grid
from ..operators.panels import Evaluator, Measure, panel
from ..operators.vectors import compare, compare_series, hold_states, on_key
from .common import sample_grid, samples

EXCLUDED_NAMESPACES = "kube-system|argocd"


@dataclass(frozen=True)
class Rule:
    name: str  # job name
    alertname: str
    severity: str
    hold_s: int
    condition: Callable[[Evaluator], DataFrame]  # rows skey, labels, k, eval_ts, value
    summary: str
    description: str


def _vec(ev: Evaluator, metric: str, kind: str = "instant", window_s: int = 300, where=None) -> DataFrame:
    m = Measure("v", metric, kind, window_s, where)
    return ev.vector(m, [metric]).select("skey", "labels", "k", "eval_ts", "value")


def _not_excluded(labels: Column) -> Column:
    return ~full_match(label(labels, "namespace"), EXCLUDED_NAMESPACES)


def above(metric: str, bound: float, kind: str = "instant", window_s: int = 300, where=None):
    def cond(ev: Evaluator) -> DataFrame:
        return compare(_vec(ev, metric, kind, window_s, where), ">", bound)
    return cond


def equals(metric: str, bound: float, kind: str, window_s: int, where):
    def cond(ev: Evaluator) -> DataFrame:
        return compare(_vec(ev, metric, kind, window_s, where), "==", bound)
    return cond


def empty_labels() -> Column:
    return F.create_map().cast("map<string,string>")


def summed_rate_above(metric: str, bound: float, window_s: int):
    """Sum over all series of the metric's rates, one series with empty labels."""
    def cond(ev: Evaluator) -> DataFrame:
        p = panel(ev, [Measure("value", metric, "rate", window_s)], {})
        return (p.filter(F.col("value") > bound)
                 .select(F.lit("{}").alias("skey"), empty_labels().alias("labels"), "k", "eval_ts", "value"))
    return cond


def block_ratio(ev: Evaluator) -> DataFrame:
    """Blocked over allowed plus blocked on summed five-minute rates."""
    p = panel(ev, [Measure("b", "aws_wafv2_blocked_requests_sum", "rate", 300),
                   Measure("a", "aws_wafv2_allowed_requests_sum", "rate", 300)], {})
    ratio = safe_div(F.col("b"), F.col("a") + F.col("b"))
    return (p.withColumn("value", ratio).filter(F.col("value") > 0.3)
             .select(F.lit("{}").alias("skey"), empty_labels().alias("labels"), "k", "eval_ts", "value"))


def rds_latency(ev: Evaluator) -> DataFrame:
    """Read latency above 50 ms, or else write latency above 50 ms for instances without a
    read result at that instant. Series identity ignores the metric name."""
    read = above("aws_rds_read_latency_average", 0.05)(ev)
    write = above("aws_rds_write_latency_average", 0.05)(ev)
    return read.unionByName(write.join(read.select("skey", "k"), ["skey", "k"], "left_anti"))


def oom_killed(ev: Evaluator) -> DataFrame:
    """Restarts rose within ten minutes and the last termination reason is OOMKilled, matched
    on namespace, pod and container."""
    restarts = above("kube_pod_container_status_restarts_total", 0, "increase", 600, _not_excluded)(ev)
    oom = (_vec(ev, "kube_pod_container_status_last_terminated_reason",
                where=lambda labels: _not_excluded(labels) & (label(labels, "reason") == "OOMKilled"))
           .filter(F.col("value") == 1))
    on = ["namespace", "pod", "container"]
    right = oom.select(on_key(F.col("labels"), on).alias("_on"), "k").distinct()
    return (restarts.withColumn("_on", on_key(F.col("labels"), on))
                    .join(right, ["_on", "k"], "left_semi").drop("_on"))


def replicas_unavailable(ev: Evaluator) -> DataFrame:
    """Desired replicas above zero with an available-replica series below it, matched on
    namespace and deployment; value and labels from the desired series."""
    spec = above("kube_deployment_spec_replicas", 0, where=_not_excluded)(ev)
    avail = _vec(ev, "kube_deployment_status_replicas_available", where=_not_excluded)
    return compare_series(spec, ">", avail, ["namespace", "deployment"])


def _reason(value: str):
    return lambda labels: _not_excluded(labels) & (label(labels, "reason") == value)


RULES = [
    Rule("rds_high_cpu", "RDSHighCPU", "warning", 300, above("aws_rds_cpuutilization_average", 80),
         "Database {{ $labels.dimension_DBInstanceIdentifier }} CPU is high",
         "CPU of database {{ $labels.dimension_DBInstanceIdentifier }} has stayed above 80% (now {{ $value }}%)."),
    Rule("rds_high_connections", "RDSHighConnections", "warning", 300,
         above("aws_rds_database_connections_average", 80),
         "Database {{ $labels.dimension_DBInstanceIdentifier }} has many connections",
         "Database {{ $labels.dimension_DBInstanceIdentifier }} holds {{ $value }} connections (limit 80)."),
    Rule("rds_high_latency", "RDSHighLatency", "warning", 300, rds_latency,
         "Database {{ $labels.dimension_DBInstanceIdentifier }} is slow",
         "Read or write latency of {{ $labels.dimension_DBInstanceIdentifier }} is {{ $value }} s (over 0.05 s)."),
    Rule("waf_high_block_rate", "WAFHighBlockRate", "warning", 300, block_ratio,
         "Firewall blocks a large share of requests",
         "The firewall blocked {{ $value }} of requests over five minutes (over 0.3)."),
    Rule("elasticache_high_cpu", "ElastiCacheHighCPU", "warning", 300,
         above("aws_elasticache_engine_cpuutilization_average", 80),
         "Cache {{ $labels.dimension_CacheClusterId }} CPU is high",
         "Engine CPU of cache {{ $labels.dimension_CacheClusterId }} is {{ $value }}% (over 80%)."),
    Rule("elasticache_high_connections", "ElastiCacheHighConnections", "warning", 300,
         above("aws_elasticache_curr_connections_average", 1000),
         "Cache {{ $labels.dimension_CacheClusterId }} has many connections",
         "Cache {{ $labels.dimension_CacheClusterId }} holds {{ $value }} connections (over 1000)."),
    Rule("sqs_queue_backlog", "SQSQueueBacklog", "warning", 600,
         above("aws_sqs_approximate_number_of_messages_visible_average", 1000),
         "Queue {{ $labels.dimension_QueueName }} is backing up",
         "Queue {{ $labels.dimension_QueueName }} holds {{ $value }} visible messages (over 1000)."),
    Rule("alb_high_5xx_rate", "ALBHigh5xxRate", "critical", 300,
         summed_rate_above("aws_applicationelb_httpcode_target_5_xx_count_sum", 5, 300),
         "Load balancer targets return many 5xx responses",
         "Targets returned {{ $value }} 5xx responses per second over five minutes (over 5)."),
    Rule("alb_high_latency", "ALBHighLatency", "warning", 300,
         above("aws_applicationelb_target_response_time_average", 1),
         "Target group {{ $labels.dimension_TargetGroup }} responds slowly",
         "Response time of {{ $labels.dimension_TargetGroup }} is {{ $value }} s (over 1 s)."),
    Rule("alb_unhealthy_host", "ALBUnhealthyHost", "critical", 180,
         above("aws_applicationelb_un_healthy_host_count_average", 0),
         "Target group {{ $labels.dimension_TargetGroup }} has unhealthy hosts",
         "{{ $value }} hosts of {{ $labels.dimension_TargetGroup }} are unhealthy."),
    Rule("cloudfront_high_5xx_rate", "CloudFrontHigh5xxRate", "warning", 300,
         above("aws_cloudfront_5xx_error_rate_average", 1),
         "Distribution {{ $labels.dimension_DistributionId }} returns many 5xx responses",
         "5xx error rate of {{ $labels.dimension_DistributionId }} is {{ $value }}% (over 1%)."),
    Rule("pod_oom_killed", "PodOOMKilled", "critical", 0, oom_killed,
         "Container {{ $labels.container }} of {{ $labels.pod }} ran out of memory",
         "Container {{ $labels.container }} in {{ $labels.namespace }}/{{ $labels.pod }} restarted after an out-of-memory kill."),
    Rule("pod_crash_loop", "PodCrashLoopBackOff", "critical", 300,
         equals("kube_pod_container_status_waiting_reason", 1, "max_over", 300, _reason("CrashLoopBackOff")),
         "Container {{ $labels.container }} of {{ $labels.pod }} is crash looping",
         "Container {{ $labels.container }} in {{ $labels.namespace }}/{{ $labels.pod }} keeps restarting."),
    Rule("pod_image_pull_failure", "PodImagePullFailure", "critical", 300,
         equals("kube_pod_container_status_waiting_reason", 1, "max_over", 300,
                lambda labels: _not_excluded(labels)
                & full_match(label(labels, "reason"), "ImagePullBackOff|ErrImagePull")),
         "Container {{ $labels.container }} of {{ $labels.pod }} cannot pull its image",
         "Container {{ $labels.container }} in {{ $labels.namespace }}/{{ $labels.pod }} waits on {{ $labels.reason }}."),
    Rule("deployment_replicas_unavailable", "DeploymentReplicasUnavailable", "warning", 600,
         replicas_unavailable,
         "Deployment {{ $labels.deployment }} lacks replicas",
         "Deployment {{ $labels.namespace }}/{{ $labels.deployment }} has fewer available replicas than the {{ $value }} desired."),
    Rule("pod_pending_too_long", "PodPendingTooLong", "warning", 600,
         equals("kube_pod_status_phase", 1, "max_over", 600,
                lambda labels: _not_excluded(labels) & (label(labels, "phase") == "Pending")),
         "Pod {{ $labels.pod }} is stuck pending",
         "Pod {{ $labels.namespace }}/{{ $labels.pod }} has been pending for ten minutes."),
]
RULES_BY_NAME = {r.name: r for r in RULES}

# Metrics read by the rules, for sharing one instant stage and one range stage across them.
RULE_INSTANT_METRICS = (
    "aws_rds_cpuutilization_average", "aws_rds_database_connections_average",
    "aws_rds_read_latency_average", "aws_rds_write_latency_average",
    "aws_elasticache_engine_cpuutilization_average", "aws_elasticache_curr_connections_average",
    "aws_sqs_approximate_number_of_messages_visible_average",
    "aws_applicationelb_target_response_time_average", "aws_applicationelb_un_healthy_host_count_average",
    "aws_cloudfront_5xx_error_rate_average", "kube_pod_container_status_last_terminated_reason",
    "kube_deployment_spec_replicas", "kube_deployment_status_replicas_available")
RULE_RANGE_METRICS = (
    "aws_wafv2_blocked_requests_sum", "aws_wafv2_allowed_requests_sum",
    "aws_applicationelb_httpcode_target_5_xx_count_sum", "kube_pod_container_status_restarts_total",
    "kube_pod_container_status_waiting_reason", "kube_pod_status_phase")


def evaluator(spark: SparkSession, data_dir: str) -> Evaluator:
    return Evaluator(samples(spark, data_dir), sample_grid(spark, data_dir))


def rule_states(ev: Evaluator, rule: Rule) -> DataFrame:
    """``skey, labels, k, eval_ts, value, state`` of one rule."""
    cond = rule.condition(ev)
    return hold_states(cond, ev.grid, rule.hold_s * MICROS)


def _rule_job(rule: Rule):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return rule_states(evaluator(spark, data_dir), rule).select("labels", "eval_ts", "value", "state")
    job.__name__ = rule.name
    job.__doc__ = f"Pending and firing states of the {rule.alertname} rule."
    return job


rds_high_cpu = _rule_job(RULES_BY_NAME["rds_high_cpu"])
rds_high_connections = _rule_job(RULES_BY_NAME["rds_high_connections"])
rds_high_latency = _rule_job(RULES_BY_NAME["rds_high_latency"])
waf_high_block_rate = _rule_job(RULES_BY_NAME["waf_high_block_rate"])
elasticache_high_cpu = _rule_job(RULES_BY_NAME["elasticache_high_cpu"])
elasticache_high_connections = _rule_job(RULES_BY_NAME["elasticache_high_connections"])
sqs_queue_backlog = _rule_job(RULES_BY_NAME["sqs_queue_backlog"])
alb_high_5xx_rate = _rule_job(RULES_BY_NAME["alb_high_5xx_rate"])
alb_high_latency = _rule_job(RULES_BY_NAME["alb_high_latency"])
alb_unhealthy_host = _rule_job(RULES_BY_NAME["alb_unhealthy_host"])
cloudfront_high_5xx_rate = _rule_job(RULES_BY_NAME["cloudfront_high_5xx_rate"])
pod_oom_killed = _rule_job(RULES_BY_NAME["pod_oom_killed"])
pod_crash_loop = _rule_job(RULES_BY_NAME["pod_crash_loop"])
pod_image_pull_failure = _rule_job(RULES_BY_NAME["pod_image_pull_failure"])
deployment_replicas_unavailable = _rule_job(RULES_BY_NAME["deployment_replicas_unavailable"])
pod_pending_too_long = _rule_job(RULES_BY_NAME["pod_pending_too_long"])


def hold_states_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database CPU above 50 held three minutes: pending and firing states per instance."""
    ev = evaluator(spark, data_dir)
    cond = above("aws_rds_cpuutilization_average", 50)(ev)
    return hold_states(cond, ev.grid, 180 * MICROS).select("labels", "eval_ts", "value", "state")


def shared_evaluator(spark: SparkSession, data_dir: str) -> Evaluator:
    ev = evaluator(spark, data_dir)
    ev.instant_set, ev.range_set = tuple(sorted(RULE_INSTANT_METRICS)), tuple(sorted(RULE_RANGE_METRICS))
    return ev.materialize()


def all_states(ev: Evaluator, rules=RULES) -> DataFrame:
    """States of every rule with its alert name and severity. The condition rows of all rules
    are stacked first and their runs found in one window pass keyed by rule and series."""
    conds = None
    for i, r in enumerate(rules):
        c = r.condition(ev).select(F.lit(i).alias("_rule"), F.lit(r.alertname).alias("alertname"),
                                   F.lit(r.severity).alias("severity"),
                                   F.lit(r.hold_s * MICROS).alias("_hold"),
                                   "skey", "labels", "k", "eval_ts", "value")
        conds = c if conds is None else conds.unionByName(c)
    states = hold_states(conds, ev.grid, F.col("_hold"), keys=("_rule", "skey"))
    return states.select("alertname", "severity", "skey", "labels", "k", "run_start", "eval_ts", "value", "state")


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending and firing states of all sixteen rules over the whole history."""
    return all_states(shared_evaluator(spark, data_dir)).select(
        "alertname", "severity", "labels", "eval_ts", "value", "state")


# Labels that every alert carries besides those of its series, with alertname and severity.
ALERT_LABELS = {"source": "ai-analysis", "team": "infra"}


def alert_labels(labels: Column, alertname: Column, severity: Column) -> Column:
    """Labels of an alert: those of its series, overruled by the ones its rule sets."""
    own = {"alertname": alertname, "severity": severity, **{k: F.lit(v) for k, v in ALERT_LABELS.items()}}
    return F.map_concat(F.map_filter(labels, lambda name, _: ~name.isin(list(own))),
                        F.create_map(*[x for k, v in own.items() for x in (F.lit(k), v)]))


def episodes(states: DataFrame, grid: Grid) -> DataFrame:
    """One row per unbroken stretch of instants at which a rule holds for a series, if it ever
    fires in it. ``starts_at`` counts the pending instants in; ``ends_at`` is the first instant
    after the stretch, null while it still lasts at the end of the grid."""
    runs = states.groupBy("alertname", "severity", "skey", "run_start").agg(
        F.first("labels").alias("labels"), F.max("k").alias("last"), F.max("value").alias("peak"),
        F.min(F.when(F.col("state") == "firing", F.col("eval_ts"))).alias("fired_at"))
    return runs.filter("fired_at IS NOT NULL").select(
        "alertname", alert_labels(F.col("labels"), F.col("alertname"), F.col("severity")).alias("labels"),
        grid.instant(F.col("run_start")).alias("starts_at"), "fired_at",
        F.when(F.col("last") < grid.last_index, grid.instant(F.col("last") + 1)).alias("ends_at"), "peak")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firing episodes of all sixteen rules with their start, end and peak, for incident reviews."""
    ev = shared_evaluator(spark, data_dir)
    return episodes(all_states(ev), ev.grid)


def firing(ev: Evaluator) -> DataFrame:
    return all_states(ev).filter(F.col("state") == "firing")


# Notification routes, first match wins; the default sends nowhere.
ROUTES = [
    ("pager", lambda: F.col("severity") == "critical"),
    ("runtime", lambda: F.col("alertname").startswith("Pod") | F.col("alertname").startswith("Deployment")),
]
DEFAULT_ROUTE = "null"


def route_column() -> Column:
    expr = None
    for name, cond in ROUTES:
        expr = F.when(cond(), F.lit(name)) if expr is None else expr.when(cond(), F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_ROUTE))


def alert_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each firing rule row tagged with its first matching notification route."""
    return firing(shared_evaluator(spark, data_dir)).select("alertname", "labels", "eval_ts",
                                                     route_column().alias("route"))


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped notifications: firing rows and alert names per namespace per five minutes."""
    f = firing(shared_evaluator(spark, data_dir))
    interval = F.timestamp_seconds(F.floor(F.unix_seconds("eval_ts") / 300) * 300)
    return (f.groupBy(label(F.col("labels"), "namespace").alias("namespace"), interval.alias("interval_start"))
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.array_sort(F.collect_set("alertname")).alias("alertnames")))


def render(template: str) -> Column:
    """Fill ``{{ $labels.NAME }}`` (missing label = empty) and ``{{ $value }}`` placeholders."""
    parts, pos = [], 0
    for m in re.finditer(r"\{\{\s*\$(labels\.(\w+)|value)\s*\}\}", template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        if m.group(2):
            parts.append(label(F.col("labels"), m.group(2)))
        else:
            parts.append(plain_number(F.col("value")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def alert_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary and description text of every firing alert, rendered from its rule's template."""
    def text(template: str) -> Column:
        return F.coalesce(*(F.when(F.col("alertname") == r.alertname, render(getattr(r, template))) for r in RULES))

    return firing(shared_evaluator(spark, data_dir)).select(
        "alertname", "labels", "eval_ts", "value", text("summary").alias("summary"), text("description").alias("description"))
