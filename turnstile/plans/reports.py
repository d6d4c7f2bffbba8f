"""Jobs: the dashboard panels of the ticketing services, recomputed over the whole sample
history at every minute. Rates are taken per series before any sum."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import band, full_match, label, lookup, safe_div, usable
from ..operators.panels import Evaluator, Measure, by_labels, panel, quantile_panel
from ..operators.series import deal_out, is_counter
from ..session import scratch_path
from .common import sample_grid, samples
from .metrics import POD_SERVICE_CAPTURE, SIX_SERVICE_POD, SIX_SERVICES, pod_service

HTTP = "http_server_requests_seconds"


def evaluator(spark: SparkSession, data_dir: str) -> Evaluator:
    return Evaluator(samples(spark, data_dir), sample_grid(spark, data_dir))


def over_samples(view: Callable[[Evaluator], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """A panel as a job over a data folder. ``view`` takes an evaluator, which panels may share."""
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return view(evaluator(spark, data_dir))
    job.__name__, job.__doc__, job.view = view.__name__, view.__doc__, view
    return job


def eq(name: str, value: str):
    return lambda labels: label(labels, name) == value


def matches(name: str, pattern: str):
    return lambda labels: full_match(label(labels, name), pattern)


def both(*conds):
    def cond(labels):
        out = F.lit(True)
        for c in conds:
            out = out & c(labels)
        return out
    return cond


def nonempty(name: str):
    return lambda labels: label(labels, name) != ""


def pct(num: str, den: str) -> Column:
    return F.lit(100.0) * safe_div(F.col(num), F.col(den))


@over_samples
def request_rate(ev: Evaluator) -> DataFrame:
    """Requests per second per application and per Python service over one minute."""
    app = panel(ev, [Measure("rps", f"{HTTP}_count", "rate", 60)], {"name": by_labels("application")["application"]})
    svc = panel(ev, [Measure("rps", "http_requests_total", "rate", 60)], {"name": by_labels("service")["service"]})
    return (app.select("eval_ts", F.lit("application").alias("family"), "name", "rps")
               .unionByName(svc.select("eval_ts", F.lit("service").alias("family"), "name", "rps")))


@over_samples
def mean_latency(ev: Evaluator) -> DataFrame:
    """Mean server response time across all applications per minute."""
    p = panel(ev, [Measure("num", f"{HTTP}_sum", "rate", 60), Measure("den", f"{HTTP}_count", "rate", 60)], {})
    return (p.filter(F.col("num").isNotNull() & F.col("den").isNotNull())
             .select("eval_ts", safe_div(F.col("num"), F.col("den")).alias("mean_seconds")))


def _merge_by_instant(parts: list[DataFrame], keys: list[str], cols: list[str]) -> DataFrame:
    """Union partial rows and keep one row per key with the non-null value of each column."""
    rows = None
    for p in parts:
        full = p.select(*keys, *[F.col(c) if c in p.columns else F.lit(None).cast("double").alias(c)
                                 for c in cols])
        rows = full if rows is None else rows.unionByName(full)
    return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


@over_samples
def latency_quantiles(ev: Evaluator) -> DataFrame:
    """p95 and p99 server latency and p95 of the Python request histogram per minute."""
    server = quantile_panel(ev, f"{HTTP}_bucket", "rate", 60, {}, {"server_p95": 0.95, "server_p99": 0.99})
    python = quantile_panel(ev, "http_request_duration_seconds_bucket", "rate", 60, {}, {"python_p95": 0.95})
    out = _merge_by_instant([server, python], ["k", "eval_ts"], ["server_p95", "server_p99", "python_p95"])
    return out.select("eval_ts", "server_p95", "server_p99", "python_p95")


@over_samples
def http_error_pct(ev: Evaluator) -> DataFrame:
    """Share of 4xx and 5xx responses among all server requests, in percent."""
    m = f"{HTTP}_count"
    p = panel(ev, [Measure("total", m, "rate", 60),
                   Measure("c4", m, "rate", 60, matches("status", "4..")),
                   Measure("c5", m, "rate", 60, matches("status", "5.."))], {})
    return p.select("eval_ts", pct("c4", "total").alias("pct_4xx"), pct("c5", "total").alias("pct_5xx"))


@over_samples
def heap_usage(ev: Evaluator) -> DataFrame:
    """Used and maximum JVM heap per application."""
    heap = eq("area", "heap")
    p = panel(ev, [Measure("used_bytes", "jvm_memory_used_bytes", where=heap),
                   Measure("max_bytes", "jvm_memory_max_bytes", where=heap)], by_labels("application"))
    return p.select("eval_ts", "application", "used_bytes", "max_bytes")


@over_samples
def gc_activity(ev: Evaluator) -> DataFrame:
    """GC pauses per second and pause seconds per second per application."""
    p = panel(ev, [Measure("pauses_per_s", "jvm_gc_pause_seconds_count", "rate", 60),
                   Measure("pause_s_per_s", "jvm_gc_pause_seconds_sum", "rate", 60)], by_labels("application"))
    return p.select("eval_ts", "application", "pauses_per_s", "pause_s_per_s")


@over_samples
def live_threads(ev: Evaluator) -> DataFrame:
    """Live JVM threads per application."""
    p = panel(ev, [Measure("threads", "jvm_threads_live_threads")], by_labels("application"))
    return p.select("eval_ts", "application", "threads")


TICKETING_NS = eq("namespace", "ticketing")


@over_samples
def pod_usage(ev: Evaluator) -> DataFrame:
    """CPU cores and working-set memory per pod of the ticketing namespace (container rows)."""
    w = both(TICKETING_NS, nonempty("container"))
    p = panel(ev, [Measure("cpu_cores", "container_cpu_usage_seconds_total", "rate", 60, w),
                   Measure("memory_bytes", "container_memory_working_set_bytes", where=w)], by_labels("pod"))
    return p.select("eval_ts", "pod", "cpu_cores", "memory_bytes")


@over_samples
def replica_status(ev: Evaluator) -> DataFrame:
    """Current, desired and maximum replicas per autoscaler."""
    h = "kube_horizontalpodautoscaler"
    p = panel(ev, [Measure("current", f"{h}_status_current_replicas", where=TICKETING_NS),
                   Measure("desired", f"{h}_status_desired_replicas", where=TICKETING_NS),
                   Measure("max_replicas", f"{h}_spec_max_replicas", where=TICKETING_NS)],
              {"autoscaler": by_labels("horizontalpodautoscaler")["horizontalpodautoscaler"]})
    return p.select("eval_ts", "autoscaler", "current", "desired", "max_replicas")


@over_samples
def node_capacity(ev: Evaluator) -> DataFrame:
    """Allocatable capacity per node pool, and Ready node series counts."""
    alloc = panel(ev, [Measure("value", "karpenter_nodes_allocatable")], {"pool": by_labels("node_pool")["node_pool"]})
    ready = both(eq("condition", "Ready"), eq("status", "true"))
    cond = ev.vector(Measure("r", "kube_node_status_condition", where=ready), [])
    counts = cond.groupBy("k", "eval_ts").agg(F.count(F.lit(1)).cast("double").alias("ready_series"),
                                              F.count(F.when(F.col("value") == 1, 1)).cast("double").alias("ready_true"))
    a = alloc.select("eval_ts", F.lit("allocatable").alias("kind"), "pool", "value")
    s = counts.select("eval_ts", F.lit("ready_series").alias("kind"), F.lit("").alias("pool"),
                      F.col("ready_series").alias("value"))
    t = counts.select("eval_ts", F.lit("ready_true").alias("kind"), F.lit("").alias("pool"),
                      F.col("ready_true").alias("value"))
    return a.unionByName(s).unionByName(t)


@over_samples
def cpu_utilization(ev: Evaluator) -> DataFrame:
    """Pod CPU use as a percentage of its CPU request and limit."""
    cpu = both(TICKETING_NS, eq("resource", "cpu"))
    p = panel(ev, [Measure("used", "container_cpu_usage_seconds_total", "rate", 60,
                           both(TICKETING_NS, nonempty("container"))),
                   Measure("req", "kube_pod_container_resource_requests", where=cpu),
                   Measure("lim", "kube_pod_container_resource_limits", where=cpu)], by_labels("pod"))
    p = p.filter(F.col("used").isNotNull() & F.col("req").isNotNull())
    return p.select("eval_ts", "pod", pct("used", "req").alias("pct_of_request"),
                    pct("used", "lim").alias("pct_of_limit"))


@over_samples
def memory_utilization(ev: Evaluator) -> DataFrame:
    """Pod working-set memory as a percentage of its memory request and limit."""
    mem = both(TICKETING_NS, eq("resource", "memory"))
    p = panel(ev, [Measure("used", "container_memory_working_set_bytes",
                           where=both(TICKETING_NS, nonempty("container"))),
                   Measure("req", "kube_pod_container_resource_requests", where=mem),
                   Measure("lim", "kube_pod_container_resource_limits", where=mem)], by_labels("pod"))
    p = p.filter(F.col("used").isNotNull() & (F.col("req").isNotNull() | F.col("lim").isNotNull()))
    return p.select("eval_ts", "pod", pct("used", "req").alias("pct_of_request"),
                    pct("used", "lim").alias("pct_of_limit"))


def _service_pods(labels: Column) -> Column:
    return (TICKETING_NS(labels) & nonempty("container")(labels)
            & full_match(label(labels, "pod"), SIX_SERVICE_POD)
            & label(labels, "pod").rlike(POD_SERVICE_CAPTURE))


def service_cpu(ev: Evaluator) -> DataFrame:
    """Per service and instant: CPU used (cores) and requested, pods grouped by owning service."""
    group = {"service": lambda labels: pod_service(label(labels, "pod"))}
    return panel(ev, [Measure("used", "container_cpu_usage_seconds_total", "rate", 60, _service_pods),
                      Measure("req", "kube_pod_container_resource_requests",
                              where=both(_service_pods, eq("resource", "cpu")))], group)


@over_samples
def service_cpu_utilization(ev: Evaluator) -> DataFrame:
    """CPU use over request for the six request-serving services."""
    p = service_cpu(ev)
    p = p.filter(F.col("used").isNotNull() & F.col("req").isNotNull())
    return p.select("eval_ts", "service", pct("used", "req").alias("pct"))


@over_samples
def ready_pods(ev: Evaluator) -> DataFrame:
    """Available replicas per deployment of the six request-serving services."""
    w = both(TICKETING_NS, lambda labels: label(labels, "deployment").isin(SIX_SERVICES))
    p = panel(ev, [Measure("available", "kube_deployment_status_replicas_available", where=w)],
              by_labels("deployment"))
    return p.select("eval_ts", "deployment", "available")


CONNECTION_BANDS = [(40, "yellow"), (50, "orange"), (55, "red"), (60, "dark-red")]


@over_samples
def database_health(ev: Evaluator) -> DataFrame:
    """Database CPU, banded connections and read/write latency per instance."""
    p = panel(ev, [Measure("cpu", "aws_rds_cpuutilization_average"),
                   Measure("connections", "aws_rds_database_connections_average"),
                   Measure("read_latency", "aws_rds_read_latency_average"),
                   Measure("write_latency", "aws_rds_write_latency_average")],
              {"instance": by_labels("dimension_DBInstanceIdentifier")["dimension_DBInstanceIdentifier"]})
    return p.select("eval_ts", "instance", "cpu", "connections",
                    band(F.col("connections"), CONNECTION_BANDS, "green").alias("band"),
                    "read_latency", "write_latency")


@over_samples
def cache_health(ev: Evaluator) -> DataFrame:
    """Cache engine CPU, connections and inbound bytes per second per cluster."""
    p = panel(ev, [Measure("cpu", "aws_elasticache_engine_cpuutilization_average"),
                   Measure("connections", "aws_elasticache_curr_connections_average"),
                   Measure("bytes_in_per_s", "aws_elasticache_network_bytes_in_sum", "rate", 60)],
              {"cluster": by_labels("dimension_CacheClusterId")["dimension_CacheClusterId"]})
    return p.select("eval_ts", "cluster", "cpu", "connections", "bytes_in_per_s")


@over_samples
def queue_health(ev: Evaluator) -> DataFrame:
    """Visible backlog per queue; deleted and received counts for ticket queues."""
    ticket = matches("dimension_QueueName", "ticket.*")
    p = panel(ev, [Measure("visible", "aws_sqs_approximate_number_of_messages_visible_average"),
                   Measure("deleted", "aws_sqs_number_of_messages_deleted_sum", where=ticket),
                   Measure("received", "aws_sqs_number_of_messages_received_sum", where=ticket)],
              {"queue": by_labels("dimension_QueueName")["dimension_QueueName"]})
    return p.select("eval_ts", "queue", "visible", "deleted", "received")


THROTTLE_STATES = {100.0: "NORMAL", 75.0: "CAUTION", 50.0: "WARNING", 25.0: "CRITICAL", 0.0: "STOP"}


@over_samples
def waiting_room_pressure(ev: Evaluator) -> DataFrame:
    """Lowest waiting-room DB throttle level with its state, and peak DB connections."""
    wr = eq("application", "waiting-room-service")
    p = panel(ev, [Measure("throttle", "waiting_room_db_throttle_percent", where=wr, op="min"),
                   Measure("max_db_connections", "waiting_room_db_connections", where=wr, op="max")], {})
    return p.select("eval_ts", "throttle", lookup(F.col("throttle"), THROTTLE_STATES).alias("state"),
                    "max_db_connections")


@over_samples
def admission_rate(ev: Evaluator) -> DataFrame:
    """Waiting-room admissions per second (1 m) and per minute (5 m)."""
    m = "waiting_queue_passed_total"
    p = panel(ev, [Measure("per_second", m, "rate", 60),
                   Measure("per_minute", m, "rate", 300, eq("application", "waiting-room-service"))], {})
    return p.select("eval_ts", "per_second", (F.col("per_minute") * 60).alias("per_minute"))


@over_samples
def waiting_users(ev: Evaluator) -> DataFrame:
    """Users waiting per replica series and the maximum across replicas."""
    vec = ev.vector(Measure("u", "waiting_queue_active_users"), [])
    per_pod = vec.groupBy(label(F.col("labels"), "pod").alias("pod"), "k", "eval_ts").agg(
        F.sum("value").alias("users"))
    peak = (vec.filter(eq("application", "waiting-room-service")(F.col("labels")))
               .groupBy("k").agg(F.max("value").alias("max_users")))
    return per_pod.join(peak, "k", "left").select("eval_ts", "pod", "users", "max_users")


@over_samples
def pool_utilization(ev: Evaluator) -> DataFrame:
    """Pool connections in use, pool size and percent in use per exported service."""
    p = panel(ev, [Measure("in_use", "python_db_pool_in_use"), Measure("size", "python_db_pool_max")],
              by_labels("exported_service"))
    return p.select("eval_ts", "exported_service", "in_use", "size", pct("in_use", "size").alias("pct"))


@over_samples
def pool_contention(ev: Evaluator) -> DataFrame:
    """p95 wait for a pooled connection and timeouts over five minutes per exported service."""
    g = by_labels("exported_service")
    wait = quantile_panel(ev, "python_db_pool_acquire_wait_seconds_bucket", "rate", 300, g, {"wait_p95": 0.95})
    tmo = panel(ev, [Measure("timeouts", "python_db_pool_acquire_timeout_total", "increase", 300)], g)
    out = _merge_by_instant([wait, tmo], ["exported_service", "k", "eval_ts"], ["wait_p95", "timeouts"])
    return out.select("eval_ts", "exported_service", "wait_p95", "timeouts")


@over_samples
def edge_health(ev: Evaluator) -> DataFrame:
    """CDN error rates per distribution and load-balancer response time per target group."""
    cdn = panel(ev, [Measure("err_4xx", "aws_cloudfront_4xx_error_rate_average"),
                     Measure("err_5xx", "aws_cloudfront_5xx_error_rate_average"),
                     Measure("err_403", "aws_cloudfront_403_error_rate_average")],
                {"target": by_labels("dimension_DistributionId")["dimension_DistributionId"]})
    lb = panel(ev, [Measure("response_seconds", "aws_applicationelb_target_response_time_average")],
               {"target": by_labels("dimension_TargetGroup")["dimension_TargetGroup"]})
    null = F.lit(None).cast("double")
    a = cdn.select("eval_ts", F.lit("cdn").alias("kind"), "target", "err_4xx", "err_5xx", "err_403",
                   null.alias("response_seconds"))
    b = lb.select("eval_ts", F.lit("lb").alias("kind"), "target", null.alias("err_4xx"),
                  null.alias("err_5xx"), null.alias("err_403"), "response_seconds")
    return a.unionByName(b)


@over_samples
def seat_lock_outcomes(ev: Evaluator) -> DataFrame:
    """Seat-lock attempts, successes and failures per second with their percentages."""
    m = "seat_lock_attempts_total"
    p = panel(ev, [Measure("attempts", m, "rate", 60),
                   Measure("successes", m, "rate", 60, eq("result", "success")),
                   Measure("failures", m, "rate", 60, eq("result", "fail"))], {})
    return p.select("eval_ts", "attempts", "successes", "failures",
                    pct("successes", "attempts").alias("success_pct"),
                    pct("failures", "attempts").alias("failure_pct"))


@over_samples
def booking_flow(ev: Evaluator) -> DataFrame:
    """Bookings requested, confirmed and canceled per second; confirmations in the last hour."""
    m = "ticket_booking_total"
    p = panel(ev, [Measure("requested", m, "rate", 60, eq("status", "requested")),
                   Measure("confirmed", m, "rate", 60, eq("status", "confirmed")),
                   Measure("canceled", m, "rate", 60, eq("status", "canceled")),
                   Measure("confirmed_last_hour", m, "increase", 3600, eq("status", "confirmed"))], {})
    return p.select("eval_ts", "requested", "confirmed", "canceled", "confirmed_last_hour")


@over_samples
def endpoint_latency(ev: Evaluator) -> DataFrame:
    """Mean, p95 and p99 latency (ms) and request rate of the game service's seat endpoints."""
    seats = both(eq("application", "game-service"), matches("uri", ".*/seats"))
    p = panel(ev, [Measure("rps", f"{HTTP}_count", "rate", 60, seats),
                   Measure("sum", f"{HTTP}_sum", "rate", 60, seats)], {})
    q = quantile_panel(ev, f"{HTTP}_bucket", "rate", 60, {}, {"p95": 0.95, "p99": 0.99}, seats)
    rows = p.filter(F.col("rps").isNotNull()).select(
        "k", "eval_ts", "rps", (F.lit(1000.0) * safe_div(F.col("sum"), F.col("rps"))).alias("mean_ms"))
    qs = q.select("k", "eval_ts", (F.col("p95") * 1000).alias("p95_ms"), (F.col("p99") * 1000).alias("p99_ms"))
    out = _merge_by_instant([rows, qs], ["k", "eval_ts"], ["rps", "mean_ms", "p95_ms", "p99_ms"])
    return out.select("eval_ts", "rps", "mean_ms", "p95_ms", "p99_ms")


def _is_rule(labels: Column) -> Column:
    r = label(labels, "dimension_Rule")
    return (r != "ALL") & (r != "")


def _firewall_levels(ev: Evaluator, kind: str, window_s: int) -> DataFrame:
    """Each rule of an ACL, and the ACL as a whole, which is reported as the rule ``ALL``."""
    named = nonempty("dimension_Rule")
    p = panel(ev, [Measure("blocked", "aws_wafv2_blocked_requests_sum", kind, window_s, named),
                   Measure("counted", "aws_wafv2_counted_requests_sum", kind, window_s, named)],
              {"acl": by_labels("dimension_WebACL")["dimension_WebACL"], "rule": by_labels("dimension_Rule")["dimension_Rule"]})
    level = F.when(F.col("rule") == "ALL", "acl").otherwise("rule")
    return p.select("eval_ts", level.alias("level"), "acl", "rule", "blocked", "counted")


@over_samples
def firewall_totals(ev: Evaluator) -> DataFrame:
    """Blocked and counted firewall requests summed over five minutes, per rule and per ACL."""
    return _firewall_levels(ev, "sum_over", 300)


@over_samples
def firewall_peaks(ev: Evaluator) -> DataFrame:
    """The same two levels summing each series' ten-minute peak."""
    return _firewall_levels(ev, "max_over", 600)


@over_samples
def firewall_rates(ev: Evaluator) -> DataFrame:
    """Allowed, blocked and counted per second per ACL (1 m); blocked per second per rule (5 m)."""
    w = "aws_wafv2_"
    acl = panel(ev, [Measure("allowed", f"{w}allowed_requests_sum", "rate", 60),
                     Measure("blocked", f"{w}blocked_requests_sum", "rate", 60),
                     Measure("counted", f"{w}counted_requests_sum", "rate", 60)],
                {"name": by_labels("dimension_WebACL")["dimension_WebACL"]})
    rule = panel(ev, [Measure("blocked", f"{w}blocked_requests_sum", "rate", 300, _is_rule)],
                 {"name": by_labels("dimension_Rule")["dimension_Rule"]})
    null = F.lit(None).cast("double")
    a = acl.select("eval_ts", F.lit("acl").alias("kind"), "name", "allowed", "blocked", "counted")
    b = rule.select("eval_ts", F.lit("rule").alias("kind"), "name", null.alias("allowed"), "blocked",
                    null.alias("counted"))
    return a.unionByName(b)


@over_samples
def top_blocked(ev: Evaluator) -> DataFrame:
    """The twenty firewall series with the most blocked requests at each minute."""
    blocked = ev.vector(Measure("blocked", "aws_wafv2_blocked_requests_sum"), [])
    first = Window.partitionBy("k").orderBy(F.col("value").desc(), F.map_entries("labels"))
    ranked = deal_out(blocked, ev.grid.samples, "k").withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= 20)
    return ranked.select("eval_ts", F.col("rank").cast("int").alias("rank"),
                         label(F.col("labels"), "dimension_WebACL").alias("web_acl"),
                         label(F.col("labels"), "dimension_Rule").alias("rule"), "value")


@over_samples
def service_scorecard(ev: Evaluator) -> DataFrame:
    """Request rate, error share, mean latency and heap use per application and minute."""
    has_app = nonempty("application")
    p = panel(ev, [Measure("rps", f"{HTTP}_count", "rate", 60, has_app),
                   Measure("err", f"{HTTP}_count", "rate", 60, both(has_app, matches("status", "5.."))),
                   Measure("sum", f"{HTTP}_sum", "rate", 60, has_app),
                   Measure("heap_used", "jvm_memory_used_bytes", where=both(has_app, eq("area", "heap")))],
              by_labels("application"))
    p = p.filter(F.col("rps").isNotNull())
    return p.select("eval_ts", "application", "rps", pct("err", "rps").alias("error_pct"),
                    safe_div(F.col("sum"), F.col("rps")).alias("mean_seconds"), "heap_used")


# Every panel a dashboard refresh recomputes, by panel name.
PANELS = {
    "request_rate": request_rate, "mean_latency": mean_latency,
    "latency_quantiles": latency_quantiles, "http_error_pct": http_error_pct,
    "heap_usage": heap_usage, "gc_activity": gc_activity, "live_threads": live_threads,
    "pod_usage": pod_usage, "replica_status": replica_status, "node_capacity": node_capacity,
    "cpu_utilization": cpu_utilization, "memory_utilization": memory_utilization,
    "service_cpu_utilization": service_cpu_utilization, "ready_pods": ready_pods,
    "database_health": database_health, "cache_health": cache_health,
    "queue_health": queue_health, "waiting_room_pressure": waiting_room_pressure,
    "admission_rate": admission_rate, "waiting_users": waiting_users,
    "pool_utilization": pool_utilization, "pool_contention": pool_contention,
    "edge_health": edge_health, "seat_lock_outcomes": seat_lock_outcomes,
    "booking_flow": booking_flow, "endpoint_latency": endpoint_latency,
    "firewall_totals": firewall_totals, "firewall_peaks": firewall_peaks,
    "firewall_rates": firewall_rates, "top_blocked": top_blocked, "service_scorecard": service_scorecard,
}
# Text that describes a value, not the series it belongs to.
NOT_LABELS = {"band", "state"}


def shared_evaluator(spark: SparkSession, data_dir: str) -> Evaluator:
    """An evaluator with the values of all gauges and the statistics of all counters and period sums
    stored once."""
    ev = evaluator(spark, data_dir)
    period_sum = F.col("metric").startswith("aws_") & F.col("metric").endswith("_sum")
    names = ev.samples.select("metric", (is_counter(F.col("metric")) | period_sum).alias("summed"),
                              (~is_counter(F.col("metric"))).alias("gauge")).distinct().collect()
    ev.instant_set = tuple(sorted(n["metric"] for n in names if n["gauge"]))
    ev.range_set = tuple(sorted(n["metric"] for n in names if n["summed"]))
    ev.known = frozenset(n["metric"] for n in names)
    return ev.materialize()


def panel_fields(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t == "double"]


def panel_points(name: str, df: DataFrame) -> DataFrame:
    """A panel frame in long form: ``panel, eval_ts, series, field, value``. Text columns that name
    the series become its labels, every double column becomes one field of it, and values that are
    null or NaN are left out."""
    dims = [c for c, t in df.dtypes if t == "string" and c not in NOT_LABELS]
    series = (F.map_from_arrays(F.array(*[F.lit(c) for c in dims]), F.array(*dims))
              if dims else F.create_map().cast("map<string,string>"))
    wide = df.select("eval_ts", series.alias("series"), *panel_fields(df))
    long = wide.unpivot(["eval_ts", "series"], panel_fields(df), "field", "value").filter(usable(F.col("value")))
    return long.select(F.lit(name).alias("panel"), "eval_ts", "series", "field", "value")


def refresh_dashboards(spark: SparkSession, data_dir: str, root: str,
                       panels: dict | None = None) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Recompute every panel (or the given ones) over the whole sample history into one new
    table under ``root`` (partitioned by panel), and return that table and all panel fields. Each
    call writes a fresh table, so a dashboard reads one consistent refresh while the next one is
    built. All panels are cut from one pass over the samples.

    Each panel goes to its own folder by a plan of its own. A single plan for all of them would be planned anew
    after each of its many stages, and would have to bring the points of all panels into the order of the folders."""
    ev = shared_evaluator(spark, data_dir)
    fields = []
    for name, job in (panels or PANELS).items():
        df = job.view(ev)
        points = panel_points(name, df)
        points.drop("panel").write.parquet(f"{root}/panel={name}")
        fields += [(name, field) for field in panel_fields(df)]
    return spark.read.schema(points.schema).parquet(root), fields


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh of every dashboard panel, written below the checkpoint root."""
    return refresh_dashboards(spark, data_dir, scratch_path(spark, "dashboard-refresh"))[0]


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one refresh holds for each panel field: its number of values and the largest one."""
    panels = {name: job for name, job in PANELS.items() if name != "service_scorecard"}
    points, fields = refresh_dashboards(spark, data_dir, scratch_path(spark, "dashboard-refresh"), panels)
    held = points.groupBy("panel", "field").agg(F.count("*").alias("row_count"), F.max("value").alias("max_value"))
    return (spark.createDataFrame(fields, "panel string, field string").join(held, ["panel", "field"], "left")
            .select("panel", "field", F.coalesce("row_count", F.lit(0)).alias("row_count"), "max_value"))
