"""Jobs: time-series primitives over the whole sample history, on the 60 s grid spanning it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import full_match, label
from ..grid import MICROS
from ..operators import series as S
from ..operators import vectors as V
from ..operators.rollup import hourly_summary
from ..session import scratch_path
from ..sources.stored import read_stored
from .common import sample_grid, samples

FIREWALL_SUMS = ["aws_wafv2_blocked_requests_sum", "aws_wafv2_counted_requests_sum",
                 "aws_wafv2_allowed_requests_sum"]
POD_FLAGS = ["kube_pod_container_status_waiting_reason", "kube_pod_status_phase"]
SIX_SERVICES = ["game-service", "ticket-service", "seat-lock-service", "auth-service",
                "waiting-room-service", "order-service"]
SIX_SERVICE_POD = "(" + "|".join(SIX_SERVICES) + ")-.*"
POD_SERVICE_CAPTURE = r"^(.+)-[a-z0-9]+-[a-z0-9]+$"


def _vector_out(df: DataFrame, value: str, alias: str) -> DataFrame:
    return df.select("metric", "labels", "eval_ts", F.col(value).alias(alias))


def instant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of value of every gauge series at each minute (five-minute look-back)."""
    grid = sample_grid(spark, data_dir)
    rows = S.parse_samples(samples(spark, data_dir).filter(S.is_gauge(F.col("metric"))))
    return _vector_out(S.instant_values(rows, grid), "value", "value")


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second growth of every counter series over trailing one-minute windows."""
    grid = sample_grid(spark, data_dir)
    rows = S.parse_samples(samples(spark, data_dir).filter(S.is_counter(F.col("metric"))))
    return _vector_out(S.rate(rows, grid, 60 * MICROS), "rate", "rate")


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total growth of every counter series over trailing five-minute windows."""
    grid = sample_grid(spark, data_dir)
    rows = S.parse_samples(samples(spark, data_dir).filter(S.is_counter(F.col("metric"))))
    return _vector_out(S.increase(rows, grid, 300 * MICROS), "increase", "increase")


def window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and sample count of each firewall period-sum series over five-minute windows."""
    grid = sample_grid(spark, data_dir)
    rows = S.parse_samples(S.metric_filter(samples(spark, data_dir), FIREWALL_SUMS))
    out = S.over_time(rows, grid, 300 * MICROS)
    return out.select("metric", "labels", "eval_ts", "total", F.col("n").cast("long").alias("n"))


def window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak of each pod state flag over trailing five- and ten-minute windows."""
    grid = sample_grid(spark, data_dir)
    rows = S.parse_samples(S.metric_filter(samples(spark, data_dir), POD_FLAGS))
    peaks = S.window_peaks(S.bucket_stats(rows, grid), grid, {"max_5m": 300 * MICROS, "max_10m": 600 * MICROS})
    return peaks.select("metric", "labels", "eval_ts", "max_5m", "max_10m")


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series: samples, time range, last usable value and peak."""
    out = S.series_catalog(samples(spark, data_dir))
    return out.select("metric", "labels", "n_samples", "first_ts", "last_ts", "last_value", "max_value")


def hourly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped history compacted to one row per series and hour, written as an archive table by day."""
    path = scratch_path(spark, "hourly-archive")
    history = samples(spark, data_dir)
    # Labels are decoded once for each distinct text here, not for each sample.
    named = S.parse_samples(history.dropDuplicates(["metric", "labels"]))
    archive = hourly_summary(S.parse_samples(history), named)
    archive.withColumn("day", F.to_date("hour_start")).write.partitionBy("day").parquet(path)
    return read_stored(spark, path, archive.schema).select(*archive.columns)


def label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-empty application label values of the request counters."""
    rows = S.metric_filter(samples(spark, data_dir), "http_server_requests_seconds_count")
    app = F.try_element_at(F.from_json("labels", "map<string,string>"), F.lit("application"))
    return rows.select(app.alias("application")).filter(F.col("application") != "").distinct()


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request-count samples of the seat endpoints that are not server errors."""
    return S.select_series(samples(spark, data_dir), "http_server_requests_seconds_count",
                           [("uri", "=~", ".*/seats"), ("status", "!~", "5..")])


def series_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working-set memory summed by namespace at each minute."""
    grid = sample_grid(spark, data_dir)
    rows = S.parse_samples(S.metric_filter(samples(spark, data_dir), "container_memory_working_set_bytes"))
    return V.aggregate(S.instant_values(rows, grid), "sum", ["namespace"])


def series_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """JVM memory used over maximum, pairwise on equal label sets."""
    grid = sample_grid(spark, data_dir)
    base = samples(spark, data_dir)
    used = S.instant_values(S.parse_samples(S.metric_filter(base, "jvm_memory_used_bytes")), grid)
    top = S.instant_values(S.parse_samples(S.metric_filter(base, "jvm_memory_max_bytes")), grid)
    return V.combine(used, top, "/").select("labels", "eval_ts", "value")


def series_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database read latency, or else write latency for instances without a read value."""
    grid = sample_grid(spark, data_dir)
    base = samples(spark, data_dir)
    read = S.instant_values(S.parse_samples(S.metric_filter(base, "aws_rds_read_latency_average")), grid)
    write = S.instant_values(S.parse_samples(S.metric_filter(base, "aws_rds_write_latency_average")), grid)
    return V.or_else(read, write).select("metric", "labels", "eval_ts", "value")


def _without_le(labels):
    return F.map_filter(labels, lambda k, _: k != "le")


def cumulative_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """p50, p95 and p99 of every server histogram from its cumulative buckets each minute."""
    grid = sample_grid(spark, data_dir)
    rows = S.parse_samples(S.metric_filter(samples(spark, data_dir), "http_server_requests_seconds_bucket"))
    hist = S.instant_values(rows, grid).select(F.to_json(_without_le(F.col("labels"))).alias("hkey"), "k", "eval_ts",
                                               V.le_value(F.col("labels")).alias("le"), "value")
    q = V.histogram_quantiles(hist, ["hkey", "k", "eval_ts"], {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return q.select(F.from_json("hkey", "map<string,string>").alias("labels"), "eval_ts", "p50", "p95", "p99")


def pod_service(pod) -> F.Column:
    """Owning service of a pod name (its prefix before the two generated suffixes)."""
    return F.when(pod.rlike(POD_SERVICE_CAPTURE), F.regexp_extract(pod, POD_SERVICE_CAPTURE, 1))


def pod_service_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pods of the six request-serving services with their owning service."""
    rows = S.metric_filter(samples(spark, data_dir), "container_cpu_usage_seconds_total")
    pod = F.try_element_at(F.from_json("labels", "map<string,string>"), F.lit("pod"))
    pods = rows.select(pod.alias("pod")).filter(full_match(F.col("pod"), SIX_SERVICE_POD)).distinct()
    return pods.select("pod", pod_service(F.col("pod")).alias("service"))


def oom_crash_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containers in a crash loop whose last termination was out of memory, at each minute."""
    waiting, ended = "kube_pod_container_status_waiting_reason", "kube_pod_container_status_last_terminated_reason"
    rows = S.parse_samples(S.metric_filter(samples(spark, data_dir), [waiting, ended]))
    on = S.instant_values(rows, sample_grid(spark, data_dir)).filter(
        (F.col("value") == 1) & ~label(F.col("labels"), "namespace").isin("kube-system", "argocd"))
    having = lambda metric, reason: on.filter((F.col("metric") == metric) & (label(F.col("labels"), "reason") == reason))
    return V.and_on(having(waiting, "CrashLoopBackOff"), having(ended, "OOMKilled"),
                    ["namespace", "pod", "container"]).select("labels", "eval_ts")
