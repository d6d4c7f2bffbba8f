"""Jobs: reports on load tests, kept up to date while a test runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import band
from ..grid import MICROS, Grid, grid_of
from ..operators.panels import Evaluator
from ..operators.vectors import merge_summaries, summarize
from ..session import scratch_path
from ..sources.stored import read_stored
from . import reports
from .common import samples

LONGEST_WINDOW_S = 600
# Metrics read as they stand, and those read over a window.
INSTANT = ("kube_deployment_status_replicas_available", "kube_node_status_condition", "kube_pod_container_resource_requests",
           "karpenter_nodes_allocatable")
WINDOWED = ("aws_wafv2_blocked_requests_sum", "aws_wafv2_counted_requests_sum", "container_cpu_usage_seconds_total",
            *(f"{reports.HTTP}_{part}" for part in ("bucket", "count", "sum")))
# Colour below the first step, and the steps from which another one holds.
COLOURS = {
    "service_cpu": ("green", [(70, "yellow"), (90, "red")]),
    "service_pods": ("green", [(4, "yellow"), (8, "blue")]),
    "ready_nodes": ("green", []),
    "seat_latency": ("green", [(1000, "yellow"), (2000, "red")]),
}
SUMMARY = "panel string, series string, last_value double, last_at timestamp, max_value double, upto long"


def load_test_points(ev: Evaluator) -> DataFrame:
    """``panel, series, eval_ts, value`` of everything that the load test dashboard draws."""
    def points(panel: str, frame: DataFrame, series: dict[str, Column]) -> DataFrame:
        """``series`` names the series that each column of values belongs to."""
        drawn = F.explode(F.array(*(F.struct(name.alias("series"), F.col(value).alias("value")) for value, name in series.items())))
        return frame.select(F.lit(panel).alias("panel"), "eval_ts", drawn.alias("p")).select("panel", "p.series", "eval_ts", "p.value")

    firewall = reports.firewall_peaks.view(ev)
    name = F.concat("acl", F.when(F.col("level") == "rule", F.concat(F.lit(" / "), "rule")).otherwise(""))
    nodes = reports.node_capacity.view(ev).filter("kind = 'ready_series'")
    parts = [
        points("firewall", firewall, {kind: F.concat(name, F.lit(f" {kind}")) for kind in ("blocked", "counted")}),
        points("service_cpu", reports.service_cpu_utilization.view(ev), {"pct": F.col("service")}),
        points("service_pods", reports.ready_pods.view(ev), {"available": F.col("deployment")}),
        points("ready_nodes", nodes, {"value": F.lit("Ready Nodes")}),
        points("seat_latency", reports.endpoint_latency.view(ev), {"mean_ms": F.lit("avg"), "p95_ms": F.lit("p95"), "p99_ms": F.lit("p99")}),
    ]
    return reduce(DataFrame.unionByName, parts)


def with_colours(summary: DataFrame) -> DataFrame:
    """``panel, series, last_value, max_value, level``; a panel without thresholds has no colour."""
    level = F.lit(None).cast("string")
    for panel, (lowest, steps) in COLOURS.items():
        level = F.when(F.col("panel") == panel, band(F.col("last_value"), steps, lowest)).otherwise(level)
    return summary.select("panel", "series", "last_value", "max_value", level.alias("level"))


def update_load_test(history: DataFrame, store: str) -> DataFrame:
    """The report saved at ``store``, brought up to date with the minutes of ``history`` after its last
    one, and saved anew.

    Only samples of these minutes and of the windows that reach back from them are read. Samples that
    arrive late for a minute already reported change nothing. Repeating a call changes nothing, and
    any number of updates gives the report of one over the whole history."""
    spark = history.sparkSession
    stored = read_stored(spark, store, SUMMARY)
    upto = stored.agg(F.max("upto")).first()[0]
    saved = stored.filter(F.col("upto") == upto).drop("upto")
    grid = grid_of(history)
    if upto is not None:
        grid = Grid(max(grid.start_us, upto + grid.step_us), grid.end_us, samples=grid.samples)
        history = history.filter(F.col("ts") > F.timestamp_micros(F.lit(grid.start_us - LONGEST_WINDOW_S * MICROS)))
    if grid.count:
        ev = Evaluator(history, grid, instant_set=INSTANT, range_set=WINDOWED).materialize()
        new = summarize(load_test_points(ev), ["panel", "series"], at="eval_ts")
        new = new.select("panel", "series", F.col("last").alias("last_value"), "last_at", F.col("peak").alias("max_value"))
        merged = merge_summaries(saved, new, ["panel", "series"], last="last_value", peak="max_value")
        merged.withColumn("upto", F.lit(grid.end_us)).write.partitionBy("upto").mode("append").parquet(store)
        saved = read_stored(spark, store, SUMMARY).filter(F.col("upto") == grid.end_us).drop("upto")
    return with_colours(saved)


def load_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last and highest value of every series on the load test dashboard with its colour."""
    return update_load_test(samples(spark, data_dir), scratch_path(spark, "load-test"))
