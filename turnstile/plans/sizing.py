"""Job: what pods request against what they use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_div
from ..operators.panels import Evaluator, Measure, by_labels, panel
from ..session import scratch_path
from ..sources.stored import read_stored
from .reports import both, eq, nonempty, over_samples

REQUESTS = "kube_pod_container_resource_requests"
OF_CONTAINER = both(nonempty("namespace"), nonempty("pod"), nonempty("container"))
MEASURES = [
    Measure("cpu_use", "container_cpu_usage_seconds_total", "rate", 60, OF_CONTAINER),
    Measure("memory_use", "container_memory_working_set_bytes", where=OF_CONTAINER),
    Measure("cpu_request", REQUESTS, where=both(OF_CONTAINER, eq("resource", "cpu"))),
    Measure("memory_request", REQUESTS, where=both(OF_CONTAINER, eq("resource", "memory"))),
]
WORKLOAD = ["namespace", "workload", "resource"]


def workload(pod: Column) -> Column:
    """Name of a pod without the two parts that its deployment adds."""
    return F.regexp_replace(pod, r"\A(.+)-[a-z0-9]+-[a-z0-9]+\z", "$1")


def counts_near_p95(used: DataFrame) -> DataFrame:
    """How often each use of a workload occurs (``p95_use, here``), for the exact 95th percentile.

    Estimated percentiles, off by at most 0.01% of the uses, give bounds 0.1% below and above it. Uses outside
    them are counted at the nearer bound, so no task has to sort all uses of a workload. The bounds, one row for
    each workload, go to all tasks; a join by key would gather the uses again."""
    near = used.groupBy(*WORKLOAD).agg(
        F.percentile_approx(F.nanvl("use", F.lit(float("inf"))), [0.949, 0.951], 10_000).alias("near"))
    # NaN is above every number and stays apart.
    bounded = F.when(F.isnan("use"), F.col("use")).otherwise(F.greatest(F.col("near")[0], F.least(F.col("near")[1], "use")))
    return used.join(F.broadcast(near), WORKLOAD).groupBy(*WORKLOAD, bounded.alias("p95_use")).agg(F.count(F.lit(1)).alias("here"))


def compare_requests(pods: DataFrame) -> DataFrame:
    """One row per workload and resource from the use and request of each pod at each instant
    (``namespace, pod, resource, use, request``): the largest request of a pod and the use that 95% of all
    uses do not exceed."""
    rows = pods.withColumn("workload", workload(F.col("pod")))
    used = rows.filter("use IS NOT NULL")
    totals = rows.groupBy(*WORKLOAD, "pod").agg(F.count("use").alias("n"), F.max("request").alias("request"), F.max("use").alias("max_use")) \
        .groupBy(*WORKLOAD).agg(F.count(F.when(F.col("n") > 0, 1)).alias("pods"), F.sum("n").alias("n"),
                                F.max("request").alias("request"), F.max("max_use").alias("max_use")).filter("n > 0")
    ranked = counts_near_p95(used).withColumn("upto", F.sum("here").over(Window.partitionBy(*WORKLOAD).orderBy("p95_use")))
    place = F.ceil(F.col("n") * 95 / 100)
    found = totals.join(ranked, WORKLOAD).filter((F.col("upto") >= place) & (F.col("upto") - F.col("here") < place))
    return found.select(*WORKLOAD, "pods", "request", "p95_use", "max_use",
                        (100 * safe_div(F.col("p95_use"), F.col("request"))).alias("p95_pct"))


@over_samples
def request_sizing(ev: Evaluator) -> DataFrame:
    """CPU and memory that the pods of each workload request and really use."""
    wide = panel(ev, MEASURES, by_labels("namespace", "pod"))
    # Stored, as the uses are read several times.
    path = scratch_path(ev.samples.sparkSession, "pod-uses")
    wide.write.parquet(path)
    wide = read_stored(ev.samples.sparkSession, path, wide.schema)
    pods = [wide.select("namespace", "pod", F.lit(r).alias("resource"), F.col(f"{r}_use").alias("use"), F.col(f"{r}_request").alias("request"))
            for r in ("cpu", "memory")]
    return compare_requests(reduce(DataFrame.unionByName, pods))
