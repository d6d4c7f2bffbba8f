"""Streaming window aggregations: period rollups of cloud readings, sliding sums of firewall
series and per-series counter rates, each closing its windows after the watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import canonical_labels, usable
from ..grid import MICROS
from ..operators.rollup import READING_KEY, SUM_METRICS, series_labels, series_name
from ..operators.series import extrapolated_increase
from .common import is_data, shift_back


def rollup_stream(points: DataFrame, delay: str = "300 seconds", period: str = "60 seconds") -> DataFrame:
    """60-second Average or Sum statistics of cloud readings (with heartbeat rows), emitted once
    per window after the watermark passes it. Repeated readings count once."""
    w = points.withWatermark("ts", delay)
    real = w.filter(is_data("ts", F.col("value").isNotNull())).dropDuplicates(READING_KEY)
    stat = F.when(F.col("metric").isin(SUM_METRICS), F.sum("value")).otherwise(F.avg("value"))
    agg = real.groupBy(F.window("ts", period), "service", "region", "metric", "dimensions").agg(
        stat.alias("value"))
    return agg.select(series_name(F.col("service"), F.col("metric")).alias("name"),
                      series_labels(F.col("dimensions"), F.col("region")).alias("labels"),
                      F.col("window.start").alias("window_start"), "value")


def _event_time(samples: DataFrame, delay: str) -> DataFrame:
    return samples.withColumn("ets", shift_back(F.col("ts"))).withWatermark("ets", delay)


def sliding_sum_stream(samples: DataFrame, metric: str, by_label: str, window_s: int = 300,
                       step_s: int = 60, delay: str = "300 seconds") -> DataFrame:
    """Sum of usable samples of ``metric`` per label value over windows ``(t - w, t]`` for
    every ``t`` on the step grid; repeated rows once. Returns ``<label>, eval_ts, total``."""
    x = _event_time(samples, delay)
    real = x.filter(is_data("ets", (F.col("metric") == metric) & usable(F.col("value"))))
    once = real.dropDuplicates(["metric", "labels", "ets", "value"])
    key = F.coalesce(F.try_element_at(F.from_json("labels", "map<string,string>"), F.lit(by_label)), F.lit(""))
    agg = once.groupBy(F.window("ets", f"{window_s} seconds", f"{step_s} seconds"), key.alias("_key")).agg(
        F.sum("value").alias("total"))
    return agg.select(F.col("_key"), F.col("window.end").alias("eval_ts"), "total")


def rate_stream(samples: DataFrame, metric: str, by_label: str, window_s: int = 60,
                delay: str = "300 seconds") -> DataFrame:
    """Per-second counter rate of each series of ``metric`` over tumbling windows ``(t - w, t]``
    (reset-corrected and extrapolated as in batch), summed per label value. Returns
    ``_key, eval_ts, rate``."""
    x = _event_time(samples, delay)
    real = x.filter(is_data("ets", (F.col("metric") == metric) & usable(F.col("value"))))
    once = real.dropDuplicates(["metric", "labels", "ets", "value"])
    lm = canonical_labels(F.col("labels"))
    series = once.select("ets", "ts", "value", F.to_json(lm).alias("skey"),
                         F.coalesce(F.try_element_at(lm, F.lit(by_label)), F.lit("")).alias("_key"))
    per = series.groupBy(F.window("ets", f"{window_s} seconds"), "skey", "_key").agg(
        F.array_sort(F.collect_list(F.struct("ts", "value"))).alias("pts"))
    n = F.size("pts")
    resets = F.expr("aggregate(sequence(1, greatest(size(pts) - 1, 1)), 0D, (acc, i) -> acc + "
                    "case when i < size(pts) and pts[i].value < pts[i - 1].value "
                    "then pts[i - 1].value else 0D end)")
    stats = per.select(
        "window", "_key", n.alias("n"),
        F.col("pts")[0]["ts"].alias("first_ts"), F.col("pts")[0]["value"].alias("first_v"),
        F.element_at("pts", -1)["ts"].alias("last_ts"), F.element_at("pts", -1)["value"].alias("last_v"),
        resets.alias("resets"), F.col("window.end").alias("eval_ts"))
    rated = stats.filter(F.col("n") >= 2).withColumn(
        "rate", extrapolated_increase(window_s * MICROS) / F.lit(float(window_s)))
    out = rated.groupBy(F.window(F.window_time("window"), f"{window_s} seconds"), "_key").agg(
        F.sum("rate").alias("rate"))
    return out.select("_key", F.col("window.end").alias("eval_ts"), "rate")
