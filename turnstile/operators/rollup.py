"""Rollups: raw cloud readings into 60-second period statistics named as scraped series, and
scraped series into hourly summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import LABEL_MAP, snake_case, usable
from .series import is_counter, name_digest

# Cloud metrics reported as period sums; every other metric is a period average.
SUM_METRICS = ["NetworkBytesIn", "NumberOfMessagesReceived", "NumberOfMessagesDeleted",
               "AllowedRequests", "BlockedRequests", "CountedRequests", "HTTPCode_Target_5XX_Count",
               "RequestCount", "Requests", "BytesDownloaded"]
PERIOD_S = 60
READING_KEY = ["service", "region", "metric", "dimensions", "ts", "value"]


def series_name(service: Column, metric: Column) -> Column:
    """``aws_<service>_<snake metric>_sum`` or ``_average``."""
    stat = F.when(metric.isin(SUM_METRICS), F.lit("_sum")).otherwise(F.lit("_average"))
    return F.concat(F.lit("aws_"), service, F.lit("_"), snake_case(metric), stat)


def series_labels(dimensions: Column, region: Column) -> Column:
    """Dimensions with keys prefixed ``dimension_``, plus ``region``."""
    dims = F.transform_keys(F.from_json(dimensions, LABEL_MAP), lambda k, _: F.concat(F.lit("dimension_"), k))
    return F.map_concat(dims, F.create_map(F.lit("region"), region))


def period_start(ts: Column, period_s: int = PERIOD_S) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(period_s * 1_000_000)) * period_s)


def period_rollup(points: DataFrame, period_s: int = PERIOD_S) -> DataFrame:
    """One row per service, metric, dimension set and period with a non-null reading:
    ``name, labels, window_start, value``. Repeated readings count once; late ones count.

    Readings are partitioned once by series and period; the duplicate removal and the
    statistic then run on that partitioning without a second shuffle."""
    rows = (points.filter(F.col("value").isNotNull())
                  .withColumn("window_start", period_start(F.col("ts"), period_s)))
    keys = ["service", "region", "metric", "dimensions", "window_start"]
    once = rows.repartition(*keys).dropDuplicates([*keys, "ts", "value"])
    stat = F.when(F.col("metric").isin(SUM_METRICS), F.sum("value")).otherwise(F.avg("value"))
    out = once.groupBy(*keys).agg(stat.alias("value"))
    return out.select(series_name(F.col("service"), F.col("metric")).alias("name"),
                      series_labels(F.col("dimensions"), F.col("region")).alias("labels"),
                      "window_start", "value")


def published_rollup(points: DataFrame, period_s: int = PERIOD_S, delay_s: int = 300) -> DataFrame:
    """The statistics of ``period_rollup`` as they stood when published, ``delay_s`` after the end of their
    period, and as all readings give them: ``service, region, metric, dimensions, window_start, published,
    corrected, late_readings``. ``published`` is null where every reading came later. A repeated reading
    counts once, when it first came."""
    keys = ["service", "region", "metric", "dimensions", "window_start"]
    rows = points.filter(F.col("value").isNotNull()).withColumn("window_start", period_start(F.col("ts"), period_s))
    once = rows.repartition(*keys).groupBy(*keys, "ts", "value").agg(F.min("received_at").alias("received_at"))
    due = F.unix_micros("window_start") + (period_s + delay_s) * 1_000_000
    late = F.coalesce(F.unix_micros("received_at") > due, F.lit(False))

    def stat(value: Column) -> Column:
        return F.when(F.col("metric").isin(SUM_METRICS), F.sum(value)).otherwise(F.avg(value))

    return once.groupBy(*keys).agg(stat(F.when(~late, F.col("value"))).alias("published"), stat(F.col("value")).alias("corrected"),
                                   F.count(F.when(late, 1)).alias("late_readings"))


def hourly_summary(parsed: DataFrame, named: DataFrame | None = None) -> DataFrame:
    """One row per series and UTC clock hour with count, extremes, mean and last value of its usable
    samples, repeated rows counted once, and the growth of counters.

    ``growth`` adds up the steps from each sample to the next, a counter that fell having started
    again from zero. Steps inside an hour need only the rows of that hour; the step into an hour is
    taken afterwards between the hourly rows, so a series is never sorted as a whole.

    Samples are gathered under a digest of their series, and only the hourly rows get its metric and labels.
    These come from ``named``: parsed samples with at least one row for each series, ``parsed`` itself by default."""
    series = name_digest(F.col("metric"), F.col("skey")).alias("id")
    names = (parsed if named is None else named).select(series, "metric", "skey").distinct()
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    rows = parsed.filter(usable(F.col("value"))).select(series, hour.alias("hour_start"), "ts", "value")
    in_hour = Window.partitionBy("id", "hour_start").orderBy("ts", "value")
    before = F.lag(F.struct("ts", "value")).over(in_hour)
    steps = (rows.withColumn("before", before)
                 .filter(F.col("before").isNull() | (F.col("before") != F.struct("ts", "value")))
                 .withColumn("step", counter_step(F.col("before.value"), F.col("value"))))
    hours = steps.groupBy("id", "hour_start").agg(
        F.count("*").alias("n_samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.min_by("value", F.struct("ts", "value")).alias("first_value"),
        F.max_by("value", F.struct("ts", "value")).alias("last_value"), F.sum("step").alias("inner"))
    earlier = F.lag("last_value").over(Window.partitionBy("id").orderBy("hour_start"))
    grown = hours.withColumn("growth", F.col("inner") + counter_step(earlier, F.col("first_value")))
    return grown.join(names, "id").select("metric", F.from_json("skey", LABEL_MAP).alias("labels"), "hour_start", "n_samples", "min_value",
                        "max_value", "mean_value", "last_value", F.when(is_counter(F.col("metric")), F.col("growth")).alias("growth"))


def counter_step(before: Column, value: Column) -> Column:
    """Growth of a counter from one sample to the next; 0 for its first sample."""
    return F.when(before.isNull(), 0.0).when(value < before, value).otherwise(value - before)
