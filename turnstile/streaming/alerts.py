"""Continuous alert-rule evaluation: pending, firing and resolved transitions.

Each micro-batch appends its samples to a history table kept by hour, advances the event-time watermark
(largest event time seen minus the delay) and evaluates the rules on the grid instants that
the watermark closed. Rule state only reaches back the longest hold time, so each batch
evaluates the new instants plus that margin over the samples of that range alone, and emits
the transitions whose instant is new. Every write is keyed by the batch id, so a batch
replayed after a restart overwrites its own output instead of repeating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..grid import MINUTE, Grid
from ..operators.panels import Evaluator
from ..operators.series import TASK_SAMPLES, deal_out
from ..sources.stored import read_stored
from .common import HEARTBEAT

HOUR_US = 60 * MINUTE
PROGRESS_SCHEMA = "max_all long, max_real long, low long, closed long"
LOOKBACK_US = 15 * MINUTE  # longest window of any rule (10 min) plus margin


def transitions(states: DataFrame, last_index: int) -> DataFrame:
    """Transition rows from per-instant states (``alertname, skey, labels, k, state``):
    ``pending`` at a run's first instant when it is pending, ``firing`` at its first firing
    instant, ``resolved`` at the instant after a run that reached firing, when that instant
    is still on the grid. Returns ``alertname, skey, labels, k, state``."""
    w = Window.partitionBy("alertname", "skey").orderBy("k")
    runs = states.withColumn("_run", F.col("k") - F.row_number().over(w))
    per = runs.groupBy("alertname", "skey", "_run").agg(
        F.first("labels").alias("labels"), F.min("k").alias("k0"),
        F.min_by("state", "k").alias("s0"),
        F.min(F.when(F.col("state") == "firing", F.col("k"))).alias("kf"),
        F.max("k").alias("k1"))
    pend = per.filter(F.col("s0") == "pending").select("alertname", "skey", "labels", F.col("k0").alias("k"),
                                                       F.lit("pending").alias("state"))
    fire = per.filter(F.col("kf").isNotNull()).select("alertname", "skey", "labels", F.col("kf").alias("k"),
                                                      F.lit("firing").alias("state"))
    res = per.filter(F.col("kf").isNotNull() & (F.col("k1") + 1 <= last_index)).select(
        "alertname", "skey", "labels", (F.col("k1") + 1).alias("k"), F.lit("resolved").alias("state"))
    return pend.unionByName(fire).unionByName(res)


def in_order(samples: DataFrame, n: int) -> DataFrame:
    """The ``n`` samples in partitions of bounded size, each a stretch of time."""
    return samples.repartitionByRange(max(1, -(-n // TASK_SAMPLES)), "ts", F.xxhash64("metric", "labels"))


class TransitionSink:
    """``foreachBatch`` sink that turns batches of samples into rule transitions."""

    def __init__(self, root: str, delay_us: int, evaluate, hold_max_us: int):
        self.history, self.progress, self.out = f"{root}/history", f"{root}/progress", f"{root}/transitions"
        self.delay_us, self.evaluate, self.hold_max_us = delay_us, evaluate, hold_max_us

    def _previous(self, spark: SparkSession, batch_id: int):
        """Progress after the batch before this one. Its folder is named, so older ones are not listed."""
        return read_stored(spark, f"{self.progress}/batch_id={batch_id - 1}", PROGRESS_SCHEMA).first()

    def _samples(self, spark: SparkSession, schema: StructType, since: int, until: int) -> DataFrame:
        """Samples of ``(since, until]``. Only the folders of these hours are listed and read; older ones
        are not needed again and can be cleared away at any time."""
        hours = ",".join(str(h) for h in range(since // HOUR_US, until // HOUR_US + 1))
        rows = read_stored(spark, f"{self.history}/hour={{{hours}}}", schema, basePath=self.history)
        return rows.select(*schema.fieldNames()).filter(
            (F.col("ts") > F.timestamp_micros(F.lit(since))) & (F.col("ts") <= F.timestamp_micros(F.lit(until))))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        data = batch.filter(~F.col(HEARTBEAT)).drop(HEARTBEAT)
        seen = batch.agg(F.max(F.unix_micros("ts")).alias("all"),
                         F.max(F.when(~F.col(HEARTBEAT), F.unix_micros("ts"))).alias("real"),
                         F.min(F.when(~F.col(HEARTBEAT), F.unix_micros("ts"))).alias("low"), F.count(F.lit(1)).alias("n")).first()
        # Each task sorts what it writes by hour, so it gets a short stretch of time and not a whole file.
        in_order(data, seen["n"]).withColumn("batch_id", F.lit(batch_id)) \
            .withColumn("hour", F.floor(F.unix_micros("ts") / HOUR_US)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch_id").parquet(self.history)
        p = self._previous(spark, batch_id)

        def known(*xs):
            return [x for x in xs if x is not None]

        max_all = max(known(seen["all"], p["max_all"] if p else None), default=None)
        max_real = max(known(seen["real"], p["max_real"] if p else None), default=None)
        low = min(known(seen["low"], p["low"] if p else None), default=None)
        prev_closed = p["closed"] if p else None
        closed = prev_closed
        if max_all is not None and max_real is not None:
            wm = max_all - self.delay_us
            closed = min(wm // MINUTE * MINUTE, max_real // MINUTE * MINUTE)
            if prev_closed is not None:
                closed = max(closed, prev_closed)
        if closed is not None and low is not None and (prev_closed is None or closed > prev_closed):
            first_new = (low // MINUTE * MINUTE) if prev_closed is None else prev_closed + MINUTE
            start = max(low // MINUTE * MINUTE, first_new - self.hold_max_us - MINUTE)
            hist = self._samples(spark, data.schema, start - LOOKBACK_US, closed)
            grid = Grid(start, closed, MINUTE, hist.count())
            states = deal_out(self.evaluate(Evaluator(hist, grid)), grid.samples, "alertname", "skey")
            tr = transitions(states, grid.last_index)
            new = tr.filter(F.col("k") >= (first_new - start) // MINUTE)
            new.select("alertname", "labels", grid.instant(F.col("k")).alias("eval_ts"), "state") \
               .withColumn("batch_id", F.lit(batch_id)) \
               .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.out)
        spark.createDataFrame([(max_all, max_real, low, closed)], PROGRESS_SCHEMA) \
            .write.mode("overwrite").parquet(f"{self.progress}/batch_id={batch_id}")
