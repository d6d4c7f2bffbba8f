"""Shared pieces of the streaming jobs: file streams, the end-of-stream heartbeat and bounded
runs of a query until its input is drained."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

HEARTBEAT = "_heartbeat"


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, or over a single file (through a one-file glob)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not os.path.isdir(path) and not any(ch in path for ch in "*?[{"):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


class Heartbeat:
    """A side stream of marker rows that carries event time forward when the data ends, so
    every open window passes the watermark. Marker rows never reach the results."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, ts_col: str):
        self.spark, self.dir, self.schema, self.ts_col = spark, os.path.join(root, "heartbeat"), schema, ts_col

    def stream(self) -> DataFrame:
        return file_stream(self.spark, self.dir, self.schema, max_files=1).withColumn(HEARTBEAT, F.lit(True))

    def with_data(self, data: DataFrame) -> DataFrame:
        """Data and marker rows in one stream."""
        return data.withColumn(HEARTBEAT, F.lit(False)).unionByName(self.stream())

    def beat(self, ts_us: int) -> None:
        """Append two marker files at ``ts_us``: the first advances the watermark, the second
        runs a batch under the advanced watermark so the last windows are emitted."""
        cols = [F.timestamp_micros(F.lit(ts_us)).alias(f.name) if f.name == self.ts_col
                else F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        row = self.spark.range(1).select(*cols)
        for _ in range(2):
            row.coalesce(1).write.mode("append").parquet(self.dir)


def is_data(ts_col: str, extra: Column | None = None) -> Column:
    """True for data rows (not heartbeat markers) that satisfy ``extra``.

    Written as one expression over the event-time column so the optimizer keeps it above the
    watermark: markers must reach the watermark before they are dropped."""
    keep = F.lit(True) if extra is None else extra
    return F.when(F.col(HEARTBEAT) | F.col(ts_col).isNull(), F.lit(False)).otherwise(keep)


def run_until_drained(writer: DataStreamWriter) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()


def drain_and_close(build: Callable[[], DataStreamWriter], heartbeat: Heartbeat, end_us: int) -> None:
    """Run the query over the available data, then restart it from its checkpoint after a
    heartbeat past ``end_us`` so every window closes."""
    run_until_drained(build())
    heartbeat.beat(end_us)
    run_until_drained(build())


def shift_back(ts: Column) -> Column:
    """Event time moved back one microsecond, so that Spark's ``[start, end)`` windows hold
    samples of ``(t - w, t]``."""
    return ts - F.expr("INTERVAL 1 MICROSECOND")
