"""Tables kept in buckets, of which a merge rewrites only those that its rows belong to.

The rows of a bucket lie in one folder. A merge writes the new content of its buckets to a folder of
its own and then appends a row for each of them to a log, in one write. The log alone says what the
table holds, so readers see a merge whole or not at all, and one that stopped half way can be
repeated. Folders that no log row names last are never read again; they are left to the clean-up of the store.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .stored import read_stored

LOG_SCHEMA = "version long, bucket long, folder string"
BUCKET = "_bucket"


def same_key(keys: Sequence[str], left: str, right: str) -> Column:
    """Equal keys of two aliased tables; nulls equal each other."""
    met = F.lit(True)
    for k in keys:
        met = met & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return met


class BucketedTable:
    """The table at ``path`` with the columns of ``schema``. ``bucket`` gives the number of a row's
    bucket, never null, from its ``keys`` alone: a remainder of their hash, or the day of a time
    where merges mostly bring recent rows. The driver handles one small row per bucket."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], bucket: Column):
        self.spark, self.path, self.schema, self.keys, self.bucket = spark, path, schema, list(keys), bucket

    def folders(self) -> dict[int, str | None]:
        """Folder of every bucket below ``path``; None for one that lost all its rows."""
        log = read_stored(self.spark, f"{self.path}/log", LOG_SCHEMA)
        last = log.groupBy("bucket").agg(F.max(F.struct("version", "folder")).alias("last"))
        return {r.bucket: r.last.folder for r in last.collect()}

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """The rows of all buckets, or of those named."""
        paths = [os.path.join(self.path, f) for b, f in self.folders().items() if f and (buckets is None or b in buckets)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> set[int]:
        """Merge ``rows`` into their buckets and return the numbers of these. ``combine`` makes the
        new content of the buckets from their stored rows and ``rows``; by default each row takes the
        place of the stored one with its key. ``rows`` are read twice, so store what is costly."""
        touched = {r[0] for r in rows.select(self.bucket.cast("long")).distinct().collect()}
        if not touched:
            return touched
        merged = (combine or self.replace)(self.read(touched), rows.select(*self.schema.fieldNames()))
        write = f"write={uuid.uuid4().hex}"
        target = os.path.join(self.path, write)
        (merged.select(*self.schema.fieldNames()).withColumn(BUCKET, self.bucket.cast("long"))
               .repartition(BUCKET).write.partitionBy(BUCKET).parquet(target))
        filled = {r[0] for r in read_stored(self.spark, target, f"{BUCKET} long").distinct().collect()}
        version = (read_stored(self.spark, f"{self.path}/log", LOG_SCHEMA).agg(F.max("version")).first()[0] or 0) + 1
        entries = [(version, b, f"{write}/{BUCKET}={b}" if b in filled else None) for b in sorted(touched | filled)]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return touched

    def replace(self, stored: DataFrame, rows: DataFrame) -> DataFrame:
        others = stored.alias("old").join(rows.alias("new"), same_key(self.keys, "old", "new"), "left_anti")
        return others.unionByName(rows)
