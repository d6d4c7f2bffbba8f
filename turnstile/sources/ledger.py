"""Cooldown ledger kept between triage runs.

Each run saves the ledger under the next version. The next run starts from the latest one or, where
finished runs are logged, from that of the last finished run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stored import read_stored

LEDGER_SCHEMA = "cache_key string, last_ts timestamp"


def read_ledger(spark: SparkSession, path: str, version: int | None = None) -> tuple[DataFrame, int]:
    """``cache_key, last_ts`` as saved at ``path`` under ``version`` or last, and the latest version;
    empty and 0 at first."""
    saved = read_stored(spark, path, f"{LEDGER_SCHEMA}, version long")
    latest = saved.agg(F.max("version")).first()[0] or 0
    return saved.filter(F.col("version") == (latest if version is None else version)).drop("version"), latest


def save_ledger(ledger: DataFrame, path: str, version: int) -> None:
    """Save a ledger as ``version``. An empty one leaves the version before it in force, whose keys
    are then too old to suppress anything."""
    ledger.withColumn("version", F.lit(version).cast("long")).write.mode("append").partitionBy("version").parquet(path)
