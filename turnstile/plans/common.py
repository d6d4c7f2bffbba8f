"""Shared helpers for jobs that read a data folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..grid import Grid, grid_of
from ..operators.series import metric_filter, parse_samples
from ..sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample history."""
    return table(spark, data_dir, "samples")


def sample_grid(spark: SparkSession, data_dir: str) -> Grid:
    """The 60 s grid over the whole sample history (minute floor of the first and last ts)."""
    return grid_of(table(spark, data_dir, "samples"))


def parsed(spark: SparkSession, data_dir: str, metrics) -> DataFrame:
    """Samples of the named metrics with decoded labels and series keys."""
    return parse_samples(metric_filter(samples(spark, data_dir), metrics))
