"""Jobs: cloud statistics rollup and other ingest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.rollup import period_rollup, published_rollup, series_labels, series_name
from ..session import scratch_path
from ..sources.buckets import BucketedTable
from ..sources.exposition import ingest_lines
from .common import table


def cloud_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cloud readings rolled into 60-second Average or Sum series."""
    return period_rollup(table(spark, data_dir, "cloud_points"))


STATISTICS_KEY = ["service", "region", "metric", "dimensions", "window_start"]
STATISTICS_SCHEMA = "service string, region string, metric string, dimensions string, window_start timestamp, value double"


def statistics_at(spark: SparkSession, path: str) -> BucketedTable:
    """Published cloud statistics, in buckets by day: late readings mostly concern the latest ones."""
    day = F.coalesce(F.unix_date(F.to_date("window_start")), F.lit(-1))
    return BucketedTable(spark, path, T.StructType.fromDDL(STATISTICS_SCHEMA), STATISTICS_KEY, day)


def correct_statistics(points: DataFrame, path: str) -> DataFrame:
    """Publish the statistics of ``points`` at ``path`` as they stood in time, then put those right for which
    readings came later. Returns the corrections, under the raw names of the readings."""
    spark = points.sparkSession
    both = scratch_path(spark, "published-rollup")
    published_rollup(points).write.parquet(both)
    rows = spark.read.parquet(both)
    statistics = statistics_at(spark, path)
    statistics.merge(rows.filter("published IS NOT NULL").withColumnRenamed("published", "value"))
    late = rows.filter("late_readings > 0")
    statistics.merge(late.withColumnRenamed("corrected", "value"))
    return late


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published cloud statistics that later readings put right, with both values."""
    late = correct_statistics(table(spark, data_dir, "cloud_points"), scratch_path(spark, "cloud-statistics"))
    return late.select(series_name(F.col("service"), F.col("metric")).alias("name"),
                       series_labels(F.col("dimensions"), F.col("region")).alias("labels"),
                       "window_start", "published", "corrected", "late_readings")


def archived_pages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Archived metric pages parsed into a table of samples and one of rejects; the rejects are
    counted by reason in a third table beside them."""
    root = scratch_path(spark, "scrape-archive")
    samples, rejects = ingest_lines(table(spark, data_dir, "scrape_lines"), f"{root}/lines", "line", "scraped_at")
    rejects.groupBy("reason").count().write.parquet(f"{root}/reject-counts")
    return samples, rejects


def archived_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The samples of the archived metric pages, in the layout of the sample history."""
    return archived_pages(spark, data_dir)[0].select("metric", "labels", "ts", "value")


def archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived line with its sample, or the reason why it has none."""
    samples, rejects = archived_pages(spark, data_dir)
    columns = ["line_id", "metric", F.from_json("labels", "map<string,string>").alias("labels"), "ts", "value", "reason"]
    return samples.select(columns).unionByName(rejects.select(columns))
