"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, label: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``labels``, spread evenly over the values of ``label`` as far as they
    reach, chosen by a hash of ``key`` so that reruns agree. Rows without a label are left out, and so
    are the rarest labels where there are more than ``rows`` of them, which bounds the broadcast.
    Pass ids and labels only: texts are joined to the sample afterwards."""
    labels = labels.where(F.col(label).isNotNull())
    counts = labels.groupBy(label).agg(F.count("*").alias("_count")).orderBy(F.desc("_count"), label).limit(rows)
    each = rows / max(1, counts.count())
    chosen = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 50)) < float(1 << 50) * each / F.col("_count")
    return labels.join(F.broadcast(counts), label).where(chosen).drop("_count").select(*labels.columns)
