"""Evaluation of dashboard panels: named measures over instant or range vectors, grouped by
labels and pivoted into one row per group and instant.

A panel reads its metrics once. Instant measures share one as-of stage and range measures
share the per-bucket statistics, whatever their window. Measures of one kind and window are cut
from the same rows, each into a column of its own, and all are combined in a single grouping pass
instead of one join per measure.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import label
from ..grid import MICROS, Grid
from ..session import scratch_path
from ..sources.stored import read_stored
from . import series as S
from .vectors import histogram_quantiles, le_value

LabelCond = Callable[[Column], Column]


@dataclass(frozen=True)
class Measure:
    """One panel expression: ``op`` across the series of ``metric`` (optionally restricted by
    a label condition) of an instant value, a rate, an increase or a window sum/peak."""

    name: str
    metric: str
    kind: str = "instant"  # instant | rate | increase | sum_over | max_over
    window_s: int = 60
    where: LabelCond | None = None
    op: str = "sum"

    def picks(self) -> Column:
        """Whether a row with ``metric`` and ``labels`` belongs to one of the series."""
        own = F.col("metric") == self.metric
        return own if self.where is None else own & self.where(F.col("labels"))


@dataclass
class Evaluator:
    """Computes instant and range vectors for a set of measures over one sample table."""

    samples: DataFrame
    grid: Grid
    lookback_s: int = 300
    # Whether an instant value falls back to the latest sample that is neither null nor NaN.
    skip_unusable: bool = False
    _cache: dict = field(default_factory=dict)
    # When set, every instant (range) measure is cut from one shared stage over these metrics,
    # so the samples are read and shuffled once per job.
    instant_set: tuple[str, ...] | None = None
    range_set: tuple[str, ...] | None = None
    # All metrics of the table, where they are known. Others have no series, so no pass is made for them.
    known: frozenset[str] | None = None

    def share(self, measures: Sequence[Measure]) -> "Evaluator":
        self.instant_set = tuple(sorted({m.metric for m in measures if m.kind == "instant"}))
        self.range_set = tuple(sorted({m.metric for m in measures if m.kind != "instant"}))
        return self

    def materialize(self) -> "Evaluator":
        """Compute the shared instant vector and bucket statistics once and store them below the
        checkpoint root. Both hold at most one row per series and minute, far less than the
        raw samples. They lie in a folder for each metric, so a measure reads only its own. Rows are
        brought into that order before their label map is made, as a text takes less memory to sort."""
        for kind, metrics, make in (("instant", self.instant_set, self._latest), ("stats", self.range_set, self.stats)):
            if metrics:
                rows = make(metrics).withColumn("metric", F.coalesce("metric", F.lit("")))
                made = S.with_labels(rows.sortWithinPartitions("metric"))
                path = scratch_path(self.samples.sparkSession, f"shared-{kind}")
                made.write.partitionBy("metric").parquet(path)
                stored = read_stored(self.samples.sparkSession, path, made.schema)
                self._cache[kind, tuple(sorted(set(metrics)))] = stored.select(*made.columns)
        return self

    def _parsed(self, metrics: Sequence[str]) -> DataFrame:
        return S.parse_samples(S.metric_filter(self.samples, sorted(set(metrics))))

    def _latest(self, metrics: Sequence[str]) -> DataFrame:
        return S.latest_values(self._parsed(metrics), self.grid, self.lookback_s * MICROS, self.skip_unusable)

    def instant(self, metrics: Sequence[str]) -> DataFrame:
        key = ("instant", tuple(sorted(set(metrics))))
        if key not in self._cache:
            self._cache[key] = S.with_labels(self._latest(metrics))
        return self._cache[key]

    def stats(self, metrics: Sequence[str]) -> DataFrame:
        key = ("stats", tuple(sorted(set(metrics))))
        if key not in self._cache:
            self._cache[key] = S.bucket_stats(self._parsed(metrics), self.grid)
        return self._cache[key]

    def window(self, metrics: Sequence[str], window_s: int) -> DataFrame:
        key = ("window", tuple(sorted(set(metrics))), window_s)
        if key not in self._cache:
            self._cache[key] = S.window_stats(self.stats(metrics), self.grid, window_s * MICROS)
        return self._cache[key]

    def _held(self, metrics: Sequence[str], stage: tuple[str, ...] | None) -> bool:
        """Whether a shared stage has all series that the table holds of ``metrics``."""
        return stage is not None and all(m in stage or (self.known is not None and m not in self.known) for m in metrics)

    def values(self, metrics: Sequence[str], kind: str, window_s: int, range_metrics: Sequence[str]) -> DataFrame:
        """Rows ``metric, skey, labels, k, eval_ts, value`` of all series of ``metrics``."""
        if kind == "instant":
            base = self.instant(self.instant_set if self._held(metrics, self.instant_set) else metrics)
        else:
            pool = self.range_set if self._held(metrics, self.range_set) else range_metrics
            st = self.window(pool, window_s).filter(F.col("metric").isin(*metrics))
            if kind in ("rate", "increase"):
                inc = S.extrapolated_increase(window_s * MICROS)
                val = inc / F.lit(float(window_s)) if kind == "rate" else inc
                base = st.filter(F.col("n") >= 2).withColumn("value", val)
            elif kind == "sum_over":
                base = st.withColumn("value", F.col("total"))
            elif kind == "max_over":
                base = st.withColumn("value", F.col("peak"))
            else:
                raise ValueError(kind)
            base = base.select("metric", "skey", "labels", "k", "eval_ts", "value")
        return base.filter(F.col("metric").isin(*metrics))

    def vector(self, m: Measure, range_metrics: Sequence[str]) -> DataFrame:
        """Rows ``metric, skey, labels, k, eval_ts, value`` of one measure."""
        return self.values([m.metric], m.kind, m.window_s, range_metrics).filter(m.picks())


GroupBy = dict[str, Callable[[Column], Column]]


def by_labels(*names: str) -> GroupBy:
    """Group by label values (missing label = ``""``), output columns named as the labels."""
    return {n: (lambda labels, n=n: label(labels, n)) for n in names}


def panel(ev: Evaluator, measures: Sequence[Measure], group: GroupBy) -> DataFrame:
    """One row per group and instant where at least one measure has a series; each measure
    is ``op`` over its series (NULL when it has none)."""
    range_metrics = sorted({m.metric for m in measures if m.kind != "instant"})
    alike: dict[tuple, list[Measure]] = {}
    for m in measures:
        alike.setdefault((m.kind, m.kind != "instant" and m.window_s), []).append(m)
    parts = []
    for own in alike.values():
        v = ev.values(sorted({m.metric for m in own}), own[0].kind, own[0].window_s, range_metrics)
        parts.append(v.filter(reduce(or_, [m.picks() for m in own])).select(
            *[fn(F.col("labels")).alias(g) for g, fn in group.items()], "k", "eval_ts",
            *[F.when(m.picks(), F.col("value")).alias(m.name) for m in own]))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    ops = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}
    return rows.groupBy(*group.keys(), "k", "eval_ts").agg(*[ops[m.op](m.name).cast("double").alias(m.name) for m in measures])


def quantile_panel(ev: Evaluator, metric: str, kind: str, window_s: int, group: GroupBy,
                   qs: dict[str, float], where: LabelCond | None = None) -> DataFrame:
    """Quantiles of a histogram family per group and instant: bucket values (instant or rate)
    summed by group and numeric ``le`` before interpolation."""
    m = Measure("_b", metric, kind, window_s, where)
    v = ev.vector(m, [metric])
    rows = v.select(*[fn(F.col("labels")).alias(g) for g, fn in group.items()], "k", "eval_ts",
                    le_value(F.col("labels")).alias("le"), "value")
    return histogram_quantiles(rows, [*group.keys(), "k", "eval_ts"], qs)
