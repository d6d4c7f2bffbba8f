"""Time-series evaluation over labelled samples.

Samples arrive as ``metric, labels, ts, value``. A series is the metric with its label map,
entries with empty values removed. Expressions are evaluated on a :class:`~turnstile.grid.Grid`
of instants ``t``; a window is ``(t - w, t]``.

Every range function is computed in two aggregation steps, which keeps the work partitioned
by ``(series, time bucket)`` rather than by series alone, so a series holding a large share of
the rows is still spread over many tasks:

1. per series and grid-step bucket ``(t_j - step, t_j]``: count, sum, peak, first and last
   sample, and the reset correction between consecutive samples inside the bucket;
2. per series and instant: the buckets of the window are combined in a frame over the ordered
   buckets of the series, without copies; an as-of value is copied only to the instants at which it
   is the latest.

Rows are grouped by a short digest of their labels and carry these as one text. The label map is made
last, from that text, so the rows that a task sorts stay small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import LABEL_MAP, canonical_labels, full_match, label, usable
from ..grid import MICROS, Grid

SLICE = ["metric", "slice"]
SERIES = [*SLICE, "series"]
PART = [*SERIES, "stretch"]  # what one window function sees of a series
SLICES = 32  # least number of parts that the series of a metric are dealt into, each going to one task
TASK_SAMPLES = 500_000  # samples of the table for each task
DIRECT = 200  # partitions up to which a task writes its rows out as it reads them; for more, it first holds them all
STRETCH = 7 * 24 * 60  # grid steps of a series that one task sees at once

COUNTER_SUFFIXES = ("_total", "_count", "_sum", "_bucket")


def parse_samples(samples: DataFrame, raw: bool = False) -> DataFrame:
    """Decode label JSON into ``labels`` (map, empty values dropped), ``skey`` (its canonical JSON
    text), ``series`` (the digest of that text) and ``slice`` (the part of its metric it belongs to). With ``raw`` the stored label map is kept as ``raw_labels``."""
    labels = canonical_labels(F.col("labels"))
    cols = [F.col("metric"), labels.alias("labels"), F.to_json(labels).alias("skey"),
            F.col("ts"), F.col("value")]
    if raw:
        cols.append(F.from_json(F.col("labels"), "map<string,string>").alias("raw_labels"))
    keyed = samples.select(*cols).withColumn("series", F.unhex(F.md5("skey")))
    return keyed.withColumn("slice", F.pmod(F.xxhash64("series"), F.lit(SLICES)))


def name_digest(metric: Column, text: Column) -> Column:
    """A short key for a metric and a text of its labels, either of which may be null. It is never null itself,
    so a join on it needs no filter, which would decode the labels once more."""
    digest = F.unhex(F.md5(F.concat(F.coalesce(F.length(metric), F.lit(-1)).cast("string"), F.lit(":"),
                                    F.coalesce(metric, F.lit("")), F.coalesce(text, F.lit("")))))
    return F.coalesce(digest, F.lit(b""))


def deal_out(rows: DataFrame, samples: int, *keys: str | Column, least: int = 0) -> DataFrame:
    """Bring rows with equal keys together, in a partition for each :data:`TASK_SAMPLES` of the table's
    ``samples``, and at least one for each core. Repeated label texts shrink so much on the way that
    partitions merged by their size would be far too large in memory, so the number is fixed here."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, least, -(-samples // TASK_SAMPLES)), *keys)


def _deal_samples(rows: DataFrame, grid: Grid) -> DataFrame:
    """Bring the samples of each series and bucket together.

    Packed samples take many times their size once read, so a task that reads a piece of the table must not hold
    its rows. Tables that would need more than :data:`DIRECT` partitions therefore get larger ones, of up to ten
    times :data:`TASK_SAMPLES`, before they get more."""
    return deal_out(rows, min(grid.samples, max(DIRECT * TASK_SAMPLES, grid.samples // 10)), *SERIES, "j")


def _stretch_steps(span: int) -> int:
    return max(STRETCH, span)


def _by_slice(buckets: DataFrame, grid: Grid, span: int) -> DataFrame:
    """Bring the buckets of each series together that windows of ``span`` steps need at the instants of one
    ``stretch`` of the grid, in no fewer partitions than the session gives a shuffle.

    A bucket whose windows reach into the next stretch goes to both, so each stretch can be computed alone.
    Larger tables get more slices, one for every four tasks. So neither long histories nor many series
    make a task larger, and storing the rows by metric still writes few files."""
    steps, slices = _stretch_steps(span), max(SLICES, grid.samples // (4 * TASK_SAMPLES))
    lo, hi = F.greatest(F.col("j"), F.lit(0)), F.least(F.col("j") + F.lit(span - 1), F.lit(grid.last_index))
    rows = (buckets.filter(lo <= hi).withColumn("slice", F.pmod(F.xxhash64("series"), F.lit(slices)))
                   .withColumn("stretch", F.explode(F.sequence(F.floor(lo / steps), F.floor(hi / steps)))))
    return deal_out(rows, grid.samples, *SLICE, "stretch", least=int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _bounds(grid: Grid, span: int) -> tuple[Column, Column]:
    """First and last instant of a row's stretch."""
    first = F.col("stretch") * F.lit(_stretch_steps(span))
    return first, F.least(first + F.lit(_stretch_steps(span) - 1), F.lit(grid.last_index))


def with_labels(vector: DataFrame) -> DataFrame:
    """Add the label map of each row's ``skey``, unless the rows have it."""
    return vector if "labels" in vector.columns else vector.withColumn("labels", F.from_json("skey", LABEL_MAP))


def metric_filter(samples: DataFrame, metrics: Iterable[str] | str) -> DataFrame:
    """Keep rows of the named metrics; applied on the stored column so it reaches the scan."""
    names = [metrics] if isinstance(metrics, str) else list(metrics)
    return samples.filter(F.col("metric").isin(names))


def is_counter(metric: Column) -> Column:
    ends = None
    for suffix in COUNTER_SUFFIXES:
        cond = metric.endswith(suffix)
        ends = cond if ends is None else ends | cond
    return ends & ~metric.startswith("aws_")


def is_gauge(metric: Column) -> Column:
    """Metrics read as gauges: all but counter-like names, plus cloud period sums."""
    return ~is_counter(metric)


Matcher = tuple[str, str, str]


def matcher_condition(labels: Column, matchers: Sequence[Matcher]) -> Column:
    """Conjunction of label matchers ``(label, op, value)``, op one of ``= != =~ !~``.

    A missing label reads as ``""``; regular expressions match the whole value."""
    cond = F.lit(True)
    for name, op, value in matchers:
        v = label(labels, name)
        if op == "=":
            c = v == value
        elif op == "!=":
            c = v != value
        elif op == "=~":
            c = full_match(v, value)
        elif op == "!~":
            c = ~full_match(v, value)
        else:
            raise ValueError(f"unknown matcher op {op!r}")
        cond = cond & c
    return cond


def select_series(samples: DataFrame, metric: str, matchers: Sequence[Matcher] = ()) -> DataFrame:
    """Rows of one metric whose labels satisfy every matcher, repeated rows kept.

    Returns ``metric, labels, ts, value`` with the label map as stored."""
    rows = metric_filter(samples, metric).select(
        "metric", F.from_json("labels", "map<string,string>").alias("labels"), "ts", "value")
    return rows.filter(matcher_condition(F.col("labels"), matchers))


def _bucket_index(grid: Grid) -> Column:
    return grid.bucket(F.col("ts"))


def _span(grid: Grid, window_us: int) -> int:
    if window_us % grid.step_us:
        raise ValueError("window must be a multiple of the grid step")
    return window_us // grid.step_us


def latest_values(parsed: DataFrame, grid: Grid, lookback_us: int = 300 * MICROS,
                  skip_unusable: bool = False) -> DataFrame:
    """:func:`instant_values` without the label map: ``metric, slice, series, skey, k, value, eval_ts``."""
    span = _span(grid, lookback_us)
    if skip_unusable:
        parsed = parsed.filter(usable(F.col("value")))
    # Dealt out before they are grouped, so no task sorts a whole piece of the input.
    rows = _deal_samples(parsed.select(*SERIES, "skey", _bucket_index(grid).alias("j"), "ts", "value"), grid)
    per_bucket = rows.groupBy(*SERIES, "j").agg(F.first("skey").alias("skey"), F.max_by("value", "ts").alias("value"))
    # A bucket's value holds until the next bucket with a sample, so each instant is made once.
    start, end = _bounds(grid, span)
    until = F.coalesce(F.lead("j").over(Window.partitionBy(*PART).orderBy("j")) - 1, end)
    lo, hi = F.greatest(F.col("j"), start), F.least(F.col("j") + F.lit(span - 1), "until", end)
    return (_by_slice(per_bucket, grid, span).withColumn("until", until)
                      .filter(usable(F.col("value")) & (lo <= hi))
                      .select(*SERIES, "skey", F.explode(F.sequence(lo, hi)).alias("k"), "value")
                      .withColumn("eval_ts", grid.instant(F.col("k"))))


def instant_values(parsed: DataFrame, grid: Grid, lookback_us: int = 300 * MICROS,
                   skip_unusable: bool = False) -> DataFrame:
    """As-of value of every series at each grid instant: its latest sample with
    ``t - lookback < ts <= t``. A latest sample that is null or NaN gives no row, unless
    ``skip_unusable`` falls back to the latest one that is neither.

    Returns ``metric, series, skey, labels, eval_ts, value`` (plus ``k``, the grid index)."""
    return with_labels(latest_values(parsed, grid, lookback_us, skip_unusable))


def bucket_stats(parsed: DataFrame, grid: Grid) -> DataFrame:
    """Per series and step bucket, over usable samples with repeated rows counted once:
    ``n, total, peak, first_ts, first_v, last_ts, last_v, resets`` where ``resets`` sums the
    value before each decrease between consecutive samples of the bucket."""
    rows = parsed.filter(usable(F.col("value"))).select(*SERIES, "skey", _bucket_index(grid).alias("j"), "ts", "value")
    w = Window.partitionBy(*SERIES, "j").orderBy("ts", "value")
    rows = (_deal_samples(rows, grid).withColumn("prev_ts", F.lag("ts").over(w))
                .withColumn("prev_v", F.lag("value").over(w))
                .filter(F.col("prev_ts").isNull() | (F.col("prev_ts") != F.col("ts")) | (F.col("prev_v") != F.col("value"))))
    return (rows.groupBy(*SERIES, "j")
                .agg(F.first("skey").alias("skey"),
                     F.count(F.lit(1)).alias("n"),
                     F.sum("value").alias("total"),
                     F.max("value").alias("peak"),
                     F.min("ts").alias("first_ts"),
                     F.min_by("value", "ts").alias("first_v"),
                     F.max("ts").alias("last_ts"),
                     F.max_by("value", "ts").alias("last_v"),
                     F.sum(F.when(F.col("value") < F.col("prev_v"), F.col("prev_v"))
                           .otherwise(F.lit(0.0))).alias("resets")))


def _with_gaps(stats: DataFrame, grid: Grid, span: int) -> DataFrame:
    """Each bucket at its own instant ``k``, followed by one row for each instant of its stretch that has no
    bucket of its own but whose window of ``span`` steps still holds it, so each instant is made once.
    Instants before ``start`` belong to the stretch before and only fill the first windows."""
    start, end = _bounds(grid, span)
    after = F.lead("j").over(Window.partitionBy(*PART).orderBy("j"))
    until = F.least(F.coalesce(after - 1, end), F.col("j") + F.lit(span - 1), end)
    return (stats.withColumn("until", until).withColumn("start", start)
                 .withColumn("k", F.explode(F.sequence("j", "until"))))


def _own(name: str) -> Column:
    """A statistic at the instant of its bucket, NULL at those that follow."""
    return F.when(F.col("k") == F.col("j"), F.col(name))


def _trailing(span: int):
    return Window.partitionBy(*PART).orderBy("k").rangeBetween(-(span - 1), 0)


def window_stats(stats: DataFrame, grid: Grid, window_us: int) -> DataFrame:
    """Combine bucket partials into trailing windows ``(t - window, t]`` per series and instant.

    A window is a frame over the ordered rows of its series. The reset from one bucket to the next is
    attached to the later one and left out where that is the first of its window. A window of one step
    is its bucket."""
    span = _span(grid, window_us)
    if span == 1:
        return with_labels(stats.filter(F.col("j").between(0, grid.last_index)).withColumnRenamed("j", "k")
                                .withColumn("eval_ts", grid.instant(F.col("k"))))
    before = F.lag("last_v").over(Window.partitionBy(*PART).orderBy("j"))
    stats = _by_slice(stats.drop("labels"), grid, span)
    rows = _with_gaps(stats.withColumn("cross", F.when(F.col("first_v") < before, before).otherwise(F.lit(0.0))), grid, span)
    frame = _trailing(span)
    first = lambda name: F.first(_own(name), ignorenulls=True).over(frame)
    last = lambda name: F.last(_own(name), ignorenulls=True).over(frame)
    total = lambda name: F.sum(_own(name)).over(frame)
    out = rows.select(*SERIES, "skey", "start", "k", total("n").alias("n"), total("total").alias("total"), F.max(_own("peak")).over(frame).alias("peak"),
                      first("first_ts").alias("first_ts"), first("first_v").alias("first_v"),
                      last("last_ts").alias("last_ts"), last("last_v").alias("last_v"),
                      (total("resets") + (total("cross") - first("cross"))).alias("resets"))
    return with_labels(out.filter("k >= start").drop("start").withColumn("eval_ts", grid.instant(F.col("k"))))


def window_peaks(stats: DataFrame, grid: Grid, windows_us: dict[str, int]) -> DataFrame:
    """Peak of each series over several trailing windows at once, one column for each name of
    ``windows_us``: a row per instant at which the longest window has a sample."""
    spans = {name: _span(grid, us) for name, us in windows_us.items()}
    longest = max(spans.values())
    rows = _with_gaps(_by_slice(stats.select(*SERIES, "skey", "j", "peak"), grid, longest), grid, longest)
    out = rows.select(*SERIES, "skey", "start", "k", *[F.max(_own("peak")).over(_trailing(n)).alias(name) for name, n in spans.items()])
    return with_labels(out.filter("k >= start").drop("start").withColumn("eval_ts", grid.instant(F.col("k"))))


def _seconds(a: Column, b: Column) -> Column:
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(float(MICROS))


def extrapolated_increase(window_us: int) -> Column:
    """Counter growth over the window, corrected for resets and extrapolated to the window
    edges (NULL below two samples). Expects the columns of :func:`window_stats`."""
    w = window_us / MICROS
    delta = F.col("last_v") - F.col("first_v") + F.col("resets")
    span = _seconds(F.col("last_ts"), F.col("first_ts"))
    gap = span / (F.col("n") - 1)
    head0 = _seconds(F.col("first_ts"), F.col("eval_ts")) + F.lit(w)
    tail0 = _seconds(F.col("eval_ts"), F.col("last_ts"))
    head1 = F.when(head0 >= gap * 1.1, gap / 2).otherwise(head0)
    tail = F.when(tail0 >= gap * 1.1, gap / 2).otherwise(tail0)
    head = F.when((delta > 0) & (F.col("first_v") >= 0),
                  F.least(head1, span * F.col("first_v") / delta)).otherwise(head1)
    return F.when(F.col("n") >= 2, delta * (span + head + tail) / span)


def range_stats(parsed: DataFrame, grid: Grid, window_us: int) -> DataFrame:
    return window_stats(bucket_stats(parsed, grid), grid, window_us)


def increase(parsed: DataFrame, grid: Grid, window_us: int) -> DataFrame:
    """``metric, skey, labels, k, eval_ts, increase`` for series with two or more samples."""
    st = range_stats(parsed, grid, window_us).filter(F.col("n") >= 2)
    return st.select("metric", "skey", "labels", "k", "eval_ts",
                     extrapolated_increase(window_us).alias("increase"))


def rate(parsed: DataFrame, grid: Grid, window_us: int) -> DataFrame:
    """Per-second counter growth: ``increase / window``."""
    inc = increase(parsed, grid, window_us)
    return inc.select("metric", "skey", "labels", "k", "eval_ts",
                      (F.col("increase") / F.lit(window_us / MICROS)).alias("rate"))


def over_time(parsed: DataFrame, grid: Grid, window_us: int) -> DataFrame:
    """Sum, peak and sample count of each series over trailing windows (usable samples,
    repeated rows once): ``total, peak, n``."""
    st = range_stats(parsed, grid, window_us)
    return st.select("metric", "skey", "labels", "k", "eval_ts", "total", "peak", "n")


def series_catalog(samples: DataFrame) -> DataFrame:
    """One row per series: distinct sample times, time range, last usable value and peak.

    Labels are decoded once for each distinct text, not for each sample. Samples carry a digest of their
    text; texts that name one series in different ways share the smallest of their digests."""
    text = F.coalesce("labels", F.lit(""))
    digest = name_digest(F.col("metric"), text)
    texts = parse_samples(samples.select("metric", text.alias("labels")).distinct()
                          .select("metric", "labels", digest.alias("ts"), F.lit(None).alias("value")))
    names = texts.select("metric", "skey", F.col("ts").alias("text"),
                         F.min("ts").over(Window.partitionBy("metric", "skey")).alias("id"))
    ok = usable(F.col("value"))
    per_ts = (samples.select(digest.alias("text"), "ts", "value").join(names.select("text", "id"), "text")
                     .groupBy("id", "ts").agg(F.max_by("value", ok.cast("int")).alias("value")))
    stats = per_ts.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_samples"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max_by(F.when(ok, F.col("value")), F.when(ok, F.col("ts"))).alias("last_value"),
        F.max(F.when(ok, F.col("value"))).alias("max_value"))
    return with_labels(stats.join(names.filter(F.col("text") == F.col("id")).select("id", "metric", "skey"), "id"))
