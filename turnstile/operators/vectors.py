"""Operators on instant vectors: one value per series and evaluation instant.

Vectors carry ``labels`` (map), ``skey`` (canonical label text, the series identity without the
metric name), ``k`` (grid index), ``eval_ts`` and a value column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import label, safe_div
from ..grid import Grid
from .series import deal_out

AGG_OPS = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count}


def group_labels(labels: Column, by: Sequence[str]) -> Column:
    """The grouping labels of a series as a map (missing label = ``""``)."""
    if not by:
        return F.create_map().cast("map<string,string>")
    parts = []
    for name in sorted(by):
        parts += [F.lit(name), label(labels, name)]
    return F.create_map(*parts)


def aggregate(vector: DataFrame, op: str, by: Sequence[str] = (), value: str = "value") -> DataFrame:
    """``op`` (sum, min, max, count) across series per instant, overall or by labels.

    Returns ``eval_ts, group, value``; instants with no series give no row."""
    fn = AGG_OPS[op]
    cols = [label(F.col("labels"), b).alias(f"_g{i}") for i, b in enumerate(by)]
    out = (vector.select("eval_ts", F.col(value).alias("value"), *cols)
                 .groupBy("eval_ts", *[f"_g{i}" for i in range(len(by))])
                 .agg(fn("value").cast("double").alias("value")))
    parts = []
    for i, b in enumerate(by):
        parts += [F.lit(b), F.col(f"_g{i}")]
    group = F.create_map(*parts) if parts else F.create_map().cast("map<string,string>")
    return out.select("eval_ts", group.alias("group"), "value")


def le_value(labels: Column) -> Column:
    """Bucket bound ``le`` as a number (``+Inf`` is infinite, ``1`` equals ``1.0``)."""
    return F.try_element_at(labels, F.lit("le")).try_cast("double")


QUANTILE_SQL = """
aggregate(
  {b},
  named_struct('found', false, 'res', cast(null as double), 'pl', 0D, 'pc', 0D, 'cm', 0D),
  (acc, x) -> case
    when acc.found then acc
    when greatest(acc.cm, x.c) >= {q} * {total} then named_struct(
      'found', true,
      'res', case when x.le = double('+Infinity') then acc.pl
                  else acc.pl + (x.le - acc.pl) * ({q} * {total} - acc.pc)
                                / (greatest(acc.cm, x.c) - acc.pc) end,
      'pl', acc.pl, 'pc', acc.pc, 'cm', greatest(acc.cm, x.c))
    else named_struct('found', false, 'res', cast(null as double),
                      'pl', x.le, 'pc', greatest(acc.cm, x.c), 'cm', greatest(acc.cm, x.c))
  end,
  acc -> acc.res)
"""


def quantile_of(buckets: str, q: float) -> Column:
    """Quantile from the named column holding an array of ``struct(le, c)`` cumulative buckets
    sorted by ``le``.

    Counts are made non-decreasing; the first bucket reaching ``q * total`` is interpolated
    linearly from the previous bound (0 for the first); a ``+Inf`` hit returns the largest
    finite bound. NULL without a ``+Inf`` bucket, with fewer than two buckets or a zero total."""
    total = f"array_max(transform({buckets}, x -> x.c))"
    body = QUANTILE_SQL.format(b=buckets, q=repr(float(q)), total=total)
    has_inf = f"exists({buckets}, x -> x.le = double('+Infinity'))"
    return F.expr(f"case when size({buckets}) >= 2 and {has_inf} and {total} > 0 then {body} end")


def histogram_quantiles(buckets: DataFrame, keys: Sequence[str], qs: dict[str, float],
                        value: str = "value") -> DataFrame:
    """Quantiles per ``keys`` (which include ``eval_ts``) from rows ``keys..., le, value``.

    Bucket counts with numerically equal bounds are summed first."""
    keys = list(keys)
    summed = (buckets.filter(F.col("le").isNotNull())
                     .groupBy(*keys, "le").agg(F.sum(value).alias("c")))
    arr = (summed.groupBy(*keys)
                 .agg(F.array_sort(F.collect_list(F.struct(F.col("le"), F.col("c"))))
                       .alias("quantile_input")))
    return arr.select(*keys, *[quantile_of("quantile_input", q).alias(name)
                               for name, q in qs.items()])


def hold_states(cond: DataFrame, grid: Grid, hold_us: int | Column,
                keys: Sequence[str] = ("skey",)) -> DataFrame:
    """Pending and firing states from rows where a condition holds (one per series and grid
    index ``k``). The run start is the earliest instant from which the condition held at every
    grid instant; ``firing`` once the run has lasted ``hold`` (microseconds, or a column of
    them when several rules with their own hold times are evaluated in one pass). A single
    miss resets the run."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("k")
    runs = deal_out(cond, grid.samples, *keys).withColumn("_island", F.col("k") - F.row_number().over(w))
    ws = Window.partitionBy(*keys, "_island")
    runs = runs.withColumn("run_start", F.min("k").over(ws))
    held = (F.col("k") - F.col("run_start")) * F.lit(grid.step_us) >= F.lit(hold_us)
    return (runs.withColumn("state", F.when(held, "firing").otherwise("pending"))
                .drop("_island"))


def combine(left: DataFrame, right: DataFrame, op: str) -> DataFrame:
    """``left op right`` between series with equal label sets at each instant; series without
    a partner drop out; a zero divisor gives NULL."""
    l = left.select("skey", "labels", "k", "eval_ts", F.col("value").alias("lv"))
    r = right.select("skey", "k", F.col("value").alias("rv"))
    j = l.join(r, ["skey", "k"], "inner")
    if op == "/":
        val = safe_div(F.col("lv"), F.col("rv"))
    elif op == "+":
        val = F.col("lv") + F.col("rv")
    else:
        raise ValueError(op)
    return j.select("labels", "skey", "k", "eval_ts", val.alias("value"))


def on_key(labels: Column, on: Sequence[str]) -> Column:
    return F.to_json(group_labels(labels, on))


def and_on(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left rows that have some right row with equal ``on`` labels at the same instant."""
    r = right.select(on_key(F.col("labels"), on).alias("_on"), "k").distinct()
    return (left.withColumn("_on", on_key(F.col("labels"), on))
                .join(r, ["_on", "k"], "left_semi").drop("_on"))


def or_else(left: DataFrame, right: DataFrame) -> DataFrame:
    """All left rows plus right rows whose label set matches no left row at that instant."""
    extra = right.join(left.select("skey", "k"), ["skey", "k"], "left_anti")
    return left.unionByName(extra)


def topk(vector: DataFrame, k: int, value: str = "value") -> DataFrame:
    """The ``k`` largest series per instant, descending; ties by the series' sorted label
    entries ascending. Adds ``rank``."""
    w = Window.partitionBy("eval_ts").orderBy(F.col(value).desc(), F.col("skey").asc())
    return vector.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def label_replace(labels: Column, dst: str, src: str, regex: str, replacement: str) -> Column:
    """Set ``dst`` from a full-match capture of ``src``; no match leaves the map unchanged."""
    v = label(labels, src)
    anchored = r"\A(?:" + regex + r")\z"
    new = F.regexp_replace(v, anchored, replacement)
    return F.when(v.rlike(anchored),
                  F.map_concat(F.map_filter(labels, lambda key, _: key != dst),
                               F.create_map(F.lit(dst), new))).otherwise(labels)


_COMPARE = {">": lambda a, b: a > b, ">=": lambda a, b: a >= b, "<": lambda a, b: a < b,
            "<=": lambda a, b: a <= b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b}


def _compare_cond(op: str, a: Column, b: Column) -> Column:
    """A comparison that is false when either side is NaN, as in the query language (Spark
    orders NaN above every number)."""
    if op not in _COMPARE:
        raise ValueError(op)
    return ~F.isnan(a) & ~F.isnan(b) & _COMPARE[op](a, b)


def scale(vector: DataFrame, factor: float, value: str = "value") -> DataFrame:
    """Multiply every sample by a constant (percent, per-minute, milliseconds)."""
    return vector.withColumn(value, F.col(value) * F.lit(factor))


def compare(vector: DataFrame, op: str, bound: float, value: str = "value") -> DataFrame:
    """Keep the samples for which ``value op bound`` holds."""
    return vector.filter(_compare_cond(op, F.col(value), F.lit(float(bound))))


def compare_series(left: DataFrame, op: str, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left samples for which ``left op right`` holds against some right sample with equal
    ``on`` labels at the same instant; value and labels stay those of the left side."""
    r = right.select(on_key(F.col("labels"), on).alias("_on"), F.col("k").alias("_rk"),
                     F.col("value").alias("_rv"))
    left = left.withColumn("_on", on_key(F.col("labels"), on))
    cond = (left["_on"] == r["_on"]) & (left["k"] == r["_rk"]) & _compare_cond(op, left["value"], r["_rv"])
    return left.join(r, cond, "left_semi").drop("_on")


def summarize(vector: DataFrame, keys: Sequence[str] = ("skey",), value: str = "value", at: str = "k") -> DataFrame:
    """Per series over the whole range: the ``last`` value that is neither null nor NaN with its instant
    ``last_at``, and the highest one, ``peak``."""
    present = vector.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    return present.groupBy(*keys).agg(F.max_by(value, at).alias("last"), F.max(at).alias("last_at"), F.max(value).alias("peak"))


def merge_summaries(one: DataFrame, other: DataFrame, keys: Sequence[str], last: str = "last", peak: str = "peak") -> DataFrame:
    """Summary of two ranges from the summaries of each, with the same columns."""
    return one.unionByName(other).groupBy(*keys).agg(
        F.max_by(last, "last_at").alias(last), F.max("last_at").alias("last_at"), F.max(peak).alias(peak))
