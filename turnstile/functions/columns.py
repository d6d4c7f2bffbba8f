"""Column-expression helpers shared by the operators. All of them stay JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_MAP = "map<string,string>"


def full_match(col: Column, pattern: str) -> Column:
    """True when the regular expression matches the whole value (``rlike`` alone searches and
    ``$`` accepts a trailing newline, so the pattern is anchored with ``\\A`` and ``\\z``)."""
    return col.rlike(r"\A(?:" + pattern + r")\z")


def label(labels: Column, key: str, default: str = "") -> Column:
    """A label's value, ``default`` when the label is missing."""
    return F.coalesce(F.try_element_at(labels, F.lit(key)), F.lit(default))


def nan_to_null(col: Column) -> Column:
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def usable(col: Column) -> Column:
    """A sample value that is neither null nor NaN."""
    return col.isNotNull() & ~F.isnan(col)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` with NULL for a zero or missing divisor."""
    return F.when(den != 0, num / den)


def plain_number(value: Column) -> Column:
    """A number as people write it: no exponent, no trailing zeros, at most six decimals."""
    text = F.regexp_replace(value.try_cast("decimal(38,6)").cast("string"), r"\.?0+$", "")
    whole = F.regexp_replace(value.try_cast("decimal(38,6)").cast("string"), r"\.0+$", "")
    return F.coalesce(F.when(whole.contains("."), text).otherwise(whole), value.cast("string"))


def strip_ws(col: Column) -> Column:
    """Strip all leading and trailing white space (tabs, CR and LF included)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def canonical_labels(raw_json: Column) -> Column:
    """Parse label JSON text into a map without empty values, keys in sorted order."""
    parsed = F.from_json(raw_json, LABEL_MAP)
    kept = F.map_filter(parsed, lambda k, v: v.isNotNull() & (v != ""))
    return F.map_from_entries(F.array_sort(F.map_entries(kept)))


def snake_case(col: Column) -> Column:
    """Cloud metric name to exporter form: insert ``_`` before an upper-case letter that follows
    a lower-case letter or digit, map other non-alphanumerics to ``_``, lower-case."""
    spaced = F.regexp_replace(col, r"([a-z0-9])([A-Z])", "$1_$2")
    return F.lower(F.regexp_replace(spaced, r"[^A-Za-z0-9]", "_"))


def band(value: Column, steps: list[tuple[float, str]], below: str) -> Column:
    """Name of the highest threshold step at or below ``value``; ``below`` under the first
    step; NULL for a NULL value."""
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for bound, name in sorted(steps, key=lambda s: -s[0]):
        expr = expr.when(value >= bound, F.lit(name))
    return expr.otherwise(F.lit(below))


def lookup(value: Column, mapping: dict, default=None) -> Column:
    """Exact-value lookup in a literal mapping; ``default`` for anything else."""
    expr = None
    for key, out in mapping.items():
        expr = F.when(value == key, F.lit(out)) if expr is None else expr.when(value == key, F.lit(out))
    return expr.otherwise(F.lit(default))
