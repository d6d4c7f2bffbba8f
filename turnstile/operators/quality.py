"""Data-quality checks that stand in for the database's constraints: NOT NULL, length and
precision rules, key uniqueness, foreign keys and value domains. Each returns the violating
rows; an empty result means the table is clean."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import TableSpec

SEAT_STATUSES = ["AVAILABLE", "SOLD", "BLOCKED", "LOCKED"]


def cell_checks(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(column, rule, whether a row breaks it) for every NOT NULL, length and precision rule of
    ``spec``. Length counts characters; NULL never breaks length."""
    checks = {(c, "not_null"): F.col(c).isNull() for c in (spec.id_column, *spec.not_null)}
    for c in spec.string_columns():
        checks[c, "length"] = F.col(c).isNotNull() & (F.length(F.col(c)) > spec.length_limit(c))
    for c in spec.decimals:
        checks[c, "precision"] = F.col(c).isNotNull() & F.col(c).try_cast(spec.schema[c].dataType).isNull()
    return [(c, rule, bad) for (c, rule), bad in checks.items()]


def column_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``table_name, row_id, column_name, rule`` for every cell breaking a rule of ``spec``."""
    checks = [F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), bad.alias("bad"))
              for c, rule, bad in cell_checks(spec)]
    return (df.select(F.col(spec.id_column).cast("long").alias("row_id"),
                      F.explode(F.array(*checks)).alias("v"))
              .filter(F.col("v.bad"))
              .select(F.lit(spec.name).alias("table_name"), "row_id",
                      F.col("v.column_name").alias("column_name"), F.col("v.rule").alias("rule")))


def quarantine_reason(df: DataFrame, spec: TableSpec, domains: dict[str, Sequence[str]],
                      parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``reason``: ``value`` for a row that breaks a rule of ``spec`` or has a value
    outside its column's domain, else ``reference`` for one with a non-null reference that none of
    its ``parents`` (reference column to a one-column frame of ids) has, else null."""
    broken = reduce(or_, [bad for _, _, bad in cell_checks(spec)]
                    + [F.col(c).isNotNull() & ~F.col(c).isin(list(allowed)) for c, allowed in domains.items()])
    lost = F.lit(False)
    for i, (column, ids) in enumerate(parents.items()):
        known = ids.distinct().toDF(f"_parent{i}")
        df = df.join(known, F.col(column) == F.col(f"_parent{i}"), "left")
        lost = lost | (F.col(column).isNotNull() & F.col(f"_parent{i}").isNull())
    return df.select(*spec.schema.fieldNames(), F.when(broken, "value").when(lost, "reference").alias("reason"))


def duplicate_keys(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Key values occurring more than once, compared exactly. A key with a NULL component
    never collides. ``key_value`` joins the components with ``|`` in key order."""
    keys = list(keys)
    present = None
    for k in keys:
        c = F.col(k).isNotNull()
        present = c if present is None else present & c
    return (df.filter(present)
              .groupBy(*keys).count().filter(F.col("count") > 1)
              .select(F.lit(table_name).alias("table_name"),
                      F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                      F.col("count").alias("occurrences")))


def orphans(child: DataFrame, child_table: str, child_id: str, fk: str, parent: DataFrame,
            parent_key: str) -> DataFrame:
    """Child rows whose non-null foreign key has no parent row."""
    parents = parent.select(F.col(parent_key).alias(fk)).filter(F.col(fk).isNotNull())
    return (child.filter(F.col(fk).isNotNull())
                 .join(parents, fk, "left_anti")
                 .select(F.lit(child_table).alias("child_table"),
                         F.col(child_id).cast("long").alias("child_id"),
                         F.lit(fk).alias("fk_column"),
                         F.col(fk).cast("long").alias("missing_value")))


def domain_violations(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose value lies outside ``allowed`` (exact match); NULL passes."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(allowed)))


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, every row counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
