"""Idempotent table maintenance: upserts, inserts of missing keys, id assignment, defaults,
name repair and cascading deletes. Each returns a new snapshot as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root

# Canonical section names of a venue, in template order, with their legacy English forms.
CANONICAL_SECTIONS = ["1루 지정석", "3루 지정석", "포수 뒤 테이블석", "외야 자유석", "응원 구역"]
LEGACY_SECTION_NAMES = {
    "1B Reserved": "1루 지정석",
    "3B Reserved": "3루 지정석",
    "Home Plate Table": "포수 뒤 테이블석",
    "Outfield Open": "외야 자유석",
    "Cheer Zone": "응원 구역",
}
# Section names whose Korean letters were lost to '?' on an earlier load.
GARBLED_SECTION_NAMES = ["1? ???", "3? ???", "?? ? ???", "?? ???"]


class DuplicateKeys(ValueError):
    """Raised when a merge source holds a key more than once."""


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Fail when any key value occurs twice (one distributed aggregate, one row fetched)."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeys(f"duplicate source key {[dup[0][k] for k in keys]}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
           keep_cols: Sequence[str] = (), touch: dict[str, Column] | None = None,
           check: bool = True) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys``.

    New keys are inserted as they are. For an existing key, ``update_cols`` take the source
    value, NULLs included; ``keep_cols`` keep the target value; ``touch`` columns are set to the
    given expression. Keys only in the target are unchanged. Duplicate source keys are an error.
    """
    keys = list(keys)
    if check:
        require_unique(source, keys)
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols]).withColumn("_t", F.lit(True))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in cols]).withColumn("_s", F.lit(True))
    cond = None
    for k in keys:
        c = F.col(f"t_{k}") == F.col(f"s_{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    in_s, in_t = F.col("_s").isNotNull(), F.col("_t").isNotNull()
    out = []
    touch = touch or {}
    for c in cols:
        if c in keys:
            v = F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        elif c in touch:
            v = F.when(in_s & in_t, touch[c]).when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        elif c in update_cols:
            v = F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        elif c in keep_cols:
            v = F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        else:
            v = F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        out.append(v.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose natural key has no equal (plain ``=``) target row. NULL keys never
    match, so they are always inserted, as are source duplicates."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def high_water_mark(existing: DataFrame, id_col: str, floor: int = 0) -> int:
    """``greatest(max(id), floor)`` over the existing rows."""
    top = existing.agg(F.max(id_col).alias("m")).first()["m"]
    return max(top if top is not None else floor, floor)


def assign_ids(new: DataFrame, start_after: int, order: Sequence[Column | str],
               id_col: str = "new_id") -> DataFrame:
    """Number ``new`` rows densely from ``start_after + 1`` in the given order.

    The rows are range-partitioned and sorted across the cluster, written to the checkpoint
    folder so partition contents are stable, counted per partition, and numbered as
    ``start_after + rows in earlier partitions + position in the partition``. The running
    totals are a table with one row per partition, which is joined."""
    spark = new.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    ordered = (new.orderBy(*order)
                  .withColumn("_pid", F.spark_partition_id())
                  .withColumn("_mid", F.monotonically_increasing_id()))
    stable = ordered.checkpoint(eager=True)
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (stable.groupBy("_pid").agg(F.count("*").alias("_rows"))
                     .select("_pid", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (stable.join(F.broadcast(offsets), "_pid")
                  .withColumn(id_col, (F.lit(start_after) + F.col("_offset") + local + 1).cast("long"))
                  .select(*new.columns, id_col))


def apply_defaults(df: DataFrame, schema: T.StructType, defaults: dict) -> DataFrame:
    """Add the schema's columns that ``df`` omits: the listed default (a Column or a literal),
    else NULL. Columns that are present keep their values, explicit NULLs included."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            value = defaults[f.name]
            value = value if isinstance(value, Column) else F.lit(value)
            cols.append(value.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def recode(col: Column, mapping: dict[str, str]) -> Column:
    """Replace exact matches of the mapping's keys; keep every other value."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, col), col)


def repair_by_position(col: Column, id_col: Column, bad: Sequence[str],
                       cycle: Sequence[str]) -> Column:
    """For the listed garbled values only, take ``cycle[(id - 1) % len(cycle)]`` (remainder of
    a signed division, as SQL ``%``)."""
    names = F.array(*[F.lit(x) for x in cycle])
    idx = ((id_col - 1) % F.lit(len(cycle))).cast("int")
    # A non-positive id has no position in the cycle; the value is kept.
    return F.when(col.isin(list(bad)) & (idx >= 0), F.element_at(names, idx + 1)).otherwise(col)


def canonical_section_name(name: Column, section_id: Column) -> Column:
    """Legacy English names recoded, then garbled names restored from the five-name cycle."""
    return repair_by_position(recode(name, LEGACY_SECTION_NAMES), section_id,
                              GARBLED_SECTION_NAMES, CANONICAL_SECTIONS)


def cascade_delete(parent: DataFrame, child: DataFrame, doomed: DataFrame, key: str,
                   fk: str) -> tuple[DataFrame, DataFrame]:
    """Remove the ``doomed`` parents and every child row pointing at them."""
    ids = doomed.select(F.col(key).alias(fk)).distinct()
    parents = parent.join(ids.withColumnRenamed(fk, key), key, "left_anti")
    children = child.join(ids, fk, "left_anti")
    return parents, children
