"""Ticketing checks, repairs and counts on hand-built rows, values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from turnstile.operators import loads, quality
from turnstile.plans import ticketing
from turnstile.sources import tables


def save(spark, folder, name, *rows):
    """A table with the given values; all other columns are null."""
    fields = tables.SPECS[name].schema
    spark.createDataFrame([tuple(row.get(f.name) for f in fields) for row in rows], fields).write.parquet(f"{folder}/{name}.parquet")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_names_are_recoded_and_restored(spark):
    old, new = next(iter(loads.LEGACY_SECTION_NAMES.items()))
    bad, cycle = loads.GARBLED_SECTION_NAMES[0], loads.CANONICAL_SECTIONS
    df = spark.createDataFrame([(1, old), (2, bad), (5, bad), (6, bad), (0, bad), (3, f"{old} "), (4, None)], "id long, name string")
    recoded = df.select("id", loads.recode(F.col("name"), loads.LEGACY_SECTION_NAMES))
    assert rows_of(recoded) == sorted([(1, new), (2, bad), (5, bad), (6, bad), (0, bad), (3, f"{old} "), (4, None)], key=repr)
    restored = df.select("id", loads.canonical_section_name(F.col("name"), F.col("id")))
    assert dict(rows_of(restored)) == {1: new, 2: cycle[1], 5: cycle[4], 6: cycle[0], 0: bad, 3: f"{old} ", 4: None}


def test_ids_go_on_after_the_highest(spark):
    df = spark.createDataFrame([(x, f"n{x}") for x in (5, 3, 9, 1, 7)], "x int, name string").repartition(4)
    assert rows_of(loads.assign_ids(df, 100, ["x"])) == [(x, f"n{x}", 101 + i) for i, x in enumerate((1, 3, 5, 7, 9))]
    assert loads.assign_ids(df.limit(0), 100, ["x"]).count() == 0


def test_deleted_parents_take_their_children_along(spark):
    games = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "game_id long, name string")
    seats = spark.createDataFrame([(10, 1), (11, 2), (12, 3), (13, None)], "seat long, game long")
    parents, children = loads.cascade_delete(games, seats, games.where("game_id = 1"), "game_id", "game")
    assert rows_of(parents) == [(2, "b"), (None, "c")]
    assert {r["seat"] for r in children.collect()} == {11, 12, 13}


def test_broken_keys_references_and_values(spark):
    df = spark.createDataFrame([(1, 7, "x"), (2, 7, "x"), (3, 7, None), (4, 7, None), (5, 8, "X"), (6, None, "y")], "id long, a long, b string")
    assert rows_of(quality.duplicate_keys(df, "t", ["a", "b"])) == [("t", "7|x", 2)]
    parents = spark.createDataFrame([(7,), (None,)], "key long")
    assert rows_of(quality.orphans(df, "t", "id", "a", parents, "key")) == [("t", 5, "a", 8)]
    assert [r["id"] for r in quality.domain_violations(df, "b", ["x", "y"]).collect()] == [5]
    assert rows_of(quality.row_counts({"t": df, "none": df.limit(0)})) == [("none", 0), ("t", 6)]


def test_seats_and_inventory_are_counted(spark, tmp_path):
    save(spark, tmp_path, "seats", *({"seat_id": i, "stadium_id": s} for i, s in enumerate([2, 1, 2, 2])))
    save(spark, tmp_path, "game_seats", *({"game_seat_id": i, "game_id": g, "status": s, "price": p and Decimal(p)} for i, (g, s, p) in enumerate(
        [(1, "SOLD", 10), (1, "SOLD", None), (1, "sold", 5), (2, None, 7), (None, "SOLD", 1)])))
    assert [tuple(r) for r in ticketing.seats_per_stadium(spark, str(tmp_path)).collect()] == [(1, 1), (2, 3)]
    assert [tuple(r) for r in ticketing.inventory_by_status(spark, str(tmp_path)).collect()] == [
        (None, "SOLD", 1, 1), (1, "SOLD", 2, 10), (1, "sold", 1, 5), (2, None, 1, 7)]


def test_a_table_with_other_columns_is_refused(spark, tmp_path):
    now = dt.datetime(2026, 5, 1)
    spark.createDataFrame([(1, "a", "b", "10", now)], "stadium_id long, Name string, location string, capacity string, created_at timestamp_ntz") \
        .write.parquet(f"{tmp_path}/stadiums.parquet")
    with pytest.raises(tables.SchemaMismatch, match="capacity.*Name"):
        tables.read_table(spark, str(tmp_path), "stadiums")
    assert tables.read_table(spark, str(tmp_path), "stadiums", check=False).count() == 1
