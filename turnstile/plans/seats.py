"""Jobs: upkeep of the seats and of the inventory of games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import table_path
from .common import table

LOCK_S = 300
CLOSED_ORDERS = ["CANCELED", "REFUNDED"]


def stale_locks(inventory: DataFrame, orders: DataFrame, lock_s: int = LOCK_S) -> DataFrame:
    """Locked rows of the inventory whose lock ran out ``lock_s`` seconds after their last change, measured
    at the latest change of all: ids, ``locked_at`` and the status that is right for them. A seat with an
    order in force, or sold by another row of the game, is sold; any other is free again."""
    wall = F.unix_micros(F.col("updated_at").cast("timestamp"))
    now = inventory.agg(F.max(wall)).first()[0]
    stale = inventory.filter((F.col("status") == "LOCKED") & (wall < F.lit(now) - lock_s * 1_000_000))
    ordered = orders.filter(F.coalesce(~F.col("status").isin(CLOSED_ORDERS), F.lit(True))).select("game_id", "seat_id")
    sold = inventory.filter("status = 'SOLD'").select("game_id", "seat_id")
    taken = ordered.unionByName(sold).distinct().withColumn("taken", F.lit(True))
    return stale.join(taken, ["game_id", "seat_id"], "left").select(
        "game_seat_id", "game_id", "seat_id", F.col("updated_at").alias("locked_at"),
        F.when(F.col("taken"), "SOLD").otherwise("AVAILABLE").alias("new_status"))


def release_locks(inventory: DataFrame, released: DataFrame) -> DataFrame:
    """The inventory with the new statuses of ``released``; all else stays as it is."""
    new = released.select("game_seat_id", "new_status")
    return (inventory.join(new, "game_seat_id", "left").withColumn("status", F.coalesce("new_status", "status"))
                     .select(*inventory.columns))


def stale_seat_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats whose lock ran out, with their new status, after writing the inventory with it."""
    inventory, root = table(spark, data_dir, "game_seats"), scratch_path(spark, "stale-locks")
    stale_locks(inventory, table(spark, data_dir, "ticket_orders")).write.parquet(f"{root}/released")
    released = spark.read.parquet(f"{root}/released")
    release_locks(inventory, released).write.parquet(table_path(root, "game_seats"))
    return released


def seat_replacements(seats: DataFrame) -> DataFrame:
    """``seat_id, kept_id`` for each seat that was entered again: same section, row and number but for
    case and outer spaces. The smallest id stays. A seat without a section is a place of its own."""
    place = [F.col("section_id"), *[F.lower(F.trim(c)).alias(c) for c in ("seat_row", "seat_number")]]
    placed = seats.filter("section_id IS NOT NULL").select("seat_id", F.struct(*place).alias("place"))
    kept = placed.groupBy("place").agg(F.min("seat_id").alias("kept_id"), F.count("*").alias("n")).filter("n > 1")
    return placed.join(kept, "place").filter("seat_id <> kept_id").select("seat_id", "kept_id")


def with_kept_seats(rows: DataFrame, replacements: DataFrame) -> DataFrame:
    """``rows`` with each replaced ``seat_id`` pointing to the seat that stays."""
    return (rows.join(replacements, "seat_id", "left").withColumn("seat_id", F.coalesce("kept_id", "seat_id"))
                .select(*rows.columns))


def merge_inventory(inventory: DataFrame, replacements: DataFrame) -> DataFrame:
    """One row per game and seat, ``merged`` being the number of rows that it stands for. A sold row goes
    first, then the latest, then the one with the largest id."""
    rank = F.struct(F.coalesce(F.col("status") == "SOLD", F.lit(False)), "updated_at", "game_seat_id")
    best = with_kept_seats(inventory, replacements).groupBy("game_id", "seat_id").agg(
        F.max_by(F.struct("game_seat_id", "status", "price", "updated_at"), rank).alias("best"), F.count("*").alias("merged"))
    return best.select("best.game_seat_id", "game_id", "seat_id", "best.status", "best.price", "best.updated_at", "merged")


def merge_duplicate_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory with one row per game and seat, after writing it with the seats that stay, the
    replaced ones and the orders that now point to the former."""
    seats, root = table(spark, data_dir, "seats"), scratch_path(spark, "merged-seats")
    seat_replacements(seats).write.parquet(f"{root}/replaced")
    replaced = spark.read.parquet(f"{root}/replaced")
    seats.join(replaced, "seat_id", "left_anti").write.parquet(table_path(root, "seats"))
    with_kept_seats(table(spark, data_dir, "ticket_orders"), replaced).write.parquet(table_path(root, "ticket_orders"))
    merge_inventory(table(spark, data_dir, "game_seats"), replaced).write.parquet(table_path(root, "game_seats"))
    return spark.read.parquet(table_path(root, "game_seats"))
