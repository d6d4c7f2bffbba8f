"""Jobs over the ticketing tables: loads, data quality, venue layout and seat inventory."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import inventory as inv
from ..operators import loads, quality
from ..session import scratch_path
from ..sources.buckets import BucketedTable
from ..sources.stored import read_stored
from ..sources.tables import TICKETING, schema_report
from .common import table

TICKETING_TABLES = ["stadiums", "seat_sections", "seats", "games", "ticket_open_schedule",
                    "game_seats", "ticket_orders", "order_items"]


def write_snapshot(df: DataFrame, name: str) -> DataFrame:
    """Write a new snapshot of a table to its own folder under the checkpoint root and read
    it back, so later steps depend on stored data rather than on the lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def expand_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template sections each venue lacks."""
    return inv.expand_sections(table(spark, data_dir, "stadiums"),
                               table(spark, data_dir, "seat_sections"))


# Column order of new seat rows, as the seat table declares it.
SEAT_COLUMNS = ["stadium_id", "section_id", "seat_row", "seat_number"]


def expand_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat grid rows each section lacks."""
    out = inv.expand_seats(table(spark, data_dir, "seat_sections"), table(spark, data_dir, "seats"))
    return out.select(*SEAT_COLUMNS)


def insert_missing_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats of the template grid of every seated section that the seat table lacks."""
    seats = table(spark, data_dir, "seats")
    out = loads.insert_missing(seats, inv.seat_template_from_seats(seats),
                               ["section_id", "seat_row", "seat_number"])
    return out.select(*SEAT_COLUMNS)


def build_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """New AVAILABLE inventory rows for the (game, seat) pairs not yet stocked."""
    return inv.build_inventory(table(spark, data_dir, "games"), table(spark, data_dir, "seats"),
                               table(spark, data_dir, "seat_sections"),
                               table(spark, data_dir, "game_seats"))


def stock_inventory(games: DataFrame, seats: DataFrame, sections: DataFrame,
                    existing: DataFrame) -> DataFrame:
    """The whole inventory after stocking: existing rows unchanged plus new rows numbered after
    the highest existing id and stamped with the run time."""
    new = inv.build_inventory(games, seats, sections, existing)
    start = loads.high_water_mark(existing, "game_seat_id")
    numbered = loads.assign_ids(new, start, ["game_id", "seat_id"], id_col="game_seat_id")
    stamped = numbered.select("game_seat_id", "game_id", "seat_id", "status", "price",
                              F.localtimestamp().alias("updated_at"))
    return existing.select(*stamped.columns).unionByName(stamped)


def seat_inventory_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-game seat inventory for every game, written as a new snapshot."""
    built = stock_inventory(table(spark, data_dir, "games"), table(spark, data_dir, "seats"),
                            table(spark, data_dir, "seat_sections"),
                            table(spark, data_dir, "game_seats"))
    return write_snapshot(built, "game_seats")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every ticketing table."""
    return quality.row_counts({n: table(spark, data_dir, n) for n in TICKETING_TABLES})


def seats_per_stadium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat count per venue, ordered by venue."""
    return (table(spark, data_dir, "seats").groupBy("stadium_id")
            .agg(F.count(F.lit(1)).alias("seat_count")).orderBy("stadium_id"))


def inventory_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory count and value per game and status (statuses as stored)."""
    return (table(spark, data_dir, "game_seats").groupBy("game_id", "status")
            .agg(F.count(F.lit(1)).alias("seat_count"), F.sum("price").alias("total_price"))
            .orderBy(F.col("game_id").asc_nulls_first(), F.col("status").asc_nulls_first()))


def recode_section_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy English section names replaced by canonical names."""
    s = table(spark, data_dir, "seat_sections")
    return s.select("section_id", loads.recode(F.col("section_name"), loads.LEGACY_SECTION_NAMES)
                    .alias("section_name"))


def repair_garbled_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Garbled section names restored from the section's place in the five-name cycle."""
    s = table(spark, data_dir, "seat_sections")
    fixed = loads.repair_by_position(F.col("section_name"), F.col("section_id"),
                                     loads.GARBLED_SECTION_NAMES, loads.CANONICAL_SECTIONS)
    return s.select("section_id", fixed.alias("section_name"))


QUALITY_TABLES = ["stadiums", "seat_sections", "seats", "games", "game_seats", "ticket_orders",
                  "order_items"]


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells breaking NOT NULL, length or precision rules."""
    parts = [quality.column_violations(table(spark, data_dir, n), TICKETING[n]) for n in QUALITY_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NATURAL_KEYS = {
    "seats": ["section_id", "seat_row", "seat_number"],
    "game_seats": ["game_id", "seat_id"],
    "ticket_orders": ["user_id", "game_id", "seat_id"],
    "ticket_open_schedule": ["game_id"],
}


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural key values that occur more than once."""
    parts = [quality.duplicate_keys(table(spark, data_dir, n), n, k) for n, k in NATURAL_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# (child table, child id, foreign key, parent table, parent key)
REFERENCES = [
    ("games", "game_id", "stadium_id", "stadiums", "stadium_id"),
    ("seat_sections", "section_id", "stadium_id", "stadiums", "stadium_id"),
    ("seats", "seat_id", "stadium_id", "stadiums", "stadium_id"),
    ("seats", "seat_id", "section_id", "seat_sections", "section_id"),
    ("game_seats", "game_seat_id", "game_id", "games", "game_id"),
    ("game_seats", "game_seat_id", "seat_id", "seats", "seat_id"),
    ("order_items", "order_item_id", "order_id", "ticket_orders", "order_id"),
]


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null foreign keys without a parent row."""
    parts = [quality.orphans(table(spark, data_dir, c), c, cid, fk, table(spark, data_dir, p), pk)
             for c, cid, fk, p, pk in REFERENCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seat_status_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory rows whose status lies outside the allowed set."""
    gs = table(spark, data_dir, "game_seats")
    return quality.domain_violations(gs, "status", quality.SEAT_STATUSES).select("game_seat_id", "status")


# Tables in load order: each after those it refers to.
LOAD_ORDER = ["stadiums", "seat_sections", "games", "seats", "game_seats", "ticket_orders", "order_items"]
DOMAINS = {"game_seats": {"status": quality.SEAT_STATUSES}}


def load_constrained(frames: dict[str, DataFrame], store: str) -> dict[str, DataFrame]:
    """Load the ticketing tables so that every rule and reference of their schema holds.

    Each table is written once to ``store/<table>``, its loaded rows under ``outcome=loaded`` and
    the others whole with their ``reason`` under ``outcome=quarantined``, and read back for the
    tables that refer to it. A row whose parent is quarantined is quarantined itself. Repeated rows
    are judged one by one. Returns the written tables."""
    written: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        parents = {fk: written[parent].filter("outcome = 'loaded'").select(key)
                   for child, _, fk, parent, key in REFERENCES if child == name}
        judged = quality.quarantine_reason(frames[name], TICKETING[name], DOMAINS.get(name, {}), parents)
        outcome = F.when(F.col("reason").isNull(), "loaded").otherwise("quarantined")
        judged = judged.withColumn("outcome", outcome)
        judged.write.partitionBy("outcome").parquet(f"{store}/{name}")
        written[name] = read_stored(judged.sparkSession, f"{store}/{name}", judged.schema)
    return written


def constrained_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that a load under all constraints leaves out, with the reason."""
    written = load_constrained({n: table(spark, data_dir, n) for n in LOAD_ORDER}, scratch_path(spark, "load"))
    parts = [df.filter("outcome = 'quarantined'").select(
        F.lit(name).alias("table_name"), F.col(TICKETING[name].id_column).cast("long").alias("row_id"), "reason")
        for name, df in written.items()]
    return reduce(DataFrame.unionByName, parts)


def cascade_delete_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled games removed with their inventory; both surviving tables are written as new
    snapshots and the surviving inventory is returned."""
    games = table(spark, data_dir, "games")
    doomed = games.filter(F.col("status") == "CANCELED")
    kept_games, kept_seats = loads.cascade_delete(games, table(spark, data_dir, "game_seats"),
                                                  doomed, "game_id", "game_id")
    write_snapshot(kept_games, "games")
    return write_snapshot(kept_seats.select(*TICKETING["game_seats"].schema.fieldNames()), "game_seats")


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the ticketing tables whose name, type or presence differs from the declared
    schema (empty when all match)."""
    frames = {n: spark.read.parquet(f"{data_dir}/{n}.parquet") for n in TICKETING_TABLES}
    return schema_report(spark, frames, TICKETING)


VENUE_KEYS = {"stadiums": "stadium_id", "seat_sections": "section_id", "seats": "seat_id"}


class ManagedTable:
    """A catalog table stored as Parquet whose content is replaced by writing a new version
    folder and moving the table's location to it (Parquet tables accept no MERGE)."""

    def __init__(self, spark: SparkSession, namespace: str, name: str, root: str):
        self.spark, self.fq, self.root = spark, f"{namespace}.{name}", f"{root}/{name}"

    def ensure(self, schema) -> None:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.fq} ({cols}) USING parquet "
                       f"LOCATION '{self.root}/v0'")

    def replace(self, df: DataFrame) -> None:
        path = f"{self.root}/v-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        self.spark.sql(f"ALTER TABLE {self.fq} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.fq)

    def append(self, df: DataFrame) -> None:
        """Insert a query result into the table, columns matched by name."""
        df.select(*self.read().columns).write.insertInto(self.fq)

    def read(self) -> DataFrame:
        return self.spark.table(self.fq)


def load_venues(spark: SparkSession, frames: dict[str, DataFrame], namespace: str,
                root: str) -> dict[str, ManagedTable]:
    """Upsert the venue tables into managed tables by primary key, creating namespace and
    tables when absent. Section names are canonicalised first; ``created_at`` of existing rows
    is kept. Loading the same input again changes nothing."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{root}'")
    tables = {}
    for name, df in frames.items():
        spec = TICKETING[name]
        t = ManagedTable(spark, namespace, name, root)
        t.ensure(spec.schema)
        src = df
        if name == "seat_sections":
            src = src.withColumn("section_name", loads.canonical_section_name(
                F.col("section_name"), F.col("section_id")))
        key = VENUE_KEYS[name]
        updates = [c for c in spec.schema.fieldNames() if c not in (key, "created_at")]
        merged = loads.upsert(t.read(), src.select(*spec.schema.fieldNames()), [key], updates,
                              keep_cols=["created_at"])
        t.replace(merged)
        tables[name] = t
    return tables


def venue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the venue tables twice into fresh managed tables; report row counts after each."""
    frames = {n: table(spark, data_dir, n) for n in VENUE_KEYS}
    namespace = f"venues_{uuid.uuid4().hex[:10]}"
    root = scratch_path(spark, namespace)
    first = load_venues(spark, frames, namespace, root)
    counts1 = {n: t.read().count() for n, t in first.items()}
    second = load_venues(spark, frames, namespace, root)
    counts2 = {n: t.read().count() for n, t in second.items()}
    rows = [(n, counts1[n], counts2[n]) for n in VENUE_KEYS]
    return spark.createDataFrame(rows, "table_name string, loaded_rows bigint, rows_after_reload bigint")


GAME_UPDATE_COLUMNS = ["home_team_name", "away_team_name", "stadium_id", "game_start_time",
                       "ticket_open_time", "status"]


GAME_BUCKETS = 64


def game_store(spark: SparkSession, path: str, schema: T.StructType) -> BucketedTable:
    """The games table at ``path``, kept in buckets by game."""
    return BucketedTable(spark, path, schema, ["game_id"], F.pmod(F.xxhash64("game_id"), F.lit(GAME_BUCKETS)))


def merge_into_games(store: BucketedTable, batch: DataFrame) -> set[int]:
    """Merge a batch of game records into the stored games by ``game_id`` (listed columns
    overwritten, NULLs included; ``created_at`` kept). Only the buckets that hold a game of the batch
    are read and written; their numbers are returned. A batch holding a key twice is rejected."""
    return store.merge(batch, lambda stored, rows: loads.upsert(stored, rows, ["game_id"], GAME_UPDATE_COLUMNS,
                                                                keep_cols=["created_at"]))


def merge_games(games: DataFrame, batch: DataFrame) -> DataFrame:
    """``games`` stored in buckets and then brought up to date with ``batch``."""
    spark = games.sparkSession
    store = game_store(spark, scratch_path(spark, "games"), games.schema)
    store.merge(games, lambda _, rows: rows)
    merge_into_games(store, batch)
    return store.read()


def renumber_orders(existing: DataFrame, new: DataFrame, floor: int = 0) -> DataFrame:
    """New order rows numbered densely after the existing high-water mark, ordered by
    ``created_at``, ``user_id`` and the row's previous id: ``old_order_id, new_id``."""
    start = loads.high_water_mark(existing, "order_id", floor)
    rows = new.select(F.col("order_id").alias("old_order_id"), "created_at", "user_id")
    out = loads.assign_ids(rows, start, ["created_at", "user_id", "old_order_id"], id_col="new_id")
    return out.select("old_order_id", "new_id")


# Values the orders table supplies for columns a writer leaves out.
ORDER_DEFAULTS = {"status": "ORDERED", "total_price": 0}


def complete_orders(partial: DataFrame, complete: DataFrame) -> DataFrame:
    """Orders with the column defaults applied to rows that omit status and total price;
    explicit NULLs of complete rows stay NULL."""
    schema = TICKETING["ticket_orders"].schema
    filled = loads.apply_defaults(partial, schema, ORDER_DEFAULTS)
    return filled.unionByName(loads.apply_defaults(complete, schema, {}))
