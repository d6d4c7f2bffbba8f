"""Declared schemas of the ticketing, telemetry and alert tables, typed scans and schema checks."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


L, I, S, NTZ, TS, D = (T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType(),
                       T.TimestampType(), T.DoubleType())
PRICE = T.DecimalType(12, 2)


@dataclass(frozen=True)
class TableSpec:
    """A table's declared columns and the constraints the data-quality checks enforce."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    # Per-column maximum length in characters; string columns not listed default to 255.
    max_length: dict[str, int] = field(default_factory=dict)
    decimals: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return self.schema.fieldNames()[0]

    def string_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.StringType)]

    def length_limit(self, column: str) -> int:
        return self.max_length.get(column, 255)


STATUS_LEN = 30

# The ticketing tables as stored. Times are Seoul wall clock without zone (timestamp_ntz).
TICKETING = {
    "stadiums": TableSpec("stadiums", _schema(
        ("stadium_id", L), ("name", S), ("location", S), ("capacity", I), ("created_at", NTZ)),
        key=("stadium_id",)),
    "seat_sections": TableSpec("seat_sections", _schema(
        ("section_id", L), ("stadium_id", L), ("section_name", S), ("price", I),
        ("created_at", NTZ)), key=("section_id",)),
    "seats": TableSpec("seats", _schema(
        ("seat_id", L), ("stadium_id", L), ("section_id", L), ("seat_row", S),
        ("seat_number", S), ("created_at", NTZ)), key=("seat_id",)),
    "games": TableSpec("games", _schema(
        ("game_id", L), ("home_team_name", S), ("away_team_name", S), ("stadium_id", L),
        ("game_start_time", NTZ), ("ticket_open_time", NTZ), ("status", S),
        ("created_at", NTZ)), key=("game_id",), max_length={"status": STATUS_LEN}),
    "ticket_open_schedule": TableSpec("ticket_open_schedule", _schema(
        ("game_id", L), ("open_at", NTZ), ("status", S)), max_length={"status": STATUS_LEN}),
    "game_seats": TableSpec("game_seats", _schema(
        ("game_seat_id", L), ("game_id", L), ("seat_id", L), ("status", S), ("price", PRICE),
        ("updated_at", NTZ)), key=("game_seat_id",), max_length={"status": STATUS_LEN},
        decimals=("price",)),
    "ticket_orders": TableSpec("ticket_orders", _schema(
        ("order_id", L), ("user_id", L), ("game_id", L), ("seat_id", L), ("status", S),
        ("total_price", I), ("created_at", NTZ)), key=("order_id",),
        not_null=("user_id", "game_id", "seat_id", "status", "total_price"),
        max_length={"status": STATUS_LEN}),
    "order_items": TableSpec("order_items", _schema(
        ("order_item_id", L), ("order_id", L), ("menu_id", L), ("menu_name", S),
        ("quantity", I), ("price", I)), key=("order_item_id",),
        not_null=("menu_id", "quantity", "price"), max_length={"menu_name": 100}),
}

# Telemetry and alert tables. ``labels`` and ``dimensions`` are JSON object text.
TELEMETRY = {
    "samples": TableSpec("samples", _schema(
        ("metric", S), ("labels", S), ("ts", TS), ("value", D))),
    "cloud_points": TableSpec("cloud_points", _schema(
        ("service", S), ("region", S), ("metric", S), ("dimensions", S), ("ts", TS),
        ("value", D), ("received_at", TS))),
    "alert_polls": TableSpec("alert_polls", _schema(
        ("poll_id", L), ("cluster", S), ("poll_ts", TS), ("body", S)), key=("poll_id",)),
    "analyses": TableSpec("analyses", _schema(
        ("cache_key", S), ("poll_ts", TS), ("analysis", S))),
    "scrape_lines": TableSpec("scrape_lines", _schema(
        ("line_id", L), ("target", S), ("scraped_at", TS), ("line", S)), key=("line_id",)),
}

ACCOUNTS = {
    "users": TableSpec("users", _schema(
        ("user_id", L), ("email", S), ("name", S), ("role", S), ("status", S), ("created_at", NTZ)),
        key=("user_id",)),
}

SPECS: dict[str, TableSpec] = {**TICKETING, **TELEMETRY, **ACCOUNTS}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def schema_problems(actual: T.StructType, spec: TableSpec) -> list[tuple[str, str, str, str | None, str | None]]:
    """(table, column, problem, expected, actual) for every column that is missing, extra or
    of another type. Column names compare exactly."""
    want = {f.name: f.dataType for f in spec.schema.fields}
    have = {f.name: f.dataType for f in actual.fields}
    rows = []
    for name, dtype in want.items():
        if name not in have:
            rows.append((spec.name, name, "missing", dtype.simpleString(), None))
        elif have[name] != dtype:
            rows.append((spec.name, name, "type", dtype.simpleString(), have[name].simpleString()))
    for name, dtype in have.items():
        if name not in want:
            rows.append((spec.name, name, "extra", None, dtype.simpleString()))
    return rows


class SchemaMismatch(ValueError):
    """Raised when a scanned table does not match its declared schema."""


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Scan one table and, by default, fail when its columns differ from the declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    if check and name in SPECS:
        problems = schema_problems(df.schema, SPECS[name])
        if problems:
            raise SchemaMismatch(f"{name}: {problems}")
        df = df.select(*SPECS[name].schema.fieldNames())
    return df


SCHEMA_REPORT = T.StructType([
    T.StructField("table_name", S), T.StructField("column_name", S),
    T.StructField("problem", S), T.StructField("expected", S), T.StructField("actual", S)])


def schema_report(spark: SparkSession, frames: dict[str, DataFrame],
                  specs: dict[str, TableSpec] | None = None) -> DataFrame:
    """One row per table and column whose name, type or presence differs from its spec.

    Only schemas (metadata) are compared, so this reads no data.
    """
    specs = specs or SPECS
    rows = []
    for name, df in frames.items():
        rows.extend(schema_problems(df.schema, specs[name]))
    return spark.createDataFrame(rows, SCHEMA_REPORT)
