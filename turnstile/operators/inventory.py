"""Venue layout and per-game seat inventory.

Venue tables (stadiums, sections, seats) have a fixed size whatever the sales volume; games and
inventory grow with the data. Adaptive execution picks the join strategy from the sizes it meets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .loads import CANONICAL_SECTIONS, insert_missing

# Template sections of a venue with their prices.
SECTION_TEMPLATE = list(zip(CANONICAL_SECTIONS, [50000, 50000, 80000, 20000, 15000]))
SEAT_ROWS = ["A", "B", "C", "D"]
SEATS_PER_ROW = 10
DEFAULT_SEAT_PRICE = "30000.00"


def expand_sections(stadiums: DataFrame, sections: DataFrame,
                    template: list[tuple[str, int]] = SECTION_TEMPLATE) -> DataFrame:
    """Template sections each venue lacks (plain equality on the name): ``stadium_id,
    section_name, price``."""
    entries = F.explode(F.array(*[F.struct(F.lit(n).alias("section_name"), F.lit(p).alias("price"))
                                  for n, p in template]))
    candidates = stadiums.select("stadium_id", entries.alias("t")).select(
        "stadium_id", "t.section_name", "t.price")
    return insert_missing(sections, candidates, ["stadium_id", "section_name"])


def seat_grid() -> F.Column:
    """Rows A-D times numbers 1-10 (as text) as an array of ``struct(seat_row, seat_number)``."""
    rows = F.array(*[F.lit(r) for r in SEAT_ROWS])
    nums = F.transform(F.sequence(F.lit(1), F.lit(SEATS_PER_ROW)), lambda n: n.cast("string"))
    return F.flatten(F.transform(rows, lambda r: F.transform(
        nums, lambda n: F.struct(r.alias("seat_row"), n.alias("seat_number")))))


def expand_seats(sections: DataFrame, seats: DataFrame) -> DataFrame:
    """The seat grid of every section, less seats present under plain equality."""
    cand = (sections.select("stadium_id", "section_id", F.explode(seat_grid()).alias("g"))
                    .select("stadium_id", "section_id", "g.seat_row", "g.seat_number"))
    return insert_missing(seats, cand, ["section_id", "seat_row", "seat_number"])


def seat_template_from_seats(seats: DataFrame) -> DataFrame:
    """Seat grid for each distinct non-null section of ``seats`` (smallest venue id when the
    section is recorded under several)."""
    secs = (seats.filter(F.col("section_id").isNotNull())
                 .groupBy("section_id").agg(F.min("stadium_id").alias("stadium_id")))
    return (secs.select("stadium_id", "section_id", F.explode(seat_grid()).alias("g"))
                .select("stadium_id", "section_id", "g.seat_row", "g.seat_number"))


def seat_prices(seats: DataFrame, sections: DataFrame) -> DataFrame:
    """Each seat with its venue and price: the section price as decimal(12,2), or 30000.00
    when the seat has no section, the section is unknown or has no price."""
    sec = sections.select("section_id", F.col("price").alias("section_price"))
    priced = seats.select("seat_id", "stadium_id", "section_id").join(sec, "section_id", "left")
    price = F.coalesce(F.col("section_price").cast("decimal(12,2)"),
                       F.lit(DEFAULT_SEAT_PRICE).cast("decimal(12,2)"))
    return priced.select("seat_id", "stadium_id", price.alias("price"))


def build_inventory(games: DataFrame, seats: DataFrame, sections: DataFrame,
                    existing: DataFrame) -> DataFrame:
    """New AVAILABLE inventory rows for (game, seat) pairs of the game's venue that the
    existing inventory lacks, whatever the existing row's status."""
    venue_seats = seat_prices(seats, sections)
    pairs = (games.filter(F.col("stadium_id").isNotNull()).select("game_id", "stadium_id")
                  .join(venue_seats, "stadium_id"))
    new = insert_missing(existing, pairs.select("game_id", "seat_id", "price"), ["game_id", "seat_id"])
    return new.select("game_id", "seat_id", F.lit("AVAILABLE").alias("status"), "price")
