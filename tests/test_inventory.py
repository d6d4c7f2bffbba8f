"""Seat inventory on hand-built venues with the expected rows written out."""

from turnstile.operators import inventory as inv

STADIUMS = "stadium_id long, name string"
SECTIONS = "section_id long, stadium_id long, section_name string, price int"
SEATS = "seat_id long, stadium_id long, section_id long, seat_row string, seat_number string"


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_venues_get_the_template_sections_they_lack(spark):
    names = dict(inv.SECTION_TEMPLATE)
    first, *others = names
    sections = spark.createDataFrame([(1, 10, first, 7), (2, 10, f"{others[0]} ", 7)], SECTIONS)
    got = rows(inv.expand_sections(spark.createDataFrame([(10, "a"), (11, None)], STADIUMS), sections), "stadium_id", "section_name", "price")
    assert got == sorted([(10, n, names[n]) for n in others] + [(11, n, p) for n, p in names.items()])


def test_sections_get_the_seats_they_lack(spark):
    seats = spark.createDataFrame([(1, 10, 5, "A", "1"), (2, 10, 5, "a", "2"), (3, 10, None, "A", "3")], SEATS)
    got = rows(inv.expand_seats(spark.createDataFrame([(5, 10, "x", 1)], SECTIONS), seats), "stadium_id", "section_id", "seat_row", "seat_number")
    assert got == sorted((10, 5, r, str(n)) for r in "ABCD" for n in range(1, 11) if (r, n) != ("A", 1))


def test_games_get_the_seats_of_their_venue_at_the_section_price(spark):
    games = spark.createDataFrame([(100, 10), (101, None), (102, 12)], "game_id long, stadium_id long")
    seats = spark.createDataFrame([(1, 10, 5, "A", "1"), (2, 10, 6, "A", "1"), (3, 10, None, "A", "1"), (4, 11, 5, "A", "1")], SEATS)
    sections = spark.createDataFrame([(5, 10, "x", 900), (6, 10, "y", None)], SECTIONS)
    existing = spark.createDataFrame([(100, 2, "SOLD")], "game_id long, seat_id long, status string")
    got = rows(inv.build_inventory(games, seats, sections, existing).selectExpr("*", "string(price) AS p"), "game_id", "seat_id", "status", "p")
    assert got == [(100, 1, "AVAILABLE", "900.00"), (100, 3, "AVAILABLE", "30000.00")]
