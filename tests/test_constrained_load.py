"""A load under all constraints: what is loaded holds every rule, and nothing gets lost."""

from collections import Counter

from turnstile.plans.common import table
from turnstile.plans.ticketing import LOAD_ORDER, load_constrained
from turnstile.sources.tables import TICKETING


def _frame(spark, name, rows):
    """Rows given by column name; columns not named are null."""
    schema = TICKETING[name].schema
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


def test_faults_pass_down_to_children(spark, tmp_path):
    frames = {
        "stadiums": [{"stadium_id": 1, "name": "a"}, {"stadium_id": 2, "name": "x" * 256}],
        "seat_sections": [{"section_id": 10, "stadium_id": 1}, {"section_id": 11, "stadium_id": 2}, {"section_id": 12}],
        "games": [{"game_id": 20, "stadium_id": 1}, {"game_id": 21, "stadium_id": 9}],
        "seats": [{"seat_id": 30, "stadium_id": 1, "section_id": 10}, {"seat_id": 31, "stadium_id": 1, "section_id": 11}],
        "game_seats": [{"game_seat_id": 40, "game_id": 20, "seat_id": 30, "status": "SOLD"},
                       {"game_seat_id": 41, "game_id": 20, "seat_id": 31, "status": "sold"},
                       {"game_seat_id": 42, "game_id": 20, "seat_id": 31},
                       {"game_seat_id": 43, "game_id": 21, "seat_id": 30}, {"game_seat_id": 44}],
        "ticket_orders": [{"order_id": 50}],
        "order_items": [{"order_item_id": 60, "order_id": 50, "menu_id": 1, "quantity": 1, "price": 1}],
    }
    written = load_constrained({n: _frame(spark, n, rows) for n, rows in frames.items()}, str(tmp_path))
    reasons = {r[0]: r["reason"] for df in written.values() for r in df.collect()}
    assert {k: v for k, v in reasons.items() if v} == {
        2: "value", 11: "reference", 21: "reference", 31: "reference", 41: "value", 42: "reference", 43: "reference",
        50: "value", 60: "reference"}


def test_loading_again_leaves_nothing_out(spark, odd, tmp_path):
    frames = {n: table(spark, odd, n) for n in LOAD_ORDER}
    once = load_constrained(frames, f"{tmp_path}/once")
    for name, df in once.items():
        columns = frames[name].columns
        assert Counter(df.select(columns).collect()) == Counter(frames[name].collect())
    loaded = {n: df.filter("outcome = 'loaded'").select(*frames[n].columns) for n, df in once.items()}
    twice = load_constrained(loaded, f"{tmp_path}/twice")
    assert all(df.filter("outcome = 'quarantined'").isEmpty() for df in twice.values())
