"""Sales reports over a small set of tables made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from turnstile.plans import sales
from turnstile.session import scratch_path
from turnstile.sources.tables import SPECS, table_path

T0, T1 = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 2)
ROWS = {
    "games": [(g, "h", "a", 1, T0, T0, None, T0) for g in (1, 2)],
    "game_seats": [(1, 1, 7, "AVAILABLE", Decimal(5), T0), (2, 1, 7, "SOLD", Decimal(6), T1), (3, 1, 8, "SOLD", None, T0), (4, 9, 7, "SOLD", Decimal(5), T0)],
    "ticket_orders": [(1, 10, 1, 7, None, 0, T0), (2, 11, 1, 8, "CANCELED", 0, T1), (3, 12, 1, 8, "PAID", 0, T0), (4, 99, 9, 8, "PAID", 0, T0)],
    "order_items": [(1, 1, 1, "tea", 2, 10), (2, 1, 1, None, 1, 5), (3, 2, 1, "tea", 1, 7), (4, 77, 1, "tea", 1, 7)],
    "users": [(10, "a@x.test", "n", "USER", "ACTIVE", T0), (11, " A@X.test ", "n", "ADMIN", "ACTIVE", T0), (13, "b@x.test", "n", "USER", "LOCKED", T0)],
}


@pytest.fixture(scope="module")
def folder(spark):
    root = scratch_path(spark, "sales-test")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SPECS[name].schema).write.parquet(table_path(root, name))
    return root


def test_season_sales(spark, folder):
    got = sorted(tuple(r) for r in sales.season_sales(spark, folder).collect())
    assert got == [(1, 2, 2, Decimal("6.00"), 2, 25), (2, 0, 0, Decimal("0.00"), 0, 0)]


def test_customer_accounts(spark, folder):
    # Order 3 belongs to user 12 and order 4 to user 99, who have no account.
    got = {r.email: tuple(r)[1:] for r in sales.customer_accounts(spark, folder).collect()}
    assert got == {"a@x.test": (10, 2, "USER", "ACTIVE", 2, 32, T1), "b@x.test": (13, 1, "USER", "LOCKED", 0, 0, None),
                   None: (None, 0, None, None, 2, 0, T0)}


def test_roster_is_in_id_order(spark, folder):
    assert [r.user_id for r in sales.account_roster(spark, folder).collect()] == [10, 11, 13]
