"""Load operators on small hand-built batches, checked against a brute-force Python model."""

import datetime as dt

from pyspark.sql import types as T

from turnstile.operators import loads
from turnstile.plans import ticketing

GAMES = ("game_id bigint, home_team_name string, away_team_name string, stadium_id bigint, "
         "game_start_time timestamp_ntz, ticket_open_time timestamp_ntz, status string, "
         "created_at timestamp_ntz")
T0 = dt.datetime(2026, 4, 1, 18, 30)


def test_apply_defaults_keeps_explicit_nulls(spark):
    schema = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("status", T.StringType()),
                           T.StructField("total_price", T.IntegerType())])
    partial = spark.createDataFrame([(3,), (6,)], "order_id bigint")
    complete = spark.createDataFrame([(1, None, None), (2, "PAID", -5)], schema)
    got = (loads.apply_defaults(partial, schema, {"status": "ORDERED", "total_price": 0})
           .unionByName(loads.apply_defaults(complete, schema, {})))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, None, None), (2, "PAID", -5), (3, "ORDERED", 0), (6, "ORDERED", 0)]


def test_merge_games_matches_model(spark):
    target = [(1, "A", "B", 10, T0, T0, "SCHEDULED", T0), (2, "C", "D", 11, T0, T0, "SCHEDULED", T0),
              (3, None, "E", 12, None, None, None, T0)]
    later = T0 + dt.timedelta(days=1)
    batch = [(2, None, "D2", 11, T0, T0, "ON_SALE", later), (4, "F", "G", 13, T0, T0, "ON_SALE", later),
             (3, "H", "E", 12, T0, T0, "ON_SALE", later)]
    got = ticketing.merge_games(spark.createDataFrame(target, GAMES), spark.createDataFrame(batch, GAMES))
    model = {r[0]: r for r in target}
    for r in batch:
        if r[0] in model:
            model[r[0]] = r[:7] + (model[r[0]][7],)     # created_at survives the update
        else:
            model[r[0]] = r
    assert sorted(tuple(r) for r in got.collect()) == sorted(model.values())


def test_merge_rejects_a_batch_with_a_repeated_key(spark):
    t = spark.createDataFrame([(1, "A", "B", 10, T0, T0, "S", T0)], GAMES)
    b = spark.createDataFrame([(5, "A", "B", 10, T0, T0, "S", T0), (5, "X", "B", 10, T0, T0, "S", T0)], GAMES)
    try:
        ticketing.merge_games(t, b).collect()
    except Exception as exc:
        assert "5" in str(exc) or "duplicate" in str(exc).lower()
    else:
        raise AssertionError("a batch holding a key twice must be rejected")


def test_renumber_orders_is_dense_after_high_water_mark(spark):
    cols = "order_id bigint, user_id bigint, created_at timestamp_ntz"
    existing = spark.createDataFrame([(7, 1, T0), (41, 2, T0)], cols)
    new = [(100, 5, T0 + dt.timedelta(seconds=2)), (90, 5, T0 + dt.timedelta(seconds=1)),
           (95, 3, T0 + dt.timedelta(seconds=2)), (96, 3, T0 + dt.timedelta(seconds=2))]
    got = ticketing.renumber_orders(existing, spark.createDataFrame(new, cols))
    order = sorted(new, key=lambda r: (r[2], r[1], r[0]))
    want = [(r[0], 41 + i + 1) for i, r in enumerate(order)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_managed_table_create_append_replace(spark):
    import uuid

    from turnstile.session import scratch_path

    ns = f"t_{uuid.uuid4().hex[:8]}"
    root = scratch_path(spark, ns)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{root}'")
    t = ticketing.ManagedTable(spark, ns, "counts", root)
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    t.ensure(schema)
    t.ensure(schema)                                   # a second create is a no-op
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n bigint, name string")
    t.append(rows)
    t.append(rows)
    assert t.read().count() == 4
    t.replace(rows.select("name", "n"))
    assert sorted(tuple(r) for r in t.read().collect()) == [("a", 1), ("b", 2)]
