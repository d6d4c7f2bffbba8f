"""Tables in buckets: merges leave other buckets alone, and one that stopped is as if it never was."""

import pytest
from pyspark.sql import functions as F

from turnstile.plans import ticketing
from turnstile.session import scratch_path
from turnstile.sources.buckets import BucketedTable

from .test_loads import GAMES, T0


@pytest.fixture
def store(spark):
    schema = spark.createDataFrame([], "id long, kind string, v string").schema
    bucket = F.coalesce("id", F.lit(0)) % 4
    return BucketedTable(spark, scratch_path(spark, "buckets"), schema, ["id", "kind"], bucket)


def rows(spark, *data):
    return spark.createDataFrame(data, "id long, kind string, v string")


def content(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_rows_take_the_place_of_their_key(spark, store):
    assert content(store) == []
    store.merge(rows(spark, (1, "a", "x"), (1, None, "x"), (2, "a", "x"), (None, "a", "x")))
    before = store.folders()
    assert store.merge(rows(spark, (1, None, "y"), (5, "a", "y"))) == {1}
    assert content(store) == sorted([(1, "a", "x"), (1, None, "y"), (2, "a", "x"), (None, "a", "x"), (5, "a", "y")], key=repr)
    assert {b for b, f in store.folders().items() if before[b] != f} == {1}
    assert store.merge(rows(spark)) == set()


def test_a_bucket_can_lose_all_rows(spark, store):
    store.merge(rows(spark, (1, "a", "x"), (2, "a", "x")))
    store.merge(rows(spark, (1, "a", "x")), lambda stored, new: stored.join(new, ["id", "kind"], "left_anti"))
    assert content(store) == [(2, "a", "x")]
    store.merge(rows(spark, (9, "a", "z")))
    assert content(store) == [(2, "a", "x"), (9, "a", "z")]


def test_a_merge_that_stops_changes_nothing(spark, store, monkeypatch):
    store.merge(rows(spark, (1, "a", "x")))
    real = spark.createDataFrame
    with monkeypatch.context() as stopped:
        def stop(data, schema=None, **kw):
            if isinstance(schema, str) and schema.startswith("version"):
                raise KeyboardInterrupt
            return real(data, schema, **kw)
        batch = rows(spark, (1, "a", "y"))
        stopped.setattr(spark, "createDataFrame", stop)
        with pytest.raises(KeyboardInterrupt):
            store.merge(batch)
    assert content(store) == [(1, "a", "x")]
    store.merge(rows(spark, (1, "a", "y")))
    assert content(store) == [(1, "a", "y")]


def test_a_small_batch_of_games_rewrites_its_buckets_only(spark):
    games = spark.createDataFrame([(i, "A", "B", 1, T0, T0, "S", T0) for i in range(200)], GAMES)
    store = ticketing.game_store(spark, scratch_path(spark, "games"), games.schema)
    store.merge(games)
    before = store.folders()
    touched = ticketing.merge_into_games(store, games.filter("game_id = 7").withColumn("status", F.lit("ON_SALE")))
    after = store.folders()
    assert len(touched) == 1 and {b for b in after if after[b] != before[b]} == touched
    assert store.read().count() == 200
    assert [r.game_id for r in store.read().filter("status = 'ON_SALE'").collect()] == [7]
