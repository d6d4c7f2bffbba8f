"""Bad input at the sources: unreadable bodies and payloads, unusable samples. All records are made
up for these tests."""

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.columns import plain_number
from turnstile.grid import MICROS, Grid
from turnstile.operators import series
from turnstile.sources import alerts, topics


def test_only_whole_json_arrays_give_alerts(spark):
    alert = '{"labels":{"alertname":"A"},"status":{"state":"active"}}'
    bodies = [f"[{alert}]", f" [{alert},{alert}]\n", f"[{alert}]<html>", f"[{alert}", alert, "<html>", None, "[]"]
    polls = spark.createDataFrame([(i, "c", dt.datetime(2026, 5, 1), b) for i, b in enumerate(bodies)],
                                  "poll_id long, cluster string, poll_ts timestamp, body string")
    assert sorted((r.poll_id, r.pos) for r in alerts.parse_alerts(polls).collect()) == [(0, 0), (1, 0), (1, 1)]
    assert alerts.unreadable_count(polls) == 5


def test_unreadable_payloads_are_null(spark):
    rows = [("t", 0, i, dt.datetime(2026, 5, 1), b"k", v.encode()) for i, v in enumerate(['{"a":1}', "junk", '{"a":', '{"a":"x"}', "{}"])]
    schema = {"t": T.StructType([T.StructField("a", T.LongType())])}
    got = {r.offset: r.event for r in topics.decode(spark.createDataFrame(rows, topics.RECORD_SCHEMA), schema).collect()}
    assert json.loads(got[0]) == {"a": 1} and got[4] == "{}" and [got[i] for i in (1, 2, 3)] == [None] * 3


def test_instant_values_fall_back_to_a_usable_sample_on_request(spark):
    start = dt.datetime(2026, 5, 1)
    rows = [("m", "{}", start, 4.0), ("m", "{}", start + dt.timedelta(seconds=60), float("nan"))]
    parsed = series.parse_samples(spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double"))
    at = int(start.replace(tzinfo=dt.timezone.utc).timestamp()) * MICROS
    grid = Grid(at, at + 60 * MICROS, 60 * MICROS)
    values = lambda skip: sorted(r.value for r in series.instant_values(parsed, grid, skip_unusable=skip).collect())
    assert values(False) == [4.0] and values(True) == [4.0, 4.0]


def test_numbers_read_plainly(spark):
    values = [12345.0, 1200.5, 0.0, 100.0, 0.25, -3.0, 1e12]
    got = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").select("i", plain_number(F.col("v")).alias("t"))
    assert [r.t for r in got.orderBy("i").collect()] == ["12345", "1200.5", "0", "100", "0.25", "-3", "1000000000000"]
