"""The incident register over alert polls made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from turnstile.operators.incidents import is_mark
from turnstile.plans import incidents
from turnstile.session import scratch_path
from turnstile.sources.outbox import read_outbox

T0 = dt.datetime(2026, 5, 1, 23, 40)


def at(i):
    return T0 + dt.timedelta(minutes=5 * i)


def poll(i, cluster, *alerts, body=None):
    found = [{"labels": {"alertname": name, "severity": severity}, "fingerprint": "f", "status": {"state": "active"}}
             for name, severity in alerts]
    return i, cluster, at(i), json.dumps(found) if body is None else body


# Poll 2 is unreadable and so doesn't end a run; poll 4 is empty and does.
POLLS = [poll(0, "a", ("X", "warning")), poll(1, "a", ("X", "critical"), ("Y", "warning")), poll(2, "a", body="<html>"),
         poll(3, "a", ("X", "warning")), poll(4, "a"), poll(5, "a", ("X", "warning")), poll(6, "a", ("X", "warning")),
         poll(0, None, ("X", "warning")), poll(6, None, ("X", "warning"))]
WANT = sorted([
    ("a", "X:f", at(0), at(3), at(4), 3, "critical"), ("a", "Y:f", at(1), at(1), at(3), 1, "warning"),
    ("a", "X:f", at(5), at(6), None, 2, "warning"), (None, "X:f", at(0), at(6), None, 2, "warning")], key=repr)


def table(spark, rows):
    return spark.createDataFrame(rows, "poll_id long, cluster string, poll_ts timestamp, body string")


def content(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("ends", [[7], [2, 6, 7]])
def test_calls_add_up_to_one(spark, ends):
    store = scratch_path(spark, "register")
    for start, end in zip([0, *ends], ends):
        got = incidents.update_register(table(spark, [p for p in POLLS if start <= p[0] < end]), store)
    assert content(got) == WANT
    assert content(incidents.update_register(table(spark, POLLS), store)) == WANT
    assert read_outbox(spark, f"{store}/outbox").count() == len(WANT)


def test_a_stopped_call_can_be_repeated(spark, monkeypatch):
    store = scratch_path(spark, "register")
    incidents.update_register(table(spark, POLLS[:2]), store)
    with monkeypatch.context() as stopped:
        stopped.setattr(incidents.BucketedTable, "merge", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            incidents.update_register(table(spark, POLLS[2:7]), store)
    assert incidents.register_at(spark, store).read().filter(~is_mark()).filter(F.col("polls") > 1).count() == 1
    got = incidents.update_register(table(spark, POLLS[2:]), store)
    assert [r for r in content(got) if r[0]] == [r for r in WANT if r[0]]
    assert read_outbox(spark, f"{store}/outbox").count() == len(WANT)
