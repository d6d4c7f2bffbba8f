"""Cooldown suppression against a brute-force sequential model, on random alert streams
with hot keys, repeated poll times and long quiet gaps."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from turnstile.operators.triage import COOLDOWN_S, suppress_repeats
from turnstile.plans import triage
from turnstile.sources.ledger import read_ledger
from turnstile.sources.outbox import read_outbox


def _model(rows):
    out, last = set(), {}
    for key, poll_id, pos, ts in sorted(rows, key=lambda r: (r[0], r[3], r[1], r[2])):
        if key not in last or (ts - last[key]).total_seconds() >= COOLDOWN_S:
            out.add((key, poll_id, pos))
            last[key] = ts
    return out


def test_suppress_repeats_matches_sequential_model(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2026, 6, 1)
    rows = []
    poll_id = 0
    t = t0
    for _ in range(300):
        # polls every 5 minutes, with an occasional quiet hour or an exact-cooldown step
        t += rnd.choice([dt.timedelta(minutes=5)] * 8 + [dt.timedelta(hours=1), dt.timedelta(seconds=COOLDOWN_S)])
        poll_id += 1
        keys = ["hot"] * rnd.randint(1, 3) + rnd.sample(["a", "b", "c", "d"], rnd.randint(0, 2))
        for pos, key in enumerate(keys):
            rows.append((key, poll_id, pos, t))
    df = spark.createDataFrame(rows, "cache_key string, poll_id long, pos int, poll_ts timestamp")
    got = {(r["cache_key"], r["poll_id"], r["pos"]) for r in suppress_repeats(df).collect()}
    assert got == _model(rows)


def _polls(spark, minutes):
    """Polls at the given minutes after midnight, each with the same firing alert and, in even hours,
    a second one. Alerts made up for the test."""
    rows = []
    for i, minute in enumerate(minutes):
        names = ["DiskFull", "PodDown"] if minute // 60 % 2 == 0 else ["DiskFull"]
        body = json.dumps([{"labels": {"alertname": n, "severity": "critical", "service": "order-service"},
                            "fingerprint": n.lower(), "status": {"state": "active"}} for n in names])
        rows.append((i, "main", dt.datetime(2026, 6, 1) + dt.timedelta(minutes=minute), body))
    return spark.createDataFrame(rows, "poll_id long, cluster string, poll_ts timestamp, body string")


def _times(df):
    return sorted((r["cache_key"], r["poll_ts"]) for r in df.collect())


def test_overlapping_runs_equal_one_run(spark, tmp_path):
    triage._ensure_checkpoint_dir(spark)
    polls = _polls(spark, [0, 5, 20, 40, 50, 55, 65, 80, 115, 300, 310, 331])
    analyses = spark.createDataFrame([], "cache_key string, poll_ts timestamp, analysis string")
    whole = triage.run_triage(polls, analyses, f"{tmp_path}/one/outbox", f"{tmp_path}/one/ledger")
    hourly = triage.hourly_triage(polls, analyses, f"{tmp_path}/hourly")
    assert _times(hourly) == _times(whole.accepted)
    outbox = read_outbox(spark, f"{tmp_path}/hourly/outbox")
    assert outbox.count() == 2 * hourly.count() == outbox.select("cache_key", "poll_ts", "kind").distinct().count()
    ledger = read_ledger(spark, f"{tmp_path}/hourly/ledger")[0]
    assert sorted(ledger.collect()) == sorted(read_ledger(spark, f"{tmp_path}/one/ledger")[0].collect())

    again = triage.run_triage(polls.filter("poll_id >= 9"), analyses, f"{tmp_path}/hourly/outbox", f"{tmp_path}/hourly/ledger")
    assert again.appended == 0 and again.accepted.count() == 0


def test_a_key_that_never_rests_is_folded_by_day(spark):
    rnd = random.Random(9)
    t, rows = dt.datetime(2026, 6, 1), []
    for poll_id in range(3000):  # twelve days or more, polled about every six minutes
        t += dt.timedelta(seconds=rnd.choice([300, 301, 420, 1799]))
        rows.append(("busy", poll_id, 0, t))
    df = spark.createDataFrame([*rows, ("busy", 9999, 0, None)], "cache_key string, poll_id long, pos int, poll_ts timestamp")
    got = {(r["cache_key"], r["poll_id"], r["pos"]) for r in suppress_repeats(df).collect()}
    assert got == _model(rows)


def test_later_calls_add_only_new_incidents(spark, tmp_path, monkeypatch):
    triage._ensure_checkpoint_dir(spark)
    polls = _polls(spark, [0, 5, 20, 40, 50, 55, 65, 80, 115, 300, 310, 331, 365]).withColumn("cluster", F.lit(None).cast("string"))
    analyses = spark.createDataFrame([], "cache_key string, poll_ts timestamp, analysis string")
    whole = _times(triage.run_triage(polls, analyses, f"{tmp_path}/one/outbox", f"{tmp_path}/one/ledger").accepted)
    assert whole
    for upto in (5, 8, 10, 10):
        triage.hourly_triage(polls.filter(F.col("poll_id") < upto), analyses, f"{tmp_path}/runs")
    for step in ("record_incidents", "save_ledger", "read_stored"):  # stopped before each write, or while looking for the next
        with monkeypatch.context() as m:
            m.setattr(triage, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                triage.hourly_triage(polls, analyses, f"{tmp_path}/runs")
    for _ in range(2):
        assert _times(triage.hourly_triage(polls, analyses, f"{tmp_path}/runs")) == whole
    assert read_outbox(spark, f"{tmp_path}/runs/outbox").count() == 2 * len(whole)


def test_triage_without_polls(spark, tmp_path):
    triage._ensure_checkpoint_dir(spark)
    analyses = spark.createDataFrame([], "cache_key string, poll_ts timestamp, analysis string")
    none = _polls(spark, [0]).limit(0)
    run = triage.run_triage(none, analyses, f"{tmp_path}/outbox", f"{tmp_path}/ledger")
    assert run.appended == 0 and read_outbox(spark, run.outbox_path).count() == 0
    assert read_ledger(spark, run.ledger_path)[0].count() == 0
    assert triage.hourly_triage(none, analyses, f"{tmp_path}/hourly").count() == 0
