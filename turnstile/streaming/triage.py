"""Continuous alert triage: per-key cooldown state kept by the stream, payloads appended to the
outbox at most once."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.shipping import ship_by_value
from ..operators import triage as T
from ..sources.alerts import parse_alerts
from .common import is_data

ship_by_value(__name__)

ACCEPTED_SCHEMA = ("cache_key string, poll_id long, pos int, poll_ts_us long, name string, "
                   "severity string, service string, priority string, labels_json string, summary string")
OUTPUT_COLUMNS = [c.split()[0] for c in ACCEPTED_SCHEMA.split(", ")]
STATE_SCHEMA = "last_us long"
COOLDOWN_US = T.COOLDOWN_S * 1_000_000
TTL_MS = T.LEDGER_TTL_S * 1000


def _cooldown(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold one key's alerts of a micro-batch in poll-time order against its stored last
    acceptance; keep the first alert of the key within each poll."""
    if state.hasTimedOut:
        state.remove()
        return
    pdf = pd.concat(list(batches), ignore_index=True)
    if pdf.empty:
        return
    pdf = pdf.sort_values(["poll_ts_us", "poll_id", "pos"], kind="mergesort")
    pdf = pdf.drop_duplicates(subset=["poll_id"], keep="first")
    last = state.get[0] if state.exists else None
    keep = []
    for ts in pdf["poll_ts_us"].to_numpy():
        ok = last is None or ts - last >= COOLDOWN_US
        keep.append(bool(ok))
        if ok:
            last = int(ts)
    if last is not None:
        state.update((last,))
        state.setTimeoutTimestamp(last // 1000 + TTL_MS)
    out = pdf.loc[keep, OUTPUT_COLUMNS]
    if not out.empty:
        yield out


def triage_stream(polls: DataFrame, delay: str = "600 seconds") -> DataFrame:
    """Accepted alerts of a stream of polls (with heartbeat rows): actionable filter, first
    per poll and the 1800 s cooldown, with per-key state expiring 7200 s after the key's last
    acceptance."""
    live = polls.withWatermark("poll_ts", delay).filter(is_data("poll_ts"))
    act = T.with_service(T.actionable(parse_alerts(live)))
    p = T.prioritize(F.col("labels"))
    slim = act.select("cache_key", "poll_id", "pos", F.unix_micros("poll_ts").alias("poll_ts_us"),
                      "name", "severity", "service", p["priority"].alias("priority"),
                      T.sorted_json(F.col("labels")).alias("labels_json"), "summary", "poll_ts")
    out = slim.groupBy("cache_key").applyInPandasWithState(
        _cooldown, ACCEPTED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    return out.withColumn("poll_ts", F.timestamp_micros("poll_ts_us")).withColumn(
        "labels", F.from_json("labels_json", "map<string,string>"))
