"""Jobs: alert polls to deduplicated incidents, payloads, outbox and cooldown ledger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import triage as T
from ..session import checkpoint_root, scratch_path
from ..sources.alerts import parse_alerts as decode_alerts
from ..sources.ledger import read_ledger, save_ledger
from ..sources.outbox import read_outbox, write_outbox
from ..sources.stored import read_stored
from .common import table

PROJECT_KEY = "OPS"


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "alert_polls")


def parse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per alert element of every readable poll."""
    return decode_alerts(polls(spark, data_dir))


def _actionable(spark, data_dir) -> DataFrame:
    return T.actionable(parse_alerts(spark, data_dir))


def actionable_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active warning and critical alerts that are not noise, with their key."""
    return _actionable(spark, data_dir).select("poll_id", "pos", "poll_ts", "name", "severity", "cache_key")


def first_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """First actionable alert of each key within each poll."""
    return T.first_per_poll(_actionable(spark, data_dir)).select("poll_id", "pos", "poll_ts", "cache_key")


def accepted_alerts(alerts: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Parsed alerts through the actionable filter, first-per-poll and the cooldown, which goes on
    from the ``ledger`` of earlier runs."""
    return T.suppress_repeats(T.first_per_poll(T.actionable(alerts)), ledger)


def suppress_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts accepted under the 30-minute cooldown."""
    return accepted_alerts(parse_alerts(spark, data_dir)).select("poll_id", "pos", "poll_ts", "cache_key")


def attribute_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owning service of each actionable alert."""
    return T.with_service(_actionable(spark, data_dir)).select("poll_id", "pos", "service")


def analysis_request_columns(accepted: DataFrame) -> DataFrame:
    labels_json = T.sorted_json(F.col("labels"))
    summary = F.coalesce(F.col("summary"), F.lit("N/A"))
    namespace = F.coalesce(F.try_element_at(F.col("labels"), F.lit("namespace")), F.lit("unknown"))
    question = F.concat(
        F.lit("Investigate the alert '"), F.col("name"), F.lit("'. Summary: "), summary,
        F.lit(". Labels: "), labels_json,
        F.lit(". Answer with three sections: 1. symptom, 2. cause, 3. action."))
    return accepted.select("cache_key", "poll_ts", "name", summary.alias("summary"),
                           namespace.alias("namespace"), labels_json.alias("labels_json"),
                           question.alias("question"))


def analysis_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One analysis request body per accepted alert; no analyzer is called."""
    return analysis_request_columns(accepted_alerts(parse_alerts(spark, data_dir)))


def split_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symptom, cause and action sections of every analysis text."""
    a = table(spark, data_dir, "analyses")
    return T.split_analysis(a).select("cache_key", "poll_ts", "symptom", "cause", "action")


def prioritize_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priority, urgency and status marker of every accepted alert."""
    acc = accepted_alerts(parse_alerts(spark, data_dir))
    p = T.prioritize(F.col("labels"))
    return acc.select("cache_key", "poll_ts", p["priority"].alias("priority"), p["urgency"].alias("urgency"),
                      p["marker"].alias("marker"), F.col("poll_ts").alias("detected_at"))


def incidents(accepted: DataFrame, analyses: DataFrame) -> DataFrame:
    """Accepted alerts with service, priorities and their chosen, split analysis."""
    p = T.prioritize(F.col("labels"))
    best = T.split_analysis(T.best_analysis(analyses))
    inc = (T.with_service(accepted)
            .withColumn("priority", p["priority"]).withColumn("urgency", p["urgency"])
            .withColumn("marker", p["marker"])
            .join(best, ["cache_key", "poll_ts"], "left"))
    return inc.withColumn("analysis_text", F.coalesce(F.col("analysis"), F.lit(T.NO_ANALYSIS)))


def ticket_columns(inc: DataFrame, project_key: str = PROJECT_KEY, type_id: str = "",
                   type_name: str = "Task", parent_key: str = "") -> DataFrame:
    t = T.ticket_payload(project_key, type_id, type_name, parent_key)
    return inc.select("cache_key", "poll_ts", *[v.alias(k) for k, v in t.items()])


def chat_columns(inc: DataFrame) -> DataFrame:
    sec = T.chat_sections(F.coalesce(F.col("symptom"), F.lit("")), F.coalesce(F.col("cause"), F.lit("")),
                          F.coalesce(F.col("action"), F.lit("")), F.col("summary"))
    headline = F.concat(F.col("marker"), F.lit(" ["), F.col("priority"), F.lit("] "), F.col("service"),
                        F.lit(": "), F.col("name"))
    return inc.select("cache_key", "poll_ts", headline.alias("headline"), "priority", "urgency", "service",
                      F.col("name").alias("alertname"), sec["symptom"].alias("symptom"),
                      sec["cause"].alias("cause"), sec["action"].alias("action"),
                      F.lit(None).cast("string").alias("ticket_key"))


def _incidents(spark, data_dir) -> DataFrame:
    return incidents(accepted_alerts(parse_alerts(spark, data_dir)), table(spark, data_dir, "analyses"))


def ticket_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One issue-tracker ticket payload per accepted alert."""
    return ticket_columns(_incidents(spark, data_dir))


def chat_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chat message per accepted alert."""
    return chat_columns(_incidents(spark, data_dir))


def outbox_rows(inc: DataFrame) -> DataFrame:
    """Ticket and chat payloads as outbox rows ``cache_key, poll_ts, kind, payload``."""
    t = ticket_columns(inc)
    c = chat_columns(inc)
    tj = t.select("cache_key", "poll_ts", F.lit("ticket").alias("kind"),
                  F.to_json(F.struct(*[F.col(x) for x in t.columns if x not in ("cache_key", "poll_ts")]))
                  .alias("payload"))
    cj = c.select("cache_key", "poll_ts", F.lit("chat").alias("kind"),
                  F.to_json(F.struct(*[F.col(x) for x in c.columns if x not in ("cache_key", "poll_ts")]))
                  .alias("payload"))
    return tj.unionByName(cj)


@dataclass
class TriageRun:
    accepted: DataFrame
    outbox_path: str
    ledger_path: str
    appended: int
    ledger_version: int


def dedupe_polls(p: DataFrame) -> DataFrame:
    """A poll stored twice (same cluster and poll time) counts once, under its lowest id. Polls
    without a cluster are those of one more cluster."""
    first = p.groupBy("cluster", "poll_ts").agg(F.min("poll_id").alias("poll_id")).alias("first")
    same = [F.col(f"poll.{c}").eqNullSafe(F.col(f"first.{c}")) for c in ("cluster", "poll_ts", "poll_id")]
    return p.alias("poll").join(first, same[0] & same[1] & same[2], "left_semi")


def run_triage(p: DataFrame, analyses: DataFrame, outbox_path: str, ledger_path: str, version: int | None = None) -> TriageRun:
    """The whole flow: polls to accepted incidents, starting from the ledger that the run before
    saved, or from that of ``version``; payloads appended to the outbox first, and only then the
    refreshed ledger saved."""
    saved, latest = read_ledger(p.sparkSession, ledger_path, version)
    accepted = accepted_alerts(decode_alerts(dedupe_polls(p)), saved).checkpoint(eager=True)
    inc = incidents(accepted, analyses)
    appended = write_outbox(outbox_rows(inc), outbox_path)
    now_us = p.agg(F.max(F.unix_micros("poll_ts"))).first()[0]
    now = F.timestamp_micros(F.lit(now_us).cast("long"))
    next_version = max(latest, version or 0) + 1
    save_ledger(T.update_ledger(accepted, now, saved), ledger_path, next_version)
    return TriageRun(accepted, outbox_path, ledger_path, appended, next_version)


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def triage_run(spark: SparkSession, data_dir: str) -> TriageRun:
    _ensure_checkpoint_dir(spark)
    return run_triage(polls(spark, data_dir), table(spark, data_dir, "analyses"),
                      scratch_path(spark, "outbox"), scratch_path(spark, "ledger"))


def incident_columns(accepted: DataFrame) -> DataFrame:
    p = T.prioritize(F.col("labels"))
    return T.with_service(accepted).select(
        "cache_key", "poll_ts", F.col("name").alias("alertname"), "severity", "service",
        p["priority"].alias("priority"))


def alert_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated incidents of all polls, after writing their payloads and the ledger."""
    return incident_columns(triage_run(spark, data_dir).accepted)


HOUR_US = 3_600_000_000
OVERLAP_US = 900_000_000
LOG_SCHEMA = "hour long, version long"
RUN_SCHEMA = ("run_start timestamp, cache_key string, poll_ts timestamp, alertname string, severity string, "
              "service string, priority string")


def record_incidents(accepted: DataFrame, path: str) -> None:
    """Append accepted alerts under the clock hour of their poll, without those already recorded."""
    new = incident_columns(accepted).withColumn("run_start", F.date_trunc("hour", "poll_ts"))
    known = read_stored(accepted.sparkSession, path, RUN_SCHEMA).select("cache_key", "poll_ts")
    new.join(known, ["cache_key", "poll_ts"], "left_anti").write.mode("append").parquet(path)


def hourly_triage(p: DataFrame, analyses: DataFrame, store: str) -> DataFrame:
    """Triage of all polls since the last finished run: the clock hours before the latest one in one
    run, if there are any, and the latest hour in a run of its own. Each run also reads the last
    quarter of an hour before its first hour, as a scheduled job does so that it misses no late poll.

    Outbox, incidents, ledger and a log of finished runs are kept below ``store`` and written in this
    order. A later call with newer polls goes on where this one ended and leaves finished hours alone
    but for the latest, which may have got more polls; after a stop between two writes the run is
    repeated from the ledger that it began with, and what it had written is not written again.
    Returns all incidents with the clock hour that accepted them."""
    spark = p.sparkSession
    log = f"{store}/runs"
    hour = F.floor(F.unix_micros("poll_ts") / HOUR_US)
    first, latest = p.agg(F.min(hour), F.max(hour)).first()
    done, version = read_stored(spark, log, LOG_SCHEMA).agg(F.max("hour"), F.max("version")).first()
    first = first if done is None or first is None else max(first, done)
    runs = [] if first is None or first > latest else [(first, latest - 1), (latest, latest)] if first < latest else [(latest, latest)]
    for start, end in runs:
        seen = ((F.col("poll_ts") >= F.timestamp_micros(F.lit(start * HOUR_US - OVERLAP_US)))
                & (F.col("poll_ts") < F.timestamp_micros(F.lit((end + 1) * HOUR_US))))
        run = run_triage(p.filter(seen), analyses.filter(seen), f"{store}/outbox", f"{store}/ledger", version or 0)
        record_incidents(run.accepted, f"{store}/incidents")
        version = run.ledger_version
        spark.createDataFrame([(end, version)], LOG_SCHEMA).write.mode("append").parquet(log)
    return read_stored(spark, f"{store}/incidents", RUN_SCHEMA)


def triage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of hourly, overlapping runs that hand on their ledger and outbox."""
    _ensure_checkpoint_dir(spark)
    return hourly_triage(polls(spark, data_dir), table(spark, data_dir, "analyses"), scratch_path(spark, "triage"))


def cooldown_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cooldown ledger after all polls, written after the outbox."""
    return read_ledger(spark, triage_run(spark, data_dir).ledger_path)[0]


def incident_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox content after appending the payloads of all accepted alerts."""
    run = triage_run(spark, data_dir)
    return read_outbox(spark, run.outbox_path)
