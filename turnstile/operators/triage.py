"""Alert triage as column expressions over alert tables: noise filtering, deduplication keys,
cooldown, service attribution, priorities, analysis splitting and notification payloads."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import label

# Alert names that never deserve an incident.
NOISE_ALERTS = ["Watchdog", "InfoInhibitor", "KubeSchedulerDown", "KubeControllerManagerDown",
                "KubeHpaMaxedOut", "KubeletTooManyPods", "TargetDown"]
# Failed jobs of the triage analyzer itself are dropped too.
SELF_JOB_ALERT = "KubeJobFailed"
SELF_JOB_PREFIX = "holmes-alert-analyzer"
ACTIONABLE_SEVERITIES = ["warning", "critical"]
COOLDOWN_S = 1800
COOLDOWN_US = COOLDOWN_S * 1_000_000
LEDGER_TTL_S = 7200
DAY_US = 86_400_000_000

# Target-group name fragments and the service they belong to, tested in this order.
TARGET_GROUP_SERVICES = [
    ("auth", "auth-service"),
    ("gameserv", "game-service"),
    ("game", "game-service"),
    ("admin", "admin-service"),
    ("waiting", "waiting-room-service"),
    ("ticketwo", "ticket-worker-service"),
    ("ticket", "ticket-service"),
    ("seatlock", "seat-lock-service"),
    ("seat", "seat-lock-service"),
    ("order", "order-service"),
    ("aichat", "ai-chatbot-service"),
    ("chatbot", "ai-chatbot-service"),
]
# Labels that may name the owning service, in order, and values that name tooling instead.
SERVICE_LABELS = ["service", "app", "deployment", "namespace", "job"]
TOOLING_MARKERS = ["exporter", "yace", "kube-state-metrics", "prometheus"]

# Chat defaults for missing analysis sections, and section length limits.
NO_SUMMARY = "요약 정보 없음"
NO_CAUSE = "확인 필요"
NO_ACTION = "담당자가 추가 확인 필요"
CHAT_SECTION_LIMIT = 900
TICKET_TITLE_LIMIT = 255
TICKET_BODY_LIMIT = 30000
NO_ANALYSIS = "No analysis was returned for this alert."

# Section header markers of analysis texts.
SYMPTOM_MARKERS = ("현상", "1.")
CAUSE_MARKERS = ("원인", "2.")
ACTION_MARKERS = ("조치", "3.")


def actionable(alerts: DataFrame) -> DataFrame:
    """Active warning and critical alerts that are not noise, with ``name`` and ``cache_key``.

    Missing labels are defaulted before any negated test so that SQL NULL logic drops no
    alert that should be kept."""
    name = F.coalesce(F.col("alertname"), F.lit(""))
    labels = F.col("labels")
    job = F.coalesce(F.try_element_at(labels, F.lit("job_name")), F.try_element_at(labels, F.lit("job")),
                     F.lit(""))
    self_job = (name == SELF_JOB_ALERT) & job.startswith(SELF_JOB_PREFIX)
    kept = alerts.filter((F.col("state") == "active")
                         & F.col("severity").isin(ACTIONABLE_SEVERITIES)
                         & ~name.isin(NOISE_ALERTS) & ~self_job)
    return kept.withColumn("name", F.coalesce(F.col("alertname"), F.lit("Unknown"))) \
               .withColumn("cache_key", cache_key(F.col("name"), F.col("fingerprint"), F.col("starts_at")))


def cache_key(name: Column, fingerprint: Column, starts_at: Column) -> Column:
    """``name:fingerprint``, else ``name:startsAt``, else ``name``; empty values count as missing."""
    return (F.when(F.coalesce(fingerprint, F.lit("")) != "", F.concat(name, F.lit(":"), fingerprint))
             .when(F.coalesce(starts_at, F.lit("")) != "", F.concat(name, F.lit(":"), starts_at))
             .otherwise(name))


def first_per_poll(alerts: DataFrame) -> DataFrame:
    """The first (smallest position) alert of each key within each poll."""
    best = F.min_by(F.struct(*[F.col(c) for c in alerts.columns]), F.col("pos"))
    return (alerts.groupBy("poll_id", "cache_key").agg(best.alias("r")).select("r.*"))


def _fold(visits: Column, start: Column) -> Column:
    """The visits accepted after ``start``, itself accepted, in time order."""
    last = lambda done: F.element_at(done, -1)["ts"]
    return F.aggregate(visits, F.array(start), lambda done, v: F.when(
        v["ts"] >= last(done) + COOLDOWN_US, F.concat(done, F.array(v))).otherwise(done))


def suppress_repeats(alerts: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Alerts accepted under the cooldown: per key, in order of poll time, poll id and
    position, an alert is accepted unless an earlier accepted alert of its key lies less than
    the cooldown before it. Suppressed alerts do not extend the cooldown. An alert without a poll
    time is not accepted.

    ``ledger`` holds the last acceptance (``cache_key, last_ts``) of earlier runs. Alerts before the
    end of that cooldown go first, those that an earlier run has seen among them; the rule
    then starts afresh with what is left.

    The rule is sequential, but the days of a key are folded side by side. What a day accepts depends
    only on its first accepted alert, and that is one of few: one within a cooldown of the day's
    begin, or the next one after. So each day is folded once for each of these, only the resulting
    last acceptances are chained from day to day, and each day then knows where it really began."""
    columns = alerts.columns
    if ledger is not None:
        last = ledger.select("cache_key", F.unix_micros("last_ts").alias("_last"))
        alerts = (alerts.join(last, "cache_key", "left")
                        .filter(F.col("_last").isNull() | (F.unix_micros("poll_ts") - F.col("_last") >= COOLDOWN_US))
                        .select(*columns))
    ts = F.unix_micros("poll_ts")
    visit = F.struct(ts.alias("ts"), F.col("poll_id"), F.col("pos"))
    days = (alerts.filter("poll_ts IS NOT NULL").groupBy("cache_key", F.floor(ts / DAY_US).alias("day"))
                  .agg(F.array_sort(F.collect_list(visit)).alias("visits")))
    early = lambda v: v["ts"] < F.col("day") * DAY_US + COOLDOWN_US
    begins = F.concat(F.filter("visits", early), F.slice(F.filter("visits", lambda v: ~early(v)), 1, 1))
    ends = days.select("cache_key", F.struct("day", F.transform(begins, lambda b: F.struct(
        b.alias("begin"), F.aggregate("visits", b["ts"], lambda last, v: F.when(v["ts"] >= last + COOLDOWN_US, v["ts"]).otherwise(last))
        .alias("last"))).alias("choices")).alias("day"))

    def next_day(chain: Column, day: Column) -> Column:
        open_ = F.filter(day["choices"], lambda c: chain["last"].isNull() | (c["begin"]["ts"] >= chain["last"] + COOLDOWN_US))
        taken = F.get(open_, F.lit(0))
        begun = F.struct(day["day"].alias("day"), taken["begin"].alias("begin"))
        return F.when(F.size(open_) == 0, chain).otherwise(F.struct(taken["last"].alias("last"), F.concat(chain["begun"], F.array(begun)).alias("begun")))

    kind = f"struct<ts:bigint,poll_id:{alerts.schema['poll_id'].dataType.simpleString()},pos:{alerts.schema['pos'].dataType.simpleString()}>"
    nothing = F.struct(F.lit(None).cast("bigint").alias("last"), F.array().cast(f"array<struct<day:bigint,begin:{kind}>>").alias("begun"))
    begun = (ends.groupBy("cache_key").agg(F.array_sort(F.collect_list("day")).alias("days"))
                 .select("cache_key", F.explode(F.aggregate("days", nothing, next_day)["begun"]).alias("begun"))
                 .select("cache_key", "begun.day", "begun.begin"))
    accepted = (days.join(begun, ["cache_key", "day"])
                    .select("cache_key", F.explode(_fold(F.col("visits"), F.col("begin"))).alias("visit"))
                    .select("cache_key", "visit.poll_id", "visit.pos"))
    return alerts.join(accepted, ["cache_key", "poll_id", "pos"], "left_semi").select(*columns)


def update_ledger(accepted: DataFrame, now: Column, earlier: DataFrame | None = None,
                  ttl_s: int = LEDGER_TTL_S) -> DataFrame:
    """Each key's last acceptance time, in ``accepted`` or the ``earlier`` ledger, for keys accepted
    less than ``ttl`` before ``now``."""
    times = accepted.select("cache_key", F.col("poll_ts").alias("last_ts"))
    if earlier is not None:
        times = times.unionByName(earlier)
    age = F.unix_micros(now) - F.unix_micros(F.col("last_ts"))
    return (times.groupBy("cache_key").agg(F.max("last_ts").alias("last_ts"))
                 .filter(age < F.lit(ttl_s * 1_000_000)))


def _contains_none(value: Column, markers: list[str]) -> Column:
    low = F.lower(value)
    cond = F.lit(True)
    for m in markers:
        cond = cond & ~low.contains(m)
    return cond


def attribute_service(labels: Column) -> Column:
    """Owning service of an alert from its labels; the first rule that applies wins:
    autoscaler name ``keda-hpa-X-scaler``; target group ``k8s-...`` fragments; the first usable
    service-like label; the namespace (even empty); ``unknown``."""
    hpa = label(labels, "horizontalpodautoscaler")
    from_hpa = F.when(hpa.startswith("keda-hpa-") & hpa.endswith("-scaler"),
                      hpa.substr(F.lit(10), F.greatest(F.length(hpa) - 16, F.lit(0))))
    tg = label(labels, "dimension_TargetGroup")
    head = F.lower(F.substring_index(tg, "/", 1))
    from_tg = None
    for frag, svc in TARGET_GROUP_SERVICES:
        cond = tg.startswith("k8s-") & head.contains(frag)
        from_tg = F.when(cond, F.lit(svc)) if from_tg is None else from_tg.when(cond, F.lit(svc))
    from_labels = None
    for name in SERVICE_LABELS:
        v = label(labels, name)
        cond = (v != "") & _contains_none(v, TOOLING_MARKERS)
        from_labels = F.when(cond, v) if from_labels is None else from_labels.when(cond, v)
    ns = F.when(F.map_contains_key(labels, "namespace"), F.try_element_at(labels, F.lit("namespace")))
    return F.coalesce(from_hpa, from_tg, from_labels, ns, F.lit("unknown"))


def with_service(alerts: DataFrame) -> DataFrame:
    return alerts.withColumn("service", attribute_service(F.col("labels")))


def prioritize(labels: Column) -> dict[str, Column]:
    """Priority, urgency and status marker of an alert."""
    critical = F.coalesce(F.try_element_at(labels, F.lit("severity")) == "critical", F.lit(False))
    resolved = F.coalesce(F.try_element_at(labels, F.lit("status")) == "resolved", F.lit(False))
    return {
        "priority": F.when(critical, "P1").otherwise("P2"),
        "urgency": F.when(critical, "High").otherwise("Medium"),
        "marker": F.when(resolved, "🟢").when(critical, "🔴").otherwise("🟡"),
    }


def sorted_json(labels: Column) -> Column:
    """The label map as a JSON object with sorted keys."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(labels))))


WS = r"[\s\x1c-\x1f\x85]"


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, f"(?U)^{WS}+|{WS}+$", "")


SPLIT_SQL = """
aggregate(
  transform(split(__text__, '\\n'), l -> regexp_replace(l, '(?U)^{ws}+|{ws}+$', '')),
  named_struct('cur', 0, 's1', '', 's2', '', 's3', ''),
  (acc, l) -> case
    when l = '' then acc
    else (case
      when {sym} or {cau} or {act} then (
        case when {sym} then __upd__(1) when {cau} then __upd__(2) else __upd__(3) end)
      when acc.cur = 0 then acc
      else named_struct('cur', acc.cur,
        's1', case when acc.cur = 1 then __app__(acc.s1, l) else acc.s1 end,
        's2', case when acc.cur = 2 then __app__(acc.s2, l) else acc.s2 end,
        's3', case when acc.cur = 3 then __app__(acc.s3, l) else acc.s3 end)
    end)
  end)
"""


def _header(markers: tuple[str, str], line: str = "l") -> str:
    word, num = markers
    return f"(instr(substring({line}, 1, 6), '{word}') > 0 or startswith({line}, '{num}'))"


def _rest(line: str = "l") -> str:
    ws = WS.replace("\\", "\\\\")
    raw = (f"case when instr({line}, '=') > 0 then substring({line}, instr({line}, '=') + 1) "
           f"when instr({line}, ':') > 0 then substring({line}, instr({line}, ':') + 1) else '' end")
    return f"regexp_replace({raw}, '(?U)^{ws}+|{ws}+$', '')"


def _append(acc: str, part: str) -> str:
    return f"(case when {part} = '' then {acc} when {acc} = '' then {part} else concat({acc}, '\\n', {part}) end)"


def split_sections(text_col: str) -> Column:
    """Split the analysis text in column ``text_col`` into ``struct(cur, s1, s2, s3)`` holding
    the symptom, cause and action sections.

    A line is a header when its first six characters hold the section word or it starts with
    the section number (symptom, then cause, then action); a header contributes the text after
    its first ``=``, else after its first ``:``. Other non-empty lines join the current
    section; text before any header is lost; a repeated header appends."""
    ws = WS.replace("\\", "\\\\")
    sql = SPLIT_SQL.replace("{ws}", ws)
    sql = (sql.replace("{sym}", _header(SYMPTOM_MARKERS)).replace("{cau}", _header(CAUSE_MARKERS))
              .replace("{act}", _header(ACTION_MARKERS)))
    rest = _rest()
    for n in (1, 2, 3):
        parts = [_append(f"acc.s{i}", rest) if i == n else f"acc.s{i}" for i in (1, 2, 3)]
        upd = f"named_struct('cur', {n}, 's1', {parts[0]}, 's2', {parts[1]}, 's3', {parts[2]})"
        sql = sql.replace(f"__upd__({n})", upd)
    sql = re.sub(r"__app__\((acc\.s\d), l\)", lambda m: _append(m.group(1), "l"), sql)
    return F.expr(sql.replace("__text__", text_col))


def split_analysis(df: DataFrame, text_col: str = "analysis") -> DataFrame:
    """Adds ``symptom``, ``cause`` and ``action`` parsed from ``text_col``."""
    cleaned = F.replace(F.replace(F.col(text_col), F.lit("<result>"), F.lit("")),
                        F.lit("</result>"), F.lit(""))
    s = split_sections("__analysis_text")
    out = df.withColumn("__analysis_text", cleaned).withColumn("__sec", s)
    return (out.withColumn("symptom", _strip(F.col("__sec.s1")))
               .withColumn("cause", _strip(F.col("__sec.s2")))
               .withColumn("action", _strip(F.col("__sec.s3")))
               .drop("__sec", "__analysis_text"))


def best_analysis(analyses: DataFrame) -> DataFrame:
    """One analysis per (cache_key, poll_ts): the longest text, ties to the smaller text."""
    pick = F.min(F.struct((-F.length("analysis")).alias("neg_len"), F.col("analysis").alias("text")))
    return (analyses.groupBy("cache_key", "poll_ts").agg(pick.alias("best"))
                    .select("cache_key", "poll_ts", F.col("best.text").alias("analysis")))


def ticket_payload(project_key: str, type_id: str = "", type_name: str = "Task",
                   parent_key: str = "") -> dict[str, Column]:
    """Ticket fields from columns ``name, service, analysis, labels`` of accepted alerts."""
    project_key, type_id, type_name, parent_key = (x.strip() for x in
                                                   (project_key, type_id, type_name, parent_key))
    title = F.substring(F.concat(F.lit("["), F.col("service"), F.lit("] "), F.col("name")), 1,
                        TICKET_TITLE_LIMIT)
    body = F.substring(F.concat(F.lit("Analysis:\n"), F.col("analysis_text"),
                                F.lit("\n\nLabels:\n"), sorted_json(F.col("labels"))), 1, TICKET_BODY_LIMIT)
    type_id_col = F.lit(type_id) if type_id else F.lit(None).cast("string")
    return {
        "project_key": F.lit(project_key),
        "title": title,
        "body": body,
        "issue_type_id": type_id_col,
        "issue_type_name": F.lit(None).cast("string") if type_id else F.lit(type_name),
        "parent": F.lit(parent_key) if parent_key else F.lit(None).cast("string"),
    }


def chat_sections(symptom: Column, cause: Column, action: Column, summary: Column) -> dict[str, Column]:
    """Chat sections with defaults, each cut to 900 characters."""
    s = F.when(symptom != "", symptom).when(F.coalesce(summary, F.lit("")) != "", summary).otherwise(NO_SUMMARY)
    c = F.when(cause != "", cause).otherwise(NO_CAUSE)
    a = F.when(action != "", action).otherwise(NO_ACTION)
    return {k: F.substring(v, 1, CHAT_SECTION_LIMIT) for k, v in
            {"symptom": s, "cause": c, "action": a}.items()}
