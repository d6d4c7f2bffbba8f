"""Vector operators on hand-built series: NaN never compares true, matching on labels,
last-value summaries."""

from pyspark.sql import functions as F

from turnstile.operators.series import select_series
from turnstile.operators.vectors import (aggregate, and_on, combine, compare, compare_series, label_replace, merge_summaries, or_else,
                                         scale, summarize)
from turnstile.plans import metrics, reports

from .metric_rows import START, evaluator_of, flat, growing

COLS = "skey string, labels map<string,string>, k long, value double"


def _vec(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_compare_skips_nan(spark):
    v = _vec(spark, [("a", {}, 0, 5.0), ("a", {}, 1, float("nan")), ("a", {}, 2, 1.0)])
    assert [r["k"] for r in compare(v, ">", 2).collect()] == [0]
    assert [r["k"] for r in compare(v, "==", 1).collect()] == [2]
    assert sorted(r["value"] for r in scale(v.filter(F.col("k") != 1), 100).collect()) == [100.0, 500.0]


def test_compare_series_on_labels(spark):
    desired = _vec(spark, [("d1", {"namespace": "x", "deployment": "api", "job": "a"}, 0, 3.0),
                           ("d1", {"namespace": "x", "deployment": "api", "job": "a"}, 1, 3.0),
                           ("d2", {"namespace": "x", "deployment": "web", "job": "a"}, 0, 2.0)])
    avail = _vec(spark, [("v1", {"namespace": "x", "deployment": "api", "job": "b"}, 0, 1.0),
                         ("v1", {"namespace": "x", "deployment": "api", "job": "b"}, 1, 3.0),
                         ("v2", {"namespace": "x", "deployment": "web", "job": "b"}, 0, float("nan"))])
    got = {(r["skey"], r["k"]) for r in compare_series(desired, ">", avail, ["namespace", "deployment"]).collect()}
    assert got == {("d1", 0)}


def test_summarize_last_non_null(spark):
    v = _vec(spark, [("a", {}, 0, 5.0), ("a", {}, 1, 7.0), ("a", {}, 2, None), ("b", {}, 0, float("nan"))])
    got = {r["skey"]: (r["last"], r["peak"]) for r in summarize(v).collect()}
    assert got == {"a": (7.0, 7.0)}


def test_summaries_of_two_ranges_merge(spark):
    rows = [("a", {}, 0, 5.0), ("a", {}, 1, 7.0), ("a", {}, 2, 6.0), ("b", {}, 0, 1.0), ("c", {}, 3, 2.0)]
    v = _vec(spark, rows)
    merged = merge_summaries(summarize(v.filter("k < 2")), summarize(v.filter("k >= 2")), ["skey"])
    assert sorted(merged.collect()) == sorted(summarize(v).select(*merged.columns).collect()) and merged.count() == 3


def test_aggregates_by_label(spark):
    v = _vec(spark, [("a", {"app": "x", "pod": "1"}, 0, 5.0), ("b", {"app": "x"}, 0, 7.0), ("c", {}, 0, 1.0), ("a", {"app": "x"}, 1, 2.0)])
    v = v.withColumn("eval_ts", F.col("k"))
    got = lambda op, by: {(r["eval_ts"], *r["group"].values()): r["value"] for r in aggregate(v, op, by).collect()}
    assert got("sum", ["app"]) == {(0, "x"): 12, (0, ""): 1, (1, "x"): 2}
    assert got("count", []) == {(0,): 3, (1,): 1} and got("min", []) == {(0,): 1, (1,): 2} and got("max", []) == {(0,): 7, (1,): 2}


def test_series_join_on_equal_labels(spark):
    left = _vec(spark, [("a", {"pod": "1"}, 0, 6.0), ("b", {"pod": "2"}, 0, 7.0), ("c", {"pod": "3"}, 0, 1.0)]).withColumn("eval_ts", F.col("k"))
    right = _vec(spark, [("a", {"pod": "1"}, 0, 3.0), ("b", {"pod": "2"}, 0, 0.0), ("c", {"pod": "3"}, 1, 1.0), ("d", {"pod": "1"}, 0, 9.0)]) \
        .withColumn("eval_ts", F.col("k"))
    values = lambda df: {(r["skey"], r["k"]): r["value"] for r in df.collect()}
    assert values(combine(left, right, "/")) == {("a", 0): 2, ("b", 0): None}
    assert values(combine(left, right, "+")) == {("a", 0): 9, ("b", 0): 7}
    assert values(and_on(left, right.filter("skey = 'd'"), ["pod"])) == {("a", 0): 6}
    assert values(or_else(left, right)) == {("a", 0): 6, ("b", 0): 7, ("c", 0): 1, ("c", 1): 1, ("d", 0): 9}


def test_labels_taken_from_another_label(spark):
    v = _vec(spark, [("a", {"pod": "game-service-7d9f8-x2k4p", "service": "old"}, 0, 1.0), ("b", {"pod": "solo"}, 0, 1.0), ("c", {}, 0, 1.0)])
    out = v.select("skey", label_replace(F.col("labels"), "service", "pod", "(.+)-[a-z0-9]+-[a-z0-9]+", "$1").alias("labels"))
    assert {r["skey"]: r["labels"].get("service") for r in out.collect()} == {"a": "game-service", "b": None, "c": None}


def test_series_are_selected_by_their_labels(spark, tmp_path):
    http = "http_server_requests_seconds_count"
    labels = ['{"uri":"/a/seats","status":"200","application":"x"}', '{"uri":"/a/seats","status":"500"}', '{"uri":"/a/seats/1"}',
              '{"application":""}', '{"application":"y"}']
    rows = [(http, text, START, float(i)) for i, text in enumerate(labels)] + [("other", labels[0], START, 9.0)]
    samples = spark.createDataFrame([*rows, rows[0]], "metric string, labels string, ts timestamp, value double")
    found = lambda *matchers: sorted(r["value"] for r in select_series(samples, http, matchers).collect())
    assert found(("uri", "=~", ".*/seats")) == [0, 0, 1] and found(("uri", "=~", ".*/seats"), ("status", "!~", "5..")) == [0, 0]
    assert found(("application", "=", "")) == [1, 2, 3] and found(("application", "!=", "")) == [0, 0, 4]
    samples.write.parquet(f"{tmp_path}/samples.parquet")
    assert sorted(r["application"] for r in metrics.label_values(spark, str(tmp_path)).collect()) == ["x", "y"]


def test_heap_threads_and_waiting_users(spark):
    ev = evaluator_of(spark, flat("jvm_memory_used_bytes", 5, area="heap", id="eden", application="x"), flat("jvm_memory_used_bytes", 6, area="heap", id="old", application="x"),
                      flat("jvm_memory_used_bytes", 9, area="nonheap", application="x"), flat("jvm_memory_max_bytes", 20, area="heap", application="x"),
                      flat("jvm_threads_live_threads", 30, application="x", pod="1"), flat("jvm_threads_live_threads", 12, application="x", pod="2"),
                      flat("waiting_queue_active_users", 40, application="waiting-room-service", pod="1"),
                      flat("waiting_queue_active_users", 70, application="waiting-room-service", pod="2"), growing("other_total", 1))
    rows = lambda job: {tuple(r)[1:] for r in job.view(ev).collect()}
    assert rows(reports.heap_usage) == {("x", 11, 20)} and rows(reports.live_threads) == {("x", 42)}
    assert rows(reports.waiting_users) == {("1", 40, 70), ("2", 70, 70)}
