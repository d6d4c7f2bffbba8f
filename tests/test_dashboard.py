"""Dashboard refresh: the long-form table holds exactly the values of every panel."""

import datetime as dt

from pyspark.sql import functions as F

from turnstile.plans import reports
from turnstile.session import scratch_path


def test_panel_points_long_form(spark):
    t = dt.datetime(2026, 5, 1)
    df = spark.createDataFrame([(t, "db", "red", 2.0, 5.0), (t, None, "green", None, float("nan")), (t, "db", "green", 1.0, None)],
                               "eval_ts timestamp, instance string, band string, cpu double, latency double")
    got = sorted((sorted(r["series"].items()), r["field"], r["value"]) for r in reports.panel_points("p", df).collect())
    # The display band describes the value; both rows of the instance belong to one series.
    assert got == [([("instance", "db")], "cpu", 1.0), ([("instance", "db")], "cpu", 2.0), ([("instance", "db")], "latency", 5.0)]


def test_refresh_holds_every_panel(spark, sf0001):
    root = scratch_path(spark, "dashboard-test")
    names = ("request_rate", "service_scorecard", "queue_health")
    table, listed = reports.refresh_dashboards(spark, sf0001, root, {n: reports.PANELS[n] for n in names})
    stored = {r["panel"]: r["count"] for r in table.groupBy("panel").count().collect()}
    assert set(stored) == set(names)
    for name in names:
        df = reports.PANELS[name](spark, sf0001)
        fields = [c for c, t in df.dtypes if t == "double"]
        assert [f for n, f in listed if n == name] == fields
        held = df.agg(*[F.count(F.when(F.col(c).isNotNull() & ~F.isnan(c), 1)).alias(c) for c in fields]).first()
        assert stored.get(name, 0) == sum(held)
    again = reports.panel_points("service_scorecard", reports.service_scorecard(spark, sf0001))
    mine = table.filter(F.col("panel") == "service_scorecard").select(*again.columns)
    again = again.withColumn("series", F.to_json("series"))
    mine = mine.withColumn("series", F.to_json("series"))
    assert mine.exceptAll(again).count() == 0 and again.exceptAll(mine).count() == 0


def test_refresh_plans_each_panel_alone(spark, sf0001, monkeypatch):
    written, points = [], reports.panel_points
    root = scratch_path(spark, "dashboard-test")

    def seen(name, df):
        written.append(spark.read.parquet(root).select("panel").distinct().count() if written else 0)
        return points(name, df)

    monkeypatch.setattr(reports, "panel_points", seen)
    names = ("live_threads", "heap_usage", "ready_pods")
    table, _ = reports.refresh_dashboards(spark, sf0001, root, {n: reports.PANELS[n] for n in names})
    assert written == [0, 1, 2] and {r["panel"] for r in table.select("panel").distinct().collect()} == set(names)
