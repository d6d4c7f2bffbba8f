"""Exposition parsing: hand-built lines with odd cases, and an exact round trip of stored
samples through their rendered text."""

import datetime as dt
import json
import math
import os

from pyspark.sql import functions as F

from turnstile.session import scratch_path
from turnstile.sources.exposition import classify_lines, ingest_lines, parse_lines, render_line

SCRAPE = dt.datetime(2026, 5, 1, 12, 0, 0)


def _lines(spark, texts):
    return spark.createDataFrame([(SCRAPE, t) for t in texts], "scrape_ts timestamp, line string")


def test_odd_lines(spark):
    texts = [
        'http_requests_total{service="a",code="200"} 3 1746100800000',
        'up 1',                                             # no labels, no timestamp
        'temp{path="C:\\\\dir",msg="say \\"hi\\"\\nbye"} 2.5 1746100801000',
        'trailing{b="2",a="1",} NaN 1746100802000',
        '# HELP up whether the target answered',
        '   ',
        'bad-name{a="1"} 1',
        'unquoted{a=1} 1',
        'word{a="1"} many',
        '\t spaced { a = "1" , b="" , } \t 5. ',            # blanks around every part
        'up 1 99999999999999999999',                        # time beyond any year
        'up{a="1",a="2"} 1',                                # repeated label
        'up 5d',
        'up 1 2 3',
    ]
    samples, rejects = parse_lines(_lines(spark, texts))
    got = {r["metric"]: r for r in samples.collect()}
    assert set(got) == {"http_requests_total", "up", "temp", "trailing", "spaced"}
    assert got["spaced"]["labels"] == '{"a":"1","b":""}' and got["spaced"]["value"] == 5.0
    assert json.loads(got["http_requests_total"]["labels"]) == {"code": "200", "service": "a"}
    assert got["http_requests_total"]["labels"] == '{"code":"200","service":"a"}'
    assert got["up"]["labels"] == "{}" and got["up"]["ts"] == SCRAPE and got["up"]["value"] == 1.0
    assert json.loads(got["temp"]["labels"]) == {"path": "C:\\dir", "msg": 'say "hi"\nbye'}
    assert math.isnan(got["trailing"]["value"])
    assert got["trailing"]["labels"] == '{"a":"1","b":"2"}'
    reasons = {r["line"]: r["reason"] for r in rejects.collect()}
    assert reasons == {'bad-name{a="1"} 1': "name", 'unquoted{a=1} 1': "labels", 'word{a="1"} many': "value",
                       'up 1 99999999999999999999': "timestamp", 'up{a="1",a="2"} 1': "labels", 'up 5d': "value",
                       'up 1 2 3': "timestamp"}


def test_classify_keeps_every_body_line(spark):
    texts = ['a 1', 'b{x="1"} 2 1000', '# c', '', 'd{', 'e{y="2"} z']
    checked = classify_lines(_lines(spark, texts))
    assert checked.count() == 4
    assert checked.filter(F.col("reason").isNull()).count() == 2


def test_round_trip_of_stored_samples(spark, sf0001):
    stored = spark.read.parquet(os.path.join(sf0001, "samples.parquet"))
    clean = stored.filter(F.col("value").isNotNull())
    lines = clean.select(F.col("ts").alias("scrape_ts"),
                         render_line(F.col("metric"), F.col("labels"), F.col("value"), F.col("ts")).alias("line"))
    root = scratch_path(spark, "expo-round-trip")
    parsed, rejects = ingest_lines(lines, root)
    assert rejects.count() == 0

    def canon(df):
        return df.select("metric", F.from_json("labels", "map<string,string>").alias("m"),
                         F.unix_millis("ts").alias("ms"),
                         F.when(F.isnan("value"), F.lit("nan")).otherwise(F.col("value").cast("string")).alias("v"))

    want = canon(clean).select("metric", F.to_json(F.map_from_entries(F.array_sort(F.map_entries("m")))).alias("m"), "ms", "v")
    got = canon(parsed).select("metric", F.to_json("m").alias("m"), "ms", "v")
    assert want.count() == got.count()
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0
