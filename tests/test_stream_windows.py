"""Streamed windows over hand-built tables: each closes once with the value of its whole content."""

import datetime as dt

import pytest

from turnstile.plans import streams

from .metric_rows import END, START, flat, growing


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_rollup_of_cloud_readings(spark, tmp_path):
    dims = '{"LoadBalancer":"lb"}'
    readings = [("RequestCount", 0, 3.0), ("RequestCount", 59, 4.0), ("RequestCount", 59, 4.0), ("RequestCount", 60, 5.0),
                ("RequestCount", 70, None), ("TargetResponseTime", 10, 1.0), ("TargetResponseTime", 20, 2.0)]
    rows = [("applicationelb", "seoul", metric, dims, at(s), value, at(s + 5)) for metric, s, value in readings]
    spark.createDataFrame(rows, "service string, region string, metric string, dimensions string, ts timestamp, "
                                "value double, received_at timestamp").write.parquet(f"{tmp_path}/cloud_points.parquet")
    got = sorted((r["name"], r["window_start"], r["value"]) for r in streams.stream_rollup(spark, str(tmp_path)).collect())
    assert got == [("aws_applicationelb_request_count_sum", START, 7.0), ("aws_applicationelb_request_count_sum", at(60), 5.0),
                   ("aws_applicationelb_target_response_time_average", START, 1.5)]


@pytest.fixture(scope="module")
def telemetry(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("telemetry")
    rows = [*flat("aws_wafv2_blocked_requests_sum", 4, dimension_Rule="bots") * 2, *flat("aws_wafv2_allowed_requests_sum", 9),
            *growing("ticket_booking_total", 2, status="confirmed", pod="a"), *growing("ticket_booking_total", 1, status="confirmed", pod="b")]
    spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double").write.parquet(f"{folder}/samples.parquet")
    return str(folder)


def test_sliding_sums_count_repeated_rows_once(spark, telemetry):
    got = {r["eval_ts"]: r["blocked"] for r in streams.stream_waf_blocked(spark, telemetry).filter("rule = 'bots'").collect()}
    assert got[START] == 4 and got[at(180)] == 16 and all(got[at(m * 60)] == 20 for m in range(4, 16))


def test_rates_are_summed_over_series(spark, telemetry):
    got = {r["eval_ts"]: r["rate"] for r in streams.stream_booking_rate(spark, telemetry).filter("status = 'confirmed'").collect()}
    assert max(got) == END and all(got[at(m * 60)] == pytest.approx(3) for m in range(1, 16))
