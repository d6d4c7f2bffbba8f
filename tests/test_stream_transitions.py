"""Rule transitions from micro-batches: late samples and a replayed batch change nothing."""

import datetime as dt

from pyspark.sql import functions as F

from turnstile.grid import MICROS
from turnstile.operators.series import TASK_SAMPLES
from turnstile.plans.rules import RULES_BY_NAME, all_states
from turnstile.streaming.alerts import TransitionSink, in_order, transitions
from turnstile.streaming.common import HEARTBEAT

from .metric_rows import START, evaluator_of


def test_batches_equal_one_evaluation(spark, tmp_path):
    rules = [RULES_BY_NAME["rds_high_cpu"]]
    busy = [*range(3, 12), *range(20, 24), *range(58, 70)]  # fires, stays pending, fires across the hour
    rows = [("aws_rds_cpuutilization_average", '{"db":"x"}', START + dt.timedelta(minutes=m), 90.0 if m in busy else 10.0)
            for m in range(80)]
    late = rows.pop(30)  # arrives one batch after its neighbours, within the allowed delay
    batches = [rows[:10], rows[10:31], [late, *rows[31:63]], rows[63:]]
    sink = TransitionSink(str(tmp_path), 300 * MICROS, lambda ev: all_states(ev, rules), 300 * MICROS)

    def send(batch_id, batch, beat=False):
        df = spark.createDataFrame(batch, "metric string, labels string, ts timestamp, value double")
        sink(df.withColumn(HEARTBEAT, F.lit(beat)), batch_id)

    for i, batch in enumerate(batches):
        send(i, batch)
    send(3, batches[3])
    send(4, [(None, None, START + dt.timedelta(hours=3), None)], beat=True)
    got = sorted((r["eval_ts"], r["state"]) for r in spark.read.parquet(sink.out).collect())

    ev = evaluator_of(spark, rows, [late])
    whole = transitions(all_states(ev, rules), ev.grid.last_index).withColumn("eval_ts", ev.grid.instant(F.col("k")))
    assert got == sorted((r["eval_ts"], r["state"]) for r in whole.collect())
    assert [s for _, s in got].count("firing") == 2 and len(got) == 7


def test_history_is_written_in_short_stretches_of_time(spark):
    rows = [("up", '{"pod":"%d"}' % (i % 7), START + dt.timedelta(seconds=i * 37 % 600), 1.0) for i in range(600)]
    df = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double").coalesce(1)
    parts = [[r["ts"] for r in part] for part in in_order(df, 6 * TASK_SAMPLES).rdd.glom().collect()]
    assert len(parts) == 6 and sum(map(len, parts)) == 600 and max(map(len, parts)) < 200
    assert all(max(a) <= min(b) for a, b in zip(parts, parts[1:], strict=False))
