"""Hold-time states against a brute-force walk over the grid, with two rules of different
hold times evaluated in one pass and runs broken by single misses."""

import random

from pyspark.sql import functions as F

from turnstile.grid import MINUTE, Grid
from turnstile.operators.vectors import hold_states


def _model(rows, holds):
    out = set()
    by = {}
    for rule, skey, k in rows:
        by.setdefault((rule, skey), set()).add(k)
    for (rule, skey), ks in by.items():
        for k in ks:
            start = k
            while start - 1 in ks:
                start -= 1
            state = "firing" if (k - start) * MINUTE >= holds[rule] else "pending"
            out.add((rule, skey, k, state))
    return out


def test_hold_states_matches_walk(spark):
    rnd = random.Random(3)
    holds = {0: 3 * MINUTE, 1: 0, 2: 10 * MINUTE}
    rows = [(rule, skey, k) for rule in holds for skey in ("a", "b", "c") for k in range(60)
            if rnd.random() < 0.8]
    df = spark.createDataFrame(rows, "rule int, skey string, k long")
    df = df.withColumn("hold", F.create_map(*[F.lit(x) for kv in holds.items() for x in kv])[F.col("rule")])
    got = hold_states(df, Grid(0, 59 * MINUTE), F.col("hold"), keys=("rule", "skey"))
    assert {(r["rule"], r["skey"], r["k"], r["state"]) for r in got.collect()} == _model(rows, holds)


def test_single_hold_time(spark):
    df = spark.createDataFrame([("x", k) for k in (0, 1, 2, 3, 5, 6)], "skey string, k long")
    got = {(r["k"], r["state"]) for r in hold_states(df, Grid(0, 10 * MINUTE), 2 * MINUTE).collect()}
    assert got == {(0, "pending"), (1, "pending"), (2, "firing"), (3, "firing"), (5, "pending"), (6, "pending")}
