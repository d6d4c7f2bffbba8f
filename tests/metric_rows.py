"""Hand-built telemetry of a quarter of an hour, for tests that compute values by hand."""

from __future__ import annotations

import datetime as dt
import json

from turnstile.grid import grid_of
from turnstile.operators.panels import Evaluator

START = dt.datetime(2026, 5, 27)
SECONDS = 900
END = START + dt.timedelta(seconds=SECONDS)


def growing(metric: str, per_second: float, **labels: str) -> list[tuple]:
    """A counter scraped every 15 s that grows steadily, so its rate is ``per_second`` throughout."""
    return [(metric, json.dumps(labels), START + dt.timedelta(seconds=s), 10_000.0 + per_second * s)
            for s in range(0, SECONDS + 1, 15)]


def flat(metric: str, value: float, **labels: str) -> list[tuple]:
    """A gauge scraped every minute that never changes."""
    return [(metric, json.dumps(labels), START + dt.timedelta(seconds=s), float(value)) for s in range(0, SECONDS + 1, 60)]


def evaluator_of(spark, *series: list[tuple]) -> Evaluator:
    samples = spark.createDataFrame([row for rows in series for row in rows],
                                    "metric string, labels string, ts timestamp, value double")
    return Evaluator(samples, grid_of(samples))
