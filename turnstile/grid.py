"""Evaluation grids: the instants at which time-series expressions are evaluated.

A grid is ``start + k * step`` for ``k = 0 .. n - 1``. All arithmetic is on microseconds since
the epoch so that it is exact in Spark and in SQL engines alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000
MINUTE = 60 * MICROS


@dataclass(frozen=True)
class Grid:
    start_us: int
    end_us: int
    step_us: int = MINUTE
    # Number of samples it was made for. Jobs deal out their rows by it, so that no task grows with the table.
    samples: int = field(default=0, compare=False)

    @property
    def count(self) -> int:
        if self.end_us < self.start_us:
            return 0
        return (self.end_us - self.start_us) // self.step_us + 1

    @property
    def last_index(self) -> int:
        return self.count - 1

    def instant(self, k: Column) -> Column:
        """The grid instant with index ``k`` as a timestamp column."""
        return F.timestamp_micros(F.lit(self.start_us) + k.cast("long") * F.lit(self.step_us))

    def bucket(self, ts: Column) -> Column:
        """Index j of the step bucket ``(t_j - step, t_j]`` holding ``ts``."""
        off = F.unix_micros(ts) - F.lit(self.start_us)
        # ceil(off / step) for any sign, on longs
        return F.floor((off + F.lit(self.step_us - 1)) / F.lit(self.step_us)).cast("long")

    def indices(self, spark) -> DataFrame:
        """The grid as a distributed one-column frame ``k``."""
        return spark.range(0, self.count).withColumnRenamed("id", "k")


def grid_of(samples: DataFrame, ts: str = "ts", step_us: int = MINUTE) -> Grid:
    """Grid over a table's span: from the step floor of its earliest ``ts`` to the step floor
    of its latest. Reads one aggregate of three values."""
    row = samples.agg(F.min(F.unix_micros(F.col(ts))).alias("lo"),
                      F.max(F.unix_micros(F.col(ts))).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if row is None or row["lo"] is None:
        return Grid(0, -1, step_us)
    lo = row["lo"] // step_us * step_us
    hi = row["hi"] // step_us * step_us
    return Grid(lo, hi, step_us, row["n"])
