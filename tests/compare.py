"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return float(f"{f:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of_duck(con, sql: str, columns: list[str]):
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return [tuple(norm(x) for x in r) for r in rel.fetchall()]


def rows_of_spark(df, columns: list[str]):
    return [tuple(norm(x) for x in r) for r in df.select(*columns).collect()]


def _close(a, b, rel: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _shape(row):
    """The row with floats blanked, for pairing rows that differ only in rounding."""
    if isinstance(row, float):
        return 0.0
    if isinstance(row, tuple):
        return tuple(_shape(x) for x in row)
    return row


def _pair_close(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    by_shape: dict = {}
    for row, n in extra.items():
        by_shape.setdefault(_shape(row), []).extend([row] * n)
    left = Counter()
    for row, n in missing.items():
        pool = by_shape.get(_shape(row), [])
        for _ in range(n):
            hit = next((i for i, cand in enumerate(pool) if _close(row, cand)), None)
            if hit is None:
                left[row] += 1
            else:
                pool.pop(hit)
    rest = Counter()
    for rows in by_shape.values():
        rest.update(rows)
    return left, rest


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None, show: int = 5):
    columns = columns or spark_df.columns
    got = Counter(rows_of_spark(spark_df, columns))
    want = Counter(rows_of_duck(con, sql, columns))
    missing = want - got
    extra = got - want
    if missing and extra:
        missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra;\n"
        f"missing e.g. {list(missing)[:show]}\nextra e.g. {list(extra)[:show]}")
