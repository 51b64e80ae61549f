"""Multiset comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math
from collections import Counter

import duckdb

from gustlake.plans import reference_sql

ANGLE_COLUMNS = {"wind_direction", "mean_wind_direction"}


def _norm(value, column):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        if column in ANGLE_COLUMNS:
            value = round(value, 5) % 360
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(value)
    return value


def normalise(rows, columns):
    return Counter(tuple(_norm(v, c) for v, c in zip(r, columns)) for r in rows)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("turbine_raw", "turbine_roster", "landing_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(spark_df, folder, name):
    """Return (missing_in_spark, extra_in_spark) multisets; both empty when equal."""
    cols, expected = duckdb_rows(folder, reference_sql.statements()[name])
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, b = normalise(got, cols), normalise(expected, cols)
    missing, extra = b - a, a - b
    # Equal values can round to neighbouring sixth places.
    for row in list(missing.elements()):
        if match := next((other for other in extra.elements() if _same(row, other)), None):
            missing -= Counter([row])
            extra -= Counter([match])
    return missing, extra


def _same(row, other):
    near = lambda x, y: x == y or isinstance(x, float) and isinstance(y, float) and abs(x - y) < 1.5e-6
    return all(map(near, row, other))
