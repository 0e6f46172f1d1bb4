"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

TABLE_NAMES = (
    "feed_lines",
    "squitters",
    "flight_log",
    "flight_requests",
    "plane_tracker",
    "tracker_requests",
    "fleet_roster",
)


def duckdb_rows(warehouse: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(warehouse, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, (int,)):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(_norm(v, places) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    try:
        import decimal

        if isinstance(value, decimal.Decimal):
            return round(float(value), places) + 0.0
    except ImportError:
        pass
    return value


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def assert_same(spark_df, warehouse: str, sql: str, places: int = 6) -> None:
    """The Spark result equals the SQL result as a multiset of rows."""
    cols, expected = duckdb_rows(warehouse, sql)
    assert spark_df.columns == cols, f"columns {spark_df.columns} != {cols}"
    got = normalise(spark_df.collect(), places)
    want = normalise(expected, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
