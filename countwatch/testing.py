"""Helpers for comparing a Spark result with a SQL statement of the same result.

DuckDB runs the statement over views named after the Parquet tables of a folder; both
results are normalised (doubles rounded, NaN as null, arrays as tuples) and compared as
multisets of rows.
"""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

from pyspark.sql import DataFrame

TABLE_NAMES = (
    "insight_events", "weekly_counts", "anomaly_labels", "flag_results", "run_diagnostics",
    "watch_list", "target_kinds", "lineitem", "orders", "customer", "supplier", "events",
    "nation", "region", "part",
)


def duckdb_views(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def sql_rows(con, sql: str):
    return con.execute(sql).fetchall()


def spark_rows(df: DataFrame):
    return [tuple(r) for r in df.collect()]


def compare(df: DataFrame, con, sql: str, places: int = 6) -> tuple[bool, str]:
    got = normalise(spark_rows(df), places)
    want = normalise(sql_rows(con, sql), places)
    if got == want:
        return True, f"{sum(got.values())} rows match"
    extra = got - want
    missing = want - got
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
                   f"only in spark {list(extra.items())[:3]}; only in sql {list(missing.items())[:3]}")
