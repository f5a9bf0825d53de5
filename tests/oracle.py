"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "usage_messages",
    "usage_archive",
    "user_metadata",
    "published_hourly",
    "published_overages",
    "yearly_series",
]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return v


def normalize(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    # Session time zone is UTC in tests, so naive datetimes are UTC wall times.
    return [tuple(r) for r in df.collect()]


def _micros(df, sql: str):
    # Compare timestamps as epoch microseconds: some event times lie beyond year 9999.
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    ts_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)]
    if not ts_cols:
        return df, sql
    df = df.select(*[F.unix_micros(F.col(c)).alias(c) if c in ts_cols else F.col(c) for c in df.columns])
    replace = ", ".join(f'epoch_us("{c}") AS "{c}"' for c in ts_cols)
    return df, f"SELECT * REPLACE ({replace}) FROM ({sql})"


def assert_same(df, tables_dir: str, sql: str):
    df, sql = _micros(df, sql)
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = normalize(spark_rows(df))
    want = normalize(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
