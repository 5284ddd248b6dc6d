"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb

TABLES = [
    "kdd_lines", "conn_records", "codebook", "detector_scores", "label_corrections",
    "analyst_notes", "trial_runs",
]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6):
    cols, expected = duck_rows(data_dir, sql)
    got = spark_df.select(*cols).collect()
    exp = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    act = sorted((tuple(_norm(v, digits) for v in r) for r in got), key=_key)
    assert len(act) == len(exp), f"row count {len(act)} != {len(exp)}"
    for a, e in zip(act, exp):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= 10 ** (-digits) * 2, (a, e)
            else:
                assert x == y, (a, e)
