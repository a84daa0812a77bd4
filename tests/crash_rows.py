"""Where the test tables lie, and comparing a Spark result with a DuckDB statement over them."""

import math
import os
from decimal import Decimal

import duckdb

CRASH_TABLES = ("units", "persons", "charges", "damages", "endorsements", "restrictions", "crashes")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in CRASH_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == int(v):
            return int(v)
        return round(v, 6)
    return v


def norm_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, root: str, sql: str):
    expected_cols, expected = duck_rows(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected_cols]
    got = norm_rows(tuple(r) for r in df.collect())
    want = norm_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
