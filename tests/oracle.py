"""Comparing job results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("zone_lookup", "trips", "cgm_readings", "patients", "food_log", "trip_codes")


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    con.execute("CREATE VIEW zone_lookup_rows AS SELECT * FROM read_parquet("
                f"'{tables_dir}/zone_lookup.parquet', file_row_number = true)")
    return con


def canonical(value):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, decimal.Decimal):
        return canonical(float(value))
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    return value


def rows_of_sql(con, sql: str):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(canonical(v) for v in r) for r in cur.fetchall()]


def rows_of_df(df):
    return df.columns, [tuple(canonical(v) for v in r) for r in df.collect()]


def _coarse(value):
    if isinstance(value, float):
        return float(f"{value:.6g}")
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con, sql: str) -> None:
    """Same column names and the same bag of rows; floats equal up to summation order."""
    got_names, got = rows_of_df(df)
    want_names, want = rows_of_sql(con, sql)
    assert [n.lower() for n in got_names] == [n.lower() for n in want_names]
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    got_c, want_c = Counter(got), Counter(want)
    if got_c == want_c:
        return
    got_s = sorted(got, key=lambda r: repr(_coarse(r)))
    want_s = sorted(want, key=lambda r: repr(_coarse(r)))
    bad = [(g, w) for g, w in zip(got_s, want_s) if not _close(g, w)]
    assert not bad, f"first differences (got, expected): {bad[:5]}"
