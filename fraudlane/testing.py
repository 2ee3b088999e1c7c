"""Helpers to compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from .sources.tables import TABLES, table_path


def duckdb_rows(data_dir: str, sql: str, tables=TABLES):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def compare(spark_df, data_dir: str, sql: str, columns=None):
    """Return a list of differences (empty when the results agree as multisets)."""
    cols, expected = duckdb_rows(data_dir, sql)
    columns = columns or spark_df.columns
    got_rows = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    idx = [cols.index(c) for c in columns]
    exp_rows = [tuple(_norm(r[i]) for i in idx) for r in expected]
    got_rows.sort(key=_key)
    exp_rows.sort(key=_key)
    diffs = []
    if len(got_rows) != len(exp_rows):
        diffs.append(f"row count {len(got_rows)} != {len(exp_rows)}")
    for g, e in zip(got_rows, exp_rows):
        if not all(_close(a, b) for a, b in zip(g, e)):
            diffs.append(f"spark {g}\n  sql {e}")
            if len(diffs) > 5:
                break
    return diffs
