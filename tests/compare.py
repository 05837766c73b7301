"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("expense_lines", "expense_corrections", "budget_plan")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) if abs(v) < 1e12 else float(f"{v:.10e}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def normalized(rows, places=6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, data_dir: str, sql: str, places: int = 6):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalized(s_rows, places), normalized(d_rows, places)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:5]
        only_d = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} duckdb rows\nonly spark: {only_s}\nonly duckdb: {only_d}"
        )


def clean_frame(data_dir: str, body: str) -> pd.DataFrame:
    """Run `body` (a SELECT over the clean-ledger CTEs) in DuckDB as pandas."""
    from ledgerlens.operators.reference_sql import clean_ledger_ctes

    cols, rows = duckdb_rows(data_dir, "WITH " + clean_ledger_ctes() + "\n" + body)
    return pd.DataFrame(rows, columns=cols)
