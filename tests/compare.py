"""Run a Spark query and its DuckDB reference SQL over the same tables and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "landed_bars", "landed_intraday", "ticks", "fx_rates", "ticker_config",
    "model_health_alerts", "retraining_jobs", "run_log", "trading_sessions", "manual_retrains",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x) if not isinstance(x, (int, float)) else round(float(x), 6)) for x in row)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-6, abs_: float = 1e-6) -> list[str]:
    """Returns a list of differences (empty when the results agree as multisets)."""
    cols = spark_df.columns
    # A decimal rounded from a computed double may sit on a tie at its last place;
    # allow one unit there.
    scale_tol = {}
    for f in spark_df.schema.fields:
        s = getattr(f.dataType, "scale", None)
        if s is not None:
            scale_tol[f.name] = 1.01 * 10 ** (-s)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    missing = [c for c in cols if c not in names]
    if missing:
        return [f"reference lacks columns {missing}"]
    want_rows = res.fetchall()
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in want_rows]
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    got_s, want_s = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    tols = [max(abs_, scale_tol.get(c, 0.0)) for c in cols]
    for g, w in zip(got_s, want_s):
        if not all(_same(x, y, rel, t) for x, y, t in zip(g, w, tols)):
            problems.append(f"row differs:\n  spark {g}\n  ref   {w}")
            if len(problems) > 5:
                break
    return problems
