"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

import datetime
import math
import os

import duckdb

TABLES = ["panel_train", "panel_test", "model_scores", "int_panel"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    return v


def _naive_utc(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-7, abs_=1e-9):
    a, b = _naive_utc(a), _naive_utc(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= abs_ + rel * max(abs(a), abs(b))
    return a == b


def assert_same(df, data_dir: str, sql: str, key: list[str], rel=1e-7, abs_=1e-9):
    """Same rows by `key`, values equal within tolerance."""
    got_rows = [r.asDict() for r in df.collect()]
    cols, rows = duck(data_dir, sql)
    exp_rows = [dict(zip(cols, r)) for r in rows]
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))

    def k(r):
        return tuple((x is None, str(x)) for x in (r[c] for c in key))

    got = {k(r): r for r in got_rows}
    exp = {k(r): r for r in exp_rows}
    assert got.keys() == exp.keys()
    bad = []
    for kk, e in exp.items():
        g = got[kk]
        for c in cols:
            gv, ev = g[c], e[c]
            if isinstance(ev, (int, float)) and not isinstance(ev, bool) and gv is not None and ev is not None:
                gv, ev = float(gv), float(ev)
            if not _close(gv, ev, rel, abs_):
                bad.append((kk, c, gv, ev))
    assert not bad, bad[:10]
