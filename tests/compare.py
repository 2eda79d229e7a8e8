"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("quote_capture", "terms_capture", "capture_log", "legacy_history", "run_dates", "page_log")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e12 else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(b, float) and isinstance(a, (float, int)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


# Ranked outputs: rows tied on the whole sort key may take their ranks in any order.
RANK_KEYS = {
    "screen_candidates": (("double_low", "code"), False),
    "market_ranking": (("double_low", "code"), False),
    "top_candidates": (("double_low", "code"), False),
    "redemption_watch": (("price", "code"), True),
    "top_watch": (("price", "code"), True),
    "anchor_discount_ranking": (("to_ceiling", "code"), False),
}


def check_ranks(rows: list[tuple], cols: list[str], keys: tuple[str, ...], descending_first: bool,
                group: tuple[str, ...] = ("snapshot_date",)) -> list[str]:
    """Ranks run 1..n per group and never go against the sort key."""
    gi = [cols.index(g) for g in group]
    ri = cols.index("rank")
    ki = [cols.index(k) for k in keys]
    groups: dict = {}
    for r in rows:
        groups.setdefault(tuple(r[i] for i in gi), []).append(r)
    problems = []
    for g, rs in groups.items():
        rs = sorted(rs, key=lambda r: r[ri])
        if [r[ri] for r in rs] != list(range(1, len(rs) + 1)):
            problems.append(f"ranks of {g} are not 1..n")
        for a, b in zip(rs, rs[1:]):
            ka = [a[i] for i in ki]
            kb = [b[i] for i in ki]
            first_a, first_b = ka[0], kb[0]
            if first_a is None or first_b is None:
                if first_a is None and first_b is not None:
                    problems.append(f"null key ranked before a value in {g}")
                continue
            # Keys are rounded for comparison, so equal-looking keys may be
            # ordered by their unrounded values; only a strict inversion fails.
            ok = first_a >= first_b if descending_first else first_a <= first_b
            if not ok:
                problems.append(f"rank order broken in {g}: {a} before {b}")
        if len(problems) > 5:
            break
    return problems


def diff(spark_df, con, sql: str, limit: int = 5, ranked: tuple | None = None,
         drop: tuple[str, ...] = ()) -> list[str]:
    """Differences between the two results as readable lines; empty when they agree.

    With ranked=(keys, descending_first), ranks are checked for shape and
    order on the Spark side and left out of the row comparison, since rows
    tied on the whole key may be numbered either way.
    """
    cols, want = duck_rows(con, sql)
    have = spark_rows(spark_df)
    problems = []
    if ranked is not None:
        problems += check_ranks(have, list(spark_df.columns), *ranked)
        drop = (*drop, "rank")
    if drop:
        keep = [i for i, c in enumerate(cols) if c not in drop]
        want = [tuple(r[i] for i in keep) for r in want]
        keep_s = [i for i, c in enumerate(spark_df.columns) if c not in drop]
        have = [tuple(r[i] for i in keep_s) for r in have]
    if list(spark_df.columns) != cols:  # compared before any column is set aside
        problems.append(f"columns differ: spark={spark_df.columns} duckdb={cols}")
    if len(have) != len(want):
        problems.append(f"row counts differ: spark={len(have)} duckdb={len(want)}")
    have.sort(key=_key)
    want.sort(key=_key)
    for h, w in zip(have, want):
        if not _close(h, w):
            problems.append(f"spark={h}\n   duckdb={w}")
            if len(problems) >= limit:
                break
    return problems
