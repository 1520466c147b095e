"""Comparing a Spark result with a reference result, ignoring row order.

Used by the tests against the reference SQL: both sides become pandas frames
with the same columns, rows are sorted by every column, and numbers are
compared with a relative and absolute tolerance (null equals null, NaN
equals NaN).
"""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(v):
    v = _norm(v)
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        return (1, round(float(v), 6))
    return (2, str(v))


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def same_value(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-7, abs_: float = 1e-9) -> list[str]:
    """Differences between two result frames; an empty list means they agree."""
    problems = []
    gcols = [c.lower() for c in got.columns]
    wcols = [c.lower() for c in want.columns]
    if gcols != wcols:
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    got = got.set_axis(gcols, axis=1)
    want = want.set_axis(wcols, axis=1)
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
        return problems
    g, w = rows_of(got, gcols), rows_of(want, wcols)
    for i, (rg, rw) in enumerate(zip(g, w)):
        for c, a, b in zip(gcols, rg, rw):
            if not same_value(a, b, rel, abs_):
                problems.append(f"row {i} column {c}: {a!r} vs {b!r}")
                if len(problems) > 10:
                    return problems
    return problems
