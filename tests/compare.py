"""Comparing a Spark result with an expected table, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{places}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows_of(frame: pd.DataFrame, columns: list[str], places: int = 9) -> list[tuple]:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    return [tuple(_norm(x, places) for x in r) for r in frame.itertuples(index=False)]


def _key(row):
    # Floats sort on a coarse form so that values equal within the tolerance
    # land in the same place on both sides.
    return tuple(
        (0, "") if x is None else (1, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row
    )


def _same(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    return x == y


def diff(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None, places: int = 9) -> str | None:
    """None when both hold the same multiset of rows (floats within a relative
    ``10**-places``), else a message."""
    cols = columns or list(expected.columns)
    a = sorted(rows_of(actual, cols, 17), key=_key)
    b = sorted(rows_of(expected, cols, 17), key=_key)
    rel = 10.0 ** -places
    if len(a) == len(b) and all(
        len(ra) == len(rb) and all(_same(x, y, rel) for x, y in zip(ra, rb)) for ra, rb in zip(a, b)
    ):
        return None
    a = [tuple(_norm(x, places) if isinstance(x, float) else x for x in r) for r in a]
    b = [tuple(_norm(x, places) if isinstance(x, float) else x for x in r) for r in b]
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return f"{len(a)} vs {len(b)} rows; only actual: {only_a}; only expected: {only_b}"
