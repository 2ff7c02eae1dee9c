"""Order-insensitive comparison of query results."""

from __future__ import annotations

import math

import pandas as pd


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list:
    return sorted((tuple(_cell(x) for x in r) for r in df[columns].itertuples(index=False)), key=repr)


def assert_same(got: pd.DataFrame, want: pd.DataFrame) -> None:
    cols = list(got.columns)
    a, b = rows(got, cols), rows(want, cols)
    missing = [r for r in b if r not in set(a)][:3]
    extra = [r for r in a if r not in set(b)][:3]
    assert a == b, f"{len(a)} vs {len(b)} rows; extra={extra} missing={missing}"
