"""Comparing two results as multisets of rows."""

import datetime

import numpy as np
import pandas as pd


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date, np.datetime64)):
        return str(pd.Timestamp(v))
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.floating):
        return float(v)
    return v


def sorted_rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= max(1e-6, 1e-9 * abs(float(b)))
    return a == b


def frame_diff(got: pd.DataFrame, expected: pd.DataFrame) -> str:
    """Empty when the frames hold the same multiset of rows; else the first difference."""
    if list(got.columns) != list(expected.columns):
        return f"columns {list(got.columns)} != {list(expected.columns)}"
    if len(got) != len(expected):
        return f"row count {len(got)} != {len(expected)}"
    for i, (g, e) in enumerate(zip(sorted_rows(got), sorted_rows(expected))):
        if not all(_same(x, y) for x, y in zip(g, e)):
            return f"row {i}: {g} != {e}"
    return ""
