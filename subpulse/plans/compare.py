"""Compare a Spark result with an independent SQL result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (int, bool)) and not isinstance(v, bool):
        return float(v) if digits else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalised_rows(rows, digits: int = 6) -> Counter:
    """Rows as a multiset of tuples with numbers rounded and NULL-likes unified."""
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff_rows(actual_rows, expected_rows, digits: int = 6, show: int = 5) -> str:
    """Empty string when equal as multisets, else a short description of the difference."""
    a = normalised_rows(actual_rows, digits)
    b = normalised_rows(expected_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    return (
        f"{sum(a.values())} vs {sum(b.values())} rows; only in actual ({len(only_a)}): {only_a[:show]}; "
        f"only in expected ({len(only_b)}): {only_b[:show]}"
    )
