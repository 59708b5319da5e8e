"""Comparison helpers for the tests."""

import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()),
                  key=repr)


def same_rows(got, want):
    """Same multiset of rows over the columns of ``want``."""
    a, b = rows_of(got, want.columns), rows_of(want)
    if a != b:
        extra = [r for r in a if r not in b][:3]
        missing = [r for r in b if r not in a][:3]
        raise AssertionError(f"rows differ: extra={extra} missing={missing} ({len(a)} vs {len(b)})")
    return True
