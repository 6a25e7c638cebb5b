"""Where the test tables lie, and comparing a Spark result with an oracle result as a multiset of rows."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest


def data_dir(name: str) -> str:
    """The folder of a table set; skips the test where TEST_DATA_DIR is not set."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, name)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v,
                               digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def assert_same(spark_df, oracle: pd.DataFrame, digits: int = 6) -> None:
    """Same columns in the same order and the same rows, floats to ``digits`` places."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(oracle.columns)
    a, b = rows(got, digits), rows(oracle, digits)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[0]}"


def _close(x: tuple, y: tuple) -> bool:
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, (float, int)):
            if not math.isclose(u, v, rel_tol=1e-6, abs_tol=2e-6):
                return False
        elif u != v:
            return False
    return True
