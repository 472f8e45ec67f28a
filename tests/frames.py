"""Helpers to compare a Spark result with an expected pandas frame."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

INPUT_TABLES = ("quote_files", "quote_lines", "instruments", "train_configs",
                "training_runs", "epoch_log", "forecasts", "checkpoints")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over views named after the input tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if hasattr(v, "date") and type(v).__name__ == "datetime" and v.hour == 0 and v.minute == 0:
        return v.date()
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns, same keys, and values equal within tolerance (NULL equals NULL)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(keys).reset_index(drop=True)
    e = expected.sort_values(keys).reset_index(drop=True)
    for col in actual.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), e[col].tolist())):
            x, y = _norm(x), _norm(y)
            if isinstance(x, (list, tuple, np.ndarray)) or isinstance(y, (list, tuple, np.ndarray)):
                _close_nested(x, y, rel, abs_tol, (col, i, a.loc[i, keys].tolist()))
            elif x is None or y is None:
                assert x is None and y is None, (col, i, a.loc[i, keys].tolist(), x, y)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), \
                    (col, i, a.loc[i, keys].tolist(), x, y)
            else:
                assert x == y, (col, i, a.loc[i, keys].tolist(), x, y)


def _close_nested(x, y, rel, abs_tol, where) -> None:
    if isinstance(x, (list, tuple, np.ndarray)) and isinstance(y, (list, tuple, np.ndarray)):
        assert len(x) == len(y), (where, len(x), len(y))
        for u, v in zip(x, y):
            _close_nested(u, v, rel, abs_tol, where)
        return
    x, y = _norm(x), _norm(y)
    if x is None or y is None:
        assert x is None and y is None, (where, x, y)
    else:
        assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (where, x, y)
