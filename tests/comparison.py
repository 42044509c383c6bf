"""Result comparison for tests: DuckDB over the table folders, and order-insensitive row
equality with a float tolerance."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["raw_panel", "series_payloads", "series_codes", "series_catalogue", "generated_panel",
          "disruption_events", "scenario_params", "scenario_shocks", "orders", "lineitem"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB with every input table of the folder registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "date") and callable(v.date) and type(v).__name__ == "datetime":
        return v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 1e-9) -> None:
    """Order-insensitive equality of a Spark result and an expected pandas frame."""
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = sorted(rows_of(spark_df.toPandas(), columns), key=_key)
    exp = sorted(rows_of(expected, columns), key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for c, a, b in zip(columns, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, g, e)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=float_tol, abs_tol=float_tol), \
                        (c, g, e)
            else:
                if hasattr(a, "__float__") and hasattr(b, "__float__") and not isinstance(a, str):
                    assert float(a) == float(b), (c, g, e)
                else:
                    assert a == b, (c, g, e)
