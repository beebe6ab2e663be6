"""Helpers to compare a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("trip_records", "zone_lookup", "zone_revisions", "origin_files", "origin_bodies", "landed_objects", "ingest_runs")


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        # pandas turns NULL into NaN in numeric columns, so both read as NULL
        if math.isnan(v):
            return None
        return v
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp,)):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v if not isinstance(v, float) else round(v, 6)) for v in row)


def same_multiset(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(sa, sb)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                    return False, f"row {i}: {x} vs {y}"
            elif u != v:
                return False, f"row {i}: {x} vs {y}"
    return True, ""


def compare(spark_df, sql: str, folder: str) -> tuple[bool, str]:
    """Spark DataFrame against DuckDB SQL over the tables in ``folder``."""
    left = spark_df.toPandas()
    right = duckdb_frame(sql, folder)
    cols = list(left.columns)
    missing = [c for c in cols if c not in right.columns]
    if missing:
        return False, f"reference lacks columns {missing}"
    return same_multiset(rows_of(left, cols), rows_of(right, cols))


def latest_landing_of_each_trip(raw):
    """Staged trips where a later landing of a key always wins: what the streams should give."""
    from cabflow.plans import staging

    order = ["landed_at", *staging.DEDUP_ORDER]
    return staging.shape(staging.dedupe(staging.keyed_rows(raw, ("landed_at",)), order))
