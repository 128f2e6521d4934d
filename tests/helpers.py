"""Shared test helpers: normalised row comparison and DuckDB views over test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["epos_daily", "unit_price", "baseline_forecast", "load_audit", "store_hub", "item_hub",
          "tenant_config", "outlet", "product_ref", "survey_visit", "survey_answer",
          "intervention_rule"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.7g}")
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.000001")))
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return norm(v.item())
    if v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_pandas(df: pd.DataFrame, columns) -> Counter:
    out = Counter()
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out[tuple(norm(None if (not isinstance(x, (list, tuple, dict)) and pd.isna(x)) else x)
                  for x in rec)] += 1
    return out


def spark_rows(sdf, columns=None) -> Counter:
    columns = columns or sdf.columns
    out = Counter()
    for r in sdf.select(*columns).collect():
        out[tuple(norm(x) for x in r)] += 1
    return out


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = folder / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def oracle_rows(folder: Path, sql: str, columns) -> Counter:
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    out = Counter()
    for rec in cur.fetchall():
        out[tuple(norm(rec[i]) for i in idx)] += 1
    return out


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only left ({sum((a - b).values())}): {only_a}\nonly right ({sum((b - a).values())}): {only_b}"
