"""Compare a Spark DataFrame with SQL run by DuckDB over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

TABLES = (
    "raw_sales_wide", "extract_runs", "curated_sales", "legacy_sales_wide", "workbook_files", "state_regions",
)


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _canon(v, kind):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_canon(x, None) for x in v)
    if kind == "date":
        return pd.Timestamp(v).strftime("%Y-%m-%d")
    if kind == "ts":
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer, float, np.floating)):
        return float(v)
    if isinstance(v, (dt.date, pd.Timestamp)):
        return str(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        else:
            out.append((2, repr(v)))
    return out


def canon_rows(pdf: pd.DataFrame, kinds: dict[str, str]) -> list[tuple]:
    cols = list(pdf.columns)
    rows = [tuple(_canon(v, kinds.get(c)) for c, v in zip(cols, r)) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def _close(a, b, rel, abs_):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(df: DataFrame, expected: pd.DataFrame, drop=(), rel=1e-9, abs_=1e-6) -> None:
    kinds = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, DateType):
            kinds[f.name] = "date"
        elif isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            kinds[f.name] = "ts"
    keep = [c for c in df.columns if c not in drop]
    got = df.select(*keep).toPandas()
    exp = expected[[c for c in keep]]
    g, e = canon_rows(got, kinds), canon_rows(exp, kinds)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs sql {len(e)}"
    for i, (a, b) in enumerate(zip(g, e)):
        assert _close(a, b, rel, abs_), f"row {i} differs:\n spark {a}\n sql   {b}"
