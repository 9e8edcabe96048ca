"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "prospects", "prospects_alt", "vendor_customers", "prospect_customer_map", "campaign_customers",
    "mailing_list", "feature_signups", "subscriptions", "providers", "payments", "export_catalog",
    "trigger_events",
]


def duck(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    return v


def assert_same_rows(spark_df, cols, rows):
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ:\n{got_cols}\n{cols}"
    got = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra;"
        f" e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
