"""Multiset comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

_TABLES = ["members", "calendar", "sales_history", "payouts", "performance", "family",
           "descendants", "recruits", "group_members", "placement_changes"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the tables of ``base_dir`` registered as views."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in _TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df, base_dir: str, sql: str, limit: int = 5) -> str | None:
    """``None`` when the Spark result equals the reference as a multiset, else a description."""
    cols, ref_rows = duckdb_rows(base_dir, sql)
    spark_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in spark_cols]:
        return f"columns differ: spark {spark_cols} vs reference {cols}"
    got = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in ref_rows)
    if got == want:
        return None
    extra, missing = got - want, want - got
    return (f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"extra {sum(extra.values())} e.g. {list(extra)[:limit]}; "
            f"missing {sum(missing.values())} e.g. {list(missing)[:limit]}")
