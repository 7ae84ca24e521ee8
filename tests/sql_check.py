"""Run check SQL with DuckDB over the same Parquet tables and compare with Spark results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb


def run_duckdb(sql: str, tables_dir: str, names: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def same_rows(spark_rows: list[tuple], sql_rows: list[tuple], places: int = 9) -> bool:
    """Multiset equality with floats rounded to ``places`` decimals."""
    a = Counter(tuple(_norm(v, places) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, places) for v in r) for r in sql_rows)
    return a == b
