"""Helpers for checking a query against a SQL statement of the same result on DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from cinerank.schemas import TABLES


def duckdb_connection(tables_dir: str, names: Iterable[str] = (*TABLES, "history_requests")):
    """A DuckDB connection with one view per stored table, named like the table."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=False)
    if isinstance(value, dict):
        return tuple((k, _norm(v, digits)) for k, v in sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def normalize(rows: Iterable[Sequence], digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples of plain values; floats rounded, NaN made comparable."""
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def compare(spark_df, sql: str, con, digits: int = 6) -> tuple[bool, str]:
    """Run ``sql`` on ``con`` and compare its rows with those of ``spark_df``."""
    got = normalize([tuple(r) for r in spark_df.collect()], digits)
    rel = con.sql(sql)
    want = normalize(rel.fetchall(), digits)
    cols_got = list(spark_df.columns)
    cols_want = list(rel.columns)
    if cols_got != cols_want:
        return False, f"columns differ: {cols_got} vs {cols_want}"
    if got == want:
        return True, f"{len(got)} rows equal"
    got_set, want_set = set(got), set(want)
    extra = [r for r in got if r not in want_set][:3]
    missing = [r for r in want if r not in got_set][:3]
    return False, f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}"
