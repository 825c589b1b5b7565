"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "tagledger" / "plans" / "sql"


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(got, expected, limit: int = 5) -> None:
    a, b = bag(got), bag(expected)
    if a != b:
        only_got = list((a - b).elements())[:limit]
        only_exp = list((b - a).elements())[:limit]
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(b.values())} expected;\n"
            f" only in result: {only_got}\n only expected: {only_exp}"
        )
