"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") if v else 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def bag(rows, digits=9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, folder: str, sql: str, digits: int = 9) -> int:
    expected = duck(folder).execute(sql).fetchall()
    got = rows_of(spark_df)
    b_got, b_exp = bag(got, digits), bag(expected, digits)
    if b_got != b_exp:
        extra = list((b_got - b_exp).items())[:5]
        missing = list((b_exp - b_got).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"unexpected {extra}; missing {missing}")
    return len(got)
