"""Helpers to compare Spark answers with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "title_basics",
    "title_ratings",
    "name_basics",
    "title_principals",
    "title_crew",
    "title_episode",
    "title_akas",
    "rating_updates",
    "dump_lines",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return norm(v.tolist())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str, *, ordered: bool = False) -> None:
    names, expected = sql_rows(con, sql)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    if ordered:
        assert got == expected
    else:
        diff_got = Counter(got) - Counter(expected)
        diff_exp = Counter(expected) - Counter(got)
        assert not diff_got and not diff_exp, (list(diff_got.items())[:5], list(diff_exp.items())[:5])
