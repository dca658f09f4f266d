"""Compare a Spark result with DuckDB running expected-result SQL over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df) -> list[tuple]:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(field.dataType, T.DateType):
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return [tuple(_norm(v) for v in row) for row in df.select(cols).collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    exprs = []
    for name, dtype in zip(rel.columns, rel.types):
        quoted = f'"{name}"'
        text = str(dtype).upper()
        if text.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({quoted}) AS {quoted}")
        elif text == "DATE":
            exprs.append(f"CAST({quoted} AS VARCHAR) AS {quoted}")
        else:
            exprs.append(quoted)
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return rel.columns, [tuple(_norm(v) for v in row) for row in rows]


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_matches_sql(df, con, sql: str):
    columns, want = duck_rows(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    got = spark_rows(df)
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert g == w, (g, w)
