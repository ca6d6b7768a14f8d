"""Order-free comparison of Spark results with plain-SQL results run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("raw_readings", "topic_messages", "signal_records", "signal_names")


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (bytes, bytearray)):
        return ("b", bytes(v))
    if isinstance(v, list):
        return ("map", tuple(sorted((e["key"], _norm(e["value"])) for e in v))) if v and isinstance(v[0], dict) \
            else ("list", tuple(_norm(x) for x in v))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Rows of a Spark result; timestamps come back as UTC wall-clock values."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        out = df
        for f in df.schema.fields:
            if f.dataType.simpleString() == "timestamp":
                from pyspark.sql import functions as F
                out = out.withColumn(f.name, F.to_timestamp_ntz(F.date_format(F.col(f"`{f.name}`"), "yyyy-MM-dd HH:mm:ss.SSSSSS")))
        rows = [tuple(r) for r in out.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    return df.columns, rows


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == 2 and a[0] == "f" == b[0]:
        if a[1] == "nan" or b[1] == "nan":
            return a[1] == b[1]
        return math.isclose(a[1], b[1], rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_result, sql_result, label: str = "") -> None:
    s_cols, s_rows = spark_result
    d_cols, d_rows = sql_result
    assert s_cols == d_cols, f"{label}: columns differ {s_cols} != {d_cols}"
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if s == d:
        return
    # Fall back to a tolerant, sorted pairing for float noise.
    key = lambda r: tuple(("~", x[0]) if isinstance(x, tuple) and x and x[0] == "f" else (str(type(x)), str(x)) for x in r)
    s_list, d_list = sorted(s.elements(), key=key), sorted(d.elements(), key=key)
    assert len(s_list) == len(d_list), f"{label}: {len(s_list)} rows != {len(d_list)} rows"
    for a, b in zip(s_list, d_list):
        assert all(_close(x, y) for x, y in zip(a, b)), f"{label}: row differs\n spark={a}\n sql  ={b}"
