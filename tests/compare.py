"""Row-set comparison of a Spark result with a DuckDB statement."""

import math
import os

import duckdb

TABLES = ["submissions", "mall_flags", "mall_profile", "goods_sales", "goods_catalog"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_rows(spark_df, data_dir: str, sql: str):
    cols, want = duck_rows(data_dir, sql)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    assert len(got_s) == len(want_s), (len(got_s), len(want_s))
    diffs = [(g, w) for g, w in zip(got_s, want_s) if g != w]
    assert not diffs, diffs[:5]
