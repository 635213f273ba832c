"""Compare a Spark result with a DuckDB statement of the expected result over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("run_requests", "catalog_pages", "videos", "search_responses", "comment_pages",
          "messages", "scored_comments", "labeled_reviews", "catalog_crawls", "comment_fetches",
          "scoring_runs", "run_comments")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    columns = spark_df.columns
    got = rows_of(spark_df.toPandas(), columns)
    want_pdf = con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)
    missing = [c for c in columns if c not in want_pdf.columns]
    if missing:
        return False, f"expected result lacks columns {missing}"
    want = rows_of(want_pdf, columns)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    extra = list((got - want).items())[:3]
    lack = list((want - got).items())[:3]
    return False, (f"spark {sum(got.values())} rows, expected {sum(want.values())}; "
                   f"only in spark {extra}; only in expected {lack}")
