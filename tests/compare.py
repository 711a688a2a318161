"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["readings", "waste", "tag_master", "master_updates", "plants", "step_outcomes"]


def duckdb_rows(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q")
    return rel.fetchall()


def _is_float(v) -> bool:
    return isinstance(v, float) or hasattr(v, "to_integral_value")


def _sort_key(row):
    """Order rows by their exact columns, then by floats rounded coarsely."""
    exact = tuple("" if v is None else repr(v) for v in row if not _is_float(v))
    approx = tuple(None if v is None else ("NaN" if float(v) != float(v) else round(float(v), 3))
                   for v in row if _is_float(v))
    return exact, repr(approx)


def _same(a, b) -> bool:
    if _is_float(a) and _is_float(b):
        a, b = float(a), float(b)
        if a != a or b != b:
            return a != a and b != b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str):
    """The Spark rows equal DuckDB's as multisets; floats compare with a
    relative tolerance, since summation order may differ between engines."""
    cols = spark_df.columns
    got = sorted((tuple(r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(r) for r in duckdb_rows(data_dir, sql, cols)), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want)
           if len(g) != len(w) or not all(_same(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
