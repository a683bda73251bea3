"""Helpers shared by the test suites: test-data folders, DuckDB runs and row comparison."""

import math
import os
from collections import Counter

import duckdb

TABLES = ("staff", "landed_files", "staff_lines", "staff_docs", "staff_doc_corrections")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(sql: str, folder: str):
    """Run SQL in DuckDB over views named after the tables of a data folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6) if math.isfinite(v) else v)
    if isinstance(v, dict):
        return ("m", tuple(sorted(v.items())))
    return v


def _row_key(row):
    return tuple((v is None, str(type(v)), _norm(v)) for v in row)


def same_rows(got, expected, ordered=False, rel=1e-9):
    """Compare row lists as multisets (or sequences), allowing float rounding noise."""
    assert len(got) == len(expected), (len(got), len(expected))
    if ordered:
        pairs = zip(got, expected)
    else:
        pairs = zip(sorted(got, key=_row_key), sorted(expected, key=_row_key))
    for g, e in pairs:
        assert len(g) == len(e), (g, e)
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, e)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, e)
            elif isinstance(a, dict) or isinstance(b, dict):
                assert dict(a) == dict(b), (g, e)
            else:
                assert a == b, (g, e)


def as_tuples(df):
    return [tuple(r) for r in df.collect()]


def multiset(rows):
    return Counter(tuple(r) for r in rows)
