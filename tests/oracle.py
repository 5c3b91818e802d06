"""Compare a Spark result with plain SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = [
    "pri", "pri_prev", "asp", "aspnum", "odi", "pri_aspupdate1",
    "links", "price_overrides", "requests", "sessions",
]

LIBRARY = Path(__file__).resolve().parents[1] / "bomcost"


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sql(relative: str) -> str:
    return (LIBRARY / relative).read_text(encoding="utf-8")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    return ("v", v)


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 if not isinstance(v, (float, Decimal)) else (v is None, "n", float(v)) for v in row)


def rows_equal(a, b, rel=1e-12) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y and not (x is None and y is None):
                return False
            continue
        if isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


def compare(spark_rows, duck_rows, ordered: bool = False):
    """Return a list of mismatch descriptions (empty when equal as multisets)."""
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if not rows_equal(x, y):
            problems.append(f"spark {x} != sql {y}")
            if len(problems) > 5:
                break
    return problems
