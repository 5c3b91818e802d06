"""Hand-worked BOM lines and price tables with known results.

The lines are made up for the tests: three Y2 assemblies (C1/A1 with every
line class, C2/A2 in feet with a line of another mode, C3/A3 with a NULL
total) and two Y1 assemblies (C4/A4 complete, C5/A5 without a braiding line).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from bomcost.sources.schemas import ASP, ASPNUM, PRI

D = Decimal
T0 = dt.datetime(2026, 6, 2, 8, 0, 0)

# nbr, id, assy, mode, part, price, qty, cost, overrides
LINES = [
    (1, "C1", "A1", "Y2", "線材", "2.5", "4", "0", {}),
    (2, "C1", "A1", "Y2", "加工", "1.5", "2", "3", {}),
    (3, "C1", "A1", "Y2", "佣金", "0.1", "1", "2", {}),
    (4, "C1", "A1", "Y2", "雜項", "9", "9", "1", {"pri_firstname": "其他"}),
    (5, "C1", "A1", "Y2", "包裝", "0.5", "1", "0", {}),
    (6, "C1", "A1", "Y2", "紙箱才", "10", "3", "0", {}),
    (7, "C1", "A1", "Y2", "不良率", "0.05", "1", "0", {}),
    (8, "C2", "A2", "Y2", "線材", "5", "2", "10", {"pri_um": "Feet"}),
    (9, "C2", "A2", "N", "線材", "1", "1", "1", {"pri_um": "Feet"}),
    (10, "C3", "A3", "Y2", "線材", "2", "2", None, {"pri_clcost": None}),
    (11, "C4", "A4", "Y1", "銅線", "2", "3", "6", {}),
    (12, "C4", "A4", "Y1", "外被", "4", "1", "4", {}),
    (13, "C4", "A4", "Y1", "加工", "1", "1", "1", {}),
    (14, "C4", "A4", "Y1", "編織", "0.5", "2", "1", {}),
    (15, "C4", "A4", "Y1", "不良率", "0.1", "1", "0", {}),
    (16, "C5", "A5", "Y1", "銅線", "2", "1", "2", {}),
    (17, "C5", "A5", "Y1", "加工", "1", "1", "1", {}),
    (18, "C5", "A5", "Y1", "不良率", "0.1", "1", "0.3", {}),
]


def _dec(v):
    return None if v is None else D(str(v))


def line_row(nbr, cid, assy, mode, part, price, qty, cost, overrides=None):
    row = {
        "pri_nbr": nbr,
        "pri_customerid": cid,
        "pri_assy": assy,
        "pri_customer": "K",
        "pri_date": "2026-06-02",
        "pri_length": D("1"),
        "pri_part": part,
        "pri_firstname": "料",
        "pri_um": "M",
        "pri_newcostchk": mode,
        "pri_tbprice": _dec(price),
        "pri_perqty": _dec(qty),
        "pri_cost": _dec(cost),
        "pri_clcost": D("0"),
        "pri_costflag": "N",
        "pri_newdate": T0,
        "pri_confirmdate": T0 + dt.timedelta(days=1),
        "pri_verifydate": T0 + dt.timedelta(days=2),
    }
    for k, v in (overrides or {}).items():
        row[k] = _dec(v) if k in ("pri_length", "pri_clcost", "pri_tbprice", "pri_perqty", "pri_cost") else v
    return row


def lines(spark: SparkSession, rows=None, extra=None) -> DataFrame:
    data = [line_row(*r) for r in (rows or LINES)] + [line_row(*r) for r in (extra or [])]
    return spark.createDataFrame([tuple(d[f.name] for f in PRI.fields) for d in data], PRI)


def asp(spark: SparkSession) -> DataFrame:
    rows = [
        ("C1", "A1", D("20"), "20.000000", "臺幣", "S", "u1"),
        ("C2", "A2", D("3.3528"), "3.352800", "臺幣", "S", "u1"),
        ("C3", "A3", D("7"), "7.000000", "臺幣", "S", "u1"),
        ("C4", "A4", D("5"), "5.000000", "臺幣", "S", "u1"),
    ]
    return spark.createDataFrame(rows, ASP)


def aspnum(spark: SparkSession) -> DataFrame:
    rows = [
        ("C1", "A1", None, None, None),
        ("C3", "A3", D("7"), "7.000000", "臺幣"),
        ("C4", "A4", D("5.7"), "5.700000", "臺幣"),
    ]
    return spark.createDataFrame(rows, ASPNUM)


def by_nbr(df: DataFrame, *cols: str) -> dict:
    return {r["pri_nbr"]: tuple(r[c] for c in cols) for r in df.collect()}
