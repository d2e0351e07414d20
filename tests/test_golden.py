"""The hand-worked example: every reconciliation and attribution rule on a few invented rows."""

from __future__ import annotations

import datetime as dt

import pytest

from stockgap.operators.allocation import allocate, allocation_detail
from stockgap.operators.reconcile import reconcile
from stockgap.operators.report import area_summary
from stockgap.operators.stock import area_stock
from stockgap.sources.tables import DEMAND_SCHEMA, DESPATCH_SCHEMA, EXCLUSIONS_SCHEMA, STOCK_SCHEMA
from tests.compare import assert_same_rows, spark_rows

DAY = dt.date(2026, 11, 2)
TS = dt.datetime(2026, 11, 2, 6, 0, tzinfo=dt.timezone.utc)

# Invented rows; each demand line exercises one rule (see the trailing comment).
DEMAND = [
    (1001, "ZLFA", 10, "A", 10),   # fully despatched
    (1002, "ZLFA", 10, "B", 10),   # partly despatched
    (1003, "ZLFA", 11, "B", 9),    # not despatched
    (1004, "ZLFA", 11, "C", 8),    # no stock at all
    (1005, "ZLFA", 12, "D", 5),    # over-despatched: kept, offsets the material
    (1006, "ZLFA", 12, "E", 10),   # two different postings: joined twice
    (1007, "ZLFA", 12, "F", 10),   # two identical postings: credited once
    (1008, "ZLFA", 99, "B", 50),   # excluded store
    (1009, "ZLFS", 10, "B", 7),    # shares stock with ZLFA
    (1010, "OTHR", 10, "B", 3),    # other delivery type
    (1011, "ZLFA", 10, "G", 4),    # meets negative stock
    (1012, "ZLFS", 10, "C", 1),    # no stock at all
    (None, None, None, None, 127),  # totals line
]
DESPATCH = [(1001, "A", -10), (1002, "B", -4), (1005, "D", -7), (1006, "E", -4), (1006, "E", -6),
            (1007, "F", -5), (1007, "F", -5), (2000, "A", -1)]
STOCK = [
    ("B", "W1", "916", "X1", "4", "2020-01-01"),
    ("B", "W1", "201", "CELL 201", "3", "2020-01-01"),   # bin excluded for ZLFA
    ("B", "W1", "MS", "M1", "2", "2020-01-01"),
    ("B", "W1", "MIX", "M2", "3", "2020-01-01"),          # same area as MS
    ("B", "W1", "600", "INBOUND", "2", "2020-01-01"),     # bin excluded for ZLFS
    ("B", "W1", "TIN", "T1", "100", "2020-01-01"),        # excluded type
    ("B", "W1", "ZZZ", "Z1", "100", "2020-01-01"),        # unmapped type
    ("B", "W1", "FP", "P1", "100", None),                 # null date: row dropped
    ("B", "W1", "FM", "F1", "0", "2020-01-01"),           # zero stock
    ("D", "W1", "MS", "M3", "5", "2020-01-01"),
    ("E", "W1", "OPD", "O1", "1,200", "2020-01-01"),      # thousands separator
    ("E", "W1", "PB1", "B1", "7", "2020-01-01"),          # not needed
    ("F", "W1", "916", "X2", "bad", "2020-01-01"),        # junk sums to 0
    ("F", "W1", "999", "N1", "5", "2020-01-01"),          # exact cover
    ("G", "W1", "916", "X3", "6", "2020-01-01"),
    ("G", "W1", "MS", "M4", "-3", "2020-01-01"),          # negative stock
    ("G", "W1", "PB2", "B2", "2", "2020-01-01"),
]

EXPECTED_FAILURES = [("ZLFA", "B", 15), ("ZLFA", "C", 8), ("ZLFA", "D", -2), ("ZLFA", "E", 10),
                     ("ZLFA", "F", 5), ("ZLFA", "G", 4), ("ZLFS", "B", 7), ("ZLFS", "C", 1)]

# dlv_type, kind, material, area, remaining, avail, net
EXPECTED_ALLOCATION = [
    ("ZLFA", "unmatched", "C", "NoStock", 8, None, 8),
    ("ZLFA", "stock", "B", "916", 15, 4, 4),
    ("ZLFA", "stock", "B", "Mezz", 11, 5, 5),
    ("ZLFA", "stock", "B", "Inbound", 6, 2, 2),
    ("ZLFA", "stock", "D", "Mezz", -2, 5, -2),
    ("ZLFA", "stock", "E", "OPD", 10, 1200, 10),
    ("ZLFA", "stock", "E", "PBS", 0, 7, 0),
    ("ZLFA", "stock", "F", "916", 5, 0, 0),
    ("ZLFA", "stock", "F", "999", 5, 5, 5),
    ("ZLFA", "stock", "G", "916", 4, 6, 4),
    ("ZLFA", "stock", "G", "Mezz", 0, -3, -3),
    ("ZLFA", "stock", "G", "PBS", 3, 2, 2),
    ("ZLFA", "residual", "B", "NoStock", 4, None, 4),
    ("ZLFA", "residual", "G", "NoStock", 1, None, 1),
    ("ZLFS", "unmatched", "C", "NoStock", 1, None, 1),
    ("ZLFS", "stock", "B", "916", 7, 4, 4),
    ("ZLFS", "stock", "B", "Open_tote", 3, 3, 3),
    ("ZLFS", "stock", "B", "Mezz", 0, 5, 0),
]

# dlv_type, area, net, label, percent_label
EXPECTED_REPORT = [
    ("ZLFA", "916", 8, "916 : 8", "20.0%"), ("ZLFA", "OPD", 10, "OPD : 10", "25.0%"),
    ("ZLFA", "PBS", 2, "PBS : 2", "5.0%"), ("ZLFA", "Inbound", 2, "Inbound : 2", "5.0%"),
    ("ZLFA", "999", 5, "999 : 5", "12.5%"), ("ZLFA", "NoStock", 13, "NoStock : 13", "32.5%"),
    ("ZLFS", "916", 4, "916 : 4", "50.0%"), ("ZLFS", "Open_tote", 3, "Open_tote : 3", "37.5%"),
    ("ZLFS", "NoStock", 1, "NoStock : 1", "12.5%"),
]


@pytest.fixture()
def feeds(spark):
    demand = spark.createDataFrame(
        [(DAY, dv, 10, t, s, m, q, TS) for dv, t, s, m, q in DEMAND], DEMAND_SCHEMA)
    despatch = spark.createDataFrame(
        [(DAY, 4900 + i, 1, r, m, q, TS) for i, (r, m, q) in enumerate(DESPATCH)], DESPATCH_SCHEMA)
    stock = spark.createDataFrame([(DAY, *row, TS) for row in STOCK], STOCK_SCHEMA)
    exclusions = spark.createDataFrame([("99", None)], EXCLUSIONS_SCHEMA)
    return demand, despatch, stock, exclusions



def test_failures(feeds):
    demand, despatch, _, exclusions = feeds
    got = reconcile(demand, despatch, exclusions).select("dlv_type", "material", "shortfall")
    assert_same_rows(spark_rows(got), EXPECTED_FAILURES, "failures")


def test_allocation_and_detail(feeds):
    demand, despatch, stock, exclusions = feeds
    alloc = allocate(reconcile(demand, despatch, exclusions), area_stock(stock))
    cols = ["dlv_type", "kind", "material", "area", "remaining", "avail", "net"]
    assert_same_rows(spark_rows(alloc.select(*cols)), EXPECTED_ALLOCATION, "allocation")
    match = {r[0]: r[1] for r in alloc.select("kind", "match").distinct().collect()}
    assert match == {"stock": "both", "unmatched": "left_only", "residual": "left_only"}
    detail = [r for r in EXPECTED_ALLOCATION if r[4] != 0]
    assert_same_rows(spark_rows(allocation_detail(alloc).select(*cols)), detail, "detail")


def test_area_report(feeds):
    demand, despatch, stock, exclusions = feeds
    alloc = allocate(reconcile(demand, despatch, exclusions), area_stock(stock))
    report = area_summary(alloc).select("dlv_type", "area", "net", "label", "percent_label")
    assert_same_rows(spark_rows(report), EXPECTED_REPORT, "area report")
    ranks = [r[0] for r in area_summary(alloc).where("dlv_type = 'ZLFA'").orderBy("area_rank")
             .select("area").collect()]
    assert ranks == ["916", "OPD", "PBS", "Inbound", "999", "NoStock"]


def test_missing_exclusions_exclude_nothing(spark, feeds, scratch):
    from stockgap.sources.tables import read_exclusions
    empty = read_exclusions(spark, scratch)
    assert empty.count() == 0
    demand, despatch, _, _ = feeds
    got = {(r[0], r[1]): r[2] for r in reconcile(demand, despatch, empty)
           .select("dlv_type", "material", "shortfall").collect()}
    assert got[("ZLFA", "B")] == 15 + 50
