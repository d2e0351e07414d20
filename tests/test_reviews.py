"""Restated reports, phantom stock, the exclusions review and control totals of exports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockgap.operators.restatement import restated_areas
from stockgap.operators.stock import area_stock
from stockgap.plans import exports, exports_sql, reviews, reviews_sql
from stockgap.sinks.history import issue_versions
from stockgap.sources.exports import control_totals
from stockgap.sources.tables import (
    DEMAND_SCHEMA,
    DESPATCH_SCHEMA,
    EXCLUSIONS_SCHEMA,
    REPORT_LINES_SCHEMA,
    STOCK_SCHEMA,
    table_path,
)
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from tests.conftest import tables
from tests.test_followups import D1, D2, D3, at, write_tables

CASES = [
    (reviews.restated_area_report, reviews_sql.RESTATED_AREA_REPORT_SQL),
    (reviews.phantom_stock_bins, reviews_sql.PHANTOM_STOCK_BINS_SQL),
    (reviews.exclusion_list_review, reviews_sql.EXCLUSION_LIST_REVIEW_SQL),
    (exports.export_control_totals, exports_sql.EXPORT_CONTROL_TOTALS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    assert_matches_sql(job(spark, tables(sf)), tables(sf), sql, job.__name__)


PLACED = "01.10.2026"
# Invented rows. Product A lacks 10 on the first day; 4 of them turn out to be sent, then 3 more are ordered.
DEMAND = [
    (D1, 1, 10, "ZLFA", 10, "A", 10, at(D1, 5)),
    (D1, 2, 10, "ZLFA", 10, "A", 3, at(D3, 5)),
    (D1, 3, 10, "ZLFS", 10, "B", 2, at(D1, 5)),
]
DESPATCH = [
    (D2, 1, 1, 1, "A", -4, at(D1, 23)),
    (D3, 1, 1, 1, "A", -4, at(D1, 23)),                             # reported once more
    (D2, 2, 1, 3, "B", -2, at(D1, 23)),                             # nothing of B is missing after all
]
STOCK = [(D1, "A", "0001", "MS", "100", "7", PLACED, at(D2, 3))]
RESTATED = [
    (D1, D1, "ZLFA", "Mezz", 7, None), (D1, D1, "ZLFA", "NoStock", 3, None), (D1, D1, "ZLFS", "NoStock", 2, None),
    (D1, D2, "ZLFA", "Mezz", 6, -1), (D1, D2, "ZLFA", "NoStock", 0, -3), (D1, D2, "ZLFS", "NoStock", 0, -2),
    (D1, D3, "ZLFA", "Mezz", 7, 1), (D1, D3, "ZLFA", "NoStock", 2, 2),
]


def restated(spark, demand, despatch):
    return restated_areas(spark.createDataFrame(demand, DEMAND_SCHEMA), spark.createDataFrame(despatch, DESPATCH_SCHEMA),
                          spark.createDataFrame([], EXCLUSIONS_SCHEMA), area_stock(spark.createDataFrame(STOCK, STOCK_SCHEMA)))


def test_versions_follow_late_rows(spark):
    assert_same_rows(spark_rows(restated(spark, DEMAND, DESPATCH)), RESTATED)
    assert_same_rows(spark_rows(restated(spark, DEMAND[::-1], DESPATCH[::-1])), RESTATED)


def test_issued_versions_stay(spark, scratch):
    early = restated(spark, [DEMAND[0], DEMAND[2]], [])
    first = issue_versions(early, f"{scratch}/reports")
    assert_same_rows(spark_rows(first), RESTATED[:3])
    # The next run has the late rows; what it says about the first version is not written again.
    changed = restated(spark, DEMAND, DESPATCH).selectExpr(
        "snapshot_day", "known_day", "dlv_type", "area", f"if(known_day = date'{D1}', 99, net) :: decimal(18,3) as net", "change")
    assert_same_rows(spark_rows(issue_versions(changed, f"{scratch}/reports")), RESTATED)


def test_phantom_runs_need_consecutive_days(spark, scratch):
    # Product A is short every day but the third; its bin holds 7, then 5, and 5 again after the gap.
    days = [D1 + dt.timedelta(n) for n in (0, 1, 3, 4)]
    demand = [(d, 1, 10, t, 10, "A", 2, at(d, 5)) for d in days for t in ("ZLFA", "ZLFS")]
    stock = [(d, "A", "0001", "MS", "100", avail, PLACED, at(d, 6)) for d, avail in zip(days, "7555")]
    write_tables(spark, scratch, demand=demand, stock=stock)
    assert_same_rows(spark_rows(reviews.phantom_stock_bins(spark, scratch)), [
        ("A", "MS", "100", "Mezz", days[0], days[1], 2, Decimal(7), Decimal(5), False, False, Decimal(8)),
        ("A", "MS", "100", "Mezz", days[2], days[3], 2, Decimal(5), Decimal(5), True, True, Decimal(8)),
    ])


def test_exclusions_are_reviewed_by_service(spark, scratch):
    demand = [(D1, 1, 10, "ZLFA", 10, "A", 5, at(D1, 5)), (D2, 2, 10, "X", 10, None, 5, at(D2, 5)),   # served, then not
              (D1, 3, 10, "ZLFA", 20, "A", 5, at(D1, 5)),                                              # listed, served late
              (D1, 4, 10, "ZLFA", 30, "A", 5, at(D1, 5)), (D1, 4, 20, "ZLFA", 30, "A", 0, at(D1, 5))]  # never served
    despatch = [(D1, 1, 1, 1, "Z", -1, at(D1, 9)), (D2, 2, 1, 3, "A", -5, at(D1, 23)),
                (D1, 3, 1, 4, "A", 5, at(D1, 9)), (D2, 4, 1, 4, "A", -5, at(D2, 9))]                   # a return; another day
    write_tables(spark, scratch, demand=demand, despatch=despatch)
    spark.createDataFrame([("20", None), ("40", None)], EXCLUSIONS_SCHEMA).write.parquet(table_path(scratch, "store_exclusions"))
    assert_same_rows(spark_rows(reviews.exclusion_list_review(spark, scratch)), [
        (10, False, 2, 1, D1, 1, "keep"), (20, True, 1, 1, D1, 0, "remove"), (30, False, 1, 0, None, 1, "add")])


def test_cut_off_exports_are_caught(spark):
    head = ["", "", "", "\tReference\tMaterial\tQuantity", ""]
    body = ["\t1\tA\t-4", "\t2\tA\t-x", "\t3\tB\t-5"]
    footer = ["\t*\t*\t -9", "\tRecords\t3\t3"]
    order = ["", "", "", "\tDelivery\tDlvTy\tShip-to\tMaterial\tDlv.qty", "", "\t1\tZLFA\t10\tA\t4", "\t2\tZLFA\t10\tA\t5"]
    files = {
        ("whole", "despatch"): head + body + footer, ("short", "despatch"): head + body[1:] + footer,
        ("cut", "despatch"): head + body, ("empty", "despatch"): [""], ("off", "despatch"): head + body[:2] + ["\t4\tB\t-6"] + footer,
        ("whole", "demand"): order + ["\t\t\t\t\t9"], ("cut", "demand"): order, ("off", "demand"): order + ["\t\t\t\t\t8"],
    }
    rows = [(name, feed, at_line, text) for (name, feed), texts in files.items() for at_line, text in enumerate(texts)]
    assert_same_rows(spark_rows(control_totals(spark.createDataFrame(rows, REPORT_LINES_SCHEMA))), [
        ("whole", "despatch", 2, 1, -9, 3, -9, 0, "ok"), ("short", "despatch", 1, 1, -5, 3, -9, -4, "lines_differ"),
        ("cut", "despatch", 1, 0, -4, -5, None, None, "no_totals"), ("empty", "despatch", 0, 0, 0, None, None, None, "no_totals"),
        ("off", "despatch", 2, 1, -10, 3, -9, 1, "units_differ"), ("whole", "demand", 2, 0, 9, None, 9, 0, "ok"),
        ("cut", "demand", 2, 0, 9, None, None, None, "no_totals"), ("off", "demand", 2, 0, 9, None, 8, -1, "units_differ")])
