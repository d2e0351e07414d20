"""Jobs on a few invented rows, with every expected row worked out by hand."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from statistics import fmean, pstdev

import pytest

from stockgap.plans import attribution, exports, lines, quality, trends
from stockgap.sources.exports import DESPATCH_LAYOUT, PANDAS_NULL_WORDS, parse_export
from stockgap.sources.tables import EXCLUSIONS_SCHEMA, REPORT_LINES_SCHEMA, table_path
from tests.compare import assert_same_rows, spark_rows
from tests.test_followups import D1, D2, D3, at, write_tables

DEMAND = [
    (D1, 1, 10, "ZLFA", 10, "A", 10, at(D1, 5)),                    # sent in full
    (D1, 1, 20, "ZLFA", 10, "B", 5, at(D1, 5)),                     # two units too many
    (D1, 2, 10, " ZLFA", 20, " A", 8, at(D1, 5)),                   # sent late in the evening, reported next day
    (D1, 2, 10, " ZLFA", 20, " A", 8, at(D1, 5)),                   # the same line exported twice
    (D1, 3, 10, "ZLFS", 10, "A", 5, at(D3, 5)),                     # four units short, exported two days late
    (D1, 4, 10, "zlfa", 20, "A", 6, at(D1, 5)),                     # a type of its own
    (D1, 5, 10, "ZLFA", 99, "A", 50, at(D1, 5)),                    # excluded store
    (D1, None, None, None, None, None, 91, at(D1, 5)),              # totals line
    (D1, 6, 10, "ZLFA", 20, None, 3, at(D1, 5)),                    # no material
    (D2, 7, 10, "ZLFA", 10, "A", 2, at(D2, 5)),                     # not sent
]
DESPATCH = [
    (D1, 1, 1, 1, "A", -10, at(D1, 9)),
    (D1, 2, 1, 1, " B", -7, at(D1, 9)),
    (D1, 3, 1, 3, "A", -1, at(D1, 9)),
    (D1, 4, 1, 3, "A", -1, at(D1, 10)),                             # the same posting under another document
    (D1, 4, 1, 3, "A", -1, at(D1, 10)),                             # exact repeat
    (D1, 5, 1, 1, "C", -1, at(D1, 9)),                              # delivery known, material not
    (D1, 6, 1, 777, "A", -2, at(D1, 9)),                            # delivery unknown
    (D2, 7, 1, 2, "A", -8, at(D1, 23)),                             # reported a day late
    (D1, 8, 1, 2, "A", None, at(D1, 9)),                            # no quantity
]
PLACED = "01.10.2026"
STOCK = [
    (D1, "A", "0001", "916", "1", "3", PLACED, at(D2, 3)),          # bin that ZLFA ignores
    (D1, "A", "0001", "MS", "100", "5", PLACED, at(D2, 3)),
    (D1, " A", "0001", "MS", "101", "-2", PLACED, at(D2, 3)),
    (D1, "A", "0001", "PB1", "INBOUND", "4", PLACED, at(D2, 3)),    # bin that ZLFS ignores
    (D1, "A", "0001", "TIN", "9x", "7", PLACED, at(D2, 3)),         # excluded type
    (D1, "A", "0001", "ms", "102", "6", PLACED, at(D2, 3)),         # not in the area map
    (D1, "A", "0001", "MS", "103", "4-", PLACED, at(D2, 3)),        # no number
    (D1, "A", "0001", "MS", "104", "0", PLACED, at(D2, 3)),
    (D1, "B", None, "MS", "105", "9", PLACED, at(D2, 3)),           # incomplete
    (D1, "9783161484100", None, "MS", "106", "1", PLACED, at(D2, 3)),
    (D1, "9783161484101", None, "MS", "107", "1", PLACED, at(D2, 3)),
    (D1, "0012345678", None, "MS", "108", "1", PLACED, at(D2, 3)),
    (D1, "155404295X", None, "MS", "109", "1", PLACED, at(D2, 3)),
    (D2, "A", "0001", "MS", "100", "9", PLACED, at(D3, 3)),
]
EXCLUSIONS = [" 99", "99", None, "  ", "store", "12a", "55"]

JOINED = [
    (D1, 1, "ZLFA", 10, "A", 10, -10, 0, "both", "fulfilled"),
    (D1, 1, "ZLFA", 10, "B", 5, -7, -2, "both", "over"),
    (D1, 2, "ZLFA", 20, "A", 8, None, 8, "left_only", "short"),
    (D1, 2, "ZLFA", 20, "A", 8, None, 8, "left_only", "short"),
    (D1, 3, "ZLFS", 10, "A", 5, -1, 4, "both", "short"),
    (D1, 4, "zlfa", 20, "A", 6, None, 6, "left_only", "short"),
    (D2, 7, "ZLFA", 10, "A", 2, None, 2, "left_only", "short"),
]

# Each job with the columns compared (all when empty) and its rows.
EXPECTED = [
    (lines.line_reconciliation_full, "", JOINED),
    (lines.failures_all_types, "", [(D1, "ZLFA", "A", 16), (D1, "ZLFA", "B", -2), (D1, "ZLFS", "A", 4), (D1, "zlfa", "A", 6),
                                    (D2, "ZLFA", "A", 2)]),
    (lines.over_despatch_lines, "", [(D1, 1, "ZLFA", 10, "B", 5, -7, -2, 2)]),
    (lines.orphan_despatches, "", [(D1, 1, "C", -1, 1, "unknown_material"), (D1, 777, "A", -2, 1, "unknown_delivery"),
                                   (D2, 2, "A", -8, 1, "unknown_delivery")]),
    (lines.despatch_match_rate, "", [(D1, "ZLFA", 4, 2, 0.5), (D1, "ZLFS", 1, 1, 1.0), (D2, "ZLFA", 1, 0, 0.0)]),
    (lines.daily_fill_rate, "", [(D1, "ZLFA", 4, 31, 14, 1, 1 - 14 / 31), (D1, "ZLFS", 1, 5, 4, 1, 1 - 4 / 5),
                                 (D2, "ZLFA", 1, 2, 2, 1, 0.0)]),
    (lines.store_failure_rates, "", [(D1, 10, 3, 2, 4, 2, 2 / 3), (D1, 20, 2, 2, 16, 0, 1.0), (D2, 10, 1, 1, 2, 0, 1.0)]),
    (lines.top_short_stores, "", [(D1, 1, 20, 16, 2, 2), (D1, 2, 10, 4, 2, 3), (D2, 1, 10, 2, 1, 1)]),
    (lines.shortfall_after_late_postings, "snapshot_day dlv_type material late_units adjusted_shortfall",
     [(D1, "ZLFA", "A", 8, 8), (D1, "ZLFA", "B", 0, -2), (D1, "ZLFS", "A", 0, 4), (D2, "ZLFA", "A", 0, 2)]),
    (quality.repeated_demand_lines, "", [(D1, 2, 10, " ZLFA", 20, " A", 8, at(D1, 5), 2, 8)]),
    (quality.late_postings, "", [(7, 1, D2, 2, "A", -8, at(D1, 23), 1)]),
    (quality.late_demand_lines, "", [(D1, 1, 5, 2)]),
    (quality.excluded_store_demand, "", [(D1, 99, 1, 50, 1)]),
    (quality.delivery_type_mix, "", [(D1, "ZLFA", 6, 84, 4, True), (D1, "ZLFS", 1, 5, 1, True), (D1, "zlfa", 1, 6, 1, False),
                                     (D2, "ZLFA", 1, 2, 1, True)]),
    (quality.collapsed_duplicate_postings, "", [(D1, 3, "A", -1, 2, 3, 1)]),
    (quality.exclusion_list_audit, "", [(" 99", "valid", 99, 2, 1), ("99", "valid", 99, 2, 1), (None, "blank", None, None, None),
                                        ("  ", "blank", None, None, None), ("store", "invalid", None, None, None),
                                        ("12a", "invalid", None, None, None), ("55", "valid", 55, 1, 0)]),
    (quality.negative_stock_bins, "", [(D1, "A", "MS", "101", "Mezz", -2)]),
    (quality.unparsable_stock_quantities, "", [(D1, "A", "MS", "103", "4-", 1)]),
    (quality.unmapped_storage_types, "", [(D1, "ms", 1, 6, 1)]),
    (quality.bin_exclusion_impact, "", [(D1, "ZLFA", "916", 1, 3), (D1, "ZLFS", "PBS", 1, 4)]),
    (quality.material_code_audit, "", [
        ("A", "other", 5, 7, 8), ("B", "other", 1, 0, 1), (" A", "leading_space", 2, 0, 1), (" B", "leading_space", 0, 1, 0),
        ("C", "other", 0, 1, 0), ("9783161484100", "isbn13", 0, 0, 1), ("9783161484101", "isbn13_bad_check", 0, 0, 1),
        ("0012345678", "digits", 0, 0, 1), ("155404295X", "check_x", 0, 0, 1)]),
    (quality.stock_day_over_day, "", [(D1, "A", "916", 3, None, None), (D1, "A", "Mezz", 3, None, None),
                                      (D1, "A", "PBS", 4, None, None), (D2, "A", "Mezz", 9, 3, 6)]),
    # Searched backwards, PBS comes seventh, Mezz ninth and 916 last.
    (attribution.allocation_custom_priority, "snapshot_day dlv_type kind material area area_rank remaining avail net", [
        (D1, "ZLFA", "stock", "A", "PBS", 7, 16, 4, 4), (D1, "ZLFA", "stock", "A", "Mezz", 9, 12, 3, 3),
        (D1, "ZLFA", "residual", "A", "NoStock", 15, 9, None, 9), (D1, "ZLFA", "unmatched", "B", "NoStock", 15, -2, None, -2),
        (D1, "ZLFS", "stock", "A", "Mezz", 9, 4, 3, 3), (D1, "ZLFS", "stock", "A", "916", 13, 1, 3, 1),
        (D2, "ZLFA", "stock", "A", "Mezz", 9, 2, 9, 2)]),
    (attribution.shortfall_explained, "", [(D1, "ZLFA", "A", 16, 7, 9, 2), (D1, "ZLFA", "B", -2, 0, -2, 0),
                                           (D1, "ZLFS", "A", 4, 4, 0, 2), (D2, "ZLFA", "A", 2, 2, 0, 1)]),
    (attribution.material_area_matrix, "snapshot_day dlv_type material a_916 a_mezz a_pbs a_fm a_nostock total", [
        (D1, "ZLFA", "A", None, 3, 4, None, 9, 16), (D1, "ZLFA", "B", None, None, None, None, -2, -2),
        (D1, "ZLFS", "A", 3, 1, None, None, None, 4), (D2, "ZLFA", "A", None, 2, None, None, None, 2)]),
    (attribution.shared_stock_double_count, "", [(D1, "A", "Mezz", 3, 1, 3, 3, 1)]),
    (trends.area_report_trend, "", [
        (D1, "ZLFA", "Mezz", 3, None, None), (D1, "ZLFA", "PBS", 4, None, None), (D1, "ZLFA", "NoStock", 7, None, None),
        (D1, "ZLFS", "916", 3, None, None), (D1, "ZLFS", "Mezz", 1, None, None), (D2, "ZLFA", "Mezz", 2, 3, -1)]),
    (trends.area_report_weekly, "", [
        (D1, "ZLFA", "Mezz", 5, 5, 31.25, 2), (D1, "ZLFA", "PBS", 7, 4, 25.0, 1), (D1, "ZLFA", "NoStock", 15, 7, 43.75, 1),
        (D1, "ZLFS", "916", 1, 3, 75.0, 1), (D1, "ZLFS", "Mezz", 5, 1, 25.0, 1)]),
    (trends.area_report_rollup, "", [
        (3, D1, "ZLFA", "Mezz", 3, 1), (3, D1, "ZLFA", "PBS", 4, 1), (3, D1, "ZLFA", "NoStock", 7, 1), (3, D1, "ZLFS", "916", 3, 1),
        (3, D1, "ZLFS", "Mezz", 1, 1), (3, D2, "ZLFA", "Mezz", 2, 1), (2, D1, "ZLFA", None, 14, 3), (2, D1, "ZLFS", None, 4, 2),
        (2, D2, "ZLFA", None, 2, 1), (1, D1, None, None, 18, 5), (1, D2, None, None, 2, 1), (0, None, None, None, 20, 6)]),
]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    write_tables(spark, folder, DEMAND, DESPATCH, STOCK)
    spark.createDataFrame([(entry, None) for entry in EXCLUSIONS], EXCLUSIONS_SCHEMA).write.parquet(
        table_path(folder, "store_exclusions"))
    return folder


@pytest.mark.parametrize("job,columns,rows", EXPECTED, ids=[job.__name__ for job, _, _ in EXPECTED])
def test_worked_example(spark, tables_dir, job, columns, rows):
    result = job(spark, tables_dir)
    assert_same_rows(spark_rows(result.select(*columns.split()) if columns else result), rows, job.__name__)


def test_chronic_and_unusual_shortfall(spark, scratch):
    # Invented history of eight days: A is always short, C on five of the last seven days, B on four.
    days = [D1 + dt.timedelta(days=k) for k in range(8)]
    short = {"A": [10, 12, 10, 12, 10, 12, 10, 100], "B": [9, 0, 1, 0, 1, 0, 1, 1], "C": [9, 2, 2, 0, 2, 0, 2, 2]}
    demand = [(day, 100 * k + n, 10, "ZLFA", 10, material, units[k], at(day, 5))
              for n, (material, units) in enumerate(short.items()) for k, day in enumerate(days) if units[k]]
    folder = write_tables(spark, scratch, demand)
    assert_same_rows(spark_rows(trends.chronic_shortfall_materials(spark, folder)),
                     [("ZLFA", "A", 7, 166, days[7]), ("ZLFA", "C", 5, 10, days[7])], "chronic")
    # Nothing is in stock, so each day's shortfall is one NoStock row.
    totals = [sum(units[k] for units in short.values()) for k in range(8)]
    mean, sd = fmean(totals[:7]), pstdev(totals[:7])
    assert_same_rows(spark_rows(trends.shortfall_anomaly_days(spark, folder)),
                     [(days[7], "ZLFA", "NoStock", totals[7], mean, sd, (totals[7] - mean) / sd)], "anomalies")


def test_layout_of_an_export(spark, scratch):
    # An invented export without the store column; its last line has a malformed quantity.
    header = "\tDelivery\tDlvTy\t Material\tDlv.qty\tRoute\tCarrier"
    text = ["Open deliveries", "", "", header, "", "\t1\tZLFA\tA\t2\tN\tx", header, "\t1\tZLFA\tB\t3 EA\tN\tx"]
    spark.createDataFrame([("Demand/demand_20261201.txt", "demand", k, line) for k, line in enumerate(text)],
                          REPORT_LINES_SCHEMA).write.parquet(table_path(scratch, "report_lines"))
    assert_same_rows(spark_rows(exports.export_layout_check(spark, scratch)), [
        ("Demand/demand_20261201.txt", "demand", 3, ["Ship-to"], ["Carrier", "Route"], 8, 1, 2)], "layout")


def test_null_words_are_an_option(spark):
    # An invented despatch export; the last two lines are its footer.
    text = ["Despatch", "", "", "\tReference\tMaterial\tQuantity", "", "\t 7\t NA\t-1", "\tNULL\tA\t-2", "\t8\tna\t-3", "\t1\t1\t1", "\t1\t1\t1"]
    raw = spark.createDataFrame([("Despatch/despatch_20261201.txt", "despatch", k, line) for k, line in enumerate(text)],
                                REPORT_LINES_SCHEMA)

    def parsed(layout):
        return spark_rows(parse_export(raw, layout).select("reference", "material", "quantity"))

    # A word is no whole number, so by default the second line is rejected.
    assert_same_rows(parsed(DESPATCH_LAYOUT), [(7, "NA", -1), (8, "na", -3)], "as text")
    assert_same_rows(parsed(replace(DESPATCH_LAYOUT, null_words=PANDAS_NULL_WORDS)),
                     [(7, None, -1), (None, "A", -2), (8, "na", -3)], "as null")


def test_incomplete_export_lines(spark, scratch):
    # Invented exports: a complete line, one without a store, two with words for values, and the totals line.
    header = "\tDelivery\tDlvTy\tShip-to\tMaterial\tDlv.qty"
    demand = ["Demand", "", "", header, "", "\t1\tZLFA\t10\tA\t2", "\t2\tZLFA\t\t B\t3 EA", "\t3\tZLFA\t10\tNA\t4",
              "\t4\tnull\t10\t\tNaN", "\t\t\t\t\t9"]
    stock = ["Stock", "", "", "", "\tMaterial\tSLoc\tTyp\tStorageBin\tAvail.st\tLst.plcmnt", "", "\tA\t1\tMS\t5\t1,000\tN/A", "\tA\t1\tMS\t5\tNA \t1"]
    rows = [("Demand/demand_20261201.txt", "demand", k, line) for k, line in enumerate(demand)]
    rows += [("Stock/stock_20261201.txt", "stock", k, line) for k, line in enumerate(stock)]
    spark.createDataFrame(rows, REPORT_LINES_SCHEMA).write.parquet(table_path(scratch, "report_lines"))
    assert_same_rows(spark_rows(exports.incomplete_export_lines(spark, scratch)), [
        ("Demand/demand_20261201.txt", 6, "demand", ["Ship-to"], False, "B", "3 EA"),
        ("Demand/demand_20261201.txt", 7, "demand", ["Material"], True, None, "4"),
        ("Demand/demand_20261201.txt", 8, "demand", ["Dlv.qty", "DlvTy", "Material"], False, None, None),
        ("Stock/stock_20261201.txt", 6, "stock", ["Lst.plcmnt"], True, "A", "1,000")], "incomplete")
