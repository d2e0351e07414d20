"""Days loaded into three histories at once, and the full set of report files."""

from __future__ import annotations

import csv
import datetime as dt
import glob
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stockgap.plans import daily, exports, loading, loading_sql, report_set, report_set_sql
from stockgap.sinks.loads import LoadedTables, load_days
from stockgap.sinks.report_set import write_files
from stockgap.sources.tables import Feeds
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from tests.conftest import tables

TABLES = "sf0.001"
GOOD = [dt.date(2026, 12, 1), dt.date(2026, 12, 2)]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_loaded_history_matches_sql(spark, sf):
    assert_matches_sql(loading.report_loaded_history(spark, tables(sf)), tables(sf), loading_sql.REPORT_LOADED_HISTORY_SQL)


def test_days_load_in_any_order_and_only_once(spark, scratch):
    lines = Feeds(spark, tables(TABLES)).report_lines
    day = F.regexp_extract("file_name", r"(\d{8})", 1)
    late = loading.load_passing_days(lines.where(day == "20261202"), scratch)
    assert [tuple(r) for r in late.collect()] == [(GOOD[1], "loaded")]
    rest = dict(map(tuple, loading.load_passing_days(lines, scratch).collect()))
    assert rest == {GOOD[0]: "loaded", GOOD[1]: "skipped", dt.date(2026, 12, 3): "failed"}
    report = spark_rows(loading.loaded_area_report(spark, tables(TABLES), scratch))
    assert_same_rows([r for r in report if r[0] in GOOD], spark_rows(exports.daily_failures_run(spark, tables(TABLES))), "new days")
    assert_same_rows([r for r in report if r[0] not in GOOD], spark_rows(daily.area_report(spark, tables(TABLES))), "old days")

    again = loading.load_passing_days(lines, scratch, reload=True)
    assert {r["status"] for r in again.collect()} == {"loaded", "failed"}
    assert_same_rows(spark_rows(loading.loaded_area_report(spark, tables(TABLES), scratch)), report, "loaded twice")
    rejected = spark.read.parquet(f"{scratch}/{loading.QUARANTINE}")
    assert rejected.where("file_name is null or line_no is null or column is null or value is null").count() == 0
    assert rejected.where(F.col("snapshot_day") > GOOD[1]).count() == 0 < rejected.count()


def test_readers_see_a_load_whole_or_not_at_all(spark, scratch):
    # Invented tables of one column.
    def rows(*values):
        return spark.createDataFrame([(GOOD[0], v) for v in values], "snapshot_day date, v int")

    def seen(reader):
        return [sorted(r["v"] for r in reader.table(name, rows(1)).collect()) for name in ("a", "b")]

    days = spark.createDataFrame([(GOOD[0], ["x"])], "snapshot_day date, files array<string>")
    before = LoadedTables(spark, scratch)
    stopped = days.withColumn("files", F.array(F.raise_error(F.lit("stopped before the commit")).cast("string")))
    with pytest.raises(Exception, match="stopped before the commit"):
        load_days({"a": rows(7), "b": rows(7)}, stopped, scratch)
    assert seen(LoadedTables(spark, scratch)) == [[1], [1]]

    load_days({"a": rows(2, 3), "b": rows().limit(0)}, days, scratch)
    assert seen(LoadedTables(spark, scratch)) == [[2, 3], []]
    # A reader made earlier keeps showing the state it began with.
    assert seen(before) == [[1], [1]]
    load_days({"a": rows(4), "b": rows(5)}, days, scratch)
    assert seen(LoadedTables(spark, scratch)) == [[4], [5]]


def read_back(folder):
    """Rows of every file by (output, day, scope), header checked, in the order of the parts' names."""
    found = defaultdict(list)
    for part in sorted(glob.glob(f"{folder}/*/snapshot_day=*/scope=*/part-*.csv")):
        output, day, scope = part[len(folder) + 1:].split("/")[:3]
        with open(part, newline="", encoding="utf-8") as file:
            found[(output, dt.date.fromisoformat(day.split("=")[1]), scope.split("=")[1])] += list(csv.DictReader(file))
    return found


UNITS = {"failure_lines": "diff", "failures_all_types": "shortfall", "failures": "shortfall", "stock_rows": "avail",
         "area_stock": "avail", "allocation_detail": "net", "area_summary": "net"}


def test_report_set_matches_sql(spark):
    assert_matches_sql(report_set.daily_report_files(spark, tables(TABLES)), tables(TABLES), report_set_sql.DAILY_REPORT_FILES_SQL)


def test_files_hold_what_the_manifest_says(spark, scratch):
    # The second day has no orders at all, so most of its files are empty.
    days = [dt.date(2026, 11, 2), dt.date(2026, 12, 24)]
    manifest = report_set.write_report_set(spark, tables(TABLES), f"{scratch}/no-such-list.csv", f"{scratch}/out", days).collect()
    files = read_back(f"{scratch}/out")
    assert len(manifest) == len(files) == 28
    for day, output, scope, n_rows, units in manifest:
        rows = files[(output, day, scope)]
        assert (n_rows, units) == (len(rows), sum(Decimal(r[UNITS[output]] or 0) for r in rows)), (output, day, scope)
        assert day == days[0] or n_rows == 0
    ranks = [int(r["area_rank"]) for r in files[("area_summary", days[0], "ZLFA")]]
    assert ranks == sorted(ranks) and len(ranks) > 2

    # A rerun with every store excluded replaces all of the day's files, and the other day's stay.
    stores = [r[0] for r in Feeds(spark, tables(TABLES)).demand.select("ship_to").distinct().collect()]
    with open(f"{scratch}/excluded.csv", "w", encoding="utf-8") as file:
        file.writelines(f" {store}, made-up note\n" for store in stores if store)
    report_set.write_report_set(spark, tables(TABLES), f"{scratch}/excluded.csv", f"{scratch}/out", days[:1])
    left = {output for (output, day, _), rows in read_back(f"{scratch}/out").items() if rows}
    assert left == {"stock_rows", "area_stock"}


def test_attribution_needs_the_failures_files(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        report_set.write_attribution(Feeds(spark, tables(TABLES)), scratch, [dt.date(2026, 11, 2)])


def test_history_command_reports_failed_days(spark, scratch, capsys):
    from stockgap.__main__ import main
    from tests.test_runs import _stage_exports

    _stage_exports(tables(TABLES), f"{scratch}/exports")
    command = ["history", "--exports", f"{scratch}/exports", "--tables", tables(TABLES), "--loads", f"{scratch}/loads",
               "--out", f"{scratch}/areas"]
    assert main(command) == 1
    assert "failed: 2026-12-03" in capsys.readouterr().err
    days = {str(r[0]) for r in spark.read.option("header", True).csv(f"{scratch}/areas").select("snapshot_day").distinct().collect()}
    assert {"2026-12-01", "2026-12-02", "2026-11-02"} <= days and "2026-12-03" not in days


def test_counting_a_files_rows_costs_the_same_for_many_files(spark, scratch, monkeypatch):
    """A metric per file would be brought up to date for every row that is written."""
    metrics = []
    frame = type(spark.range(1))
    observe = frame.observe
    monkeypatch.setattr(frame, "observe", lambda df, seen, *each: metrics.extend(each) or observe(df, seen, *each))
    days = [dt.date(2026, 11, d) for d in (2, 3, 4)]
    rows = spark.createDataFrame([(days[0], "all", "a", 2), (days[0], "all", "b", None), (days[2], "all", "a", -5)],
                                 "snapshot_day date, scope string, material string, diff long")
    written = write_files(rows, f"{scratch}/out", ["material"], "diff", days, ["all"])
    assert written == [(days[0], "all", 2, 2), (days[1], "all", 0, 0), (days[2], "all", 1, -5)]
    assert not metrics
