"""Production runs: raw UTF-16 exports in and report files out, backfill restarts, history upserts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockgap.operators.reconcile import expand_copies
from stockgap.operators.report import area_summary
from stockgap.plans import daily, exports, runs
from stockgap.sinks import files
from stockgap.sources.report_files import read_report_files
from stockgap.sources.tables import Feeds, table_path
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables

TABLES = "sf0.001"


def _stage_exports(tables_dir: str, export_dir: str) -> None:
    """Write the report lines of a tables folder as UTF-16 (BOM, CRLF) export files."""
    t = pq.read_table(table_path(tables_dir, "report_lines")).to_pandas()
    for name, part in t.groupby("file_name"):
        part = part.drop_duplicates("line_no").sort_values("line_no")
        path = os.path.join(export_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-16", newline="") as fh:
            fh.write("\r\n".join(part["text"]) + "\r\n")


def test_utf16_exports_round_trip(spark, scratch):
    src = tables(TABLES)
    _stage_exports(src, f"{scratch}/exports")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")  # many splits per file
    try:
        got = read_report_files(spark, f"{scratch}/exports")
        assert got.rdd.getNumPartitions() > 10
        rows = spark_rows(got)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = Feeds(spark, src).report_lines.distinct()
    assert_same_rows(rows, spark_rows(expected), "report files")


def test_daily_run_from_export_folder(spark, scratch):
    src = tables(TABLES)
    _stage_exports(src, f"{scratch}/exports")
    out = f"{scratch}/out"
    status = {r[0].isoformat(): r[1] for r in runs.run_daily(spark, f"{scratch}/exports", src, out).collect()}
    assert status == {"2026-12-01": "ok", "2026-12-02": "ok", "2026-12-03": "failed"}
    summary = spark.read.option("header", True).csv(f"{out}/area_summary")
    assert {str(r[0]) for r in summary.select("snapshot_day").distinct().collect()} <= {"2026-12-01", "2026-12-02"}
    expected = exports.daily_failures_run(spark, src)
    got = summary.select(F.col("snapshot_day").cast("date"), "dlv_type", "area", F.col("area_rank").cast("int"),
                         F.col("net").cast("decimal(18,3)"), F.col("share_pct").cast("double"),
                         "label", "percent_label")
    assert_same_rows(spark_rows(got), spark_rows(expected), "area summary files")
    # Per day and type, part files in name order hold the materials in order.
    folders = glob.glob(f"{out}/failures/snapshot_day=*/dlv_type=*")
    assert folders
    for part in folders:
        mats = []
        for csv in sorted(glob.glob(f"{part}/*.csv")):
            with open(csv) as fh:
                mats += [line.split(",")[0] for line in fh.read().splitlines()[1:]]
        assert mats == sorted(mats, key=lambda m: m.encode())
    day, dlv_type = "2026-12-01", "ZLFA"
    handoff = files.read_failures(spark, f"{out}/failures", day, dlv_type)
    assert handoff.count() > 0


def test_missing_failures_handoff_is_an_error(spark, scratch):
    try:
        files.read_failures(spark, f"{scratch}/nothing", "2026-12-01", "ZLFA").count()
    except Exception as err:
        assert "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)
    else:
        raise AssertionError("a missing hand-off must fail")


def test_backfill_resumes_and_matches(spark, scratch):
    src = tables(TABLES)
    out = f"{scratch}/backfill"
    days = sorted(r[0] for r in Feeds(spark, src).demand.select("snapshot_day").distinct().collect())
    first = runs.run_backfill(spark, src, out, days=days[:3])
    assert first.count() == 3
    log = runs.run_backfill(spark, src, out)
    assert log.count() == len(days)
    again = runs.run_backfill(spark, src, out)
    assert again.count() == len(days)
    from stockgap.plans.attribution import backfill_summary
    assert_same_rows(spark_rows(log), spark_rows(backfill_summary(spark, src)), "run log")
    from stockgap.sinks.history import read_days
    alloc = read_days(spark, f"{out}/allocation", daily.allocation(spark, src).schema)
    assert_same_rows(spark_rows(alloc.select(*daily.allocation(spark, src).columns)),
                     spark_rows(daily.allocation(spark, src)), "backfilled allocation")


def test_history_upsert_order_and_reruns(spark, scratch):
    src = tables(TABLES)
    history = f"{scratch}/history"
    fails = daily.failures(spark, src)
    days = sorted(r[0] for r in fails.select("snapshot_day").distinct().collect())[:4]
    for d in reversed(days):
        runs.upsert_failures(fails.where(F.col("snapshot_day") == d), history)
    runs.upsert_failures(fails.where(F.col("snapshot_day") == days[1]), history)
    expected = fails.where(F.col("snapshot_day").isin(*days))
    assert_same_rows(spark_rows(runs.read_failures_history(spark, history)), spark_rows(expected), "upsert")
    # A corrected day that no longer produces some keys: they disappear, other days stay.
    corrected = fails.where((F.col("snapshot_day") == days[2]) & (F.col("dlv_type") == "ZLFA"))
    day_frame = spark.createDataFrame([(days[2],)], "snapshot_day date")
    runs.upsert_failures(corrected, history, day_frame)
    expected = fails.where(F.col("snapshot_day").isin(*days) & ~((F.col("snapshot_day") == days[2])
                                                                 & (F.col("dlv_type") == "ZLFS")))
    assert_same_rows(spark_rows(runs.read_failures_history(spark, history)), spark_rows(expected), "rerun")
    # A day rerun with no failures at all ends empty.
    runs.upsert_failures(fails.limit(0), history, spark.createDataFrame([(days[3],)], "snapshot_day date"))
    left = runs.read_failures_history(spark, history).where(F.col("snapshot_day") == days[3]).count()
    assert left == 0


def test_line_and_stage_exports(spark, scratch):
    from stockgap.operators.stock import area_stock, stock_rows_by_type
    from stockgap.plans import lines
    src = tables(TABLES)
    failed = lines.failure_line_export(spark, src)
    files.write_failure_lines(failed, f"{scratch}/lines")
    whole = spark.read.option("header", True).csv(f"{scratch}/lines/all")
    assert whole.columns[:8] == files.FAILURE_LINE_COLUMNS
    assert whole.count() == failed.count()
    zlfa = spark.read.option("header", True).csv(f"{scratch}/lines/zlfa")
    assert zlfa.count() == failed.where(F.col("dlv_type") == "ZLFA").count()
    stock = Feeds(spark, src).stock
    rows = stock_rows_by_type(stock).drop("taken_at")
    files.write_stage_export(rows, area_stock(stock), f"{scratch}/stage")
    assert spark.read.option("header", True).csv(f"{scratch}/stage/area_totals").count() == area_stock(stock).count()
    assert spark.read.option("header", True).csv(f"{scratch}/stage/stock_rows").count() == rows.count()


def test_exclusions_csv(spark, scratch):
    from stockgap.operators.reconcile import excluded_stores
    from stockgap.sources.tables import read_exclusions_csv
    path = f"{scratch}/exclusions.csv"
    with open(path, "w") as fh:
        # Hand-typed list, made up for the test: a header word, a blank line, padding, a note.
        fh.write("Store\n\n 331466\n638563,new store stock build\n")
    stores = sorted(r[0] for r in excluded_stores(read_exclusions_csv(spark, path)).collect())
    assert stores == [331466, 638563]
    assert read_exclusions_csv(spark, f"{scratch}/absent.csv").count() == 0


def test_gate_counts_empty_export_files(spark, scratch):
    from stockgap.sources.exports import snapshot_gate
    from stockgap.sources.report_files import list_export_files
    src = tables(TABLES)
    _stage_exports(src, f"{scratch}/exports")
    open(f"{scratch}/exports/Stock/stock_20261202_empty.txt", "w").close()
    gate = {(str(r[0]), r[1]): (r[2], r[4]) for r in snapshot_gate(list_export_files(spark, f"{scratch}/exports")).collect()}
    assert gate[("2026-12-02", "stock")] == (2, False)
    assert gate[("2026-12-01", "stock")] == (1, True)


def test_two_step_day_with_hand_off(spark, scratch):
    src = tables(TABLES)
    day = dt.date(2026, 11, 10)
    out = f"{scratch}/twostep"
    try:
        runs.run_attribution_day(spark, src, day, out).count()
    except Exception as err:
        assert "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)
    else:
        raise AssertionError("attribution without a hand-off must fail")
    runs.run_reconcile_day(spark, src, day, out)
    summary = runs.run_attribution_day(spark, src, day, out)
    expected = daily.area_report(spark, src).where(F.col("snapshot_day") == F.lit(day))
    assert_same_rows(spark_rows(summary), spark_rows(expected), "two-step day")
    try:
        runs.run_reconcile_day(spark, src, dt.date(2030, 1, 1), out)
    except runs.MissingFeedError:
        pass
    else:
        raise AssertionError("a day without demand must fail")


def test_load_exports_replaces_days_and_skips_loaded_files(spark, scratch):
    from stockgap.plans import exports as ex_plans
    src = tables(TABLES)
    export_dir, history = f"{scratch}/exports", f"{scratch}/history"
    _stage_exports(src, export_dir)
    rerun = os.path.join(export_dir, "Despatch/despatch_20261203_rerun.txt")
    aside = f"{scratch}/aside.txt"
    os.replace(rerun, aside)
    first = runs.load_exports(spark, export_dir, history)
    assert first.select("snapshot_day").distinct().count() == 3
    assert runs.load_exports(spark, export_dir, history).count() == 0
    os.replace(aside, rerun)
    again = runs.load_exports(spark, export_dir, history)
    assert {str(r[0]) for r in again.select("snapshot_day").distinct().collect()} == {"2026-12-03"}
    for feed, job in (("demand", ex_plans.ingest_demand_export), ("despatch", ex_plans.ingest_despatch_export),
                      ("stock", ex_plans.ingest_stock_export)):
        assert_same_rows(spark_rows(runs.read_history(spark, history, feed)), spark_rows(job(spark, src)), feed)


def _files_of(folder: str) -> str:
    return "".join(open(f).read() for f in sorted(glob.glob(f"{folder}/*.csv")))


def test_rerun_replaces_types_without_failures(spark, scratch):
    day = dt.date(2026, 11, 10)
    rows = spark.createDataFrame([(day, "ZLFA", "A", 3), (day, "ZLFS", "B", 2)],
                                 "snapshot_day date, dlv_type string, material string, shortfall bigint")
    both = [(day, "ZLFA"), (day, "ZLFS")]
    files.write_failures(rows, f"{scratch}/failures", both)
    files.write_failures(rows.where("dlv_type = 'ZLFA'"), f"{scratch}/failures", both)
    part = f"{scratch}/failures/snapshot_day=2026-11-10"
    assert _files_of(f"{part}/dlv_type=ZLFA") == "material,shortfall\nA,3\n"
    assert _files_of(f"{part}/dlv_type=ZLFS") == "material,shortfall\n"
    assert files.read_failures(spark, f"{scratch}/failures", "2026-11-10", "ZLFS").count() == 0


def test_reports_read_loaded_exports(spark, scratch):
    src = tables(TABLES)
    _stage_exports(src, f"{scratch}/exports")
    # An impossible date in a file name, made up for the test.
    open(f"{scratch}/exports/Demand/demand_20261301.txt", "w").close()
    runs.load_exports(spark, f"{scratch}/exports", f"{scratch}/history")
    shutil.copy(table_path(src, "store_exclusions"), f"{scratch}/history")
    expected = exports.daily_failures_run(spark, src)
    got = daily.area_report(spark, f"{scratch}/history").where("snapshot_day < '2026-12-03'")
    assert_same_rows(spark_rows(got), spark_rows(expected), "area report of loaded exports")


def test_stopped_backfill_leaves_complete_days_only(spark, scratch, monkeypatch):
    src, out = tables(TABLES), f"{scratch}/backfill"
    days = sorted(r[0] for r in Feeds(spark, src).demand.select("snapshot_day").distinct().collect())[:3]

    def committed():
        return sorted(r[0] for r in runs.committed_days(spark, out).collect())

    def stop_at(call):
        calls = []

        def summary(alloc):
            calls.append(alloc)
            if len(calls) == call:
                raise KeyboardInterrupt
            return area_summary(alloc)
        monkeypatch.setattr(runs, "area_summary", summary)

    stop_at(2)
    with pytest.raises(KeyboardInterrupt):
        runs.run_backfill(spark, src, out, days=days, batch_days=1)
    assert committed() == days[:1]
    monkeypatch.undo()
    runs.run_backfill(spark, src, out, days=days)
    assert committed() == days
    stop_at(1)
    with pytest.raises(KeyboardInterrupt):
        runs.run_backfill(spark, src, out, days=days, rewrite=True, batch_days=2)
    assert committed() == days[2:]


def test_copies_beyond_one_run(spark):
    rows = spark.createDataFrame([("a", 25_001), ("b", 1), ("c", 10_000)], "line string, n_copies bigint")
    assert dict(expand_copies(rows).groupBy("line").count().collect()) == {"a": 25_001, "b": 1, "c": 10_000}


def test_reloaded_day_without_rows_ends_empty(spark, scratch):
    days = [dt.date(2026, 11, 10), dt.date(2026, 11, 11)]
    rows = spark.createDataFrame([(d, 1, "A", -2) for d in days],
                                 "snapshot_day date, reference long, material string, quantity long")
    path = table_path(scratch, "despatch_postings")
    runs.replace_feed_days(rows, path, days)
    runs.replace_feed_days(rows.where("reference = 0"), path, days[:1])
    assert [r.snapshot_day for r in Feeds(spark, scratch).despatch.collect()] == days[1:]
