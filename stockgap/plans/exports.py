"""Jobs over raw report exports: gate, parse, quarantine, and the full daily run.

The raw exports arrive as report lines (``report_lines`` in the tables folder,
or read from UTF-16 files with ``stockgap.sources.report_files``). Parsed
feeds have the same column meanings as the history tables, so the daily
report operators run on them unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, TimestampType

from stockgap.operators.allocation import allocate
from stockgap.operators.reconcile import Reconciliation
from stockgap.operators.report import area_summary
from stockgap.operators.stock import area_stock
from stockgap.rules import DEFAULT_RULES, AttributionRules
from stockgap.sources import exports
from stockgap.sources.tables import Feeds


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Feeds(spark, tables_dir).report_lines


def ingest_demand_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed demand lines parsed from the raw demand exports."""
    return exports.parse_export(_lines(spark, tables_dir), exports.DEMAND_LAYOUT)


def ingest_despatch_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed postings parsed from the raw despatch exports, footer dropped."""
    return exports.parse_export(_lines(spark, tables_dir), exports.DESPATCH_LAYOUT)


def ingest_stock_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bin stock rows parsed from the raw stock exports, quantities kept as text."""
    return exports.parse_export(_lines(spark, tables_dir), exports.STOCK_LAYOUT)


def export_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand and despatch export lines rejected for a malformed whole number."""
    lines = _lines(spark, tables_dir)
    return (exports.quarantine(lines, exports.DEMAND_LAYOUT)
            .unionByName(exports.quarantine(lines, exports.DESPATCH_LAYOUT)))


def incomplete_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that lack a required field, or hold a word such as NA in its place."""
    lines = _lines(spark, tables_dir)
    return reduce(DataFrame.unionByName, [exports.incomplete_lines(lines, layout) for layout in exports.LAYOUTS.values()])


def export_layout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: header position, missing and extra columns, line counts."""
    return exports.layout_check(_lines(spark, tables_dir))


def export_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each demand and despatch export checked against its own closing lines, to catch cut-off files."""
    return exports.control_totals(_lines(spark, tables_dir))


def snapshot_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export day and feed: file count, and whether the day's run may go ahead."""
    return exports.snapshot_gate(_lines(spark, tables_dir))


def feeds_from_exports(lines: DataFrame, files: DataFrame | None = None
                       ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Gate-passing demand, despatch and stock parsed from report lines, plus the gate.

    ``files`` (file_name, feed) is the export file listing the gate counts,
    by default the files the lines come from. The parsed feeds take the
    history tables' shapes; columns the exports do not carry (item numbers,
    document numbers, timestamps) are null.
    """
    gate = exports.snapshot_gate(files if files is not None else lines)
    ok_days = gate.where(F.col("day_ok")).select("snapshot_day").distinct()

    def passing(df: DataFrame) -> DataFrame:
        return df.join(ok_days, "snapshot_day", "left_semi")

    demand = passing(exports.parse_export(lines, exports.DEMAND_LAYOUT)).select(
        "snapshot_day", "delivery", F.lit(None).cast(IntegerType()).alias("item_no"), "dlv_type",
        "ship_to", "material", "dlv_qty", F.lit(None).cast(TimestampType()).alias("extracted_at"))
    despatch = passing(exports.parse_export(lines, exports.DESPATCH_LAYOUT)).select(
        "snapshot_day", F.lit(None).cast(LongType()).alias("mat_doc"),
        F.lit(None).cast(IntegerType()).alias("doc_item"), "reference", "material", "quantity",
        F.lit(None).cast(TimestampType()).alias("posted_at"))
    stock = passing(exports.parse_export(lines, exports.STOCK_LAYOUT)).select(
        "snapshot_day", "material", "sloc", "storage_type", "storage_bin", "avail_raw",
        "last_placement", F.lit(None).cast(TimestampType()).alias("taken_at"))
    return demand, despatch, stock, gate


def daily_outputs(lines: DataFrame, exclusions: DataFrame, rules: AttributionRules = DEFAULT_RULES,
                  files: DataFrame | None = None):
    """Failures, full allocation and area summary of every gate-passing export day."""
    demand, despatch, stock, gate = feeds_from_exports(lines, files)
    failures = Reconciliation(demand, despatch, exclusions).failures(rules.reported_types)
    alloc = allocate(failures, area_stock(stock, rules), rules)
    return failures, alloc, area_summary(alloc), gate


def daily_failures_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area summary of every export day that passes the gate, computed from raw exports."""
    feeds = Feeds(spark, tables_dir)
    _, _, summary, _ = daily_outputs(feeds.report_lines, feeds.exclusions)
    return summary
