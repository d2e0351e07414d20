"""The full set of report files, in the two steps the warehouse knows.

Step one reconciles demand with despatch and writes the failure lines, the summary over
all delivery types and the failures of each reported type. Step two reads those
failures files back and stops if one is missing, then writes the stock it used, the
allocation detail and the area summary. A day has fourteen files, written anew by
every run, and a manifest says how many rows and units each holds.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockgap.operators.allocation import allocate, allocation_detail, kind_rank
from stockgap.operators.reconcile import Reconciliation, shortfall_by_material
from stockgap.operators.report import area_summary
from stockgap.operators.stock import area_stock, stock_rows_by_type
from stockgap.plans.lines import failure_lines
from stockgap.rules import DEFAULT_RULES
from stockgap.session import work_folder
from stockgap.sinks.files import FAILURE_LINE_COLUMNS
from stockgap.sinks.history import read_days, write_days
from stockgap.sinks.report_set import read_files, write_files
from stockgap.sources.tables import Feeds, read_exclusions

ALL = "all"
TYPES = list(DEFAULT_RULES.reported_types)
BATCH_DAYS = 31
MANIFEST = "_manifest"
MANIFEST_SCHEMA = "snapshot_day date, output string, scope string, n_rows long, units decimal(18,3)"


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _by_type(df: DataFrame) -> DataFrame:
    """Rows of the reported delivery types, one file each."""
    return df.where(F.col("dlv_type").isin(*TYPES)).withColumn("scope", F.col("dlv_type"))


def _manifest_rows(output: str, written: list[tuple]) -> list[tuple]:
    return [(day, output, scope, n_rows, units) for day, scope, n_rows, units in written]


def write_reconciliation(feeds: Feeds, exclusions: DataFrame, out_dir: str, days: list[date]) -> list[tuple]:
    """Step one: failure lines, failures of all types, and the failures files that step two reads."""
    work = work_folder(feeds.spark, "reconciliation")
    on_days = F.col("snapshot_day").isin(*days)
    joined = _stored(Reconciliation(feeds.demand.where(on_days), feeds.despatch.where(on_days), exclusions)
                     .joined.where(F.col("diff") != 0), f"{work}/failed")
    totals = _stored(shortfall_by_material(joined, dlv_types=None), f"{work}/totals")
    lines = failure_lines(joined).select("snapshot_day", *FAILURE_LINE_COLUMNS)
    own = F.when(F.col("dlv_type").isin(*TYPES), F.array(F.lit(ALL), F.col("dlv_type"))).otherwise(F.array(F.lit(ALL)))
    lines = lines.withColumn("scope", F.explode(own))
    written = write_files(lines, f"{out_dir}/failure_lines", ["delivery", "material"], "diff", days, [ALL, *TYPES])
    manifest = _manifest_rows("failure_lines", written)
    written = write_files(totals.withColumn("scope", F.lit(ALL)), f"{out_dir}/failures_all_types", ["dlv_type", "material"],
                          "shortfall", days, [ALL])
    manifest += _manifest_rows("failures_all_types", written)
    written = write_files(_by_type(totals).drop("dlv_type"), f"{out_dir}/failures", ["material"], "shortfall", days, TYPES)
    return manifest + _manifest_rows("failures", written)


def write_attribution(feeds: Feeds, out_dir: str, days: list[date]) -> list[tuple]:
    """Step two: stock rows, area stock, allocation detail and area summary, from step one's failures files."""
    failures = read_files("material string, shortfall long", f"{out_dir}/failures", days, TYPES, feeds.spark)
    failures = failures.select("snapshot_day", F.col("scope").alias("dlv_type"), "material", "shortfall")
    stock = feeds.stock.where(F.col("snapshot_day").isin(*days))
    work = work_folder(feeds.spark, "attribution")
    areas = _stored(area_stock(stock), f"{work}/areas")
    allocation = _stored(allocate(failures, areas), f"{work}/allocation")

    bins = _by_type(stock_rows_by_type(stock, mapped_only=False)).drop("taken_at")
    written = write_files(bins, f"{out_dir}/stock_rows", ["material", "storage_type", "storage_bin"], "avail", days, TYPES)
    manifest = _manifest_rows("stock_rows", written)
    written = write_files(_by_type(areas), f"{out_dir}/area_stock", ["material", "area_rank"], "avail", days, TYPES)
    manifest += _manifest_rows("area_stock", written)
    written = write_files(_by_type(allocation_detail(allocation)), f"{out_dir}/allocation_detail",
                          [kind_rank(), "material", "area_rank"], "net", days, TYPES)
    manifest += _manifest_rows("allocation_detail", written)
    written = write_files(_by_type(area_summary(allocation)), f"{out_dir}/area_summary", ["area_rank"], "net", days, TYPES)
    return manifest + _manifest_rows("area_summary", written)


def write_report_set(spark: SparkSession, tables_dir: str, exclusions: str, out_dir: str, days: list[date] | None = None,
                     batch_days: int = BATCH_DAYS) -> DataFrame:
    """Write all files of some days (default: every demand day) and return the manifest.

    ``exclusions`` is the hand-typed CSV list, or a folder with the exclusions table;
    a list that does not exist excludes no store. A day enters the manifest once all
    its files are written.
    """
    feeds, excluded = Feeds(spark, tables_dir), read_exclusions(spark, exclusions)
    if days is None:
        days = [row[0] for row in feeds.demand.select("snapshot_day").distinct().collect()]
    days = sorted(days)
    manifest = spark.createDataFrame([], MANIFEST_SCHEMA)
    for first in range(0, len(days), batch_days):
        batch = days[first:first + batch_days]
        rows = write_reconciliation(feeds, excluded, out_dir, batch) + write_attribution(feeds, out_dir, batch)
        write_days(spark.createDataFrame(rows, MANIFEST_SCHEMA), f"{out_dir}/{MANIFEST}")
        manifest = read_days(spark, f"{out_dir}/{MANIFEST}", manifest.schema)
    return manifest.where(F.col("snapshot_day").isin(*days)) if days else manifest


def daily_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every report file of every demand day into a fresh folder and return the manifest."""
    return write_report_set(spark, tables_dir, tables_dir, work_folder(spark, "report_files"))
