"""Restartable production runs: export loading, the daily run, the backfill, the failures history.

Outputs are written with dynamic partition overwrite per day (and delivery
type), so a rerun replaces exactly its own days. The backfill records each
day in a run log only after all of that day's outputs are written; a restart
computes only the days not in the log, and readers trust only logged days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from stockgap.operators.allocation import allocate, allocation_detail
from stockgap.operators.reconcile import Reconciliation, shortfall_by_material
from stockgap.operators.report import area_summary
from stockgap.operators.stock import area_stock, stock_rows_by_type
from stockgap.plans.attribution import run_summary
from stockgap.plans.backfill_schema import RUN_SUMMARY_SCHEMA
from stockgap.plans.daily import failures
from stockgap.plans.exports import feeds_from_exports
from stockgap.plans.lines import failure_lines
from stockgap.plans.quality import stage_counts
from stockgap.rules import DEFAULT_RULES
from stockgap.session import work_folder
from stockgap.sinks import files
from stockgap.sinks.history import read_days, write_days
from stockgap.sources import exports as ex
from stockgap.sources.report_files import list_export_files, read_report_files
from stockgap.sources.tables import Feeds, read_exclusions, table_path
from stockgap.streaming.jobs import FAILURES_SCHEMA


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once and read back, for results that several outputs build on."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_daily(spark: SparkSession, export_dir: str, exclusions: str, out_dir: str,
              stage_export: bool = False) -> DataFrame:
    """Gate, parse, reconcile, attribute and write the outputs of every export day.

    ``export_dir`` holds the raw ``Demand/``, ``Despatch/`` and ``Stock/``
    exports; ``exclusions`` is the hand-kept CSV list, or a folder with the
    ``store_exclusions`` table. Written per day: failures, allocation detail and
    area summary of each delivery type, failure lines, the summary over all types,
    stage row counts and, with ``stage_export``, the filtered stock rows and area
    totals. A rerun replaces all of a day's files.

    Days failing the gate write nothing and are reported as ``failed``, as are files
    whose name holds no valid day (day null). Returns the run status:
    snapshot_day, status.
    """
    work = work_folder(spark, "daily")
    listing = list_export_files(spark, export_dir)
    lines = _stored(read_report_files(spark, export_dir), f"{work}/lines")
    parsed = feeds_from_exports(lines, listing)
    demand, despatch, stock = (_stored(df, f"{work}/{name}") for name, df in zip(ex.FEEDS, parsed))
    status = (parsed[3].groupBy("snapshot_day").agg(F.min("day_ok").alias("ok"))
              .unionByName(listing.where(ex.file_day().isNull()).limit(1)
                           .select(F.lit(None).cast("date").alias("snapshot_day"), F.lit(False).alias("ok")))
              .select("snapshot_day", F.when(F.col("ok"), "ok").otherwise("failed").alias("status")))
    status = _stored(status, f"{work}/status")
    good = [(r[0],) for r in status.where("status = 'ok'").collect()]
    by_type = [(*day, t) for day in good for t in DEFAULT_RULES.reported_types]

    excluded = read_exclusions(spark, exclusions)
    joined = _stored(Reconciliation(demand, despatch, excluded).joined, f"{work}/joined")
    all_types = _stored(shortfall_by_material(joined, dlv_types=None), f"{work}/failures")
    fails = all_types.where(F.col("dlv_type").isin(*DEFAULT_RULES.reported_types))
    alloc = _stored(allocate(fails, area_stock(stock)), f"{work}/allocation")
    files.write_failures(fails, f"{out_dir}/failures", by_type)
    files.write_failures_all_types(all_types, f"{out_dir}/failures_all_types", good)
    files.write_failure_lines(failure_lines(joined), f"{out_dir}/failure_lines", replaced=good)
    files.write_allocation_detail(alloc, f"{out_dir}/allocation_detail", by_type)
    files.write_area_summary(area_summary(alloc), f"{out_dir}/area_summary", by_type)
    files.write_report(stage_counts(demand, despatch, stock, excluded), f"{out_dir}/stage_row_counts",
                       ["stage"], partition_by=("snapshot_day",))
    if stage_export:
        files.write_stage_export(stock_rows_by_type(stock).drop("taken_at"), area_stock(stock),
                                 f"{out_dir}/stage_export", by_type)
    return status


RUN_LOG = "_run_log"


def committed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Days whose backfill outputs are complete, with their run summary."""
    try:
        return read_days(spark, f"{out_dir}/{RUN_LOG}", RUN_SUMMARY_SCHEMA)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], RUN_SUMMARY_SCHEMA)


# Days computed and committed together; a stopped run loses at most one such batch.
BATCH_DAYS = 30


def run_backfill(spark: SparkSession, tables_dir: str, out_dir: str, days=None,
                 rewrite: bool = False, batch_days: int = BATCH_DAYS) -> DataFrame:
    """Recompute failures, allocation, detail and area summary for history days.

    Only days not yet in the run log are computed, unless ``rewrite`` is set
    (then ``days``, or every day, is recomputed). Outputs are partitioned by
    day and delivery type and written ``batch_days`` days at a time. A day leaves
    the run log before its outputs change and enters it after all are written, so
    a logged day is always complete and a stopped run resumes with the others.
    Returns the run log (one summary row per committed day).
    """
    feeds = Feeds(spark, tables_dir)
    all_days = feeds.demand.select("snapshot_day").where(F.col("snapshot_day").isNotNull()).distinct()
    if days is not None:
        all_days = all_days.where(F.col("snapshot_day").isin(*days))
    todo = all_days if rewrite else all_days.join(committed_days(spark, out_dir), "snapshot_day", "left_anti")
    pending = sorted(r[0] for r in todo.collect())
    for first in range(0, len(pending), batch_days):
        _backfill_batch(feeds, out_dir, pending[first:first + batch_days])
    return committed_days(spark, out_dir)


def _backfill_batch(feeds: Feeds, out_dir: str, batch: list) -> None:
    """Write all outputs of some days, each built on the one written before."""
    spark = feeds.spark
    days = spark.createDataFrame([(d,) for d in batch], "snapshot_day date")
    log = f"{out_dir}/{RUN_LOG}"

    def only(df: DataFrame) -> DataFrame:
        return df.where(F.col("snapshot_day").isin(*batch))

    def written(df: DataFrame, name: str) -> DataFrame:
        write_days(df, f"{out_dir}/{name}", days, ("snapshot_day", "dlv_type"), DEFAULT_RULES.reported_types)
        return only(read_days(spark, f"{out_dir}/{name}", df.schema))

    write_days(spark.createDataFrame([], RUN_SUMMARY_SCHEMA), log, days)
    demand, despatch, stock = only(feeds.demand), only(feeds.despatch), only(feeds.stock)
    fails = written(Reconciliation(demand, despatch, feeds.exclusions).failures(), "failures")
    alloc = written(allocate(fails, area_stock(stock)), "allocation")
    written(allocation_detail(alloc), "allocation_detail")
    written(area_summary(alloc), "area_summary")
    write_days(stage_counts(demand, despatch, stock, feeds.exclusions), f"{out_dir}/stage_row_counts", days)
    write_days(run_summary(days, fails, alloc), log, days)


def backfill_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every history day into a fresh folder and return its run log."""
    return run_backfill(spark, tables_dir, work_folder(spark, "backfill"))


def upsert_failures(failures_df: DataFrame, history_path: str, days: DataFrame | None = None) -> None:
    """Merge days of failures into the history: each given day's rows replace that day's.

    ``days`` lists the days being loaded (default: the days present in
    ``failures_df``); a listed day without failures ends with no rows.
    """
    write_days(failures_df, history_path, days)


def read_failures_history(spark: SparkSession, history_path: str) -> DataFrame:
    return read_days(spark, history_path, FAILURES_SCHEMA)


def failures_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every history day's failures into a fresh history table and read it back."""
    history = f"{work_folder(spark, 'failures_history')}/history"
    days = Feeds(spark, tables_dir).demand.select("snapshot_day").distinct()
    upsert_failures(failures(spark, tables_dir), history, days)
    return read_failures_history(spark, history)


def _types_of(day) -> list[tuple]:
    """The report partitions of one day: a reported delivery type each."""
    return [(str(day), t) for t in DEFAULT_RULES.reported_types]


class MissingFeedError(RuntimeError):
    """A day's demand or despatch export has no rows."""


def run_reconcile_day(spark: SparkSession, tables_dir: str, day, out_dir: str) -> DataFrame:
    """Step one of a day: reconcile and write the failures hand-off per delivery type.

    Raises ``MissingFeedError`` when the day has no demand or no despatch rows.
    A missing or empty exclusions list excludes no store. Returns the failures.
    """
    feeds = Feeds(spark, tables_dir)
    on_day = F.col("snapshot_day") == F.lit(day).cast("date")
    for name, df in (("demand", feeds.demand), ("despatch", feeds.despatch)):
        if df.where(on_day).limit(1).count() == 0:
            raise MissingFeedError(f"no {name} rows for {day}")
    result = Reconciliation(feeds.demand.where(on_day), feeds.despatch.where(on_day), feeds.exclusions).failures()
    result = _stored(result, f"{work_folder(spark, 'reconcile')}/failures")
    files.write_failures(result, f"{out_dir}/failures", _types_of(day))
    return result


def run_attribution_day(spark: SparkSession, tables_dir: str, day, out_dir: str,
                        rules=DEFAULT_RULES) -> DataFrame:
    """Step two of a day: read each type's failures hand-off, attribute, write detail and summary.

    A missing hand-off raises (run step one first). Returns the area summary.
    """
    iso = str(day)
    handoff = None
    for t in rules.reported_types:
        part = files.read_failures(spark, f"{out_dir}/failures", iso, t)
        handoff = part if handoff is None else handoff.unionByName(part)
    stock = Feeds(spark, tables_dir).stock.where(F.col("snapshot_day") == F.lit(iso).cast("date"))
    alloc = _stored(allocate(handoff, area_stock(stock, rules), rules), f"{work_folder(spark, 'attribution')}/allocation")
    summary = area_summary(alloc)
    files.write_allocation_detail(alloc, f"{out_dir}/allocation_detail", _types_of(day))
    files.write_area_summary(summary, f"{out_dir}/area_summary", _types_of(day))
    return summary


MANIFEST = "_loaded_files"
HISTORY_TABLES = {"demand": "demand_lines", "despatch": "despatch_postings", "stock": "stock_bins"}


def _manifest_schema() -> StructType:
    return StructType([StructField("snapshot_day", DateType()), StructField("file_name", StringType()),
                       StructField("feed", StringType())])


def replace_feed_days(rows: DataFrame, path: str, days: list) -> None:
    """Replace ``days`` of a history table with ``rows``, which should be stored rows.

    Reports read these tables as they are, so a day without rows gets an empty
    file instead of a marker row.
    """
    write_days(rows, path)
    filled = {r[0] for r in rows.select("snapshot_day").distinct().collect()}
    for day in sorted(set(days) - filled):
        rows.drop("snapshot_day").limit(0).write.mode("overwrite").parquet(f"{path}/snapshot_day={day}")


def load_exports(spark: SparkSession, export_dir: str, history_dir: str) -> DataFrame:
    """Parse raw exports into day-partitioned history tables, replacing whole days.

    A day is (re)loaded when any of its export files is not yet in the
    manifest of loaded files; all of that day's files are then parsed
    together and replace the day's rows in the tables that every report reads
    (``demand_lines``, ``despatch_postings``, ``stock_bins``) and in
    ``quarantine``, after which the manifest records the day's files. Days whose files were all loaded are skipped, so
    a restart after a stop only does the remaining days, and a second file
    arriving for a loaded day reloads that day with both files.
    Returns the manifest rows of the days loaded by this call.
    """
    listing = list_export_files(spark, export_dir).withColumn("snapshot_day", ex.file_day())
    listing = listing.where(F.col("snapshot_day").isNotNull())
    manifest_path = f"{history_dir}/{MANIFEST}"
    try:
        loaded = read_days(spark, manifest_path, _manifest_schema())
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        loaded = spark.createDataFrame([], _manifest_schema())
    new_days = sorted(r[0] for r in listing.join(loaded, ["snapshot_day", "file_name"], "left_anti")
                      .select("snapshot_day").distinct().collect())
    if not new_days:
        return loaded.limit(0)
    day_frame = spark.createDataFrame([(d,) for d in new_days], "snapshot_day date")
    work = work_folder(spark, "load")
    lines = _stored(read_report_files(spark, export_dir, days=new_days).where(ex.file_day().isin(*new_days)),
                    f"{work}/lines")
    for layout in ex.LAYOUTS.values():
        rows = _stored(ex.parse_export(lines, layout), f"{work}/{layout.feed}")
        replace_feed_days(rows, table_path(history_dir, HISTORY_TABLES[layout.feed]), new_days)
    quarantined = (ex.quarantine(lines, ex.DEMAND_LAYOUT).unionByName(ex.quarantine(lines, ex.DESPATCH_LAYOUT))
                   .withColumn("snapshot_day", ex.file_day()))
    write_days(quarantined, f"{history_dir}/quarantine", day_frame)
    todays = listing.where(F.col("snapshot_day").isin(*new_days)).select("snapshot_day", "file_name", "feed")
    write_days(todays, manifest_path, day_frame)
    return read_days(spark, manifest_path, _manifest_schema()).where(F.col("snapshot_day").isin(*new_days))


def read_history(spark: SparkSession, history_dir: str, feed: str) -> DataFrame:
    """Rows of one loaded feed (demand, despatch or stock), as the parser returns them."""
    layout = ex.LAYOUTS[feed]
    fields = [StructField("snapshot_day", DateType()), StructField("file_name", StringType()),
              StructField("line_no", IntegerType())]
    fields += [StructField(col, LongType() if name in layout.integers else StringType())
               for name, col in layout.columns]
    return read_days(spark, table_path(history_dir, HISTORY_TABLES[feed]), StructType(fields))
