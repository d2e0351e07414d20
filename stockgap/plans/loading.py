"""Loading of checked export days into the histories, and reports over the result.

Only days that pass the gate are loaded, each into the demand, despatch and stock
histories together with its quarantined lines, at one commit point. A day whose files
were loaded before is skipped, so a job that was stopped only does what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockgap.operators.allocation import allocate
from stockgap.operators.reconcile import Reconciliation
from stockgap.operators.report import area_order, area_summary
from stockgap.operators.stock import area_stock
from stockgap.plans.exports import feeds_from_exports
from stockgap.session import work_folder
from stockgap.sinks.loads import LoadedTables, load_days, loaded_days
from stockgap.sources import exports
from stockgap.sources.tables import Feeds

QUARANTINE = "quarantine"


def load_passing_days(lines: DataFrame, loads_dir: str, listing: DataFrame | None = None,
                      reload: bool = False) -> DataFrame:
    """Load every export day that passes the gate and is not loaded yet.

    ``lines`` are report lines; ``listing`` (file_name, feed) names the files the gate
    counts, by default those the lines come from. ``reload`` also loads days again whose
    files are the same by name. Malformed lines go to the ``quarantine`` table with
    file, line number, column and value. Returns snapshot_day and status: ``loaded``,
    ``skipped`` (was loaded before) or ``failed`` (nothing of the day is loaded).
    """
    spark = lines.sparkSession
    names = (listing if listing is not None else lines).select("file_name", "feed").distinct()
    gate = exports.snapshot_gate(names).groupBy("snapshot_day").agg(F.min("day_ok").alias("passed"))
    files = (names.groupBy(exports.file_day().alias("snapshot_day"))
             .agg(F.sort_array(F.collect_set("file_name")).alias("files")))
    known = loaded_days(spark, loads_dir).select("snapshot_day", F.col("files").alias("loaded_files"))
    status = (F.when(~F.col("passed"), "failed")
              .when(F.lit(not reload) & F.col("files").eqNullSafe(F.col("loaded_files")), "skipped").otherwise("loaded"))
    # A few rows per calendar day; they are held because loading changes what the plan behind them reads.
    days = (gate.join(files, "snapshot_day").join(known, "snapshot_day", "left")
            .select("snapshot_day", "files", status.alias("status")).collect())
    pending = [(day, names) for day, names, outcome in days if outcome == "loaded"]
    if pending:
        wanted = lines.where(exports.file_day().isin([day for day, _ in pending]))
        demand, despatch, stock, _ = feeds_from_exports(wanted)
        rejected = (exports.quarantine(wanted, exports.DEMAND_LAYOUT)
                    .unionByName(exports.quarantine(wanted, exports.DESPATCH_LAYOUT))
                    .withColumn("snapshot_day", exports.file_day()))
        load_days({"demand_lines": demand, "despatch_postings": despatch, "stock_bins": stock, QUARANTINE: rejected},
                  spark.createDataFrame(pending, "snapshot_day date, files array<string>"), loads_dir)
    return spark.createDataFrame([(day, outcome) for day, _, outcome in days], "snapshot_day date, status string")


def loaded_area_report(spark: SparkSession, tables_dir: str, loads_dir: str) -> DataFrame:
    """The area summary of every day in the histories, loaded days included."""
    feeds, loaded = Feeds(spark, tables_dir), LoadedTables(spark, loads_dir)
    demand = loaded.table("demand_lines", feeds.demand)
    despatch = loaded.table("despatch_postings", feeds.despatch)
    failures = Reconciliation(demand, despatch, feeds.exclusions).failures()
    return area_order(area_summary(allocate(failures, area_stock(loaded.table("stock_bins", feeds.stock)))))


def report_loaded_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw exports beside the histories, then report areas over old and new days alike."""
    loads_dir = work_folder(spark, "loads")
    load_passing_days(Feeds(spark, tables_dir).report_lines, loads_dir)
    return loaded_area_report(spark, tables_dir, loads_dir)
