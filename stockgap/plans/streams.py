"""The streaming jobs run once over a tables folder until every row is read.

Each call streams the history tables in a fresh folder under the session's
checkpoint folder and returns the sink's final content, which equals the
batch job's result over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockgap.session import work_folder
from stockgap.sources.tables import Feeds, table_path
from stockgap.streaming import jobs


def stream_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily failures maintained by a stream over demand and despatch rows."""
    work = work_folder(spark, "stream_reconcile")
    query = jobs.start_reconcile_stream(
        spark, table_path(tables_dir, "demand_lines"), table_path(tables_dir, "despatch_postings"),
        Feeds(spark, tables_dir).exclusions, work, f"{work}/sink")
    query.awaitTermination()
    return jobs.read_failures(spark, f"{work}/sink")


def stream_area_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable area stock maintained by a stream over stock snapshot rows."""
    work = work_folder(spark, "stream_area_stock")
    query = jobs.start_area_stock_stream(spark, table_path(tables_dir, "stock_bins"), work, f"{work}/sink")
    query.awaitTermination()
    return jobs.read_area_stock(spark, f"{work}/sink")


def stream_despatch_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly goods-issue profile maintained by a stream over despatch postings."""
    work = work_folder(spark, "stream_despatch_hourly")
    query = jobs.start_hourly_stream(spark, table_path(tables_dir, "despatch_postings"), work, f"{work}/sink")
    query.awaitTermination()
    return jobs.read_hourly(spark, f"{work}/sink")
