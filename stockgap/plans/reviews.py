"""Reviews over the whole history: restated reports, stock that may not exist, the exclusions list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockgap.functions.columns import QTY, utc_date
from stockgap.operators.joins import join_lookup
from stockgap.operators.reconcile import excluded_stores
from stockgap.operators.restatement import restated_areas
from stockgap.operators.stock import area_stock
from stockgap.plans.attribution import bins_to_check
from stockgap.plans.trends import day_number
from stockgap.session import work_folder
from stockgap.sinks.history import issue_versions
from stockgap.sources.tables import Feeds

PHANTOM_MIN_DAYS = 2


def restated_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every day's area report, as known on each day since."""
    feeds = Feeds(spark, tables_dir)
    return restated_areas(feeds.demand, feeds.despatch, feeds.exclusions, area_stock(feeds.stock))


def restated_area_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue the versions of each day's area report side by side and return them."""
    return issue_versions(restated_reports(spark, tables_dir), work_folder(spark, "restated"))


def phantom_stock_bins(spark: SparkSession, tables_dir: str, min_days: int = PHANTOM_MIN_DAYS) -> DataFrame:
    """Bins with recorded stock that the report blames on ``min_days`` consecutive days or more.

    Stores stay short of a product although its bin should hold some, so the stock may
    not be there; staff count these bins first.
    """
    place = ["material", "storage_type", "storage_bin"]
    last_snapshot = Feeds(spark, tables_dir).stock.select(F.max("snapshot_day")).scalar()
    # A bin's stock is the same for both delivery types, or one of them ignores the bin.
    blamed = (bins_to_check(spark, tables_dir).where(F.col("bin_avail") > 0)
              .groupBy(*place, "area", "snapshot_day").agg(F.max("bin_avail").alias("avail"), F.sum("area_net").alias("area_net")))
    in_order = Window.partitionBy(*place).orderBy("snapshot_day")
    runs = blamed.withColumn("run", day_number() - F.row_number().over(in_order))
    return (runs.groupBy(*place, "area", "run").agg(
                F.min("snapshot_day").alias("first_day"), F.max("snapshot_day").alias("last_day"),
                F.count("*").cast("int").alias("n_days"),
                F.min_by("avail", "snapshot_day").alias("first_avail"), F.max_by("avail", "snapshot_day").alias("last_avail"),
                (F.min("avail") == F.max("avail")).alias("unchanged"), F.sum("area_net").cast(QTY).alias("area_units"))
            .where(F.col("n_days") >= min_days)
            .select(*place, "area", "first_day", "last_day", "n_days", "first_avail", "last_avail", "unchanged",
                    (F.col("last_day") == last_snapshot).alias("ongoing"), "area_units"))


def exclusion_list_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stores to take off the exclusions list and which to put on it, by how they are served.

    A store is served on a day when anything was sent that day for one of its deliveries
    of the day, whichever export reported it.
    """
    feeds = Feeds(spark, tables_dir)
    ordered = (feeds.demand.where(F.col("delivery").isNotNull() & F.col("ship_to").isNotNull() & (F.col("dlv_qty") > 0))
               .select("snapshot_day", "delivery", "ship_to").distinct())
    sent = (feeds.despatch.where((F.col("quantity") < 0) & F.col("reference").isNotNull())
            .select(utc_date("posted_at").alias("snapshot_day"), F.col("reference").alias("delivery"), F.lit(True).alias("sent"))
            .distinct())
    days = (ordered.join(sent, ["snapshot_day", "delivery"], "left")
            .groupBy("ship_to", "snapshot_day").agg(F.max("sent").alias("served")))
    # The set holds at most one entry per day of history.
    stores = days.groupBy("ship_to").agg(
        F.collect_set("snapshot_day").alias("days"), F.count("served").cast("int").alias("served_days"),
        F.max(F.when(F.col("served"), F.col("snapshot_day"))).alias("last_served"))
    unserved = F.size(F.filter("days", lambda day: F.col("last_served").isNull() | (day > F.col("last_served"))))
    listed = excluded_stores(feeds.exclusions).withColumn("listed", F.lit(True))
    reviewed = (join_lookup(stores, listed, "ship_to", "left", bound=feeds.exclusions)
                .withColumns({"listed": F.coalesce("listed", F.lit(False)), "unserved_days": unserved}))
    advice = (F.when(F.col("listed") & (F.col("unserved_days") == 0), "remove")
              .when(~F.col("listed") & (F.col("served_days") == 0), "add").otherwise("keep"))
    return reviewed.select("ship_to", "listed", F.size("days").alias("demand_days"), "served_days", "last_served",
                           "unserved_days", advice.alias("advice"))
