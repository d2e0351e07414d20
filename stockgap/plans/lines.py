"""Line- and delivery-level views of the reconciliation.

These jobs open up what the daily shortfall totals hide: every joined line and
its outcome, deliveries by status, postings nothing matched, and per-store and
per-type rates. All of them build on the same reconciliation stages as
``reconcile_failures`` so their numbers agree with it by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockgap.functions.columns import utc_date
from stockgap.operators.outcomes import line_outcomes, top_k
from stockgap.operators.reconcile import (
    Reconciliation,
    complete_postings,
    expand_copies,
    shortfall_by_material,
)
from stockgap.plans.daily import reconciliation
from stockgap.rules import DEFAULT_REPORTED_TYPES

LINE_COLUMNS = ["snapshot_day", "delivery", "dlv_type", "ship_to", "material", "dlv_qty",
                "quantity", "diff", "match"]


def failures_all_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortfall per day, delivery type and material over every delivery type."""
    return shortfall_by_material(reconciliation(spark, tables_dir).joined, dlv_types=None)


def _joined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined lines with one row per exported copy, in the original report's columns."""
    return expand_copies(reconciliation(spark, tables_dir).joined.select(*LINE_COLUMNS, "n_copies"))


def failure_line_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failure line (diff not 0) of every delivery type."""
    return failure_lines(reconciliation(spark, tables_dir).joined)


def failure_lines(joined: DataFrame) -> DataFrame:
    """The failure lines among weighted joined lines, one row per exported copy."""
    return expand_copies(joined.where(F.col("diff") != 0).select(*LINE_COLUMNS, "n_copies"))


def line_reconciliation_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every joined line with its status: fulfilled, short or over."""
    d = F.col("diff")
    status = F.when(d == 0, "fulfilled").when(d > 0, "short").otherwise("over")
    return _joined_lines(spark, tables_dir).withColumn("status", status)


def over_despatch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined lines that received more than ordered, with the units over."""
    rec = reconciliation(spark, tables_dir)
    over = rec.joined.where(F.col("diff") < 0).select(*LINE_COLUMNS, "n_copies")
    return (expand_copies(over).withColumn("over_units", -F.col("diff")).drop("match"))


def delivery_fulfilment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery of each day as complete, short, over or not despatched."""
    lines = line_outcomes(reconciliation(spark, tables_dir).joined)
    n = F.col("n_copies")
    per = lines.groupBy("snapshot_day", "delivery").agg(
        F.min("dlv_type").alias("dlv_type"),
        F.sum(n).alias("n_lines"),
        F.sum(F.col("dlv_qty") * n).alias("ordered"),
        F.sum(F.col("short_units") * n).alias("short_units"),
        F.sum(F.col("over_units") * n).alias("over_units"),
        F.max("matched").alias("_matched"),
        F.min("all_zero").alias("_all_zero"),
        F.max("any_short").alias("_any_short"),
    )
    status = (F.when(~F.col("_matched"), "not_despatched")
              .when(F.col("_all_zero"), "complete")
              .when(~F.col("_any_short"), "over")
              .otherwise("short"))
    return per.select("snapshot_day", "delivery", "dlv_type", "n_lines", "ordered",
                      "short_units", "over_units", status.alias("status"))


def orphan_despatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct postings no usable demand line of the day matches, with the reason."""
    rec = reconciliation(spark, tables_dir)
    counted = (complete_postings(rec.despatch)
               .groupBy("snapshot_day", "reference", "material", "quantity")
               .agg(F.count(F.lit(1)).alias("n_rows")))
    usable = rec.usable
    line_keys = (usable.select("snapshot_day", F.col("delivery").alias("reference"), "material")
                 .distinct())
    deliveries = (usable.select("snapshot_day", F.col("delivery").alias("reference"))
                  .distinct().withColumn("_known", F.lit(True)))
    orphans = counted.join(line_keys, ["snapshot_day", "reference", "material"], "left_anti")
    reason = F.when(F.col("_known"), "unknown_material").otherwise("unknown_delivery")
    return (orphans.join(deliveries, ["snapshot_day", "reference"], "left")
            .select("snapshot_day", "reference", "material", "quantity", "n_rows",
                    reason.alias("reason")))


def despatch_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of usable ZLFA and ZLFS lines that found a posting, per day and type."""
    lines = line_outcomes(reconciliation(spark, tables_dir).joined)
    n = F.col("n_copies")
    per = (lines.where(F.col("dlv_type").isin(*DEFAULT_REPORTED_TYPES))
           .groupBy("snapshot_day", "dlv_type")
           .agg(F.sum(n).alias("n_lines"),
                F.sum(F.when(F.col("matched"), n).otherwise(0)).alias("n_matched")))
    return per.withColumn("match_rate", F.col("n_matched").cast("double") / F.col("n_lines"))


def daily_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered units, net shortfall and fill rate per day and reported type."""
    rec = reconciliation(spark, tables_dir)
    n = F.col("n_copies")
    ordered = (rec.lines.where(F.col("dlv_type").isin(*DEFAULT_REPORTED_TYPES))
               .groupBy("snapshot_day", "dlv_type")
               .agg(F.sum(n).alias("n_lines"), F.sum(F.col("dlv_qty") * n).alias("ordered")))
    short = (rec.failures().groupBy("snapshot_day", "dlv_type")
             .agg(F.sum("shortfall").alias("shortfall"),
                  F.count(F.when(F.col("shortfall") > 0, F.lit(1))).alias("n_failed_materials")))
    out = ordered.join(short, ["snapshot_day", "dlv_type"], "left")
    fill = F.when(F.col("ordered") != 0,
                  F.lit(1.0) - F.col("shortfall").cast("double") / F.col("ordered").cast("double"))
    return (out.withColumn("shortfall", F.coalesce("shortfall", F.lit(0)).cast("bigint"))
            .withColumn("n_failed_materials", F.coalesce("n_failed_materials", F.lit(0)).cast("bigint"))
            .withColumn("fill_rate", fill)
            .select("snapshot_day", "dlv_type", "n_lines", "ordered", "shortfall",
                    "n_failed_materials", "fill_rate"))


def store_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and store over ZLFA and ZLFS lines: lines, failed lines, units short and over."""
    lines = line_outcomes(reconciliation(spark, tables_dir).joined)
    n = F.col("n_copies")
    per = (lines.where(F.col("dlv_type").isin(*DEFAULT_REPORTED_TYPES))
           .groupBy("snapshot_day", "ship_to")
           .agg(F.sum(n).alias("n_lines"),
                F.sum(F.col("n_failed") * n).alias("n_failed"),
                F.sum(F.col("short_units") * n).alias("short_units"),
                F.sum(F.col("over_units") * n).alias("over_units")))
    return per.withColumn("failed_share", F.col("n_failed").cast("double") / F.col("n_lines"))


def store_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and store: lines, failed lines, units short and over, failed share."""
    return store_rates(spark, tables_dir).select(
        "snapshot_day", "ship_to", "n_lines", "n_failed", "short_units", "over_units", "failed_share")


def top_short_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stores losing the most units to failed despatch each day."""
    rates = store_rates(spark, tables_dir).where(F.col("short_units") > 0)
    ranked = top_k(rates, ["snapshot_day"], [F.col("short_units").desc(), F.col("ship_to").asc()], 10)
    return ranked.select("snapshot_day", F.col("rank").cast("int").alias("rank"), "ship_to",
                         "short_units", "n_failed", "n_lines")


def top_short_materials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty materials with the largest shortfall per day and reported type."""
    failures = reconciliation(spark, tables_dir).failures()
    positive = (failures.groupBy("snapshot_day", "dlv_type")
                .agg(F.sum(F.when(F.col("shortfall") > 0, F.col("shortfall"))).alias("_positive")))
    ranked = top_k(failures, ["snapshot_day", "dlv_type"],
                   [F.col("shortfall").desc(), F.col("material").asc()], 20)
    share = F.lit(100.0) * F.col("shortfall").cast("double") / F.col("_positive").cast("double")
    return (ranked.join(positive, ["snapshot_day", "dlv_type"], "left")
            .select("snapshot_day", "dlv_type", F.col("rank").cast("int").alias("rank"), "material",
                    "shortfall", share.alias("share_pct")))


def late_credit(rec: Reconciliation) -> DataFrame:
    """Units sent by postings made on a day but reported in a later export, per day, type and material.

    Distinct (mat_doc, doc_item) postings are credited to the day of their UTC
    posting date when one of that day's usable lines has their delivery and
    material (per delivery type of such lines).
    """
    posted = utc_date("posted_at")
    late = (complete_postings(rec.despatch)
            .where(posted < F.col("snapshot_day"))
            .dropDuplicates(["mat_doc", "doc_item"])
            .select(posted.alias("snapshot_day"), F.col("reference").alias("delivery"), "material", "quantity"))
    line_keys = rec.usable.select("snapshot_day", "delivery", "material", "dlv_type").distinct()
    return (late.join(line_keys, ["snapshot_day", "delivery", "material"])
            .groupBy("snapshot_day", "dlv_type", "material")
            .agg((-F.sum("quantity")).cast("bigint").alias("late_units")))


def shortfall_after_late_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily shortfall re-credited with postings reported in a later export.

    A goods issue posted late in the evening is reported in the next day's
    despatch export, so the day it belongs to counts its line as short. Per
    reconcile_failures row: late_units = units sent (negated quantity) by the
    distinct (mat_doc, doc_item) postings whose UTC posting date is the row's
    day, reported in a later export, for a delivery and material of one of
    the day's usable lines of that delivery type; adjusted_shortfall =
    shortfall - late_units.
    """
    rec = reconciliation(spark, tables_dir)
    out = rec.failures().join(late_credit(rec), ["snapshot_day", "dlv_type", "material"], "left")
    late_units = F.coalesce(F.col("late_units"), F.lit(0)).cast("bigint")
    return out.select("snapshot_day", "dlv_type", "material", "shortfall", late_units.alias("late_units"),
                      (F.col("shortfall") - late_units).alias("adjusted_shortfall"))
