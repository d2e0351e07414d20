"""The daily shortfall report as jobs over a tables folder.

Every function here takes a ``SparkSession`` and the folder holding the
history tables (``demand_lines``, ``despatch_postings``, ``stock_bins``,
``store_exclusions``) and returns a lazy ``DataFrame`` over every snapshot
day in them. Nothing is collected; callers write or display the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockgap.operators.allocation import allocate, allocation_detail
from stockgap.operators.reconcile import Reconciliation
from stockgap.operators.report import area_order, area_summary
from stockgap.operators.stock import area_stock
from stockgap.rules import DEFAULT_RULES, AttributionRules
from stockgap.sources.tables import Feeds


def reconciliation(spark: SparkSession, tables_dir: str) -> Reconciliation:
    feeds = Feeds(spark, tables_dir)
    return Reconciliation(feeds.demand, feeds.despatch, feeds.exclusions)


def failures(spark: SparkSession, tables_dir: str, rules: AttributionRules = DEFAULT_RULES) -> DataFrame:
    """Daily shortfall per reported delivery type and material."""
    return reconciliation(spark, tables_dir).failures(rules.reported_types)


def allocation(spark: SparkSession, tables_dir: str, rules: AttributionRules = DEFAULT_RULES) -> DataFrame:
    """Allocation rows of both reported delivery types, rows with nothing remaining included."""
    stock = area_stock(Feeds(spark, tables_dir).stock, rules)
    return allocate(failures(spark, tables_dir, rules), stock, rules)


def reconcile_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undespatched units per day, delivery type (ZLFA, ZLFS) and material."""
    return failures(spark, tables_dir)


def stock_stage_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable bin stock per day, delivery type, material and area."""
    return area_stock(Feeds(spark, tables_dir).stock)


def attribute_shortfall(spark: SparkSession, tables_dir: str, dlv_type: str) -> DataFrame:
    """The allocation detail of one delivery type (rows with remaining 0 omitted)."""
    alloc = allocation(spark, tables_dir)
    return allocation_detail(alloc.where(alloc.dlv_type == dlv_type))


def attribute_shortfall_zlfa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocation detail of ZLFA failures under the ZLFA bin rules."""
    return attribute_shortfall(spark, tables_dir, "ZLFA")


def attribute_shortfall_zlfs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocation detail of ZLFS failures under the ZLFS bin rules."""
    return attribute_shortfall(spark, tables_dir, "ZLFS")


def area_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and delivery type: attributed units per area with share and labels, in search order."""
    return area_order(area_summary(allocation(spark, tables_dir)))
