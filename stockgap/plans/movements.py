"""Jobs over goods movements by the day they were posted, whichever export reported them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockgap.operators import postings
from stockgap.plans.daily import failures
from stockgap.sources.tables import Feeds


def true_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units truly not despatched per day, delivery type and material, beside the reported shortfall."""
    feeds = Feeds(spark, tables_dir)
    missing = postings.missing_by_totals(feeds.demand, feeds.despatch, feeds.exclusions)
    return postings.shortfall_beside_report(missing, failures(spark, tables_dir))


def stock_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and material: stock change since the day before, postings, and what they leave unexplained."""
    feeds = Feeds(spark, tables_dir)
    return postings.stock_balance(feeds.stock, feeds.despatch)
