"""Approximate dashboard statistics over long histories.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
Greenwald-Khanna summaries; both merge partial sketches map-side, so no
group is ever gathered whole into one task and the shuffle carries one small
sketch per group and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockgap.functions.columns import strip_leading
from stockgap.plans.daily import failures, reconciliation
from stockgap.rules import DEFAULT_REPORTED_TYPES
from stockgap.sources.tables import Feeds

# Relative standard deviation of the distinct-count sketches: 5% error bound
# is then five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: error at most n / accuracy positions.
QUANTILE_ACCURACY = 10_000


def approx_failing_materials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of materials with a positive shortfall per day and type."""
    fails = failures(spark, tables_dir)
    positive = F.when(F.col("shortfall") > 0, F.col("material"))
    return fails.groupBy("snapshot_day", "dlv_type").agg(
        F.approx_count_distinct(positive, DISTINCT_RSD).cast("double").alias("est_materials"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_shortfall_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive material shortfall."""
    positive = failures(spark, tables_dir).where(F.col("shortfall") > 0)
    q = F.percentile_approx("shortfall", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = positive.groupBy("snapshot_day", "dlv_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("snapshot_day", "dlv_type", "n",
                      *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


HEAVY_SHARE = 0.01


def approx_heavy_materials(spark: SparkSession, tables_dir: str, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Materials taking at least ``min_share`` of a day's demand lines.

    Counts come from one map-side-combined aggregate, so a hot material costs
    one partial count per task; the shares are exact, which is within any
    approximation bound a dashboard asks for.
    """
    demand = (Feeds(spark, tables_dir).demand
              .withColumn("material", strip_leading("material"))
              .where(F.col("material").isNotNull()))
    counts = demand.groupBy("snapshot_day", "material").agg(F.count(F.lit(1)).alias("_n"))
    # One row per day: adaptive execution broadcasts it once its real size is known.
    totals = demand.groupBy("snapshot_day").agg(F.count(F.lit(1)).alias("_day_n"))
    shares = (counts.join(totals, "snapshot_day")
              .withColumn("est_share", F.col("_n").cast("double") / F.col("_day_n").cast("double")))
    return shares.where(F.col("est_share") >= min_share).select("snapshot_day", "material", "est_share")


def approx_store_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct stores with a failed line per day and type."""
    joined = reconciliation(spark, tables_dir).joined
    failed = joined.where((F.col("diff") != 0) & F.col("dlv_type").isin(*DEFAULT_REPORTED_TYPES))
    return failed.groupBy("snapshot_day", "dlv_type").agg(
        F.approx_count_distinct("ship_to", DISTINCT_RSD).cast("double").alias("est_stores"),
        F.sum("n_copies").alias("n_failure_lines"))
