"""Shortfall over time: trends, weekly summaries, rolling totals, streaks, anomalies.

Windows here are partitioned by delivery type and material (or area) and ordered
by day, so a partition holds at most one row per history day; the day number
used for calendar ranges is plain integer arithmetic on the date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockgap.functions.columns import QTY
from stockgap.operators.outcomes import top_k, with_day_before
from stockgap.operators.report import area_summary, net_by_area, with_share
from stockgap.plans.attribution import shortfall_root_cause
from stockgap.plans.daily import allocation, failures
from stockgap.plans.lines import store_rates
from stockgap.sources.tables import Feeds


def day_number(col: str = "snapshot_day") -> Column:
    """Days since 1970-01-01, for calendar-day window ranges."""
    return F.datediff(F.col(col), F.lit("1970-01-01").cast("date"))


def area_report_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area summary row with the net of the same area and type the day before."""
    report = area_summary(allocation(spark, tables_dir)).select("snapshot_day", "dlv_type", "area", "net")
    return with_day_before(report, ["dlv_type", "area"], "net")


def area_report_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed units per area and type summed over each ISO week (Monday start)."""
    alloc = allocation(spark, tables_dir).withColumn("week_start", F.trunc("snapshot_day", "week"))
    keys = ("week_start", "dlv_type")
    totals = (alloc.groupBy(*keys, "area", "area_rank")
              .agg(F.sum("net").cast(QTY).alias("net"),
                   F.countDistinct("snapshot_day").cast("int").alias("n_days")))
    return with_share(totals, keys).select("week_start", "dlv_type", "area", "area_rank", "net",
                                           "share_pct", "n_days")


def area_report_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area summary with subtotals per day and type, per day, and overall."""
    report = area_summary(allocation(spark, tables_dir))
    rolled = report.rollup("snapshot_day", "dlv_type", "area").agg(
        F.sum("net").cast(QTY).alias("net"), F.count(F.lit(1)).alias("n_rows"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "snapshot_day", "dlv_type", "area", "net", "n_rows")


def rolling_shortfall_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each failure row with the shortfall of the same type and material over seven days."""
    fails = failures(spark, tables_dir).withColumn("_day", day_number())
    w = Window.partitionBy("dlv_type", "material").orderBy("_day").rangeBetween(-6, 0)
    return fails.select("snapshot_day", "dlv_type", "material", "shortfall",
                        F.sum("shortfall").over(w).cast("bigint").alias("shortfall_7d"),
                        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"))


CHRONIC_WINDOW_DAYS = 7
CHRONIC_MIN_DAYS = 5


def chronic_shortfall_materials(spark: SparkSession, tables_dir: str,
                                window_days: int = CHRONIC_WINDOW_DAYS,
                                min_days: int = CHRONIC_MIN_DAYS) -> DataFrame:
    """Materials short on at least ``min_days`` of the last ``window_days`` days."""
    last_day = Feeds(spark, tables_dir).demand.select(F.max("snapshot_day")).scalar()
    short = failures(spark, tables_dir).where(
        (F.col("shortfall") > 0)
        & (F.col("snapshot_day") > F.date_sub(last_day, window_days))
        & (F.col("snapshot_day") <= last_day))
    agg = short.groupBy("dlv_type", "material").agg(
        F.count(F.lit(1)).cast("int").alias("days_short"),
        F.sum("shortfall").cast("bigint").alias("units"),
        F.max("snapshot_day").alias("last_short_day"))
    return agg.where(F.col("days_short") >= min_days)


def material_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive short days per delivery type and material."""
    short = failures(spark, tables_dir).where(F.col("shortfall") > 0)
    by_day = Window.partitionBy("dlv_type", "material").orderBy("snapshot_day")
    runs = short.withColumn("_run", day_number() - F.row_number().over(by_day))
    streaks = runs.groupBy("dlv_type", "material", "_run").agg(
        F.count(F.lit(1)).cast("int").alias("streak_days"),
        F.min("snapshot_day").alias("streak_start"),
        F.max("snapshot_day").alias("streak_end"),
        F.sum("shortfall").cast("bigint").alias("streak_units"))
    per = Window.partitionBy("dlv_type", "material")
    with_total = streaks.withColumn("short_days", F.sum("streak_days").over(per).cast("int"))
    best = top_k(with_total, ["dlv_type", "material"],
                 [F.col("streak_days").desc(), F.col("streak_start").asc()], 1, rank_col="_pick")
    return best.select("dlv_type", "material", "streak_days", "streak_start", "streak_end",
                       "short_days", "streak_units")


ANOMALY_LOOKBACK_DAYS = 7
ANOMALY_SIGMAS = 3


def shortfall_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area summary rows far above the same area's level over the preceding week.

    Over the seven preceding calendar days (days without a row count as 0):
    mean and population standard deviation; a row is flagged when its net
    exceeds mean + 3 sd. Sums are exact decimals; only the final ratio is a double.
    """
    n = ANOMALY_LOOKBACK_DAYS
    first_day = Feeds(spark, tables_dir).demand.select(F.min("snapshot_day")).scalar()
    report = (net_by_area(allocation(spark, tables_dir)).where(F.col("net") > 0)
              .withColumn("_day", day_number()))
    w = Window.partitionBy("dlv_type", "area").orderBy("_day").rangeBetween(-n, -1)
    s = F.coalesce(F.sum("net").over(w), F.lit(0).cast(QTY))
    ss = F.coalesce(F.sum(F.col("net") * F.col("net")).over(w), F.lit(0).cast(QTY))
    stats = report.withColumn("_s", s).withColumn("_ss", ss)
    mean = F.col("_s").cast("double") / F.lit(float(n))
    var = (F.lit(n) * F.col("_ss") - F.col("_s") * F.col("_s")).cast("double") / F.lit(float(n * n))
    flagged = (stats.where(F.col("snapshot_day") >= F.date_add(first_day, n))
               .withColumn("mean_7d", mean)
               .withColumn("sd_7d", F.sqrt(var))
               .where(F.col("net").cast("double") > F.col("mean_7d") + F.lit(float(ANOMALY_SIGMAS)) * F.col("sd_7d")))
    z = F.when(F.col("sd_7d") != 0, (F.col("net").cast("double") - F.col("mean_7d")) / F.col("sd_7d"))
    return flagged.select("snapshot_day", "dlv_type", "area", "net", "mean_7d", "sd_7d", z.alias("z"))


# Weeks the store trend looks back over (the current week included), and the
# weekly change of failed-line share that counts as a trend (one point a week).
SERVICE_TREND_WEEKS = 4
SERVICE_TREND_SLOPE = 0.01


def store_service_trend(spark: SparkSession, tables_dir: str, weeks: int = SERVICE_TREND_WEEKS,
                        slope_limit: float = SERVICE_TREND_SLOPE) -> DataFrame:
    """Weekly failed-line share per store, with its slope over recent weeks and a trend flag.

    Weeks start on Monday. ``slope`` is the least-squares change of the share
    per week over the store's weeks in the last ``weeks`` calendar weeks;
    ``trend`` is ``new`` with fewer than two such weeks, else ``worsening`` or
    ``improving`` when the slope passes ``slope_limit`` either way, else
    ``steady``. ``prev_share`` is the share of the calendar week before.
    A store's window holds one row per week, whatever the store's volume.
    """
    weekly = (store_rates(spark, tables_dir)
              .withColumn("week_start", F.trunc("snapshot_day", "week"))
              .groupBy("week_start", "ship_to")
              .agg(F.count(F.lit(1)).cast("int").alias("n_days"),
                   F.sum("n_lines").alias("n_lines"), F.sum("n_failed").alias("n_failed")))
    week_no = (F.datediff(F.col("week_start"), F.lit("1970-01-05").cast("date")) / 7).cast("int")
    weekly = weekly.withColumns({
        "failed_share": F.col("n_failed").cast("double") / F.col("n_lines"),
        "_week": week_no,
    })
    by_store = Window.partitionBy("ship_to").orderBy("_week")
    recent = by_store.rangeBetween(-(weeks - 1), 0)
    slope = F.regr_slope(F.col("failed_share"), F.col("_week").cast("double")).over(recent)
    n_weeks = F.count(F.lit(1)).over(recent).cast("int")
    out = weekly.select("week_start", "ship_to", "n_days", "n_lines", "n_failed", "failed_share",
                        F.max("failed_share").over(by_store.rangeBetween(-1, -1)).alias("prev_share"),
                        slope.alias("slope"), n_weeks.alias("n_weeks"))
    trend = (F.when(F.col("n_weeks") < 2, F.lit("new"))
             .when(F.col("slope") > slope_limit, F.lit("worsening"))
             .when(F.col("slope") < -slope_limit, F.lit("improving"))
             .otherwise(F.lit("steady")))
    return out.withColumn("trend", trend)


def root_cause_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly shortfall per delivery type and root cause, with each cause's share of the week.

    Weeks start on Monday. ``n_materials`` counts short (day, material) rows
    of the cause; ``share_pct`` is the cause's shortfall units over all short
    units of the week and type. The share window sees at most one row per cause.
    """
    weekly = (shortfall_root_cause(spark, tables_dir)
              .withColumn("week_start", F.trunc("snapshot_day", "week"))
              .groupBy("week_start", "dlv_type", "cause")
              .agg(F.count(F.lit(1)).alias("n_materials"),
                   F.sum("shortfall").cast("bigint").alias("shortfall")))
    week = Window.partitionBy("week_start", "dlv_type")
    share = F.lit(100.0) * F.col("shortfall").cast("double") / F.sum("shortfall").over(week).cast("double")
    return weekly.select("week_start", "dlv_type", "cause", "n_materials", "shortfall", share.alias("share_pct"))
