"""The area summary: attributed shortfall units per warehouse area.

Nets are summed over every allocation row, including those the detail export
hides because nothing remained to explain: a negative bin can reopen shortfall
there and that still counts in the summary. Areas whose total is not positive
are left out; shares and labels are computed over what is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockgap.functions.columns import QTY, area_label, percent_label

REPORT_COLUMNS = ["snapshot_day", "dlv_type", "area", "area_rank", "net", "share_pct",
                  "label", "percent_label"]


def net_by_area(allocation: DataFrame, keys=("snapshot_day", "dlv_type")) -> DataFrame:
    """Sum of net per period, delivery type and area (all rows, not only positive)."""
    return (allocation.groupBy(*keys, "area", "area_rank")
            .agg(F.sum("net").cast(QTY).alias("net")))


def with_share(totals: DataFrame, keys=("snapshot_day", "dlv_type")) -> DataFrame:
    """Keep positive areas and add their share of the kept total as a double."""
    kept = totals.where(F.col("net") > 0)
    total = F.sum("net").over(Window.partitionBy(*keys))
    return (kept.withColumn("_total", total)
            .withColumn("share_pct", F.lit(100.0) * F.col("net").cast("double")
                        / F.col("_total").cast("double")))


def area_summary(allocation: DataFrame) -> DataFrame:
    """Per day, delivery type and positive area: net, share and chart labels."""
    shared = with_share(net_by_area(allocation))
    return (shared
            .withColumn("label", area_label("area", "net"))
            .withColumn("percent_label", percent_label("net", "_total"))
            .select(*REPORT_COLUMNS))


def area_order(df: DataFrame) -> DataFrame:
    """Summary rows in priority order, not by size."""
    return df.orderBy("snapshot_day", "dlv_type", "area_rank")
