"""Attribution of each material's shortfall to warehouse areas.

Areas are searched in priority order. Each area explains as much of what is
still unexplained as its stock allows; whatever no area explains is put on a
``NoStock`` row. Shortfall and stock can both be negative (over-despatch,
negative bin stock), which rules out the usual ``least(stock, need - stock so
far)`` shortcut. The recursion

    remaining[1] = D,  net[i] = min(remaining[i], a[i]),  remaining[i+1] = remaining[i] - net[i]

has the exact closed form

    remaining[i] = max(D, S[1], ..., S[i-1]) - S[i-1]      with S[i] = a[1] + ... + a[i],

so the whole attribution is two running window aggregates over a partition of
at most one row per area: no Python, no loop, no skew (a material has at most
thirteen areas).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockgap.functions.columns import QTY
from stockgap.rules import DEFAULT_RULES, AttributionRules

KEYS = ["snapshot_day", "dlv_type", "material"]
ALLOCATION_COLUMNS = ["snapshot_day", "dlv_type", "kind", "material", "area", "area_rank",
                      "match", "remaining", "avail", "net"]


def allocate(failures: DataFrame, area_stock: DataFrame,
             rules: AttributionRules = DEFAULT_RULES, keep_shortfall: bool = False,
             versions: tuple[str, ...] = ()) -> DataFrame:
    """Allocation rows for every failure row, including rows with nothing remaining.

    ``failures``: snapshot_day, dlv_type, material, shortfall.
    ``area_stock``: snapshot_day, dlv_type, material, area, area_rank, avail.
    Returns the columns of ``ALLOCATION_COLUMNS``; ``kind`` is ``unmatched`` (no
    area stock), ``stock`` (one row per area) or ``residual`` (the uncovered rest).
    ``keep_shortfall`` carries the material's ``shortfall`` on every row. ``versions``
    names columns of ``failures`` that tell several rows of a material apart; each
    gets an allocation of its own over the same stock, and the columns are carried.
    """
    joined = failures.join(area_stock, KEYS, "left")
    w = Window.partitionBy(*KEYS, *versions).orderBy("area_rank")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    demand = F.col("shortfall").cast(QTY)
    step1 = joined.withColumns({"_cum": F.sum("avail").over(upto),
                                "_last": F.lead("area_rank").over(w).isNull()})
    step2 = step1.withColumn("_peak", F.max("_cum").over(before))
    remaining = (F.greatest(demand, F.col("_peak")) - (F.col("_cum") - F.col("avail"))).cast(QTY)
    step3 = step2.withColumns({"_remaining": remaining,
                               "_net": F.least(remaining, F.col("avail")).cast(QTY),
                               "_excess": (remaining - F.col("avail")).cast(QTY)})

    matched = F.col("area").isNotNull()
    null_qty = F.lit(None).cast(QTY)
    no_stock = F.lit(rules.no_stock_area)
    no_rank = F.lit(rules.no_stock_rank)

    def row(kind, area, rank, match, rem, avail, net):
        return F.struct(F.lit(kind).alias("kind"), area.alias("area"), rank.cast("int").alias("area_rank"),
                        F.lit(match).alias("match"), rem.alias("remaining"), avail.alias("avail"),
                        net.alias("net"))

    unmatched_row = row("unmatched", no_stock, no_rank, "left_only", demand, null_qty, demand)
    stock_row = row("stock", F.col("area"), F.col("area_rank"), "both",
                    F.col("_remaining"), F.col("avail"), F.col("_net"))
    residual_row = row("residual", no_stock, no_rank, "left_only",
                       F.col("_excess"), null_qty, F.col("_excess"))
    rows = F.when(~matched, F.array(unmatched_row)).otherwise(
        F.when(F.col("_last") & (F.col("_excess") > 0), F.array(stock_row, residual_row))
        .otherwise(F.array(stock_row)))
    extra = [*versions, *(["shortfall"] if keep_shortfall else [])]
    return (step3.select(*KEYS, *extra, F.inline(rows))
            .select(*ALLOCATION_COLUMNS, *extra))


def allocation_detail(allocation: DataFrame) -> DataFrame:
    """The detail export: allocation rows that still had something to explain."""
    return allocation.where(F.col("remaining") != 0)


def kind_rank(kind: str = "kind"):
    """Sort key putting unmatched rows first, then stock rows, then residuals."""
    c = F.col(kind)
    return (F.when(c == "unmatched", F.lit(0)).when(c == "stock", F.lit(1)).otherwise(F.lit(2)))


def detail_order(df: DataFrame) -> DataFrame:
    """Rows in report order: unmatched, stock, residual; then material; then area rank."""
    return df.orderBy("snapshot_day", "dlv_type", kind_rank(), "material", "area_rank")
