"""Views built on the shortfall attribution: what-if orders, explanations, walk lists.

All jobs start from the allocation of both reported delivery types with the
rows that had nothing left to explain still included, since those rows can
carry a negative net that the area summary counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockgap.functions.columns import QTY
from stockgap.operators.allocation import allocate, allocation_detail
from stockgap.operators.missing_units import locate_missing_units, missing_by_delivery
from stockgap.operators.outcomes import top_k
from stockgap.operators.replenishment import draw_from_bins
from stockgap.operators.report import area_summary
from stockgap.operators.stock import area_stock, bin_stock
from stockgap.plans.daily import allocation, failures, reconciliation
from stockgap.plans.lines import late_credit
from stockgap.rules import DEFAULT_RULES
from stockgap.sources.tables import Feeds

# What-if search order used when none is given: from goods-in back to despatch,
# the default stock-area order reversed.
REVERSED_PRIORITY = tuple(reversed(DEFAULT_RULES.stock_areas))

# Reserve areas a ZLFA pick face is replenished from.
RESERVE_AREAS = ("Mezz", "PBS")

# Calendar days of demand the stock cover is measured against (the day itself included).
COVER_DAYS = 7


def allocation_custom_priority(spark: SparkSession, tables_dir: str,
                               priority=REVERSED_PRIORITY) -> DataFrame:
    """The full allocation of both types with areas searched in ``priority`` order."""
    rules = DEFAULT_RULES.with_priority(priority)
    return allocation(spark, tables_dir, rules)


def shortfall_explained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per failing material: units the stock explains and units left as NoStock."""
    stock = area_stock(Feeds(spark, tables_dir).stock)
    alloc = allocate(failures(spark, tables_dir), stock, keep_shortfall=True)
    is_stock = F.col("kind") == "stock"
    no_stock = F.col("area") == DEFAULT_RULES.no_stock_area
    zero = F.lit(0).cast(QTY)
    return alloc.groupBy("snapshot_day", "dlv_type", "material", "shortfall").agg(
        F.coalesce(F.sum(F.when(is_stock, F.col("net"))), zero).cast(QTY).alias("stock_units"),
        F.coalesce(F.sum(F.when(no_stock, F.col("net"))), zero).cast(QTY).alias("nostock_units"),
        F.count(F.when(is_stock, F.lit(1))).cast("int").alias("n_areas"),
    )


def _area_column(area: str) -> str:
    return "a_" + area.lower().replace("-", "_")


def material_area_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per failing material with its attributed units per area."""
    alloc = allocation(spark, tables_dir)
    areas = list(DEFAULT_RULES.stock_areas) + [DEFAULT_RULES.no_stock_area]
    sums = [F.sum(F.when(F.col("area") == a, F.col("net"))).cast(QTY).alias(_area_column(a))
            for a in areas]
    return alloc.groupBy("snapshot_day", "dlv_type", "material").agg(
        *sums, F.sum("net").cast(QTY).alias("total"))


def bins_to_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted bin in an area the attribution blames, as a floor walk list."""
    bins = bin_stock(Feeds(spark, tables_dir).stock)
    blamed = (allocation(spark, tables_dir)
              .where((F.col("kind") == "stock") & (F.col("net") > 0))
              .select("snapshot_day", "dlv_type", "material", "area", F.col("net").alias("area_net")))
    return (bins.join(blamed, ["snapshot_day", "dlv_type", "material", "area"])
            .select("snapshot_day", "dlv_type", "material", "area", "storage_type", "storage_bin",
                    "bin_avail", "area_net"))


def replenishment_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bins to move from the reserve areas to the pick face for each ZLFA gap, oldest placement first.

    A gap is what the attribution finds in a reserve area; its bins are emptied in
    order until the gap is covered, the last one in part if need be.
    """
    stock = Feeds(spark, tables_dir).stock
    gaps = (allocation(spark, tables_dir)
            .where((F.col("dlv_type") == "ZLFA") & (F.col("kind") == "stock") & F.col("area").isin(*RESERVE_AREAS)
                   & (F.col("net") > 0))
            .select("snapshot_day", "material", "area", F.col("net").alias("needed")))
    bins = bin_stock(stock).where((F.col("dlv_type") == "ZLFA") & (F.col("bin_avail") > 0))
    return draw_from_bins(gaps, bins, ["snapshot_day", "material", "area"])


def delivery_missing_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each delivery's missing units are: one row per delivery, store, material and area."""
    missing = missing_by_delivery(reconciliation(spark, tables_dir).joined)
    return locate_missing_units(missing, area_stock(Feeds(spark, tables_dir).stock))


def shared_stock_double_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area stock of a material that both delivery types' attributions draw on."""
    drawn = allocation(spark, tables_dir).where((F.col("kind") == "stock") & (F.col("net") > 0))

    def pick(value: str, t: str):
        return F.max(F.when(F.col("dlv_type") == t, F.col(value))).cast(QTY).alias(f"{value}_{t.lower()}")

    both = (drawn.groupBy("snapshot_day", "material", "area")
            .agg(pick("net", "ZLFA"), pick("net", "ZLFS"), pick("avail", "ZLFA"), pick("avail", "ZLFS"))
            .where(F.col("net_zlfa").isNotNull() & F.col("net_zlfs").isNotNull()))
    over = F.col("net_zlfa") + F.col("net_zlfs") - F.greatest("avail_zlfa", "avail_zlfs")
    return both.withColumn("overclaim", F.greatest(F.lit(0).cast(QTY), over).cast(QTY)).select(
        "snapshot_day", "material", "area", "net_zlfa", "net_zlfs", "avail_zlfa", "avail_zlfs", "overclaim")


AUDIT_SAMPLE_SIZE = 5
AUDIT_SEED = 20261102


def audit_sample_failures(spark: SparkSession, tables_dir: str, per_stratum: int = AUDIT_SAMPLE_SIZE,
                          seed: int = AUDIT_SEED) -> DataFrame:
    """Up to ``per_stratum`` random detail rows per day, delivery type and area.

    Each row's draw is a seeded hash of its key, so every row of a stratum is
    equally likely, strata are sampled independently, the same seed repeats
    the choice whatever the partitioning, and no stratum is ever gathered
    whole into one task (the row-number limit is applied before the shuffle).
    """
    detail = allocation_detail(allocation(spark, tables_dir))
    draw = F.xxhash64(F.lit(seed), "snapshot_day", "dlv_type", "material", "area")
    picked = top_k(detail.withColumn("_draw", draw), ["snapshot_day", "dlv_type", "area"],
                   [F.col("_draw"), F.col("material")], per_stratum, rank_col="_pick")
    return picked.select("snapshot_day", "dlv_type", "area", "material", "kind", "remaining", "avail", "net")


def backfill_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per demand day: failures, shortfall, allocation, detail and report row counts."""
    days = Feeds(spark, tables_dir).demand.select("snapshot_day").distinct()
    return run_summary(days, failures(spark, tables_dir), allocation(spark, tables_dir))


def run_summary(days: DataFrame, fails: DataFrame, alloc: DataFrame) -> DataFrame:
    """One row per day of ``days`` with the sizes of its failures, allocation and area report."""
    f = fails.groupBy("snapshot_day").agg(F.count(F.lit(1)).alias("n_failures"),
                                          F.sum("shortfall").alias("shortfall_units"))
    a = alloc.groupBy("snapshot_day").agg(
        F.count(F.lit(1)).alias("n_allocation"),
        F.count(F.when(F.col("remaining") != 0, F.lit(1))).alias("n_detail"),
        F.sum(F.when(F.col("area") == DEFAULT_RULES.no_stock_area, F.col("net"))).alias("nostock_units"))
    r = area_summary(alloc).groupBy("snapshot_day").agg(F.count(F.lit(1)).alias("n_report"))
    out = days.join(f, "snapshot_day", "left").join(a, "snapshot_day", "left").join(r, "snapshot_day", "left")
    z = F.lit(0)
    return out.select(
        "snapshot_day",
        F.coalesce("n_failures", z).cast("bigint").alias("n_failures"),
        F.coalesce("shortfall_units", z).cast("bigint").alias("shortfall_units"),
        F.coalesce("n_allocation", z).cast("bigint").alias("n_allocation"),
        F.coalesce("n_detail", z).cast("bigint").alias("n_detail"),
        F.coalesce("n_report", z).cast("bigint").alias("n_report"),
        F.coalesce("nostock_units", z.cast(QTY)).cast(QTY).alias("nostock_units"),
    )


def area_pick_face_gaps(spark: SparkSession, tables_dir: str, reserve=RESERVE_AREAS,
                        dlv_type: str = "ZLFA") -> DataFrame:
    """Materials short for ``dlv_type`` while a reserve area holds their stock: a replenishment list.

    Per day and material with a positive shortfall and positive usable stock
    (after the type's bin exclusions) in at least one reserve area: the stock
    of each reserve area (``<area>_avail``), the units the attribution places
    there (``<area>_net``), and ``replenish_units``, the shortfall capped by
    the positive reserve stock.
    """
    zero = F.lit(0).cast(QTY)
    reserve_rows = (allocation(spark, tables_dir)
                    .where((F.col("dlv_type") == dlv_type) & (F.col("kind") == "stock")
                           & F.col("area").isin(*reserve)))
    aggs = []
    for area in reserve:
        here = F.col("area") == area
        name = area.lower()
        aggs.append(F.coalesce(F.sum(F.when(here, F.col("avail"))), zero).cast(QTY).alias(f"{name}_avail"))
        aggs.append(F.coalesce(F.sum(F.when(here, F.col("net"))), zero).cast(QTY).alias(f"{name}_net"))
    per_material = reserve_rows.groupBy("snapshot_day", "material").agg(*aggs)
    short = (failures(spark, tables_dir).where((F.col("dlv_type") == dlv_type) & (F.col("shortfall") > 0))
             .select("snapshot_day", "material", "shortfall"))
    avails = [F.col(f"{a.lower()}_avail") for a in reserve]
    positive = sum((F.greatest(c, zero) for c in avails[1:]), F.greatest(avails[0], zero))
    stocked = avails[0] > 0
    for c in avails[1:]:
        stocked = stocked | (c > 0)
    out = short.join(per_material, ["snapshot_day", "material"]).where(stocked)
    return out.withColumn("replenish_units", F.least(F.col("shortfall").cast(QTY), positive).cast(QTY))


def stock_cover_days(spark: SparkSession, tables_dir: str, days: int = COVER_DAYS) -> DataFrame:
    """Days of recent demand each stock position covers, per day, delivery type and material.

    A position is a material with usable stock for the type that day (summed
    over areas, after the type's bin exclusions). ``ordered_units`` is what
    usable lines of the type and material ordered over the ``days`` calendar
    days ending that day, ``avg_daily`` that total over ``days`` (days without
    demand count as zero), and ``cover_days`` the stock, floored at zero,
    over ``avg_daily`` (null without demand). Each day's ordered total is counted towards the
    ``days`` days it falls in, so no window or per-material sort is needed.
    """
    stock = (area_stock(Feeds(spark, tables_dir).stock)
             .groupBy("snapshot_day", "dlv_type", "material")
             .agg(F.sum("avail").cast(QTY).alias("stock_units")))
    lines = reconciliation(spark, tables_dir).lines.where(F.col("dlv_type").isin(*DEFAULT_RULES.reported_types))
    daily = (lines.groupBy("snapshot_day", "dlv_type", "material")
             .agg(F.sum(F.col("dlv_qty") * F.col("n_copies")).alias("ordered")))
    spread = daily.select(
        F.explode(F.sequence(F.col("snapshot_day"), F.date_add("snapshot_day", days - 1))).alias("snapshot_day"),
        "dlv_type", "material", "ordered")
    recent = (spread.groupBy("snapshot_day", "dlv_type", "material")
              .agg(F.sum("ordered").cast("bigint").alias("ordered_units")))
    out = stock.join(recent, ["snapshot_day", "dlv_type", "material"], "left")
    ordered = F.coalesce(F.col("ordered_units"), F.lit(0)).cast("bigint")
    avg = ordered.cast("double") / F.lit(float(days))
    cover = F.when(avg > 0, F.greatest(F.col("stock_units").cast("double"), F.lit(0.0)) / avg)
    return out.select("snapshot_day", "dlv_type", "material", "stock_units", ordered.alias("ordered_units"),
                      avg.alias("avg_daily"), cover.alias("cover_days"))


def shortfall_root_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each material with a positive shortfall was short, per day and delivery type.

    ``late_units`` are units sent that day but reported in a later export;
    ``stock_units`` and ``nostock_units`` are what the attribution places in
    stock areas and in NoStock; ``primary_area`` is the area holding the
    largest positive share (the higher-priority area on ties). ``cause`` is
    ``reported_late`` when late postings cover the whole shortfall, else
    ``no_stock`` when no area holds any of it, else ``stock_in_area``.
    """
    rules = DEFAULT_RULES
    rec = reconciliation(spark, tables_dir)
    short = rec.failures().where(F.col("shortfall") > 0)
    keys = ["snapshot_day", "dlv_type", "material"]
    zero = F.lit(0).cast(QTY)
    is_stock = F.col("kind") == "stock"
    placed = (allocation(spark, tables_dir).groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(is_stock, F.col("net"))), zero).cast(QTY).alias("stock_units"),
        F.coalesce(F.sum(F.when(F.col("area") == rules.no_stock_area, F.col("net"))), zero).cast(QTY)
        .alias("nostock_units"),
        F.max(F.when(is_stock & (F.col("net") > 0),
                     F.struct(F.col("net"), (-F.col("area_rank")).alias("_rank"), F.col("area"))))
        .getField("area").alias("primary_area")))
    out = short.join(late_credit(rec), keys, "left").join(placed, keys, "left")
    late_units = F.coalesce(F.col("late_units"), F.lit(0)).cast("bigint")
    cause = (F.when(F.col("shortfall") - late_units <= 0, F.lit("reported_late"))
             .when(F.col("primary_area").isNull(), F.lit("no_stock"))
             .otherwise(F.lit("stock_in_area")))
    return out.select(*keys, "shortfall", late_units.alias("late_units"),
                      F.coalesce(F.col("stock_units"), zero).alias("stock_units"),
                      F.coalesce(F.col("nostock_units"), zero).alias("nostock_units"),
                      "primary_area", cause.alias("cause"))
