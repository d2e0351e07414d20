"""Where each delivery's missing units are: deliveries meet area stock in order.

The area summary explains a product's shortfall as a whole. A store wants to know where
*its* units are. Both sides are put on one line per day, delivery type and product:
deliveries claim consecutive stretches in order of their number, areas offer
consecutive stretches in search order, and where a delivery's stretch overlaps an
area's, that many of its units are in that area. What lies beyond the last area is in
no area.

Where a stretch begins is a running sum over all deliveries of a product, and one busy
product can have a large share of them. So the sum is taken in two steps: deliveries
are grouped in blocks of ``BLOCK_NUMBERS`` consecutive delivery numbers, each block is
summed on its own, and the few block totals are summed per product. Both the block's
start and the areas reach the deliveries in one join by product and block, so no task
holds more than a block of a product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockgap.functions.columns import QTY
from stockgap.rules import DEFAULT_RULES, AttributionRules

KEYS = ["snapshot_day", "dlv_type", "material"]
# Consecutive delivery numbers that one task adds up; ten-digit numbers make at most
# some 150,000 blocks a product.
BLOCK_NUMBERS = 1 << 16
# Total units on one line may exceed what a single row's quantity can hold.
LINE = "decimal(28,3)"


def missing_by_delivery(joined: DataFrame, dlv_types=DEFAULT_RULES.reported_types) -> DataFrame:
    """Undespatched units per delivery, store and product; lines sent in excess offset nothing.

    ``joined`` is ``Reconciliation.joined``. Adds ``block`` and leaves the rows
    grouped by product and block.
    """
    # Both uses of these rows share one shuffle only if Spark adds no null test to either: hence a
    # non-null day and a block that can't be null.
    short = joined.where((F.col("diff") > 0) & F.col("dlv_type").isin(*dlv_types) & F.col("snapshot_day").isNotNull())
    rows = short.select(*KEYS, F.expr(f"coalesce(delivery div {BLOCK_NUMBERS}, 0)").alias("block"), "delivery", "ship_to",
                        (F.col("diff") * F.col("n_copies")).alias("units"))
    return (rows.repartition(*KEYS, "block").groupBy(*KEYS, "block", "delivery", "ship_to")
            .agg(F.sum("units").cast("bigint").alias("missing")))


def area_stretches(area_stock: DataFrame, rules: AttributionRules = DEFAULT_RULES) -> DataFrame:
    """Per product one array of areas in search order, each with the stretch ``begins``-``ends`` it offers.

    The last entry is the area of units found nowhere, which has no end.
    """
    stocked = area_stock.where(F.col("avail") > 0)
    listed = stocked.groupBy(*KEYS).agg(F.sort_array(F.collect_list(F.struct("area_rank", "area", "avail"))).alias("stock"))

    def supply_before(position: Column) -> Column:
        return F.aggregate(F.slice("stock", 1, position), F.lit(0).cast(LINE), lambda total, a: (total + a["avail"]).cast(LINE))

    stretches = F.transform("stock", lambda a, i: _stretch(a["area"], a["area_rank"], supply_before(i), supply_before(i + 1)))
    rest = _nowhere(supply_before(F.size("stock")), rules)
    return listed.select(*KEYS, F.concat(stretches, F.array(rest)).alias("areas"))


def _stretch(area: Column, rank: Column, begins: Column, ends: Column) -> Column:
    return F.struct(area.alias("area"), rank.cast("int").alias("area_rank"), begins.alias("begins"), ends.alias("ends"))


def _nowhere(begins: Column, rules: AttributionRules) -> Column:
    return _stretch(F.lit(rules.no_stock_area), F.lit(rules.no_stock_rank), begins, F.lit(None).cast(LINE))


def locate_missing_units(missing: DataFrame, area_stock: DataFrame, rules: AttributionRules = DEFAULT_RULES) -> DataFrame:
    """One row per delivery, store, product and area that holds some of the missing units.

    ``missing`` is the output of ``missing_by_delivery``. Units of a delivery sum to
    ``missing``, and no area gives more than it has; both delivery types draw on the
    same stock independently.
    """
    in_block = (Window.partitionBy(*KEYS, "block").orderBy("delivery", "ship_to")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    claims = missing.withColumn("upto", F.sum("missing").over(in_block).cast(LINE))

    earlier = Window.partitionBy(*KEYS).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (claims.groupBy(*KEYS, "block").agg(F.max("upto").alias("total"))
              .withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)).cast(LINE)).drop("total")
              .join(area_stretches(area_stock, rules), KEYS, "left")
              .withColumn("areas", F.coalesce("areas", F.array(_nowhere(F.lit(0).cast(LINE), rules)))))

    placed = claims.join(blocks, [*KEYS, "block"])
    ends = F.col("before") + F.col("upto")
    begins = ends - F.col("missing")
    shares = F.transform("areas", lambda a: F.struct(
        a["area"].alias("area"), a["area_rank"].alias("area_rank"),
        (F.least(ends, a["ends"]) - F.greatest(begins, a["begins"])).cast(QTY).alias("units")))
    return (placed.select("snapshot_day", "dlv_type", "delivery", "ship_to", "material", "missing",
                          F.inline(F.filter(shares, lambda s: s["units"] > 0)))
            .select("snapshot_day", "dlv_type", "delivery", "ship_to", "material", "area", "area_rank", "missing", "units"))
