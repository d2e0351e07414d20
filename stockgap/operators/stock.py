"""Bin stock preparation: clean, exclude, map to areas and total per area.

The stock snapshot of a day is taken early the next morning. A bin row counts
when all six report columns are present; its quantity text is parsed to a
decimal (junk becomes null and counts as zero). Zero quantities, excluded
storage types and, per delivery type, excluded bins are dropped. Storage types
map to areas; unmapped types fall out of the area totals.

Both delivery types are prepared in one pass: each bin row is tagged with the
types it counts for, aggregated once per (day, material, area) with one sum
per type, and only then split into one row per type. That halves the data
shuffled compared with duplicating every bin row per type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockgap.functions.columns import (
    QTY,
    area_rank,
    day_first_date,
    parse_quantity,
    sql_in,
    storage_area,
    strip_leading,
)
from stockgap.operators.reconcile import all_present
from stockgap.rules import DEFAULT_RULES, AttributionRules

STOCK_REQUIRED = ["material", "sloc", "storage_type", "storage_bin", "avail_raw", "last_placement"]


def with_avail(stock: DataFrame) -> DataFrame:
    """Stock rows with material stripped and ``avail`` parsed from ``avail_raw``."""
    return stock.withColumns({"material": strip_leading("material"), "avail": parse_quantity("avail_raw")})


def complete_stock(stock: DataFrame) -> DataFrame:
    """Rows with none of the six report columns null, ``avail`` parsed."""
    return with_avail(stock).where(all_present(STOCK_REQUIRED))


def nonzero_stock(stock: DataFrame) -> DataFrame:
    """Complete rows without zero quantities; unparsable (null) quantities stay."""
    return complete_stock(stock).where(~F.col("avail").eqNullSafe(0))


def typed_stock(stock: DataFrame, rules: AttributionRules = DEFAULT_RULES) -> DataFrame:
    """Non-zero rows of storage types that count, with their ``area`` (null if unmapped)."""
    return (nonzero_stock(stock)
            .where(F.expr(f"NOT {sql_in('storage_type', rules.excluded_types)}"))
            .withColumn("area", storage_area("storage_type", rules)))


def bin_kept(dlv_type: str, rules: AttributionRules):
    """True when a row's bin counts for ``dlv_type``."""
    bins = rules.bins_for(dlv_type)
    return F.expr(f"NOT {sql_in('storage_bin', bins)}") if bins else F.lit(True)


def split_by_type(agg: DataFrame, keys: list[str], rules: AttributionRules,
                  value: str = "avail") -> DataFrame:
    """Turn per-type columns ``{value}_{t}`` / ``n_{t}`` into one row per delivery type.

    Types with no contributing row (``n_{t} = 0``) produce no row. Columns:
    ``keys``, dlv_type, ``value``, n_rows.
    """
    entries = [
        F.when(F.col(f"n_{t}") > 0, F.struct(
            F.lit(t).alias("dlv_type"),
            F.col(f"{value}_{t}").alias(value),
            F.col(f"n_{t}").alias("n_rows"),
        ))
        for t in rules.reported_types
    ]
    exploded = agg.select(*keys, F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
    return exploded


def area_stock(stock: DataFrame, rules: AttributionRules = DEFAULT_RULES) -> DataFrame:
    """Usable stock per day, delivery type, material and area.

    Columns: snapshot_day, dlv_type, material, area, area_rank, avail (decimal(18,3)).
    Null quantities count as zero; repeated rows each count.
    """
    mapped = typed_stock(stock, rules).where(F.col("area").isNotNull())
    qty = F.coalesce(F.col("avail"), F.lit(0).cast(QTY))
    aggs = []
    for t in rules.reported_types:
        keep = bin_kept(t, rules)
        aggs.append(F.sum(F.when(keep, qty)).cast(QTY).alias(f"avail_{t}"))
        aggs.append(F.count(F.when(keep, F.lit(1))).alias(f"n_{t}"))
    keys = ["snapshot_day", "material", "area"]
    per_type = split_by_type(mapped.groupBy(*keys).agg(*aggs), keys, rules)
    return per_type.select("snapshot_day", "dlv_type", "material", "area",
                           area_rank("area", rules).alias("area_rank"), "avail")


def bin_stock(stock: DataFrame, rules: AttributionRules = DEFAULT_RULES) -> DataFrame:
    """Usable stock per day, delivery type, material, area and bin, under the rules of ``area_stock``.

    ``placed`` is the earliest placement date of the bin's rows; text that is no
    ``DD.MM.YYYY`` date is ignored.
    """
    mapped = typed_stock(stock, rules).where(F.col("area").isNotNull())
    qty = F.coalesce(F.col("avail"), F.lit(0).cast(QTY))
    aggs = [F.min(day_first_date("last_placement")).alias("placed")]
    for t in rules.reported_types:
        keep = bin_kept(t, rules)
        aggs.append(F.sum(F.when(keep, qty)).cast(QTY).alias(f"bin_avail_{t}"))
        aggs.append(F.count(F.when(keep, F.lit(1))).alias(f"n_{t}"))
    keys = ["snapshot_day", "material", "area", "storage_type", "storage_bin"]
    return split_by_type(mapped.groupBy(*keys).agg(*aggs), [*keys, "placed"], rules, "bin_avail").drop("n_rows")


def stock_rows_by_type(stock: DataFrame, rules: AttributionRules = DEFAULT_RULES, mapped_only: bool = True) -> DataFrame:
    """The bin rows that count for each delivery type (one row per row and type).

    Without ``mapped_only``, rows of storage types outside the area map are included.
    """
    typed = typed_stock(stock, rules)
    if mapped_only:
        typed = typed.where(F.col("area").isNotNull())
    kept = [F.when(bin_kept(t, rules), F.lit(t)) for t in rules.reported_types]
    return typed.withColumn("dlv_type", F.explode(F.filter(F.array(*kept), lambda t: t.isNotNull())))
