"""Data-quality audits of the three feeds and the exclusions list.

The daily report silently drops, collapses or zeroes some input: repeated
export rows, late postings, junk quantities, unmapped storage types, codes
that will not join. These jobs make each of those visible, per day, so the
people who own the exports can fix them at the source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockgap.functions.columns import (
    QTY,
    material_code_class,
    parse_quantity,
    storage_area,
    store_number,
    strip_leading,
    utc_date,
    utc_hour,
)
from stockgap.operators.joins import bounded_broadcast, join_lookup
from stockgap.operators.outcomes import with_day_before
from stockgap.operators.reconcile import (
    USABLE_REQUIRED,
    Reconciliation,
    clean_demand,
    complete_postings,
    excluded_stores,
)
from stockgap.operators.stock import (
    STOCK_REQUIRED,
    area_stock,
    bin_kept,
    nonzero_stock,
    typed_stock,
    with_avail,
)
from stockgap.rules import DEFAULT_RULES
from stockgap.sources.tables import Feeds


def repeated_demand_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand rows exported more than once, with the units counted again."""
    demand = Feeds(spark, tables_dir).demand
    cols = demand.columns
    groups = demand.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))
    return (groups.where(F.col("n_copies") > 1)
            .withColumn("extra_units", (F.col("n_copies") - 1) * F.col("dlv_qty")))


def late_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings reported in a later day's export than the UTC day they were posted."""
    despatch = Feeds(spark, tables_dir).despatch
    posted = utc_date("posted_at")
    late = despatch.where(posted < F.col("snapshot_day"))
    return (late.select("mat_doc", "doc_item", "snapshot_day", "reference", "material", "quantity",
                        "posted_at",
                        F.datediff(F.col("snapshot_day"), posted).cast("int").alias("days_late"))
            .dropDuplicates(["mat_doc", "doc_item"]))


def late_demand_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: demand lines exported after their business day, and their units."""
    demand = Feeds(spark, tables_dir).demand
    extracted = utc_date("extracted_at")
    late = demand.where(extracted > F.col("snapshot_day"))
    return late.groupBy("snapshot_day").agg(
        F.count(F.lit(1)).alias("n_late"),
        F.coalesce(F.sum("dlv_qty"), F.lit(0)).cast("bigint").alias("late_units"),
        F.max(F.datediff(extracted, F.col("snapshot_day"))).cast("int").alias("max_days_late"),
    )


def excluded_store_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand removed by the exclusions list, per day and excluded store."""
    feeds = Feeds(spark, tables_dir)
    excluded = excluded_stores(feeds.exclusions)
    hit = join_lookup(feeds.demand, excluded, "ship_to", "left_semi", bound=feeds.exclusions)
    return hit.groupBy("snapshot_day", "ship_to").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("dlv_qty").alias("units"),
        F.countDistinct("delivery").alias("n_deliveries"),
    )


def delivery_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily demand volume per delivery type as exported."""
    demand = Feeds(spark, tables_dir).demand.withColumn("dlv_type", strip_leading("dlv_type"))
    return (demand.where(F.col("dlv_type").isNotNull())
            .groupBy("snapshot_day", "dlv_type")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("dlv_qty").alias("units"),
                 F.countDistinct("delivery").alias("n_deliveries"))
            .withColumn("reported", F.col("dlv_type").isin(*DEFAULT_RULES.reported_types)))


def despatch_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings and units per UTC hour of posting, with those reported a day later."""
    despatch = Feeds(spark, tables_dir).despatch
    return hourly_postings(despatch.where(F.col("quantity").isNotNull())
                           .dropDuplicates(["mat_doc", "doc_item"]))


def hourly_postings(postings: DataFrame) -> DataFrame:
    """Hourly goods-issue counts of distinct postings (shared with the streaming job)."""
    q = F.col("quantity")
    with_hour = (postings.withColumn("posting_date", utc_date("posted_at"))
                 .withColumn("hour", utc_hour("posted_at")))
    return with_hour.groupBy("posting_date", "hour").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("units_out"),
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("units_returned"),
        F.count(F.when(F.col("snapshot_day") > F.col("posting_date"), F.lit(1))).alias("n_reported_later"),
    )


# Postings that one task groups at a time.
POSTINGS_PER_PART = 500_000


def collapsed_duplicate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical postings under different documents that the distinct step credits once.

    Almost every posting is a group of its own, so the postings are dealt into parts of
    bounded size first: counted as they are read, one task would hold all groups of a large file block.
    """
    keys = ["snapshot_day", "reference", "material", "quantity"]
    despatch = Feeds(spark, tables_dir).despatch
    postings = complete_postings(despatch).select(*keys, "mat_doc", "doc_item")
    parts = despatch.count() // POSTINGS_PER_PART + 1
    groups = postings.repartition(parts, *postings.columns).groupBy(*keys).agg(
        F.countDistinct("mat_doc", "doc_item").alias("n_docs"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return (groups.where(F.col("n_docs") > 1)
            .withColumn("ignored_units", (F.col("n_docs") - 1) * F.abs(F.col("quantity"))))


def exclusion_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exclusions-list row: blank, valid or invalid, and how much demand it touches."""
    feeds = Feeds(spark, tables_dir)
    trimmed = F.trim(F.col("entry"))
    status = (F.when(F.col("entry").isNull() | (trimmed == ""), "blank")
              .when(trimmed.rlike(r"^[0-9]+$"), "valid").otherwise("invalid"))
    entries = feeds.exclusions.select(
        "entry", status.alias("status"),
        F.when(status == "valid", store_number("entry")).alias("ship_to"))
    valid = entries.where(F.col("status") == "valid")
    listed = valid.groupBy("ship_to").agg(F.count(F.lit(1)).alias("n_listed"))
    stores = bounded_broadcast(valid.select("ship_to").distinct(), bound=feeds.exclusions)
    demand_rows = (feeds.demand.join(stores, "ship_to", "left_semi")
                   .groupBy("ship_to").agg(F.count(F.lit(1)).alias("_rows")))
    out = (entries.join(bounded_broadcast(listed, bound=feeds.exclusions), "ship_to", "left")
           .join(demand_rows, "ship_to", "left"))
    is_valid = F.col("status") == "valid"
    return out.select(
        "entry", "status", "ship_to",
        F.when(is_valid, F.col("n_listed")).alias("n_listed"),
        F.when(is_valid, F.coalesce(F.col("_rows"), F.lit(0))).cast("bigint").alias("demand_rows"),
    )


STAGES = ["demand_raw", "demand_included", "demand_usable", "despatch_raw", "despatch_complete",
          "despatch_distinct", "joined_lines", "failure_lines", "failures", "stock_raw",
          "stock_complete", "stock_nonzero", "stock_types", "stock_bins_zlfa", "stock_bins_zlfs",
          "area_stock"]


def stage_counts(demand: DataFrame, despatch: DataFrame, stock: DataFrame,
                 exclusions: DataFrame) -> DataFrame:
    """Rows after each read and cleaning stage, per demand day (snapshot_day, stage, n_rows)."""
    rec = Reconciliation(demand, despatch, exclusions)
    rules = DEFAULT_RULES

    flagged = clean_demand(demand).join(
        bounded_broadcast(excluded_stores(exclusions).withColumn("_excluded", F.lit(True)), bound=exclusions),
        "ship_to", "left")
    included = F.col("_excluded").isNull()
    usable = reduce(lambda a, c: a & F.col(c).isNotNull(), USABLE_REQUIRED, included)
    demand_counts = flagged.groupBy("snapshot_day").agg(
        F.count(F.lit(1)).alias("demand_raw"),
        F.count(F.when(included, F.lit(1))).alias("demand_included"),
        F.count(F.when(usable, F.lit(1))).alias("demand_usable"))

    stripped = despatch.withColumn("material", strip_leading("material"))
    complete = F.col("reference").isNotNull() & F.col("material").isNotNull() & F.col("quantity").isNotNull()
    desp = stripped.groupBy("snapshot_day").agg(
        F.count(F.lit(1)).alias("despatch_raw"),
        F.count(F.when(complete, F.lit(1))).alias("despatch_complete"))
    distinct = rec.postings.groupBy("snapshot_day").agg(
        F.sum(F.size("quantities")).alias("despatch_distinct"))
    n = F.col("n_copies")
    joined = rec.joined.groupBy("snapshot_day").agg(
        F.sum(n).alias("joined_lines"),
        F.sum(F.when(F.col("diff") != 0, n).otherwise(0)).alias("failure_lines"))
    failures = rec.failures().groupBy("snapshot_day").agg(F.count(F.lit(1)).alias("failures"))

    parsed = with_avail(stock)
    s_complete = reduce(lambda a, c: a & F.col(c).isNotNull(), STOCK_REQUIRED, F.lit(True))
    s_nonzero = s_complete & ~F.col("avail").eqNullSafe(0)
    s_types = s_nonzero & ~F.col("storage_type").isin(*rules.excluded_types)
    stock_counts = parsed.groupBy("snapshot_day").agg(
        F.count(F.lit(1)).alias("stock_raw"),
        F.count(F.when(s_complete, F.lit(1))).alias("stock_complete"),
        F.count(F.when(s_nonzero, F.lit(1))).alias("stock_nonzero"),
        F.count(F.when(s_types, F.lit(1))).alias("stock_types"),
        F.count(F.when(s_types & bin_kept("ZLFA", rules), F.lit(1))).alias("stock_bins_zlfa"),
        F.count(F.when(s_types & bin_kept("ZLFS", rules), F.lit(1))).alias("stock_bins_zlfs"))
    areas = area_stock(stock, rules).groupBy("snapshot_day").agg(F.count(F.lit(1)).alias("area_stock"))

    wide = demand.select("snapshot_day").distinct()
    for part in (demand_counts, desp, distinct, joined, failures, stock_counts, areas):
        wide = wide.join(part, "snapshot_day", "left")
    stack = F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("n_rows"))
        for s in STAGES]))
    return wide.select("snapshot_day", stack)


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows after each read and cleaning stage, per demand day, as an audit table."""
    feeds = Feeds(spark, tables_dir)
    return stage_counts(feeds.demand, feeds.despatch, feeds.stock, feeds.exclusions)


def negative_stock_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete, non-zero stock rows with negative quantity (types and bins not excluded)."""
    rows = nonzero_stock(Feeds(spark, tables_dir).stock).where(F.col("avail") < 0)
    return rows.select("snapshot_day", "material", "storage_type", "storage_bin",
                       storage_area("storage_type", DEFAULT_RULES).alias("area"), "avail")


def unparsable_stock_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows whose quantity text is not a number, grouped by day, bin and text."""
    stock = Feeds(spark, tables_dir).stock.withColumn("avail", parse_quantity("avail_raw"))
    bad = stock.where(F.col("avail_raw").isNotNull() & F.col("avail").isNull())
    return (bad.groupBy("snapshot_day", "material", "storage_type", "storage_bin", "avail_raw")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def unmapped_storage_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage types holding complete stock rows that the area map does not know."""
    rules = DEFAULT_RULES
    stock = with_avail(Feeds(spark, tables_dir).stock)
    for c in STOCK_REQUIRED:
        stock = stock.where(F.col(c).isNotNull())
    known = list(rules.storage_area) + list(rules.excluded_types)
    unmapped = stock.where(~F.col("storage_type").isin(*known))
    return unmapped.groupBy("snapshot_day", "storage_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("avail"), F.lit(0)).cast(QTY).alias("units"),
        F.countDistinct("material").alias("n_materials"),
    )


def bin_exclusion_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock units each delivery type's bin exclusions remove, per day and area."""
    rules = DEFAULT_RULES
    mapped = typed_stock(Feeds(spark, tables_dir).stock, rules).where(F.col("area").isNotNull())
    dropped = [F.when(~bin_kept(t, rules), F.lit(t)) for t in rules.reported_types]
    per_type = mapped.withColumn("dlv_type", F.explode(F.filter(F.array(*dropped), lambda t: t.isNotNull())))
    return per_type.groupBy("snapshot_day", "dlv_type", "area").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("avail"), F.lit(0)).cast(QTY).alias("units"),
    )


def material_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product code seen in the three feeds, its format class and row counts."""
    feeds = Feeds(spark, tables_dir)

    def counted(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("material").isNotNull()).groupBy("material")
                .agg(F.count(F.lit(1)).alias(name)))

    d = counted(feeds.demand, "n_demand")
    p = counted(feeds.despatch, "n_despatch")
    s = counted(feeds.stock, "n_stock")
    out = d.join(p, "material", "full").join(s, "material", "full")
    return out.select(
        "material", material_code_class("material").alias("code_class"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_demand", "n_despatch", "n_stock")])


def stock_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable stock per material and area each day, with the change from the day before."""
    rules = DEFAULT_RULES
    mapped = typed_stock(Feeds(spark, tables_dir).stock, rules).where(F.col("area").isNotNull())
    daily = mapped.groupBy("snapshot_day", "material", "area").agg(
        F.coalesce(F.sum("avail"), F.lit(0)).cast(QTY).alias("avail"))
    return with_day_before(daily, ["material", "area"], "avail")


def delivery_stores(demand: DataFrame) -> DataFrame:
    """The store of each delivery number in demand (the lowest one if lines disagree)."""
    return (demand.where(F.col("delivery").isNotNull() & F.col("ship_to").isNotNull())
            .groupBy("delivery").agg(F.min("ship_to").alias("ship_to")))


def late_posting_lag_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC posting hour and store: how many postings miss their own day's export.

    A posting is one (mat_doc, doc_item); it is late when the first export that
    reports it is for a later day than its UTC posting date. The store comes
    from the demand lines of the posting's delivery (null for unknown
    deliveries). ``hour_late_share`` is the late share of the hour over all
    stores: the hours where it jumps are where the export cut-off falls.
    """
    feeds = Feeds(spark, tables_dir)
    keyed = F.col("mat_doc").isNotNull() & F.col("doc_item").isNotNull() & F.col("posted_at").isNotNull()
    postings = (feeds.despatch.where(keyed)
                .groupBy("mat_doc", "doc_item")
                .agg(F.min("snapshot_day").alias("reported_day"), F.min("posted_at").alias("posted_at"),
                     F.min("reference").alias("delivery")))
    lagged = postings.join(delivery_stores(feeds.demand), "delivery", "left").select(
        utc_hour("posted_at").alias("posting_hour"), "ship_to",
        F.datediff(F.col("reported_day"), utc_date("posted_at")).cast("int").alias("days_late"))
    per = lagged.groupBy("posting_hour", "ship_to").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count(F.when(F.col("days_late") >= 1, F.lit(1))).alias("n_late"),
        F.max("days_late").alias("max_days_late"))
    hour = Window.partitionBy("posting_hour")
    hour_share = F.sum("n_late").over(hour).cast("double") / F.sum("n_postings").over(hour).cast("double")
    return per.select("posting_hour", "ship_to", "n_postings", "n_late",
                      (F.col("n_late").cast("double") / F.col("n_postings")).alias("late_share"),
                      "max_days_late", hour_share.alias("hour_late_share"))
