"""Goods movements by the day they happened, whichever export reported them.

The daily reconciliation pairs each demand line with the postings of the same export.
That misses postings reported a day late, credits a repeated line twice and a split
posting in part. The jobs here look at movements instead: a posting is one item of one
material document, however often it was exported, and belongs to the UTC date it was
made on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockgap.functions.columns import QTY, strip_leading, utc_date
from stockgap.operators.joins import join_lookup
from stockgap.operators.reconcile import all_present, usable_lines
from stockgap.operators.stock import with_avail
from stockgap.rules import DEFAULT_REPORTED_TYPES


def movements(despatch: DataFrame, required=("material", "quantity")) -> DataFrame:
    """Exported postings that have all ``required`` columns, with ``posted_day``; copies are still in."""
    return (despatch.withColumns({"material": strip_leading("material"), "posted_day": utc_date("posted_at")})
            .where(all_present(required)))


def _total(items: str | Column, value) -> Column:
    return F.aggregate(items, F.lit(0).cast("bigint"), lambda total, item: total + value(item))


def sent_by_delivery(despatch: DataFrame) -> DataFrame:
    """Units sent less units returned per day, delivery and product.

    Copies of a posting vanish in the set of a delivery's few postings, before they
    are shuffled.
    """
    return (movements(despatch, ("reference", "material", "quantity"))
            .groupBy(F.col("posted_day").alias("snapshot_day"), F.col("reference").alias("delivery"), "material")
            .agg(F.collect_set(F.struct("mat_doc", "doc_item", "quantity")).alias("items"))
            .select("snapshot_day", "delivery", "material", (-_total("items", lambda i: i["quantity"])).alias("sent")))


def missing_by_totals(demand: DataFrame, despatch: DataFrame, exclusions: DataFrame,
                      dlv_types=DEFAULT_REPORTED_TYPES) -> DataFrame:
    """Units ordered but not sent per day, delivery type and delivery's product, from totals.

    A demand row exported twice counts once. Columns: snapshot_day, dlv_type,
    delivery, material, missing; only rows with something missing.
    """
    # Rows that differ only by a leading space are different rows, so the set keeps the codes as exported.
    exported = demand.withColumns({"type_as_exported": F.col("dlv_type"), "material_as_exported": F.col("material")})
    lines = usable_lines(exported, exclusions).where(F.col("dlv_type").isin(*dlv_types))
    row = F.struct("dlv_type", "item_no", "ship_to", "dlv_qty", "extracted_at", "type_as_exported", "material_as_exported")
    keys = ["snapshot_day", "delivery", "material"]
    ordered = lines.groupBy(*keys).agg(F.collect_set(row).alias("lines"))
    compared = ordered.join(sent_by_delivery(despatch), keys, "left")

    def missing(dlv_type: str) -> Column:
        of_type = F.filter("lines", lambda line: line["dlv_type"] == dlv_type)
        return F.struct(F.lit(dlv_type).alias("dlv_type"),
                        F.when(F.size(of_type) > 0, _total(of_type, lambda line: line["dlv_qty"]) - F.coalesce("sent", F.lit(0)))
                        .alias("missing"))

    return (compared.select(*keys, F.inline(F.array(*[missing(t) for t in dlv_types])))
            .where(F.col("missing") > 0)
            .select("snapshot_day", "dlv_type", "delivery", "material", "missing"))


def shortfall_beside_report(missing: DataFrame, reported: DataFrame) -> DataFrame:
    """True and reported units per day, delivery type and product, and by how far the report is off.

    Both sides are added up in one aggregate, so a product found on one side only needs no outer join.
    """
    keys = ["snapshot_day", "dlv_type", "material"]
    zero = F.lit(0).cast("bigint")
    both = (missing.select(*keys, F.col("missing").alias("true_units"), zero.alias("reported_units"))
            .unionAll(reported.select(*keys, zero.alias("true_units"), F.col("shortfall").alias("reported_units"))))
    return (both.groupBy(*keys).agg(F.sum("true_units").cast("bigint").alias("true_units"),
                                    F.sum("reported_units").cast("bigint").alias("reported_units"))
            .withColumn("misstated", F.col("reported_units") - F.col("true_units")))


def stock_balance(stock: DataFrame, despatch: DataFrame) -> DataFrame:
    """Stock of a day against the day before and the postings between, per product.

    Each stock row counts as closing stock of its day and opening stock of the next,
    and each posting as sent or returned on its day; one aggregate adds all of them up,
    with no join of a snapshot to itself. Only days with a snapshot on the day before
    are kept. ``unexplained`` is positive for units received or found and negative
    for units lost.
    """
    day = F.col("snapshot_day")
    rows = with_avail(stock.distinct()).where(F.col("material").isNotNull())
    avail = F.coalesce("avail", F.lit(0).cast(QTY))
    none, no_units = F.lit(0).cast(QTY), F.lit(0).cast("bigint")

    def entry(on: Column, opening: Column = none, closing: Column = none, quantity: Column = no_units) -> Column:
        return F.struct(on.alias("snapshot_day"), opening.alias("opening"), closing.alias("closing"), quantity.alias("quantity"))

    held = rows.select("material", F.inline(F.array(entry(day, closing=avail), entry(F.date_add(day, 1), opening=avail))))
    posted = (movements(despatch).groupBy("mat_doc", "doc_item")
              .agg(F.min(F.struct("material", entry(F.col("posted_day"), quantity=F.col("quantity")).alias("entry"))).alias("first"))
              .select("first.material", "first.entry.*"))
    totals = held.unionByName(posted).groupBy("snapshot_day", "material").agg(
        F.sum("opening").cast(QTY).alias("opening"), F.sum("closing").cast(QTY).alias("closing"),
        F.coalesce(-F.sum(F.when(F.col("quantity") < 0, F.col("quantity"))), no_units).alias("sent"),
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), no_units).alias("returned"))

    taken = stock.select(F.inline(F.array(F.struct(day.alias("snapshot_day"), F.lit(True).alias("own")),
                                          F.struct(F.date_add(day, 1).alias("snapshot_day"), F.lit(False).alias("own")))))
    balanced = (taken.groupBy("snapshot_day").agg(F.max("own").alias("own"), F.min("own").alias("next"))
                .where(F.col("own") & ~F.col("next")).select("snapshot_day"))
    return (join_lookup(totals, balanced, "snapshot_day", "left_semi")
            .withColumn("unexplained", (F.col("closing") - F.col("opening") + F.col("sent") - F.col("returned")).cast(QTY))
            .select("snapshot_day", "material", "opening", "closing", "sent", "returned", "unexplained"))
