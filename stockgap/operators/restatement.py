"""Area reports of a day as they stood on each later day, while demand and postings keep arriving.

A day's rows become known over several days. Instead of computing every version anew,
each joined line, each material's shortfall and each area's share is held as what it
adds on the day it begins to count and takes back on the day it stops. So lines are
joined once, only materials whose shortfall moved are allocated again, and the
versions are running sums over a few rows per area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockgap.functions.columns import QTY, utc_date
from stockgap.operators.allocation import KEYS, allocate
from stockgap.operators.reconcile import LINE_KEYS, complete_postings, usable_lines
from stockgap.rules import DEFAULT_RULES, AttributionRules


def dated_demand(demand: DataFrame) -> DataFrame:
    """Demand with ``known_day``, the day it was exported, and its own day at the earliest."""
    return demand.withColumn("known_day", F.greatest("snapshot_day", utc_date("extracted_at")))


def dated_postings(despatch: DataFrame) -> DataFrame:
    """Postings under the day they were made, with ``known_day``, the day of the export that reports them."""
    return (despatch.withColumn("known_day", F.greatest("snapshot_day", utc_date("posted_at")))
            .withColumn("snapshot_day", utc_date("posted_at")))


def known_days(demand: DataFrame, despatch: DataFrame) -> DataFrame:
    """The versions of each day: the day itself and every later one on which a row of it became known."""
    rows = demand.select("snapshot_day", "known_day").unionAll(despatch.select("snapshot_day", "known_day")).distinct()
    return rows.unionAll(rows.select("snapshot_day", F.col("snapshot_day").alias("known_day"))).distinct()


def _span(begins: Column, ends: Column, diff: Column) -> Column:
    return F.struct(begins.alias("begins"), ends.alias("ends"), diff.alias("diff"))


def _changes(rows: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
    """Sum of ``values`` by ``keys`` and day: added when a row begins to count, taken back when it ends."""
    def on(day: str, sign: int) -> Column:
        return F.struct(F.col(day).alias("known_day"), *[(sign * value).alias(name) for name, value in values.items()])

    return (rows.select(*keys, F.inline(F.array(on("begins", 1), on("ends", -1)))).where(F.col("known_day").isNotNull())
            .groupBy(*keys, "known_day").agg(*[F.sum(name).alias(name) for name in values]))


def line_spans(demand: DataFrame, despatch: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Joined lines that differ from what was sent, with the days between which each one counts.

    A line counts alone until its first posting is known, and from then on once with each
    distinct posting. Copies known on the same day are one row with ``n_copies``.
    """
    lines = usable_lines(demand, exclusions).groupBy(*LINE_KEYS, "known_day").agg(F.count("*").alias("n_copies"))
    posted = (complete_postings(despatch).groupBy("snapshot_day", F.col("reference").alias("delivery"), "material")
              .agg(F.sort_array(F.collect_set(F.struct("quantity", "known_day"))).alias("reports")))
    # Of several reports of one quantity only the first one matters.
    first = F.filter("reports", lambda r, i: (i == 0) | (F.get("reports", i - 1)["quantity"] != r["quantity"]))
    joined = lines.join(posted.select("snapshot_day", "delivery", "material", first.alias("postings")),
                        ["snapshot_day", "delivery", "material"], "left")
    never = F.lit(None).cast("date")
    known, ordered = F.col("known_day"), F.col("dlv_qty")
    alone = _span(known, F.array_min(F.transform("postings", lambda p: p["known_day"])), ordered)
    paired = F.transform("postings", lambda p: _span(F.greatest(known, p["known_day"]), never, ordered + p["quantity"]))
    spans = F.when(F.col("postings").isNull(), F.array(_span(known, never, ordered))).otherwise(F.concat(F.array(alone), paired))
    return (joined.select("snapshot_day", "dlv_type", "material", "n_copies", F.inline(spans))
            .where((F.col("diff") != 0) & (F.col("ends").isNull() | (F.col("ends") > F.col("begins")))))


def shortfall_spans(lines: DataFrame) -> DataFrame:
    """Each material's shortfall with the days between which it stood, from the output of ``line_spans``."""
    moved = _changes(lines, KEYS, {"units": F.col("diff") * F.col("n_copies"), "n_lines": F.col("n_copies")})
    by_day = Window.partitionBy(*KEYS).orderBy("known_day")
    return (moved.select(*KEYS, F.col("known_day").alias("begins"), F.lead("known_day").over(by_day).alias("ends"),
                         F.sum("units").over(by_day).cast("bigint").alias("shortfall"), F.sum("n_lines").over(by_day).alias("n_lines"))
            .where(F.col("n_lines") > 0).drop("n_lines"))


def restated_areas(demand: DataFrame, despatch: DataFrame, exclusions: DataFrame, area_stock: DataFrame,
                   rules: AttributionRules = DEFAULT_RULES) -> DataFrame:
    """Net units per day, version, delivery type and area, with the change since the version before.

    An area that has left the report is listed once more, with net 0. ``change`` is null in
    a day's first version. Rows that arrive later add versions and never alter earlier ones.
    """
    demand, despatch = dated_demand(demand), dated_postings(despatch)
    lines = line_spans(demand, despatch, exclusions).where(F.col("dlv_type").isin(*rules.reported_types))
    allocation = allocate(shortfall_spans(lines), area_stock, rules, versions=("begins", "ends"))
    cell = ["snapshot_day", "dlv_type", "area"]
    moved = _changes(allocation, cell, {"net": F.col("net")})
    # Every area of a day takes part in each of its versions; an area has one change per version at most.
    areas = moved.groupBy(*cell).agg(F.collect_list(F.struct("known_day", "net")).alias("changes"))
    so_far = F.filter("changes", lambda c: c["known_day"] <= F.col("known_day"))
    total = F.aggregate(so_far, F.lit(0).cast(QTY), lambda net, c: (net + c["net"]).cast(QTY))
    shown = (areas.join(known_days(demand, despatch), "snapshot_day")
             .select(*cell, "known_day", F.greatest(total, F.lit(0)).cast(QTY).alias("net")))
    by_day = Window.partitionBy(*cell).orderBy("known_day")
    before = F.lag("net").over(by_day)
    return (shown.withColumn("change", (F.col("net") - before).cast(QTY))
            .where((F.col("net") > 0) | (F.col("change") < 0))
            .select("snapshot_day", "known_day", "dlv_type", "area", "net", "change"))
