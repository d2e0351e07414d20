"""Demand against despatch: which ordered units were not sent.

The reconciliation works per ``snapshot_day``. A demand line is matched with
the distinct despatch postings of the same day that carry its delivery number
(``reference``) and the same material; its difference is the ordered quantity
plus the (negative) posted quantity, or the whole quantity when nothing
matched. Lines with a non-zero difference are failures, and failures summed
per delivery type and material give the daily shortfall.

Two rules of the original report are kept on purpose because they change
numbers on valid input:

* postings are de-duplicated, not summed: two identical postings under
  different documents credit the line once;
* repeated demand lines are each credited with the whole posting, and a line
  matching two different postings yields two joined lines.

Exact repeats of a demand line are collapsed into one row with a
``n_copies`` weight before any shuffle on the line's keys, so a line exported
thousands of times cannot pile up in one join task; every count and sum
multiplies by the weight, and line-level outputs expand it again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockgap.functions.columns import store_number, strip_leading
from stockgap.operators.joins import join_lookup
from stockgap.rules import DEFAULT_REPORTED_TYPES

LINE_KEYS = ["snapshot_day", "delivery", "item_no", "dlv_type", "ship_to", "material", "dlv_qty"]
COPY_RUN = 10_000
USABLE_REQUIRED = ["delivery", "dlv_type", "ship_to", "material", "dlv_qty"]


def excluded_stores(exclusions: DataFrame) -> DataFrame:
    """Store numbers of the exclusions list; blank and non-numeric entries are ignored."""
    return (exclusions.select(store_number("entry").alias("ship_to"))
            .where(F.col("ship_to").isNotNull())
            .distinct())


def clean_demand(demand: DataFrame) -> DataFrame:
    """Demand lines with leading spaces removed from delivery type and material."""
    return demand.withColumns({"dlv_type": strip_leading("dlv_type"), "material": strip_leading("material")})


def exclude_stores(demand: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Demand of stores not on the exclusions list (null stores kept).

    The list is broadcast when its raw row count proves it small.
    """
    return join_lookup(demand, excluded_stores(exclusions), "ship_to", "left_anti", bound=exclusions)


def included_demand(demand: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Cleaned demand of stores not on the exclusions list (null stores kept)."""
    return exclude_stores(clean_demand(demand), exclusions)


def all_present(columns) -> Column:
    """True when none of ``columns`` is null."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def usable_lines(demand: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Demand lines that take part in the reconciliation, one row per exported line."""
    return exclude_stores(clean_demand(demand).where(all_present(USABLE_REQUIRED)), exclusions)


def weighted_lines(usable: DataFrame) -> DataFrame:
    """Usable lines with exact repeats collapsed into ``n_copies``.

    The aggregate combines map-side, so a heavily repeated line is reduced
    before it is shuffled.
    """
    return usable.groupBy(*LINE_KEYS).agg(F.count(F.lit(1)).alias("n_copies"))


def complete_postings(despatch: DataFrame) -> DataFrame:
    """Postings with material stripped and reference, material and quantity present."""
    return (despatch.withColumn("material", strip_leading("material"))
            .where(all_present(["reference", "material", "quantity"])))


def posting_quantities(despatch: DataFrame) -> DataFrame:
    """The credited postings grouped on the join keys: the distinct quantities per day, reference, material.

    The distinct (day, reference, material, quantity) postings, grouped on exactly the keys the
    demand lines join on, so the postings are shuffled once and arrive
    partitioned for the join. The set aggregate removes repeats map-side, so
    a posting repeated any number of times stays one small set.
    """
    return (complete_postings(despatch)
            .groupBy("snapshot_day", "reference", "material")
            .agg(F.collect_set("quantity").alias("quantities")))


def join_postings(lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Left-join lines with the day's distinct postings of their delivery and material.

    ``postings`` is the output of ``posting_quantities``. Adds ``quantity``
    (null when unmatched), ``diff`` and ``match`` (``both`` or ``left_only``);
    a line matching several distinct postings yields one row per posting.
    Works on weighted or unweighted lines alike.
    """
    right = postings.select("snapshot_day", F.col("reference").alias("delivery"), "material", "quantities")
    joined = lines.join(right, ["snapshot_day", "delivery", "material"], "left")
    exploded = joined.select(*lines.columns, F.explode_outer("quantities").alias("quantity"),
                             F.col("quantities").isNotNull().alias("_posted"))
    return exploded.select(
        *lines.columns, "quantity",
        (F.col("dlv_qty") + F.coalesce(F.col("quantity"), F.lit(0))).alias("diff"),
        F.when(F.col("_posted"), F.lit("both")).otherwise(F.lit("left_only")).alias("match"))


def expand_copies(df: DataFrame, weight: str = "n_copies") -> DataFrame:
    """One row per copy of a weighted row, for line-level outputs.

    Copies are made in runs of ``COPY_RUN``, so no row ever holds an array as
    long as its number of copies.
    """
    runs = F.sequence(F.lit(0).cast("bigint"), F.col(weight) - 1, F.lit(COPY_RUN).cast("bigint"))
    size = F.least(F.col(weight) - F.col("_done"), F.lit(COPY_RUN)).cast("int")
    return (df.withColumn("_done", F.explode(runs))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), size)))
            .drop("_done", "_copy", weight))


def shortfall_by_material(joined: DataFrame, dlv_types=DEFAULT_REPORTED_TYPES,
                          weight: str | None = "n_copies", by=("snapshot_day",)) -> DataFrame:
    """Sum of ``diff`` over failure lines per day (or ``by``), delivery type and material.

    ``dlv_types=None`` keeps every delivery type. Zero and negative totals stay.
    """
    failed = joined.where(F.col("diff") != 0)
    if dlv_types is not None:
        failed = failed.where(F.col("dlv_type").isin(*dlv_types))
    w: Column = F.col(weight) if weight else F.lit(1)
    return (failed.groupBy(*by, "dlv_type", "material")
            .agg(F.sum(F.col("diff") * w).cast("bigint").alias("shortfall")))


@dataclass
class Reconciliation:
    """The stages of one reconciliation, built lazily from the three feeds.

    Each stage is built once per object, so the stages share one plan prefix.
    """

    demand: DataFrame
    despatch: DataFrame
    exclusions: DataFrame

    @cached_property
    def usable(self) -> DataFrame:
        return usable_lines(self.demand, self.exclusions)

    @cached_property
    def lines(self) -> DataFrame:
        """Usable lines, exact repeats collapsed (``n_copies``)."""
        return weighted_lines(self.usable)

    @cached_property
    def postings(self) -> DataFrame:
        """Distinct posted quantities per day, reference and material (``quantities``)."""
        return posting_quantities(self.despatch)

    @cached_property
    def joined(self) -> DataFrame:
        """Joined lines, weighted by ``n_copies``."""
        return join_postings(self.lines, self.postings)

    def failures(self, dlv_types=DEFAULT_REPORTED_TYPES) -> DataFrame:
        return shortfall_by_material(self.joined, dlv_types)


def reconcile(demand: DataFrame, despatch: DataFrame, exclusions: DataFrame,
              dlv_types=DEFAULT_REPORTED_TYPES) -> DataFrame:
    """Daily shortfall per delivery type and material.

    Columns: snapshot_day, dlv_type, material, shortfall.
    """
    return Reconciliation(demand, despatch, exclusions).failures(dlv_types)
