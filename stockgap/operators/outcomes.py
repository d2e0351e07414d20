"""Per-line and per-group outcomes of the reconciliation.

A demand line joined with its postings can produce several joined rows (one
per distinct posting). ``line_outcomes`` folds them back to one row per
(weighted) demand line. The fold needs no shuffle: the joined rows are already
hash-partitioned on (day, delivery, material), a subset of the line's keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockgap.functions.columns import QTY
from stockgap.operators.reconcile import LINE_KEYS


def line_outcomes(joined: DataFrame) -> DataFrame:
    """One row per weighted demand line with its reconciliation outcome.

    Adds: matched (any posting), n_joined and n_failed (joined rows, and those
    with diff <> 0, per copy), short_units and over_units (per copy), and
    any_short (some joined row has diff > 0).
    """
    d = F.col("diff")
    return (joined.groupBy(*LINE_KEYS, "n_copies").agg(
        F.max(F.col("match") == "both").alias("matched"),
        F.count(F.lit(1)).alias("n_joined"),
        F.count(F.when(d != 0, F.lit(1))).alias("n_failed"),
        F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).alias("short_units"),
        F.coalesce(F.sum(F.when(d < 0, -d)), F.lit(0)).alias("over_units"),
        F.max(d > 0).alias("any_short"),
        F.min(d == 0).alias("all_zero"),
    ))


def top_k(df: DataFrame, partition: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition by ``order``, with a 1-based unique rank.

    Spark plans the ``row_number() <= k`` filter as a partial group limit
    before the shuffle, so each task ships at most ``k`` rows per group and a
    large group never has to be sorted in one task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def with_day_before(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add ``prev_<value>``, the value of the same ``keys`` one calendar day earlier, and ``change``.

    ``df`` has one row per ``keys`` and snapshot_day. Both are null without a row on the day before.
    """
    by_day = Window.partitionBy(*keys).orderBy("snapshot_day")
    follows = F.lag("snapshot_day").over(by_day) == F.date_sub("snapshot_day", 1)
    return (df.withColumn(f"prev_{value}", F.when(follows, F.lag(value).over(by_day)))
            .withColumn("change", (F.col(value) - F.col(f"prev_{value}")).cast(QTY)))
