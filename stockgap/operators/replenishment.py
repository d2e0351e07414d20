"""Bins to empty for what an area has to give up, oldest placement first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockgap.functions.columns import QTY


def draw_from_bins(gaps: DataFrame, bins: DataFrame, keys: list[str]) -> DataFrame:
    """The moves that cover every gap, numbered in the order to make them.

    ``gaps`` has ``keys`` and ``needed``; ``bins`` has ``keys``, storage_type,
    storage_bin, placed and bin_avail (above zero). Bins without a placement date come
    last; equal dates go by storage type and bin. A bin's turn comes when the bins
    before it leave part of the gap open. The windows hold one material's bins in one
    area, whose number the building limits.
    """
    turn = Window.partitionBy(*keys).orderBy(F.col("placed").asc_nulls_last(), "storage_type", "storage_bin")
    before = F.coalesce(F.sum("bin_avail").over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_units = F.col("needed") - F.col("_before")
    return (bins.join(gaps, keys)
            .withColumns({"_before": before, "move_no": F.row_number().over(turn)})
            .where(open_units > 0)
            .select(*keys, "move_no", "storage_type", "storage_bin", "placed", "bin_avail",
                    F.least(F.col("bin_avail"), open_units).cast(QTY).alias("units")))
