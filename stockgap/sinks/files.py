"""Report files: the per-day, per-delivery-type outputs people open.

Each output is written partitioned by ``snapshot_day`` and ``dlv_type`` with
dynamic partition overwrite, so a rerun of a day replaces that day's files and
leaves every other day alone. Rows are range-partitioned on the partition
columns and the report's sort keys and sorted within each task, so a (day,
type) folder holds one file when small, several when large, and reading its
part files in name order gives the rows in report order. No (day, type) is
ever forced through a single task. Partitions that a run replaces but has no
rows for get a file with the header alone, so nothing of an earlier run stays.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stockgap.operators.allocation import allocation_detail, kind_rank

FAILURE_LINE_COLUMNS = ["delivery", "dlv_type", "ship_to", "material", "dlv_qty", "quantity", "diff", "match"]


def write_report(df: DataFrame, path: str, order: list, partition_by=("snapshot_day", "dlv_type"),
                 replaced: Iterable[tuple] = ()) -> None:
    """Write ``df`` as CSV per partition folder, part files in ``order`` (see the module note).

    ``replaced`` lists the partitions of this run, as tuples of ``partition_by``
    values; those without rows are left with a header. ``df`` is then read twice,
    so pass stored rows.
    """
    keys = [*partition_by, *order]
    writer = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_by))
    writer.option("header", True).csv(path)
    replaced = {tuple(map(str, values)) for values in replaced}
    if replaced:
        filled = {tuple(map(str, r)) for r in df.select(*partition_by).distinct().collect()}
        header = df.drop(*partition_by).limit(0)
        for values in sorted(replaced - filled):
            folder = "/".join(f"{name}={value}" for name, value in zip(partition_by, values))
            header.write.mode("overwrite").option("header", True).csv(f"{path}/{folder}")


def write_failures(failures: DataFrame, path: str, replaced: Iterable[tuple] = ()) -> None:
    """The failures hand-off: CSV per day and delivery type, in material order."""
    write_report(failures.select("snapshot_day", "dlv_type", "material", "shortfall"), path, ["material"],
                 replaced=replaced)


def write_failures_all_types(failures: DataFrame, path: str, replaced: Iterable[tuple] = ()) -> None:
    """The summary over every delivery type: one CSV per day, by type and material."""
    write_report(failures.select("snapshot_day", "dlv_type", "material", "shortfall"), path,
                 ["dlv_type", "material"], ("snapshot_day",), replaced)


FAILURES_FILE_SCHEMA = StructType([
    StructField("material", StringType()),
    StructField("shortfall", LongType()),
])


def read_failures(spark: SparkSession, path: str, snapshot_day: str, dlv_type: str) -> DataFrame:
    """Read one day's failures hand-off of one delivery type; a missing file is an error."""
    part = f"{path.rstrip('/')}/snapshot_day={snapshot_day}/dlv_type={dlv_type}"
    df = spark.read.schema(FAILURES_FILE_SCHEMA).option("header", True).csv(part)
    return df.select(F.lit(snapshot_day).cast("date").alias("snapshot_day"),
                     F.lit(dlv_type).alias("dlv_type"), "material", "shortfall")


def write_allocation_detail(allocation: DataFrame, path: str, replaced: Iterable[tuple] = ()) -> None:
    """The allocation detail: rows with something remaining, unmatched, stock, residual order."""
    write_report(allocation_detail(allocation), path, [kind_rank(), "material", "area_rank"],
                 replaced=replaced)


def write_area_summary(summary: DataFrame, path: str, replaced: Iterable[tuple] = ()) -> None:
    """The area summary per day and delivery type, in area priority order."""
    write_report(summary, path, ["area_rank"], replaced=replaced)


def write_failure_lines(lines: DataFrame, path: str, split_types=("ZLFA", "ZLFS"),
                        replaced: Iterable[tuple] = ()) -> None:
    """Line-level failures in the original eight columns: the whole export and one per type."""
    cols = ["snapshot_day", *FAILURE_LINE_COLUMNS]
    write_report(lines.select(*cols), f"{path}/all", ["delivery", "material"], ("snapshot_day",), replaced)
    for t in split_types:
        write_report(lines.where(F.col("dlv_type") == t).select(*cols), f"{path}/{t.lower()}",
                     ["delivery", "material"], ("snapshot_day",), replaced)


def write_stage_export(stock_rows: DataFrame, area_totals: DataFrame, path: str,
                       replaced: Iterable[tuple] = ()) -> None:
    """The filtered stock rows and the area totals, per day and delivery type."""
    write_report(stock_rows, f"{path}/stock_rows", ["material", "storage_type", "storage_bin"],
                 replaced=replaced)
    write_report(area_totals, f"{path}/area_totals", ["material", "area_rank"], replaced=replaced)
