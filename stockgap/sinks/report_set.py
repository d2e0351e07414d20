"""A day's report files, each with its number of rows and its units.

Every file is a folder ``<output>/snapshot_day=<day>/scope=<scope>`` of CSV parts that
hold the report in order when read by name; small ones have a single part. A
scope is a delivery type, or ``all``. Files without rows get a header, and a rerun
replaces every file of its days.

Rows and units are added up per file in one aggregate beside the write, which needs
few columns and costs the same per row whatever the number of files.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_KEYS = ["snapshot_day", "scope"]
# Texts are written as they are: by default the writer trims them and escapes quotes with a backslash.
CSV_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_files(rows: DataFrame, path: str, order: list, units: str, days: list[date],
                scopes: list[str]) -> list[tuple[date, str, int, Decimal]]:
    """Write one CSV file per day and scope and return (day, scope, rows, units) of each.

    ``rows`` has snapshot_day, scope and the report's columns; ``units`` names the
    column to add up, nulls as zero.
    """
    ranged = rows.repartitionByRange(*FILE_KEYS, *order).sortWithinPartitions(*FILE_KEYS, *order)
    (ranged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True).options(**CSV_OPTIONS)
     .partitionBy(*FILE_KEYS).csv(path))
    counted = rows.groupBy(*FILE_KEYS).agg(F.count(F.lit(1)), F.sum(F.col(units).cast("decimal(18,3)"))).collect()
    found = {(day, scope): (n_rows, total or Decimal(0)) for day, scope, n_rows, total in counted}
    manifest = [(day, scope, *found.get((day, scope), (0, Decimal(0)))) for day in days for scope in scopes]
    empty = [(day, scope) for day, scope, n_rows, _ in manifest if not n_rows]
    if empty:
        names = [F.lit(name).alias(name) for name in rows.columns if name not in FILE_KEYS]
        (rows.sparkSession.createDataFrame(empty, "snapshot_day date, scope string").select(*FILE_KEYS, *names)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", False)
         .partitionBy(*FILE_KEYS).csv(path))
    return manifest


def read_files(rows_schema: str, path: str, days: list[date], scopes: list[str], spark) -> DataFrame:
    """Rows of some days' files of one output; a file that is missing is an error, an empty one is not."""
    parts = [f"{path}/snapshot_day={day}/scope={scope}" for day in days for scope in scopes]
    return (spark.read.schema(f"{rows_schema}, snapshot_day date, scope string").option("header", True).options(**CSV_OPTIONS)
            .option("basePath", path).csv(parts))
