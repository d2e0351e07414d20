"""Day-partitioned Parquet history tables whose days are replaced as a whole.

A rerun or a corrected day must replace that day's rows, including deleting
keys it no longer produces, without touching other days. Writing with
dynamic partition overwrite replaces exactly the partitions present in the
written data, so every replaced partition also gets one marker row: a day that
now has no rows at all is replaced too. Readers go through ``read_days``, which
drops the markers. Nothing is deleted by path.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

MARKER = "_marker"


def write_days(df: DataFrame, path: str, days: DataFrame | None = None,
               partition_by: tuple[str, ...] = ("snapshot_day",),
               second_level: tuple[str, ...] = ()) -> None:
    """Replace the day partitions of ``path`` with ``df``'s rows.

    ``days`` (one column named like the first partition column) lists every
    day being replaced, whether it has rows or not; without it, the days of
    ``df`` are. With a second partition level (for example the delivery type),
    ``second_level`` lists its values so that each (day, value) partition is
    replaced as well. Rows are gathered by partition, large ones over several tasks.
    """
    rows = df.withColumn(MARKER, F.lit(None).cast("boolean"))
    if days is not None:
        markers = days.select(partition_by[0]).distinct().withColumn(MARKER, F.lit(True))
        if len(partition_by) > 1:
            markers = markers.withColumn(partition_by[1], F.explode(F.array(*map(F.lit, second_level))))
        for field in df.schema.fields:
            if field.name not in partition_by:
                markers = markers.withColumn(field.name, F.lit(None).cast(field.dataType))
        rows = rows.unionByName(markers)
    (rows.hint("rebalance", *map(F.col, partition_by))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def read_days(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a Parquet table, markers of ``write_days`` dropped if it has any.

    ``schema`` is the table's logical schema, partition columns included.
    """
    full = StructType(list(schema.fields) + [StructField(MARKER, BooleanType())])
    return spark.read.schema(full).parquet(path).where(F.col(MARKER).isNull()).select(*schema.fieldNames())


def issue_versions(report: DataFrame, path: str, version: tuple[str, str] = ("snapshot_day", "known_day")) -> DataFrame:
    """Write the versions of ``report`` that ``path`` lacks and return all versions in it.

    Each version is a partition of its own. One that was issued before stays as it is,
    whatever ``report`` now says about it; a run that was stopped is completed by the next.
    """
    spark = report.sparkSession
    try:
        issued = read_days(spark, path, report.schema).select(*version).distinct()
        report = report.join(issued, list(version), "left_anti")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    write_days(report, path, partition_by=version)
    return read_days(spark, path, report.schema).select(*report.columns)
