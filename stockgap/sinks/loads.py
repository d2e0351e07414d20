"""Days loaded into several tables at once: readers see all of a day's load, or none of it.

Each load writes its rows of every table into folders of its own, which no reader looks
at yet. Then one small file names the days that now come from this load. That file is
the only thing that makes them visible, and it appears whole or not at all. A load that
stops halfway leaves folders that are never read; the next attempt writes new ones.

A reader takes the list of loaded days once, when it is made, and uses it for all
tables. For those days it takes the rows of their latest load, for all other days the
rows of the base tables.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockgap.operators.joins import join_lookup

COMMITS = "_commits"
COMMIT_SCHEMA = "snapshot_day date, load_id string, files array<string>"


def loaded_days(spark: SparkSession, folder: str) -> DataFrame:
    """The latest load of every loaded day and the export files it came from."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{folder}/{COMMITS}")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)
    latest = F.max_by(F.struct("load_id", "files"), "load_id").alias("latest")
    return commits.groupBy("snapshot_day").agg(latest).select("snapshot_day", "latest.*")


def load_days(tables: dict[str, DataFrame], days: DataFrame, folder: str) -> str:
    """Write rows of several tables for some days, then make those days visible together.

    ``days`` has snapshot_day and files, one row a day; a listed day without rows in a
    table ends with none there. Ids of later loads sort after those of earlier ones.
    """
    load_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, rows in tables.items():
        (rows.hint("rebalance", F.col("snapshot_day")).write.partitionBy("snapshot_day")
         .parquet(f"{folder}/{name}/load_id={load_id}"))
    (days.select("snapshot_day", F.lit(load_id).alias("load_id"), "files").coalesce(1)
     .write.mode("append").parquet(f"{folder}/{COMMITS}"))
    return load_id


class LoadedTables:
    """Base tables with loaded days in place of their own, as of when this reader was made."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        # One row per calendar day, so the list is small; holding it fixes the state for all tables.
        self.current = spark.createDataFrame(loaded_days(spark, folder).select("snapshot_day", "load_id").collect(),
                                             "snapshot_day date, load_id string")

    def loaded(self, name: str, schema: StructType) -> DataFrame:
        """Rows of one table that come from loads; ``schema`` is the table's."""
        if not self.current.head(1):
            return self.spark.createDataFrame([], schema)
        stored = (self.spark.read.schema(StructType([*schema.fields, StructField("load_id", StringType())]))
                  .parquet(f"{self.folder}/{name}"))
        return join_lookup(stored, self.current, ["snapshot_day", "load_id"], "left_semi").select(*schema.fieldNames())

    def table(self, name: str, base: DataFrame) -> DataFrame:
        """``base`` with the rows of loaded days replaced."""
        kept = join_lookup(base, self.current, "snapshot_day", "left_anti")
        return kept.unionByName(self.loaded(name, base.schema))
