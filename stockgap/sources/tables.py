"""Readers for the warehouse history tables, with declared schemas.

Each feed is one Parquet dataset named after its table under a tables folder.
Schemas are declared rather than inferred so that a drifted file fails loudly
instead of silently changing a join key's type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DEMAND_SCHEMA = StructType([
    StructField("snapshot_day", DateType()),
    StructField("delivery", LongType()),
    StructField("item_no", IntegerType()),
    StructField("dlv_type", StringType()),
    StructField("ship_to", LongType()),
    StructField("material", StringType()),
    StructField("dlv_qty", LongType()),
    StructField("extracted_at", TimestampType()),
])

DESPATCH_SCHEMA = StructType([
    StructField("snapshot_day", DateType()),
    StructField("mat_doc", LongType()),
    StructField("doc_item", IntegerType()),
    StructField("reference", LongType()),
    StructField("material", StringType()),
    StructField("quantity", LongType()),
    StructField("posted_at", TimestampType()),
])

STOCK_SCHEMA = StructType([
    StructField("snapshot_day", DateType()),
    StructField("material", StringType()),
    StructField("sloc", StringType()),
    StructField("storage_type", StringType()),
    StructField("storage_bin", StringType()),
    StructField("avail_raw", StringType()),
    StructField("last_placement", StringType()),
    StructField("taken_at", TimestampType()),
])

EXCLUSIONS_SCHEMA = StructType([
    StructField("entry", StringType()),
    StructField("note", StringType()),
])

REPORT_LINES_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("feed", StringType()),
    StructField("line_no", IntegerType()),
    StructField("text", StringType()),
])

SCHEMAS = {
    "demand_lines": DEMAND_SCHEMA,
    "despatch_postings": DESPATCH_SCHEMA,
    "stock_bins": STOCK_SCHEMA,
    "store_exclusions": EXCLUSIONS_SCHEMA,
    "report_lines": REPORT_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one history table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store exclusions list: a tables folder's, or a ``.csv`` file; a missing list excludes no store."""
    if tables_dir.lower().endswith(".csv"):
        return read_exclusions_csv(spark, tables_dir)
    path = table_path(tables_dir, "store_exclusions")
    try:
        return spark.read.schema(EXCLUSIONS_SCHEMA).parquet(path)
    except Exception as err:  # Spark raises AnalysisException [PATH_NOT_FOUND]
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], EXCLUSIONS_SCHEMA)


def read_exclusions_csv(spark: SparkSession, path: str) -> DataFrame:
    """A hand-kept exclusions CSV without header: the first field of each line is the entry.

    A missing file means no store is excluded.
    """
    try:
        raw = spark.read.option("header", False).csv(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], EXCLUSIONS_SCHEMA)
    first = raw.columns[0]
    return raw.select(raw[first].alias("entry"), F.lit(None).cast("string").alias("note"))


class Feeds:
    """The four history tables of one tables folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @property
    def demand(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "demand_lines")

    @property
    def despatch(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "despatch_postings")

    @property
    def stock(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "stock_bins")

    @property
    def exclusions(self) -> DataFrame:
        return read_exclusions(self.spark, self.tables_dir)

    @property
    def report_lines(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "report_lines")
