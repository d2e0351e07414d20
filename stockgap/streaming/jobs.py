"""Streaming versions of the daily reconciliation, the area stock and the hourly despatch profile.

Sources are Parquet folders (or files) read as file streams with declared
schemas. Every job keeps its progress in a checkpoint folder and can be
stopped and restarted without losing or doubling rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from stockgap.functions.columns import strip_leading, utc_date, utc_hour
from stockgap.operators.reconcile import Reconciliation, shortfall_by_material
from stockgap.operators.stock import area_stock
from stockgap.sinks.history import read_days
from stockgap.sources.tables import DEMAND_SCHEMA, DESPATCH_SCHEMA, STOCK_SCHEMA
from stockgap.streaming.recompute import BUCKET, BUCKETS, bucket_of, start_recompute_stream

FAILURES_SCHEMA = StructType([
    StructField("snapshot_day", DateType()),
    StructField("dlv_type", StringType()),
    StructField("material", StringType()),
    StructField("shortfall", LongType()),
])

AREA_STOCK_SCHEMA = StructType([
    StructField("snapshot_day", DateType()),
    StructField("dlv_type", StringType()),
    StructField("material", StringType()),
    StructField("area", StringType()),
    StructField("area_rank", IntegerType()),
    StructField("avail", DecimalType(18, 3)),
])

HOURLY_SCHEMA = StructType([
    StructField("posting_date", DateType()),
    StructField("hour", IntegerType()),
    StructField("n_postings", LongType()),
    StructField("units_out", LongType()),
    StructField("units_returned", LongType()),
    StructField("n_reported_later", LongType()),
])

# Postings arrive at most two days after they were posted; the watermark keeps
# a day's margin on top so that no promised-late posting is dropped.
HOURLY_WATERMARK = "3 days"


def _file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None) -> DataFrame:
    """A Parquet file stream over a folder; a single file is read through a name filter."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet") and not os.path.isdir(path) and "://" not in path:
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start_reconcile_stream(spark: SparkSession, demand_path: str, despatch_path: str,
                           exclusions: DataFrame, work_dir: str, sink: str,
                           max_files: int | None = None, trigger: dict | None = None,
                           buckets: int = BUCKETS) -> StreamingQuery:
    """Keep ``sink`` equal to the daily failures over all demand and despatch rows read so far.

    A batch reconciles only the deliveries that share a bucket with its rows. Their
    totals per material are kept per bucket, and a day's failures are added up from
    those totals, which are few compared with its lines.
    """
    sources = {
        "demand": (_file_stream(spark, demand_path, DEMAND_SCHEMA, max_files), DEMAND_SCHEMA, F.col("delivery")),
        "despatch": (_file_stream(spark, despatch_path, DESPATCH_SCHEMA, max_files), DESPATCH_SCHEMA, F.col("reference")),
    }

    def compute(landed: dict[str, DataFrame]) -> DataFrame:
        joined = Reconciliation(landed["demand"], landed["despatch"], exclusions).joined
        return shortfall_by_material(joined.withColumn(BUCKET, bucket_of("delivery", buckets)), by=("snapshot_day", BUCKET))

    def combine(totals: DataFrame) -> DataFrame:
        return (totals.groupBy("snapshot_day", "dlv_type", "material")
                .agg(F.sum("shortfall").cast("bigint").alias("shortfall")))

    return start_recompute_stream(spark, sources, compute, combine, FAILURES_SCHEMA, work_dir, sink, buckets, trigger)


def start_area_stock_stream(spark: SparkSession, stock_path: str, work_dir: str, sink: str,
                            max_files: int | None = None, trigger: dict | None = None,
                            buckets: int = BUCKETS) -> StreamingQuery:
    """Keep ``sink`` equal to the usable area stock over all stock rows read so far.

    A batch adds up only the materials that share a bucket with its rows.
    """
    sources = {"stock": (_file_stream(spark, stock_path, STOCK_SCHEMA, max_files), STOCK_SCHEMA, strip_leading("material"))}

    def compute(landed: dict[str, DataFrame]) -> DataFrame:
        return area_stock(landed["stock"]).withColumn(BUCKET, bucket_of("material", buckets))

    return start_recompute_stream(spark, sources, compute, lambda stock: stock, AREA_STOCK_SCHEMA, work_dir, sink, buckets, trigger)


def start_hourly_stream(spark: SparkSession, despatch_path: str, work_dir: str, sink: str,
                        max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Hourly goods-issue counts by posting time, upserted per (posting_date, hour).

    Repeated (mat_doc, doc_item) rows are dropped across batches while within
    the watermark; each updated hour is written as its own partition, so the
    sink is replaced key by key.
    """
    q = F.col("quantity")
    postings = (_file_stream(spark, despatch_path, DESPATCH_SCHEMA, max_files)
                .where(q.isNotNull())
                .withWatermark("posted_at", HOURLY_WATERMARK)
                .dropDuplicatesWithinWatermark(["mat_doc", "doc_item"]))
    later = F.col("snapshot_day") > utc_date("posted_at")
    hourly = postings.groupBy(F.window("posted_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("units_out"),
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("units_returned"),
        F.count(F.when(later, F.lit(1))).alias("n_reported_later"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(utc_date(F.col("w.start")).alias("posting_date"),
                            utc_hour(F.col("w.start")).alias("hour"),
                            "n_postings", "units_out", "units_returned", "n_reported_later")
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("posting_date", "hour").parquet(sink))

    writer = (hourly.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_failures(spark: SparkSession, sink: str) -> DataFrame:
    return read_days(spark, sink, FAILURES_SCHEMA)


def read_area_stock(spark: SparkSession, sink: str) -> DataFrame:
    return read_days(spark, sink, AREA_STOCK_SCHEMA)


def read_hourly(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(HOURLY_SCHEMA).parquet(sink).select(*HOURLY_SCHEMA.fieldNames())
