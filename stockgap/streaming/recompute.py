"""Streaming maintenance of day-keyed results by recomputing the part of a day that a batch touches.

A day's rows are dealt into buckets by the key that keeps together what must be computed
together: the delivery for the reconciliation, the material for stock. Each
micro-batch is landed in a bronze table partitioned by day and batch id and sorted by
bucket (a replayed batch after a restart overwrites its own partitions instead of
doubling rows). Then only the buckets with new rows are computed again, from everything
landed for them; the sorted files let the reader skip the others. Each computation
adds a version of its buckets' results, and the sink's day is put together from the latest
versions, which are few rows compared with the day's input. Progress is tracked by the
stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from stockgap.operators.joins import join_lookup
from stockgap.sinks.history import write_days

BUCKET = "bucket"
BUCKETS = 64
BATCH = "batch_id"


def bucket_of(key: str | Column, buckets: int) -> Column:
    """The bucket of a key; a null key has one too."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def land_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one micro-batch (with ``bucket``); replays overwrite their own partitions."""
    (batch.withColumn(BATCH, F.lit(batch_id).cast("long")).hint("rebalance", F.col("snapshot_day"))
     .sortWithinPartitions("snapshot_day", BUCKET)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_day", BATCH).parquet(path))


def _within(touched: list[tuple]) -> Column:
    """Rows of the given (day, bucket) pairs, in a form that skips partitions and row groups."""
    by_day = {}
    for day, bucket in touched:
        by_day.setdefault(day, []).append(bucket)
    return reduce(Column.__or__, [(F.col("snapshot_day") == day) & F.col(BUCKET).isin(buckets) for day, buckets in by_day.items()])


def _landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    full = [*schema.fields, StructField(BUCKET, IntegerType()), StructField(BATCH, LongType())]
    return spark.read.schema(StructType(full)).parquet(path)


def read_bronze(spark: SparkSession, bronze: str, schema: StructType, touched: list[tuple]) -> DataFrame:
    """Landed rows of the given (day, bucket) pairs."""
    return _landed(spark, bronze, schema).where(_within(touched)).select(*schema.fieldNames())


def latest_results(spark: SparkSession, path: str, schema: StructType, days: list) -> DataFrame:
    """The latest version of every bucket's results of some days.

    Each version has a row with nothing but its day and bucket, so that one
    without results replaces the one before it too.
    """
    of_days = _landed(spark, path, schema).where(F.col("snapshot_day").isin(days))
    nothing = reduce(Column.__and__, [F.col(name).isNull() for name in schema.fieldNames() if name != "snapshot_day"])
    latest = of_days.where(nothing).groupBy("snapshot_day", BUCKET).agg(F.max(BATCH).alias(BATCH))
    return join_lookup(of_days.where(~nothing), latest, ["snapshot_day", BUCKET, BATCH], "left_semi").select(*schema.fieldNames())


def start_recompute_stream(
    spark: SparkSession,
    sources: dict[str, tuple[DataFrame, StructType, Column]],
    compute: Callable[[dict[str, DataFrame]], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    result_schema: StructType,
    work_dir: str,
    sink: str,
    buckets: int = BUCKETS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a stream that keeps ``sink`` equal to the result over all rows seen.

    ``sources`` maps a feed name to its streaming DataFrame, schema and bucket key; the
    feeds are unioned into one stream so each batch is handled once. ``compute``
    receives the landed rows of the touched buckets, per feed, and returns their results:
    ``result_schema`` and ``bucket``. ``combine`` makes a day's rows of its buckets' results.
    """
    names = list(sources)
    tagged = []
    for name in names:
        stream, schema, key = sources[name]
        cols = [F.lit(name).alias("_feed"), F.col("snapshot_day"), bucket_of(key, buckets).alias(BUCKET)]
        for other in names:
            payload = F.struct(*[F.col(f.name) for f in schema.fields]) if other == name else \
                F.lit(None).cast(sources[other][1])
            cols.append(payload.alias(f"_{other}"))
        tagged.append(stream.where(F.col("snapshot_day").isNotNull()).select(*cols))
    unioned = reduce(DataFrame.unionByName, tagged)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch is read anew for each feed: kept in memory, the rows of one file block take many times its size.
        # At most one pair per day and bucket.
        touched = [tuple(r) for r in batch.select("snapshot_day", BUCKET).distinct().collect()]
        for name in names:
            land_batch(batch.where(F.col("_feed") == name).select(f"_{name}.*", BUCKET), f"{work_dir}/bronze/{name}", batch_id)
        if not touched:
            return
        landed = {}
        for name in names:
            schema = sources[name][1]
            try:
                landed[name] = read_bronze(spark, f"{work_dir}/bronze/{name}", schema, touched)
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                    raise
                landed[name] = spark.createDataFrame([], schema)
        results = compute(landed)
        versions = spark.createDataFrame(touched, f"snapshot_day date, {BUCKET} int")
        land_batch(results.unionByName(versions, allowMissingColumns=True), f"{work_dir}/results", batch_id)
        days = sorted({day for day, _ in touched})
        write_days(combine(latest_results(spark, f"{work_dir}/results", result_schema, days)), sink,
                   days=spark.createDataFrame([(d,) for d in days], "snapshot_day date"))

    writer = (unioned.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
