"""Schema of the backfill run log: one summary row per committed day."""

from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType

RUN_SUMMARY_SCHEMA = StructType([
    StructField("snapshot_day", DateType()),
    StructField("n_failures", LongType()),
    StructField("shortfall_units", LongType()),
    StructField("n_allocation", LongType()),
    StructField("n_detail", LongType()),
    StructField("n_report", LongType()),
    StructField("nostock_units", DecimalType(18, 3)),
])
