"""Impossible dates, over-long numbers and too few stores are reported, not lost or fatal."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockgap.plans.models import CLUSTER_FEATURES, cluster_stores
from stockgap.sources.exports import DEMAND_LAYOUT, file_day, parse_export, quarantine


def test_impossible_file_date_is_null(spark):
    names = spark.createDataFrame([("Demand/demand_20261301.txt",), ("Demand/demand_20261201.txt",)], "file_name string")
    assert [r[0] for r in names.select(file_day()).collect()] == [None, dt.date(2026, 12, 1)]


def test_over_long_integer_is_quarantined(spark):
    """The export lines are made up for the test; one quantity exceeds bigint."""
    headers = [name for name, _ in DEMAND_LAYOUT.columns]
    good = ["7" for _ in headers]
    bad = ["9" * 30 if name in DEMAND_LAYOUT.integers else "7" for name in headers]
    texts = {DEMAND_LAYOUT.header_line: headers, 5: good, 6: bad}
    lines = spark.createDataFrame(
        [("Demand/demand_20261201.txt", "demand", n, "\t" + "\t".join(v)) for n, v in texts.items()]
        + [("Demand/demand_20261201.txt", "demand", n, "") for n in range(8) if n not in texts],
        "file_name string, feed string, line_no int, text string")
    assert quarantine(lines, DEMAND_LAYOUT).count() == 1
    assert parse_export(lines, DEMAND_LAYOUT).where(F.col("line_no") == 6).count() == 0


def test_too_few_different_stores(spark):
    same = spark.range(20).select(F.col("id").alias("ship_to"), *[F.lit(0.5).alias(c) for c in CLUSTER_FEATURES])
    with pytest.raises(ValueError, match="clusters"):
        cluster_stores(same)
