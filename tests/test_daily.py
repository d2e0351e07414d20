"""The daily report jobs against their reference SQL, on the shared tables."""

from __future__ import annotations

import pytest

from stockgap.functions.columns import percent_label
from stockgap.plans import daily, daily_sql
from tests.compare import assert_matches_sql
from tests.conftest import tables

CASES = [
    (daily.reconcile_failures, daily_sql.RECONCILE_FAILURES_SQL),
    (daily.stock_stage_export, daily_sql.STOCK_STAGE_EXPORT_SQL),
    (daily.attribute_shortfall_zlfa, daily_sql.ATTRIBUTE_SHORTFALL_ZLFA_SQL),
    (daily.attribute_shortfall_zlfs, daily_sql.ATTRIBUTE_SHORTFALL_ZLFS_SQL),
    (daily.area_report, daily_sql.AREA_REPORT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    tables_dir = tables(sf)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, job.__name__)


def test_percent_labels_round_halves_to_the_even_digit(spark):
    shares = [("1", "16", "6.2%"), ("3", "16", "18.8%"), ("1", "20", "5.0%"), ("1", "1", "100.0%"), ("1", "3", "33.3%"),
              ("2", "3", "66.7%"), ("0.001", "16", "0.0%"), ("0.625", "10", "6.2%"), ("6.251", "100", "6.3%")]
    df = spark.createDataFrame(shares, "net string, total string, label string").selectExpr(
        "cast(net as decimal(18,3)) net", "cast(total as decimal(28,3)) total", "label")
    for row in df.withColumn("got", percent_label("net", "total")).collect():
        assert row["got"] == row["label"]
