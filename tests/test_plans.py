"""Physical plans stay on the JVM, push filters and columns into the scans, and never funnel to one task."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from stockgap.plans import approx, attribution, daily, lines, quality, trends
from tests.conftest import tables

JOBS = [daily.reconcile_failures, daily.stock_stage_export, daily.attribute_shortfall_zlfa,
        daily.area_report, lines.delivery_fulfilment_status, lines.top_short_materials,
        quality.stage_row_counts, attribution.audit_sample_failures, attribution.bins_to_check,
        trends.rolling_shortfall_7d, trends.material_failure_streaks, approx.approx_heavy_materials,
        quality.late_posting_lag_by_hour, trends.store_service_trend, attribution.area_pick_face_gaps,
        attribution.stock_cover_days]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_single_partition(spark, job):
    text = plan_text(job(spark, tables("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text
    assert "SinglePartition" not in text


def test_reconcile_pushes_filters_and_prunes_columns(spark):
    text = plan_text(daily.reconcile_failures(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(delivery), IsNotNull(ship_to), IsNotNull(dlv_qty)]" in text
    demand_scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "dlv_qty" in line]
    assert demand_scan and all("extracted_at" not in line for line in demand_scan)


def test_stock_scan_reads_only_stock_columns(spark):
    text = plan_text(daily.stock_stage_export(spark, tables("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("taken_at" not in line for line in schemas)


@pytest.mark.parametrize("job,column", [(trends.area_report_trend, "dlv_qty"), (quality.stock_day_over_day, "avail_raw")])
def test_the_day_before_needs_no_second_scan(spark, job, column):
    text = plan_text(job(spark, tables("sf0.001"))).split("Subqueries")[0]
    assert len([line for line in text.splitlines() if line.startswith("ReadSchema") and column in line]) == 1


def test_top_k_limits_before_the_shuffle(spark):
    text = plan_text(lines.top_short_materials(spark, tables("sf0.001")))
    assert "WindowGroupLimit" in text


def test_audit_sample_laws(spark):
    d = tables("sf0.001")
    sample = attribution.audit_sample_failures(spark, d)
    from stockgap.operators.allocation import allocation_detail
    detail = allocation_detail(daily.allocation(spark, d))
    strata = ["snapshot_day", "dlv_type", "area"]
    sizes = detail.groupBy(*strata).count()
    picked = sample.groupBy(*strata).agg(F.count(F.lit(1)).alias("k"))
    bad = (sizes.join(picked, strata, "left")
           .where(F.coalesce("k", F.lit(0)) != F.least(F.col("count"), F.lit(5))).count())
    assert bad == 0
    cols = sample.columns
    assert sample.select(*cols).exceptAll(detail.select(*cols)).count() == 0
    assert sample.select(*cols).distinct().count() == sample.count()
    again = attribution.audit_sample_failures(spark, d)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    other = attribution.audit_sample_failures(spark, d, seed=1)
    assert sorted(map(tuple, sample.collect())) != sorted(map(tuple, other.collect()))


def test_reconcile_shuffles_each_input_once(spark):
    """With tables too large to broadcast, reconcile shuffles five times.

    The exclusions list, the demand line repeats, the postings (grouped on the
    join keys, so they need no second shuffle for the join), the lines to the
    join keys, and the shortfall totals.
    """
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = daily.reconcile_failures(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 5
