"""Attribution views and trend jobs against their reference SQL."""

from __future__ import annotations

import pytest

from stockgap.plans import attribution, attribution_sql, trends, trends_sql
from tests.compare import assert_matches_sql
from tests.conftest import tables

CASES = [
    (attribution.allocation_custom_priority, attribution_sql.ALLOCATION_CUSTOM_PRIORITY_SQL),
    (attribution.shortfall_explained, attribution_sql.SHORTFALL_EXPLAINED_SQL),
    (attribution.material_area_matrix, attribution_sql.MATERIAL_AREA_MATRIX_SQL),
    (attribution.bins_to_check, attribution_sql.BINS_TO_CHECK_SQL),
    (attribution.shared_stock_double_count, attribution_sql.SHARED_STOCK_DOUBLE_COUNT_SQL),
    (attribution.backfill_summary, attribution_sql.BACKFILL_DAILY_REPORTS_SQL),
    (trends.area_report_trend, trends_sql.AREA_REPORT_TREND_SQL),
    (trends.area_report_weekly, trends_sql.AREA_REPORT_WEEKLY_SQL),
    (trends.area_report_rollup, trends_sql.AREA_REPORT_ROLLUP_SQL),
    (trends.rolling_shortfall_7d, trends_sql.ROLLING_SHORTFALL_7D_SQL),
    (trends.chronic_shortfall_materials, trends_sql.CHRONIC_SHORTFALL_MATERIALS_SQL),
    (trends.material_failure_streaks, trends_sql.MATERIAL_FAILURE_STREAKS_SQL),
    (trends.shortfall_anomaly_days, trends_sql.SHORTFALL_ANOMALY_DAYS_SQL),
    (trends.store_service_trend, trends_sql.STORE_SERVICE_TREND_SQL),
    (trends.root_cause_trend, trends_sql.ROOT_CAUSE_TREND_SQL),
    (attribution.area_pick_face_gaps, attribution_sql.AREA_PICK_FACE_GAPS_SQL),
    (attribution.stock_cover_days, attribution_sql.STOCK_COVER_DAYS_SQL),
    (attribution.shortfall_root_cause, attribution_sql.SHORTFALL_ROOT_CAUSE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    tables_dir = tables(sf)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, job.__name__)
