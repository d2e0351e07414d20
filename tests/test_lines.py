"""Line-level reconciliation jobs and data-quality audits against their reference SQL."""

from __future__ import annotations

import pytest

from stockgap.plans import lines, lines_sql, quality, quality_sql
from tests.compare import assert_matches_sql
from tests.conftest import tables

CASES = [
    (lines.failures_all_types, lines_sql.FAILURES_ALL_TYPES_SQL),
    (lines.failure_line_export, lines_sql.FAILURE_LINE_EXPORT_SQL),
    (lines.line_reconciliation_full, lines_sql.LINE_RECONCILIATION_FULL_SQL),
    (lines.over_despatch_lines, lines_sql.OVER_DESPATCH_LINES_SQL),
    (lines.delivery_fulfilment_status, lines_sql.DELIVERY_FULFILMENT_STATUS_SQL),
    (lines.orphan_despatches, lines_sql.ORPHAN_DESPATCHES_SQL),
    (lines.despatch_match_rate, lines_sql.DESPATCH_MATCH_RATE_SQL),
    (lines.daily_fill_rate, lines_sql.DAILY_FILL_RATE_SQL),
    (lines.store_failure_rates, lines_sql.STORE_FAILURE_RATES_SQL),
    (lines.top_short_stores, lines_sql.TOP_SHORT_STORES_SQL),
    (lines.top_short_materials, lines_sql.TOP_SHORT_MATERIALS_SQL),
    (lines.shortfall_after_late_postings, lines_sql.SHORTFALL_AFTER_LATE_POSTINGS_SQL),
    (quality.repeated_demand_lines, quality_sql.REPEATED_DEMAND_LINES_SQL),
    (quality.late_postings, quality_sql.LATE_POSTINGS_SQL),
    (quality.late_demand_lines, quality_sql.LATE_DEMAND_LINES_SQL),
    (quality.excluded_store_demand, quality_sql.EXCLUDED_STORE_DEMAND_SQL),
    (quality.delivery_type_mix, quality_sql.DELIVERY_TYPE_MIX_SQL),
    (quality.despatch_hourly_profile, quality_sql.DESPATCH_HOURLY_PROFILE_SQL),
    (quality.collapsed_duplicate_postings, quality_sql.COLLAPSED_DUPLICATE_POSTINGS_SQL),
    (quality.exclusion_list_audit, quality_sql.EXCLUSION_LIST_AUDIT_SQL),
    (quality.stage_row_counts, quality_sql.STAGE_ROW_COUNTS_SQL),
    (quality.negative_stock_bins, quality_sql.NEGATIVE_STOCK_BINS_SQL),
    (quality.unparsable_stock_quantities, quality_sql.UNPARSABLE_STOCK_QUANTITIES_SQL),
    (quality.unmapped_storage_types, quality_sql.UNMAPPED_STORAGE_TYPES_SQL),
    (quality.bin_exclusion_impact, quality_sql.BIN_EXCLUSION_IMPACT_SQL),
    (quality.material_code_audit, quality_sql.MATERIAL_CODE_AUDIT_SQL),
    (quality.stock_day_over_day, quality_sql.STOCK_DAY_OVER_DAY_SQL),
    (quality.late_posting_lag_by_hour, quality_sql.LATE_POSTING_LAG_BY_HOUR_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    tables_dir = tables(sf)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, job.__name__)
