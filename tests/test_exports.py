"""Raw export parsing, gate and the daily run from exports against their reference SQL."""

from __future__ import annotations

import pytest

from stockgap.plans import exports, exports_sql
from tests.compare import assert_matches_sql
from tests.conftest import tables

CASES = [
    (exports.ingest_demand_export, exports_sql.INGEST_DEMAND_EXPORT_SQL),
    (exports.ingest_despatch_export, exports_sql.INGEST_DESPATCH_EXPORT_SQL),
    (exports.ingest_stock_export, exports_sql.INGEST_STOCK_EXPORT_SQL),
    (exports.export_line_quarantine, exports_sql.EXPORT_LINE_QUARANTINE_SQL),
    (exports.export_layout_check, exports_sql.EXPORT_LAYOUT_CHECK_SQL),
    (exports.snapshot_gate, exports_sql.SNAPSHOT_GATE_SQL),
    (exports.daily_failures_run, exports_sql.DAILY_FAILURES_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql):
    tables_dir = tables("sf0.001")
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, job.__name__)
