"""Reference SQL (DuckDB dialect) for the manifest of the report files."""

from stockgap.plans.daily_sql import ALLOCATION_SQL, AREA_REPORT_CTES

DAILY_REPORT_FILES_SQL = ALLOCATION_SQL + "," + AREA_REPORT_CTES + """,
content AS (
  SELECT 'failure_lines' AS output, 'all' AS scope, snapshot_day, diff AS units FROM joined WHERE diff <> 0
  UNION ALL SELECT 'failure_lines', dlv_type, snapshot_day, diff FROM joined WHERE diff <> 0
  UNION ALL SELECT 'failures_all_types', 'all', snapshot_day, sum(diff) FROM joined WHERE diff <> 0
            GROUP BY snapshot_day, dlv_type, material
  UNION ALL SELECT 'failures', dlv_type, snapshot_day, shortfall FROM failures
  UNION ALL SELECT 'stock_rows', dlv_type, snapshot_day, avail FROM stock_by_type
  UNION ALL SELECT 'area_stock', dlv_type, snapshot_day, avail FROM area_stock
  UNION ALL SELECT 'allocation_detail', dlv_type, snapshot_day, net FROM allocation WHERE remaining <> 0
  UNION ALL SELECT 'area_summary', dlv_type, snapshot_day, net FROM area_report
),
files(output, scope) AS (
  VALUES ('failure_lines', 'all'), ('failure_lines', 'ZLFA'), ('failure_lines', 'ZLFS'), ('failures_all_types', 'all'),
         ('failures', 'ZLFA'), ('failures', 'ZLFS'), ('stock_rows', 'ZLFA'), ('stock_rows', 'ZLFS'),
         ('area_stock', 'ZLFA'), ('area_stock', 'ZLFS'), ('allocation_detail', 'ZLFA'), ('allocation_detail', 'ZLFS'),
         ('area_summary', 'ZLFA'), ('area_summary', 'ZLFS')
)
SELECT d.snapshot_day, f.output, f.scope, count(c.output) AS n_rows,
       CAST(coalesce(sum(c.units), 0) AS DECIMAL(18,3)) AS units
FROM (SELECT DISTINCT snapshot_day FROM demand_lines) d CROSS JOIN files f
LEFT JOIN content c ON c.snapshot_day = d.snapshot_day AND c.output = f.output AND c.scope = f.scope
GROUP BY d.snapshot_day, f.output, f.scope
"""
