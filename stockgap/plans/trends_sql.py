"""Reference SQL (DuckDB dialect) for the trend jobs."""

from stockgap.plans.daily_sql import ALLOCATION_SQL, AREA_REPORT_CTES, RECONCILE_CTES
from stockgap.plans.attribution_sql import SHORTFALL_ROOT_CAUSE_SQL
from stockgap.plans.lines_sql import STORE_RATES_CTES

_REPORT = ALLOCATION_SQL + "," + AREA_REPORT_CTES

AREA_REPORT_TREND_SQL = _REPORT + """
SELECT r.snapshot_day, r.dlv_type, r.area, r.net, p.net AS prev_net,
       CAST(r.net - p.net AS DECIMAL(18,3)) AS change
FROM area_report r LEFT JOIN area_report p
  ON p.snapshot_day = r.snapshot_day - INTERVAL 1 DAY AND p.dlv_type = r.dlv_type AND p.area = r.area
"""

AREA_REPORT_WEEKLY_SQL = ALLOCATION_SQL + """,
weekly AS (
  SELECT CAST(date_trunc('week', snapshot_day) AS DATE) AS week_start, dlv_type, area, area_rank,
         CAST(sum(net) AS DECIMAL(18,3)) AS net, CAST(count(DISTINCT snapshot_day) AS INTEGER) AS n_days
  FROM allocation GROUP BY ALL
)
SELECT week_start, dlv_type, area, area_rank, net,
       100.0 * CAST(net AS DOUBLE) / CAST(sum(net) OVER (PARTITION BY week_start, dlv_type) AS DOUBLE) AS share_pct,
       n_days
FROM weekly WHERE net > 0
"""

AREA_REPORT_ROLLUP_SQL = _REPORT + """
SELECT CAST(CASE WHEN area IS NOT NULL THEN 3 WHEN dlv_type IS NOT NULL THEN 2
                 WHEN snapshot_day IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS level,
       snapshot_day, dlv_type, area, CAST(sum(net) AS DECIMAL(18,3)) AS net, count(*) AS n_rows
FROM area_report
GROUP BY ROLLUP (snapshot_day, dlv_type, area)
"""

ROLLING_SHORTFALL_7D_SQL = "WITH " + RECONCILE_CTES + """
SELECT f.snapshot_day, f.dlv_type, f.material, f.shortfall,
       CAST(sum(g.shortfall) AS BIGINT) AS shortfall_7d, CAST(count(*) AS INTEGER) AS days_7d
FROM failures f JOIN failures g
  ON g.dlv_type = f.dlv_type AND g.material = f.material
 AND g.snapshot_day BETWEEN f.snapshot_day - INTERVAL 6 DAY AND f.snapshot_day
GROUP BY f.snapshot_day, f.dlv_type, f.material, f.shortfall
"""

CHRONIC_SHORTFALL_MATERIALS_SQL = "WITH " + RECONCILE_CTES + """
SELECT dlv_type, material, CAST(count(*) AS INTEGER) AS days_short, CAST(sum(shortfall) AS BIGINT) AS units,
       max(snapshot_day) AS last_short_day
FROM failures
WHERE shortfall > 0
  AND snapshot_day > (SELECT max(snapshot_day) FROM demand_lines) - INTERVAL 7 DAY
GROUP BY dlv_type, material
HAVING count(*) >= 5
"""

MATERIAL_FAILURE_STREAKS_SQL = "WITH " + RECONCILE_CTES + """,
short AS (
  SELECT *, snapshot_day - CAST(row_number() OVER (PARTITION BY dlv_type, material ORDER BY snapshot_day)
                               AS INTEGER) AS run
  FROM failures WHERE shortfall > 0
),
streaks AS (
  SELECT dlv_type, material, run, CAST(count(*) AS INTEGER) AS streak_days, min(snapshot_day) AS streak_start,
         max(snapshot_day) AS streak_end, CAST(sum(shortfall) AS BIGINT) AS streak_units
  FROM short GROUP BY dlv_type, material, run
)
SELECT dlv_type, material, streak_days, streak_start, streak_end,
       CAST(sum(streak_days) OVER (PARTITION BY dlv_type, material) AS INTEGER) AS short_days, streak_units
FROM streaks
QUALIFY row_number() OVER (PARTITION BY dlv_type, material ORDER BY streak_days DESC, streak_start) = 1
"""

SHORTFALL_ANOMALY_DAYS_SQL = _REPORT + """,
stats AS (
  SELECT r.snapshot_day, r.dlv_type, r.area, r.net,
         coalesce((SELECT sum(p.net) FROM area_report p WHERE p.dlv_type = r.dlv_type AND p.area = r.area
                   AND p.snapshot_day BETWEEN r.snapshot_day - INTERVAL 7 DAY AND r.snapshot_day - INTERVAL 1 DAY), 0) AS s,
         coalesce((SELECT sum(p.net * p.net) FROM area_report p WHERE p.dlv_type = r.dlv_type AND p.area = r.area
                   AND p.snapshot_day BETWEEN r.snapshot_day - INTERVAL 7 DAY AND r.snapshot_day - INTERVAL 1 DAY), 0) AS ss
  FROM area_report r
  WHERE r.snapshot_day >= (SELECT min(snapshot_day) FROM demand_lines) + INTERVAL 7 DAY
),
scored AS (
  SELECT snapshot_day, dlv_type, area, net, CAST(s AS DOUBLE) / 7.0 AS mean_7d,
         sqrt(CAST(7 * ss - s * s AS DOUBLE) / 49.0) AS sd_7d
  FROM stats
)
SELECT snapshot_day, dlv_type, area, net, mean_7d, sd_7d,
       CASE WHEN sd_7d <> 0 THEN (CAST(net AS DOUBLE) - mean_7d) / sd_7d END AS z
FROM scored WHERE CAST(net AS DOUBLE) > mean_7d + 3.0 * sd_7d
"""

STORE_SERVICE_TREND_SQL = "WITH " + RECONCILE_CTES + STORE_RATES_CTES + """,
weekly AS (
  SELECT CAST(date_trunc('week', snapshot_day) AS DATE) AS week_start, ship_to,
         CAST(count(*) AS INTEGER) AS n_days, sum(n_lines) AS n_lines, sum(n_failed) AS n_failed
  FROM store_rates GROUP BY ALL
),
numbered AS (
  SELECT *, CAST(n_failed AS DOUBLE) / n_lines AS failed_share,
         CAST((week_start - DATE '1970-01-05') / 7 AS INTEGER) AS week_no
  FROM weekly
),
trended AS (
  SELECT n.week_start, n.ship_to, n.n_days, n.n_lines, n.n_failed, n.failed_share,
         p.failed_share AS prev_share,
         (SELECT regr_slope(h.failed_share, CAST(h.week_no AS DOUBLE)) FROM numbered h
          WHERE h.ship_to = n.ship_to AND h.week_no BETWEEN n.week_no - 3 AND n.week_no) AS slope,
         (SELECT CAST(count(*) AS INTEGER) FROM numbered h
          WHERE h.ship_to = n.ship_to AND h.week_no BETWEEN n.week_no - 3 AND n.week_no) AS n_weeks
  FROM numbered n LEFT JOIN numbered p ON p.ship_to = n.ship_to AND p.week_no = n.week_no - 1
)
SELECT *, CASE WHEN n_weeks < 2 THEN 'new' WHEN slope > 0.01 THEN 'worsening'
               WHEN slope < -0.01 THEN 'improving' ELSE 'steady' END AS trend
FROM trended
"""

ROOT_CAUSE_TREND_SQL = """
SELECT week_start, dlv_type, cause, n_materials, shortfall,
       100.0 * CAST(shortfall AS DOUBLE) / CAST(sum(shortfall) OVER (PARTITION BY week_start, dlv_type) AS DOUBLE)
         AS share_pct
FROM (
  SELECT CAST(date_trunc('week', snapshot_day) AS DATE) AS week_start, dlv_type, cause,
         count(*) AS n_materials, CAST(sum(shortfall) AS BIGINT) AS shortfall
  FROM (""" + SHORTFALL_ROOT_CAUSE_SQL + """) rc
  GROUP BY ALL
) w
"""
