"""Reference SQL (DuckDB dialect) for the line- and delivery-level jobs."""

from stockgap.plans.daily_sql import RECONCILE_CTES

_WITH = "WITH " + RECONCILE_CTES

FAILURES_ALL_TYPES_SQL = _WITH + """
SELECT snapshot_day, dlv_type, material, CAST(sum(diff) AS BIGINT) AS shortfall
FROM joined WHERE diff <> 0
GROUP BY snapshot_day, dlv_type, material
"""

FAILURE_LINE_EXPORT_SQL = _WITH + """
SELECT snapshot_day, delivery, dlv_type, ship_to, material, dlv_qty, quantity, diff, match
FROM joined WHERE diff <> 0
"""

LINE_RECONCILIATION_FULL_SQL = _WITH + """
SELECT snapshot_day, delivery, dlv_type, ship_to, material, dlv_qty, quantity, diff, match,
       CASE WHEN diff = 0 THEN 'fulfilled' WHEN diff > 0 THEN 'short' ELSE 'over' END AS status
FROM joined
"""

OVER_DESPATCH_LINES_SQL = _WITH + """
SELECT snapshot_day, delivery, dlv_type, ship_to, material, dlv_qty, quantity, diff, -diff AS over_units
FROM joined WHERE diff < 0
"""

DELIVERY_FULFILMENT_STATUS_SQL = _WITH + """,
by_lines AS (
  SELECT snapshot_day, delivery, min(dlv_type) AS dlv_type, count(*) AS n_lines,
         CAST(sum(dlv_qty) AS BIGINT) AS ordered
  FROM usable GROUP BY snapshot_day, delivery
),
by_joined AS (
  SELECT snapshot_day, delivery,
         CAST(coalesce(sum(diff) FILTER (WHERE diff > 0), 0) AS BIGINT) AS short_units,
         CAST(coalesce(sum(-diff) FILTER (WHERE diff < 0), 0) AS BIGINT) AS over_units,
         bool_or(match = 'both') AS any_match,
         bool_and(diff = 0) AS all_zero,
         bool_or(diff > 0) AS any_short
  FROM joined GROUP BY snapshot_day, delivery
)
SELECT l.snapshot_day, l.delivery, l.dlv_type, l.n_lines, l.ordered, j.short_units, j.over_units,
       CASE WHEN NOT j.any_match THEN 'not_despatched' WHEN j.all_zero THEN 'complete'
            WHEN NOT j.any_short THEN 'over' ELSE 'short' END AS status
FROM by_lines l JOIN by_joined j USING (snapshot_day, delivery)
"""

ORPHAN_DESPATCHES_SQL = _WITH + """,
counted AS (
  SELECT snapshot_day, reference, ltrim(material, ' ') AS material, quantity, count(*) AS n_rows
  FROM despatch_postings
  WHERE reference IS NOT NULL AND material IS NOT NULL AND quantity IS NOT NULL
  GROUP BY ALL
)
SELECT c.snapshot_day, c.reference, c.material, c.quantity, c.n_rows,
       CASE WHEN EXISTS (SELECT 1 FROM usable u WHERE u.snapshot_day = c.snapshot_day
                         AND u.delivery = c.reference)
            THEN 'unknown_material' ELSE 'unknown_delivery' END AS reason
FROM counted c
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.snapshot_day = c.snapshot_day
                  AND u.delivery = c.reference AND u.material = c.material)
"""

DESPATCH_MATCH_RATE_SQL = _WITH + """,
line_match AS (
  SELECT u.snapshot_day, u.dlv_type,
         EXISTS (SELECT 1 FROM postings p WHERE p.snapshot_day = u.snapshot_day
                 AND p.reference = u.delivery AND p.material = u.material) AS matched
  FROM usable u WHERE u.dlv_type IN ('ZLFA', 'ZLFS')
)
SELECT snapshot_day, dlv_type, count(*) AS n_lines, count(*) FILTER (WHERE matched) AS n_matched,
       CAST(count(*) FILTER (WHERE matched) AS DOUBLE) / count(*) AS match_rate
FROM line_match GROUP BY snapshot_day, dlv_type
"""

DAILY_FILL_RATE_SQL = _WITH + """,
ordered AS (
  SELECT snapshot_day, dlv_type, count(*) AS n_lines, CAST(sum(dlv_qty) AS BIGINT) AS ordered
  FROM usable WHERE dlv_type IN ('ZLFA', 'ZLFS') GROUP BY ALL
),
short AS (
  SELECT snapshot_day, dlv_type, CAST(sum(shortfall) AS BIGINT) AS shortfall,
         count(*) FILTER (WHERE shortfall > 0) AS n_failed_materials
  FROM failures GROUP BY ALL
)
SELECT o.snapshot_day, o.dlv_type, o.n_lines, o.ordered,
       CAST(coalesce(s.shortfall, 0) AS BIGINT) AS shortfall,
       CAST(coalesce(s.n_failed_materials, 0) AS BIGINT) AS n_failed_materials,
       CASE WHEN o.ordered <> 0
            THEN 1.0 - CAST(coalesce(s.shortfall, 0) AS DOUBLE) / CAST(o.ordered AS DOUBLE) END AS fill_rate
FROM ordered o LEFT JOIN short s USING (snapshot_day, dlv_type)
"""

STORE_RATES_CTES = """,
store_lines AS (
  SELECT snapshot_day, ship_to, count(*) AS n_lines FROM usable
  WHERE dlv_type IN ('ZLFA', 'ZLFS') GROUP BY ALL
),
store_joined AS (
  SELECT snapshot_day, ship_to, count(*) FILTER (WHERE diff <> 0) AS n_failed,
         CAST(coalesce(sum(diff) FILTER (WHERE diff > 0), 0) AS BIGINT) AS short_units,
         CAST(coalesce(sum(-diff) FILTER (WHERE diff < 0), 0) AS BIGINT) AS over_units
  FROM joined WHERE dlv_type IN ('ZLFA', 'ZLFS') GROUP BY ALL
),
store_rates AS (
  SELECT l.snapshot_day, l.ship_to, l.n_lines, j.n_failed, j.short_units, j.over_units,
         CAST(j.n_failed AS DOUBLE) / l.n_lines AS failed_share
  FROM store_lines l JOIN store_joined j USING (snapshot_day, ship_to)
)
"""

STORE_FAILURE_RATES_SQL = _WITH + STORE_RATES_CTES + """
SELECT * FROM store_rates
"""

TOP_SHORT_STORES_SQL = _WITH + STORE_RATES_CTES + """
SELECT snapshot_day, CAST(rank AS INTEGER) AS rank, ship_to, short_units, n_failed, n_lines FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_day ORDER BY short_units DESC, ship_to) AS rank
  FROM store_rates WHERE short_units > 0
) WHERE rank <= 10
"""

TOP_SHORT_MATERIALS_SQL = _WITH + """
SELECT snapshot_day, dlv_type, CAST(rank AS INTEGER) AS rank, material, shortfall,
       100.0 * CAST(shortfall AS DOUBLE) / CAST(positive AS DOUBLE) AS share_pct
FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_day, dlv_type ORDER BY shortfall DESC, material) AS rank,
         sum(shortfall) FILTER (WHERE shortfall > 0) OVER (PARTITION BY snapshot_day, dlv_type) AS positive
  FROM failures
) WHERE rank <= 20
"""

# Postings made on a day but reported in a later export, credited to the day's
# usable lines of the same delivery and material, per delivery type.
LATE_CREDIT_CTES = """,
late AS (
  SELECT DISTINCT mat_doc, doc_item, CAST(timezone('UTC', posted_at) AS DATE) AS snapshot_day,
         reference AS delivery, ltrim(material, ' ') AS material, quantity
  FROM despatch_postings
  WHERE reference IS NOT NULL AND material IS NOT NULL AND quantity IS NOT NULL
    AND CAST(timezone('UTC', posted_at) AS DATE) < snapshot_day
),
credited AS (
  SELECT l.snapshot_day, k.dlv_type, l.material, CAST(-sum(l.quantity) AS BIGINT) AS late_units
  FROM late l
  JOIN (SELECT DISTINCT snapshot_day, delivery, material, dlv_type FROM usable) k
    USING (snapshot_day, delivery, material)
  GROUP BY l.snapshot_day, k.dlv_type, l.material
)
"""

SHORTFALL_AFTER_LATE_POSTINGS_SQL = _WITH + LATE_CREDIT_CTES + """
SELECT f.snapshot_day, f.dlv_type, f.material, f.shortfall,
       CAST(coalesce(c.late_units, 0) AS BIGINT) AS late_units,
       f.shortfall - CAST(coalesce(c.late_units, 0) AS BIGINT) AS adjusted_shortfall
FROM failures f LEFT JOIN credited c USING (snapshot_day, dlv_type, material)
"""
