"""Reference SQL (DuckDB dialect) for the goods movement jobs."""

from stockgap.plans.daily_sql import RECONCILE_CTES

_POSTED = r"""
posted AS (
  SELECT DISTINCT mat_doc, doc_item, reference, ltrim(material, ' ') AS material, quantity,
         CAST(posted_at AT TIME ZONE 'UTC' AS DATE) AS posted_day
  FROM despatch_postings
  WHERE material IS NOT NULL AND quantity IS NOT NULL
)
"""

TRUE_SHORTFALL_SQL = "WITH " + RECONCILE_CTES + "," + _POSTED + r""",
once AS (SELECT DISTINCT * FROM demand_lines),
ordered AS (
  SELECT snapshot_day, ltrim(dlv_type, ' ') AS dlv_type, delivery, ltrim(material, ' ') AS material, sum(dlv_qty) AS ordered
  FROM once
  WHERE delivery IS NOT NULL AND material IS NOT NULL AND dlv_qty IS NOT NULL AND ship_to IS NOT NULL
    AND ltrim(dlv_type, ' ') IN ('ZLFA', 'ZLFS')
    AND ship_to NOT IN (SELECT ship_to FROM excluded WHERE ship_to IS NOT NULL)
  GROUP BY ALL
),
sent AS (
  SELECT posted_day AS snapshot_day, reference AS delivery, material, -sum(quantity) AS sent
  FROM posted WHERE reference IS NOT NULL GROUP BY ALL
),
truth AS (
  SELECT snapshot_day, dlv_type, material, sum(greatest(0, ordered - coalesce(sent, 0))) AS units
  FROM ordered LEFT JOIN sent USING (snapshot_day, delivery, material)
  WHERE ordered - coalesce(sent, 0) > 0
  GROUP BY ALL
)
SELECT snapshot_day, dlv_type, material, CAST(coalesce(units, 0) AS BIGINT) AS true_units,
       CAST(coalesce(shortfall, 0) AS BIGINT) AS reported_units,
       CAST(coalesce(shortfall, 0) - coalesce(units, 0) AS BIGINT) AS misstated
FROM truth FULL JOIN failures USING (snapshot_day, dlv_type, material)
"""

STOCK_BALANCE_CHECK_SQL = "WITH " + _POSTED + r""",
held AS (
  SELECT snapshot_day, material, sum(coalesce(avail, 0)) AS avail
  FROM (
    SELECT snapshot_day, ltrim(material, ' ') AS material,
           CASE WHEN regexp_full_match(replace(ltrim(avail_raw, ' '), ',', ''), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(replace(ltrim(avail_raw, ' '), ',', '') AS DECIMAL(18,3)) END AS avail
    FROM (SELECT DISTINCT * FROM stock_bins) WHERE material IS NOT NULL
  )
  GROUP BY ALL
),
days AS (
  SELECT DISTINCT snapshot_day FROM stock_bins
  WHERE snapshot_day - INTERVAL 1 DAY IN (SELECT snapshot_day FROM stock_bins)
),
moved AS (
  SELECT posted_day AS snapshot_day, material, -sum(quantity) FILTER (WHERE quantity < 0) AS sent,
         sum(quantity) FILTER (WHERE quantity > 0) AS returned
  FROM posted GROUP BY ALL
),
seen AS (
  SELECT snapshot_day, material FROM held
  UNION SELECT CAST(snapshot_day + INTERVAL 1 DAY AS DATE), material FROM held
  UNION SELECT snapshot_day, material FROM moved
)
SELECT s.snapshot_day, s.material, CAST(coalesce(o.avail, 0) AS DECIMAL(18,3)) AS opening,
       CAST(coalesce(c.avail, 0) AS DECIMAL(18,3)) AS closing, CAST(coalesce(sent, 0) AS BIGINT) AS sent,
       CAST(coalesce(returned, 0) AS BIGINT) AS returned,
       CAST(coalesce(c.avail, 0) - coalesce(o.avail, 0) + coalesce(sent, 0) - coalesce(returned, 0) AS DECIMAL(18,3)) AS unexplained
FROM seen s JOIN days USING (snapshot_day)
LEFT JOIN held o ON o.material = s.material AND o.snapshot_day = s.snapshot_day - INTERVAL 1 DAY
LEFT JOIN held c ON c.material = s.material AND c.snapshot_day = s.snapshot_day
LEFT JOIN moved m ON m.material = s.material AND m.snapshot_day = s.snapshot_day
"""
