"""Reference SQL (DuckDB dialect) for the data-quality audits."""

from stockgap.plans.daily_sql import RECONCILE_CTES, STOCK_CTES

REPEATED_DEMAND_LINES_SQL = """
SELECT snapshot_day, delivery, item_no, dlv_type, ship_to, material, dlv_qty, extracted_at,
       count(*) AS n_copies, (count(*) - 1) * dlv_qty AS extra_units
FROM demand_lines
GROUP BY snapshot_day, delivery, item_no, dlv_type, ship_to, material, dlv_qty, extracted_at
HAVING count(*) > 1
"""

LATE_POSTINGS_SQL = """
SELECT DISTINCT mat_doc, doc_item, snapshot_day, reference, material, quantity, posted_at,
       CAST(snapshot_day - CAST(timezone('UTC', posted_at) AS DATE) AS INTEGER) AS days_late
FROM despatch_postings
WHERE CAST(timezone('UTC', posted_at) AS DATE) < snapshot_day
"""

LATE_DEMAND_LINES_SQL = """
SELECT snapshot_day, count(*) AS n_late, CAST(coalesce(sum(dlv_qty), 0) AS BIGINT) AS late_units,
       CAST(max(CAST(timezone('UTC', extracted_at) AS DATE) - snapshot_day) AS INTEGER) AS max_days_late
FROM demand_lines
WHERE CAST(timezone('UTC', extracted_at) AS DATE) > snapshot_day
GROUP BY snapshot_day
"""

EXCLUDED_STORE_DEMAND_SQL = "WITH " + RECONCILE_CTES + """
SELECT snapshot_day, ship_to, count(*) AS n_lines, CAST(sum(dlv_qty) AS BIGINT) AS units,
       count(DISTINCT delivery) AS n_deliveries
FROM demand_lines WHERE ship_to IN (SELECT ship_to FROM excluded)
GROUP BY snapshot_day, ship_to
"""

DELIVERY_TYPE_MIX_SQL = """
SELECT snapshot_day, ltrim(dlv_type, ' ') AS dlv_type, count(*) AS n_lines,
       CAST(sum(dlv_qty) AS BIGINT) AS units, count(DISTINCT delivery) AS n_deliveries,
       ltrim(dlv_type, ' ') IN ('ZLFA', 'ZLFS') AS reported
FROM demand_lines WHERE dlv_type IS NOT NULL
GROUP BY snapshot_day, ltrim(dlv_type, ' ')
"""

DESPATCH_HOURLY_PROFILE_SQL = """
WITH p AS (
  SELECT DISTINCT mat_doc, doc_item, snapshot_day, quantity,
         CAST(timezone('UTC', posted_at) AS DATE) AS posting_date,
         CAST(hour(timezone('UTC', posted_at)) AS INTEGER) AS hour
  FROM despatch_postings WHERE quantity IS NOT NULL
)
SELECT posting_date, hour, count(*) AS n_postings,
       CAST(coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS units_out,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS units_returned,
       count(*) FILTER (WHERE snapshot_day > posting_date) AS n_reported_later
FROM p GROUP BY posting_date, hour
"""

COLLAPSED_DUPLICATE_POSTINGS_SQL = """
SELECT snapshot_day, reference, ltrim(material, ' ') AS material, quantity,
       count(DISTINCT (mat_doc, doc_item)) AS n_docs, count(*) AS n_rows,
       (count(DISTINCT (mat_doc, doc_item)) - 1) * abs(quantity) AS ignored_units
FROM despatch_postings
WHERE reference IS NOT NULL AND material IS NOT NULL AND quantity IS NOT NULL
GROUP BY snapshot_day, reference, ltrim(material, ' '), quantity
HAVING count(DISTINCT (mat_doc, doc_item)) > 1
"""

EXCLUSION_LIST_AUDIT_SQL = """
WITH e AS (
  SELECT entry,
         CASE WHEN entry IS NULL OR trim(entry, ' ') = '' THEN 'blank'
              WHEN regexp_full_match(trim(entry, ' '), '[0-9]+') THEN 'valid' ELSE 'invalid' END AS status
  FROM store_exclusions
), v AS (
  SELECT entry, status, CASE WHEN status = 'valid' THEN TRY_CAST(trim(entry, ' ') AS BIGINT) END AS ship_to FROM e
)
SELECT entry, status, ship_to,
       CASE WHEN status = 'valid' THEN (SELECT count(*) FROM v v2 WHERE v2.status = 'valid' AND v2.ship_to = v.ship_to) END AS n_listed,
       CASE WHEN status = 'valid' THEN (SELECT count(*) FROM demand_lines d WHERE d.ship_to = v.ship_to) END AS demand_rows
FROM v
"""

STAGE_ROW_COUNTS_SQL = "WITH " + RECONCILE_CTES + "," + STOCK_CTES + """,
days AS (SELECT DISTINCT snapshot_day FROM demand_lines),
counts AS (
  SELECT snapshot_day, 'demand_raw' AS stage, count(*) AS n FROM demand_lines GROUP BY 1
  UNION ALL SELECT snapshot_day, 'demand_included', count(*) FROM demand_lines
    WHERE ship_to IS NULL OR ship_to NOT IN (SELECT ship_to FROM excluded) GROUP BY 1
  UNION ALL SELECT snapshot_day, 'demand_usable', count(*) FROM usable GROUP BY 1
  UNION ALL SELECT snapshot_day, 'despatch_raw', count(*) FROM despatch_postings GROUP BY 1
  UNION ALL SELECT snapshot_day, 'despatch_complete', count(*) FROM despatch_postings
    WHERE reference IS NOT NULL AND material IS NOT NULL AND quantity IS NOT NULL GROUP BY 1
  UNION ALL SELECT snapshot_day, 'despatch_distinct', count(*) FROM postings GROUP BY 1
  UNION ALL SELECT snapshot_day, 'joined_lines', count(*) FROM joined GROUP BY 1
  UNION ALL SELECT snapshot_day, 'failure_lines', count(*) FROM joined WHERE diff <> 0 GROUP BY 1
  UNION ALL SELECT snapshot_day, 'failures', count(*) FROM failures GROUP BY 1
  UNION ALL SELECT snapshot_day, 'stock_raw', count(*) FROM stock_bins GROUP BY 1
  UNION ALL SELECT snapshot_day, 'stock_complete', count(*) FROM stock_complete GROUP BY 1
  UNION ALL SELECT snapshot_day, 'stock_nonzero', count(*) FROM stock_nonzero GROUP BY 1
  UNION ALL SELECT snapshot_day, 'stock_types', count(*) FROM stock_typed GROUP BY 1
  UNION ALL SELECT snapshot_day, 'stock_bins_' || lower(dlv_type), count(*) FROM stock_by_type GROUP BY 1, 2
  UNION ALL SELECT snapshot_day, 'area_stock', count(*) FROM area_stock GROUP BY 1
),
stages(stage) AS (VALUES ('demand_raw'), ('demand_included'), ('demand_usable'), ('despatch_raw'),
  ('despatch_complete'), ('despatch_distinct'), ('joined_lines'), ('failure_lines'), ('failures'),
  ('stock_raw'), ('stock_complete'), ('stock_nonzero'), ('stock_types'), ('stock_bins_zlfa'),
  ('stock_bins_zlfs'), ('area_stock'))
SELECT d.snapshot_day, s.stage, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM days d CROSS JOIN stages s
LEFT JOIN counts c ON c.snapshot_day = d.snapshot_day AND c.stage = s.stage
"""

NEGATIVE_STOCK_BINS_SQL = "WITH " + STOCK_CTES + """
SELECT snapshot_day, material, storage_type, storage_bin,
    CASE
      WHEN storage_type = '916' THEN '916'
      WHEN storage_type = 'OPD' THEN 'OPD'
      WHEN regexp_full_match(storage_type, '2(0[1-9]|1[0-9]|2[0-8])') THEN 'Open_tote'
      WHEN storage_type = '1' THEN 'Chute-end'
      WHEN storage_type IN ('MS', 'MSX', 'MIX', 'MP') THEN 'Mezz'
      WHEN storage_type = 'MPR' THEN 'MPR'
      WHEN storage_type IN ('PB1', 'PB2', 'PB3', 'PB4') THEN 'PBS'
      WHEN storage_type = 'FM' THEN 'FM'
      WHEN storage_type = 'FP' THEN 'FP'
      WHEN storage_type IN ('P&D', 'BPD') THEN 'Putaway'
      WHEN storage_type IN ('600', '601', '603', '604', '609') THEN 'Inbound'
      WHEN storage_type = '999' THEN '999'
      WHEN storage_type = '923' THEN '923'
    END AS area, avail
FROM stock_nonzero WHERE avail < 0
"""

UNPARSABLE_STOCK_QUANTITIES_SQL = """
SELECT snapshot_day, material, storage_type, storage_bin, avail_raw, count(*) AS n_rows
FROM stock_bins
WHERE avail_raw IS NOT NULL
  AND NOT regexp_full_match(replace(ltrim(avail_raw, ' '), ',', ''), '-?[0-9]+(\\.[0-9]+)?')
GROUP BY ALL
"""

UNMAPPED_STORAGE_TYPES_SQL = "WITH " + STOCK_CTES + """
SELECT snapshot_day, storage_type, count(*) AS n_rows,
       CAST(coalesce(sum(avail), 0) AS DECIMAL(18,3)) AS units, count(DISTINCT material) AS n_materials
FROM (SELECT *, CASE
      WHEN storage_type = '916' THEN '916'
      WHEN storage_type = 'OPD' THEN 'OPD'
      WHEN regexp_full_match(storage_type, '2(0[1-9]|1[0-9]|2[0-8])') THEN 'Open_tote'
      WHEN storage_type = '1' THEN 'Chute-end'
      WHEN storage_type IN ('MS', 'MSX', 'MIX', 'MP') THEN 'Mezz'
      WHEN storage_type = 'MPR' THEN 'MPR'
      WHEN storage_type IN ('PB1', 'PB2', 'PB3', 'PB4') THEN 'PBS'
      WHEN storage_type = 'FM' THEN 'FM'
      WHEN storage_type = 'FP' THEN 'FP'
      WHEN storage_type IN ('P&D', 'BPD') THEN 'Putaway'
      WHEN storage_type IN ('600', '601', '603', '604', '609') THEN 'Inbound'
      WHEN storage_type = '999' THEN '999'
      WHEN storage_type = '923' THEN '923'
    END AS area FROM stock_complete)
WHERE area IS NULL AND storage_type NOT IN ('TIN', 'TCR', 'TIO', 'MPB')
GROUP BY snapshot_day, storage_type
"""

BIN_EXCLUSION_IMPACT_SQL = "WITH " + STOCK_CTES + """
SELECT s.snapshot_day, t.dlv_type, s.area, count(*) AS n_rows,
       CAST(coalesce(sum(s.avail), 0) AS DECIMAL(18,3)) AS units
FROM stock_typed s CROSS JOIN (VALUES ('ZLFA'), ('ZLFS')) t(dlv_type)
WHERE s.area IS NOT NULL
  AND ((t.dlv_type = 'ZLFA'
        AND regexp_full_match(s.storage_bin, '([1-9]|1[0-9]|2[0-4])|CELL 2(0[1-9]|1[0-9]|2[0-8])'))
    OR (t.dlv_type = 'ZLFS' AND s.storage_bin IN ('INBOUND', '50')))
GROUP BY ALL
"""

MATERIAL_CODE_AUDIT_SQL = """
WITH codes AS (
  SELECT material FROM demand_lines WHERE material IS NOT NULL
  UNION SELECT material FROM despatch_postings WHERE material IS NOT NULL
  UNION SELECT material FROM stock_bins WHERE material IS NOT NULL
), d AS (SELECT material, count(*) AS n FROM demand_lines GROUP BY 1),
   p AS (SELECT material, count(*) AS n FROM despatch_postings GROUP BY 1),
   s AS (SELECT material, count(*) AS n FROM stock_bins GROUP BY 1),
checked AS (
  SELECT material,
    regexp_full_match(material, '97[89][0-9]{10}') AS d13,
    (SELECT sum(TRY_CAST(substr(material, i, 1) AS INTEGER) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END)
     FROM range(1, 14) r(i)) AS weighted
  FROM codes
)
SELECT c.material,
  CASE WHEN c.material LIKE ' %' THEN 'leading_space'
       WHEN c.d13 AND c.weighted % 10 = 0 THEN 'isbn13'
       WHEN c.d13 THEN 'isbn13_bad_check'
       WHEN regexp_full_match(c.material, '[0-9]+') THEN 'digits'
       WHEN regexp_full_match(c.material, '[0-9]+X') THEN 'check_x'
       ELSE 'other' END AS code_class,
  coalesce(d.n, 0) AS n_demand, coalesce(p.n, 0) AS n_despatch, coalesce(s.n, 0) AS n_stock
FROM checked c LEFT JOIN d USING (material) LEFT JOIN p USING (material) LEFT JOIN s USING (material)
"""

STOCK_DAY_OVER_DAY_SQL = "WITH " + STOCK_CTES + """,
daily AS (
  SELECT snapshot_day, material, area, CAST(sum(coalesce(avail, 0)) AS DECIMAL(18,3)) AS avail
  FROM stock_typed WHERE area IS NOT NULL GROUP BY ALL
)
SELECT d.snapshot_day, d.material, d.area, d.avail, p.avail AS prev_avail,
       CAST(d.avail - p.avail AS DECIMAL(18,3)) AS change
FROM daily d LEFT JOIN daily p
  ON p.snapshot_day = d.snapshot_day - INTERVAL 1 DAY AND p.material = d.material AND p.area = d.area
"""

LATE_POSTING_LAG_BY_HOUR_SQL = """
WITH postings AS (
  SELECT mat_doc, doc_item, min(snapshot_day) AS reported_day, min(posted_at) AS posted_at,
         min(reference) AS delivery
  FROM despatch_postings
  WHERE mat_doc IS NOT NULL AND doc_item IS NOT NULL AND posted_at IS NOT NULL
  GROUP BY mat_doc, doc_item
),
stores AS (
  SELECT delivery, min(ship_to) AS ship_to FROM demand_lines
  WHERE delivery IS NOT NULL AND ship_to IS NOT NULL GROUP BY delivery
),
lagged AS (
  SELECT CAST(hour(timezone('UTC', p.posted_at)) AS INTEGER) AS posting_hour, s.ship_to,
         CAST(p.reported_day - CAST(timezone('UTC', p.posted_at) AS DATE) AS INTEGER) AS days_late
  FROM postings p LEFT JOIN stores s ON s.delivery = p.delivery
),
per AS (
  SELECT posting_hour, ship_to, count(*) AS n_postings,
         count(*) FILTER (WHERE days_late >= 1) AS n_late, max(days_late) AS max_days_late
  FROM lagged GROUP BY posting_hour, ship_to
)
SELECT posting_hour, ship_to, n_postings, n_late, CAST(n_late AS DOUBLE) / n_postings AS late_share,
       max_days_late,
       CAST(sum(n_late) OVER (PARTITION BY posting_hour) AS DOUBLE)
         / CAST(sum(n_postings) OVER (PARTITION BY posting_hour) AS DOUBLE) AS hour_late_share
FROM per
"""
