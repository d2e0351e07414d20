"""Reference SQL (DuckDB dialect) for the daily report queries.

Each constant states what one job returns, over views named after the history
tables. The tests run them with DuckDB and compare with the Spark jobs. The
attribution is written as a recursive walk through the areas, one step per
area, so that it checks the closed-form window plan instead of repeating it.
"""

# Store numbers of the exclusions list, usable demand lines, distinct postings
# and joined lines with their difference.
RECONCILE_CTES = r"""
excluded AS (
  SELECT DISTINCT TRY_CAST(trim(entry, ' ') AS BIGINT) AS ship_to
  FROM store_exclusions
  WHERE regexp_full_match(trim(entry, ' '), '[0-9]+')
),
usable AS (
  SELECT snapshot_day, delivery, item_no, ltrim(dlv_type, ' ') AS dlv_type, ship_to,
         ltrim(material, ' ') AS material, dlv_qty, extracted_at
  FROM demand_lines
  WHERE delivery IS NOT NULL AND dlv_type IS NOT NULL AND ship_to IS NOT NULL
    AND material IS NOT NULL AND dlv_qty IS NOT NULL
    AND ship_to NOT IN (SELECT ship_to FROM excluded WHERE ship_to IS NOT NULL)
),
postings AS (
  SELECT DISTINCT snapshot_day, reference, ltrim(material, ' ') AS material, quantity
  FROM despatch_postings
  WHERE reference IS NOT NULL AND material IS NOT NULL AND quantity IS NOT NULL
),
joined AS (
  SELECT u.snapshot_day, u.delivery, u.item_no, u.dlv_type, u.ship_to, u.material, u.dlv_qty,
         p.quantity, u.dlv_qty + coalesce(p.quantity, 0) AS diff,
         CASE WHEN p.reference IS NULL THEN 'left_only' ELSE 'both' END AS match
  FROM usable u
  LEFT JOIN postings p
    ON p.snapshot_day = u.snapshot_day AND p.reference = u.delivery AND p.material = u.material
),
failures AS (
  SELECT snapshot_day, dlv_type, material, CAST(sum(diff) AS BIGINT) AS shortfall
  FROM joined
  WHERE diff <> 0 AND dlv_type IN ('ZLFA', 'ZLFS')
  GROUP BY snapshot_day, dlv_type, material
)
"""

RECONCILE_FAILURES_SQL = "WITH " + RECONCILE_CTES + """
SELECT snapshot_day, dlv_type, material, shortfall FROM failures
"""

# Cleaned stock rows, their area, and per-type area totals.
STOCK_CTES = r"""
stock_clean AS (
  SELECT snapshot_day, ltrim(material, ' ') AS material, sloc, storage_type, storage_bin,
         avail_raw, last_placement,
         CASE WHEN regexp_full_match(replace(ltrim(avail_raw, ' '), ',', ''), '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(replace(ltrim(avail_raw, ' '), ',', '') AS DECIMAL(18,3)) END AS avail
  FROM stock_bins
),
stock_complete AS (
  SELECT * FROM stock_clean
  WHERE material IS NOT NULL AND sloc IS NOT NULL AND storage_type IS NOT NULL
    AND storage_bin IS NOT NULL AND avail_raw IS NOT NULL AND last_placement IS NOT NULL
),
stock_nonzero AS (
  SELECT * FROM stock_complete WHERE avail IS NULL OR avail <> 0
),
stock_typed AS (
  SELECT *,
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
    END AS area
  FROM stock_nonzero
  WHERE storage_type NOT IN ('TIN', 'TCR', 'TIO', 'MPB')
),
area_ranks(area, area_rank) AS (
  VALUES ('916', 1), ('OPD', 2), ('Open_tote', 3), ('Chute-end', 4), ('Mezz', 5), ('MPR', 6),
         ('PBS', 7), ('FM', 8), ('FP', 9), ('Putaway', 10), ('Inbound', 11), ('999', 12),
         ('923', 13), ('HP', 14), ('NoStock', 15)
),
stock_by_type AS (
  SELECT s.*, t.dlv_type
  FROM stock_typed s
  CROSS JOIN (VALUES ('ZLFA'), ('ZLFS')) t(dlv_type)
  WHERE NOT (t.dlv_type = 'ZLFA'
             AND regexp_full_match(s.storage_bin, '([1-9]|1[0-9]|2[0-4])|CELL 2(0[1-9]|1[0-9]|2[0-8])'))
    AND NOT (t.dlv_type = 'ZLFS' AND s.storage_bin IN ('INBOUND', '50'))
),
area_stock AS (
  SELECT s.snapshot_day, s.dlv_type, s.material, s.area, r.area_rank,
         CAST(sum(coalesce(s.avail, 0)) AS DECIMAL(18,3)) AS avail
  FROM stock_by_type s JOIN area_ranks r ON r.area = s.area
  GROUP BY ALL
)
"""

STOCK_STAGE_EXPORT_SQL = "WITH " + STOCK_CTES + """
SELECT snapshot_day, dlv_type, material, area, area_rank, avail FROM area_stock
"""

# The attribution as a step-by-step walk: step i carries what remains before area i.
ALLOCATION_CTES = r"""
stock_steps AS (
  SELECT a.*, row_number() OVER (PARTITION BY snapshot_day, dlv_type, material ORDER BY area_rank) AS step,
         count(*) OVER (PARTITION BY snapshot_day, dlv_type, material) AS n_steps
  FROM area_stock a
),
walk AS (
  SELECT f.snapshot_day, f.dlv_type, f.material, 1 AS step, CAST(f.shortfall AS DECIMAL(38,3)) AS remaining
  FROM failures f
  WHERE EXISTS (SELECT 1 FROM stock_steps s WHERE s.snapshot_day = f.snapshot_day
                AND s.dlv_type = f.dlv_type AND s.material = f.material)
  UNION ALL
  SELECT w.snapshot_day, w.dlv_type, w.material, w.step + 1,
         w.remaining - least(w.remaining, s.avail)
  FROM walk w JOIN stock_steps s
    ON s.snapshot_day = w.snapshot_day AND s.dlv_type = w.dlv_type AND s.material = w.material
   AND s.step = w.step
),
allocation AS (
  SELECT s.snapshot_day, s.dlv_type, 'stock' AS kind, s.material, s.area, s.area_rank, 'both' AS match,
         CAST(w.remaining AS DECIMAL(18,3)) AS remaining, s.avail,
         CAST(least(w.remaining, s.avail) AS DECIMAL(18,3)) AS net
  FROM stock_steps s JOIN walk w
    ON s.snapshot_day = w.snapshot_day AND s.dlv_type = w.dlv_type AND s.material = w.material
   AND s.step = w.step
  UNION ALL
  SELECT w.snapshot_day, w.dlv_type, 'residual', w.material, 'NoStock', 15, 'left_only',
         CAST(w.remaining AS DECIMAL(18,3)), CAST(NULL AS DECIMAL(18,3)), CAST(w.remaining AS DECIMAL(18,3))
  FROM walk w
  WHERE w.remaining > 0
    AND w.step = 1 + (SELECT max(n_steps) FROM stock_steps s WHERE s.snapshot_day = w.snapshot_day
                      AND s.dlv_type = w.dlv_type AND s.material = w.material)
  UNION ALL
  SELECT f.snapshot_day, f.dlv_type, 'unmatched', f.material, 'NoStock', 15, 'left_only',
         CAST(f.shortfall AS DECIMAL(18,3)), CAST(NULL AS DECIMAL(18,3)), CAST(f.shortfall AS DECIMAL(18,3))
  FROM failures f
  WHERE NOT EXISTS (SELECT 1 FROM stock_steps s WHERE s.snapshot_day = f.snapshot_day
                    AND s.dlv_type = f.dlv_type AND s.material = f.material)
)
"""

ALLOCATION_SQL = "WITH RECURSIVE " + RECONCILE_CTES + "," + STOCK_CTES + "," + ALLOCATION_CTES

ATTRIBUTE_SHORTFALL_ZLFA_SQL = ALLOCATION_SQL + """
SELECT snapshot_day, dlv_type, kind, material, area, area_rank, match, remaining, avail, net
FROM allocation WHERE dlv_type = 'ZLFA' AND remaining <> 0
"""

ATTRIBUTE_SHORTFALL_ZLFS_SQL = ALLOCATION_SQL + """
SELECT snapshot_day, dlv_type, kind, material, area, area_rank, match, remaining, avail, net
FROM allocation WHERE dlv_type = 'ZLFS' AND remaining <> 0
"""

AREA_REPORT_CTES = r"""
area_net AS (
  SELECT snapshot_day, dlv_type, area, area_rank, CAST(sum(net) AS DECIMAL(18,3)) AS net
  FROM allocation GROUP BY ALL
),
area_kept AS (
  SELECT *, sum(net) OVER (PARTITION BY snapshot_day, dlv_type) AS total
  FROM area_net WHERE net > 0
),
area_report AS (
  SELECT snapshot_day, dlv_type, area, area_rank, net,
         100.0 * CAST(net AS DOUBLE) / CAST(total AS DOUBLE) AS share_pct,
         area || ' : ' || CAST(CAST(trunc(net) AS BIGINT) AS VARCHAR) AS label,
         1000 * CAST(net * 1000 AS HUGEINT) AS share_of, CAST(total * 1000 AS HUGEINT) AS whole,
         share_of // whole + CASE WHEN 2 * (share_of % whole) > whole
           OR (2 * (share_of % whole) = whole AND (share_of // whole) % 2 = 1) THEN 1 ELSE 0 END AS tenths
  FROM area_kept
)
"""

AREA_REPORT_SQL = ALLOCATION_SQL + "," + AREA_REPORT_CTES + """
SELECT snapshot_day, dlv_type, area, area_rank, net, share_pct, label,
       CAST(tenths // 10 AS VARCHAR) || '.' || CAST(tenths % 10 AS VARCHAR) || '%' AS percent_label
FROM area_report
"""
