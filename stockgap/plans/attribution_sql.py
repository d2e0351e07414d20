"""Reference SQL (DuckDB dialect) for the attribution views."""

from stockgap.plans.daily_sql import ALLOCATION_SQL, AREA_REPORT_CTES, RECONCILE_CTES, STOCK_CTES
from stockgap.plans.lines_sql import LATE_CREDIT_CTES

DEFAULT_AREA_RANKS = """VALUES ('916', 1), ('OPD', 2), ('Open_tote', 3), ('Chute-end', 4), ('Mezz', 5), ('MPR', 6),
         ('PBS', 7), ('FM', 8), ('FP', 9), ('Putaway', 10), ('Inbound', 11), ('999', 12),
         ('923', 13), ('HP', 14), ('NoStock', 15)"""

# The stock areas searched from goods-in back to despatch.
REVERSED_AREA_RANKS = """VALUES ('923', 1), ('999', 2), ('Inbound', 3), ('Putaway', 4), ('FP', 5), ('FM', 6),
         ('PBS', 7), ('MPR', 8), ('Mezz', 9), ('Chute-end', 10), ('Open_tote', 11), ('OPD', 12),
         ('916', 13), ('HP', 14), ('NoStock', 15)"""

_ALLOCATION_COLUMNS = """
SELECT snapshot_day, dlv_type, kind, material, area, area_rank, match, remaining, avail, net
FROM allocation
"""

ALLOCATION_CUSTOM_PRIORITY_SQL = (ALLOCATION_SQL.replace(DEFAULT_AREA_RANKS, REVERSED_AREA_RANKS)
                                  + _ALLOCATION_COLUMNS)

SHORTFALL_EXPLAINED_SQL = ALLOCATION_SQL + """
SELECT f.snapshot_day, f.dlv_type, f.material, f.shortfall,
       CAST(coalesce(sum(a.net) FILTER (WHERE a.kind = 'stock'), 0) AS DECIMAL(18,3)) AS stock_units,
       CAST(coalesce(sum(a.net) FILTER (WHERE a.area = 'NoStock'), 0) AS DECIMAL(18,3)) AS nostock_units,
       CAST(count(*) FILTER (WHERE a.kind = 'stock') AS INTEGER) AS n_areas
FROM failures f JOIN allocation a USING (snapshot_day, dlv_type, material)
GROUP BY f.snapshot_day, f.dlv_type, f.material, f.shortfall
"""

MATERIAL_AREA_MATRIX_SQL = ALLOCATION_SQL + """
SELECT snapshot_day, dlv_type, material,
""" + ",\n".join(
    f"  CAST(sum(net) FILTER (WHERE area = '{a}') AS DECIMAL(18,3)) AS a_{a.lower().replace('-', '_')}"
    for a in ("916", "OPD", "Open_tote", "Chute-end", "Mezz", "MPR", "PBS", "FM", "FP", "Putaway",
              "Inbound", "999", "923", "NoStock")) + """,
  CAST(sum(net) AS DECIMAL(18,3)) AS total
FROM allocation GROUP BY snapshot_day, dlv_type, material
"""

BINS_TO_CHECK_SQL = ALLOCATION_SQL + """
SELECT s.snapshot_day, s.dlv_type, s.material, s.area, s.storage_type, s.storage_bin,
       CAST(sum(coalesce(s.avail, 0)) AS DECIMAL(18,3)) AS bin_avail, a.net AS area_net
FROM stock_by_type s
JOIN allocation a ON a.snapshot_day = s.snapshot_day AND a.dlv_type = s.dlv_type
 AND a.material = s.material AND a.area = s.area AND a.kind = 'stock' AND a.net > 0
WHERE s.area IS NOT NULL
GROUP BY s.snapshot_day, s.dlv_type, s.material, s.area, s.storage_type, s.storage_bin, a.net
"""

SHARED_STOCK_DOUBLE_COUNT_SQL = ALLOCATION_SQL + """
SELECT a.snapshot_day, a.material, a.area, a.net AS net_zlfa, s.net AS net_zlfs,
       a.avail AS avail_zlfa, s.avail AS avail_zlfs,
       CAST(greatest(0, a.net + s.net - greatest(a.avail, s.avail)) AS DECIMAL(18,3)) AS overclaim
FROM allocation a JOIN allocation s
  ON a.snapshot_day = s.snapshot_day AND a.material = s.material AND a.area = s.area
WHERE a.dlv_type = 'ZLFA' AND s.dlv_type = 'ZLFS' AND a.kind = 'stock' AND s.kind = 'stock'
  AND a.net > 0 AND s.net > 0
"""

BACKFILL_DAILY_REPORTS_SQL = ALLOCATION_SQL + "," + AREA_REPORT_CTES + """,
days AS (SELECT DISTINCT snapshot_day FROM demand_lines),
f AS (SELECT snapshot_day, count(*) AS n, sum(shortfall) AS units FROM failures GROUP BY 1),
a AS (SELECT snapshot_day, count(*) AS n, count(*) FILTER (WHERE remaining <> 0) AS n_detail,
             sum(net) FILTER (WHERE area = 'NoStock') AS nostock FROM allocation GROUP BY 1),
r AS (SELECT snapshot_day, count(*) AS n FROM area_report GROUP BY 1)
SELECT d.snapshot_day, CAST(coalesce(f.n, 0) AS BIGINT) AS n_failures,
       CAST(coalesce(f.units, 0) AS BIGINT) AS shortfall_units,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_allocation, CAST(coalesce(a.n_detail, 0) AS BIGINT) AS n_detail,
       CAST(coalesce(r.n, 0) AS BIGINT) AS n_report,
       CAST(coalesce(a.nostock, 0) AS DECIMAL(18,3)) AS nostock_units
FROM days d LEFT JOIN f USING (snapshot_day) LEFT JOIN a USING (snapshot_day) LEFT JOIN r USING (snapshot_day)
"""

AREA_PICK_FACE_GAPS_SQL = ALLOCATION_SQL + """,
reserve AS (
  SELECT snapshot_day, material,
         CAST(coalesce(sum(avail) FILTER (WHERE area = 'Mezz'), 0) AS DECIMAL(18,3)) AS mezz_avail,
         CAST(coalesce(sum(net) FILTER (WHERE area = 'Mezz'), 0) AS DECIMAL(18,3)) AS mezz_net,
         CAST(coalesce(sum(avail) FILTER (WHERE area = 'PBS'), 0) AS DECIMAL(18,3)) AS pbs_avail,
         CAST(coalesce(sum(net) FILTER (WHERE area = 'PBS'), 0) AS DECIMAL(18,3)) AS pbs_net
  FROM allocation
  WHERE dlv_type = 'ZLFA' AND kind = 'stock' AND area IN ('Mezz', 'PBS')
  GROUP BY snapshot_day, material
)
SELECT f.snapshot_day, f.material, f.shortfall, r.mezz_avail, r.mezz_net, r.pbs_avail, r.pbs_net,
       CAST(least(CAST(f.shortfall AS DECIMAL(18,3)), greatest(r.mezz_avail, 0) + greatest(r.pbs_avail, 0))
            AS DECIMAL(18,3)) AS replenish_units
FROM failures f JOIN reserve r USING (snapshot_day, material)
WHERE f.dlv_type = 'ZLFA' AND f.shortfall > 0 AND (r.mezz_avail > 0 OR r.pbs_avail > 0)
"""

STOCK_COVER_DAYS_SQL = "WITH " + RECONCILE_CTES + "," + STOCK_CTES + """,
positions AS (
  SELECT snapshot_day, dlv_type, material, CAST(sum(avail) AS DECIMAL(18,3)) AS stock_units
  FROM area_stock GROUP BY ALL
),
daily AS (
  SELECT snapshot_day, dlv_type, material, sum(dlv_qty) AS ordered
  FROM usable WHERE dlv_type IN ('ZLFA', 'ZLFS') GROUP BY ALL
),
covered AS (
  SELECT p.snapshot_day, p.dlv_type, p.material, p.stock_units,
         CAST(coalesce((SELECT sum(d.ordered) FROM daily d
                        WHERE d.dlv_type = p.dlv_type AND d.material = p.material
                          AND d.snapshot_day BETWEEN p.snapshot_day - INTERVAL 6 DAY AND p.snapshot_day), 0)
              AS BIGINT) AS ordered_units
  FROM positions p
)
SELECT snapshot_day, dlv_type, material, stock_units, ordered_units,
       CAST(ordered_units AS DOUBLE) / 7.0 AS avg_daily,
       CASE WHEN ordered_units > 0
            THEN greatest(CAST(stock_units AS DOUBLE), 0.0) / (CAST(ordered_units AS DOUBLE) / 7.0) END
         AS cover_days
FROM covered
"""

SHORTFALL_ROOT_CAUSE_SQL = ALLOCATION_SQL + LATE_CREDIT_CTES + """,
placed AS (
  SELECT snapshot_day, dlv_type, material,
         CAST(coalesce(sum(net) FILTER (WHERE kind = 'stock'), 0) AS DECIMAL(18,3)) AS stock_units,
         CAST(coalesce(sum(net) FILTER (WHERE area = 'NoStock'), 0) AS DECIMAL(18,3)) AS nostock_units,
         arg_max(area, (net, -area_rank)) FILTER (WHERE kind = 'stock' AND net > 0) AS primary_area
  FROM allocation GROUP BY snapshot_day, dlv_type, material
)
SELECT f.snapshot_day, f.dlv_type, f.material, f.shortfall,
       CAST(coalesce(c.late_units, 0) AS BIGINT) AS late_units,
       CAST(coalesce(p.stock_units, 0) AS DECIMAL(18,3)) AS stock_units,
       CAST(coalesce(p.nostock_units, 0) AS DECIMAL(18,3)) AS nostock_units,
       p.primary_area,
       CASE WHEN f.shortfall - coalesce(c.late_units, 0) <= 0 THEN 'reported_late'
            WHEN p.primary_area IS NULL THEN 'no_stock' ELSE 'stock_in_area' END AS cause
FROM failures f
LEFT JOIN credited c USING (snapshot_day, dlv_type, material)
LEFT JOIN placed p USING (snapshot_day, dlv_type, material)
WHERE f.shortfall > 0
"""

DELIVERY_MISSING_UNITS_SQL = "WITH " + RECONCILE_CTES + "," + STOCK_CTES + """,
claims AS (
  SELECT snapshot_day, dlv_type, delivery, ship_to, material, CAST(sum(diff) AS BIGINT) AS missing,
         sum(sum(diff)) OVER (PARTITION BY snapshot_day, dlv_type, material ORDER BY delivery, ship_to) AS upto
  FROM joined WHERE diff > 0 AND dlv_type IN ('ZLFA', 'ZLFS')
  GROUP BY snapshot_day, dlv_type, delivery, ship_to, material
),
offers AS (
  SELECT snapshot_day, dlv_type, material, area, area_rank, avail,
         sum(avail) OVER (PARTITION BY snapshot_day, dlv_type, material ORDER BY area_rank) AS ends
  FROM area_stock WHERE avail > 0
  UNION ALL
  SELECT c.snapshot_day, c.dlv_type, c.material, 'NoStock', 15, 1000000000000,
         1000000000000 + coalesce(any_value(s.total), 0)
  FROM claims c
  LEFT JOIN (SELECT snapshot_day, dlv_type, material, sum(avail) AS total FROM area_stock WHERE avail > 0 GROUP BY ALL) s
    USING (snapshot_day, dlv_type, material)
  GROUP BY c.snapshot_day, c.dlv_type, c.material
)
SELECT c.snapshot_day, c.dlv_type, c.delivery, c.ship_to, c.material, o.area, CAST(o.area_rank AS INTEGER) AS area_rank,
       c.missing, CAST(least(upto, ends) - greatest(upto - missing, ends - avail) AS DECIMAL(18,3)) AS units
FROM claims c JOIN offers o USING (snapshot_day, dlv_type, material)
WHERE least(upto, ends) > greatest(upto - missing, ends - avail)
"""

REPLENISHMENT_MOVES_SQL = ALLOCATION_SQL + """,
bins AS (
  SELECT snapshot_day, material, area, storage_type, storage_bin,
         CAST(sum(coalesce(avail, 0)) AS DECIMAL(18,3)) AS bin_avail,
         min(CASE WHEN regexp_full_match(ltrim(last_placement, ' '), '[0-9]{2}[.][0-9]{2}[.][0-9]{4}')
                  THEN CAST(try_strptime(ltrim(last_placement, ' '), '%d.%m.%Y') AS DATE) END) AS placed
  FROM stock_by_type WHERE dlv_type = 'ZLFA' AND area IN ('Mezz', 'PBS')
  GROUP BY ALL HAVING sum(coalesce(avail, 0)) > 0
),
turns AS (
  SELECT b.*, a.net, row_number() OVER w AS move_no, sum(bin_avail) OVER w AS upto
  FROM bins b
  JOIN allocation a USING (snapshot_day, material, area)
  WHERE a.dlv_type = 'ZLFA' AND a.kind = 'stock' AND a.net > 0
  WINDOW w AS (PARTITION BY b.snapshot_day, b.material, b.area ORDER BY placed NULLS LAST, storage_type, storage_bin
               ROWS UNBOUNDED PRECEDING)
)
SELECT snapshot_day, material, area, CAST(move_no AS INTEGER) AS move_no, storage_type, storage_bin, placed, bin_avail,
       CAST(least(bin_avail, net - (upto - bin_avail)) AS DECIMAL(18,3)) AS units
FROM turns WHERE upto - bin_avail < net
"""
