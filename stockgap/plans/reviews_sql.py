"""Reference SQL (DuckDB dialect) for the reviews over the history."""

from stockgap.plans.attribution_sql import BINS_TO_CHECK_SQL
from stockgap.plans.daily_sql import ALLOCATION_CTES, AREA_REPORT_CTES, RECONCILE_CTES, STOCK_CTES

PHANTOM_STOCK_BINS_SQL = "WITH bins AS (" + BINS_TO_CHECK_SQL + """),
blamed AS (
  SELECT DISTINCT material, storage_type, storage_bin, area, snapshot_day, bin_avail FROM bins WHERE bin_avail > 0
),
-- A run begins on a blamed day whose day before is not blamed, and ends on the last day before the next gap.
firsts AS (
  SELECT * FROM blamed b WHERE NOT EXISTS (
    SELECT 1 FROM blamed p WHERE p.material = b.material AND p.storage_type = b.storage_type
     AND p.storage_bin = b.storage_bin AND p.snapshot_day = b.snapshot_day - 1)
),
lasts AS (
  SELECT * FROM blamed b WHERE NOT EXISTS (
    SELECT 1 FROM blamed n WHERE n.material = b.material AND n.storage_type = b.storage_type
     AND n.storage_bin = b.storage_bin AND n.snapshot_day = b.snapshot_day + 1)
),
runs AS (
  SELECT f.material, f.storage_type, f.storage_bin, f.area, f.snapshot_day AS first_day, min(l.snapshot_day) AS last_day
  FROM firsts f JOIN lasts l ON l.material = f.material AND l.storage_type = f.storage_type
   AND l.storage_bin = f.storage_bin AND l.snapshot_day >= f.snapshot_day
  GROUP BY ALL
)
SELECT r.material, r.storage_type, r.storage_bin, r.area, r.first_day, r.last_day,
       CAST(count(DISTINCT b.snapshot_day) AS INTEGER) AS n_days,
       min(b.bin_avail) FILTER (WHERE b.snapshot_day = r.first_day) AS first_avail,
       min(b.bin_avail) FILTER (WHERE b.snapshot_day = r.last_day) AS last_avail,
       count(DISTINCT b.bin_avail) = 1 AS unchanged,
       r.last_day = (SELECT max(snapshot_day) FROM stock_bins) AS ongoing,
       CAST(sum(b.area_net) AS DECIMAL(18,3)) AS area_units
FROM runs r JOIN bins b ON b.material = r.material AND b.storage_type = r.storage_type AND b.storage_bin = r.storage_bin
 AND b.snapshot_day BETWEEN r.first_day AND r.last_day
WHERE r.last_day > r.first_day
GROUP BY r.material, r.storage_type, r.storage_bin, r.area, r.first_day, r.last_day
"""

EXCLUSION_LIST_REVIEW_SQL = "WITH " + RECONCILE_CTES + """,
days AS (
  SELECT ship_to, snapshot_day, bool_or(EXISTS (
           SELECT 1 FROM despatch_postings p WHERE p.quantity < 0 AND p.reference = d.delivery
            AND CAST(p.posted_at AT TIME ZONE 'UTC' AS DATE) = d.snapshot_day)) AS served
  FROM demand_lines d WHERE delivery IS NOT NULL AND ship_to IS NOT NULL AND dlv_qty > 0
  GROUP BY ship_to, snapshot_day
),
last AS (SELECT ship_to, max(snapshot_day) FILTER (WHERE served) AS last_served FROM days GROUP BY ship_to),
stores AS (
  SELECT ship_to, ship_to IN (SELECT ship_to FROM excluded WHERE ship_to IS NOT NULL) AS listed,
         CAST(count(*) AS INTEGER) AS demand_days, CAST(count(*) FILTER (WHERE served) AS INTEGER) AS served_days, last_served,
         CAST(count(*) FILTER (WHERE last_served IS NULL OR snapshot_day > last_served) AS INTEGER) AS unserved_days
  FROM days JOIN last USING (ship_to) GROUP BY ship_to, last_served
)
SELECT *, CASE WHEN listed AND unserved_days = 0 THEN 'remove' WHEN NOT listed AND served_days = 0 THEN 'add' ELSE 'keep' END AS advice
FROM stores
"""

# Every version is computed anew from the rows known by then, under a made-up date of its own
# that stands in for the day in the statements of the daily report.
RESTATED_AREA_REPORT_SQL = """WITH RECURSIVE
dated_demand AS (SELECT *, greatest(snapshot_day, CAST(extracted_at AT TIME ZONE 'UTC' AS DATE)) AS known FROM demand_lines),
dated_postings AS (
  SELECT * REPLACE (CAST(posted_at AT TIME ZONE 'UTC' AS DATE) AS snapshot_day),
         greatest(snapshot_day, CAST(posted_at AT TIME ZONE 'UTC' AS DATE)) AS known
  FROM despatch_postings
),
all_stock AS (SELECT * FROM stock_bins),
known_days AS (
  SELECT snapshot_day, known FROM dated_demand
  UNION SELECT snapshot_day, snapshot_day FROM dated_demand
  UNION SELECT snapshot_day, known FROM dated_postings WHERE snapshot_day IN (SELECT snapshot_day FROM dated_demand)
),
versions AS (
  SELECT snapshot_day AS of_day, known AS known_day, DATE '1900-01-01' + CAST(row_number() OVER (ORDER BY snapshot_day, known) AS INTEGER) AS v,
         row_number() OVER (PARTITION BY snapshot_day ORDER BY known) AS nth
  FROM known_days
),
demand_lines AS (
  SELECT d.* REPLACE (v.v AS snapshot_day) FROM dated_demand d JOIN versions v ON v.of_day = d.snapshot_day AND d.known <= v.known_day
),
despatch_postings AS (
  SELECT d.* REPLACE (v.v AS snapshot_day) FROM dated_postings d JOIN versions v ON v.of_day = d.snapshot_day AND d.known <= v.known_day
),
stock_bins AS (SELECT s.* REPLACE (v.v AS snapshot_day) FROM all_stock s JOIN versions v ON v.of_day = s.snapshot_day),
""" + RECONCILE_CTES + "," + STOCK_CTES + "," + ALLOCATION_CTES + "," + AREA_REPORT_CTES + """,
reports AS (SELECT of_day, nth, known_day, dlv_type, area, net FROM area_report JOIN versions ON v = snapshot_day),
listed AS (
  SELECT of_day, nth, dlv_type, area FROM reports
  UNION SELECT r.of_day, r.nth + 1, dlv_type, area FROM reports r JOIN versions n ON n.of_day = r.of_day AND n.nth = r.nth + 1
)
SELECT l.of_day AS snapshot_day, v.known_day, l.dlv_type, l.area, CAST(coalesce(r.net, 0) AS DECIMAL(18,3)) AS net,
       CAST(CASE WHEN l.nth > 1 THEN coalesce(r.net, 0) - coalesce(p.net, 0) END AS DECIMAL(18,3)) AS change
FROM listed l JOIN versions v ON v.of_day = l.of_day AND v.nth = l.nth
LEFT JOIN reports r ON r.of_day = l.of_day AND r.nth = l.nth AND r.dlv_type = l.dlv_type AND r.area = l.area
LEFT JOIN reports p ON p.of_day = l.of_day AND p.nth = l.nth - 1 AND p.dlv_type = l.dlv_type AND p.area = l.area
"""
