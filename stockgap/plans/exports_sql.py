"""Reference SQL (DuckDB dialect) for the export parsing jobs, over ``report_lines``."""

from stockgap.plans.daily_sql import ALLOCATION_CTES, AREA_REPORT_CTES, RECONCILE_CTES, STOCK_CTES


def _parsed(feed: str, header_line: int, first_data: int, columns: list[str], footer: int) -> str:
    """Cleaned fields of a feed's candidate data lines, one column per header name."""
    picks = ",\n".join(
        f"    nullif(list_extract(f, list_position(h, '{c}')), '') AS \"{c}\"" for c in columns)
    any_value = " OR ".join(f'"{c}" IS NOT NULL' for c in columns)
    footer_cond = f"AND l.line_no <= hd.last_line - {footer}" if footer else ""
    return f"""
{feed}_head AS (
  SELECT file_name,
         max(CASE WHEN line_no = {header_line}
             THEN list_transform(string_split(text, chr(9)), lambda x: ltrim(x, ' ')) END) AS h,
         max(line_no) AS last_line
  FROM report_lines WHERE feed = '{feed}' GROUP BY file_name
),
{feed}_fields AS (
  SELECT l.file_name, l.line_no, l.feed, l.text, hd.h,
         list_transform(string_split(l.text, chr(9)), lambda x: ltrim(x, ' ')) AS f
  FROM report_lines l JOIN {feed}_head hd USING (file_name)
  WHERE l.feed = '{feed}' AND l.line_no >= {first_data} {footer_cond}
),
{feed}_cand AS (
  SELECT * FROM (
    SELECT file_name, line_no, feed, text, f, h,
{picks}
    FROM {feed}_fields
  ) WHERE ({any_value}) AND NOT (f = h)
)"""


_WHOLE = "'-?[0-9]+'"


def _bad(columns: list[str]) -> str:
    parts = " ".join(
        f"WHEN \"{c}\" IS NOT NULL AND NOT regexp_full_match(\"{c}\", {_WHOLE}) THEN '{c}'" for c in columns)
    return f"CASE {parts} END"


DEMAND_COLUMNS = ["Delivery", "DlvTy", "Ship-to", "Material", "Dlv.qty"]
DESPATCH_COLUMNS = ["Reference", "Material", "Quantity"]
STOCK_COLUMNS = ["Material", "SLoc", "Typ", "StorageBin", "Avail.st", "Lst.plcmnt"]

PARSE_CTES = (_parsed("demand", 3, 5, DEMAND_COLUMNS, 0) + ","
              + _parsed("despatch", 3, 5, DESPATCH_COLUMNS, 2) + ","
              + _parsed("stock", 4, 6, STOCK_COLUMNS, 0) + """,
demand_checked AS (SELECT *, """ + _bad(["Delivery", "Ship-to", "Dlv.qty"]) + """ AS bad FROM demand_cand),
despatch_checked AS (SELECT *, """ + _bad(["Reference", "Quantity"]) + """ AS bad FROM despatch_cand),
demand_parsed AS (
  SELECT strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_day,
         file_name, line_no, TRY_CAST("Delivery" AS BIGINT) AS delivery, "DlvTy" AS dlv_type,
         TRY_CAST("Ship-to" AS BIGINT) AS ship_to, "Material" AS material, TRY_CAST("Dlv.qty" AS BIGINT) AS dlv_qty
  FROM demand_checked WHERE bad IS NULL
),
despatch_parsed AS (
  SELECT strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_day,
         file_name, line_no, TRY_CAST("Reference" AS BIGINT) AS reference, "Material" AS material,
         TRY_CAST("Quantity" AS BIGINT) AS quantity
  FROM despatch_checked WHERE bad IS NULL
),
stock_parsed AS (
  SELECT strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_day,
         file_name, line_no, "Material" AS material, "SLoc" AS sloc, "Typ" AS storage_type,
         "StorageBin" AS storage_bin, "Avail.st" AS avail_raw, "Lst.plcmnt" AS last_placement
  FROM stock_cand
)
""")

INGEST_DEMAND_EXPORT_SQL = "WITH " + PARSE_CTES + "SELECT * FROM demand_parsed"
INGEST_DESPATCH_EXPORT_SQL = "WITH " + PARSE_CTES + "SELECT * FROM despatch_parsed"
INGEST_STOCK_EXPORT_SQL = "WITH " + PARSE_CTES + "SELECT * FROM stock_parsed"

EXPORT_LINE_QUARANTINE_SQL = "WITH " + PARSE_CTES + """
SELECT file_name, line_no, feed, text, bad AS "column",
       CASE bad WHEN 'Delivery' THEN "Delivery" WHEN 'Ship-to' THEN "Ship-to" ELSE "Dlv.qty" END AS value
FROM demand_checked WHERE bad IS NOT NULL
UNION ALL
SELECT file_name, line_no, feed, text, bad,
       CASE bad WHEN 'Reference' THEN "Reference" ELSE "Quantity" END
FROM despatch_checked WHERE bad IS NOT NULL
"""


def _layout(feed: str, header_line: int, columns: list[str]) -> str:
    req = "[" + ", ".join(f"'{c}'" for c in columns) + "]"
    return f"""
SELECT l.file_name, l.feed, CAST({header_line} AS INTEGER) AS header_line,
  list_sort(list_filter({req}, lambda x: NOT list_contains(coalesce(hd.names, []), x))) AS missing_columns,
  list_sort(list_distinct(list_filter(coalesce(hd.names, []), lambda x: NOT list_contains({req}, x)))) AS extra_columns,
  count(*) AS n_lines,
  count(*) FILTER (WHERE l.line_no > {header_line} AND l.text = hd.htext) AS n_repeated_headers,
  coalesce((SELECT count(*) FROM {feed}_cand c WHERE c.file_name = l.file_name), 0) AS n_data
FROM report_lines l
LEFT JOIN (SELECT file_name, text AS htext,
                  list_filter(list_transform(string_split(text, chr(9)), lambda x: ltrim(x, ' ')), lambda x: x <> '') AS names
           FROM report_lines WHERE feed = '{feed}' AND line_no = {header_line}) hd USING (file_name)
WHERE l.feed = '{feed}'
GROUP BY l.file_name, l.feed, hd.names, hd.htext"""


EXPORT_LAYOUT_CHECK_SQL = ("WITH " + PARSE_CTES + _layout("demand", 3, DEMAND_COLUMNS) + "\nUNION ALL"
                           + _layout("despatch", 3, DESPATCH_COLUMNS) + "\nUNION ALL"
                           + _layout("stock", 4, STOCK_COLUMNS))

GATE_CTES = """
files AS (
  SELECT DISTINCT file_name, feed,
         strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_day
  FROM report_lines WHERE regexp_matches(file_name, '[0-9]{8}')
),
gate_feed AS (
  SELECT d.snapshot_day, fd.feed,
         (SELECT count(*) FROM files f WHERE f.snapshot_day = d.snapshot_day AND f.feed = fd.feed) AS n_files
  FROM (SELECT DISTINCT snapshot_day FROM files) d
  CROSS JOIN (VALUES ('demand'), ('despatch'), ('stock')) fd(feed)
),
gate AS (
  SELECT snapshot_day, feed, n_files, n_files = 1 AS ok,
         bool_and(n_files = 1) OVER (PARTITION BY snapshot_day) AS day_ok
  FROM gate_feed
)
"""

SNAPSHOT_GATE_SQL = "WITH " + GATE_CTES + "SELECT * FROM gate"

# The daily report over parsed exports: the history-table views are replaced by
# the gate-passing parsed feeds before the shared reconciliation and stock CTEs.
DAILY_FAILURES_RUN_SQL = (
    "WITH RECURSIVE " + PARSE_CTES + "," + GATE_CTES + """,
ok_days AS (SELECT DISTINCT snapshot_day FROM gate WHERE day_ok),
demand_lines AS (
  SELECT snapshot_day, delivery, CAST(NULL AS INTEGER) AS item_no, dlv_type, ship_to, material, dlv_qty,
         CAST(NULL AS TIMESTAMP) AS extracted_at
  FROM demand_parsed WHERE snapshot_day IN (SELECT snapshot_day FROM ok_days)
),
despatch_postings AS (
  SELECT snapshot_day, reference, material, quantity
  FROM despatch_parsed WHERE snapshot_day IN (SELECT snapshot_day FROM ok_days)
),
stock_bins AS (
  SELECT snapshot_day, material, sloc, storage_type, storage_bin, avail_raw, last_placement
  FROM stock_parsed WHERE snapshot_day IN (SELECT snapshot_day FROM ok_days)
),""" + RECONCILE_CTES + "," + STOCK_CTES + "," + ALLOCATION_CTES + "," + AREA_REPORT_CTES + """
SELECT snapshot_day, dlv_type, area, area_rank, net, share_pct, label,
       CAST(tenths // 10 AS VARCHAR) || '.' || CAST(tenths % 10 AS VARCHAR) || '%' AS percent_label
FROM area_report
""")

EXPORT_CONTROL_TOTALS_SQL = "WITH " + PARSE_CTES + """,
all_rows AS (
  SELECT file_name, 'demand' AS feed, line_no, dlv_qty AS units,
         delivery IS NULL AND dlv_type IS NULL AND ship_to IS NULL AND material IS NULL AS totals
  FROM demand_parsed
  UNION ALL
  SELECT file_name, 'despatch', line_no, quantity, false FROM despatch_parsed
),
rejected AS (
  SELECT file_name, feed FROM demand_checked WHERE bad IS NOT NULL
  UNION ALL SELECT file_name, feed FROM despatch_checked WHERE bad IS NOT NULL
),
footer AS (
  SELECT l.file_name, hd.last_line - l.line_no AS from_end, ltrim(string_split(l.text, chr(9))[list_position(hd.h, 'Quantity')], ' ') AS v
  FROM report_lines l JOIN despatch_head hd USING (file_name)
  WHERE l.feed = 'despatch' AND l.line_no >= hd.last_line - 1
),
stated AS (
  SELECT file_name, 'despatch' AS feed, max(TRY_CAST(v AS BIGINT)) FILTER (WHERE from_end = 1) AS units,
         max(TRY_CAST(v AS BIGINT)) FILTER (WHERE from_end = 0) AS lines
  FROM footer WHERE regexp_full_match(v, '-?[0-9]+') GROUP BY file_name
  UNION ALL
  SELECT file_name, 'demand', arg_max(units, line_no), NULL FROM all_rows WHERE totals GROUP BY file_name
),
figures AS (
  SELECT f.file_name, f.feed,
         (SELECT count(*) FROM all_rows r WHERE r.file_name = f.file_name AND r.feed = f.feed AND NOT totals) AS n_read,
         (SELECT count(*) FROM rejected r WHERE r.file_name = f.file_name AND r.feed = f.feed) AS n_quarantined,
         CAST(coalesce((SELECT sum(units) FROM all_rows r WHERE r.file_name = f.file_name AND r.feed = f.feed AND NOT totals), 0)
              AS BIGINT) AS units_read,
         s.lines AS stated_lines, s.units AS stated_units
  FROM (SELECT DISTINCT file_name, feed FROM report_lines WHERE feed IN ('demand', 'despatch')) f
  LEFT JOIN stated s ON s.file_name = f.file_name AND s.feed = f.feed
)
SELECT *, stated_units - units_read AS unit_gap,
       CASE WHEN stated_units IS NULL THEN 'no_totals'
            WHEN stated_lines IS NOT NULL AND stated_lines <> n_read + n_quarantined THEN 'lines_differ'
            WHEN stated_units <> units_read THEN 'units_differ' ELSE 'ok' END AS status
FROM figures
"""
