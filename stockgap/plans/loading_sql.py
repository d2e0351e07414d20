"""Reference SQL (DuckDB dialect) for the area report over loaded histories."""

from stockgap.plans.daily_sql import AREA_REPORT_SQL
from stockgap.plans.exports_sql import DAILY_FAILURES_RUN_SQL, SNAPSHOT_GATE_SQL

# A loaded day reports as its exports do, every other day as the histories do.
REPORT_LOADED_HISTORY_SQL = f"""
SELECT * FROM ({AREA_REPORT_SQL}) old
WHERE snapshot_day NOT IN (SELECT snapshot_day FROM ({SNAPSHOT_GATE_SQL}) gate WHERE day_ok)
UNION ALL
SELECT * FROM ({DAILY_FAILURES_RUN_SQL}) new
"""
