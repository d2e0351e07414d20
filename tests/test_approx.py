"""Approximate statistics stay within their stated error against exact answers."""

from __future__ import annotations

import math

from stockgap.plans import approx, daily_sql
from tests.compare import duck_connection
from tests.conftest import tables

TABLES = "sf0.01"


def _exact(sql_tail: str, tables_dir: str):
    con = duck_connection(tables_dir)
    return con.execute("WITH " + daily_sql.RECONCILE_CTES + sql_tail).fetchall()


def test_failing_materials_within_five_percent(spark):
    d = tables(TABLES)
    got = {(r[0], r[1]): (r[2], r[3]) for r in approx.approx_failing_materials(spark, d).collect()}
    exact = _exact("""SELECT snapshot_day, dlv_type, count(*) FILTER (WHERE shortfall > 0), count(*)
                      FROM failures GROUP BY ALL""", d)
    assert len(got) == len(exact)
    for day, t, n_pos, n_rows in exact:
        est, rows = got[(day, t)]
        assert rows == n_rows
        assert abs(est - n_pos) <= 0.05 * n_pos


def test_store_reach_within_five_percent(spark):
    d = tables(TABLES)
    got = {(r[0], r[1]): (r[2], r[3]) for r in approx.approx_store_reach(spark, d).collect()}
    exact = _exact("""SELECT snapshot_day, dlv_type, count(DISTINCT ship_to), count(*) FROM joined
                      WHERE diff <> 0 AND dlv_type IN ('ZLFA', 'ZLFS') GROUP BY ALL""", d)
    assert len(got) == len(exact)
    for day, t, stores, lines in exact:
        est, n = got[(day, t)]
        assert n == lines
        assert abs(est - stores) <= 0.05 * stores


def test_quantiles_within_one_percent_of_rank(spark):
    d = tables(TABLES)
    got = {(r[0], r[1]): r[2:] for r in approx.approx_shortfall_quantiles(spark, d).collect()}
    exact = _exact("""SELECT snapshot_day, dlv_type, list(shortfall ORDER BY shortfall) FROM failures
                      WHERE shortfall > 0 GROUP BY ALL""", d)
    assert len(got) == len(exact)
    for day, t, values in exact:
        n, *ps = got[(day, t)]
        assert n == len(values)
        slack = max(1, math.floor(0.01 * n))
        for q, p in zip((0.5, 0.9, 0.99), ps):
            pos = math.ceil(q * n)
            window = values[max(0, pos - 1 - slack): pos + slack]
            assert p in window, (day, t, q, p)


def test_heavy_materials_complete_and_accurate(spark):
    d = tables(TABLES)
    got = {(r[0], r[1]): r[2] for r in approx.approx_heavy_materials(spark, d).collect()}
    con = duck_connection(d)
    exact = con.execute("""
        WITH m AS (SELECT snapshot_day, ltrim(material, ' ') AS material FROM demand_lines
                   WHERE material IS NOT NULL),
        c AS (SELECT snapshot_day, material, count(*) AS n FROM m GROUP BY snapshot_day, material)
        SELECT snapshot_day, material, n / sum(n) OVER (PARTITION BY snapshot_day) AS share FROM c""").fetchall()
    for day, material, share in exact:
        if share >= 0.01:
            assert abs(got[(day, material)] - share) <= 0.001
        elif share < 0.009:
            assert (day, material) not in got
    assert got
