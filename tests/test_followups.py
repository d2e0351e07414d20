"""Follow-up jobs on small hand-worked tables: late-posting lag, store trend, reserve replenishment."""

from __future__ import annotations

import datetime as dt

from stockgap.plans import attribution, quality, trends
from stockgap.sources.tables import DEMAND_SCHEMA, DESPATCH_SCHEMA, STOCK_SCHEMA, table_path
from tests.compare import assert_same_rows, spark_rows
from tests.test_golden import DAY, DEMAND, DESPATCH, STOCK, TS

UTC = dt.timezone.utc


def at(day: dt.date, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, minute, tzinfo=UTC)


def write_tables(spark, folder: str, demand=(), despatch=(), stock=()):
    for name, rows, schema in (("demand_lines", demand, DEMAND_SCHEMA),
                               ("despatch_postings", despatch, DESPATCH_SCHEMA),
                               ("stock_bins", stock, STOCK_SCHEMA)):
        spark.createDataFrame(list(rows), schema).write.parquet(table_path(folder, name))
    return folder


D1, D2, D3 = dt.date(2026, 11, 2), dt.date(2026, 11, 3), dt.date(2026, 11, 4)


def test_late_posting_lag_by_hour(spark, scratch):
    # Invented rows: delivery 1 belongs to store 10 (one of its lines has no store),
    # delivery 2 to store 20, delivery 3 has no store on any line.
    demand = [(D1, 1, 10, "ZLFA", 10, "A", 1, at(D1, 5)), (D1, 1, 20, "ZLFA", None, "B", 1, at(D1, 5)),
              (D1, 2, 10, "ZLFA", 20, "A", 1, at(D1, 5)), (D1, 3, 10, "ZLFA", None, "A", 1, at(D1, 5))]
    despatch = [
        (D1, 1, 1, 1, "A", -1, at(D1, 20, 30)),    # on time
        (D2, 2, 1, 1, "B", -1, at(D1, 21, 15)),    # reported the next day
        (D2, 2, 1, 1, "B", -1, at(D1, 21, 15)),    # exact repeat
        (D3, 2, 1, 1, "B", -1, at(D1, 21, 15)),    # reported again later: first report counts
        (D3, 3, 1, 2, "A", -1, at(D1, 22)),        # two days late
        (D1, 4, 1, 999, "A", -1, at(D1, 21, 40)),  # unknown delivery: no store
        (D1, 5, 1, 3, "A", -1, None),              # no posting time: not placed
        (D1, None, 1, 1, "A", -1, at(D1, 9)),      # no document: not a posting
    ]
    got = quality.late_posting_lag_by_hour(spark, write_tables(spark, scratch, demand, despatch))
    assert got.columns == ["posting_hour", "ship_to", "n_postings", "n_late", "late_share",
                           "max_days_late", "hour_late_share"]
    expected = [(20, 10, 1, 0, 0.0, 0, 0.0), (21, 10, 1, 1, 1.0, 1, 0.5), (21, None, 1, 0, 0.0, 0, 0.5),
                (22, 20, 1, 1, 1.0, 2, 1.0)]
    assert_same_rows(spark_rows(got), expected, "late posting lag")


W1, W2a, W2b, W4 = dt.date(2026, 11, 2), dt.date(2026, 11, 10), dt.date(2026, 11, 11), dt.date(2026, 11, 23)


def test_store_service_trend(spark, scratch):
    # Invented rows: (day, store, failed?) per ZLFA line; a failed line has no posting.
    lines = [(W1, 10, False), (W1, 10, False), (W2a, 10, False), (W2b, 10, True), (W4, 10, True),
             (W1, 20, True),
             (W1, 30, True), (W2a, 30, False),
             (W1, 40, False), (W2a, 40, False)]
    demand, despatch = [], []
    for i, (day, store, failed) in enumerate(lines):
        demand.append((day, 100 + i, 10, "ZLFA", store, "M", 2, at(day, 5)))
        if not failed:
            despatch.append((day, 900 + i, 1, 100 + i, "M", -2, at(day, 12)))
    got = trends.store_service_trend(spark, write_tables(spark, scratch, demand, despatch))
    assert got.columns == ["week_start", "ship_to", "n_days", "n_lines", "n_failed", "failed_share",
                           "prev_share", "slope", "n_weeks", "trend"]
    w1, w2, w4 = dt.date(2026, 11, 2), dt.date(2026, 11, 9), dt.date(2026, 11, 23)
    expected = [
        (w1, 10, 1, 2, 0, 0.0, None, None, 1, "new"),
        (w2, 10, 2, 2, 1, 0.5, 0.0, 0.5, 2, "worsening"),
        # weeks 1, 2 and 4 (week 3 empty): least-squares slope of (0, 0), (1, .5), (3, 1) is 9/28
        (w4, 10, 1, 1, 1, 1.0, None, 9 / 28, 3, "worsening"),
        (w1, 20, 1, 1, 1, 1.0, None, None, 1, "new"),
        (w1, 30, 1, 1, 1, 1.0, None, None, 1, "new"),
        (w2, 30, 1, 1, 0, 0.0, 1.0, -1.0, 2, "improving"),
        (w1, 40, 1, 1, 0, 0.0, None, None, 1, "new"),
        (w2, 40, 1, 1, 0, 0.0, 0.0, 0.0, 2, "steady"),
    ]
    assert_same_rows(spark_rows(got), expected, "store trend")


def test_area_pick_face_gaps_on_the_golden_example(spark, scratch):
    demand = [(DAY, dv, 10, t, s, m, q, TS) for dv, t, s, m, q in DEMAND]
    despatch = [(DAY, 4900 + i, 1, r, m, q, TS) for i, (r, m, q) in enumerate(DESPATCH)]
    stock = [(DAY, *row, TS) for row in STOCK]
    folder = write_tables(spark, scratch, demand, despatch, stock)
    spark.createDataFrame([("99", None)], "entry string, note string").write.parquet(
        table_path(folder, "store_exclusions"))
    got = attribution.area_pick_face_gaps(spark, folder)
    assert got.columns == ["snapshot_day", "material", "shortfall", "mezz_avail", "mezz_net",
                           "pbs_avail", "pbs_net", "replenish_units"]
    # B: Mezz holds 5 (MS and MIX); E: PBS holds 7 the attribution did not need;
    # G: Mezz is negative, PBS holds 2. C has no stock, D is over-despatched.
    expected = [(DAY, "B", 15, 5, 5, 0, 0, 5), (DAY, "E", 10, 0, 0, 7, 0, 7),
                (DAY, "G", 4, -3, -3, 2, 2, 2)]
    assert_same_rows(spark_rows(got), expected, "pick face gaps")


def test_store_trend_single_week_window_is_always_new(spark, scratch):
    demand = [(W1, 1, 10, "ZLFA", 10, "M", 1, at(W1, 5)), (W2a, 2, 10, "ZLFA", 10, "M", 1, at(W2a, 5))]
    got = trends.store_service_trend(spark, write_tables(spark, scratch, demand, []), weeks=1)
    assert {r["trend"] for r in got.collect()} == {"new"}


def test_stock_cover_days(spark, scratch):
    d9 = dt.date(2026, 11, 10)
    # Invented rows: ZLFA orders of M on D1 (7) and D3 (a 7-unit line exported twice, both counted).
    demand = [(D1, 1, 10, "ZLFA", 10, "M", 7, at(D1, 5)),
              (D3, 2, 10, "ZLFA", 10, "M", 7, at(D3, 5)), (D3, 2, 10, "ZLFA", 10, "M", 7, at(D3, 5)),
              (d9, 3, 10, "ZLFA", 10, "N", 7, at(d9, 5))]
    stock = [(D3, "M", "0001", "916", "X1", "10", "01.01.2026", at(D3, 4)),
             (d9, "M", "0001", "916", "X1", "5", "01.01.2026", at(d9, 4)),
             (d9, "N", "0001", "916", "X2", "-2", "01.01.2026", at(d9, 4))]
    got = attribution.stock_cover_days(spark, write_tables(spark, scratch, demand, [], stock))
    assert got.columns == ["snapshot_day", "dlv_type", "material", "stock_units", "ordered_units",
                           "avg_daily", "cover_days"]
    expected = [
        (D3, "ZLFA", "M", 10, 21, 3.0, 10 / 3),   # D1 and D3 are in the seven days ending D3
        (D3, "ZLFS", "M", 10, 0, 0.0, None),
        (d9, "ZLFA", "M", 5, 14, 2.0, 2.5),       # D1 is outside the seven days ending D9
        (d9, "ZLFS", "M", 5, 0, 0.0, None),
        (d9, "ZLFA", "N", -2, 7, 1.0, 0.0),      # negative stock covers nothing
        (d9, "ZLFS", "N", -2, 0, 0.0, None),
    ]
    assert_same_rows(spark_rows(got), expected, "stock cover")


def golden_with_late_posting(spark, folder: str) -> str:
    """The golden example's tables, plus one posting reported in the next day's export."""
    demand = [(DAY, dv, 10, t, s, m, q, TS) for dv, t, s, m, q in DEMAND]
    despatch = [(DAY, 4900 + i, 1, r, m, q, TS) for i, (r, m, q) in enumerate(DESPATCH)]
    # Invented row: delivery 1004's eight units of C were sent late that evening and
    # reported in the next day's export.
    despatch.append((DAY + dt.timedelta(days=1), 6000, 1, 1004, "C", -8, at(DAY, 22)))
    stock = [(DAY, *row, TS) for row in STOCK]
    write_tables(spark, folder, demand, despatch, stock)
    spark.createDataFrame([("99", None)], "entry string, note string").write.parquet(
        table_path(folder, "store_exclusions"))
    return folder


def test_shortfall_root_cause_on_the_golden_example(spark, scratch):
    got = attribution.shortfall_root_cause(spark, golden_with_late_posting(spark, scratch))
    assert got.columns == ["snapshot_day", "dlv_type", "material", "shortfall", "late_units", "stock_units",
                           "nostock_units", "primary_area", "cause"]
    expected = [
        (DAY, "ZLFA", "B", 15, 0, 11, 4, "Mezz", "stock_in_area"),
        (DAY, "ZLFA", "C", 8, 8, 0, 8, None, "reported_late"),
        (DAY, "ZLFA", "E", 10, 0, 10, 0, "OPD", "stock_in_area"),
        (DAY, "ZLFA", "F", 5, 0, 5, 0, "999", "stock_in_area"),   # 916 holds only junk
        (DAY, "ZLFA", "G", 4, 0, 3, 1, "916", "stock_in_area"),   # negative Mezz reopens one unit
        (DAY, "ZLFS", "B", 7, 0, 7, 0, "916", "stock_in_area"),
        (DAY, "ZLFS", "C", 1, 0, 0, 1, None, "no_stock"),
    ]
    assert_same_rows(spark_rows(got), expected, "root cause")


def test_root_cause_trend_on_the_golden_example(spark, scratch):
    got = trends.root_cause_trend(spark, golden_with_late_posting(spark, scratch))
    assert got.columns == ["week_start", "dlv_type", "cause", "n_materials", "shortfall", "share_pct"]
    expected = [(DAY, "ZLFA", "stock_in_area", 4, 34, 100 * 34 / 42), (DAY, "ZLFA", "reported_late", 1, 8, 100 * 8 / 42),
                (DAY, "ZLFS", "stock_in_area", 1, 7, 87.5), (DAY, "ZLFS", "no_stock", 1, 1, 12.5)]
    assert_same_rows(spark_rows(got), expected, "root cause trend")


def test_duplicate_postings_are_grouped_in_parts_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(quality, "POSTINGS_PER_PART", 2)
    # Documents 1 and 2 post the same; document 3 is exported twice.
    despatch = [(D1, doc, 1, 5, "A", -4, at(D1, 9)) for doc in (1, 2)] + [(D1, 3, 1, 6, "B", -1, at(D1, 9))] * 2
    folder = write_tables(spark, scratch, despatch=despatch)
    found = quality.collapsed_duplicate_postings(spark, folder)
    assert [tuple(r) for r in found.collect()] == [(D1, 5, "A", -4, 2, 2, 4)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan and plan.split("RepartitionByExpression")[1].split("\n")[0].rstrip().endswith(", 3")
