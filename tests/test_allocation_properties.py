"""The window attribution equals the area-by-area recurrence on signed shortfall and stock."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockgap.operators.allocation import allocate
from stockgap.rules import DEFAULT_RULES

DAY = dt.date(2026, 11, 2)
AREAS = DEFAULT_RULES.stock_areas
RANK = DEFAULT_RULES.area_rank()

case = st.tuples(
    st.integers(-5, 8),                                                   # shortfall D
    st.lists(st.tuples(st.sampled_from(AREAS), st.integers(-3, 4)),       # (area, stock)
             max_size=5, unique_by=lambda t: t[0]),
)


def recurrence(d, stocks):
    """Rows of one material, walking areas in priority order (the original loop)."""
    if not stocks:
        return [("unmatched", "NoStock", d, None, d)]
    rows, remaining = [], d
    for area, a in sorted(stocks, key=lambda t: RANK[t[0]]):
        net = min(remaining, a)
        rows.append(("stock", area, remaining, a, net))
        remaining -= net
    if remaining > 0:
        rows.append(("residual", "NoStock", remaining, None, remaining))
    return rows


def _frames(spark, cases):
    failures = spark.createDataFrame(
        [(DAY, "ZLFA", f"M{i}", d) for i, (d, _) in enumerate(cases)],
        "snapshot_day date, dlv_type string, material string, shortfall bigint")
    stock = spark.createDataFrame(
        [(DAY, "ZLFA", f"M{i}", area, RANK[area], Decimal(a))
         for i, (_, stocks) in enumerate(cases) for area, a in stocks],
        "snapshot_day date, dlv_type string, material string, area string, area_rank int, avail decimal(18,3)")
    return failures, stock


def _as_int(v):
    return None if v is None else int(v)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(case, min_size=1, max_size=40))
def test_closed_form_equals_recurrence(spark, cases):
    failures, stock = _frames(spark, cases)
    got = defaultdict(list)
    for r in allocate(failures, stock).collect():
        got[r["material"]].append((r["kind"], r["area"], _as_int(r["remaining"]), _as_int(r["avail"]),
                                   _as_int(r["net"])))
    for i, (d, stocks) in enumerate(cases):
        expected = recurrence(d, stocks)
        assert sorted(got[f"M{i}"], key=str) == sorted(expected, key=str)
        assert sum(r[4] for r in got[f"M{i}"]) == d
        assert sum(1 for r in got[f"M{i}"] if r[1] == "NoStock") <= 1


def test_result_does_not_depend_on_partitioning(spark):
    cases = [(d, [(a, (d * 7 + j) % 9 - 3) for j, a in enumerate(AREAS[: (d % 6)])]) for d in range(-4, 30)]
    failures, stock = _frames(spark, cases)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(sorted(tuple(r) for r in allocate(failures.repartition(3), stock.repartition(5)).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
