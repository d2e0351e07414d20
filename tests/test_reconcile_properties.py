"""The reconciliation equals a line-by-line brute force on random dirty demand and despatch."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockgap.operators.reconcile import Reconciliation
from stockgap.sources.tables import DEMAND_SCHEMA, DESPATCH_SCHEMA, EXCLUSIONS_SCHEMA

DAYS = [dt.date(2026, 11, 2), dt.date(2026, 11, 3)]
TS = dt.datetime(2026, 11, 2, 6, 0, tzinfo=dt.timezone.utc)
MATERIALS = ["A", " A", "B", None]
TYPES = ["ZLFA", " ZLFA", "ZLFS", "zlfa", "OTHR", None]

demand_line = st.tuples(
    st.sampled_from(DAYS), st.sampled_from([1, 2, 3, None]), st.sampled_from(TYPES),
    st.sampled_from([10, 11, None]), st.sampled_from(MATERIALS), st.one_of(st.none(), st.integers(0, 9)))
posting = st.tuples(
    st.sampled_from(DAYS), st.sampled_from([1, 2, 3, 9, None]), st.sampled_from(MATERIALS),
    st.one_of(st.none(), st.integers(-9, 3)))


def brute_force(demand, despatch, reported=("ZLFA", "ZLFS")):
    """Shortfall per (day, type, material), walking every line against every distinct posting."""
    strip = (lambda v: None if v is None else v.lstrip(" "))
    postings = {(d, r, strip(m), q) for d, r, m, q in despatch if r is not None and m is not None and q is not None}
    totals = defaultdict(int)
    for day, delivery, dlv_type, ship_to, material, qty in demand:
        dlv_type, material = strip(dlv_type), strip(material)
        if None in (delivery, dlv_type, ship_to, material, qty):
            continue
        quantities = [q for d, r, m, q in postings if (d, r, m) == (day, delivery, material)]
        for diff in ([qty + q for q in quantities] or [qty]):
            if diff != 0 and dlv_type in reported:
                totals[(day, dlv_type, material)] += diff
    return sorted((k + (v,) for k, v in totals.items()), key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(demand_line, max_size=30), st.lists(posting, max_size=30), st.integers(1, 5))
def test_reconcile_equals_brute_force(spark, demand, despatch, copies):
    # Invented rows; the first line is repeated to form a group of copies.
    demand = demand + demand[:1] * copies
    demand_df = spark.createDataFrame(
        [(d, dv, 10, t, s, m, q, TS) for d, dv, t, s, m, q in demand], DEMAND_SCHEMA).repartition(3)
    despatch_df = spark.createDataFrame(
        [(d, 5000 + i, 1, r, m, q, TS) for i, (d, r, m, q) in enumerate(despatch)]
        + [(d, 7000 + i, 1, r, m, q, TS) for i, (d, r, m, q) in enumerate(despatch[:3])],  # repeats
        DESPATCH_SCHEMA).repartition(2)
    exclusions = spark.createDataFrame([], EXCLUSIONS_SCHEMA)
    got = Reconciliation(demand_df, despatch_df, exclusions).failures().collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_force(demand, despatch + despatch[:3])
