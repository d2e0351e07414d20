"""Where a delivery's missing units are, what bins to empty, what was truly short, and stock that doesn't add up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from stockgap.operators import missing_units
from stockgap.operators.replenishment import draw_from_bins
from stockgap.plans import attribution, attribution_sql, movements, movements_sql
from stockgap.rules import DEFAULT_RULES
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from tests.conftest import tables
from tests.test_followups import D1, D2, D3, at, write_tables

JOBS = [(attribution.delivery_missing_units, attribution_sql.DELIVERY_MISSING_UNITS_SQL),
        (attribution.replenishment_moves, attribution_sql.REPLENISHMENT_MOVES_SQL),
        (movements.true_shortfall, movements_sql.TRUE_SHORTFALL_SQL),
        (movements.stock_balance_check, movements_sql.STOCK_BALANCE_CHECK_SQL)]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, sf, job, sql):
    assert_matches_sql(job(spark, tables(sf)), tables(sf), sql, job.__name__)


def one_by_one(missing, stock):
    """Deliveries served in turn, each emptying one area before it goes to the next."""
    left = defaultdict(dict)
    for key, rank, area, avail in stock:
        if avail > 0:
            left[key][rank] = [area, avail]
    served = []
    for key, delivery, store, units in sorted(missing):
        needed = units
        for rank in sorted(left[key]):
            area, avail = left[key][rank]
            taken = min(avail, needed)
            if taken:
                served.append((*key, delivery, store, area, rank, units, taken))
                left[key][rank][1] -= taken
                needed -= taken
        if needed:
            served.append((*key, delivery, store, "NoStock", 15, units, needed))
    return served


def test_deliveries_are_served_in_turn(spark, monkeypatch):
    # Small blocks, so that one product's deliveries span many of them.
    monkeypatch.setattr(missing_units, "BLOCK_NUMBERS", 7)
    rng = random.Random(5)
    areas = DEFAULT_RULES.area_rank()
    missing, stock = [], []
    for material in "ABCDE":
        for dlv_type in ("ZLFA", "ZLFS"):
            key = (D1, dlv_type, material)
            missing += [(key, delivery, store, rng.randint(1, 9)) for delivery in rng.sample(range(1, 120), 40)
                        for store in rng.sample(range(5), rng.choice([1, 1, 2]))]
            if material != "E":
                stock += [(key, areas[a], a, rng.choice([-4, 0, 1, 30, 60])) for a in rng.sample(DEFAULT_RULES.stock_areas, 5)]
    joined = spark.createDataFrame(
        [(*key, delivery, store, units, 1) for key, delivery, store, units in missing]
        + [(*missing[0][0], missing[0][1], missing[0][2], -50, 1), (D1, "OTHR", "A", 5, 5, 5, 1)],
        "snapshot_day date, dlv_type string, material string, delivery long, ship_to long, diff long, n_copies long")
    offered = spark.createDataFrame([(*key, rank, area, avail) for key, rank, area, avail in stock],
                                    "snapshot_day date, dlv_type string, material string, area_rank int, area string, avail int")
    got = missing_units.locate_missing_units(missing_units.missing_by_delivery(joined),
                                             offered.withColumn("avail", offered.avail.cast("decimal(18,3)")))
    columns = ["snapshot_day", "dlv_type", "material", "delivery", "ship_to", "area", "area_rank", "missing", "units"]
    assert_same_rows(spark_rows(got.select(*columns)), one_by_one(missing, stock), "served in turn")


def test_bins_are_emptied_oldest_first(spark):
    # Invented bins: 5 units are needed in Mezz and 4 in PBS.
    gaps = spark.createDataFrame([("A", "Mezz", 5), ("A", "PBS", 4)], "material string, area string, needed int")
    bins = spark.createDataFrame(
        [("A", "Mezz", "MS", "10", D2, 2), ("A", "Mezz", "MS", "9", D1, 1), ("A", "Mezz", "MIX", "11", D2, 1),
         ("A", "Mezz", "MS", "12", None, 9), ("A", "Mezz", "MS", "13", D3, 1), ("A", "PBS", "PB1", "1", None, 4),
         ("A", "PBS", "PB2", "1", None, 4), ("B", "PBS", "PB2", "1", D1, 4)],
        "material string, area string, storage_type string, storage_bin string, placed date, bin_avail int")
    got = draw_from_bins(gaps, bins, ["material", "area"]).select("area", "move_no", "storage_type", "storage_bin", "units")
    # The bin without a date would be sixth in line: nothing is left to fetch once D3 is taken.
    assert_same_rows(spark_rows(got), [("Mezz", 1, "MS", "9", 1), ("Mezz", 2, "MIX", "11", 1), ("Mezz", 3, "MS", "10", 2),
                                       ("Mezz", 4, "MS", "13", 1), ("PBS", 1, "PB1", "1", 4)], "moves")


# Invented orders of one store: deliveries 1 to 4, each of ten units, one with a line exported twice.
ORDERS = [(D1, 1, 10, "ZLFA", 10, "A", 10, at(D1, 5)), (D1, 2, 10, "ZLFA", 10, "A", 10, at(D1, 5)),
          (D1, 3, 10, "ZLFA", 10, "B", 10, at(D1, 5)), (D1, 4, 10, "ZLFS", 10, "A", 4, at(D1, 5)),
          (D1, 4, 20, "ZLFS", 10, "A", 6, at(D1, 5)), (D1, 5, 10, "OTHR", 10, "A", 9, at(D1, 5))]
POSTED = [(D1, 1, 1, 1, "A", -7, at(D1, 9)), (D1, 2, 1, 2, "A", -12, at(D1, 9)), (D1, 3, 1, 4, "A", -10, at(D1, 9)),
          (D1, 4, 1, 3, "B", -10, at(D1, 9)), (D1, 5, 1, 3, "B", 2, at(D1, 10))]
# Delivery 1 lacks 3 of A; the 2 extra units of delivery 2 offset nothing; 2 of B came back.
TRUE_UNITS = {("ZLFA", "A"): 3, ("ZLFA", "B"): 2}


def true_units(spark, folder, demand, despatch):
    rows = movements.true_shortfall(spark, write_tables(spark, folder, demand, despatch)).collect()
    assert all(r["misstated"] == r["reported_units"] - r["true_units"] for r in rows)
    return {(r["dlv_type"], r["material"]): r["true_units"] for r in rows if r["true_units"]}, rows


def test_true_shortfall_from_totals(spark, scratch):
    found, rows = true_units(spark, scratch, ORDERS, POSTED)
    assert found == TRUE_UNITS
    # Each of delivery 4's two lines is compared with the whole posting of 10: 4 - 10 and 6 - 10.
    assert [(r["reported_units"], r["misstated"]) for r in rows if r["dlv_type"] == "ZLFS"] == [(-10, -10)]


@pytest.mark.parametrize("change", ["split posting", "repeated rows", "late report"])
def test_true_shortfall_ignores_how_it_was_exported(spark, scratch, change):
    demand, despatch = list(ORDERS), list(POSTED)
    if change == "split posting":
        day, _, item, delivery, material, _, posted = despatch[0]
        despatch[0:1] = [(day, 90 + k, item, delivery, material, units, posted) for k, units in enumerate((-3, -3, -1))]
    elif change == "repeated rows":
        demand += demand
        despatch += [(D2, *row[1:]) for row in despatch] + despatch
    else:
        despatch = [(D2, *row[1:]) for row in despatch]
    assert true_units(spark, scratch, demand, despatch)[0] == TRUE_UNITS


def test_stock_balance(spark, scratch):
    def held(day, material, avail, bin_="1"):
        return (day, material, "0001", "MS", bin_, avail, None, at(day, 5))

    # Invented stock: A is sent as posted, B loses 2, C appears, D comes back, E has no stock on either day.
    stock = [held(D1, " A", "1,010"), held(D2, "A", "1000"), held(D1, "B", "5"), held(D2, "B", "2"), held(D2, "B", "1", "2"),
             held(D2, "B", "1", "2"), held(D2, "C", "4.5"), held(D1, "D", "junk"), held(D2, "D", "3"), held(D2, None, "9")]
    despatch = [(D2, 1, 1, 7, "A", -10, at(D2, 9)), (D3, 1, 1, 7, "A", -10, at(D2, 9)), (D2, 2, 1, None, "D", 3, at(D2, 9)),
                (D2, 3, 1, 7, "E", -1, at(D2, 9)), (D2, 4, 1, 7, "A", -99, at(D3, 9)), (D2, 5, 1, 7, "A", None, at(D2, 9))]
    got = movements.stock_balance_check(spark, write_tables(spark, scratch, [], despatch, stock))
    assert_same_rows(spark_rows(got), [(D2, "A", 1010, 1000, 10, 0, 0), (D2, "B", 5, 3, 0, 0, -2), (D2, "C", 0, 4.5, 0, 0, 4.5),
                                       (D2, "D", 0, 3, 0, 3, 0), (D2, "E", 0, 0, 1, 0, 1)], "balance")


def test_product_lines_are_shuffled_once(spark):
    """The deliveries and their block totals come from one shuffle of the joined lines."""
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = attribution.delivery_missing_units(spark, tables("sf0.001"))
        result.collect()
        plan = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert plan.count("FileScan parquet") == 4
