"""Streaming jobs end equal to their batch jobs, whatever the batch split, and survive a restart."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from stockgap.operators.reconcile import reconcile
from stockgap.operators.stock import area_stock
from stockgap.plans import quality
from stockgap.sources.tables import DEMAND_SCHEMA, DESPATCH_SCHEMA, Feeds, table_path
from stockgap.streaming import jobs, recompute
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables

TABLES = "sf0.001"


def _split(table_path_: str, out_dir: str, n_parts: int, order_key: str | None = None) -> list[str]:
    """Write a table as ``n_parts`` Parquet files; rows interleaved unless ``order_key`` sorts them."""
    t = pq.read_table(table_path_)
    if order_key:
        t = t.sort_by(order_key)
        bounds = [round(i * t.num_rows / n_parts) for i in range(n_parts + 1)]
        parts = [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(n_parts)]
    else:
        # Reverse order puts rows of later days first, so old days arrive late.
        idx = list(range(t.num_rows))[::-1]
        parts = [t.take(idx[i::n_parts]) for i in range(n_parts)]
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i, part in enumerate(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def _hold_back(paths: list[str], keep: int, spare_dir: str) -> list[tuple[str, str]]:
    """Move all but the first ``keep`` files aside; returns (aside, original) pairs to bring back."""
    os.makedirs(spare_dir, exist_ok=True)
    moved = []
    for p in paths[keep:]:
        aside = os.path.join(spare_dir, os.path.basename(p))
        os.replace(p, aside)
        moved.append((aside, p))
    return moved


def test_reconcile_stream_split_and_restart(spark, scratch):
    src = tables(TABLES)
    demand_dir, despatch_dir = f"{scratch}/in/demand", f"{scratch}/in/despatch"
    d_files = _split(table_path(src, "demand_lines"), demand_dir, 6)
    p_files = _split(table_path(src, "despatch_postings"), despatch_dir, 5)
    later = _hold_back(d_files, 3, f"{scratch}/later/demand") + _hold_back(p_files, 2, f"{scratch}/later/despatch")
    feeds = Feeds(spark, src)
    work, sink = f"{scratch}/work", f"{scratch}/sink"

    jobs.start_reconcile_stream(spark, demand_dir, despatch_dir, feeds.exclusions, work, sink,
                                max_files=1).awaitTermination()
    for aside, original in later:
        os.replace(aside, original)
    jobs.start_reconcile_stream(spark, demand_dir, despatch_dir, feeds.exclusions, work, sink,
                                max_files=1).awaitTermination()

    expected = reconcile(feeds.demand, feeds.despatch, feeds.exclusions)
    assert_same_rows(spark_rows(jobs.read_failures(spark, sink)), spark_rows(expected), "stream_reconcile")


def test_a_batch_is_not_kept_in_memory(spark, scratch, monkeypatch):
    """One short line, one sent line and their posting; none of the landed rows may be cached."""
    day, now = dt.date(2026, 11, 2), dt.datetime(2026, 11, 2, 9)
    spark.createDataFrame([(day, 1, 10, "ZLFA", 5, "m1", 4, now), (day, 1, 20, "ZLFA", 5, "m2", 3, now)],
                          DEMAND_SCHEMA).write.parquet(f"{scratch}/demand")
    spark.createDataFrame([(day, 7, 1, 1, "m2", -3, now)], DESPATCH_SCHEMA).write.parquet(f"{scratch}/despatch")
    cached = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: cached.append(df) or df)
    none = spark.createDataFrame([], "entry string")
    jobs.start_reconcile_stream(spark, f"{scratch}/demand", f"{scratch}/despatch", none, f"{scratch}/work", f"{scratch}/sink",
                                buckets=2).awaitTermination()
    assert [tuple(r) for r in jobs.read_failures(spark, f"{scratch}/sink").collect()] == [(day, "ZLFA", "m1", 4)]
    assert not cached


def test_area_stock_stream_split(spark, scratch):
    src = tables(TABLES)
    stock_dir = f"{scratch}/in/stock"
    _split(table_path(src, "stock_bins"), stock_dir, 4)
    work, sink = f"{scratch}/work", f"{scratch}/sink"
    jobs.start_area_stock_stream(spark, stock_dir, work, sink, max_files=1).awaitTermination()
    expected = area_stock(Feeds(spark, src).stock)
    assert_same_rows(spark_rows(jobs.read_area_stock(spark, sink)), spark_rows(expected), "stream_area_stock")


def test_hourly_stream_in_reporting_order(spark, scratch):
    src = tables(TABLES)
    desp_dir = f"{scratch}/in/despatch"
    paths = _split(table_path(src, "despatch_postings"), desp_dir, 6, order_key="snapshot_day")
    later = _hold_back(paths, 3, f"{scratch}/later")
    work, sink = f"{scratch}/work", f"{scratch}/sink"
    jobs.start_hourly_stream(spark, desp_dir, work, sink, max_files=1).awaitTermination()
    for aside, original in later:
        os.replace(aside, original)
    jobs.start_hourly_stream(spark, desp_dir, work, sink, max_files=1).awaitTermination()
    expected = quality.despatch_hourly_profile(spark, src)
    assert_same_rows(spark_rows(jobs.read_hourly(spark, sink)), spark_rows(expected), "stream_despatch_hourly")


def test_a_late_row_touches_one_bucket_of_its_day(spark, scratch, monkeypatch):
    src = tables(TABLES)
    feeds = Feeds(spark, src)
    demand_dir, despatch_dir = f"{scratch}/in/demand", f"{scratch}/in/despatch"
    demand = pq.read_table(table_path(src, "demand_lines"))
    failed = next(i for i, row in enumerate(demand.to_pylist()) if row["delivery"] and row["dlv_type"] == "ZLFA" and row["dlv_qty"])
    os.makedirs(demand_dir)
    pq.write_table(demand, f"{demand_dir}/first.parquet")
    _split(table_path(src, "despatch_postings"), despatch_dir, 1)
    work, sink = f"{scratch}/work", f"{scratch}/sink"
    jobs.start_reconcile_stream(spark, demand_dir, despatch_dir, feeds.exclusions, work, sink).awaitTermination()

    read = []
    read_bronze = recompute.read_bronze

    def noted(*args):
        landed = read_bronze(*args)
        read.append(landed.count())
        return landed

    monkeypatch.setattr(recompute, "read_bronze", noted)
    pq.write_table(demand.slice(failed, 1), f"{demand_dir}/late.parquet")
    jobs.start_reconcile_stream(spark, demand_dir, despatch_dir, feeds.exclusions, work, sink).awaitTermination()
    day = demand.slice(failed, 1).to_pylist()[0]["snapshot_day"]
    of_day = feeds.demand.where(f"snapshot_day = date'{day}'").count() + feeds.despatch.where(f"snapshot_day = date'{day}'").count()
    assert 0 < sum(read) < of_day / 4
    late = feeds.demand.unionByName(spark.read.schema(feeds.demand.schema).parquet(f"{demand_dir}/late.parquet"))
    assert_same_rows(spark_rows(jobs.read_failures(spark, sink)), spark_rows(reconcile(late, feeds.despatch, feeds.exclusions)), "late row")
