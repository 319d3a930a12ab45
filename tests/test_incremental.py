"""Incremental jobs: restarts, replays and batch boundaries leave the same tables."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sellerlens import schemas
from sellerlens.operators import panel
from sellerlens.plans.panel import apply_panel_loads, last_load_applied, read_orders_table, upsert_orders
from sellerlens.sources.tables import read_table
from sellerlens.sources.upsert import read_current, upsert_latest
from sellerlens.streaming import active_sellers, order_state


def _same(a, b):
    cols = a.columns
    assert sorted(a.collect(), key=str) == sorted(b.select(*cols).collect(), key=str)


def _parts(df, col, cuts):
    edges = [None, *cuts, None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(col) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(col) < F.lit(hi))
        out.append(df.filter(cond))
    return out


def test_order_state_stream_survives_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="orders-stream-")
    src, table, ckpt = (os.path.join(work, x) for x in ("src", "table", "ckpt"))
    feed = read_table(spark, sf001, "seller_orders")
    first, second, third = _parts(feed, "ingested_at", [dt.datetime(2025, 1, 1), dt.datetime(2025, 9, 1)])
    first.write.mode("append").parquet(src)
    order_state.start_order_state(spark, src, table, ckpt, range_bits=12).awaitTermination()
    mid = read_orders_table(spark, table).count()
    second.write.mode("append").parquet(src)
    third.write.mode("append").parquet(src)
    order_state.start_order_state(spark, src, table, ckpt, range_bits=12).awaitTermination()
    final = read_orders_table(spark, table)
    assert 0 < mid < final.count()
    _same(final, panel.orders_current_state(feed))


def test_reapplying_an_order_batch_changes_nothing(spark, sf001):
    table = os.path.join(tempfile.mkdtemp(prefix="orders-upsert-"), "t")
    feed = read_table(spark, sf001, "seller_orders")
    early, late = _parts(feed, "ingested_at", [dt.datetime(2025, 6, 1)])
    upsert_orders(spark, table, early, 12)
    upsert_orders(spark, table, late, 12)
    once = read_orders_table(spark, table).collect()
    upsert_orders(spark, table, late, 12)
    again = read_orders_table(spark, table).collect()
    assert sorted(once) == sorted(again)
    _same(read_orders_table(spark, table), panel.orders_current_state(feed))


def test_panel_stream_matches_batch_after_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="panel-stream-")
    src = os.path.join(work, "src")
    feed = read_table(spark, sf001, "seller_orders")
    ads, sellers = read_table(spark, sf001, "ad_spend"), read_table(spark, sf001, "sellers")
    a, b = _parts(feed, "ingested_at", [dt.datetime(2025, 3, 1)])
    args = (ads, sellers, f"{work}/orders", f"{work}/panel", f"{work}/ckpt")
    a.write.mode("append").parquet(src)
    order_state.start_seller_month_panel(spark, src, *args, range_bits=12).awaitTermination()
    b.write.mode("append").parquet(src)
    order_state.start_seller_month_panel(spark, src, *args, range_bits=12).awaitTermination()
    _same(order_state.read_panel_table(spark, f"{work}/panel"), panel.seller_month_panel(feed, ads, sellers))


@pytest.fixture
def cached(monkeypatch):
    """Whether each batch of orders was cached when it was merged."""
    seen = []

    def merge(session, path, batch, bits):
        seen.append(batch.storageLevel.useMemory)
        upsert_orders(session, path, batch, bits)

    monkeypatch.setattr(order_state, "upsert_orders", merge)
    return seen


def test_order_stream_caches_no_first_batch(spark, tmp_path, cached):
    """Made-up orders: one delivered twice, then its change of status beside an older row that comes late."""
    src, table, t = str(tmp_path / "src"), str(tmp_path / "table"), dt.datetime(2025, 1, 5)
    states = []
    for rows in ([(1, "completed", 1), (1, "completed", 1)], [(1, "returned", 2), (1, "open", 0), (2, "open", 0)]):
        orders = [(i, "a", t, Decimal(5), 1, status, None, t + dt.timedelta(days=day)) for i, status, day in rows]
        spark.createDataFrame(orders, schemas.SELLER_ORDERS).write.mode("append").parquet(src)
        order_state.start_order_state(spark, src, table, str(tmp_path / "checkpoint")).awaitTermination()
        states.append(sorted((r.order_id, r.status) for r in read_orders_table(spark, table).collect()))
    assert states == [[(1, "completed")], [(1, "returned"), (2, "open")]]
    assert cached == [False, True]


def test_panel_stream_caches_no_first_batch(spark, tmp_path, cached):
    """Made-up orders: none, some with a repeat and an unknown seller, one more of a known seller, one more of the unknown."""
    src, month, t = str(tmp_path / "src"), dt.date(2025, 1, 1), dt.datetime(2025, 1, 5)
    ads = spark.createDataFrame([("a", month, Decimal(3))], "seller_id string, spend_date date, spend decimal(18,2)")
    sellers = spark.createDataFrame([(s, None, month, None, None, None, "Plus", None) for s in "ab"], schemas.SELLERS)
    deliveries = [], [(1, "a", 5), (2, "b", 7), (2, "b", 7), (3, "x", 9)], [(4, "a", 1)], [(5, "x", 1)]
    panels = []
    for day, rows in enumerate(deliveries):
        orders = [(i, s, t, Decimal(v), 1, "returned", None, t + dt.timedelta(days=day)) for i, s, v in rows]
        spark.createDataFrame(orders, schemas.SELLER_ORDERS).write.mode("append").parquet(src)
        order_state.start_seller_month_panel(
            spark, src, ads, sellers, *[str(tmp_path / x) for x in ("orders", "panel", "checkpoint")], range_bits=12
        ).awaitTermination()
        if rows:
            panel_rows = order_state.read_panel_table(spark, str(tmp_path / "panel")).collect()
            panels.append({(r.seller_id, r.orders, int(r.gmv), r.returns, int(r.ads_spend)) for r in panel_rows})
    after = {("a", 2, 6, 2, 3), ("b", 1, 7, 1, 0)}
    assert panels == [{("a", 1, 5, 1, 3), ("b", 1, 7, 1, 0)}, after, after]
    assert cached[-3:] == [False, True, True]


def test_a_batch_with_known_partitions_is_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    for v in (1, 2):
        batch = spark.createDataFrame([(1, v, 0), (2, v, 1)], "k int, v int, part int").mapInArrow(count, "k int, v int, part int")
        upsert_latest(spark, str(tmp_path / "t"), batch, ["k"], "v", "part", parts=[0, 1, 7])
    assert computed.value == 4
    assert {tuple(r) for r in read_current(spark, str(tmp_path / "t")).collect()} == {(1, 2, 0), (2, 2, 1)}


def test_panel_loads_resume_and_ignore_boundaries(spark, odd):
    rows = read_table(spark, odd, "monthly_metrics")
    work = tempfile.mkdtemp(prefix="panel-loads-")
    # Stop after the first part, then resume with everything.
    first = rows.filter(F.col("loaded_at") < F.lit(dt.datetime(2025, 2, 1)))
    apply_panel_loads(spark, first, f"{work}/a", batch_months=3)
    apply_panel_loads(spark, rows, f"{work}/a", batch_months=3)
    apply_panel_loads(spark, rows, f"{work}/a", batch_months=3)
    apply_panel_loads(spark, rows, f"{work}/b", batch_months=12)
    assert last_load_applied(spark, f"{work}/a") == rows.agg(F.max("loaded_at").cast("string")).first()[0]
    cols = panel.PANEL_COLUMNS
    a = read_current(spark, f"{work}/a").select(*cols)
    b = read_current(spark, f"{work}/b").select(*cols)
    _same(a, b)
    _same(a, rows.dropDuplicates(["seller_id", "month"]))


def test_late_rows_with_an_old_load_time_are_merged(spark):
    def rows(*keys):
        month, loaded = dt.date(2025, 1, 1), dt.datetime(2025, 2, 3)
        return spark.createDataFrame([(s, month, 0, 1, Decimal(g), 0, None, True, loaded - dt.timedelta(days=d)) for s, g, d in keys], schemas.MONTHLY_METRICS)

    table = os.path.join(tempfile.mkdtemp(prefix="late-rows-"), "t")
    apply_panel_loads(spark, rows(("a", 1, 0)), table)
    apply_panel_loads(spark, rows(("a", 1, 0), ("b", 2, 0)), table)
    apply_panel_loads(spark, rows(("a", 9, 5), ("c", 3, 9)), table)
    assert {r.seller_id: int(r.gmv) for r in read_current(spark, table).collect()} == {"a": 1, "b": 2, "c": 3}


def test_a_stop_in_mid_write_leaves_the_table_unchanged(spark, monkeypatch):
    table = os.path.join(tempfile.mkdtemp(prefix="stopped-"), "t")
    frame = lambda *rows: spark.createDataFrame(rows, "k int, v int, part int")
    upsert_latest(spark, table, frame((1, 1, 0), (2, 1, 0), (3, 1, 1)), ["k"], "v", "part")
    before = sorted(map(tuple, read_current(spark, table).select("k", "v", "part").collect()))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", stop)  # the log entry is never written
        batch = spark.range(1).selectExpr("1 as k", "2 as v", "0 as part")
        with pytest.raises(RuntimeError, match="stopped"):
            upsert_latest(spark, table, batch, ["k"], "v", "part")
    assert sorted(map(tuple, read_current(spark, table).select("k", "v", "part").collect())) == before
    upsert_latest(spark, table, frame((1, 2, 0)), ["k"], "v", "part")
    assert sorted(map(tuple, read_current(spark, table).select("k", "v", "part").collect())) == [(1, 2, 0), (2, 1, 0), (3, 1, 1)]
    assert [re.search(r"part=\d", f)[0] for f in read_current(spark, table, [1]).inputFiles()] == ["part=1"]


def test_a_batch_reads_only_current_folders(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")
    for v in range(4):
        upsert_latest(spark, table, spark.createDataFrame([(1, v, v % 2), (2, v, 7)], "k int, v int, part int"), ["k"], "v", "part")
    files = read_current(spark, table).inputFiles()
    assert len(files) == len(set(re.search(r"part=\d", f)[0] for f in files)) == 3
    assert {tuple(r) for r in read_current(spark, table, [7], entry=1).select("k", "v").collect()} == {(2, 1)}
    assert read_current(spark, table, [99]).count() == 0
    with pytest.raises(ValueError, match="no table"):
        read_current(spark, table + "-missing")


def test_streams_go_on_with_a_new_checkpoint(spark):
    """A lost checkpoint numbers micro-batches from zero again; the tables must still follow."""
    work = tempfile.mkdtemp(prefix="new-checkpoint-")
    month, loaded = dt.date(2025, 1, 1), dt.datetime(2025, 2, 3)

    def deliver(seller):
        row = (seller, month, 0, 1, Decimal(5), 0, None, True, loaded)
        spark.createDataFrame([row], schemas.MONTHLY_METRICS).write.mode("append").parquet(f"{work}/panel")
        order = (len(seller), seller, dt.datetime(2025, 1, 5), Decimal(5), 1, "completed", "UK", dt.datetime(2025, 1, 6))
        spark.createDataFrame([order], schemas.SELLER_ORDERS).write.mode("append").parquet(f"{work}/orders")

    ads = spark.createDataFrame([], schemas.AD_SPEND)
    sellers = spark.createDataFrame([(s, None, month, None, None, None, "Plus", None) for s in ("s", "ss", "sss")], schemas.SELLERS)
    for run, seller in enumerate(("s", "ss", "sss")):
        deliver(seller)
        ckpt = f"{work}/ckpt-{max(run, 1)}"
        active_sellers.start_active_sellers_by_month(spark, f"{work}/panel", f"{work}/t", ckpt + "a").awaitTermination()
        order_state.start_seller_month_panel(
            spark, f"{work}/orders", ads, sellers, f"{work}/o", f"{work}/p", ckpt + "b", range_bits=12
        ).awaitTermination()
        assert active_sellers.read_active_sellers_table(spark, f"{work}/t").first().active_sellers == run + 1
        assert order_state.read_panel_table(spark, f"{work}/p").count() == run + 1


def test_order_batches_end_in_the_same_table(spark, odd):
    from sellerlens.plans.panel import run_orders_current_state

    whole = run_orders_current_state(spark, odd)
    batched = run_orders_current_state(spark, odd, batch_months=6)
    _same(whole, batched)
