"""Streamed alerts: restarts, late orders and the orders left out of every hour."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from sellerlens import schemas
from sellerlens.sources.upsert import read_current, upsert_latest
from sellerlens.streaming import alerts

NOON = dt.datetime(2025, 3, 1, 12)


def write_orders(spark, path, rows):
    """Append made-up orders: (order id, seller, hours from noon until placed, hours until arrived, value)."""
    full = [
        (i, seller, NOON + dt.timedelta(hours=placed), Decimal(value), 1, "completed", None, NOON + dt.timedelta(hours=arrived))
        for i, seller, placed, arrived, value in rows
    ]
    spark.createDataFrame(full, schemas.SELLER_ORDERS).write.mode("append").parquet(path)


def test_late_orders_count_in_no_hour(spark, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "table")

    def run(checkpoint):
        alerts.start_hourly_gmv(spark, src, table, str(tmp_path / checkpoint), range_bits=1).awaitTermination()
        return {int((r.hour - NOON).total_seconds() / 3600): (r.orders, r.gmv) for r in alerts.read_hourly_alerts(spark, table).collect()}

    write_orders(spark, src, [(1, "a", 0, 0, 10), (2, "a", 2.5, 3, 5), (2, "a", 2.5, 3, 5)])
    assert run("one") == {0: (1, 10), 1: (0, 0), 2: (1, 5)}
    assert alerts.read_late_orders(spark, table).count() == 0
    # A status change of order 1, an order just in time, and one that comes a moment too late.
    write_orders(spark, src, [(1, "a", 0, 90, 99), (3, "b", 0.5, 25, 7), (4, "b", 0.5, 25.001, 8)])
    expected = {0: (2, 17), 1: (0, 0), 2: (1, 5)}
    assert run("one") == expected
    assert [r.order_id for r in alerts.read_late_orders(spark, table).collect()] == [4]
    # A new checkpoint reads everything again and changes nothing.
    assert run("two") == expected
    assert [r.order_id for r in alerts.read_late_orders(spark, table).collect()] == [4]


def test_hours_and_late_orders_come_from_one_read(spark, tmp_path, monkeypatch):
    src, table = str(tmp_path / "src"), str(tmp_path / "table")
    reads, cached = [], []

    def read(session, path, *args):
        reads.append(path.split("/")[-1])
        return read_current(session, path, *args)

    def merge(session, path, batch, *args):
        if path.endswith("/orders"):
            cached.append(batch.storageLevel.useMemory)
        upsert_latest(session, path, batch, *args)

    monkeypatch.setattr(alerts, "read_current", read)
    monkeypatch.setattr(alerts, "upsert_latest", merge)

    def run():
        reads.clear()
        alerts.start_hourly_gmv(spark, src, table, str(tmp_path / "checkpoint"), range_bits=1).awaitTermination()
        assert reads == ["orders"]
        hours = {int((r.hour - NOON).total_seconds() / 3600): (r.orders, r.gmv) for r in alerts.read_hourly_alerts(spark, table).collect()}
        return hours, sorted((r.order_id, r.order_value) for r in alerts.read_late_orders(spark, table).collect())

    write_orders(spark, src, [(1, "a", 0, 0, 10), (2, "a", 1, 90, 5), (2, "a", 1, 90, 5), (3, "a", 1, 1, 4), (3, "a", 1, 90, 6)])
    assert run() == ({0: (1, 10), 1: (1, 4)}, [(2, 5)])
    # Late orders only: a new one, and a change of one that was in time.
    write_orders(spark, src, [(9, "b", 0, 95, 7), (1, "a", 0, 95, 8)])
    assert run() == ({0: (1, 10), 1: (1, 4)}, [(2, 5), (9, 7)])
    # Orders in time only.
    write_orders(spark, src, [(10, "b", 1, 2, 3)])
    assert run() == ({0: (1, 10), 1: (2, 7)}, [(2, 5), (9, 7)])
    assert cached == [False, True, True]


def test_late_orders_correct_silences(spark, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "table")

    def run():
        alerts.start_seller_days(spark, src, table, str(tmp_path / "checkpoint")).awaitTermination()

        def day(t):
            return t and (t - NOON).total_seconds() / 86400

        return sorted((r.seller_id, day(r.last_order_ts), day(r.resumed_ts)) for r in alerts.read_silences(spark, table).collect())

    write_orders(spark, src, [(1, "a", 0, 0, 1), (2, "b", 0, 0, 1), (3, "b", 24 * 14, 24 * 14, 1), (4, "c", 1, 1, 1)])
    assert run() == [("a", 0, None), ("b", 0, 14)]
    # One late order ends a silence early, another splits one, and time moves on for all.
    write_orders(spark, src, [(5, "b", 24 * 5, 24 * 15, 1), (6, "a", 24 * 15, 24 * 40, 1), (7, "d", 24 * 40, 24 * 40, 1)])
    assert run() == [("a", 0, 15), ("a", 15, None), ("b", 14, None), ("c", 1 / 24, None)]
