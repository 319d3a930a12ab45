"""Streamed jobs over tables that are folders of part files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sellerlens import schemas
from sellerlens.plans import streams
from sellerlens.sources.tables import table_path

MONTH = dt.date(2025, 3, 1)
NOON = dt.datetime(2025, 3, 1, 12)
LATER = NOON + dt.timedelta(days=20)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Made-up tables of two sellers with one order and one panel row each; a second file repeats a row."""
    tables = str(tmp_path_factory.mktemp("tables"))
    rows = {
        "sellers": [(s, None, MONTH, NOON, None, None, "Plus", None) for s in "ab"],
        "seller_orders": [(i, s, t, Decimal(5), 1, "completed", None, t) for i, s, t in ((1, "a", NOON), (2, "b", LATER))],
        "monthly_metrics": [(s, MONTH, 0, 1, Decimal(5), 0, None, True, LATER) for s in "ab"],
        "ad_spend": [],
    }
    for name, table in rows.items():
        spark.createDataFrame(table, schemas.BY_NAME[name]).repartition(1).write.parquet(table_path(tables, name))
    for name in ("seller_orders", "monthly_metrics"):
        again = spark.createDataFrame(rows[name][:1], schemas.BY_NAME[name])
        again.repartition(1).write.mode("append").parquet(table_path(tables, name))
    return tables


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (streams.run_hourly_gmv_alerts, ["hour", "orders"], {(NOON, 1), (LATER, 1)}),
        (streams.run_silent_seller_alerts, ["seller_id", "last_order_ts"], {("a", NOON)}),
        (streams.run_streaming_active_sellers_by_month, ["month", "active_sellers", "orders"], {(MONTH, 2, 2)}),
        (streams.run_streaming_order_state, ["order_id", "order_ts"], {(1, NOON), (2, LATER)}),
        (streams.run_streaming_seller_month_panel, ["seller_id", "month", "orders"], {("a", MONTH, 1), ("b", MONTH, 1)}),
    ],
)
def test_streams_read_every_part_file(spark, folders, job, columns, expected):
    rows = job(spark, folders).select(*columns).collect()
    assert {tuple(r) for r in rows if r[-1]} == expected
