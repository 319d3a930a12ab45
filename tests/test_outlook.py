"""Backtests, the forecast from active sellers, and early warnings of churn."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from sellerlens.operators import lifecycle
from sellerlens.plans.lifecycle import queue_at_risk
from sellerlens.sources.tables import read_table
from sellerlens.sources.upsert import read_current

GRID = [(i / 10, (2 * j + 1) / 20) for i in range(1, 10) for j in range(9)]


def month(i: int) -> dt.date:
    return dt.date(2024 + i // 12, 1 + i % 12, 1)


def ahead(values: list[float], a: float, b: float, steps: int) -> list[float]:
    level, trend = values[0], values[1] - values[0]
    for y in values[1:]:
        new = a * y + (1 - a) * (level + trend)
        trend = b * (new - level) + (1 - b) * trend
        level = new
    return [level + h * trend for h in range(1, steps + 1)]


def best_forecast(values: list[float]) -> list[float]:
    k = min(4, len(values) // 5)
    error = {p: np.abs(np.subtract(ahead(values[:-k], *p, k), values[-k:])).mean() for p in GRID}
    lowest = min(error.values())
    return ahead(values, *min(p for p in GRID if error[p] <= lowest * (1 + 1e-9)), 3)


def test_current_snapshots_equal_what_training_sees_later(spark, odd):
    panel, sellers = (read_table(spark, odd, t) for t in ("monthly_metrics", "sellers"))
    now = lifecycle.current_snapshots(panel, sellers, "2026-02-01")
    later = lifecycle.churn_snapshots(panel, sellers, "2026-06-01").filter("snapshot_month = '2026-01-01'").drop("churned")
    order = {r.seller_id: r for r in now.collect()}
    assert len(order) == now.count() == later.count() > 0
    for r in later.collect():
        assert [x for x in order[r.seller_id]] == [pytest.approx(x) if isinstance(x, float) else x for x in r]


def test_a_rerun_queues_nobody_twice(spark, tmp_path):
    def scores(*risks):
        rows = [(f"S{i}", r, r >= 0.5) for i, r in enumerate(risks)]
        return spark.createDataFrame(rows, "seller_id string, churn_risk_score double, queued boolean")

    path = str(tmp_path / "queue")
    queue_at_risk(spark, scores(0.9, 0.2, 0.5), "2026-06-01", path)
    queue_at_risk(spark, scores(0.9, 0.7, 0.1), "2026-06-01", path)
    queue_at_risk(spark, scores(0.9), "2026-07-01", path)
    queued = sorted((str(r.as_of), r.seller_id) for r in read_current(spark, path).collect())
    assert queued == [("2026-06-01", "S0"), ("2026-06-01", "S1"), ("2026-06-01", "S2"), ("2026-07-01", "S0")]
