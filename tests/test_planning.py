"""Bootstrap intervals, forecasts that add up, level shifts and rolling counts against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import numpy as np
import pytest

from sellerlens import schemas
from sellerlens.operators import bootstrap, level_shifts, panel, reconciliation
from sellerlens.plans import activity
from sellerlens.sources.tables import read_table


def month(i: int) -> dt.date:
    return dt.date(2025 + i // 12, 1 + i % 12, 1)


def test_bootstrap_interval_agrees_with_drawing_with_replacement(spark):
    rng = np.random.default_rng(4)
    arms = {"control": rng.lognormal(5, 1.5, 300), "treatment": rng.lognormal(5.4, 1.5, 250), "holdout": np.ones(9)}
    rows = [(f"{g}{i}", "c", "UK", "Plus", g, float(x), True) for g, xs in arms.items() for i, x in enumerate(xs)]
    ab = spark.createDataFrame(rows + rows[:40] + [("none", "c", "UK", "Plus", "control", None, True)], schemas.AB_TEST)
    got = bootstrap.gmv_bootstrap_interval(ab.repartition(5)).first()
    assert got == bootstrap.gmv_bootstrap_interval(ab.orderBy("gmv_90d").coalesce(1)).first()
    assert (got.n_control, got.n_treatment) == (300, 250)
    assert got.abs_lift == pytest.approx(arms["treatment"].mean() - arms["control"].mean())
    drawn = [rng.choice(arms[g], (20_000, len(arms[g]))).mean(axis=1) for g in ("treatment", "control")]
    low, high = np.percentile(drawn[0] - drawn[1], [2.5, 97.5])
    assert abs(got.ci_95_low - low) < (high - low) / 10 and abs(got.ci_95_high - high) < (high - low) / 10
    assert got.significant == (not got.ci_95_low <= 0 <= got.ci_95_high)


def test_bootstrap_of_an_empty_arm_has_no_interval(spark):
    ab = spark.createDataFrame([("a", "c", "UK", "Plus", "control", 5.0, True)], schemas.AB_TEST)
    assert tuple(bootstrap.gmv_bootstrap_interval(ab).first()) == (1, 0, None, None, None, None)
    assert tuple(bootstrap.gmv_bootstrap_interval(ab.limit(0)).first()) == (0, 0, None, None, None, None)


def test_reconciled_forecasts_add_up_and_are_nearest(spark):
    rng = random.Random(2)
    places = [("A", "UK"), ("A", "DE"), ("B", "UK"), (None, "DE"), ("B", None), ("C", "FR")]
    sellers = [(f"s{i}", None, month(0), None, c, k, "Plus", None) for i, (c, k) in enumerate(places * 2)]
    rows = [
        (s[0], month(m), m, 1, Decimal(rng.randint(100, 900)), 0, None, True, None)
        for s in sellers for m in range(12) if rng.random() < 0.8
    ]
    args = spark.createDataFrame(rows + rows[:9], schemas.MONTHLY_METRICS), spark.createDataFrame(sellers, schemas.SELLERS)
    got = reconciliation.reconciled_forecasts(*args, "2026-01-01").toPandas()
    assert len(got) == 3 * (1 + 4 + 4 + 6)
    for _, one in got.groupby("month"):
        pairs = one[one.level == "pair"]
        members = []
        for r in one.itertuples():
            def same(p, c, r=r):
                return getattr(p, c) == getattr(r, c) or (getattr(p, c) is None and getattr(r, c) is None)

            used = {"total": (), "pair": ("category", "country")}.get(r.level, (r.level,))
            members.append([float(all(same(p, c) for c in used)) for p in pairs.itertuples()])
        sums = np.array(members)
        assert one.forecast.to_numpy() == pytest.approx(sums @ pairs.forecast.to_numpy())
        scale = np.sqrt(sums.sum(axis=1))
        nearest = np.linalg.lstsq(sums / scale[:, None], one.base_forecast.to_numpy() / scale, rcond=None)[0]
        assert pairs.forecast.to_numpy() == pytest.approx(nearest)
    assert reconciliation.reconciled_forecasts(*args, "2025-05-01").count() == 0


def test_spans_equal_the_best_of_all_splits():
    rng = np.random.default_rng(7)
    for n in (3, 5, 8, 13):
        for _ in range(6):
            y = rng.normal(0, 1, n) + 4 * (np.arange(n) > rng.integers(0, n)) + 10
            noise = np.mean(np.diff(y) ** 2) / 2

            def cost(starts, y=y, n=n, noise=noise):
                parts = np.split(y, starts[1:])
                return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * noise * np.log(n) * len(parts)

            splits = [
                [0, *cuts] for k in range(n) for cuts in itertools.combinations(range(1, n), k)
                if min(np.diff([0, *cuts, n])) >= 3
            ]
            assert level_shifts.best_spans(y) == min(splits, key=cost)
    assert level_shifts.best_spans(np.full(12, 0.1)) == [0]


def test_level_shifts_of_a_category(spark):
    sellers = spark.createDataFrame([(s, None, month(0), None, c, "UK", "Plus", None) for s, c in (("a", "X"), ("b", "X"), ("c", "Y"), ("d", "Z"))], schemas.SELLERS)
    gmv = {("a", m): (0 if m < 4 else 100 if m < 9 else 50) for m in range(12)} | {("d", 0): 1, ("d", 1): 1}
    gmv |= {("b", m): gmv["a", m] for m in (1, 5)} | {("c", m): 7 for m in range(0, 12, 2)}
    rows = [(s, month(m), m, 1, Decimal(g), 0, None, True, None) for (s, m), g in gmv.items()]
    got = level_shifts.gmv_level_shifts(spark.createDataFrame(rows, schemas.MONTHLY_METRICS), sellers, "2026-01-01")
    assert sorted(map(tuple, got.collect())) == [
        ("X", month(0), month(3), 0.0, None), ("X", month(4), month(8), 100.0, None),
        ("X", month(9), month(11), 50.0, -50.0), ("Y", month(0), month(10), 7.0, None),
    ]


@pytest.mark.parametrize("ds", ["sf001", "odd"])
def test_rolling_sellers_are_near_the_exact_count(spark, duck, request, ds):
    folder = request.getfixturevalue(ds)
    got = dict(map(tuple, activity.run_rolling_active_sellers(spark, folder).collect()))
    exact = dict(duck(folder).execute(activity.EXACT_ROLLING_SELLERS_SQL).fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[day] - n) <= 0.05 * n for day, n in exact.items())


def test_panel_changes_turn_one_version_into_the_other(spark, odd):
    columns = ["seller_id", "month", "orders", "gmv", "returns"]
    whole = read_table(spark, odd, "monthly_metrics").dropDuplicates(["seller_id", "month"]).select(columns)
    old = whole.filter("orders % 5 > 0")
    new = whole.filter("orders % 7 > 0").selectExpr("seller_id", "month", "orders", "if(orders % 3 = 0, null, gmv) AS gmv", "returns")
    changes, back = panel.panel_changes(old, new).collect(), panel.panel_changes(new, old).collect()
    rows = {(r.seller_id, r.month): tuple(r)[2:] for r in old.collect()}
    for c in changes:
        key = (c.seller_id, c.month)
        assert rows.pop(key, (None,) * 3) == (c.old_orders, c.old_gmv, c.old_returns)
        if c.change != "delete":
            rows[key] = (c.new_orders, c.new_gmv, c.new_returns)
    assert rows == {(r.seller_id, r.month): tuple(r)[2:] for r in new.collect()}
    turned = {"insert": "delete", "delete": "insert", "update": "update"}
    assert {(c.seller_id, c.month, turned[c.change]) for c in changes} == {(c.seller_id, c.month, c.change) for c in back}
    assert panel.panel_changes(old, old).count() == 0
