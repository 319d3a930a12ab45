"""Hand-built cases for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sellerlens import schemas
from sellerlens.functions import scalars
from sellerlens.operators import churn, cohorts, experiment, panel

D = dt.date


def sellers_df(spark, rows):
    """rows: (seller_id, signup_month, category, seller_quality)."""
    full = [
        (sid, None, m, dt.datetime(m.year, m.month, m.day, 12), cat, "UK", "Standard", q)
        for sid, m, cat, q in rows
    ]
    return spark.createDataFrame(full, schemas.SELLERS)


def panel_df(spark, rows):
    """rows: (seller_id, month, tenure, orders, gmv)."""
    full = [
        (sid, m, t, o, None if g is None else Decimal(str(g)), 0, Decimal("1.00"), True,
         dt.datetime(2026, 6, 15))
        for sid, m, t, o, g in rows
    ]
    return spark.createDataFrame(full, schemas.MONTHLY_METRICS)


def test_zero_order_rows_count_and_repeats_count_once(spark):
    s = sellers_df(spark, [("a", D(2025, 1, 1), "X", 0.5), ("b", D(2025, 1, 1), "X", 0.5)])
    p = panel_df(spark, [("a", D(2025, 1, 1), 0, 0, 0.0), ("a", D(2025, 1, 1), 0, 0, 0.0)])
    rows = cohorts.cohort_retention(s, p).collect()
    assert [(r["tenure_months"], r["active_sellers"], r["cohort_size"], r["retention_rate"]) for r in rows] == [
        (0, 1, 2, 0.5)
    ]


def test_matrix_nulls_and_checkpoint_zero(spark):
    s = sellers_df(spark, [("a", D(2025, 1, 1), "X", 0.5), ("b", D(2025, 1, 1), "Y", 0.5)])
    p = panel_df(spark, [("a", D(2025, 1, 1), 0, 1, 1.0), ("a", D(2025, 4, 1), 3, 1, 1.0)])
    m = cohorts.retention_matrix(s, p).first()
    assert (m["m0"], m["m1"], m["m3"], m["m12"]) == (0.5, None, 0.5, None)
    cp = {r["category"]: (r["active_at_checkpoint"], r["retention_rate"]) for r in
          cohorts.checkpoint_retention(s, p, "2026-06-01").collect()}
    assert cp == {"X": (1, 1.0), "Y": (0, 0.0)}


def test_enrolment_boundary(spark):
    s = sellers_df(spark, [("in", D(2025, 12, 1), "X", 0.5), ("out", D(2025, 11, 1), "X", 0.5)])
    got = [r["seller_id"] for r in experiment.experiment_assign(s, "2026-06-01", 6).collect()]
    assert got == ["in"]


def _ab(spark, rows):
    return spark.createDataFrame(rows, schemas.AB_TEST)


def test_chi_square_examples(spark):
    rows = [(f"c{i}", "X", "UK", "Standard", "control", 1.0, i < 10) for i in range(30)]
    rows += [(f"t{i}", "X", "UK", "Standard", "treatment", 1.0, i < 20) for i in range(30)]
    r = experiment.ab_chi_square(_ab(spark, rows)).first()
    assert r["chi2_stat"] == pytest.approx(5.4)
    equal = [(f"c{i}", "X", "UK", "Standard", "control", 1.0, i < 10) for i in range(30)]
    equal += [(f"t{i}", "X", "UK", "Standard", "treatment", 1.0, i < 10) for i in range(30)]
    r = experiment.ab_chi_square(_ab(spark, equal)).first()
    assert (r["chi2_stat"], r["p_value"]) == (0.0, 1.0)


def test_segments_keep_and_drop(spark):
    rows = [(f"a{i}", "keep", "UK", "Standard", "control" if i < 5 else "treatment", float(i), True) for i in range(10)]
    rows += [(f"b{i}", "drop", "UK", "Standard", "control" if i < 4 else "treatment", float(i), True) for i in range(13)]
    got = [r["category"] for r in experiment.ab_segments(_ab(spark, rows)).collect()]
    assert got == ["keep"]


def test_undefined_statistics_are_null(spark):
    one_arm = [("c1", "X", "UK", "Standard", "control", 1.0, True), ("c2", "X", "UK", "Standard", "control", 3.0, False)]
    r = experiment.ab_readout(_ab(spark, one_arm)).first()
    assert r["n_treatment"] == 0
    assert r["gmv_treatment_mean"] is None and r["gmv_t_stat"] is None and r["gmv_cohens_d"] is None
    assert r["act_chi2_stat"] is None
    one_row = one_arm + [("t1", "X", "UK", "Standard", "treatment", 2.0, True)]
    r = experiment.ab_readout(_ab(spark, one_row)).first()
    assert r["gmv_ci_95_low"] is None and r["gmv_t_stat"] is None
    zero_mean = [("c1", "X", "UK", "Standard", "control", 0.0, False), ("c2", "X", "UK", "Standard", "control", 0.0, False),
                 ("t1", "X", "UK", "Standard", "treatment", 1.0, True), ("t2", "X", "UK", "Standard", "treatment", 2.0, True)]
    r = experiment.ab_readout(_ab(spark, zero_mean)).first()
    assert r["gmv_rel_lift_pct"] is None and r["act_rel_lift_pct"] is None


def test_welch_arm_swap_law(spark):
    rows = [(f"c{i}", "X", "UK", "Standard", "control", float(i % 7), True) for i in range(40)]
    rows += [(f"t{i}", "X", "UK", "Standard", "treatment", float(i % 5) + 1, True) for i in range(30)]
    swapped = [r[:4] + ("treatment" if r[4] == "control" else "control",) + r[5:] for r in rows]
    a = experiment.ab_welch_test(_ab(spark, rows)).first()
    b = experiment.ab_welch_test(_ab(spark, swapped)).first()
    assert a["t_stat"] == -b["t_stat"] and a["p_value"] == b["p_value"]


def test_trend_uses_position_and_single_row(spark):
    s = sellers_df(spark, [("a", D(2025, 1, 1), "X", 0.5), ("b", D(2025, 1, 1), "X", 0.5)])
    p = panel_df(spark, [("a", D(2025, 1, 1), 0, 1, 10.0), ("a", D(2025, 4, 1), 3, 1, 40.0), ("b", D(2025, 1, 1), 0, 1, 7.0)])
    got = {r["seller_id"]: r["gmv_trend"] for r in churn.gmv_trend(p, s).collect()}
    assert got == {"a": pytest.approx(30.0), "b": 0.0}
    std = {r["seller_id"]: r["gmv_std"] for r in churn.behavior_features(p, s).collect()}
    assert std["b"] == 0.0


def test_eligibility_and_label(spark):
    tenures = {"s012": [0, 1, 2], "s0123": [0, 1, 2, 3], "s01234": [0, 1, 2, 3, 4], "s05": [0, 5], "s07": [0, 7]}
    s = sellers_df(spark, [(k, D(2024, 1, 1), "X", 0.5) for k in tenures])
    rows = []
    for k, ts in tenures.items():
        for t in ts:
            rows.append((k, D(2024 + (t // 12), 1 + t % 12, 1), t, 1, 1.0))
    labels = {r["seller_id"]: r["churned"] for r in churn.churn_label(panel_df(spark, rows), s, "2026-06-01").collect()}
    assert labels == {"s0123": 1, "s01234": 0, "s05": 0, "s07": 1}


def test_month_spine_flags_gaps(spark):
    p = panel_df(spark, [("a", D(2025, 1, 1), 0, 1, 1.0), ("a", D(2025, 4, 1), 3, 1, 1.0), ("a", D(2025, 4, 1), 3, 1, 1.0)])
    got = [(r["month"], r["has_row"]) for r in panel.month_spine(p).orderBy("month").collect()]
    assert got == [(D(2025, 1, 1), True), (D(2025, 2, 1), False), (D(2025, 3, 1), False), (D(2025, 4, 1), True)]


def orders_df(spark, rows):
    """rows: (order_id, seller_id, order_ts, order_value, status, ingested_at)."""
    full = [(oid, sid, ts, Decimal(str(v)), 1, st, "UK", ing) for oid, sid, ts, v, st, ing in rows]
    return spark.createDataFrame(full, schemas.SELLER_ORDERS)


def ads_df(spark, rows):
    """rows: (seller_id, spend_date, spend)."""
    full = [(sid, d, 1, None if v is None else Decimal(str(v)), "GBP") for sid, d, v in rows]
    return spark.createDataFrame(full, schemas.AD_SPEND)


T = dt.datetime


def test_revenue_retention_base_month_rules(spark):
    s = sellers_df(
        spark,
        [
            ("a", D(2025, 1, 1), "X", 0.5),
            ("b", D(2025, 1, 1), "X", 0.5),
            ("c", D(2025, 2, 1), "X", 0.5),
            ("d", D(2025, 3, 1), "X", 0.5),
        ],
    )
    p = panel_df(
        spark,
        [
            ("a", D(2025, 1, 1), 0, 1, 100.0),
            ("a", D(2025, 2, 1), 1, 1, 50.0),
            ("a", D(2025, 2, 1), 1, 1, 50.0),
            ("b", D(2025, 1, 1), 0, 1, None),
            ("b", D(2025, 2, 1), 1, 1, 25.0),
            ("c", D(2025, 3, 1), 1, 1, 10.0),
            ("d", D(2025, 3, 1), 0, 1, 0.0),
            ("zz", D(2025, 1, 1), 0, 1, 999.0),
        ],
    )
    got = [
        (r["signup_month"], r["tenure_months"], r["active_sellers"], float(r["cohort_gmv"]), r["revenue_retention"])
        for r in cohorts.cohort_revenue_retention(s, p).orderBy("signup_month", "tenure_months").collect()
    ]
    assert got == [
        (D(2025, 1, 1), 0, 2, 100.0, 1.0),
        (D(2025, 1, 1), 1, 2, 75.0, 0.75),
        (D(2025, 2, 1), 1, 1, 10.0, None),
        (D(2025, 3, 1), 0, 1, 0.0, None),
    ]


def test_reconciliation_sides_and_null_gmv(spark):
    s = sellers_df(spark, [("a", D(2025, 1, 1), "X", 0.5)])
    p = panel_df(
        spark,
        [
            ("a", D(2025, 1, 1), 0, 2, 10.0),
            ("a", D(2025, 2, 1), 1, 1, None),
            ("u", D(2025, 1, 1), 0, 4, 40.0),
        ],
    )
    o = orders_df(
        spark,
        [
            (1, "a", T(2025, 1, 5), 6.0, "completed", T(2025, 1, 5, 1)),
            (2, "a", T(2025, 1, 6), 5.0, "returned", T(2025, 1, 6, 1)),
            (3, "a", T(2025, 3, 6), 3.0, "completed", T(2025, 3, 6, 1)),
            (4, "u", T(2025, 1, 6), 8.0, "completed", T(2025, 1, 6, 1)),
        ],
    )
    a = ads_df(spark, [("a", D(2025, 1, 2), 1.0)])
    rows = panel.panel_reconciliation(p, o, a, s).orderBy("month").collect()
    got = [
        (
            r["month"],
            r["in_reported"],
            r["in_order_feed"],
            r["orders_diff"],
            None if r["gmv_diff"] is None else float(r["gmv_diff"]),
            r["returns_diff"],
        )
        for r in rows
    ]
    assert got == [
        (D(2025, 1, 1), True, True, 0, 1.0, 1),
        (D(2025, 2, 1), True, False, -1, None, 0),
        (D(2025, 3, 1), False, True, 1, 3.0, 0),
    ]


def test_one_row_frames_side_by_side(spark):
    a = spark.createDataFrame([(3,)], "n long")
    b = spark.createDataFrame([(None, "x")], "t double, s string")
    assert [tuple(r) for r in scalars.side_by_side(a, b).collect()] == [(3, None, "x")]
    many = spark.createDataFrame([(1,), (2,)], "m long")
    with pytest.raises(Exception):
        scalars.side_by_side(a, many).collect()


def test_value_of_reaches_every_row(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3)], "k string, v long")
    out = df.withColumn("total", scalars.value_of(df, F.sum("v"))).orderBy("k").collect()
    assert [(r["k"], r["total"]) for r in out] == [("a", 4), ("b", 4)]


def _holt_holdout_mae(ys, a, b, k):
    train, test = ys[:-k], ys[-k:]
    level, trend = train[0], (train[1] - train[0]) if len(train) > 1 else 0.0
    for y in train[1:]:
        new = a * y + (1 - a) * (level + trend)
        trend = b * (new - level) + (1 - b) * trend
        level = new
    return sum(abs(level + h * trend - test[h - 1]) for h in range(1, k + 1)) / k
