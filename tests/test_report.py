"""Report sections on hand-built rows, and known results of one example marketplace."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from sellerlens import schemas
from sellerlens.functions.rounding import round_exact
from sellerlens.operators import experiment, modeling
from sellerlens.plans import report
from tests.test_small_cases import panel_df, sellers_df

D = dt.date

TOTAL_GMV = [
    17727.7, 42747.1, 59032.8, 84640.3, 90829.2, 109719.7, 170103.7, 206993.3, 247032.2, 278000.1, 297163.9, 334421.5, 332325.1,
    390207.5, 455678.7, 447531.5, 504714.1, 560621.3, 596207.6, 618790.0, 645105.7, 679874.5, 708085.7, 691270.5, 752479.5,
    788152.5, 826150.0, 886334.6, 951197.7,
]
FMCG_GMV = [
    1989.7, 1729.4, 5405.9, 8061.7, 9196.1, 13889.2, 17832.3, 20857.3, 27033.7, 26838.2, 33814.8, 31672.9, 33384.8, 39073.1,
    45341.1, 47616.2, 50252.4, 57334.7, 68996.8, 64166.8, 76022.0, 71791.6, 89824.5, 76425.8, 79541.1, 83346.9, 94969.0,
    113107.1, 113016.0,
]


def test_rates_round_by_their_stored_value(spark):
    rates = [(18 / 32, 0.562), (0.8095, 0.809), (0.6585, 0.658), (0.7255, 0.726), (0.8475, 0.848), (1.0, 1.0), (0.0, 0.0), (None, None)]
    found = spark.createDataFrame(rates, "x double, expected double").select(round_exact("x", 3).alias("r"), "expected").collect()
    assert [r.r for r in found] == [r.expected for r in found]


def test_cohort_section(spark):
    month, later = D(2025, 1, 1), D(2025, 3, 1)
    ids = [f"s{i:02}" for i in range(42)]
    sellers = sellers_df(spark, [(s, month, "B" if i % 2 else "A", 0.5) for i, s in enumerate(ids)] + [("z", later, "C", 0.5)])
    rows = [(s, month, 0, 1, 1.0) for s in ids] + [(s, D(2025, 2, 1), 1, 1, 1.0) for s in ids[:34]]
    cohort = report.cohort_section(sellers, panel_df(spark, rows), "2026-06-01").first().cohort
    assert cohort.months == ["2025-01-01"] and cohort.tenure_cols == list(range(10))
    assert cohort.matrix == [[1.0, 0.809] + [None] * 8]
    assert cohort.cohort_sizes == {"2025-01-01": 42, "2025-03-01": 1}
    # Nobody is left at the checkpoint, so the categories tie and stand in ascending order.
    assert [(c.category, c.cohort_size, c.retention_rate) for c in cohort.category_retention_m3] == [("A", 21, 0.0), ("B", 21, 0.0), ("C", 1, 0.0)]


def arms(spark, control: tuple[int, int], treatment: tuple[int, int]):
    """An experiment with (activated, sellers) per arm."""
    rows = [
        (f"{group}{i}", "Beauty", "UK", "Plus", group, float(i % 7), i < active)
        for group, (active, n) in (("control", control), ("treatment", treatment))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, schemas.AB_TEST)


def test_activation_of_the_example(spark):
    ab = arms(spark, (156, 220), (215, 259))
    lift, chi = experiment.ab_rate_lift(ab).first(), experiment.ab_chi_square(ab).first()
    assert (lift.control_rate, lift.treatment_rate, lift.rel_lift_pct) == (0.7091, 0.8301, 17.07)
    assert (lift.abs_lift_pp, lift.ci_95_low_pp, lift.ci_95_high_pp) == pytest.approx((12.1, 4.59, 19.61), abs=0.005)
    assert chi.chi2_stat == 9.296 and chi.p_value == pytest.approx(0.0023, abs=5e-5) and chi.significant_at_5pct
    section = report.experiment_section(ab).first().ab_test
    assert tuple(section.sample_size) == (220, 259)
    assert section.activation_test.chi2_stat == 9.296
    assert [s.category for s in section.segment_breakdown] == ["Beauty"]


def test_importances_break_ties_by_name(spark):
    class Fitted:
        def importances(self):
            return [("b", 0.3), ("a", 0.3), ("c", 0.4), ("d", 0.0)]

    assert [tuple(r) for r in modeling.feature_importance(spark, Fitted(), 3).collect()] == [("c", 0.4), ("a", 0.3), ("b", 0.3)]
