"""Adjusted lift, return rate tests and expected GMV against plain versions."""

from __future__ import annotations

import datetime as dt
import os
from fractions import Fraction
from math import ceil, comb

import numpy as np
import pandas as pd
import pytest

from sellerlens import schemas
from sellerlens.operators.adjustment import adjusted_lift
from sellerlens.operators.returns import flag_discoveries, return_rate_outliers
from sellerlens.plans.lifecycle import run_high_potential_sellers
from sellerlens.sources.tables import read_table


def plain_lift(ab: pd.DataFrame, sellers: pd.DataFrame) -> list[float]:
    """Least squares over one row per seller, with the robust error of the lift."""
    ab = ab.drop_duplicates("seller_id")
    ab = ab[ab["group"].isin(["control", "treatment"]) & ab["gmv_90d"].notna()]
    q = ab[["seller_id"]].merge(sellers.drop_duplicates("seller_id"), "left", "seller_id")["seller_quality"].to_numpy(float)
    x = [np.ones(len(ab)), (ab["group"] == "treatment").to_numpy(float), np.nan_to_num(q), np.isnan(q).astype(float)]
    for c in ("category", "country", "tier"):
        x += [(ab[c] == v).to_numpy(float) for v in sorted(ab[c].unique())[1:]]
    x = np.column_stack([col for col in x if col.any()])
    y = ab["gmv_90d"].to_numpy(float)
    inverse = np.linalg.inv(x.T @ x)
    weights = inverse @ x.T @ y
    e = y - x @ weights
    n, k = x.shape
    error = np.sqrt((n / (n - k) * inverse @ (x.T * e**2) @ x @ inverse)[1, 1])
    return [weights[1], error, weights[1] - 1.96 * error, weights[1] + 1.96 * error]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_adjusted_lift_against_plain_least_squares(spark, request, tables):
    folder = request.getfixturevalue(tables)
    ab, sellers = read_table(spark, folder, "ab_test"), read_table(spark, folder, "sellers")
    got = adjusted_lift(ab, sellers).collect()
    assert len(got) == 1
    assert list(got[0])[2:] == pytest.approx(plain_lift(ab.toPandas(), sellers.toPandas()), rel=1e-8)
    swapped = ab.replace({"control": "treatment", "treatment": "control"}, subset=["group"])
    other = adjusted_lift(swapped, sellers).first()
    assert (other.n_control, other.n_treatment) == (got[0].n_treatment, got[0].n_control)
    assert (-other.adjusted_lift, other.std_error) == pytest.approx((got[0].adjusted_lift, got[0].std_error))


def test_no_adjusted_lift_if_undetermined(spark):
    sellers = spark.createDataFrame([], schemas.SELLERS)
    # Made-up sellers: all treated ones in one country, none treated, too few, none at all.
    confounded = [(f"S{i}", "a", "UK" if i % 2 else "DE", "t", "treatment" if i % 2 else "control", float(i), True) for i in range(9)]
    for rows in (confounded, [r for r in confounded if r[4] == "control"], confounded[:2], []):
        got = adjusted_lift(spark.createDataFrame(rows, schemas.AB_TEST), sellers).first()
        assert got.n_control + got.n_treatment == len(rows) and list(got)[2:] == [None] * 4


def test_return_rates_against_exact_chances(spark):
    # Made-up sellers: (category, orders, returns).
    shops = [("a", 40, 3), ("a", 50, 20), ("a", 30, 0), ("a", 25, 4), ("b", 10, 2), ("c", 7, 0), ("c", 9, 9), (None, 5, 1), ("a", 0, 0)]
    sellers = spark.createDataFrame(
        [(f"S{i}", None, None, None, c, None, None, None) for i, (c, _, _) in enumerate(shops)] * 2, schemas.SELLERS
    )
    month = dt.date(2025, 1, 1)
    panel = spark.createDataFrame([(f"S{i}", month, 0, o, None, r, None, True, None) for i, (_, o, r) in enumerate(shops)] * 2, schemas.MONTHLY_METRICS)
    got = {r.seller_id: r for r in return_rate_outliers(panel, sellers).collect()}
    expected = {}
    for i, (c, n, k) in enumerate(shops):
        peers = [(o, r) for j, (d, o, r) in enumerate(shops) if d == c and j != i and o]
        if c and n:
            p = Fraction(sum(r for _, r in peers), sum(o for o, _ in peers)) if peers else None
            expected[f"S{i}"] = None if p is None else float(sum(comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k, n + 1)))
    assert got.keys() == expected.keys() and got["S4"].p_value is got["S4"].peer_rate is expected.pop("S4") is None
    assert {s: got[s].p_value for s in expected} == pytest.approx(expected, rel=1e-9)
    assert {s for s, r in got.items() if r.flagged} == {"S1", "S6"}


def test_share_of_false_alarms(spark):
    rng = np.random.default_rng(5)
    values = [*(rng.random(300) ** 3).round(4).tolist(), None, None]
    tests = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, p_value double")
    known = sorted(v for v in values if v is not None)
    cut = max(v for v in known if v <= 0.05 * sum(u <= v for u in known) / len(known))
    got = {r.id for r in flag_discoveries(tests).filter("flagged").collect()}
    assert got == {i for i, v in enumerate(values) if v is not None and v <= cut} and len(got) > 20
    assert flag_discoveries(tests.filter("p_value > 0.5 or p_value is null")).filter("flagged").count() == 0


def test_expected_gmv_ranks_sellers_as_june_does(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = run_high_potential_sellers(spark, folder).toPandas()
    assert got["seller_id"].is_unique and (got["expected_gmv"] >= 0).all()
    best = got.sort_values(["expected_gmv", "seller_id"], ascending=[False, True])["seller_id"][: ceil(len(got) / 10)]
    assert set(got[got["high_potential"]]["seller_id"]) == set(best)
    june = read_table(spark, folder, "monthly_metrics").filter("month = '2026-06-01'").toPandas().drop_duplicates("seller_id")
    gmv = got.merge(june, "left", "seller_id")["gmv"].astype(float).fillna(0)
    correlation = gmv.rank().corr(got["expected_gmv"].rank())
    assert correlation >= 0.4, correlation


def test_expected_gmv_on_odd_tables(spark, odd):
    got = run_high_potential_sellers(spark, odd).toPandas()
    assert got["seller_id"].is_unique and got["high_potential"].sum() == ceil(len(got) / 10)
