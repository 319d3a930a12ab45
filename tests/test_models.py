"""Split, preparation, weights, AUC and model tests on small hand-built rows."""

from __future__ import annotations

import math
import random

import pytest

from sellerlens.operators import modeling


def _labelled(spark, n_pos, n_neg):
    rows = [(f"S{i:05d}", 1) for i in range(n_pos)] + [(f"S{n_pos + i:05d}", 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, "seller_id string, churned int")


@pytest.mark.parametrize("n_pos,n_neg", [(7, 13), (1, 0), (3, 3), (250, 1000), (0, 5)])
def test_split_quotas(spark, n_pos, n_neg):
    df = modeling.stratified_split(_labelled(spark, n_pos, n_neg))
    counts = {(r["churned"], r["split"]): r["count"] for r in df.groupBy("churned", "split").count().collect()}
    n = n_pos + n_neg
    test_total = sum(v for (c, s), v in counts.items() if s == "test")
    assert test_total == math.ceil(0.25 * n)
    for c, n_c in ((1, n_pos), (0, n_neg)):
        t = counts.get((c, "test"), 0)
        assert t in (math.floor(0.25 * n_c), math.ceil(0.25 * n_c))
        assert t + counts.get((c, "train"), 0) == n_c


def test_split_ignores_partitioning(spark):
    base = _labelled(spark, 120, 380)
    a = {r["seller_id"]: r["split"] for r in modeling.stratified_split(base.repartition(1)).collect()}
    b = {r["seller_id"]: r["split"] for r in modeling.stratified_split(base.repartition(7)).collect()}
    assert a == b
    c = {r["seller_id"]: r["split"] for r in modeling.stratified_split(base, seed=7).collect()}
    assert c != a


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))



def _brute_bins(rows, bins):
    """rows: (group, seller_id, score, churned); returns {(group, bin): (n, churn_rate)}."""
    out = {}
    for g in sorted({r[0] for r in rows}):
        mine = sorted((r for r in rows if r[0] == g and r[2] is not None), key=lambda r: (r[2], r[1]))
        n = len(mine)
        for i, r in enumerate(mine):
            b = i * bins // n + 1
            cnt, pos = out.get((g, b), (0, 0))
            out[(g, b)] = (cnt + 1, pos + r[3])
    return {k: (c, round(p / c, 4)) for k, (c, p) in out.items()}


def test_scale_constant_column_and_nulls(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0)], "x double, c double")
    out = modeling.standard_scale(df, df, ["x", "c"]).collect()
    assert [r["c"] for r in out] == [0.0, 0.0, 0.0]
    assert [r["x"] for r in out] == [-1.0, 1.0, None]


def test_one_hot_unseen_level_is_all_zero(spark):
    train = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "category string, v double")
    prep = modeling.fit_preparation(train, ["v"], ["category"])
    assert prep.feature_names == ["v", "category_a", "category_b"]
    table = spark.createDataFrame([("zz", 1.5), (None, 1.5)], "category string, v double")
    vecs = [r["features"].toArray().tolist() for r in prep.design(table).collect()]
    assert vecs == [[0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]


def test_class_weights(spark):
    w = modeling.class_weights(_labelled(spark, 2, 6)).collect()
    tree = {r["churned"]: r["tree_weight"] for r in w}
    logit = {r["churned"]: r["logistic_weight"] for r in w}
    assert tree == {1: 3.0, 0: 1.0}
    assert logit == {1: 2.0, 0: pytest.approx(8 / 12)}
    assert sum(r["logistic_weight"] for r in w) == pytest.approx(8)


def _planted(spark, n=400, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        q = rng.random()
        churned = int(rng.random() < (0.8 if q < 0.3 else 0.1))
        rows.append(
            (f"S{i:05d}", rng.random(), 0.0, rng.random(), 0.1, rng.random(), 4, 0.0, q,
             rng.choice(["A", "B"]), "UK", "Standard", churned)
        )
    schema = (
        "seller_id string, avg_gmv double, gmv_std double, avg_orders double, return_rate double, "
        "avg_ads_spend double, months_observed bigint, gmv_trend double, seller_quality double, "
        "category string, country string, tier string, churned int"
    )
    return spark.createDataFrame(rows, schema)
