"""Young sellers scored by the GMV that they will reach after onboarding."""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.ranking import exclusive_running_sum
from sellerlens.functions.scalars import value_of
from sellerlens.operators.modeling import fit_preparation
from sellerlens.session import ensure_checkpoint_dir
from sellerlens.sources.tables import distinct_panel, distinct_sellers

FIRST_MONTHS = 4
LAST_TENURE = 9
ATTRIBUTES = ["category", "country", "tier"]
NUMERIC = [
    *[f"{what}_{t}" for what in ("gmv", "orders") for t in range(FIRST_MONTHS)],
    "returns", "ads_spend", "months_active", "seller_quality",
]


def early_months(panel: DataFrame, sellers: DataFrame, as_of: str) -> DataFrame:
    """Sellers with a row in their first four months: what these show, and the ``target`` GMV of the six after.

    Only months before ``as_of`` count. One grouped pass over the panel yields both.
    """
    first = F.col("tenure_months") < FIRST_MONTHS
    rows = distinct_panel(panel.select("seller_id", "month", "tenure_months", "orders", "gmv", "returns", "ads_spend")).filter(
        (F.col("month") < F.lit(as_of).cast("date")) & F.col("tenure_months").between(0, LAST_TENURE)
    )

    def total(column: str, where):
        return F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0)).cast("double")

    by_month = [total(what, F.col("tenure_months") == t).alias(f"{what}_{t}") for what in ("gmv", "orders") for t in range(FIRST_MONTHS)]
    history = rows.groupBy("seller_id").agg(
        *by_month, total("returns", first).alias("returns"), total("ads_spend", first).alias("ads_spend"),
        F.count_if(first).alias("months_active"), total("gmv", ~first).alias("target"),
    )
    attributes = distinct_sellers(sellers).select("seller_id", "signup_month", *ATTRIBUTES, "seller_quality")
    return history.filter("months_active > 0").join(attributes, "seller_id")


def expected_gmv(train: DataFrame, young: DataFrame, trees: int = 60, depth: int = 7, seed: int = 42) -> DataFrame:
    """Add ``expected_gmv`` to ``young``: the target that a random forest predicts.

    Without any seller to learn from it is 0.
    """
    preparation = fit_preparation(train, NUMERIC, ATTRIBUTES)
    rows = preparation.design(train).select("features", "target").persist()
    try:
        if rows.isEmpty():
            return young.withColumn("expected_gmv", F.lit(0.0))
        forest = RandomForestRegressor(
            labelCol="target", predictionCol="predicted", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=seed
        ).fit(rows)
    finally:
        rows.unpersist()
    scored = forest.transform(preparation.design(young))
    return scored.withColumn("expected_gmv", F.greatest("predicted", F.lit(0.0))).drop("features", "predicted")


def high_potential_sellers(panel: DataFrame, sellers: DataFrame, as_of: str) -> DataFrame:
    """Sellers between four and nine months old with their expected GMV; the top tenth is marked.

    The model learns from sellers whose tenth month is complete. Of sellers
    with equal expectations the one with the smaller ``seller_id`` comes first.
    """
    ensure_checkpoint_dir(panel.sparkSession)
    known = early_months(panel, sellers, as_of).checkpoint()

    def months_before(n: int):
        return F.add_months(F.lit(as_of).cast("date"), -n)

    train = known.filter(F.col("signup_month") <= months_before(LAST_TENURE + 1))
    young = known.filter((F.col("signup_month") > months_before(LAST_TENURE + 1)) & (F.col("signup_month") <= months_before(FIRST_MONTHS)))
    scored = expected_gmv(train, young).select("seller_id", *ATTRIBUTES, "expected_gmv").checkpoint()
    ordered = scored.withColumns({"below_best": -F.col("expected_gmv"), "one": F.lit(1)})
    ranked = exclusive_running_sum(ordered, [], ["below_best", "seller_id"], "one")
    top = F.ceil(value_of(scored, F.count(F.lit(1))) / 10)
    return ranked.select("seller_id", *ATTRIBUTES, "expected_gmv", (F.col("before") < top).alias("high_potential"))
