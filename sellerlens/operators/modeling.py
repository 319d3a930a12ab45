"""Churn models: split, preparation, class weights, training and scoring.

Training is MLlib's: gradient-boosted trees and a logistic baseline, both
weighted. The driver only ever receives model parameters (feature means and
deviations, category levels, class counts, fitted models); rows stay on the
executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlens.functions.ranking import exclusive_running_sum
from sellerlens.functions.scalars import value_of
from sellerlens.operators.churn import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from sellerlens.session import ensure_checkpoint_dir

LABEL = "churned"


# --------------------------------------------------------------------------
# Stratified split
# --------------------------------------------------------------------------


def stratified_split(
    features: DataFrame,
    test_size: float = 0.25,
    seed: int = 42,
    label: str = LABEL,
    key: str = "seller_id",
) -> DataFrame:
    """Add ``split`` ('train' / 'test') keeping each class's share in both parts.

    The test set has ``ceil(test_size * n)`` rows; class ``c`` contributes
    ``floor(test_size * n_c)`` or one more, the extra rows going to the classes
    with the largest fractional remainders. Within a class the rows with the
    lowest ``xxhash64(seed, key)`` are taken, so the split depends only on the
    seed and the keys, never on partitioning. Ranks inside a class come from an
    exact distributed running count, not a one-task window.
    """
    share = Decimal(str(test_size))
    hashed = features.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))).withColumn(
        "_one", F.lit(1)
    )
    # The top 10 bits of a uniform 64-bit hash cut each class into ~1024 equal ranges.
    ranked = exclusive_running_sum(
        hashed, [label], ["_h", key], "_one", "_rank", bucket=F.shiftright(F.col("_h"), 54)
    )
    classes = features.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    exact = F.col("n_c") * F.lit(share)
    whole = Window.partitionBy(F.lit(1))
    quotas = (
        classes.withColumn("_floor", F.floor(exact))
        .withColumn("_frac", exact - F.floor(exact))
        .withColumn("_total", F.ceil(F.sum("n_c").over(whole) * F.lit(share)))
        .withColumn("_spare", F.col("_total") - F.sum("_floor").over(whole))
        .withColumn(
            "_order", F.row_number().over(whole.orderBy(F.col("_frac").desc(), F.col(label)))
        )
        .select(
            label,
            (F.col("_floor") + F.when(F.col("_order") <= F.col("_spare"), 1).otherwise(0)).alias(
                "_quota"
            ),
        )
    )
    return (
        ranked.join(F.broadcast(quotas), label)
        .withColumn(
            "split", F.when(F.col("_rank") < F.col("_quota"), "test").otherwise("train")
        )
        .drop("_h", "_one", "_rank", "_quota")
    )


# --------------------------------------------------------------------------
# Preparation: scaling and one-hot encoding fitted on training rows
# --------------------------------------------------------------------------


@dataclass
class Preparation:
    """Standardisation and one-hot levels learnt from training rows."""

    means: dict[str, float | None]
    deviations: dict[str, float]
    levels: dict[str, list[str]]

    @property
    def numeric(self) -> list[str]:
        return list(self.means)

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for col, values in self.levels.items():
            names += [f"{col}_{v}" for v in values]
        return names

    def scaled(self, col: str) -> Column:
        mean = self.means[col]
        if mean is None:
            return F.lit(None).cast("double")
        return (F.col(col).cast("double") - F.lit(mean)) / F.lit(self.deviations[col])

    def scale(self, df: DataFrame) -> DataFrame:
        """Replace numeric columns by their standardised values (NULL stays NULL)."""
        return df.withColumns({c: self.scaled(c) for c in self.numeric})

    def design(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Add the model's input vector: scaled numerics (NULL as 0) and indicators."""
        cols = {f"_x{i}": F.coalesce(self.scaled(c), F.lit(0.0)) for i, c in enumerate(self.numeric)}
        j = len(cols)
        for col, values in self.levels.items():
            for v in values:
                cols[f"_x{j}"] = F.when(F.col(col) == F.lit(v), 1.0).otherwise(0.0)
                j += 1
        names = list(cols)
        assembled = VectorAssembler(inputCols=names, outputCol=out).transform(df.withColumns(cols))
        return assembled.drop(*names)


def fit_preparation(
    train: DataFrame,
    numeric: list[str] = NUMERIC_FEATURES,
    categorical: list[str] = CATEGORICAL_FEATURES,
) -> Preparation:
    """Training means and population deviations (0 treated as 1) and sorted levels."""
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    for c in categorical:
        aggs.append(F.array_sort(F.collect_set(F.col(c))).alias(f"l_{c}"))
    row = train.agg(*aggs).first()
    means = {c: row[f"m_{c}"] for c in numeric}
    devs = {c: (row[f"s_{c}"] if row[f"s_{c}"] else 1.0) for c in numeric}
    levels = {c: list(row[f"l_{c}"] or []) for c in categorical}
    return Preparation(means, devs, levels)


def standard_scale(train: DataFrame, table: DataFrame, numeric: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Standardise ``numeric`` columns of ``table`` with training mean and population deviation."""
    prep = fit_preparation(train, numeric, [])
    return prep.scale(table)


def one_hot_encode(train: DataFrame, table: DataFrame, categorical: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """One row per seller of ``table`` and level seen in ``train``: ``feature`` and its 0/1 ``indicator``.

    Nulls and unseen values give 0 for every level of their column.
    """
    levels = fit_preparation(train, [], categorical).levels
    pairs = [
        F.struct(F.lit(f"{col}_{value}").alias("feature"), F.coalesce((F.col(col) == F.lit(value)).cast("int"), F.lit(0)).alias("indicator"))
        for col, values in levels.items()
        for value in values
    ]
    kind = "array<struct<feature: string, indicator: int>>"
    return table.select("seller_id", F.explode(F.array(*pairs).cast(kind)).alias("level")).select("seller_id", "level.*")


# --------------------------------------------------------------------------
# Class weights
# --------------------------------------------------------------------------


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Add ``tree_weight`` (negatives 1, positives n_neg / max(n_pos, 1)) and
    ``logistic_weight`` (n / (2 n_class)).
    """
    return (
        train.withColumns(
            {
                "_n": value_of(train, F.count(F.lit(1))),
                "_pos": value_of(train, F.count_if(F.col(label) == 1)),
                "_neg": value_of(train, F.count_if(F.col(label) == 0)),
            }
        )
        .withColumn(
            "tree_weight",
            F.when(F.col(label) == 1, F.col("_neg") / F.greatest(F.col("_pos"), F.lit(1))).otherwise(
                F.lit(1.0)
            ).cast("double"),
        )
        .withColumn(
            "logistic_weight",
            (
                F.col("_n")
                / (F.lit(2.0) * F.when(F.col(label) == 1, F.col("_pos")).otherwise(F.col("_neg")))
            ).cast("double"),
        )
        .drop("_n", "_pos", "_neg")
    )


# --------------------------------------------------------------------------
# Training and scoring
# --------------------------------------------------------------------------


@dataclass
class ChurnModel:
    """A fitted classifier with the preparation it was trained on."""

    kind: str
    preparation: Preparation
    model: GBTClassificationModel | LogisticRegressionModel

    def score(self, table: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (churn probability) and ``prediction`` (score >= threshold)."""
        designed = self.preparation.design(table, "_features")
        m = self.model.copy()
        m.setFeaturesCol("_features")
        m.setProbabilityCol("_prob")
        m.setRawPredictionCol("_raw")
        m.setPredictionCol("_pred")
        out = m.transform(designed)
        score = vector_to_array(F.col("_prob")).getItem(1)
        return (
            out.withColumn("score", score)
            .withColumn("prediction", (F.col("score") >= threshold).cast("int"))
            .drop("_features", "_prob", "_raw", "_pred")
        )

    def importances(self) -> list[tuple[str, float]]:
        """Impurity importances per encoded feature (tree models only), summing to 1."""
        imp = self.model.featureImportances.toArray()
        return list(zip(self.preparation.feature_names, [float(v) for v in imp]))


def _training_rows(train: DataFrame, prep: Preparation, label: str) -> DataFrame:
    weighted = class_weights(train, label)
    return prep.design(weighted, "features").withColumn("_label", F.col(label).cast("double"))


def train_gbt(
    train: DataFrame,
    n_trees: int = 200,
    depth: int = 3,
    learning_rate: float = 0.06,
    seed: int = 42,
    label: str = LABEL,
    numeric: list[str] = NUMERIC_FEATURES,
) -> ChurnModel:
    """Weighted gradient-boosted trees on standardised numerics and one-hot levels."""
    ensure_checkpoint_dir(train.sparkSession)
    prep = fit_preparation(train, numeric)
    rows = _training_rows(train, prep, label).select("features", "_label", "tree_weight").persist()
    try:
        gbt = GBTClassifier(
            featuresCol="features",
            labelCol="_label",
            weightCol="tree_weight",
            maxIter=n_trees,
            maxDepth=depth,
            stepSize=learning_rate,
            seed=seed,
            featureSubsetStrategy="all",
            checkpointInterval=10,
        )
        model = gbt.fit(rows)
    finally:
        rows.unpersist()
    return ChurnModel("gradient_boosting", prep, model)


def train_logistic(train: DataFrame, c: float = 1.0, max_iter: int = 1000, label: str = LABEL) -> ChurnModel:
    """Class-balanced logistic regression with an L2 penalty of strength ``c``.

    The penalty ``|w|^2 / 2`` against the weighted loss *summed* over rows is
    MLlib's mean-loss objective with ``regParam = 1 / (c * sum of weights)``;
    the balanced weights sum to the number of training rows.
    """
    prep = fit_preparation(train)
    rows = _training_rows(train, prep, label).select("features", "_label", "logistic_weight").persist()
    try:
        total_weight = rows.agg(F.sum("logistic_weight")).first()[0] or 1.0
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="_label",
            weightCol="logistic_weight",
            maxIter=max_iter,
            regParam=1.0 / (c * total_weight),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            tol=1e-10,
        )
        model = lr.fit(rows)
    finally:
        rows.unpersist()
    return ChurnModel("logistic_regression", prep, model)


def feature_importance(spark: SparkSession, model: ChurnModel, k: int = 10) -> DataFrame:
    """Top-``k`` encoded features by importance, ties by name."""
    rows = model.importances()
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.orderBy(F.col("importance").desc(), F.col("feature")).limit(k)
