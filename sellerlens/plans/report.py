"""The dashboard report: every analysis packed into one nested row and one JSON document.

Each section is a one-row DataFrame built with aggregate functions
(``collect_list``, ``map_from_entries``, ``struct``) over results that are
already small: one row per cohort, segment, model, feature, leaderboard
place or series month. The one-row sections are placed side by side as
scalar subqueries (no join) and written with Spark's JSON writer, keeping
NULL fields.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.rounding import round_exact
from sellerlens.functions.scalars import side_by_side
from sellerlens.operators import churn, cohorts, experiment, kpis, modeling
from sellerlens.operators.forecast import segment_forecasts
from sellerlens.plans.defaults import AS_OF, FOCUS
from sellerlens.plans.models import compare_models, risk_leaderboard, split_features
from sellerlens.session import fresh_location
from sellerlens.sources.tables import read_table

REPORT_TENURE = 9


def _iso(col) -> F.Column:
    return F.date_format(col, "yyyy-MM-dd")


def cohort_section(sellers: DataFrame, panel: DataFrame, as_of: str, max_tenure: int = REPORT_TENURE) -> DataFrame:
    """Months, tenure columns, matrix (3 places, NULL where empty), sizes, month-3 retention."""
    wide = cohorts.retention_matrix(sellers, panel, max_tenure)
    cells = [round_exact(f"m{k}", 3) for k in range(max_tenure + 1)]
    rows = wide.select(F.struct(F.col("signup_month").alias("m"), F.array(*cells).alias("r")).alias("row"))
    matrix = rows.agg(F.array_sort(F.collect_list("row")).alias("rows")).select(
        F.transform("rows", lambda r: _iso(r["m"])).alias("months"),
        F.array(*[F.lit(k) for k in range(max_tenure + 1)]).alias("tenure_cols"),
        F.transform("rows", lambda r: r["r"]).alias("matrix"),
    )
    sizes = cohorts.cohort_sizes(sellers).agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct(_iso(F.col("signup_month")), F.col("cohort_size"))))
        ).alias("cohort_sizes")
    )
    checkpoint = cohorts.checkpoint_retention(sellers, panel, as_of).select(
        F.struct("category", "cohort_size", "active_at_checkpoint", "retention_rate").alias("c")
    )
    by_category = checkpoint.agg(
        F.array_sort(
            F.collect_list(F.struct((-F.col("c.retention_rate")).alias("k"), F.col("c.category").alias("k2"), F.col("c")))
        ).alias("l")
    ).select(F.transform("l", lambda e: e["c"]).alias("category_retention_m3"))
    return side_by_side(matrix, sizes, by_category).select(
        F.struct("months", "tenure_cols", "matrix", "cohort_sizes", "category_retention_m3").alias("cohort")
    )


def experiment_section(ab: DataFrame) -> DataFrame:
    """Sample sizes, GMV mean test with power and MDE, activation test, category segments."""
    m = experiment.arm_moments(ab)
    mean_cols = experiment.mean_test_columns()
    head = m.select(
        F.struct(F.col("rows1").alias("control"), F.col("rows2").alias("treatment")).alias("sample_size"),
        F.struct(
            *mean_cols,
            experiment.power_column().alias("power_observed"),
            experiment.mde_column().alias("mde_at_80pct_power"),
        ).alias("gmv_90d_test"),
        F.struct(*experiment.rate_test_columns()).alias("activation_test"),
    )
    segments = experiment.ab_segments(ab, "category").select(F.struct("*").alias("s")).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("s.category").alias("k"), F.col("s")))),
            lambda e: e["s"],
        ).alias("segment_breakdown")
    )
    return side_by_side(head, segments).select(
        F.struct("sample_size", "gmv_90d_test", "activation_test", "segment_breakdown").alias("ab_test")
    )


def churn_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per model, top-10 importances, top-15 risk leaderboard, base rate."""
    data = split_features(spark, tables_dir)
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    gbt = modeling.train_gbt(train)
    comparison = compare_models(train, test, gbt)
    results = comparison.agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.col("model"),
                    F.struct(
                        "roc_auc",
                        "precision",
                        "recall",
                        "f1",
                        F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"),
                        "test_churn_rate",
                        "n_test",
                    ),
                )
            )
        ).alias("model_results")
    )
    importances = modeling.feature_importance(spark, gbt, 10).agg(
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.struct((-F.col("importance")).alias("k"), F.col("feature").alias("k2"), F.struct("feature", "importance").alias("v"))
                )
            ),
            lambda e: e["v"],
        ).alias("feature_importance")
    )
    board = risk_leaderboard(gbt.score(data)).agg(
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        (-F.col("churn_risk_score")).alias("k"),
                        F.col("seller_id").alias("k2"),
                        F.struct("seller_id", "category", "country", "tier", "churn_risk_score").alias("v"),
                    )
                )
            ),
            lambda e: e["v"],
        ).alias("at_risk_leaderboard")
    )
    base = churn.churn_base_rate(data)
    return side_by_side(results, importances, board, base).select(
        F.struct(
            "model_results", "feature_importance", "at_risk_leaderboard", "churn_rate_observed", "n_sellers_scored"
        ).alias("health_model")
    )


def forecast_section(panel: DataFrame, sellers: DataFrame, as_of: str, focus: str) -> DataFrame:
    """Per series (total and the focus category): parameters, history, fitted, forecast, trend."""
    rows = segment_forecasts(panel, sellers, as_of).filter(F.col("series").isin("total", focus))

    def values(kind: str):
        return F.map_from_entries(
            F.array_sort(
                F.collect_list(F.when(F.col("kind") == kind, F.struct(_iso(F.col("month")), F.col("value"))))
            )
        ).alias(kind)

    per_series = rows.groupBy("series").agg(
        F.struct(F.first("alpha").alias("alpha"), F.first("beta").alias("beta"), F.first("holdout_mae").alias("holdout_mae")).alias("params"),
        values("history"),
        values("fitted"),
        values("forecast"),
        F.first("trend_per_month").alias("trend_per_month"),
    )
    label = F.when(F.col("series") == "total", F.lit("total")).otherwise(F.lower(F.col("series")))
    return per_series.agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(label, F.struct("params", "history", "fitted", "forecast", "trend_per_month"))
            )
        ).alias("forecast")
    )


def kpi_section(sellers: DataFrame, panel: DataFrame, as_of: str, focus: str) -> DataFrame:
    return kpis.kpi_summary(sellers, panel, as_of, focus).select(F.struct("*").alias("kpis"))


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "sellers"),
        read_table(spark, tables_dir, "monthly_metrics"),
        read_table(spark, tables_dir, "ab_test"),
    )


def run_cohort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's cohort section."""
    sellers, panel, _ = _inputs(spark, tables_dir)
    return cohort_section(sellers, panel, AS_OF)


def run_experiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's experiment section."""
    return experiment_section(read_table(spark, tables_dir, "ab_test"))


def run_churn_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's churn-model section."""
    return churn_section(spark, tables_dir)


def run_forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's forecast section."""
    sellers, panel, _ = _inputs(spark, tables_dir)
    return forecast_section(panel, sellers, AS_OF, FOCUS)


def build_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = AS_OF,
    focus: str = FOCUS,
    generated_at: str | None = None,
) -> DataFrame:
    """All sections as one nested row, dated ``generated_at`` or else today."""
    sellers, panel, ab = _inputs(spark, tables_dir)
    return (
        side_by_side(
            kpi_section(sellers, panel, as_of, focus),
            cohort_section(sellers, panel, as_of),
            experiment_section(ab),
            churn_section(spark, tables_dir),
            forecast_section(panel, sellers, as_of, focus),
        )
        .select(F.lit(generated_at or dt.date.today().isoformat()).alias("generated_at"), "kpis", "cohort", "ab_test", "health_model", "forecast")
    )


def write_report(report: DataFrame, path: str) -> None:
    """Write the one-row report as a single JSON document, NULL fields kept."""
    report.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def run_dashboard_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Build the whole dashboard report, write it as JSON and return the document read back."""
    target = path or fresh_location(spark, "dashboard_report")
    report = build_report(spark, tables_dir)
    write_report(report, target)
    return spark.read.schema(report.schema).json(target)


