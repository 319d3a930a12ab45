"""Experiment analysis: enrolment, outcome building and two-arm tests.

All tests are computed from per-arm moments gathered in **one** grouped
aggregate (``count``, ``avg``, ``var_samp``, ``count_if``), so a readout for
any number of segments or experiments costs a single shuffle of partial
aggregates; no arm is ever materialised as a sample. Distribution tails are
applied afterwards, on one row per segment.

Arm 1 is ``control`` and arm 2 is ``treatment``; the labels are matched
exactly (case-sensitive, no trimming) and every other label, including NULL,
is ignored. Undefined statistics (an empty arm, a zero variance, a zero
control mean) come out as NULL rather than errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.distributions import (
    chi2_1df_upper_tail,
    normal_cdf,
    normal_quantile,
    student_t_two_sided_p,
)
from sellerlens.functions.rounding import round_half_even
from sellerlens.sources.tables import distinct_experiment, distinct_panel, distinct_sellers

CONTROL = "control"
TREATMENT = "treatment"


# --------------------------------------------------------------------------
# Building an experiment from seller tables
# --------------------------------------------------------------------------


def assignment_group(seller_id: Column, salt: str = "onboarding:") -> Column:
    """Stable arm: 'control' when the first hex digit of md5(salt + id) is 0-7."""
    first_hex = F.substring(F.md5(F.concat(F.lit(salt), seller_id)), 1, 1)
    return F.when(first_hex.isin(*"01234567"), F.lit(CONTROL)).otherwise(F.lit(TREATMENT))


def experiment_assign(
    sellers: DataFrame, as_of: str, lookback: int = 6, salt: str = "onboarding:"
) -> DataFrame:
    """Enrol sellers who signed up in the ``lookback`` months up to ``as_of``.

    Enrolment is inclusive: ``signup_month >= as_of - lookback months``, so the
    default covers seven signup cohorts. The arm is a hash of the seller id,
    so a seller keeps its arm across runs and partitionings.
    """
    cutoff = F.add_months(F.lit(as_of).cast("date"), -lookback)
    return (
        distinct_sellers(sellers)
        .filter(F.col("signup_month") >= cutoff)
        .select(
            "seller_id",
            "signup_month",
            "category",
            "country",
            "tier",
            assignment_group(F.col("seller_id"), salt).alias("group"),
        )
    )


def early_gmv(enrolled: DataFrame, panel: DataFrame, max_tenure: int = 2) -> DataFrame:
    """GMV over tenure months 0..``max_tenure`` per enrolled seller, 0 without rows."""
    early = (
        distinct_panel(panel.filter(F.col("tenure_months").between(0, max_tenure)))
        .groupBy("seller_id")
        .agg(F.sum("gmv").alias("early_gmv"))
    )
    return enrolled.join(early, "seller_id", "left").select(
        "seller_id",
        "group",
        F.coalesce(F.col("early_gmv"), F.lit(0)).cast("double").alias("gmv_90d"),
    )


def activation_flag(sellers: DataFrame, orders: DataFrame, days: int = 14) -> DataFrame:
    """True when a seller has any order in ``[signup_ts, signup_ts + days)``.

    Orders are first reduced to the first and last order instant per seller and
    calendar day. With a window of at least one day that is exact: a day
    overlapping the window's start qualifies when its last order is at or
    after signup, a day overlapping its end when its first order is before
    the end, and a day inside when it has any order. The reduction bounds the
    rows per seller by the number of days of history, so a seller holding a
    third of all orders no longer dominates the join.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    per_day = (
        orders.groupBy("seller_id", F.to_date("order_ts").alias("order_day"))
        .agg(F.min("order_ts").alias("first_ts"), F.max("order_ts").alias("last_ts"))
    )
    s = distinct_sellers(sellers).select("seller_id", "signup_ts").alias("s")
    d = per_day.alias("d")
    window_end = F.col("s.signup_ts") + F.make_dt_interval(F.lit(days))
    cond = (
        (F.col("s.seller_id") == F.col("d.seller_id"))
        & (F.col("d.last_ts") >= F.col("s.signup_ts"))
        & (F.col("d.first_ts") < window_end)
        # prunes the join to days that can overlap the window
        & (F.col("d.order_day") >= F.to_date(F.col("s.signup_ts")))
        & (F.col("d.order_day") <= F.to_date(window_end))
    )
    hits = s.join(d, cond, "left").groupBy(F.col("s.seller_id").alias("seller_id")).agg(
        (F.count(F.col("d.seller_id")) > 0).alias("activated")
    )
    return hits


def experiment_table(
    sellers: DataFrame,
    panel: DataFrame,
    orders: DataFrame,
    as_of: str,
    lookback: int = 6,
    activation_days: int = 14,
) -> DataFrame:
    """Stand-in experiment table built from seller tables: enrolment, outcome and flag."""
    enrolled = experiment_assign(sellers, as_of, lookback)
    outcome = early_gmv(enrolled, panel)
    # Nobody enrolled signed up before the cutoff, so earlier orders can't count.
    cutoff = F.add_months(F.lit(as_of).cast("date"), -lookback)
    activated = activation_flag(
        distinct_sellers(sellers).join(enrolled.select("seller_id"), "seller_id", "left_semi"),
        orders.filter(F.col("order_ts") >= cutoff.cast("timestamp_ntz")),
        activation_days,
    )
    return (
        enrolled.join(outcome.drop("group"), "seller_id")
        .join(activated, "seller_id", "left")
        .select(
            "seller_id",
            "category",
            "country",
            "tier",
            "group",
            "gmv_90d",
            F.coalesce(F.col("activated"), F.lit(False)).alias("activated"),
        )
    )


# --------------------------------------------------------------------------
# Arm moments
# --------------------------------------------------------------------------


def arm_moments(
    ab: DataFrame,
    metric: str = "gmv_90d",
    flag: str = "activated",
    by: Sequence[str] = (),
    group_col: str = "group",
) -> DataFrame:
    """Per-arm counts, means, variances and successes in one aggregate.

    Columns: ``rows1, rows2`` (rows per arm), ``n1, m1, v1, n2, m2, v2`` (count,
    mean and sample variance of non-null metric values), ``x1, x2`` (flag true),
    ``n_all, sd_all`` (non-null metric values and their sample deviation over
    all rows, whatever the group). Grouped by ``by`` when given, NULL keys
    dropped.
    """
    g = F.col(group_col)
    c1 = g == F.lit(CONTROL)
    c2 = g == F.lit(TREATMENT)
    y = F.col(metric).cast("double")
    f = F.col(flag)
    aggs = [
        F.count_if(c1).alias("rows1"),
        F.count_if(c2).alias("rows2"),
        F.count(F.when(c1, y)).alias("n1"),
        F.avg(F.when(c1, y)).alias("m1"),
        F.var_samp(F.when(c1, y)).alias("v1"),
        F.count(F.when(c2, y)).alias("n2"),
        F.avg(F.when(c2, y)).alias("m2"),
        F.var_samp(F.when(c2, y)).alias("v2"),
        F.count_if(c1 & f).alias("x1"),
        F.count_if(c2 & f).alias("x2"),
        F.count(y).alias("n_all"),
        F.stddev_samp(y).alias("sd_all"),
    ]
    data = distinct_experiment(ab)
    if by:
        for k in by:
            data = data.filter(F.col(k).isNotNull())
        return data.groupBy(*by).agg(*aggs)
    return data.agg(*aggs)


# --------------------------------------------------------------------------
# Tests on moments
# --------------------------------------------------------------------------


def _n(c: str) -> Column:
    return F.col(c).cast("double")


def _div(num: Column, den: Column) -> Column:
    """Division that is NULL, not an error, on a zero or NULL divisor."""
    return F.try_divide(num, F.when(den != 0, den))


def mean_test_columns(prefix: str = "") -> list[Column]:
    """Welch test, interval and effect size from moment columns.

    Means, lifts and interval at 2 places, t at 3, p at 5, d at 3; all
    half-to-even. The interval uses the literal 1.96 while p uses Student's t
    with Welch's degrees of freedom.
    """
    n1, n2, m1, m2, v1, v2 = _n("n1"), _n("n2"), F.col("m1"), F.col("m2"), F.col("v1"), F.col("v2")
    diff = m2 - m1
    w1, w2 = _div(v1, n1), _div(v2, n2)
    se = F.sqrt(w1 + w2)
    t = F.when((n1 >= 2) & (n2 >= 2), _div(diff, se))
    dof = _div(F.pow(se, 4), _div(w1 * w1, n1 - 1) + _div(w2 * w2, n2 - 1))
    p = student_t_two_sided_p(t, dof)
    d = cohens_d_column()
    return [
        round_half_even(m1, 2).alias(prefix + "control_mean"),
        round_half_even(m2, 2).alias(prefix + "treatment_mean"),
        round_half_even(diff, 2).alias(prefix + "abs_lift"),
        round_half_even(_div(diff * 100.0, m1), 2).alias(prefix + "rel_lift_pct"),
        round_half_even(t, 3).alias(prefix + "t_stat"),
        round_half_even(p, 5).alias(prefix + "p_value"),
        round_half_even(d, 3).alias(prefix + "cohens_d"),
        round_half_even(diff - 1.96 * se, 2).alias(prefix + "ci_95_low"),
        round_half_even(diff + 1.96 * se, 2).alias(prefix + "ci_95_high"),
        (p < 0.05).alias(prefix + "significant_at_5pct"),
    ]


def cohens_d_column() -> Column:
    """Unrounded Cohen's d with pooled sample deviation; NULL when undefined."""
    n1, n2 = _n("n1"), _n("n2")
    ss1 = F.when(n1 > 1, (n1 - 1) * F.col("v1")).otherwise(F.lit(0.0))
    ss2 = F.when(n2 > 1, (n2 - 1) * F.col("v2")).otherwise(F.lit(0.0))
    pooled = F.sqrt(_div(ss1 + ss2, F.when(n1 + n2 > 2, n1 + n2 - 2)))
    return F.when((n1 > 0) & (n2 > 0) & (pooled > 0), (F.col("m2") - F.col("m1")) / pooled)


def power_column(alpha: float = 0.05) -> Column:
    """Observed power of the two-sided mean test at the observed effect size, 3 places."""
    z = normal_quantile(1 - alpha / 2)
    n1, n2 = _n("n1"), _n("n2")
    lam = cohens_d_column() * F.sqrt(_div(n1 * n2, n1 + n2))
    power = F.lit(1.0) - normal_cdf(F.lit(z) - lam) + normal_cdf(F.lit(-z) - lam)
    return round_half_even(power, 3)


def mde_column(alpha: float = 0.05, power: float = 0.8) -> Column:
    """Minimum detectable absolute difference: (z + z_power) sd_all sqrt(2 / n1), 2 places.

    ``sd_all`` is the deviation over every row of the experiment and ``n1`` the
    control count, so the figure is absolute, not relative.
    """
    z = normal_quantile(1 - alpha / 2) + normal_quantile(power)
    n1 = _n("n1")
    mde = F.lit(z) * F.col("sd_all") * F.sqrt(_div(F.lit(2.0), n1))
    return round_half_even(mde, 2)


def rate_test_columns(prefix: str = "") -> list[Column]:
    """Rate lift with pooled interval and the Yates-corrected 2x2 chi-square test."""
    n1, n2 = _n("rows1"), _n("rows2")
    x1, x2 = _n("x1"), _n("x2")
    p1 = _div(x1, n1)
    p2 = _div(x2, n2)
    diff = p2 - p1
    pool = _div(x1 + x2, n1 + n2)
    se = F.sqrt(pool * (1 - pool) * (_div(F.lit(1.0), n1) + _div(F.lit(1.0), n2)))
    # |ad - bc| - N/2 is formed exactly in decimal before squaring in double.
    a = F.col("x1").cast("decimal(38,0)")
    b = (F.col("rows1") - F.col("x1")).cast("decimal(38,0)")
    c = F.col("x2").cast("decimal(38,0)")
    d = (F.col("rows2") - F.col("x2")).cast("decimal(38,0)")
    big_n = F.col("rows1") + F.col("rows2")
    excess = F.greatest(
        (F.abs(a * d - b * c) - big_n.cast("decimal(38,1)") / 2).cast("double"), F.lit(0.0)
    )
    margins = (n1 * n2) * ((x1 + x2) * (n1 + n2 - x1 - x2))
    chi2 = _div(big_n.cast("double") * excess * excess, margins)
    p = chi2_1df_upper_tail(chi2)
    return [
        round_half_even(p1, 4).alias(prefix + "control_rate"),
        round_half_even(p2, 4).alias(prefix + "treatment_rate"),
        round_half_even(diff * 100.0, 2).alias(prefix + "abs_lift_pp"),
        round_half_even(_div(diff * 100.0, p1), 2).alias(prefix + "rel_lift_pct"),
        round_half_even(chi2, 3).alias(prefix + "chi2_stat"),
        round_half_even(p, 5).alias(prefix + "p_value"),
        round_half_even((diff - 1.96 * se) * 100.0, 2).alias(prefix + "ci_95_low_pp"),
        round_half_even((diff + 1.96 * se) * 100.0, 2).alias(prefix + "ci_95_high_pp"),
        (p < 0.05).alias(prefix + "significant_at_5pct"),
    ]


# --------------------------------------------------------------------------
# Reports over an experiment table
# --------------------------------------------------------------------------


def ab_sample_sizes(ab: DataFrame) -> DataFrame:
    """Rows per arm (NULL metric values included)."""
    return arm_moments(ab).select(
        F.col("rows1").alias("n_control"), F.col("rows2").alias("n_treatment")
    )


def ab_mean_lift(ab: DataFrame, metric: str = "gmv_90d") -> DataFrame:
    """Arm means, absolute and relative lift and the 95% interval of the difference."""
    m = arm_moments(ab, metric)
    wanted = ["control_mean", "treatment_mean", "abs_lift", "rel_lift_pct", "ci_95_low", "ci_95_high"]
    return m.select(*mean_test_columns()).select(*wanted)


def ab_welch_test(ab: DataFrame, metric: str = "gmv_90d") -> DataFrame:
    """Welch two-sample t-test, treatment against control."""
    return (
        arm_moments(ab, metric)
        .select(*mean_test_columns())
        .select("t_stat", "p_value", "significant_at_5pct")
    )


def ab_effect_size(ab: DataFrame, metric: str = "gmv_90d") -> DataFrame:
    """Cohen's d with pooled sample deviation, 3 places."""
    return arm_moments(ab, metric).select(round_half_even(cohens_d_column(), 3).alias("cohens_d"))


def ab_power(ab: DataFrame, metric: str = "gmv_90d", alpha: float = 0.05) -> DataFrame:
    """Observed power of the mean test at the effect size actually seen."""
    return arm_moments(ab, metric).select(power_column(alpha).alias("power_observed"))


def ab_mde(
    ab: DataFrame, metric: str = "gmv_90d", alpha: float = 0.05, power: float = 0.8
) -> DataFrame:
    """Minimum absolute difference detectable at ``power`` and ``alpha``."""
    return arm_moments(ab, metric).select(mde_column(alpha, power).alias("mde_at_80pct_power"))


def ab_rate_lift(ab: DataFrame, flag: str = "activated") -> DataFrame:
    """Rates per arm, lift in points and percent, pooled 95% interval."""
    wanted = [
        "control_rate",
        "treatment_rate",
        "abs_lift_pp",
        "rel_lift_pct",
        "ci_95_low_pp",
        "ci_95_high_pp",
    ]
    return arm_moments(ab, flag=flag).select(*rate_test_columns()).select(*wanted)


def ab_chi_square(ab: DataFrame, flag: str = "activated") -> DataFrame:
    """Yates-corrected chi-square test of the flag between the arms."""
    return (
        arm_moments(ab, flag=flag)
        .select(*rate_test_columns())
        .select("chi2_stat", "p_value", "significant_at_5pct")
    )


def ab_segments(
    ab: DataFrame, by: str = "category", metric: str = "gmv_90d", min_n: int = 5
) -> DataFrame:
    """Welch mean test per segment, keeping segments where both arms have ``min_n`` values.

    No correction for multiple tests is applied. Rows come ordered by segment.
    """
    m = arm_moments(ab, metric, by=[by]).filter((F.col("n1") >= min_n) & (F.col("n2") >= min_n))
    return m.select(
        F.col(by),
        F.col("n1").alias("n_control"),
        F.col("n2").alias("n_treatment"),
        *mean_test_columns(),
    ).orderBy(by)


def ab_readout(ab: DataFrame, metric: str = "gmv_90d", flag: str = "activated") -> DataFrame:
    """Whole-experiment readout as one row: sizes, mean test with power and MDE, rate test."""
    m = arm_moments(ab, metric, flag)
    return m.select(
        F.col("rows1").alias("n_control"),
        F.col("rows2").alias("n_treatment"),
        *mean_test_columns("gmv_"),
        power_column().alias("gmv_power_observed"),
        mde_column().alias("gmv_mde_at_80pct_power"),
        *rate_test_columns("act_"),
    )


def experiment_monitor(ab: DataFrame, sellers: DataFrame, prior_variance: float = 0.01, alpha: float = 0.05) -> DataFrame:
    """Activation lift after each signup day, with a p-value that allows for daily looks.

    The evidence of a day compares a lift drawn from a normal prior with no
    lift at all; the p-value is the inverse of the greatest evidence so far.
    It never rises, so stopping at the first day below ``alpha`` is valid. One
    row per day on which somebody enrolled signed up.
    """
    arms = distinct_experiment(ab).filter(F.col("group").isin(CONTROL, TREATMENT)).select("seller_id", "group", "activated")
    joined = arms.join(distinct_sellers(sellers).select("seller_id", F.to_date("signup_ts").alias("signup_date")), "seller_id")
    daily = joined.groupBy("signup_date").agg(
        *[F.count_if(F.col("group") == arm).alias(f"n{i}") for i, arm in ((1, CONTROL), (2, TREATMENT))],
        *[F.count_if((F.col("group") == arm) & F.col("activated")).alias(f"y{i}") for i, arm in ((1, CONTROL), (2, TREATMENT))],
    )
    so_far = Window.orderBy("signup_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    n1, n2, y1, y2 = (F.col(c) for c in ("n1", "n2", "y1", "y2"))
    rate = (y1 + y2) / (n1 + n2)
    variance = F.when((n1 > 0) & (n2 > 0), rate * (1 - rate) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    v, w, lift = F.col("v"), F.lit(prior_variance), F.col("treatment_rate") - F.col("control_rate")
    evidence = F.when(v > 0, F.sqrt(v / (v + w)) * F.exp(w * lift * lift / (2 * v * (v + w)))).otherwise(1.0)
    return (
        daily.select("signup_date", *[F.sum(c).over(so_far).alias(c) for c in ("n1", "n2", "y1", "y2")])
        .select("signup_date", "n1", "n2", F.try_divide(y1, n1).alias("control_rate"), F.try_divide(y2, n2).alias("treatment_rate"), variance.alias("v"))
        .withColumn("p_value", F.least(F.lit(1.0), 1 / F.max(evidence).over(so_far)))
        .select(
            "signup_date", n1.alias("n_control"), n2.alias("n_treatment"), "control_rate", "treatment_rate",
            (100 * lift).alias("abs_lift_pp"), "p_value", (F.col("p_value") < alpha).alias("can_stop"),
        )
    )
