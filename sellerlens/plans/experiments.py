"""Experiment readout jobs over ``ab_test`` and over an experiment built from the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.operators import adjustment, bootstrap
from sellerlens.operators import experiment as ex
from sellerlens.plans.defaults import AS_OF
from sellerlens.sources.tables import read_table


def _ab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ab_test")


def run_ab_sample_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per arm."""
    return ex.ab_sample_sizes(_ab(spark, tables_dir))


def run_ab_mean_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arm means of 90-day GMV, lift and 95% interval."""
    return ex.ab_mean_lift(_ab(spark, tables_dir))


def run_gmv_bootstrap_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GMV lift with an interval that assumes no distribution."""
    return bootstrap.gmv_bootstrap_interval(_ab(spark, tables_dir))


def run_ab_adjusted_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GMV lift with differences in seller quality, category, country and tier removed."""
    return adjustment.adjusted_lift(_ab(spark, tables_dir), read_table(spark, tables_dir, "sellers"))


def run_ab_welch_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t-test of 90-day GMV."""
    return ex.ab_welch_test(_ab(spark, tables_dir))


def run_ab_effect_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohen's d of 90-day GMV."""
    return ex.ab_effect_size(_ab(spark, tables_dir))


def run_ab_rate_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activation rates, lift and pooled interval."""
    return ex.ab_rate_lift(_ab(spark, tables_dir))


def run_ab_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yates-corrected chi-square test of activation."""
    return ex.ab_chi_square(_ab(spark, tables_dir))


def run_ab_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed power of the GMV test."""
    return ex.ab_power(_ab(spark, tables_dir))


def run_ab_mde(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum detectable GMV difference at 80% power."""
    return ex.ab_mde(_ab(spark, tables_dir))


def run_ab_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch GMV test per category."""
    return ex.ab_segments(_ab(spark, tables_dir), "category")


def run_ab_segments_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch GMV test per country."""
    return ex.ab_segments(_ab(spark, tables_dir), "country")


def run_ab_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-experiment readout in one row."""
    return ex.ab_readout(_ab(spark, tables_dir))


def run_experiment_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolment and stable arm of sellers from the last six signup months."""
    return ex.experiment_assign(read_table(spark, tables_dir, "sellers"), AS_OF, 6)


def run_early_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GMV over tenure 0-2 of each enrolled seller."""
    sellers = read_table(spark, tables_dir, "sellers")
    enrolled = ex.experiment_assign(sellers, AS_OF, 6)
    return ex.early_gmv(enrolled, read_table(spark, tables_dir, "monthly_metrics"))


def run_activation_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers with an order within 14 days of signing up."""
    return ex.activation_flag(
        read_table(spark, tables_dir, "sellers"), read_table(spark, tables_dir, "seller_orders"), 14
    )


def run_experiment_from_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readout of the onboarding experiment rebuilt from sellers, panel and orders."""
    table = ex.experiment_table(
        read_table(spark, tables_dir, "sellers"),
        read_table(spark, tables_dir, "monthly_metrics"),
        read_table(spark, tables_dir, "seller_orders"),
        AS_OF,
    )
    return ex.ab_readout(table)


# ---------------------------------------------------------------------------
# DuckDB statements. DuckDB has neither erf nor an incomplete beta, so tail
# probabilities integrate the density with Simpson's rule over 2000 steps.
# ---------------------------------------------------------------------------


def _simpson_0_to(upper: str, density_of_x: str) -> str:
    return (
        f"(SELECT ({upper}) / 6000.0 * sum(CASE WHEN i = 0 OR i = 2000 THEN 1 "
        f"WHEN i % 2 = 1 THEN 4 ELSE 2 END * ({density_of_x})) "
        f"FROM (SELECT i, ({upper}) * i / 2000.0 AS x FROM range(0, 2001) r(i)))"
    )


def _phi(arg: str) -> str:
    """Standard normal CDF of a SQL expression."""
    half = _simpson_0_to(f"abs({arg})", "exp(-x * x / 2) / sqrt(2 * pi())")
    return f"(0.5 + sign({arg}) * {half})"


def _t_two_sided(t: str, nu: str) -> str:
    dens = f"exp(lgamma(({nu} + 1) / 2) - lgamma({nu} / 2)) / sqrt({nu} * pi()) * pow(1 + x * x / {nu}, -({nu} + 1) / 2)"
    return f"greatest(1 - 2 * {_simpson_0_to(f'abs({t})', dens)}, 0)"


def _chi2_1df(x: str) -> str:
    inner = _simpson_0_to(f"sqrt({x})", "exp(-x * x / 2) / sqrt(2 * pi())")
    return f"greatest(1 - 2 * {inner}, 0)"


def moments_sql(source: str = "(SELECT DISTINCT * FROM ab_test)", by: str | None = None) -> str:
    keys = f"{by}, " if by else ""
    group = f"WHERE {by} IS NOT NULL GROUP BY {by}" if by else ""
    c1, c2 = "\"group\" = 'control'", "\"group\" = 'treatment'"
    return f"""SELECT {keys}
  count(*) FILTER (WHERE {c1}) AS rows1, count(*) FILTER (WHERE {c2}) AS rows2,
  count(gmv_90d) FILTER (WHERE {c1}) AS n1, avg(gmv_90d) FILTER (WHERE {c1}) AS m1,
  var_samp(gmv_90d) FILTER (WHERE {c1}) AS v1,
  count(gmv_90d) FILTER (WHERE {c2}) AS n2, avg(gmv_90d) FILTER (WHERE {c2}) AS m2,
  var_samp(gmv_90d) FILTER (WHERE {c2}) AS v2,
  count(*) FILTER (WHERE {c1} AND activated) AS x1, count(*) FILTER (WHERE {c2} AND activated) AS x2,
  stddev_samp(gmv_90d) AS sd_all
FROM {source} d {group}"""


def stats_sql(moments: str) -> str:
    """Unrounded test statistics derived from a moments statement."""
    return f"""WITH m AS ({moments}),
s1 AS (SELECT *, m2 - m1 AS diff,
   CASE WHEN n1 > 0 AND n2 > 0 THEN sqrt(v1 / n1 + v2 / n2) END AS se,
   CASE WHEN n1 > 0 AND n2 > 0 AND n1 + n2 > 2 THEN
     sqrt(((CASE WHEN n1 > 1 THEN (n1 - 1) * v1 ELSE 0 END) + (CASE WHEN n2 > 1 THEN (n2 - 1) * v2 ELSE 0 END)) / (n1 + n2 - 2)) END AS pooled,
   x1::DOUBLE / nullif(rows1, 0) AS p1, x2::DOUBLE / nullif(rows2, 0) AS p2,
   (x1 + x2)::DOUBLE / nullif(rows1 + rows2, 0) AS pool
 FROM m),
s2 AS (SELECT *,
   CASE WHEN n1 >= 2 AND n2 >= 2 AND se <> 0 THEN diff / se END AS t,
   pow(se, 4) / (pow(v1 / n1, 2) / (n1 - 1) + pow(v2 / n2, 2) / (n2 - 1)) AS nu,
   CASE WHEN pooled > 0 THEN diff / pooled END AS d,
   sqrt(pool * (1 - pool) * (1.0 / rows1 + 1.0 / rows2)) AS se_rate,
   CASE WHEN rows1 > 0 AND rows2 > 0 AND x1 + x2 > 0 AND rows1 + rows2 - x1 - x2 > 0 THEN
     (rows1 + rows2)::DOUBLE * pow(greatest(abs(x1::HUGEINT * (rows2 - x2) - (rows1 - x1)::HUGEINT * x2) - (rows1 + rows2) / 2.0, 0), 2)
     / (rows1::DOUBLE * rows2 * (x1 + x2) * (rows1 + rows2 - x1 - x2)) END AS chi2
 FROM s1),
s3 AS (SELECT *, {_t_two_sided('t', 'nu')} AS p_t,
   d * sqrt(n1::DOUBLE * n2 / (n1 + n2)) AS lam,
   {_chi2_1df('chi2')} AS p_chi
 FROM s2)
SELECT *,
  1 - {_phi('1.959963984540054 - lam')} + {_phi('-1.959963984540054 - lam')} AS power,
  CASE WHEN n1 > 0 THEN (1.959963984540054 + 0.8416212335729143) * sd_all * sqrt(2.0 / n1) END AS mde
FROM s3"""


def _r(expr: str, places: int) -> str:
    return f"round_even(({expr})::DOUBLE, {places})"


MEAN_TEST_EXPRS = [
    (_r("m1", 2), "control_mean"),
    (_r("m2", 2), "treatment_mean"),
    (_r("diff", 2), "abs_lift"),
    (_r("CASE WHEN m1 <> 0 THEN diff * 100 / m1 END", 2), "rel_lift_pct"),
    (_r("t", 3), "t_stat"),
    (_r("p_t", 5), "p_value"),
    (_r("d", 3), "cohens_d"),
    (_r("diff - 1.96 * se", 2), "ci_95_low"),
    (_r("diff + 1.96 * se", 2), "ci_95_high"),
    ("p_t < 0.05", "significant_at_5pct"),
]

RATE_TEST_EXPRS = [
    (_r("p1", 4), "control_rate"),
    (_r("p2", 4), "treatment_rate"),
    (_r("(p2 - p1) * 100", 2), "abs_lift_pp"),
    (_r("CASE WHEN p1 <> 0 THEN (p2 - p1) * 100 / p1 END", 2), "rel_lift_pct"),
    (_r("chi2", 3), "chi2_stat"),
    (_r("p_chi", 5), "p_value"),
    (_r("((p2 - p1) - 1.96 * se_rate) * 100", 2), "ci_95_low_pp"),
    (_r("((p2 - p1) + 1.96 * se_rate) * 100", 2), "ci_95_high_pp"),
    ("p_chi < 0.05", "significant_at_5pct"),
]


def _select(exprs, prefix: str = "") -> str:
    return ", ".join(f"{e} AS {prefix}{n}" for e, n in exprs)


MEAN_TEST_SELECT = _select(MEAN_TEST_EXPRS)
RATE_TEST_SELECT = _select(RATE_TEST_EXPRS)

AB_STATS_SQL = stats_sql(moments_sql())

AB_SAMPLE_SIZES_SQL = f"SELECT rows1 AS n_control, rows2 AS n_treatment FROM ({moments_sql()})"
AB_MEAN_LIFT_SQL = (
    f"SELECT control_mean, treatment_mean, abs_lift, rel_lift_pct, ci_95_low, ci_95_high "
    f"FROM (SELECT {MEAN_TEST_SELECT} FROM ({AB_STATS_SQL}))"
)
AB_WELCH_TEST_SQL = (
    f"SELECT t_stat, p_value, significant_at_5pct FROM (SELECT {MEAN_TEST_SELECT} FROM ({AB_STATS_SQL}))"
)
AB_EFFECT_SIZE_SQL = f"SELECT {_r('d', 3)} AS cohens_d FROM ({AB_STATS_SQL})"
AB_POWER_SQL = f"SELECT {_r('power', 3)} AS power_observed FROM ({AB_STATS_SQL})"
AB_MDE_SQL = f"SELECT {_r('mde', 2)} AS mde_at_80pct_power FROM ({AB_STATS_SQL})"
AB_RATE_LIFT_SQL = (
    "SELECT control_rate, treatment_rate, abs_lift_pp, rel_lift_pct, ci_95_low_pp, ci_95_high_pp "
    f"FROM (SELECT {RATE_TEST_SELECT} FROM ({AB_STATS_SQL}))"
)
AB_CHI_SQUARE_SQL = (
    f"SELECT chi2_stat, p_value, significant_at_5pct FROM (SELECT {RATE_TEST_SELECT} FROM ({AB_STATS_SQL}))"
)


def readout_sql(source: str) -> str:
    """One-row readout over an experiment relation."""
    stats = stats_sql(moments_sql(source))
    mean_cols = _select(MEAN_TEST_EXPRS, "gmv_")
    rate_cols = _select(RATE_TEST_EXPRS, "act_")
    return (
        f"SELECT rows1 AS n_control, rows2 AS n_treatment, {mean_cols}, "
        f"{_r('power', 3)} AS gmv_power_observed, {_r('mde', 2)} AS gmv_mde_at_80pct_power, {rate_cols} "
        f"FROM ({stats})"
    )


AB_READOUT_SQL = readout_sql("(SELECT DISTINCT * FROM ab_test)")


def segments_sql(by: str) -> str:
    stats = stats_sql(moments_sql(by=by))
    return (
        f"SELECT {by}, n1 AS n_control, n2 AS n_treatment, {MEAN_TEST_SELECT} FROM ({stats}) "
        f"WHERE n1 >= 5 AND n2 >= 5 ORDER BY {by}"
    )


AB_SEGMENTS_SQL = segments_sql("category")
AB_SEGMENTS_BY_COUNTRY_SQL = segments_sql("country")

EXPERIMENT_ASSIGN_SQL = """
SELECT seller_id, signup_month, category, country, tier,
       CASE WHEN substr(md5('onboarding:' || seller_id), 1, 1) IN ('0','1','2','3','4','5','6','7')
            THEN 'control' ELSE 'treatment' END AS "group"
FROM (SELECT DISTINCT * FROM sellers) WHERE signup_month >= DATE '2025-12-01'
"""

EARLY_GMV_SQL = f"""
WITH e AS ({EXPERIMENT_ASSIGN_SQL}),
g AS (SELECT seller_id, sum(gmv) AS s FROM (SELECT DISTINCT * FROM monthly_metrics)
      WHERE tenure_months BETWEEN 0 AND 2 GROUP BY 1)
SELECT e.seller_id, e."group", coalesce(g.s, 0)::DOUBLE AS gmv_90d
FROM e LEFT JOIN g USING (seller_id)
"""

ACTIVATION_FLAG_SQL = """
WITH s AS (SELECT DISTINCT seller_id, signup_ts FROM sellers)
SELECT s.seller_id, EXISTS (
  SELECT 1 FROM seller_orders o WHERE o.seller_id = s.seller_id
  AND o.order_ts >= s.signup_ts AND o.order_ts < s.signup_ts + INTERVAL 14 DAY) AS activated
FROM s
"""

EXPERIMENT_TABLE_SQL = f"""
SELECT e.seller_id, e.category, e.country, e.tier, e."group", g.gmv_90d, a.activated
FROM ({EXPERIMENT_ASSIGN_SQL}) e JOIN ({EARLY_GMV_SQL}) g USING (seller_id)
JOIN ({ACTIVATION_FLAG_SQL}) a USING (seller_id)
"""

EXPERIMENT_FROM_PANEL_SQL = readout_sql(f"({EXPERIMENT_TABLE_SQL})")
