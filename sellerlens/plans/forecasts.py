"""Monthly GMV series and Holt forecast jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.operators import forecast, level_shifts, reconciliation
from sellerlens.plans.defaults import AS_OF
from sellerlens.sources.tables import read_table

FIXED_ALPHA = 0.5
FIXED_BETA = 0.3


def _series(spark: SparkSession, tables_dir: str, by: str | None = "category", total: bool = True):
    return forecast.monthly_gmv(
        read_table(spark, tables_dir, "monthly_metrics"),
        read_table(spark, tables_dir, "sellers"),
        AS_OF,
        by,
        total,
    )


def run_monthly_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly GMV series: total and per category."""
    return _series(spark, tables_dir)


def run_holt_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holt fit at alpha 0.5, beta 0.3 for every series."""
    return forecast.holt_fit(_series(spark, tables_dir), FIXED_ALPHA, FIXED_BETA)


def run_holt_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month Holt forecast at alpha 0.5, beta 0.3 for every series."""
    return forecast.holt_forecast(_series(spark, tables_dir), FIXED_ALPHA, FIXED_BETA, 3)


def run_holt_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid-searched Holt parameters per series, holdout 4."""
    return forecast.holt_grid_search(_series(spark, tables_dir), 4)


def run_auto_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuned forecast of total GMV."""
    return forecast.auto_forecast(_series(spark, tables_dir, by=None, total=True), 3)


def run_segment_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuned forecasts of total GMV and of each category."""
    return forecast.auto_forecast(_series(spark, tables_dir), 3)


def run_segment_forecasts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuned forecasts of each country's GMV."""
    return forecast.auto_forecast(_series(spark, tables_dir, by="country", total=False), 3)


def run_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuned forecasts from every past month, beside what happened."""
    return forecast.forecast_backtest(_series(spark, tables_dir), 3)


def run_gmv_driver_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GMV forecasts from the number of active sellers and the season."""
    activity = forecast.monthly_activity(
        read_table(spark, tables_dir, "monthly_metrics"), read_table(spark, tables_dir, "sellers"), AS_OF
    )
    return forecast.gmv_driver_forecast(activity, FIXED_ALPHA, FIXED_BETA, 3)


def monthly_gmv_sql(by: str | None = "category", total: bool = True) -> str:
    """DuckDB statement of the monthly GMV series."""
    base = """WITH s AS (SELECT DISTINCT * FROM sellers),
p AS (SELECT DISTINCT * FROM monthly_metrics
      WHERE seller_id IN (SELECT seller_id FROM s) AND month < DATE '2026-06-01')"""
    parts = []
    if by:
        parts.append(
            f"SELECT s.{by} AS series, p.month, coalesce(sum(p.gmv), 0)::DOUBLE AS gmv "
            f"FROM p JOIN s USING (seller_id) WHERE s.{by} IS NOT NULL GROUP BY 1, 2"
        )
    if total:
        parts.append("SELECT 'total' AS series, month, coalesce(sum(gmv), 0)::DOUBLE AS gmv FROM p GROUP BY 2")
    return base + " " + " UNION ALL ".join(parts)


def run_reconciled_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts for the total, categories, countries and their pairs that add up."""
    panel, sellers = read_table(spark, tables_dir, "monthly_metrics"), read_table(spark, tables_dir, "sellers")
    return reconciliation.reconciled_forecasts(panel, sellers, AS_OF)


def run_gmv_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a category's GMV per active seller moved to a new level."""
    panel, sellers = read_table(spark, tables_dir, "monthly_metrics"), read_table(spark, tables_dir, "sellers")
    return level_shifts.gmv_level_shifts(panel, sellers, AS_OF)


MONTHLY_GMV_SQL = monthly_gmv_sql()


def _holt_recursion(series_sql: str, train_limit: str, pairs_sql: str) -> str:
    """Recursive CTE fitting Holt per series and parameter pair on the first values.

    ``train_limit`` is an expression of ``n`` giving how many values to fit.
    """
    return f"""WITH RECURSIVE src AS ({series_sql}),
num AS (SELECT series, month, gmv AS y,
               row_number() OVER (PARTITION BY series ORDER BY month) - 1 AS t,
               count(*) OVER (PARTITION BY series) AS n FROM src),
pairs AS ({pairs_sql}),
init AS (SELECT a.series, pr.alpha, pr.beta, a.n, a.t, a.month, a.y, a.y AS fitted, a.y AS level,
                CASE WHEN ({train_limit.replace('n', 'a.n')}) > 1 THEN b.y - a.y ELSE 0 END AS trend
         FROM num a LEFT JOIN num b ON b.series = a.series AND b.t = 1
         JOIN pairs pr ON pr.series = a.series WHERE a.t = 0),
rec AS (SELECT * FROM init UNION ALL
        SELECT r.series, r.alpha, r.beta, r.n, x.t, x.month, x.y, r.level + r.trend,
               r.alpha * x.y + (1 - r.alpha) * (r.level + r.trend),
               r.beta * ((r.alpha * x.y + (1 - r.alpha) * (r.level + r.trend)) - r.level) + (1 - r.beta) * r.trend
        FROM rec r JOIN num x ON x.series = r.series AND x.t = r.t + 1
        WHERE x.t < ({train_limit.replace('n', 'r.n')}))"""


_FIXED_PAIRS = "SELECT DISTINCT series, 0.5 AS alpha, 0.3 AS beta FROM src"

HOLT_FIT_SQL = (
    _holt_recursion(MONTHLY_GMV_SQL, "n", _FIXED_PAIRS)
    + " SELECT series, month, y AS value, fitted, level, trend FROM rec"
)

HOLT_FORECAST_SQL = (
    _holt_recursion(MONTHLY_GMV_SQL, "n", _FIXED_PAIRS)
    + """, last AS (SELECT * FROM rec WHERE t = n - 1)
SELECT series, (month + INTERVAL (h) MONTH)::DATE AS month, level + h * trend AS forecast
FROM last, range(1, 4) r(h)"""
)

_GRID_PAIRS = (
    "SELECT DISTINCT src.series, a.i / 10.0 AS alpha, (2 * b.j + 1) / 20.0 AS beta "
    "FROM src, range(1, 10) a(i), range(0, 9) b(j)"
)


def _grid_search_sql(series_sql: str, holdout: str) -> str:
    """Best pair per series; ``holdout`` is an expression of ``n``."""
    train = f"n - ({holdout})"
    return (
        _holt_recursion(series_sql, train, _GRID_PAIRS)
        + f""", last AS (SELECT * FROM rec WHERE t = ({train.replace('n', 'rec.n')}) - 1),
err AS (SELECT l.series, l.alpha, l.beta, avg(abs(l.level + (x.t - l.t) * l.trend - x.y)) AS mae
        FROM last l JOIN num x ON x.series = l.series AND x.t > l.t GROUP BY 1, 2, 3),
best AS (SELECT series, arg_min(struct_pack(alpha := alpha, beta := beta, mae := mae),
                                 struct_pack(m := mae, a := alpha, b := beta)) AS b FROM err GROUP BY 1)"""
    )


HOLT_GRID_SEARCH_SQL = (
    _grid_search_sql(f"SELECT * FROM ({MONTHLY_GMV_SQL}) WHERE series IN (SELECT series FROM ({MONTHLY_GMV_SQL}) GROUP BY 1 HAVING count(*) >= 5)", "4")
    + " SELECT series, b.alpha AS alpha, b.beta AS beta, b.mae AS holdout_mae FROM best"
)


def auto_forecast_sql(series_sql: str) -> str:
    """Tune with holdout min(4, n div 5), refit on all values, emit rounded rows."""
    eligible = (
        f"SELECT * FROM ({series_sql}) WHERE series IN "
        f"(SELECT series FROM ({series_sql}) GROUP BY 1 HAVING count(*) >= 5)"
    )
    return (
        _grid_search_sql(eligible, "least(4, n // 5)")
        + """,
init2 AS (SELECT a.series, bb.alpha, bb.beta, bb.mae, a.n, a.t, a.month, a.y, a.y AS fitted, a.y AS level,
                 CASE WHEN a.n > 1 THEN b.y - a.y ELSE 0 END AS trend
          FROM num a LEFT JOIN num b ON b.series = a.series AND b.t = 1
          JOIN (SELECT series, b.alpha AS alpha, b.beta AS beta, b.mae AS mae FROM best) bb
            ON bb.series = a.series
          WHERE a.t = 0),
rec2 AS (SELECT * FROM init2 UNION ALL
         SELECT r.series, r.alpha, r.beta, r.mae, r.n, x.t, x.month, x.y, r.level + r.trend,
                r.alpha * x.y + (1 - r.alpha) * (r.level + r.trend),
                r.beta * ((r.alpha * x.y + (1 - r.alpha) * (r.level + r.trend)) - r.level) + (1 - r.beta) * r.trend
         FROM rec2 r JOIN num x ON x.series = r.series AND x.t = r.t + 1),
fin AS (SELECT series, level, trend, month FROM rec2 WHERE t = n - 1),
params AS (SELECT DISTINCT r.series, round_even(r.alpha, 2) AS alpha, round_even(r.beta, 2) AS beta,
                  round_even(r.mae, 1) AS holdout_mae, round_even(f.trend, 1) AS trend_per_month
           FROM rec2 r JOIN fin f USING (series))
SELECT r.series, 'history' AS kind, r.month, round_even(r.y, 1) AS value,
       p.alpha, p.beta, p.holdout_mae, p.trend_per_month
FROM rec2 r JOIN params p USING (series)
UNION ALL
SELECT r.series, 'fitted', r.month, round_even(r.fitted, 1), p.alpha, p.beta, p.holdout_mae, p.trend_per_month
FROM rec2 r JOIN params p USING (series)
UNION ALL
SELECT f.series, 'forecast', (f.month + INTERVAL (h) MONTH)::DATE, round_even(f.level + h * f.trend, 1),
       p.alpha, p.beta, p.holdout_mae, p.trend_per_month
FROM fin f JOIN params p USING (series), range(1, 4) r(h)"""
    )


AUTO_FORECAST_SQL = auto_forecast_sql(monthly_gmv_sql(by=None, total=True))
SEGMENT_FORECASTS_SQL = auto_forecast_sql(MONTHLY_GMV_SQL)
SEGMENT_FORECASTS_BY_COUNTRY_SQL = auto_forecast_sql(monthly_gmv_sql(by="country", total=False))
