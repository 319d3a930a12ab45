"""Months in which a series moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.operators.forecast import monthly_activity

SHORTEST = 3
"""Months that a level must last."""


def best_spans(y: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Starts of the consecutive spans that explain ``y`` best by their means.

    The squared distances from the spans' means plus a price per span are as
    small as possible. The price follows from the month-to-month noise. Of
    equally good splits the one with fewer spans wins.
    """
    n = len(y)
    price = 1.5 * np.mean(np.diff(y) ** 2) * np.log(n)
    spread = np.full((n, n + 1), np.inf)
    for a in range(n):
        for b in range(a + shortest, n + 1):
            spread[a, b] = np.sum((y[a:b] - y[a:b].mean()) ** 2)
    # cost[k][b]: the first b values in k + 1 spans
    cost, cuts = [spread[0]], []
    while len(cost) < n // shortest:
        options = cost[-1][:n, None] + spread
        cuts.append(options.argmin(axis=0))
        cost.append(options.min(axis=0))
    totals = np.array([c[n] + price * (k + 1) for k, c in enumerate(cost)])
    spans = int(np.flatnonzero(totals <= totals.min() + 1e-12 * max(spread[0, n], np.mean(y) ** 2))[0])
    starts, end = [], n
    for k in range(spans, 0, -1):
        end = int(cuts[k - 1][end])
        starts.append(end)
    return [0, *starts[::-1]]


def _levels(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("month")
    y, months = series["per_seller"].to_numpy(), series["month"].to_numpy()
    starts = best_spans(y)
    ends = [*starts[1:], len(y)]
    levels = [float(y[a:b].mean()) for a, b in zip(starts, ends)]
    changes = [None, *[100 * (new / old - 1) if old else None for old, new in zip(levels, levels[1:])]]
    return pd.DataFrame({
        "category": series["series"].iloc[0], "from_month": months[starts], "to_month": months[np.array(ends) - 1],
        "level": levels, "change_pct": pd.Series(changes, dtype="Float64"),
    })


def gmv_level_shifts(panel: DataFrame, sellers: DataFrame, as_of: str) -> DataFrame:
    """Spans of steady GMV per active seller in each category, with the change from one to the next.

    The panel is summed to one value per category and month; a task then
    splits one category's months. Categories with fewer than three months
    give no rows.
    """
    monthly = monthly_activity(panel, sellers, as_of, include_total=False)
    long_enough = monthly.groupBy("series").count().filter(F.col("count") >= SHORTEST).select("series")
    values = monthly.join(long_enough, "series").select("series", "month", (F.col("gmv") / F.col("active_sellers")).alias("per_seller"))
    return values.groupBy("series").applyInPandas(
        _levels, "category string, from_month date, to_month date, level double, change_pct double"
    )
