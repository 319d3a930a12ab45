"""Experiment lift with differences between the arms' sellers removed.

The lift is a least-squares coefficient beside those of seller quality,
category, country and tier. All inputs but quality are labels, so sellers
with equal labels form a cell, and the whole table reduces to a few moments
per cell. One small task solves for the coefficients; a second pass over the
sellers then sums the squared residuals that the standard error needs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.operators.experiment import CONTROL, TREATMENT
from sellerlens.sources.tables import distinct_experiment, distinct_sellers

LABELS = ["category", "country", "tier"]
CELL = ["treated", "unknown", *LABELS]
_Z95 = 1.96


def _solve(cells: pd.DataFrame) -> pd.DataFrame:
    """Fitted values and the pull on the lift of each cell's sellers, both linear in quality.

    Every cell stands for two rows with the same moments as all of its
    sellers: their mean, and their spread in quality around it. No rows are
    returned if the coefficients aren't determined.
    """
    n, quality, gmv, quality_ss, cross_ss = (
        cells[c].to_numpy(float) for c in ("n", "quality", "gmv", "quality_ss", "cross_ss")
    )
    inputs = [np.ones(len(cells)), cells["treated"].to_numpy(float), cells["unknown"].to_numpy(float)]
    for label in LABELS:
        inputs += [(cells[label] == value).to_numpy(float) for value in sorted(set(cells[label]))[1:]]
    means = np.column_stack([*inputs, quality]) * np.sqrt(n)[:, None]
    spread = np.sqrt(quality_ss)
    x = np.vstack([means, np.column_stack([np.zeros((len(cells), len(inputs))), spread])])
    y = np.concatenate([np.sqrt(n) * gmv, np.divide(cross_ss, spread, out=np.zeros(len(cells)), where=spread > 0)])

    size = np.sqrt((x**2).sum(axis=0))
    used = size > 0
    scaled, k = x[:, used] / size[used], int(used.sum())
    solvable = used[1] and n.sum() > k and np.linalg.matrix_rank(scaled, tol=1e-9) == k
    inverse = np.zeros(x.T.shape)
    if solvable:
        inverse[used] = np.linalg.pinv(scaled) / size[used][:, None]
    weights, pulls = inverse @ y, inverse @ inverse[1]
    level = np.column_stack(inputs)
    fit = cells.assign(
        k=k, lift=weights[1], base=level @ weights[:-1], base_q=weights[-1], pull=level @ pulls[:-1], pull_q=pulls[-1]
    )
    return fit if solvable else fit[:0]


def adjusted_lift(ab: DataFrame, sellers: DataFrame) -> DataFrame:
    """Lift of 90-day GMV between sellers who are alike, as one row with a 95% interval.

    The standard error allows for a different spread of GMV in each kind of
    seller. Sellers of unknown quality share a level of their own. The lift is
    null if there are too few sellers, or if the arms can't be told from a
    label. Cells are as many as combinations of arm, category, country and
    tier, however many sellers enrol.
    """
    quality = distinct_sellers(sellers).select("seller_id", "seller_quality")
    rows = (
        distinct_experiment(ab).filter(F.col("group").isin(CONTROL, TREATMENT) & F.col("gmv_90d").isNotNull())
        .join(quality, "seller_id", "left")
        .select(
            (F.col("group") == TREATMENT).cast("int").alias("treated"), F.col("seller_quality").isNull().cast("int").alias("unknown"),
            *[F.coalesce(c, F.lit("")).alias(c) for c in LABELS], F.coalesce("seller_quality", F.lit(0.0)).alias("q"), F.col("gmv_90d").alias("y"),
        )
    )
    n = F.count(F.lit(1))
    cells = rows.groupBy(*CELL).agg(
        n.cast("double").alias("n"), F.avg("q").alias("quality"), F.avg("y").alias("gmv"),
        (F.var_pop("q") * n).alias("quality_ss"), (F.covar_pop("q", "y") * n).alias("cross_ss"),
    )
    kinds = ", ".join(f"{c} {'int' if c in ('treated', 'unknown') else 'string'}" for c in CELL)
    numbers = ["n", "quality", "gmv", "quality_ss", "cross_ss", "lift", "base", "base_q", "pull", "pull_q"]
    fit = cells.groupBy().applyInPandas(
        _solve, f"{kinds}, k int, {', '.join(f'{c} double' for c in numbers)}"
    ).select(*CELL, "k", *numbers[5:])
    residual = F.col("y") - F.col("base") - F.col("base_q") * F.col("q")
    pull = F.col("pull") + F.col("pull_q") * F.col("q")
    error = F.sqrt(F.sum(residual**2 * pull**2) * F.try_divide(F.count(F.lit(1)), F.count(F.lit(1)) - F.max("k")))
    lift = F.col("adjusted_lift")
    return (
        rows.join(fit, CELL, "left")
        .agg(
            F.count_if(F.col("treated") == 0).alias("n_control"), F.count_if(F.col("treated") == 1).alias("n_treatment"),
            F.max("lift").alias("adjusted_lift"), error.alias("std_error"),
        )
        .withColumns({"ci_95_low": lift - _Z95 * F.col("std_error"), "ci_95_high": lift + _Z95 * F.col("std_error")})
    )
