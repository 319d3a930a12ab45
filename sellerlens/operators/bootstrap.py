"""Bootstrap intervals for an experiment whose outcome has a heavy tail.

In each resample every seller counts a Poisson(1) number of times, the limit
of drawing with replacement. The number follows from a hash of seller and
resample, so tasks draw their rows on their own, and neither the order nor
the partitioning of rows changes the result. Only one sum per resample and arm
leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.scalars import value_of
from sellerlens.operators.experiment import CONTROL, TREATMENT
from sellerlens.sources.tables import distinct_experiment

ROWS_AT_ONCE = 512
CHANCES = np.cumsum([exp(-1) / factorial(k) for k in range(13)])


def _times_drawn(sellers: np.ndarray, resamples: int) -> np.ndarray:
    """How often each resample draws each seller: a Poisson(1) number from a 64-bit mix of both."""
    h = sellers[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(CHANCES, ((h ^ (h >> np.uint64(31))) >> np.uint64(11)) / 2.0**53, "right")


def _resample(resamples: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            treated, cents = batch["treated"].to_numpy(zero_copy_only=False), batch["cents"].to_numpy()
            sellers = batch["draw"].to_numpy().view(np.uint64)
            sums = np.zeros((4, resamples), np.int64)
            for a in range(0, len(cents), ROWS_AT_ONCE):
                part = slice(a, a + ROWS_AT_ONCE)
                drawn = _times_drawn(sellers[part], resamples)
                for arm in (0, 1):
                    own = drawn[treated[part] == arm]
                    sums[2 * arm] += own.sum(axis=0)
                    sums[2 * arm + 1] += cents[part][treated[part] == arm] @ own
            names = ["resample", "n0", "sum0", "n1", "sum1"]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(resamples)), *map(pa.array, sums)], names)

    return run


def gmv_bootstrap_interval(ab: DataFrame, resamples: int = 4000, seed: int = 42) -> DataFrame:
    """Lift of mean 90-day GMV with a 95% interval from ``resamples`` resamples, as one row.

    Values enter the resamples in whole cents, whose sums are exact. A
    resample that draws nobody from an arm has no lift and is left out.
    """
    rows = distinct_experiment(ab).filter(F.col("group").isin(CONTROL, TREATMENT) & F.col("gmv_90d").isNotNull()).select(
        (F.col("group") == TREATMENT).cast("int").alias("treated"),
        F.xxhash64(F.lit(seed), "seller_id").alias("draw"),
        F.col("gmv_90d").cast("decimal(30,8)").alias("gmv"),
        F.round(F.col("gmv_90d") * 100).cast("bigint").alias("cents"),
    )
    sums = rows.select("treated", "draw", "cents").mapInArrow(
        _resample(resamples), "resample bigint, n0 bigint, sum0 bigint, n1 bigint, sum1 bigint"
    )
    totals = sums.groupBy("resample").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).cast("double").alias(c) for c in sums.columns[1:]])
    lift = F.try_divide(F.col("sum1"), F.col("n1")) - F.try_divide(F.col("sum0"), F.col("n0"))
    ends = totals.select((lift / 100).alias("lift")).agg(F.percentile("lift", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))

    def mean(arm: int):
        own = F.when(F.col("treated") == arm, F.col("gmv"))
        return F.try_divide(F.sum(own).cast("double"), F.count(own).cast("double"))

    return (
        rows.agg(
            F.count_if(F.col("treated") == 0).alias("n_control"), F.count_if(F.col("treated") == 1).alias("n_treatment"),
            (mean(1) - mean(0)).alias("abs_lift"),
        )
        .withColumn("ends", value_of(ends, "ends"))
        .select(
            "n_control", "n_treatment", "abs_lift",
            *[F.when(F.col("abs_lift").isNotNull(), F.col("ends")[i]).alias(c) for i, c in enumerate(("ci_95_low", "ci_95_high"))],
        )
        .withColumn("significant", ~F.lit(0.0).between(F.col("ci_95_low"), F.col("ci_95_high")))
    )
