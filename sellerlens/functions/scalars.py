"""One-row results used without joins.

Global aggregates (a total, a latest month, class counts) are single rows.
Attaching one to every row of a table, or placing several side by side, is
done with scalar subqueries (``DataFrame.scalar``): Spark runs each subquery
once, merges subqueries over the same input into one aggregate, and hands the
value to the outer plan, so the large side is neither shuffled nor paired
with anything. A subquery that yields more than one row fails the query
instead of multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_of(frame: DataFrame, col: str | Column) -> Column:
    """The value of ``col`` in the one-row ``frame``, as a column of any query."""
    return frame.select(col).scalar()


def side_by_side(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of every one-row frame, in order."""
    spark = frames[0].sparkSession
    packed = [
        value_of(frame, F.struct(*[F.col(c) for c in frame.columns])).alias(f"_part{i}")
        for i, frame in enumerate(frames)
    ]
    fields = [F.col(f"_part{i}")[c].alias(c) for i, frame in enumerate(frames) for c in frame.columns]
    return spark.range(1).select(*packed).select(*fields)
