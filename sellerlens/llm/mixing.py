"""Mixing sources to target weights by weighted fair queueing.

Every shuffled document gets a virtual finish time: the words of its source
up to and including it, divided by the source's target. Sources thus advance
in step, and all reach their target when the mix holds its whole budget. The
finish times are sorted in ranges, and the mix is cut where the budget is
spent. A source whose target exceeds its size starts over.

Within a source the queue follows a seeded hash, so the cut comes down to one
hash per source and pass. Only sizes and hashes are sorted and shuffled; the
texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 1 << 14
BUCKET_BITS = 12


def word_count(text: str = "text") -> Column:
    """Number of whitespace-separated words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget: float, repeats: int) -> DataFrame:
    """Target words per source from ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and
    share ``budget`` times all words. A target stops at ``repeats`` times its
    source's size and leaves the excess to the others by weight. So each
    target is the smaller of its limit and ``weight * level``, where the
    level is the one that spends the budget. One row per source is sorted.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    full = Window.orderBy("fills_at", "rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(repeats))
    left = F.col("budget") - F.col("filled")
    return (
        sizes.withColumn("rank", F.row_number().over(order))
        .withColumn("weight", weight.cast("double"))
        .withColumn("fills_at", limit / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(every) * F.lit(budget))
        # With this source and all that fill earlier at their limits, the rest shares what is left.
        .withColumn("filled", F.sum(limit).over(full))
        .withColumn("open", F.sum("weight").over(every) - F.sum("weight").over(full))
        .withColumn("next_level", F.when(F.col("open") > 0, left / F.col("open")))
        .withColumn("start_level", F.col("budget") / F.sum("weight").over(every))
        # The level with the right set of full sources is the largest of all.
        .withColumn("level", F.greatest(F.col("start_level"), F.max("next_level").over(every)))
        .select("source", "source_size", F.least(limit, F.col("weight") * F.col("level")).alias("target"))
    )


def _place(seed: int) -> Column:
    """Where a document stands in its source's queue."""
    return F.struct(F.xxhash64(F.lit(seed), "doc_id").alias("draw"), F.xxhash64("doc_id", "text").alias("tie"))


def _queue(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """``upto``: the words of a source up to and including each document.

    Hot sources are cut into 4,096 ranges of the hash, whose totals give each
    range its offset.
    """
    key = F.struct("source")
    sized = sized.withColumn("key", key).withColumn("bucket", F.shiftright("place.draw", 64 - BUCKET_BITS))
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sized.groupBy("key", "bucket").agg(F.sum("size").alias("words")).select(
        "key", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("key", "bucket").orderBy("place")
    return (
        sized.withColumn("within", F.sum("size").over(within))
        .join(offsets, ["key", "bucket"])
        .join(sources.withColumn("key", key).drop("source"), "key")
        .select("source", "source_size", "target", "size", "place", (F.col("offset") + F.col("within")).alias("upto"))
    )


def _cut(times: DataFrame, total: float) -> float:
    """The last finish time at which the mix is within ``total`` words."""
    # All targets are reached at time 1, so later times need no finer ranges.
    number = F.floor(F.least(F.col("finish"), F.lit(2.0)) * RANGES)
    upto = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = (
        times.groupBy(number.alias("range")).agg(F.sum("size").alias("words"), F.max("finish").alias("last"))
        .withColumn("spent", F.sum("words").over(upto) - F.col("words"))
        .withColumn("before", F.max("last").over(upto.rowsBetween(Window.unboundedPreceding, -1)))
        .filter(F.col("spent") + F.col("words") > total)
        .agg(F.min_by(F.struct("range", "spent", "before"), "range")).first()[0]
    )
    if edge is None:
        return float("inf")
    in_order = Window.orderBy("finish").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        times.filter(number == edge["range"])
        .groupBy("finish").agg(F.sum("size").alias("words"))
        .withColumn("spent", F.sum("words").over(in_order) + edge["spent"])
        .filter(F.col("spent") <= total)
        .agg(F.max("finish")).first()[0]
    )
    if last is None:  # nothing of this range fits, so the mix ends with the one before
        last = edge["before"]
    return last if last is not None else -1.0


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    budget: float = 1.5,
    repeats: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Decide how often documents enter the mix: one row per source.

    Returns ``source``, ``source_size`` and ``target`` in words, and ``last``:
    for each pass over the source, the place in its queue at which the mix
    ends (null if the pass isn't begun). A null source is a source of its
    own. A source without any words has target 0 and isn't taken. Repeated
    rows count as documents each and enter together. An empty table gives no
    rows.
    """
    sized = stored(docs.select("source", word_count().alias("size"), _place(seed).alias("place")), "sizes")
    sources = stored(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, repeats), "targets"
    )
    queue = stored(_queue(sized, sources), "queue")
    finish = [(F.lit(e) * F.col("source_size") + F.col("upto")) / F.when(F.col("target") > 0, F.col("target")) for e in range(repeats)]
    times = queue.select("size", F.explode(F.array(*finish)).alias("finish")).filter("finish is not null")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    cut = _cut(times, total * budget)
    ends = [F.max(F.when(f <= F.lit(cut), F.col("place"))) for f in finish]
    return stored(
        queue.groupBy("source").agg(
            F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.array(*ends).alias("last")
        ),
        "mix",
    )


def with_copies(docs: DataFrame, mix: DataFrame, seed: int = 42) -> DataFrame:
    """``row`` (all columns of a document) with the columns of its source in ``mix`` and ``copies``, how often it is taken."""
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), _place(seed).alias("place"))
    taken = F.size(F.filter("last", lambda end: F.coalesce(F.col("place") <= end, F.lit(False))))
    return rows.join(mix, F.struct("row.source") == F.struct("source")).withColumn("copies", taken)


def mixed_documents(docs: DataFrame, seed: int = 42, **settings) -> DataFrame:
    """The mix itself: the columns of ``docs``, with a row for each time a document is taken."""
    taken = with_copies(docs, mix_sources(docs, seed=seed, **settings), seed)
    return taken.filter("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("row.*")


def mix_listing(docs: DataFrame, seed: int = 42, **settings) -> DataFrame:
    """Per document its size, its source's size and target, and the words the mix takes from it."""
    slim = docs.select("doc_id", "text", "source")
    taken = with_copies(slim, mix_sources(slim, seed=seed, **settings), seed).withColumn("size", word_count("row.text"))
    return taken.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken")
    )
