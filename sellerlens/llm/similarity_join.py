"""Documents whose sets of word runs overlap: an exact Jaccard self-join.

Two sets that are similar enough lack few of each other's runs. So whatever
order all runs are put in, the first few of both sets have a run in common.
Candidates must pass this prefix filter under three orders before their sets
are compared:

1. rarest first, which is the one that finds the candidates by a join,
2. smallest hash first,
3. largest hash first.

A join under the first order also compares 256-bit parity sketches, which
differ in no more bits than the sets do in runs.

Documents with equal sets are one node. Where many nodes share a run, they
are first compared with one of them, the hub. Nodes that this connects need no
further comparison with each other, so a large group of near copies costs one
link per member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.llm.simhash import connected
from sellerlens.llm.tables import stored
from sellerlens.llm.wordhash import mix, sequence_hashes, split_words, text_slices

COUNTED_SHARE = 6
"""Runs whose hash lies in the lowest sixth are counted and come first in the first order."""
COUNTED_BELOW = 2**63 // COUNTED_SHARE

MARKS = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("sum1", T.LongType()),
    T.StructField("sum2", T.LongType()),
    T.StructField("low", T.ArrayType(T.LongType())),
    T.StructField("high", T.ArrayType(T.IntegerType())),
    T.StructField("sketch", T.StructType([T.StructField(f"s{i}", T.LongType()) for i in range(4)])),
])


def distinct_runs(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs, ascending, and where each text's begin."""
    found = split_words(texts)
    n = np.diff(found.first)
    runs = np.where(n >= words, n - words + 1, np.minimum(n, 1))
    owner = np.repeat(np.arange(len(n)), runs)
    starts = found.first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    ends = np.minimum(starts + words, found.first[owner + 1])
    hashes = sequence_hashes(found.hashes, starts, ends) >> np.uint64(1)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(n) + 1))


def _lists(values: np.ndarray, keep: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[keep], minlength=texts))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[keep]))


def _parities(hashes: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """256 bits per text: whether an odd number of its runs falls on each."""
    odd = np.bincount(owner * 256 + (hashes & np.uint64(255)).astype(np.int64), minlength=texts * 256) & 1
    bits = np.packbits(odd.astype(np.uint8).reshape(texts, 256), axis=1).view(np.int64)
    return pa.StructArray.from_arrays([pa.array(bits[:, i].copy()) for i in range(4)], [f"s{i}" for i in range(4)])


def _marks(words: int, percent: int):
    """Column function: size and sums of a text's set, and its first runs by hash; all of them for 0 per cent."""

    @F.arrow_udf(MARKS)
    def marks(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in text_slices(texts):
            hashes, first = distinct_runs(part, words)
            n = np.diff(first)
            owner = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(hashes)) - first[owner]
            prefix = n * (100 - percent) // 100 + 1
            low = (hashes < COUNTED_BELOW) | (place < prefix[owner])
            high = place >= (n - prefix)[owner]
            sums = np.zeros((2, len(hashes) + 1), np.uint64)
            np.cumsum(mix(hashes), out=sums[0, 1:])
            np.cumsum(mix(~hashes), out=sums[1, 1:])
            totals = (sums[:, first[1:]] - sums[:, first[:-1]]).view(np.int64)
            columns = [
                pa.array(n.astype(np.int64)), pa.array(totals[0]), pa.array(totals[1]),
                _lists(hashes.astype(np.int64), low, owner, len(n)),
                _lists(hashes.astype(np.uint32).view(np.int32), high, owner, len(n)),
                _parities(hashes, owner, len(n)),
            ]
            out.append(pa.StructArray.from_arrays(columns, [f.name for f in MARKS]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([]))

    return marks


def _spare(n: str | Column, percent: int) -> Column:
    """How many of ``n`` runs a similar set may lack."""
    return F.floor((F.lit(100 - percent) * (F.col(n) if isinstance(n, str) else n)) / 100)


def _prefixes(nodes: DataFrame, percent: int) -> DataFrame:
    """``(token, before, node, n, sketch, place)``: the first runs of each node, rarest first.

    A run that only one node has can't be shared. Such runs come first and
    are left out, but they count in ``place``. ``before`` is the run that
    precedes in the same node, null for its first.
    """
    tokens = nodes.select("node", "n", F.explode("low").alias("token"))
    common = tokens.groupBy("token").count().filter("count > 1")
    counted = F.col("token") < COUNTED_BELOW
    rank = F.struct((~counted).alias("late"), F.when(counted, F.col("count")).alias("count"), "token")
    shared = tokens.join(common, "token").groupBy("node").agg(F.array_sort(F.collect_list(rank)).alias("shared"))
    is_counted = F.size(F.filter("low", lambda t: t < COUNTED_BELOW)) - F.size(F.filter("shared", lambda s: ~s["late"]))
    # Only the prefix leaves the row, and its array stays behind.
    prefixes = nodes.select("node", "n", "sketch", "low").join(shared, "node").select(
        "node", "n", "sketch", is_counted.cast("long").alias("alone"), "shared"
    )
    inside = F.greatest(_spare("n", percent) + 1 - F.col("alone"), F.lit(0)).cast("int")
    steps = F.transform("tokens", lambda t, i: F.struct(t.alias("token"), F.get("tokens", i - 1).alias("before")))
    return (
        prefixes.select("node", "n", "sketch", "alone", F.slice("shared.token", F.lit(1), inside).alias("tokens"))
        .select("node", "n", "sketch", "alone", F.posexplode(steps).alias("i", "entry"))
        .select("entry.token", "entry.before", "node", "n", "sketch", (F.col("i") + F.col("alone")).alias("place"))
    )


def _possible(percent: int) -> Column:
    """Whether two sets ``x`` and ``y`` with these sketches, whose first common run has these places, can be similar enough."""
    total = F.col("x.n") + F.col("y.n")
    most = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    apart = [F.bit_count(F.col(f"x.sketch.s{i}").bitwiseXOR(F.col(f"y.sketch.s{i}"))) for i in range(4)]
    return (100 * most >= percent * (total - most)) & ((100 + percent) * sum(apart[1:], apart[0]) <= (100 - percent) * total)


def _similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes that really are similar."""
    first = nodes.select(
        "node", F.slice(F.array_sort("low"), F.lit(1), (_spare("n", percent) + 1).cast("int")).alias("low"), "high"
    )
    close = stored(
        pairs.join(first.select(F.col("node").alias("a"), F.col("low").alias("la"), F.col("high").alias("ha")), "a")
        .join(first.select(F.col("node").alias("b"), F.col("low").alias("lb"), F.col("high").alias("hb")), "b")
        .filter(F.arrays_overlap("la", "lb") & F.arrays_overlap("ha", "hb"))
        .select("a", "b"),
        "similar/candidates",
    )
    needed = close.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    needed = nodes.select("node", "id", "sum1", "sum2").join(needed, "node", "left_semi")
    # Ids may be null or repeated, so the sums have the last word.
    # Were the function deterministic, a null check on the sums would hash every text before this join.
    texts = docs.join(needed.select("id").distinct(), docs["doc_id"].eqNullSafe(F.col("id")), "left_semi")
    sets = (
        texts.select(_marks(words, 0).asNondeterministic()("text").alias("m"))
        .select("m.sum1", "m.sum2", F.col("m.low").alias("runs")).join(needed, ["sum1", "sum2"])
        .groupBy("node").agg(F.any_value("runs").alias("runs"))
    )
    sets = stored(sets, "similar/sets")
    both = F.size(F.array_intersect("ra", "rb"))
    return (
        close.join(sets.select(F.col("node").alias("a"), F.col("runs").alias("ra")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("runs").alias("rb")), "b")
        .filter(100 * both >= percent * (F.size("ra") + F.size("rb") - both))
        .select("a", "b")
    )


def _meetings(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of a loose node and any other outside its group that have a run in common.

    Near copies have hundreds of runs in common, most of them one after the
    other. A pair meets only at the first of such a sequence: where the same
    run precedes in both nodes, they have met there already.
    """
    once = ~F.col("y.loose") | (F.col("x.node") < F.col("y.node"))
    new = ~F.coalesce(F.col("x.before") == F.col("y.before"), F.lit(False))
    return (
        placed.filter("loose").alias("x").join(placed.alias("y"), "token")
        .filter((F.col("x.root") != F.col("y.root")) & once & new & _possible(percent))
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
    )


def similar_links(nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes connected by similar pairs."""
    places = stored(_prefixes(nodes, percent), "similar/prefixes")
    # The node with the fewest runs of its own is most likely the original.
    hubs = places.groupBy("token").agg(
        F.min(F.struct("place", F.negative("n").alias("less"), "node", "n", "sketch")).alias("hub"), F.count("*").alias("size")
    ).filter("size > 1").select("token", "hub.node", "hub.n", "hub.sketch", "hub.place")
    x, y = places.alias("x"), hubs.alias("y")
    to_hub = x.join(y, "token").filter((F.col("x.node") != F.col("y.node")) & _possible(percent))
    stars = _similar(to_hub.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), nodes, docs, words, percent)
    roots = connected(stars)
    grouped = stored(
        places.join(roots, F.col("node") == F.col("code"), "left")
        .select(*places.columns, F.coalesce("root", "node").alias("root")),
        "similar/grouped",
    )
    # Under each run, the nodes outside its hub's group still have to meet all others.
    home = grouped.join(hubs.select("token", "node"), ["token", "node"], "left_semi").select("token", F.col("root").alias("home"))
    placed = grouped.join(home, "token").withColumn("loose", F.col("root") != F.col("home"))
    rest = _meetings(placed, percent).distinct()
    known = roots.select(F.col("code").alias("a"), F.col("root").alias("b"))
    return known.union(_similar(rest, nodes, docs, words, percent))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    A document's set holds its distinct runs of ``words`` lower-cased words;
    a shorter text is one run. Documents are linked when the common runs are
    at least ``percent`` per cent of all runs of both. ``component_id`` is the
    smallest ``doc_id`` connected by a chain of links.

    Null and empty texts have no runs and stand alone. Repeated rows get one
    row each. Further columns of ``docs`` are ignored. An empty table gives no
    rows. A very long text takes about fifty times its size in one task's
    memory while it is hashed.
    """
    docs = docs.select("doc_id", "text")
    marks = stored(docs.select("doc_id", _marks(words, percent)("text").alias("m")).select("doc_id", "m.*"), "similar/marks")
    filled = marks.filter("n_shingles > 0")
    nodes = stored(
        filled.groupBy("sum1", "sum2").agg(
            F.min("doc_id").alias("id"),
            F.any_value("n_shingles").alias("n"),
            F.any_value("low").alias("low"),
            F.any_value("high").alias("high"),
            F.any_value("sketch").alias("sketch"),
        ).withColumn("node", F.monotonically_increasing_id()),
        "similar/nodes",
    )
    # A set so small that one run more is too much is similar to equal ones only.
    joined = nodes.filter(100 * F.col("n") >= percent * (F.col("n") + 1))
    roots = connected(similar_links(joined, docs, words, percent))
    rooted = nodes.select("sum1", "sum2", "id", "node").join(roots, F.col("node") == F.col("code"), "left").select(
        "sum1", "sum2", "id", F.coalesce("root", "node").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = rooted.join(least, "root").select("sum1", "sum2", "component_id")
    alone = marks.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.select("doc_id", "n_shingles", "sum1", "sum2").join(groups, ["sum1", "sum2"]).select(
        "doc_id", "n_shingles", "component_id"
    ).union(alone)
