"""Merkle manifest of a dataset: one digest that vouches for every record.

Records are leaves. Inside each group (a source, say) they stand in key order,
and every ``arity`` consecutive nodes are hashed to their parent until one is
left. The groups' roots are the leaves of a last tree, whose root vouches for
the whole dataset. With the digests beside its path, a record can be checked
against that root alone.

A level is built by one equijoin: each node sends its digest to the computed
indices of its siblings. The node in slot zero then knows its whole run and
emits the parent. Nodes are numbered across partitions, so no group is sorted
or held in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.llm.tables import stored

ARITY = 16


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as byte count, ``:`` and value, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    coded = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*coded), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests left and right of its path."""
    return F.aggregate(path, leaf, lambda own, beside: F.sha2(F.concat(_hex(beside["left"]), own, _hex(beside["right"])), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests of a path, from the leaf's up to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda b: F.concat(_hex(b["left"]), _hex(b["right"]))), ""), 256)


def numbered(rows: DataFrame, order: Sequence[str], purpose: str) -> DataFrame:
    """``rows`` with ``position``, counted from 0 without gaps in the given order.

    The rows are sorted in ranges. One row per range is counted up.
    """
    ranges = stored(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), purpose)
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return (
        ranges.withColumn("part", part).join(F.broadcast(offsets), "part")
        .withColumn("position", F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("part", "before", "place")
    )


def _siblings(arity: int) -> Column:
    """Indices of the other nodes of a run."""
    if arity == 2:
        return F.array(F.col("i").bitwiseXOR(F.lit(1)))
    slot = F.col("i") % arity
    return F.array(*[F.col("i") - slot + (slot + shift) % arity for shift in range(1, arity)])


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes with ``left`` and ``right``: the digests of their run before and after them."""
    sent = nodes.select(
        "tree", "size", F.explode(_siblings(arity)).alias("i"), F.struct(F.col("i").alias("at"), "digest").alias("sibling")
    ).filter("i < size").drop("size")
    siblings = F.array_sort(F.collect_list("sibling"))

    def joined(side: Column) -> Column:
        return F.unhex(F.array_join(F.transform(side, lambda s: F.hex(s["digest"])), ""))

    return (
        nodes.join(sent, ["tree", "i"], "left").groupBy(*nodes.columns).agg(siblings.alias("siblings"))
        .withColumn("left", joined(F.filter("siblings", lambda s: s["at"] < F.col("i"))))
        .withColumn("right", joined(F.filter("siblings", lambda s: s["at"] > F.col("i"))))
        .drop("siblings")
    )


def _grown(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """All levels above ``leaves``, and the roots that each level has.

    ``leaves`` has ``tree``, ``i`` (from 0 in each tree), ``size`` of the tree
    and ``digest``.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, roots = [], [leaves.filter("size = 1")]
    nodes = leaves.filter("size > 1")
    while largest > 1:
        levels.append(stored(_with_siblings(nodes, arity), "merkle/level"))
        parents = levels[-1].filter(F.col("i") % arity == 0).select(
            "tree",
            F.floor(F.col("i") / arity).alias("i"),
            F.ceil(F.col("size") / arity).alias("size"),
            F.unhex(F.sha2(F.concat(_hex(F.col("digest")), _hex(F.col("right"))), 256)).alias("digest"),
        )
        roots.append(parents.filter("size = 1"))
        nodes = parents.filter("size > 1")
        largest = -(-largest // arity)
    return levels, roots


def _with_paths(levels: list[DataFrame], roots: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """The leaves with their ``path``, handed down from the roots.

    ``above`` has the ``path`` that each ``tree`` continues with, and
    ``subroot``.
    """
    paths = roots[-1].join(above, "tree")
    for level, done in zip(levels[::-1], roots[-2::-1]):
        parents = paths.select("tree", F.col("i").alias("parent"), "subroot", F.col("path").alias("rest"))
        open_ = level.withColumn("parent", F.floor(F.col("i") / arity)).join(parents, ["tree", "parent"])
        open_ = open_.withColumn("path", F.concat(F.array(F.struct("left", "right")), "rest")).drop("left", "right", "rest", "parent")
        paths = open_.unionByName(done.join(above, "tree"))
    return paths


def manifest(records: DataFrame, group: str = "source", key: str = "doc_id", arity: int = ARITY) -> DataFrame:
    """Build the trees over ``records``, which have ``group``, ``key`` and ``leaf`` (a hex digest).

    Returns all columns with ``subroot`` (the group's root), ``root`` and
    ``path``: for each level the digests left and right of the record's
    branch. Groups stand in byte order, a null one first. Records stand in key
    order, null keys first; those with one key follow their leaves, so
    repeated rows give the same root in any file order. An empty table gives
    no rows. The input may have no columns named ``tree``, ``i``, ``size``,
    ``digest``, ``left``, ``right``, ``subroot``, ``root`` or ``path``.
    """
    rows = stored(records.withColumn("row_no", F.monotonically_increasing_id()), "merkle/records")
    placed = numbered(rows, [group, key, "leaf", "row_no"], "merkle/sorted").drop("row_no")
    trees = placed.groupBy(F.col(group).alias("of")).agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    leaves = (
        placed.join(trees, F.col(group).eqNullSafe(F.col("of"))).drop("of")
        .withColumn("i", F.col("position") - F.col("tree")).withColumn("digest", F.unhex("leaf")).drop("position", "leaf")
    )
    levels, roots = _grown(leaves, arity)
    subroots = roots[0].select("tree", "digest")
    for found in roots[1:]:
        subroots = subroots.union(found.select("tree", "digest"))
    tops = numbered(subroots.withColumnRenamed("tree", "group"), ["group"], "merkle/subroots")
    tops = stored(
        tops.select(F.lit(0).cast("long").alias("tree"), F.col("position").alias("i"), F.lit(tops.count()).cast("long").alias("size"), "digest", "group"),
        "merkle/tops",
    )
    top_levels, top_roots = _grown(tops, arity)
    no_path = F.array().cast("array<struct<left:binary,right:binary>>")
    last = top_roots[-1].select("tree", no_path.alias("path"), F.lit(None).cast("string").alias("subroot"))
    above = stored(
        _with_paths(top_levels, top_roots, last, arity).select(
            F.col("group").alias("tree"), "path", _hex(F.col("digest")).alias("subroot")
        ),
        "merkle/above",
    )
    root = top_roots[-1].select(_hex(F.col("digest"))).first()
    return (
        _with_paths(levels, roots, above, arity)
        .withColumn("leaf", _hex(F.col("digest"))).withColumn("root", F.lit(root[0] if root else None).cast("string"))
        .drop("tree", "i", "size", "digest")
    )


def tamper_drill(docs: DataFrame, arity: int = ARITY) -> DataFrame:
    """Check every document against the manifest, after changing the text of some.

    About one document in five, chosen by a checksum of its id, is looked at
    as if its text had been lower-cased (A-Z only). ``folded_root`` is the
    root that follows from what was found and the document's ``path``;
    ``verified`` tells whether it is the manifest's. A changed text without
    capitals is still the same text, and so is a null one. Repeated rows and
    rows without an id are records of their own.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    chosen = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    records = docs.select(
        "doc_id", "source", record_digest(*fields, F.col("text")).alias("leaf"),
        F.unhex(F.when(chosen, record_digest(*fields, lower))).alias("changed"),
    )
    folded = folded_root(F.coalesce(_hex(F.col("changed")), F.col("leaf")), F.col("path"))
    return manifest(records, arity=arity).select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
