"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Fingerprints of 64 bits within ``max_bits`` differences are linked. Two such
fingerprints agree in at least one of ``max_bits + 1`` blocks of bits, so
distinct fingerprints are dealt out once per block by the block's value. Each
task sorts its fingerprints by Gray rank, which puts similar patterns side by
side, and factors the bits that neighbours share into the nodes of a tree.
The tree is joined with itself from the top: differences between the shared
bits accumulate on the way down, and a pair of nodes over the limit is
dropped with everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.llm.tables import stored, task_count, whole_row

FANOUT = 8
GROUP_ROWS = 200_000
PAIRS_AT_ONCE = 1 << 20


def _fingerprint(text: bytes, shingle: int, seed: int) -> int:
    words = text.lower().split()  # ASCII only, as both work on bytes
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(line, seed)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate([[0], ends[: len(words) - shingle]]).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a:b], seed) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())]
    h = np.array(hashes, np.uint64)
    ones = np.zeros(64, np.int64)
    for a in range(0, len(h), 1 << 16):
        ones += np.unpackbits(h[a : a + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(h)).tobytes(), "big")


def fingerprints(shingle: int = 3, seed: int = 42):
    """Column function: the SimHash of a text as a signed 64-bit number."""

    @F.arrow_udf(T.LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        data = pc.fill_null(texts, "").cast(pa.large_binary())
        found = np.fromiter((_fingerprint(t.as_py(), shingle, seed) for t in data), np.uint64, len(data))
        return pa.array(found.view(np.int64))

    return simhash


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Tree over Gray-sorted distinct codes; ``levels[0]`` are the codes themselves.

    A node has the pattern of its codes and the mask of the bits in which all
    of them agree.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        everything = np.full(len(codes), ~np.uint64(0))
        self.levels = [(self.codes, everything)]
        while len(self.levels[-1][0]) > FANOUT:
            pattern, mask = self.levels[-1]
            heads = np.arange(0, len(pattern), FANOUT)
            agree = np.bitwise_and.reduceat(mask, heads)
            agree &= ~(np.bitwise_or.reduceat(pattern, heads) ^ np.bitwise_and.reduceat(pattern, heads))
            self.levels.append((pattern[heads] & agree, agree))

    def close_pairs(self, max_bits: int, exact: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of codes within ``max_bits``, as indexes into ``codes``.

        ``exact`` masks bits that must agree. Where two nodes have so few open
        bits that all their codes are close, one code is linked to all the
        others instead of listing every pair.
        """
        top = len(self.levels) - 1
        n = len(self.levels[top][0])
        a, b = np.triu_indices(n)
        work = [(top, a, b)]
        while work:
            level, a, b = work.pop()
            if len(a) > PAIRS_AT_ONCE:
                half = len(a) // 2
                work += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            pattern, mask = self.levels[level]
            shared = mask[a] & mask[b]
            differ = (pattern[a] ^ pattern[b]) & shared
            apart = np.bitwise_count(differ)
            alive = (apart <= max_bits) & ((differ & np.uint64(exact)) == 0)
            if level == 0:
                alive &= a != b
                yield a[alive], b[alive]
                continue
            sure = alive & (apart + np.bitwise_count(~shared) <= max_bits) & ((~shared & np.uint64(exact)) == 0)
            if sure.any():
                yield from self._stars(level, a[sure], b[sure])
            alive &= ~sure
            work.append((level - 1, *self._children(level, a[alive], b[alive])))

    def _children(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.levels[level - 1][0])
        i, j = (x.ravel() for x in np.meshgrid(np.arange(FANOUT), np.arange(FANOUT), indexing="ij"))
        left, right = (a[:, None] * FANOUT + i).ravel(), (b[:, None] * FANOUT + j).ravel()
        keep = (left < n) & (right < n) & (left <= right)
        return left[keep], right[keep]

    def _stars(self, level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        width = FANOUT**level
        for x, y in zip(a.tolist(), b.tolist()):
            members = np.concatenate([np.arange(k * width, min((k + 1) * width, len(self.codes))) for k in {x, y}])
            yield np.full(len(members) - 1, members[0]), members[1:]


def _spanning(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Enough of the pairs to connect all that they connect: each code with its group's first."""
    root = np.arange(n)
    for a, b in pairs:
        while len(a):
            ra, rb = root[a], root[b]
            open_ = ra != rb
            a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
            if not len(a):
                break
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(jumped := root[root], root):
                root = jumped
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def _linker(max_bits: int):
    blocks = max_bits + 1
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << bounds[i + 1]) - 1) ^ ((1 << bounds[i]) - 1) for i in range(blocks)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("block").to_numpy(), b.column("fp").to_numpy().view(np.uint64)) for b in batches]
        if not parts:
            return
        block, fp = (np.concatenate(x) for x in zip(*parts))
        for i in range(blocks):
            codes = np.unique(fp[block == i])
            if len(codes) < 2:
                continue
            tree = GrayTree(codes)
            a, b = _spanning(len(codes), tree.close_pairs(max_bits, masks[i]))
            if len(a):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tree.codes[b].view(np.int64)), pa.array(tree.codes[a].view(np.int64))], ["a", "b"]
                )

    return run, bounds


def near_links(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fp`` within ``max_bits`` of each other.

    A block value held by more than 200,000 fingerprints is split into pieces,
    and every two pieces meet in a task of their own, so no task grows with
    the corpus and no link is lost.
    """
    run, bounds = _linker(max_bits)
    dealt = codes.select(
        "fp",
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(i).alias("block"),
                    F.shiftrightunsigned(F.shiftleft("fp", 64 - bounds[i + 1]), 64 - bounds[i + 1] + bounds[i]).alias("value"),
                )
                for i in range(max_bits + 1)
            ])
        ).alias("key"),
    ).select("fp", "key.*")
    # At most one row per block and value: 4 x 65,536 for three bits.
    pieces = dealt.groupBy("block", "value").count().filter(F.col("count") > GROUP_ROWS).select(
        "block", "value", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("pieces")
    )
    own = F.pmod(F.xxhash64("fp"), F.col("pieces")).cast("int")
    others = F.sequence(F.lit(0), F.col("pieces") - 1)
    meets = F.transform(others, lambda o: F.struct(F.least(own, o).alias("x"), F.greatest(own, o).alias("y")))
    spread = (
        dealt.join(F.broadcast(pieces), ["block", "value"], "left")
        .withColumn("pieces", F.coalesce("pieces", F.lit(1)))
        .withColumn("meet", F.explode(meets))
    )
    tasks = task_count(codes.sparkSession, codes.count() * (max_bits + 1), GROUP_ROWS)
    return (
        spread.repartition(tasks, "block", "value", "meet").select("block", "fp")
        .mapInArrow(run, "a bigint, b bigint").distinct()
    )


def connected(links: DataFrame) -> DataFrame:
    """``(code, root)`` for every linked code: the smallest code it is connected to.

    Alternates two steps until nothing changes: each code hands its larger
    neighbours, then its smaller ones, to the smallest code it knows. Every
    round is written to the shared checkpoint folder.
    """
    links = stored(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).filter("u <> v").distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        larger = both.join(least, "v").filter("u > v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        larger = larger.filter("u <> v").distinct()
        down = larger.groupBy("v").agg(F.min("u").alias("m"))
        smaller = larger.join(down, "v").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        links = stored(smaller.select(F.col("e.u").alias("v"), F.col("e.m").alias("u")).filter("u <> v").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("v").alias("code"), F.col("u").alias("root"))
        seen = now


def _with_roots(codes: DataFrame, max_bits: int) -> DataFrame:
    """``(fp, root)`` for each distinct fingerprint."""
    roots = connected(near_links(codes, max_bits))
    return codes.join(roots, codes["fp"] == roots["code"], "left").select("fp", F.coalesce("root", "fp").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Texts are compared by their lower-cased runs of ``shingle`` words; a
    shorter text is one run, and texts without words (null ones too) have
    fingerprint zero. ``component_id`` is the smallest ``doc_id`` connected by
    a chain of links. Repeated rows get one row each.
    """
    own = stored(docs.select("doc_id", fingerprints(shingle)(F.col("text")).alias("fp")), "fingerprints")
    codes = own.groupBy("fp").agg(F.min("doc_id").alias("least"))
    rooted = _with_roots(codes.select("fp"), max_bits).join(codes, "fp")
    firsts = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(firsts, "root").select("fp", "component_id")
    return own.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    Rows are numbered in a stored copy, so repeated rows and null ids (which
    come last) are told apart.
    """
    kept = docs.select(whole_row(docs).alias("row"), fingerprints(shingle)(F.col("text")).alias("fp"))
    rows = stored(kept.withColumn("row_no", F.monotonically_increasing_id()), "numbered")
    first = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("row_no"))
    codes = rows.groupBy("fp").agg(F.min(first).alias("least"))
    rooted = _with_roots(codes.select("fp"), max_bits).join(codes, "fp")
    stay = rooted.groupBy("root").agg(F.min("least")["row_no"].alias("row_no")).select("row_no")
    return rows.join(stay, "row_no", "left_semi").select("row.*")
