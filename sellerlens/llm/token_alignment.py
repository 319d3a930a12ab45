"""Aligning the tokens of two tokenizers, as for moving embeddings or scores from one model to another.

Both tokenizers encode every text in full. Where a token of each ends at the
same byte and a space follows, the text is cut into windows: short runs of
token ids that mostly hold one word. Words recur, so the alignment of a window
is worked out once for its two id tuples and remembered.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.llm.tables import stored
from sellerlens.llm.wordhash import mix, sequence_hashes, text_slices

BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level BPE vocabularies of this kind split text before merging."""

REMEMBERED = 200_000
"""Windows whose alignment a task keeps; about 100 MB."""

COMMON = 1000
"""Pairs of ids in at least one of so many documents are common."""

ALIGNED = T.StructType([
    T.StructField("n_a", T.LongType()),
    T.StructField("n_b", T.LongType()),
    T.StructField("n_groups", T.LongType()),
    T.StructField("groups_sha256", T.StringType()),
    T.StructField("pairs", T.ArrayType(T.LongType())),
    T.StructField("times", T.ArrayType(T.IntegerType())),
])


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Byte-level BPE from the ``tokenizers`` JSON format, whose ids follow the merges."""

    def __init__(self, definition: bytes):
        import tiktoken

        letters = byte_letters()
        spec = json.loads(definition)
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self._encoding = tiktoken.Encoding("byte_pairs", pat_str=BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + t) for t in texts]


class Pieces:
    """A SentencePiece model, which puts a space before the text by itself."""

    def __init__(self, definition: bytes):
        import sentencepiece

        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        self.tokens = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def _bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of many ranges, one after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class Aligner:
    """Alignments of windows, remembered by their id tuples."""

    def __init__(self, a: BytePairs, b: Pieces):
        self.a, self.b = a, b
        self.size_a, self.size_b = (np.array([len(t) for t in x.tokens]) for x in (a, b))
        self.written = [f"{i}{end}" for x, ends in ((a, ",|"), (b, ",;")) for i in range(len(x.tokens)) for end in ends]
        self.starts_with_space = np.array([t[:1] == b" " for t in a.tokens])
        self.known: dict[tuple, tuple] = {}

    def _align(self, a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> list[tuple[str, int, list[int]]]:
        """For each window its groups as text, their number, and the pairs of ids that overlap.

        Windows lie one after the other in ``a`` and ``b`` and begin at ``at_a``
        and ``at_b``. A pair begins wherever a token of either side does, and a
        group wherever both do.
        """
        start_a, start_b = (np.cumsum(size[ids]) - size[ids] for size, ids in ((self.size_a, a), (self.size_b, b)))
        opens = np.zeros((2, int(start_a[-1] + self.size_a[a[-1]])), np.int8)
        opens[0, start_a] = opens[1, start_b] = 1
        links = np.flatnonzero(opens.any(axis=0))
        nth_a, nth_b, group = (np.cumsum(x, dtype=np.int32) - 1 for x in (*opens, opens[0] & opens[1]))
        pairs = (a[nth_a[links]] * len(self.size_b) + b[nth_b[links]]).tolist()
        # Groups are written as "a1,a2|b1;", so each token's place follows from the groups before it.
        group_a, group_b = group[start_a], group[start_b]
        ends_a, ends_b = (np.append(g[1:] != g[:-1], True) for g in (group_a, group_b))
        first_b = np.searchsorted(group_b, np.arange(group_b[-1] + 2))
        last_a = np.searchsorted(group_a, np.arange(group_a[-1] + 1), "right")
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + first_b[group_a]] = 2 * a + ends_a
        written[np.arange(len(b)) + last_a[group_b]] = 2 * (len(self.size_a) + b) + ends_b
        pieces = list(map(self.written.__getitem__, written.tolist()))
        cuts = (*((at_a + at_b).tolist()), len(pieces))
        first = start_a[at_a]
        pair_cuts = (*np.searchsorted(links, first).tolist(), len(pairs))
        groups = np.diff(np.append(group[first], group[-1] + 1)).tolist()
        return [
            ("".join(pieces[x:y])[:-1], n, pairs[v:w])
            for x, y, n, v, w in zip(cuts, cuts[1:], groups, pair_cuts, pair_cuts[1:])
        ]

    def windows(self, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First tokens of all windows in ``a`` and ``b``, and at last their lengths; texts end at bytes ``ends``."""
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends_b = np.zeros(end_a[-1] + 1, bool)
        ends_b[end_b] = True
        before_space = np.ones(len(a), bool)
        before_space[:-1] = self.starts_with_space[a[1:]]
        anchor = ends_b[end_a] & before_space
        anchor[np.searchsorted(end_a, ends)] = True
        last = np.flatnonzero(anchor)
        return np.concatenate([[0], last + 1]), np.concatenate([[0], np.searchsorted(end_b, end_a[last]) + 1])

    def batch(self, texts: list[str]) -> dict[str, object]:
        """Alignment of every text; one that either tokenizer can't restore has no tokens."""
        ids_a, ids_b = self.a.encode(texts), self.b.encode(texts)
        for k, text in enumerate(texts):
            whole = b" " + text.encode()
            for ids, tokens in ((ids_a, self.a.tokens), (ids_b, self.b.tokens)):
                if not text or b"".join(map(tokens.__getitem__, ids[k])) != whole:
                    ids_a[k] = ids_b[k] = []
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(texts)) for x in (ids_a, ids_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
        out = {"n_a": n_a, "n_b": n_b}
        if not len(a):
            none = np.zeros(len(texts), np.int64)
            return out | {"n_groups": none, "texts": [""] * len(texts), "codes": none[:0], "times": none[:0], "sizes": none}
        at_a, at_b = self.windows(a, b, np.cumsum(self.size_a[a])[np.cumsum(n_a)[n_a > 0] - 1])
        keys = sequence_hashes(mix(a.astype(np.uint64)), at_a[:-1], at_a[1:])
        keys ^= mix(sequence_hashes(mix(b.astype(np.uint64)), at_b[:-1], at_b[1:]))
        _, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        list_a, list_b = a.tolist(), b.tolist()
        sizes_a, sizes_b = np.diff(at_a)[sample], np.diff(at_b)[sample]
        first_a, first_b = at_a[sample], at_b[sample]
        spans = zip(*(x.tolist() for x in (first_a, first_a + sizes_a, first_b, first_b + sizes_b)))
        ids = [(tuple(list_a[a0:a1]), tuple(list_b[b0:b1])) for a0, a1, b0, b1 in spans]
        found = list(map(self.known.get, ids))
        new = np.array([i for i, hit in enumerate(found) if hit is None], np.int64)
        if len(new):
            own_a, own_b = (x[_spread(first[new], sizes[new])] for x, first, sizes in ((a, first_a, sizes_a), (b, first_b, sizes_b)))
            aligned = self._align(own_a, own_b, _bounds(sizes_a[new])[:-1], _bounds(sizes_b[new])[:-1])
            for i, hit in zip(new.tolist(), aligned):
                found[i] = hit
                if len(self.known) < REMEMBERED:
                    self.known[ids[i]] = hit
        groups = np.fromiter((f[1] for f in found), np.int64, len(found))
        sizes = np.fromiter((len(f[2]) for f in found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(f[2] for f in found), np.int64, sizes.sum())
        first = np.searchsorted(at_a, _bounds(n_a))
        links = flat[_spread((_bounds(sizes)[:-1])[which], sizes[which])]
        owner = np.repeat(np.searchsorted(first, np.arange(len(which)), "right") - 1, sizes[which])
        width = len(self.a.tokens) * len(self.b.tokens)
        codes, times = np.unique(owner * width + links, return_counts=True)
        strings = [f[0] for f in found]
        places, cuts = which.tolist(), first.tolist()
        return out | {
            "n_groups": np.diff(_bounds(groups[which])[first]),
            "texts": [";".join([strings[w] for w in places[x:y]]) for x, y in zip(cuts, cuts[1:])],
            "codes": codes % width,
            "times": times,
            "sizes": np.bincount(codes // width, minlength=len(texts)),
        }


@lru_cache(1)
def _aligner(byte_pairs: bytes, pieces: bytes) -> Aligner:
    """One aligner per worker process, so that later tasks find its windows known."""
    return Aligner(BytePairs(byte_pairs), Pieces(pieces))


def _alignments(byte_pairs: bytes, pieces: bytes):
    """Column function: the alignment of a text. The tokenizer files travel with it, 2 MB at most."""

    @F.arrow_udf(ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(byte_pairs, pieces)
        # The many remembered tuples form no cycles; searching them for some took a third of the time.
        gc.disable()
        try:
            for batch in batches:
                parts = [_as_structs(aligner.batch(pc.fill_null(part, "").to_pylist())) for _, part in text_slices(batch, 2 << 20)]
                yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))
        finally:
            gc.enable()

    return aligned


def _as_structs(found: dict) -> pa.Array:
    offsets = pa.array(_bounds(found["sizes"]), pa.int32())
    digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in found["texts"]]
    return pa.StructArray.from_arrays(
        [
            pa.array(found["n_a"]), pa.array(found["n_b"]), pa.array(found["n_groups"]), pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(found["codes"])),
            pa.ListArray.from_arrays(offsets, pa.array(found["times"].astype(np.int32))),
        ],
        [f.name for f in ALIGNED],
    )


def _file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def align_tokens(docs: DataFrame, byte_pairs: str, pieces: str) -> DataFrame:
    """``row_no``, ``doc_id`` and the alignment of every document (see ``ALIGNED``).

    ``byte_pairs`` and ``pieces`` are the tokenizers' files on the driver.
    ``pairs`` holds each pair of overlapping ids once, as ``a`` times the
    second vocabulary's size plus ``b``, and ``times`` how often it occurs.
    """
    aligned = _alignments(_file(byte_pairs), _file(pieces))
    rows = docs.select("doc_id", aligned(F.col("text")).alias("found")).select("doc_id", "found.*")
    return stored(rows.withColumn("row_no", F.monotonically_increasing_id()), "tokens/aligned")


def pair_counts(aligned: DataFrame, pieces_size: int) -> DataFrame:
    """``pair``, the number of documents that have it, and whether no other pair of its first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    counts = stored(counts.withColumn("a", F.floor(F.col("pair") / pieces_size)), "tokens/pairs")
    best = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(best, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def link_strength(docs: DataFrame, byte_pairs: str | None = None, pieces: str | None = None) -> DataFrame:
    """How well each document's tokens align, judged by the whole corpus.

    ``n_groups`` counts the shortest runs of tokens that cover the same bytes
    in both tokenizers, ``n_links`` the overlapping tokens. A link is as
    strong as the number of documents that have its pair of ids: ``count_sum``
    adds them up, and ``n_best`` counts links whose first id has no stronger
    one. Files default to those in ``TOKENIZER_DIR``.

    Null and empty texts, and texts that a tokenizer can't restore byte by
    byte, have no tokens. Repeated rows count as documents each. Further
    columns are ignored; an empty table gives no rows. A very long text needs
    about a hundred times its size in one task's memory.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_pairs = byte_pairs or os.path.join(folder, "byte_bpe_50k.json")
    pieces = pieces or os.path.join(folder, "piece_bpe_32k.model")
    aligned = align_tokens(docs, byte_pairs, pieces)
    counts = pair_counts(aligned, len(Pieces(_file(pieces)).tokens))
    links = aligned.select("row_no", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row_no", "link.*")
    sums = _with_counts(links.withColumnRenamed("pairs", "pair"), counts, aligned)
    zero = F.lit(0).cast("long")
    return aligned.join(sums, "row_no", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.coalesce("n_links", zero).alias("n_links"),
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )


def _with_counts(links: DataFrame, counts: DataFrame, aligned: DataFrame) -> DataFrame:
    """Sums per ``row_no`` over links and their pairs' counts.

    Pairs in at least one of ``COMMON`` documents are broadcast: at most
    ``COMMON`` times the mean number of pairs in a document, however large the
    corpus. They make up nearly all links. The others are joined by a shuffle.
    """
    share = aligned.count() / COMMON
    counts = stored(counts, "tokens/counts")
    common, rare = counts.filter(F.col("docs") >= share), counts.filter(F.col("docs") < share)
    known = links.join(F.broadcast(common), "pair", "left")
    once = _summed(known.filter("docs is not null"))
    rest = _summed(known.filter("docs is null").select("row_no", "pair", "times").join(rare, "pair"))
    return once.union(rest).groupBy("row_no").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])


def _summed(links: DataFrame) -> DataFrame:
    return links.groupBy("row_no").agg(
        F.sum(F.col("times").cast("long")).alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times").cast("long")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"),
    )
