"""Finding benchmark passages in training documents by spaced-seed hashing.

A spaced seed is a fixed mask over consecutive words that ignores some of
them, so a copy in which words were replaced still gives equal hashes
wherever the replaced words fall on ignored places. Documents' seed hashes
are looked up among those of the benchmark; around every hit the two texts
are aligned and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.tables import stored
from sellerlens.llm.wordhash import PUNCTUATION, mix, split_words, text_slices

MASKS = ("11101011", "1101100111", "110010100111")
"""Compared words are 1, ignored ones 0."""

MIN_WORDS = 13
MIN_SHARE = 0.8
MISMATCH = 2
BLOCK_BYTES = 16 << 20
"""Benchmark text looked up in one pass; its index takes about ten times as much in each Python worker."""

HITS = "array<struct<item_id: bigint, start_word: bigint, words: bigint, equal_words: bigint>>"
_FACTORS = np.random.default_rng(7).integers(1, 2**63, (len(MASKS), 16), dtype=np.uint64) | np.uint64(1)


def seed_hashes(hashes: np.ndarray, m: int) -> np.ndarray:
    """Hash of the compared words of mask ``m`` at each word position."""
    mask = MASKS[m]
    n = max(0, len(hashes) - len(mask) + 1)
    out = np.zeros(n, np.uint64)
    for j, used in enumerate(mask):
        if used == "1":
            out += hashes[j : j + n] * _FACTORS[m, j]
    return mix(out)


class SeedIndex:
    """Seed hashes of a bounded block of benchmark items, with the items' words to verify hits."""

    def __init__(self, ids: list[int | None], texts: list[str]):
        words = split_words(pa.array(texts, pa.string()), PUNCTUATION)
        self.ids, self.items = ids, [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]
        self.tables = []
        for m in range(len(MASKS)):
            found = [seed_hashes(w, m) for w in self.items]
            keys = np.concatenate([np.zeros(0, np.uint64), *found])
            item = np.repeat(np.arange(len(found), dtype=np.int32), [len(x) for x in found])
            place = np.concatenate([np.zeros(0, np.int32), *[np.arange(len(x), dtype=np.int32) for x in found]])
            order = np.argsort(keys, kind="stable")
            filled = np.zeros(1 << 22, bool)
            filled[keys >> np.uint64(42)] = True
            self.tables.append((keys[order], item[order], place[order], filled))

    def hits(self, words: np.ndarray) -> list[dict]:
        """Verified overlaps of one document: the longest for each item."""
        aligned = set()
        for m, (keys, item, place, filled) in enumerate(self.tables):
            seeds = seed_hashes(words, m)
            at = np.flatnonzero(filled[seeds >> np.uint64(42)])
            low = np.searchsorted(keys, seeds[at], "left")
            high = np.searchsorted(keys, seeds[at], "right")
            for p, a, b in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                aligned.update(zip(item[a:b].tolist(), (p - place[a:b]).tolist()))
        best: dict[int, dict] = {}
        for item, shift in sorted(aligned):
            common = min(len(self.items[item]), len(words) - shift) - max(0, -shift)
            if item in best and common <= best[item]["equal_words"]:
                continue  # too short to be better, as most alignments of repetitive texts
            found = self._overlap(words, self.items[item], shift)
            if found and found["equal_words"] > best.get(item, found | {"equal_words": 0})["equal_words"]:
                best[item] = found | {"item_id": self.ids[item]}
        return list(best.values())

    @staticmethod
    def _overlap(words: np.ndarray, item: np.ndarray, shift: int) -> dict | None:
        """The stretch of this alignment with the best balance of equal and different words."""
        a, b = max(0, -shift), min(len(item), len(words) - shift)
        equal = words[a + shift : b + shift] == item[a:b]
        sums = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH))])
        gain = sums - np.minimum.accumulate(sums)
        end = int(gain.argmax())
        start = int(sums[: end + 1].argmin())
        n = int(equal[start:end].sum())
        if n < min(MIN_WORDS, MIN_SHARE * len(item)):
            return None
        return {"start_word": a + shift + start, "words": end - start, "equal_words": n}


def _finder(index) -> Column:
    @F.arrow_udf(HITS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("item_id", "start_word", "words", "equal_words")]))
        for texts in batches:
            out = []
            for _, part in text_slices(texts):
                words = split_words(part, PUNCTUATION)
                out += [index.value.hits(words.hashes[a:b]) for a, b in zip(words.first, words.first[1:])]
            yield pa.array(out, kind)

    return find(F.col("text"))


def benchmark_lookups(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> list[Column]:
    """Expressions that find benchmark items in ``text``, with place and length; each knows a block of the items.

    An overlap counts when at least 13 words are equal, or four fifths of a
    shorter item. Words are runs of ASCII letters, digits and non-ASCII
    characters, compared without ASCII case. Null and empty texts contain
    nothing. Items too short for the shortest mask (8 words) can't be told
    from chance and match nothing. Items without an id are found too, with a
    null ``item_id``. A very long text takes about fifty times its size in one
    task's memory.

    A block has about ``block_bytes`` of text. Evaluate each in a pass of its
    own: a task then holds one block, however large the benchmark is.
    """
    context = benchmark.sparkSession.sparkContext
    items = benchmark.select("item_id", "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    lookups = []
    for b in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        lookups.append(_finder(context.broadcast(SeedIndex([r["item_id"] for r in rows], [r["text"] for r in rows]))))
    return lookups


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document and benchmark item found in it; clean documents have none."""
    texts = docs.select("doc_id", "text")
    passes = [texts.select("doc_id", F.explode(lookup).alias("hit")) for lookup in benchmark_lookups(benchmark, block_bytes)]
    return reduce(DataFrame.union, passes).select("doc_id", "hit.*")


def without_contamination(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns.

    Between two blocks of the benchmark, the documents left are written to the
    shared checkpoint folder.
    """
    first, *others = benchmark_lookups(benchmark, block_bytes)
    clean = docs.filter(F.size(first) == 0)
    for lookup in others:
        clean = stored(clean, "clean-documents").filter(F.size(lookup) == 0)
    return clean
