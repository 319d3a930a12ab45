"""Text quality by nearest-neighbour voting among labelled documents.

Texts become latent-semantic vectors: weighted counts of words and of
neighbouring kinds of characters, projected on the main directions of a
labelled sample. The labelled vectors go to every task, which compares its
documents with all of them in blocks and lets the nearest vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.wordhash import split_words, text_bytes, text_slices

SAMPLE_ROWS = 4000
"""Labelled documents that the classifier learns from; more are sampled by a hash of their id."""

DIMENSIONS = 64
NEIGHBOURS = 25
THRESHOLD = 0.7

_KINDS = 64
_WORDS = 2048
TERMS = _KINDS * _KINDS + _WORDS + 1
REPEAT_WEIGHT = 40.0
"""Value of the last term in a text that repeats one word, about the length of a whole text's counts."""


def _character_kinds() -> np.ndarray:
    """Each small letter and sign has a kind of its own; capitals, digits and non-ASCII bytes share one each."""
    kinds = np.full(256, 1)
    kinds[ord("a") : ord("z") + 1] = np.arange(2, 28)
    kinds[ord("A") : ord("Z") + 1] = 28
    kinds[ord("0") : ord("9") + 1] = 29
    for i, sign in enumerate(" \n!\"#$%&'()*+,-./:;<=>?@[]_|{}"):
        kinds[ord(sign)] = 30 + i
    kinds[128:192] = 61
    kinds[192:] = 62
    return kinds


_KIND = _character_kinds()


def term_counts(texts: pa.Array) -> np.ndarray:
    """Damped counts of all terms, one row per text."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    kinds = _KIND[data]
    owner = np.repeat(np.arange(n), np.diff(offsets))
    inside = owner[1:] == owner[:-1]
    pairs = (owner[1:] * TERMS + kinds[:-1] * _KINDS + kinds[1:])[inside]
    words = split_words(texts)
    word_owner = np.repeat(np.arange(n), np.diff(words.first))
    hashed = word_owner * TERMS + _KINDS * _KINDS + (words.hashes % np.uint64(_WORDS)).astype(np.int64)
    counts = np.bincount(pairs, minlength=n * TERMS) + np.bincount(hashed, minlength=n * TERMS)
    damped = np.log1p(counts.astype(np.float32)).reshape(n, TERMS)
    again = (words.hashes[1:] == words.hashes[:-1]) & (word_owner[1:] == word_owner[:-1])
    repeats = np.bincount(word_owner[1:][again], minlength=n)
    damped[:, -1] = REPEAT_WEIGHT * repeats / np.maximum(np.diff(words.first), 1)
    return damped


class NeighbourVote(NamedTuple):
    """A fitted classifier: term weights with the projection, and the labelled vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled texts."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        near = _unit(counts @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        nearest = np.argpartition(near, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(near, nearest, axis=1), 0) ** 4
        # A text that resembles nothing gets the share of the whole sample.
        return np.clip(((weight * self.labels[nearest]).sum(axis=1) + 1e-3 * self.prior) / (weight.sum(axis=1) + 1e-3), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _blocks(counts: np.ndarray) -> Iterator[np.ndarray]:
    for a in range(0, len(counts), 256):
        yield counts[a : a + 256].astype(np.float32)


def fit(counts: np.ndarray, labels: np.ndarray) -> NeighbourVote:
    """Latent directions by randomised subspace iteration over the weighted counts, in blocks of rows."""
    if not len(labels):
        return NeighbourVote(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels, 0.5)
    rarity = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 0.1
    rarity = rarity.astype(np.float32)
    basis = np.random.default_rng(5).standard_normal((TERMS, min(DIMENSIONS, len(labels)) + 8)).astype(np.float32)
    for _ in range(4):
        spread = np.zeros_like(basis)
        for block in _blocks(counts):
            weighted = _unit(block * rarity)
            spread += weighted.T @ (weighted @ basis)
        basis, _ = np.linalg.qr(spread)
    reduced = np.concatenate([_unit(block * rarity) @ basis for block in _blocks(counts)])
    _, _, directions = np.linalg.svd(reduced, full_matrices=False)
    projection = rarity[:, None] * (basis @ directions[:DIMENSIONS].T)
    vectors = np.concatenate([_unit(block @ projection) for block in _blocks(counts)])
    return NeighbourVote(projection, vectors, labels.astype(np.float32), float(labels.mean()))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> NeighbourVote:
    """Learn from at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows without either
    are ignored. Without any labelled document every score is 0.5.
    """
    known = labels.filter("doc_id is not null and quality is not null").select("doc_id", "quality")
    some = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    @F.arrow_udf("binary")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([row.tobytes() for _, part in text_slices(texts) for row in term_counts(part).astype(np.float16)], pa.binary())

    texts = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").dropDuplicates(["doc_id"])
    found = texts.orderBy("doc_id").select("quality", counted(F.col("text")).alias("counts")).toArrow()  # at most `rows`
    counts = np.empty((len(found), TERMS), np.float16)
    for i, row in enumerate(found.column("counts")):
        counts[i] = np.frombuffer(row.as_buffer(), np.float16)
    return fit(counts, found.column("quality").to_numpy())


def quality_score(docs: DataFrame, model: NeighbourVote) -> Column:
    """Expression over ``docs``: how likely ``text`` is of good quality, from 0 to 1.

    Null and empty texts resemble nothing and get the share of good documents
    in the sample.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few MB, by the bound on the sample

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.scores(term_counts(part)).astype(np.float64) for _, part in text_slices(texts)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(F.col("text"))


def good_documents(docs: DataFrame, labels: DataFrame, labelled: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns.

    ``labelled`` holds the texts that ``labels`` speaks of.
    """
    return docs.filter(quality_score(docs, fit_quality(labelled, labels)) >= threshold)


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_listing(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score and class of every document, learnt without a quarter of the labels.

    ``held_out`` marks the documents whose labels weren't used, to measure the
    classifier on.
    """
    model = fit_quality(docs, labels.filter(~_held_out(F.col("doc_id"))))
    return (
        docs.select("doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), quality_score(docs, model).alias("score"))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )
