"""Removing lines and sentences that occur again elsewhere in the corpus.

Texts are cut into sentences and lines. Each is normalised to its words,
hashed, and grouped with its equals across all documents. The occurrence in
the smallest document id, then the earliest in the text, stays; the others go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.llm.tables import stored, whole_row
from sellerlens.llm.wordhash import (
    BLANKS,
    PUNCTUATION,
    hash_runs,
    rows_of,
    sequence_hashes,
    text_bytes,
    text_slices,
    word_bounds,
)

MIN_WORDS = 20
"""Shorter sentences are common phrases more often than copies; they count together with those after them."""

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?"]] = True


def _unit_heads(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Numbers of the words that begin a unit: after a line break, or a full stop and a blank."""
    breaks = data == 10
    breaks[:-1] |= _ENDS[data[:-1]] & BLANKS[data[1:]]
    before = np.concatenate([[0], np.cumsum(breaks)])
    head = np.zeros(len(starts), bool)
    head[1:] = before[starts[1:]] > before[ends[:-1]]
    head[first[:-1][first[:-1] < len(starts)]] = True
    return np.flatnonzero(head)


def _units(batch: pa.RecordBatch, min_words: int) -> Iterator[pa.RecordBatch]:
    data, offsets = text_bytes(batch.column("text"))
    starts, ends = word_bounds(data, offsets, PUNCTUATION)
    first = np.searchsorted(starts, offsets)
    heads = _unit_heads(data, starts, ends, first)
    # A short unit says little by itself: it is hashed with as many of the next as make it long enough.
    bounds = np.append(heads, len(starts))
    close = np.searchsorted(bounds, heads + min_words)
    stops = bounds[np.minimum(close, len(heads))]
    text_of = np.searchsorted(first, heads, "right") - 1
    inside = (close < len(bounds)) & (stops <= first[text_of + 1])
    heads, stops, text_of = heads[inside], stops[inside], text_of[inside]
    digests = sequence_hashes(hash_runs(data, starts, ends), heads, stops)
    # A unit reaches to the next one's first word. Offsets count characters.
    after = np.where(stops == first[text_of + 1], offsets[text_of + 1], np.append(starts, 0)[stops])
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    begin = chars[offsets[text_of]]
    yield from rows_of(
        batch,
        np.bincount(text_of, minlength=batch.num_rows),
        digest=pa.array(digests.view(np.int64)),
        start=pa.array((chars[starts[heads]] - begin).astype(np.int32)),
        stop=pa.array((chars[after] - begin).astype(np.int32)),
    )


def text_units(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The units of each ``text`` as ``digest``, ``start`` and ``stop``, beside its other columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in text_slices(batch.column("text")):
                yield from _units(batch.slice(at, len(part)), min_words)

    keys = [f for f in texts.schema if f.name != "text"]
    units = T.StructType([*keys, *T.StructType.fromDDL("digest bigint, start int, stop int")])
    return texts.mapInArrow(run, units)


def _text_key():
    return F.xxhash64("text").alias("text_key")


def repeated_stretches(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The stretches to remove: ``doc_id``, ``text_key``, ``start``, ``stop`` and ``kept_in``.

    Offsets count characters of the original text from 0, ``stop`` excluded.
    Neighbouring units are one stretch, and ``kept_in`` is the smallest
    document that keeps any of it. Units are compared by their words without
    regard to ASCII case, blanks and punctuation. Null and empty texts, and
    texts of under ``min_words`` words, have no units. A document is known by
    its id and text, so a repeated row counts once and keeps its text; a null
    id ranks last. A very long text takes about thirty times its size in one
    task's memory.
    """
    units = stored(text_units(docs.select("doc_id", _text_key(), "text"), min_words), "units")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "start")
    # Equal units merge before the shuffle, however often they occur.
    firsts = units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    # Stored, so that the join can split the shuffled units of a very common line.
    repeated = stored(firsts.filter(F.col("first") < F.col("last")).select("digest", "first"), "repeated-units")
    again = units.join(repeated, "digest").filter(place > F.col("first"))
    text = Window.partitionBy("doc_id", "text_key")
    earlier = text.orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    upto = text.orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.coalesce(F.col("start") > F.max("stop").over(earlier), F.lit(True))
    return (
        again.withColumn("opens", opens.cast("int"))
        .withColumn("stretch", F.sum("opens").over(upto))
        .groupBy("doc_id", "text_key", "stretch")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("first.doc_id").alias("kept_in"))
        .drop("stretch")
    )


def cut_listing(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The stretches cut out of each document, with size and checksum of the text that is left.

    Repeated rows are listed once.
    """
    stretches = stored(repeated_stretches(docs, min_words), "repeated-stretches")
    cut = _cut_texts(docs.select("doc_id", _text_key(), "text"), stretches)
    left = cut.select("doc_id", "text_key", F.length("text").alias("chars_left"), F.crc32("text").alias("left_crc32"))
    left = left.dropDuplicates(["doc_id", "text_key"]).withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return stretches.join(left, same).drop("text_key", "id", "key")


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated stretches cut out of ``text``; all rows and columns stay."""
    return _cut_texts(docs, repeated_stretches(docs, min_words))


def _cut_texts(docs: DataFrame, stretches: DataFrame) -> DataFrame:
    cuts = stretches.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("cuts")
    )

    @F.arrow_udf("string")
    def cut_out(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), cuts.to_pylist()):
            if spans:
                ends = [0, *(s["stop"] for s in spans)]
                text = "".join(text[a:b] for a, b in zip(ends, [*(s["start"] for s in spans), len(text)]))
            out.append(text)
        return pa.array(out, pa.string())

    rows = docs.select(whole_row(docs).alias("row"), "doc_id", _text_key())
    same = rows["doc_id"].eqNullSafe(cuts["doc_id"]) & (rows["text_key"] == cuts["text_key"])
    joined = rows.join(cuts, same, "left").select("row", "cuts")
    return joined.select(
        *[cut_out(F.col("row.text"), F.col("cuts")).alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    )
