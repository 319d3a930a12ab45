"""Long passages that occur more than once in the corpus, by sparse suffix arrays.

A suffix array holds every place of a corpus, sorted by the text that follows
it, so repeated passages end up side by side. Here only the places selected
by their content are kept: in every window of words, the one whose next few
words hash lowest (its minimiser). A repeated passage selects the same places
wherever it stands. Each run of words of the wanted length thus belongs to one
selected place, and equal runs belong to places with the same few words.

Where all such places have the same text around them, their runs are repeated
as a whole. The others are sorted by what follows and by what precedes them,
and compared with their neighbours in either order to extend each match to the
right and to the left. Where a match is long enough, the runs themselves are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.llm.tables import stored, task_count
from sellerlens.llm.wordhash import gram_hashes, rows_of, sequence_hashes, split_words, text_slices

MIN_WORDS = 50
GRAM = 12
ROWS_PER_TASK = 500_000
KEYS = "doc_id bigint, text_key bigint"


def minimisers(grams: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places whose gram hashes lowest in some window of ``window`` places; the leftmost on a tie.

    With each place come the first window that selects it and their number;
    they follow one another.
    """
    if len(grams) < window:
        return (np.zeros(0, np.int64),) * 3
    lowest = sliding_window_view(grams, window).argmin(axis=1) + np.arange(len(grams) - window + 1)
    return np.unique(lowest, return_index=True, return_counts=True)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Parts of the batches with the word hashes of each text."""
    for batch in batches:
        for at, part in text_slices(batch.column("text")):
            words = split_words(part)
            yield batch.slice(at, len(part)), [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]


def _seeds(min_words: int):
    """The selected places of each text with the hash of the words that begin there.

    ``start`` and ``runs`` are the first and the number of the runs that belong
    to the place, ``block`` is the hash of all their words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _slices(batches):
            grams = [gram_hashes(words, GRAM) for words in texts]
            found = [minimisers(g, min_words - GRAM + 1) for g in grams]
            blocks = [sequence_hashes(words, start, start + runs + min_words - 1) for words, (_, start, runs) in zip(texts, found)]
            place, start, runs = (np.concatenate(x).astype(np.int32) for x in zip(*found))
            yield from rows_of(
                batch,
                np.array([len(p) for p, _, _ in found]),
                gram=pa.array(np.concatenate([g[p] for g, (p, _, _) in zip(grams, found)]).view(np.int64)),
                word=pa.array(place), start=pa.array(start), runs=pa.array(runs),
                block=pa.array(np.concatenate(blocks).view(np.int64)),
            )

    return run


def _contexts(min_words: int):
    """The words after and before each place in ``at``, nearest first, two bytes a word, and the hashes of its runs."""
    window = min_words - GRAM + 1

    def codes(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        # 0 marks the end of a text and equals nothing.
        padded = np.zeros(len(words) + window, ">u2")
        padded[: len(words)] = words % np.uint64(65535) + np.uint64(1)
        return padded[starts[:, None] + np.arange(window)]

    def column(parts: list[np.ndarray]) -> pa.Array:
        rows = np.concatenate(parts)
        return pa.array(rows.view(f"V{2 * window}").ravel().tolist(), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _slices(batches):
            at = batch.column("at")
            cuts = np.cumsum(at.value_lengths().to_numpy())
            place, start, runs = (at.flatten().field(name).to_numpy() for name in ("word", "start", "runs"))
            places, starts, counts = (np.split(x, cuts[:-1]) for x in (place, start, runs))
            grams = [gram_hashes(words, GRAM)[p] for words, p in zip(texts, places)]
            every = [np.repeat(s - np.cumsum(n) + n, n) + np.arange(n.sum()) for s, n in zip(starts, counts)]
            hashes = [sequence_hashes(words, first, first + min_words) for words, first in zip(texts, every)]
            yield from rows_of(
                batch.drop_columns("at"),
                np.array([len(p) for p in places]),
                gram=pa.array(np.concatenate(grams).view(np.int64)),
                word=pa.array(place), start=pa.array(start),
                hashes=pa.ListArray.from_arrays(np.append(0, np.cumsum(runs)).astype(np.int32), np.concatenate(hashes).view(np.int64)),
                ahead=column([codes(w, p + GRAM) for w, p in zip(texts, places)]),
                behind=column([codes(w[::-1], len(w) - p) for w, p in zip(texts, places)]),
            )

    return run


def _compare_neighbours(side: str, window: int):
    """How far each sorted context agrees with the one before or after it, whichever is longer."""

    def finished(rows: pa.RecordBatch, reach: np.ndarray, edge: bool) -> pa.RecordBatch:
        edges = np.arange(rows.num_rows) < edge
        return rows.append_column("reach", pa.array(reach.astype(np.int32))).append_column("edge", pa.array(edges))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, reach, edge = None, np.array([-1]), True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.concat_batches([held, batch])
            last = rows.num_rows - 1
            grams = rows.column("gram").to_numpy()
            codes = np.frombuffer(b"".join(rows.column(side).to_pylist()), ">u2").reshape(-1, window)
            differ = (codes[1:] != codes[:-1]) | (codes[1:] == 0)
            agree = np.where(differ.any(axis=1), differ.argmax(axis=1), window)
            agree = np.where(grams[1:] == grams[:-1], agree, -1)
            around = np.concatenate([reach, agree])
            if last:
                yield finished(rows.slice(0, last), np.maximum(around[:-1], agree), edge)
                edge = False
            held, reach = rows.slice(last), around[-1:]  # the last row waits for its successor
        if held is not None:
            yield finished(held, reach, True)

    return run


def _extended(places: DataFrame, side: str, tasks: int, window: int) -> DataFrame:
    """``reach``: by how many words each match extends on one side.

    The places are sorted as a whole in ranges, so that places with one common
    text fill as many tasks as they need. The first and last row of every
    range, two rows a task, are compared once more with each other.
    """
    rows = places.select("gram", side, "doc_id", "text_key", "word")
    compare = _compare_neighbours(side, window)
    schema = f"gram bigint, {side} binary, {KEYS}, word int, reach int, edge boolean"
    ranges = rows.repartitionByRange(tasks, "gram", side, "text_key", "word").sortWithinPartitions("gram", side)
    compared = stored(ranges.mapInArrow(compare, schema), "neighbours")
    seams = compared.filter("edge").select(*rows.columns).coalesce(1).sortWithinPartitions("gram", side)
    both = compared.union(seams.mapInArrow(compare, schema)).filter("reach >= 0")
    return both.select("doc_id", "text_key", "word", "reach")


def _repeated_runs(around: DataFrame, tasks: int, min_words: int) -> DataFrame:
    """The runs at the places ``around`` that are found at another place too, one row each."""
    window = min_words - GRAM + 1
    place = F.struct("doc_id", "text_key", "word").alias("place")
    ahead = _extended(around, "ahead", tasks, window).select(place, F.col("reach").alias("ahead"), F.lit(0).alias("behind"))
    behind = _extended(around, "behind", tasks, window).select(place, F.lit(0).alias("ahead"), F.col("reach").alias("behind"))
    long = ahead.union(behind).groupBy("place").agg((F.max("ahead") + F.max("behind") + GRAM).alias("words")).filter(F.col("words") >= min_words)
    runs = (
        around.select(place, "start", "hashes").join(long.select("place"), "place")
        .select("place.doc_id", "place.text_key", "start", F.posexplode("hashes").alias("after", "run"))
        .select("doc_id", "text_key", (F.col("start") + F.col("after")).alias("start"), "run")
    )
    runs = stored(runs, "runs")
    # Stored, so that the join can split the shuffled places of a very common run.
    shared = stored(runs.groupBy("run").agg(F.min("doc_id").alias("first_in"), F.count("*").alias("places")).filter("places > 1").drop("places"), "shared-runs")
    return runs.join(shared, "run").select("doc_id", "text_key", "start", F.lit(1).alias("runs"), "first_in")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``min_words`` or more whose words all stand in runs of that length found elsewhere.

    Returns ``doc_id``, ``start_word`` (from 0), ``words`` and ``first_in``,
    the smallest document that holds every run of ``min_words`` words of the
    passage; where that is the document itself, it keeps the passage. A new
    passage starts where that document changes, so neighbours may overlap by
    up to ``min_words - 1`` words; words that are also in a passage to keep
    stay. Words are separated by blanks and compared without ASCII case. Every
    run of ``min_words`` words that occurs twice, in one text or in two, is
    part of one passage. A document is known by its id and text, so repeated
    rows count once. Null, empty and short texts have no passages.
    """
    key = F.xxhash64("text").alias("text_key")
    texts = docs.select("doc_id", key, "text")
    seeds = stored(texts.mapInArrow(_seeds(min_words), f"{KEYS}, gram bigint, word int, start int, runs int, block bigint"), "seeds")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "word")
    alike = (F.min("block") == F.max("block")).alias("alike")
    grams = seeds.groupBy("gram").agg(F.min(place).alias("first"), F.max(place).alias("last"), alike)
    # Stored, so that the join can split the shuffled places of a very common passage.
    shared = stored(grams.filter(F.col("first") < F.col("last")).select("gram", F.col("first.doc_id").alias("first_in"), "alike"), "shared-grams")
    hits = stored(seeds.join(shared, "gram").select("doc_id", "text_key", "word", "start", "runs", "first_in", "alike").distinct(), "hits")
    at = F.sort_array(F.collect_list(F.struct("word", "start", "runs"))).alias("at")
    wanted = hits.filter(~F.col("alike")).groupBy(F.struct("doc_id", "text_key").alias("key")).agg(at)
    around = (
        texts.select(F.struct("doc_id", "text_key").alias("key"), "text")
        .join(wanted, "key").dropDuplicates(["key"])
        .select("key.*", "text", "at")
        .mapInArrow(_contexts(min_words), f"{KEYS}, gram bigint, word int, start int, hashes array<bigint>, ahead binary, behind binary")
    )
    around = stored(around, "contexts")
    tasks = task_count(docs.sparkSession, around.count(), ROWS_PER_TASK)
    whole = hits.filter("alike").select("doc_id", "text_key", "start", "runs", "first_in")
    text = Window.partitionBy("doc_id", "text_key").orderBy("start")
    follows = F.lag(F.col("start") + F.col("runs")).over(text).eqNullSafe(F.col("start")) & F.lag("first_in").over(text).eqNullSafe(F.col("first_in"))
    return (
        whole.union(_repeated_runs(around, tasks, min_words))
        .withColumn("opens", (~follows).cast("int"))
        .withColumn("passage", F.sum("opens").over(text.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("doc_id", "text_key", "passage")
        .agg(F.min("start").alias("start_word"), (F.sum("runs") + min_words - 1).cast("int").alias("words"), F.min("first_in").alias("first_in"))
        .select("doc_id", "start_word", "words", "first_in")
    )
