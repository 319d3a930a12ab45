"""Shuffling a corpus into training shards of equal row counts.

The shuffle is external and takes two passes. The first scatters rows
uniformly into buckets small enough for memory, by a seeded hash. The second
runs a Fisher-Yates shuffle inside each bucket and writes it. The buckets one
after the other are the shuffled corpus, which the shards cut into
consecutive ranges whose lengths differ by one row at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.llm.tables import task_count, whole_row
from sellerlens.session import fresh_location

TASK_BYTES = 128 << 20
BUCKET_BYTES = 32 << 20
LEAST_BUCKETS = 256


def _shuffled(seed: int):
    """Permute the rows of each bucket; batches arrive ordered by bucket."""

    def permute(batches: list[pa.RecordBatch], bucket: int) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        order = np.random.default_rng([seed, bucket]).permutation(rows.num_rows)  # Fisher-Yates
        place = pa.array(np.arange(rows.num_rows), pa.int64())
        for a in range(0, rows.num_rows, 1000):
            part = rows.take(pa.array(order[a : a + 1000]))
            part = part.append_column("place", place.slice(a, part.num_rows))
            yield from part.combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            buckets = batch.column("bucket").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(buckets)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a and buckets[a] != current:
                    if held:
                        yield from permute(held, int(current))
                    held, current = [], buckets[a]
                if b > a:
                    held.append(batch.slice(a, b - a))
        if held:
            yield from permute(held, int(current))

    return run


def shard_documents(
    docs: DataFrame, shards: int = 16, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write ``docs`` as shuffled shards and return them with ``shard`` and ``slot``.

    ``slot`` counts from 0 without gaps inside each shard. The files lie in
    one folder per shard under the shared checkpoint folder. Input columns
    named ``shard`` or ``slot`` are replaced. Rows with a null or repeated id
    are rows like any other; buckets follow the text too, so that many of them
    don't meet in one. An empty table gives no rows; empty and null texts are
    kept. A very long text is held whole in one task, three times over. The
    shards depend on the rows and the seed alone, not on the cluster's settings.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text_col) + F.lit(1)), F.lit(0))).first()
    tasks = task_count(spark, size, TASK_BYTES)
    buckets = max(LEAST_BUCKETS, -(-size // BUCKET_BYTES))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(buckets))
    # One row per bucket, that is 24 bytes for at least 32 MB of text in a large corpus.
    offsets = docs.groupBy(bucket.alias("bucket")).count().select(
        "bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("before")
    )
    scattered = (
        docs.select(bucket.alias("bucket"), F.xxhash64(text_col).alias("digest"), whole_row(docs).alias("row"))
        .repartition(tasks, "bucket")
        .sortWithinPartitions("bucket", f"row.{id_col}", "digest")
        .select("bucket", "row")
    )
    schema = T.StructType([*scattered.schema.fields, T.StructField("place", T.LongType())])
    share, longer = divmod(rows, shards)
    place = F.col("before") + F.col("place")
    in_longer = place < longer * (share + 1)
    rest = place - longer * (share + 1)
    placed = scattered.mapInArrow(_shuffled(seed), schema).join(F.broadcast(offsets), "bucket").select(
        "row.*",
        F.when(in_longer, F.floor(place / (share + 1)))
        .otherwise(longer + F.floor(rest / max(share, 1)))
        .cast("int")
        .alias("shard"),
        F.when(in_longer, place % (share + 1)).otherwise(rest % max(share, 1)).alias("slot"),
    )
    path = fresh_location(spark, "shards")
    placed.write.partitionBy("shard").parquet(path)
    fields = [f for f in placed.schema.fields if f.name != "shard"]
    return spark.read.schema(T.StructType([*fields, T.StructField("shard", T.IntegerType())])).parquet(path)


def shard_listing(sharded: DataFrame) -> DataFrame:
    """Where each document went, with a checksum of its text to verify the copy."""
    return sharded.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
