"""Keyed upserts into a partitioned Parquet table.

A batch is merged into the table by keeping, per key, the row with the
greatest ordering value. Only the partitions the batch touches are read, and
their merged rows are written beside the old ones as a new version. A log
then names the version that is current for each of these partitions. A run
that stops before its log entry is written leaves the table as it was, and
readers never see half a batch.

Re-applying a batch changes nothing: taking the latest row per key is
idempotent. A key must always map to the same partition (the partition
column is the key itself or a function of it).

``<path>/data/version=<v>`` holds the folders that one batch wrote, and
``<path>/log/<number>`` the state of the table after a batch: one row per
partition with the folder that is current. Only the latest entry is read, so
a batch costs the same however many came before it. Superseded versions are
never deleted here; readers may still be using them. Remove them, and old log
entries, with the storage's own retention rules.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.operators.panel import latest_by_key


def key_range(key: Column, bits: int) -> Column:
    """Range of an integer key: the key shifted right by ``bits``.

    Each range holds at most ``2 ** bits`` keys, so no partition of a table
    partitioned by it can grow past that however large the table gets. When
    keys are issued in increasing order, a batch of new keys touches only the
    newest ranges.
    """
    return F.shiftright(key.cast("bigint"), bits)


class State(NamedTuple):
    """A table after batch ``number``: its partition folders, each with its version, and the caller's mark."""

    number: int
    folders: dict[str, str]
    mark: str | None


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder of any Hadoop file system; none if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []


def table_state(spark: SparkSession, path: str, entry: int | None = None) -> State | None:
    """The table's latest state, or that after batch ``entry``; None before the first batch.

    One row per partition reaches the driver, which lists these folders for
    any scan of the table. An entry without its success marker was never finished.
    """
    numbers = sorted((int(n) for n in _names(spark, f"{path}/log")), reverse=True)
    for number in numbers if entry is None else [entry]:
        if "_SUCCESS" in _names(spark, f"{path}/log/{number}"):
            rows = spark.read.schema(_ENTRY).parquet(f"{path}/log/{number}").collect()
            return State(number, {r["folder"]: r["version"] for r in rows}, rows[0]["mark"])
    return None


_ENTRY = "folder string, version string, mark string"


def _folder(column: str, value: object) -> str:
    """Name of the folder of a partition; values are dates or whole numbers."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def _read(spark: SparkSession, path: str, folders: dict[str, str]) -> DataFrame:
    paths = [f"{path}/data/version={version}/{folder}" for folder, version in folders.items()]
    return spark.read.option("basePath", f"{path}/data").parquet(*paths).drop("version")


def read_current(spark: SparkSession, path: str, parts: list | None = None, entry: int | None = None) -> DataFrame:
    """The table's current rows, of the given partitions only if ``parts`` is set.

    With ``entry``, the rows as they were after that batch. Only folders of
    that state are listed and read.
    """
    state = table_state(spark, path, entry)
    if state is None:
        raise ValueError(f"no table at {path}")
    folders = state.folders
    if parts is not None:
        column = next(iter(folders)).split("=")[0]
        wanted = {_folder(column, p) for p in parts}
        kept = {f: v for f, v in folders.items() if f in wanted}
        if not kept:
            return _read(spark, path, dict([next(iter(folders.items()))])).limit(0)
        folders = kept
    return _read(spark, path, folders)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether any batch has been merged into the table at ``path``."""
    return table_state(spark, path) is not None


def next_number(spark: SparkSession, path: str) -> int:
    """A number above that of every batch in the table: rows that carry it replace all earlier ones."""
    return max((int(n) for n in _names(spark, f"{path}/log")), default=-1) + 1


def upsert_latest(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: list[str],
    order_col: str,
    partition_col: str,
    mark: str | None = None,
    parts: list | None = None,
) -> None:
    """Merge ``batch`` into the table at ``path``: per key, the row with the greatest ``order_col``.

    ``mark`` is kept with the new state, for callers that note how far they
    came. Partitions are written in files of about equal size, however many
    tasks that takes, sorted by key so that Parquet statistics stay narrow. An
    empty batch changes nothing.

    The partitions that a batch touches are found from its partition column
    alone; the first batch isn't read for them at all. Callers that know them
    name them in ``parts``, so that a computed batch isn't computed twice. It
    must not have rows in any others.
    """
    columns = batch.columns
    group = list(dict.fromkeys([*keys, partition_col]))
    state = table_state(spark, path)
    rows = batch
    if state is not None:
        if parts is None:
            parts = [r[0] for r in batch.select(partition_col).distinct().collect()]
        touched = {_folder(partition_col, p) for p in parts}
        old = {f: v for f, v in state.folders.items() if f in touched}
        if old:
            rows = _read(spark, path, old).select(*[F.col(c).cast(batch.schema[c].dataType) for c in columns]).unionByName(batch)
    version = f"v-{uuid.uuid4().hex}"
    (
        latest_by_key(rows, group, order_col, columns)
        .hint("rebalance", partition_col)
        .sortWithinPartitions(partition_col, *keys)
        .write.partitionBy(partition_col).parquet(f"{path}/data/version={version}")
    )
    written = [n for n in _names(spark, f"{path}/data/version={version}") if n.startswith(f"{partition_col}=")]
    if not written:
        return
    folders = (state.folders if state else {}) | dict.fromkeys(written, version)
    entries = spark.createDataFrame([(f, v, mark) for f, v in folders.items()], _ENTRY)
    entries.coalesce(1).write.parquet(f"{path}/log/{next_number(spark, path)}")
