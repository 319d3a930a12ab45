"""Web archives (WARC 1.1) as a Spark data source.

``format("warc")`` writes records as gzip members, one after the other, and
reads archives back one file per task, however their records are spread over
gzip members. Filters on header columns reach the reader, which unpacks the
headers of a record first. A payload isn't decoded if the record is filtered
out or the requested schema has no ``payload``; where the archive states the
size of its members, it isn't even unpacked. A broken archive raises an error.
"""

from __future__ import annotations

import base64
import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    InputPartition,
    IsNotNull,
    IsNull,
    WriterCommitMessage,
)

from sellerlens.session import fresh_location

HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
"""The header that stores each text column."""

SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes bigint, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LONGEST_HEADERS = 1 << 20
CHUNK = 1 << 14
LISTING = "files.json"


def _member(record: bytes) -> bytes:
    """A gzip member that states its own size in an extra field, so that readers can step over it."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHI", 8, b"SL", 4, 20 + len(body) + 8)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _record(row: dict) -> bytes:
    """A revisit has no payload of its own, but keeps the size and digest of the one it repeats."""
    payload = row["payload"] or b"" if row["record_type"] != "revisit" else b""
    lines = ["WARC/1.1", f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"]
    lines += [f"WARC-Profile: {REVISIT_PROFILE}"] if row["record_type"] == "revisit" else []
    lines += [f"{header}: {row[name]}" for name, header in HEADERS.items() if row[name] is not None]
    lines += [f"X-Payload-Length: {row['payload_bytes']}", f"Content-Length: {len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def _columns(headers: bytes) -> dict:
    """Header columns of a record; header names are compared without case."""
    lines = {}
    for line in headers.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            lines[name.strip().lower()] = value.strip()
    if "content-length" not in lines:
        raise ValueError("a record has no Content-Length")
    length = int(lines["content-length"])
    return {name: lines.get(header.lower()) for name, header in HEADERS.items()} | {
        "payload_bytes": int(lines.get("x-payload-length", length)), "stored_bytes": length,
    }


class _Records:
    """The records of an open archive, unpacked as far as needed.

    An archive is one text, whichever parts of it are gzip members. Only a
    member that states its own size holds one record and can be stepped over.
    """

    def __init__(self, file):
        self.file, self.data = file, b""
        self.packed, self.unpacker = b"", None
        self.next_member: int | None = None

    def _more(self) -> bool:
        """Unpack some more of the archive; false at its end."""
        while True:
            if not self.packed:
                self.packed = self.file.read(CHUNK)
                if not self.packed:
                    if self.unpacker is not None:
                        raise EOFError("the archive is cut off within a gzip member")
                    return False
            if self.unpacker is None:
                if len(self.packed) < 20:
                    self.packed += self.file.read(CHUNK)
                at = self.file.tell() - len(self.packed)
                sized = self.packed[3:4] == b"\x04" and self.packed[12:14] == b"SL"
                self.next_member = at + struct.unpack_from("<I", self.packed, 16)[0] if sized else None
                self.unpacker = zlib.decompressobj(31)
            part = self.unpacker.decompress(self.packed, 1 << 20)
            self.packed = self.unpacker.unconsumed_tail
            if self.unpacker.eof:
                self.packed, self.unpacker = self.unpacker.unused_data, None
            if part:
                self.data += part
                return True

    def headers(self) -> bytes | None:
        """The headers of the next record, or None at the end of the archive."""
        while True:
            self.data = self.data.lstrip(b"\r\n")
            found = self.data.find(b"\r\n\r\n")
            if found >= 0:
                headers, self.data = self.data[:found], self.data[found + 4 :]
                if not headers.startswith(b"WARC/"):
                    raise ValueError(f"no record begins with {headers[:20]!r}")
                return headers
            if len(self.data) > LONGEST_HEADERS:
                raise ValueError("the headers of a record don't end")
            if not self._more():
                if self.data:
                    raise EOFError("the archive ends within the headers of a record")
                return None

    def payload(self, size: int, wanted: bool) -> bytes | None:
        """The next ``size`` bytes, or nothing but a step over them."""
        if not wanted and self.next_member is not None:
            self.file.seek(self.next_member)
            self.data, self.packed, self.unpacker = b"", b"", None
            return None
        parts, left = [], size
        while left > len(self.data):
            left -= len(self.data)
            if wanted:
                parts.append(self.data)
            self.data = b""
            if not self._more():
                raise EOFError("the archive ends within a record")
        parts.append(self.data[:left])
        self.data = self.data[left:]
        return b"".join(parts) if wanted else None


@dataclass
class _Archive(WriterCommitMessage, InputPartition):
    name: str


class _Writer(DataSourceArrowWriter):
    """Each task writes a file of its own, and the listing written last names those that count.

    A task that is repeated after a lost executor leaves a file that no
    listing names.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        fs, folder = pafs.FileSystem.from_uri(self.path)
        fs.create_dir(folder)
        archive = _Archive(f"{uuid.uuid4().hex}.warc.gz")
        with fs.open_output_stream(f"{folder}/{archive.name}", compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    out.write(_member(_record(batch.slice(i, 1).to_pylist()[0])))
        return archive

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        fs, folder = pafs.FileSystem.from_uri(self.path)
        fs.create_dir(folder)
        with fs.open_output_stream(f"{folder}/{LISTING}") as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())


class _Reader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns
        self.tests: list[tuple[str, str, str | None]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, IsNull, IsNotNull)) and f.attribute[0] in HEADERS:
                self.tests.append((type(f).__name__, f.attribute[0], getattr(f, "value", None)))
            else:
                yield f

    def _wanted(self, record: dict) -> bool:
        for kind, name, value in self.tests:
            found = record[name]
            if not {"EqualTo": found == value, "IsNull": found is None, "IsNotNull": found is not None}[kind]:
                return False
        return True

    def partitions(self) -> list[InputPartition]:
        """The archives of the listing, or all in the folder if it has none."""
        fs, folder = pafs.FileSystem.from_uri(self.path)
        if fs.get_file_info(f"{folder}/{LISTING}").type == pafs.FileType.File:
            with fs.open_input_stream(f"{folder}/{LISTING}") as listing:
                return [_Archive(name) for name in json.loads(listing.read())]
        files = fs.get_file_info(pafs.FileSelector(folder))
        return [_Archive(f.base_name) for f in files if f.base_name.endswith(".warc.gz")]

    def read(self, partition: InputPartition | None) -> Iterator[tuple]:
        if partition is None:  # no archives
            return
        fs, folder = pafs.FileSystem.from_uri(self.path)
        with fs.open_input_file(f"{folder}/{partition.name}") as file:
            records = _Records(file)
            while (headers := records.headers()) is not None:
                record = _columns(headers)
                kept = self._wanted(record)
                record["payload"] = records.payload(record["stored_bytes"], kept and "payload" in self.columns)
                if kept:
                    yield tuple(record[c] for c in self.columns)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").mode("append").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _Reader(self.options["path"], schema.names)

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _Writer(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session and let filters reach Python sources."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_records(pages: DataFrame, revisit_from: int = 0) -> DataFrame:
    """WARC records of ``pages`` (``page_id``, ``url``, ``html``).

    Of pages with equal content of at least ``revisit_from`` bytes, that with
    the smallest id is a response and the others revisit it. Repeated rows of
    that page are responses too. A page without an id gets a random record id
    and never stands for others. Null content is empty. A very long page takes
    about four times its size in one task's memory.
    """
    content = F.coalesce("html", F.lit("")).cast("binary")
    read = pages.select("page_id", "url", content.alias("payload")).withColumn("sha1", F.sha1("payload"))
    groups = read.filter(F.octet_length("payload") >= revisit_from).groupBy("sha1")
    firsts = groups.agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"), F.count("*").alias("n"))
    repeated = firsts.filter("n > 1").select("sha1", "first")
    again = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))

    @F.arrow_udf("string")
    def base32(digests: pa.Array) -> pa.Array:
        return pa.array(["sha1:" + base64.b32encode(bytes.fromhex(d)).decode() for d in digests.to_pylist()])

    @F.arrow_udf("string")
    def header_safe(urls: pa.Array) -> pa.Array:
        return pa.array([None if u is None else quote(u, safe="%/:?#[]@!$&'()*+,;=~") for u in urls.to_pylist()], pa.string())

    return read.join(repeated, "sha1", "left").select(
        F.coalesce(_record_id(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        header_safe(F.col("url")).alias("target_uri"),
        F.when(again, _record_id(F.col("first"))).alias("refers_to"),
        base32(F.col("sha1")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~again, F.col("payload")).alias("payload"),
    )


def _record_id(page_id):
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _page_id(record_id: str):
    return F.nullif(F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1), F.lit("")).cast("bigint")


def archive_pages(pages: DataFrame, revisit_from: int = 0) -> DataFrame:
    """Write ``pages`` to archives in a new shared folder and list what a reader finds in them.

    The listing needs headers only, so no payload is unpacked.
    """
    spark = pages.sparkSession
    register(spark)
    path = fresh_location(spark, "warc")
    page_records(pages, revisit_from).write.format("warc").mode("append").save(path)
    headers = ", ".join(c for c in SCHEMA.split(", ") if c != "payload binary")
    return spark.read.format("warc").schema(headers).load(path).select(
        _page_id("record_id").alias("page_id"), "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type", _page_id("refers_to").alias("refers_to"),
    )
