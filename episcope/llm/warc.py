"""Web archives (WARC) as a Spark data source, and archives of page tables.

Every record is a gzip member that states its own length, so a reader that has
seen a record's headers can jump over a payload that it doesn't want. Archives
of other writers are read too; there, unwanted payloads are inflated and dropped.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

from episcope.llm.hot_keys import HOT_SHARE
from episcope.llm.membership import rows_with, rows_without
from episcope.llm.stored import stored

# Columns that come from record headers, by the header's name in lower case.
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
    "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to", "content_type": "content-type",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_length long, payload binary"
# Each write adds a list of its archives; only listed archives count.
MANIFEST = "_records-"
MIN_REVISIT_BYTES = 1000
CHUNK, BATCH_BYTES = 1 << 16, 4 << 20
_LENGTH_FIELD = struct.Struct("<2sHQ")  # gzip extra field: name, size, length of the member


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path)


def pack(headers: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member with its length in the extra field."""
    lines = [f"{name}: {' '.join(value.split())}" for name, value in headers.items() if value is not None]
    plain = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(plain) + deflate.flush()
    length = 12 + _LENGTH_FIELD.size + len(body) + 8
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", _LENGTH_FIELD.size) + _LENGTH_FIELD.pack(b"WL", 8, length)
            + body + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF))


class _Record:
    """A record, plain or a gzip member of its own, that is read only as far as asked for."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.begin, self.at = file, at, at
        self.inflate, self.data, self.length = zlib.decompressobj(31), b"", None
        self.plain = file.read_at(2, at) != b"\x1f\x8b"

    def _more(self) -> bool:
        if self.plain:
            chunk = self.file.read_at(CHUNK, self.at)
            self.at += len(chunk)
            self.data += chunk
            return bool(chunk)
        if self.inflate.eof:
            return False
        chunk = self.file.read_at(CHUNK, self.at)
        if not chunk:
            raise EOFError("the archive ends inside a record")
        if self.at == self.begin and chunk[3:4] == b"\x04" and chunk[12:14] == b"WL":
            self.length = _LENGTH_FIELD.unpack_from(chunk, 12)[2]
        self.at += len(chunk)
        self.data += self.inflate.decompress(chunk)
        return True

    def head(self) -> bytes:
        """What comes before the next blank line; both are taken off."""
        while b"\r\n\r\n" not in self.data and self._more():
            pass
        head, _, self.data = self.data.partition(b"\r\n\r\n")
        return head

    def expect(self, length: int) -> None:
        """Note the length of the block that begins here; without compression it tells where the record ends."""
        if self.plain:
            self.length = self.at - len(self.data) - self.begin + length + 4

    def block(self, length: int) -> bytes:
        parts, size = [self.data], len(self.data)
        while size < length:
            self.data = b""
            if not self._more():
                break
            parts.append(self.data)
            size += len(self.data)
        return b"".join(parts)[:length]

    def end(self) -> int:
        """Where the next record begins; what is left of this one is dropped."""
        if self.length is not None:
            return self.begin + self.length
        while not self.inflate.eof:
            self.data = b""
            self._more()
        return self.at - len(self.inflate.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One partition per archive file; conditions on header columns are checked before payloads are read."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], frozenset(f.value if isinstance(f, In) else [f.value])))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        files, root = _open(self.path)
        found = [f.base_name for f in files.get_file_info(pafs.FileSelector(root))]
        lists = [name for name in found if name.startswith(MANIFEST)]
        names = [] if lists else [name for name in found if name.endswith((".warc.gz", ".warc"))]
        for name in lists:
            with files.open_input_stream(f"{root}/{name}") as stream:
                names += json.loads(stream.read())
        return [ArchiveFile(f"{self.path}/{name}") for name in sorted(names)]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        files, path = _open(partition.path)
        names = [*HEADERS, "payload_length", "payload"]
        kinds = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]
        rows, size = [], 0
        with files.open_input_file(path) as file:
            at, end = 0, file.size()
            while at < end or rows:
                if at < end:
                    record = _Record(file, at)
                    row = self._row(record)
                    at = record.end()
                    if row:
                        rows.append(row)
                        size += len(row[-1] or b"") + 500
                if rows and (size >= BATCH_BYTES or at >= end):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                    rows, size = [], 0

    def _row(self, record: _Record) -> tuple | None:
        headers = _fields(record.head())
        length, payload = int(headers.get("content-length", 0)), None
        record.expect(length)
        values = {name: headers.get(header) for name, header in HEADERS.items()}
        if any(values[name] not in wanted for name, wanted in self.wanted):
            return None
        if "application/http" in (values["content_type"] or ""):
            head = record.head()
            rest = max(0, length - len(head) - 4)
            payload = record.block(rest) if self.with_payload else None
            length = int(_fields(head).get("content-length", rest))
        elif self.with_payload:
            payload = record.block(length)
        return *values.values(), length, payload


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive file per task; a list names those of the tasks that counted."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        name = f"records-{uuid.uuid4().hex}.warc.gz"
        files, root = _open(self.path)
        files.create_dir(root)
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    revisit = row["record_type"] == "revisit"
                    payload = row["payload"] or b""
                    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                             f"Content-Length: {row['payload_length']}\r\n\r\n").encode() + (b"" if revisit else payload)
                    out.write(pack({
                        "WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": now,
                        "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": row["payload_digest"],
                        "WARC-Refers-To": row["refers_to"],
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
                        "Content-Type": "application/http; msgtype=response"}, block))
        return WrittenFile(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, root = _open(self.path)
        files.create_dir(root)
        with files.open_output_stream(f"{root}/{MANIFEST}{uuid.uuid4().hex}.json", compression=None) as out:
            out.write(json.dumps(sorted(m.name for m in messages if m)).encode())


class WarcDataSource(DataSource):
    """Format ``warc``: records of all archives in a folder. Option ``payload=false`` reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to the session, with filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, path: str) -> None:
    """Add a record for each row of ``page_id``, ``url``, ``html`` to the archives in the folder ``path``.

    Of pages with the same payload of at least 1000 bytes, the one of the largest
    page_id is stored and the others are revisits of it. A NULL html is an empty
    payload. Rows that repeat the largest page_id are all stored.
    """
    register(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    rows = rows.withColumn("length", F.octet_length("payload").cast("long"))
    repeated = stored(rows.filter(F.col("length") >= MIN_REVISIT_BYTES).groupBy("digest")
                      .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).filter("n > 1"), "repeated-payloads")
    revisit = F.coalesce(F.col("page_id") != F.col("stored_id"), F.lit(False))

    def urn(page: str):
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    # Only payloads that occur again are moved, and those of very many pages stay in place.
    usual = F.col("n") * HOT_SHARE > repeated.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hot, others = F.broadcast(repeated.filter(usual).drop("n")), repeated.filter(~usual).drop("n")
    rest, digests = rows.join(hot, "digest", "left_anti"), others.select("digest")
    joined = (rows.join(hot, "digest").unionByName(rows_with(rest, digests, "digest").join(others, "digest"))
              .unionByName(rows_without(rest, digests, "digest").withColumn("stored_id", F.lit(None).cast("long"))))
    (joined
     .select(urn("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
             F.col("url").alias("target_uri"), F.lit(None).cast("string").alias("date"),
             F.concat(F.lit("sha1:"), "digest").alias("payload_digest"), F.when(revisit, urn("stored_id")).alias("refers_to"),
             F.lit(None).cast("string").alias("content_type"), F.col("length").alias("payload_length"),
             F.when(~revisit, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages in the archives of a folder: length and digest of the full payload, and what a revisit refers to.

    Stored payloads are hashed again; of revisits only the headers are read.
    """
    register(spark)

    def page(column: str):
        return F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    responses = spark.read.format("warc").load(path).filter(F.col("record_type") == "response")
    revisits = spark.read.format("warc").option("payload", "false").load(path).filter(F.col("record_type") == "revisit")
    read = responses.withColumns({"payload_length": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")}).unionByName(
        revisits.withColumn("digest", F.substring_index("payload_digest", ":", -1)))
    return read.select(page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
                       F.col("digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
